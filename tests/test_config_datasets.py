"""Datasets written per channel configuration, and recording jobs that keep full frames out of shuffles."""

import json

import pytest

from kinesync.plans import record
from kinesync.tables import SCHEMAS
from logs import messages

POSE, JOINTS, CAM = "/arm/pose", "/arm/joints", "/cam"
TYPE = {POSE: "geometry_msgs/PoseStamped", JOINTS: "sensor_msgs/JointState", CAM: "sensor_msgs/Image"}


def _spec(config, position, channel, topic, dtype, shape, decoder):
    return {"config_name": config, "position": position, "channel": channel, "topic": topic, "msg_type": TYPE.get(topic, "t"),
            "dtype": dtype, "shape": shape, "chunk_rows": 100, "compression": "gzip", "decoder": decoder}


def _log(spark):
    """A made-up log: four ticks 100 ms apart, with a short joint message at the second and a large frame at the third."""
    rows = []
    for i in range(4):
        at = 1_000_000 + i * 100_000
        width = 1 if i != 2 else 2
        image = {"height": 1, "width": width, "encoding": "rgb8", "step": 3 * width, "data": bytes([1, 2, 3 + i] * width)}
        positions = [float(i)] * (2 if i != 1 else 1)
        rows += [{"msg_id": 10 * i, "topic": JOINTS, "msg_type": TYPE[JOINTS], "stamp_us": at, "joints": {"position": positions}},
                 {"msg_id": 10 * i + 1, "topic": CAM, "msg_type": TYPE[CAM], "stamp_us": at, "image": image}]
    rows += [rows[0], {"msg_id": 99, "topic": JOINTS, "msg_type": TYPE[JOINTS], "joints": {"position": [0.0, 0.0]}}]
    return messages(spark, [_filled(r) for r in rows])


def _filled(row):
    if "joints" in row:
        names = SCHEMAS["topic_messages"]["joints"].dataType.names
        row = row | {"joints": {n: row["joints"].get(n) for n in names}}
    return row


def _shuffled_columns(plan):
    """Names of the columns that go through the exchanges of a physical plan."""
    found, todo = [], [plan]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.inputPlan()
        if node.nodeName() == "Exchange":
            found.append(node.output().mkString(","))
        todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_recordings_of_unusable_configurations_are_listed(spark):
    specs = spark.createDataFrame([("good", "a"), ("good", "b"), ("twice", "a"), ("twice", "a")], "config_name string, channel string")
    recordings = spark.createDataFrame([(1, "good"), (2, "twice"), (3, "gone"), (4, None)], "recording_id long, config_name string")
    got = {(r.recording_id, r.reason) for r in record.refused_recordings(recordings, specs).collect()}
    assert got == {(2, "duplicate_channel"), (3, "unknown_config"), (4, "unknown_config")}
