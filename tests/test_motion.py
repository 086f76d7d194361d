"""Datasets from a user's functions, on messages made up for the test."""

import json
import math

from kinesync.plans.motion import MOTION, Channel, brightness, record_motion
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT, SWITCH
from logs import messages

JAW = "/arm1/jaw/measured_js"


def _joints(position, velocity=None):
    return {"name": None, "position": position, "velocity": velocity, "effort": None}


def _tick(i, at, speed=1.0, shade=10):
    """One message of each topic; ids go up in tens."""
    pose = {"position": dict(x=float(i), y=2.0, z=3.0), "orientation": dict(x=0.0, y=0.0, z=0.0, w=2.0)}
    image = {"height": 1, "width": 2, "encoding": "mono8", "step": 2, "data": bytes([shade, shade + 1])}
    return [{"msg_id": 10 * i, "topic": ARM1_POSE, "stamp_us": at, "pose": pose},
            {"msg_id": 10 * i + 1, "topic": ARM1_JOINTS, "stamp_us": at + 1, "joints": _joints([0.0] * 7, [speed] * 6)},
            {"msg_id": 10 * i + 2, "topic": JAW, "stamp_us": at + 2, "joints": _joints([0.5])},
            {"msg_id": 10 * i + 3, "topic": CAM_LEFT, "stamp_us": at + 3, "image": image}]


def test_failing_messages_leave_their_place_to_neighbours(spark, tmp_path):
    cut_off = _tick(3, 1_400_000)  # its frame lacks a byte, so the third tick gives no sample
    cut_off[3]["image"]["data"] = b"1"
    rows = _tick(1, 1_000_000) + _tick(2, 1_200_000, speed=math.nan) + cut_off
    rows += [{"msg_id": 90, "topic": ARM1_JOINTS, "stamp_us": 1_000_002, "joints": _joints([0.0] * 6, [])},  # later than 11, but unusable
             {"msg_id": 91, "topic": JAW, "stamp_us": 1_000_003, "joints": _joints([None])},
             {"msg_id": 92, "topic": ARM1_POSE, "stamp_us": 1_000_001}, {"msg_id": 93, "topic": SWITCH, "stamp_us": 1_000_001, "flag": True},
             {"msg_id": 94, "topic": JAW, "joints": _joints([9.0])}, rows[0], rows[0]]
    found = record_motion(spark, messages(spark, rows), str(tmp_path)).orderBy("sample_idx").collect()
    assert [(r.recording_id, r.sample_idx, r.stamp_us, r.tool_pose, r.jaw, r.brightness) for r in found] == [
        (1, k, at + 3, [float(k + 1), 2.0, 3.0, 0.0, 0.0, 0.0, 2.0], 0.5, 10.5) for k, at in enumerate((1_000_000, 1_200_000))]
    assert found[0].joint_velocity == [1.0] * 6 and all(map(math.isnan, found[1].joint_velocity))
    reasons = {r.msg_id: r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert reasons == {90: "joint_velocity: 0 values", 91: "jaw: no value", 33: "brightness: no value", 92: reasons[92]}
    assert reasons[92].startswith("tool_pose: TypeError")
    shapes = {c["name"]: c["shape"] for c in json.loads((tmp_path / "dataset" / "_manifest.json").read_text())["channels"]}
    assert shapes == {"tool_pose": [7], "joint_velocity": [6], "jaw": [], "brightness": []}


def test_own_functions_replace_the_given_ones(spark, tmp_path):
    channels = [Channel("height", ARM1_POSE, lambda m: m["pose"]["position"]["z"] / (m["msg_id"] - 20)), MOTION[3],
                Channel("dark", CAM_LEFT, lambda m: [brightness(m) < 50, m["recording_id"]], 2)]
    found = record_motion(spark, messages(spark, _tick(1, 1_000_000) + _tick(2, 1_200_000) + _tick(3, 1_400_000, shade=90)), str(tmp_path), channels)
    assert [tuple(r)[3:] for r in found.orderBy("sample_idx").collect()] == [(-0.3, 10.5, [1.0, 1.0]), (0.3, 90.5, [0.0, 1.0])]
