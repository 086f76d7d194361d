"""Datasets whose channels are made by the user's own functions from whole messages."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.functions.images import to_bgr
from kinesync.operators.align import DEPTH, SLOP_US, align_keys
from kinesync.plans.dataset import by_recording, write_manifest
from kinesync.plans.record import DATASET_PERIOD_US
from kinesync.sources import messages as msgs
from kinesync.sources.files import join_path, qualified

JAW = "/arm1/jaw/measured_js"


@dataclass(frozen=True)
class Channel:
    """A column of the dataset. ``function`` turns a message of ``topic``, a dict of its columns, into ``width`` numbers.

    Without a ``width`` the channel is a single number.
    """

    name: str
    topic: str
    function: Callable[[dict[str, Any]], Sequence[float] | float | None]
    width: int | None = None


def tool_pose(message: dict) -> list[float]:
    position, orientation = message["pose"]["position"], message["pose"]["orientation"]
    return [position[c] for c in "xyz"] + [orientation[c] for c in "xyzw"]


def jaw_angle(message: dict) -> float:
    """The only joint of the jaw; other numbers of joints are an error."""
    (angle,) = message["joints"]["position"]
    return angle


def brightness(message: dict) -> float | None:
    """The mean of all bytes of the frame in blue, green and red."""
    frame = to_bgr(*(message["image"][c] for c in ("data", "height", "width", "encoding", "step")))
    return float(np.frombuffer(frame, np.uint8).mean()) if frame else None


MOTION = (
    Channel("tool_pose", msgs.ARM1_POSE, tool_pose, 7),
    Channel("joint_velocity", msgs.ARM1_JOINTS, lambda m: m["joints"]["velocity"], 6),
    Channel("jaw", JAW, jaw_angle),
    Channel("brightness", msgs.CAM_LEFT, brightness),
)


def _value(channel: Channel, message: dict) -> tuple[list[float] | None, str | None]:
    """The channel's numbers, or why there are none."""
    try:
        found = channel.function(message)
        if found is None:
            return None, f"{channel.name}: no value"
        found = [found] if channel.width is None else list(found)
        if len(found) != (channel.width or 1):
            return None, f"{channel.name}: {len(found)} values"
        if any(x is None for x in found):
            return None, f"{channel.name}: a value is missing"
        return [float(x) for x in found], None
    except Exception as error:  # a user's function may fail in any way; only this message is set aside
        return None, f"{channel.name}: {type(error).__name__}: {error}"


def channel_values(messages: DataFrame, channels: Sequence[Channel] = MOTION) -> DataFrame:
    """Every stamped message of the channels' topics, once: recording_id, msg_id, topic, stamp, ``values`` and ``reason``.

    ``values`` has the numbers of each channel that reads the topic, in their order. ``reason`` tells why a message can't
    be used: the first channel function that failed or gave no value, a null, or another number of values.
    """
    of_topic = {t: [c for c in channels if c.topic == t] for t in dict.fromkeys(c.topic for c in channels)}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, reasons = [], []
            for i in range(batch.num_rows):  # one message at a time in memory, since frames can be large
                message = batch.slice(i, 1).to_pylist()[0]
                made = [_value(c, message) for c in of_topic[message["topic"]]]
                reason = next((r for _, r in made if r), None)
                values.append(None if reason else [v for v, _ in made])
                reasons.append(reason)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("recording_id", "msg_id", "topic", "stamp")],
                                              pa.array(values, pa.list_(pa.list_(pa.float64()))), pa.array(reasons, pa.string())],
                                             ["recording_id", "msg_id", "topic", "stamp", "values", "reason"])

    rows = messages.where(F.col("topic").isin(list(of_topic)) & F.col("stamp").isNotNull())
    return (rows.mapInArrow(apply, "recording_id long, msg_id long, topic string, stamp timestamp, values array<array<double>>, reason string")
            .dropDuplicates(["msg_id"]))


def motion_samples(values: DataFrame, channels: Sequence[Channel] = MOTION, period_us: int = DATASET_PERIOD_US,
                   slop_us: int = SLOP_US, depth: int = DEPTH) -> DataFrame:
    """Aligned, rate-limited and numbered samples of usable ``channel_values``, with a column for each channel."""
    good = values.where("reason is null")
    topics = list(dict.fromkeys(c.topic for c in channels))
    ids = [f"_id{k}" for k in range(len(topics))]
    rows = align_keys(msgs.stamped_keys(good, topics), len(topics), ids, slop_us, depth, period_us)
    for topic, id_col in zip(topics, ids):
        own = [c for c in channels if c.topic == topic]
        columns = [F.col("values")[k] if c.width else F.col("values")[k][0] for k, c in enumerate(own)]
        rows = rows.join(good.where(F.col("topic") == topic).select(F.col("msg_id").alias(id_col), *[v.alias(c.name) for v, c in zip(columns, own)]), id_col)
    return rows.select("recording_id", F.col("sample_no").alias("sample_idx"), "stamp_us", *[c.name for c in channels])


def record_motion(spark: SparkSession, messages: DataFrame, out_dir: str, channels: Sequence[Channel] = MOTION) -> DataFrame:
    """Write the dataset with its channels' shapes, and the messages set aside, under ``out_dir``; return it read back."""
    values = channel_values(messages, channels).checkpoint(eager=True)
    values.where("reason is not null").drop("values").write.parquet(join_path(out_dir, "rejects"))
    rows, path = motion_samples(values, channels), join_path(out_dir, "dataset")
    by_recording(rows).write.option("compression", "gzip").partitionBy("recording_id").parquet(path)
    write_manifest(qualified(spark, path), {c.name: ("float64", [c.width] if c.width else []) for c in channels})
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)
