"""The message log: topics, time columns, payload kinds and validity.

Rows of ``topic_messages`` are delivered messages; a redelivered message
repeats its ``msg_id`` with every column equal, so copies collapse on
``msg_id``. Stamps are event times; switch messages have none and are placed
by ``received_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinesync.operators.sizing import BROADCAST_MAX_ROWS, at_most

CAM_LEFT = "/rig/cam_left/image_raw"
CAM_RIGHT = "/rig/cam_right/image_raw"
CAM_LEFT_RECT = "/rig/cam_left/image_rect"
ARM1_POSE = "/arm1/measured_cp"
ARM1_JOINTS = "/arm1/measured_js"
ARM2_POSE = "/arm2/measured_cp"
SWITCH = "/console/record"

# Bytes per pixel of every image encoding that converts to 8-bit BGR.
CHANNELS_PER_ENCODING = {"bgr8": 3, "rgb8": 3, "bgra8": 4, "rgba8": 4, "mono8": 1}

# How each message type names its payload column.
PAYLOAD_OF_TYPE = {
    "sensor_msgs/Image": "image",
    "geometry_msgs/PoseStamped": "pose",
    "sensor_msgs/JointState": "joints",
    "std_msgs/Bool": "flag",
}


def with_times(messages: DataFrame) -> DataFrame:
    """Add ``stamp_us`` and ``received_us``: microseconds since 1970 UTC."""
    return (messages.withColumn("stamp_us", F.unix_micros("stamp"))
            .withColumn("received_us", F.unix_micros("received_at")))


def payload_kind() -> Column:
    return (F.when(F.col("image").isNotNull(), "image")
            .when(F.col("pose").isNotNull(), "pose")
            .when(F.col("joints").isNotNull(), "joints")
            .when(F.col("flag").isNotNull(), "flag")
            .otherwise("none"))


def distinct(messages: DataFrame, *cols: str) -> DataFrame:
    """Project to ``cols`` (``msg_id`` is always kept) and keep one row per message.

    Projecting first keeps the de-duplication shuffle narrow.
    """
    keep = ["msg_id"] + [c for c in cols if c != "msg_id"]
    return messages.select(*keep).dropDuplicates(["msg_id"])


def distinct_in_place(messages: DataFrame) -> DataFrame:
    """One row per message with every column, for frames too heavy to shuffle.

    A narrow read finds the ids delivered more than once. All other rows pass through where they are read, and only
    copies are shuffled. With too many such ids to broadcast, all rows are.
    """
    repeated = messages.groupBy("msg_id").agg(F.count("*").alias("n")).where("n > 1").select("msg_id").checkpoint()
    if not at_most(repeated, BROADCAST_MAX_ROWS):
        return messages.dropDuplicates(["msg_id"])
    repeated = F.broadcast(repeated)
    once = messages.join(repeated, "msg_id", "left_anti")
    return once.unionByName(messages.join(repeated, "msg_id", "left_semi").dropDuplicates(["msg_id"]))


def channels_of(encoding: Column) -> Column:
    expr = None
    for enc, n in CHANNELS_PER_ENCODING.items():
        expr = F.when(encoding == enc, F.lit(n)) if expr is None else expr.when(encoding == enc, F.lit(n))
    return expr


def image_problem(image: Column) -> Column:
    """First failed image check (``encoding``, ``step``, ``length``), null when the frame is usable."""
    ch = channels_of(image["encoding"])
    return (F.when(ch.isNull(), F.lit("encoding"))
            .when(image["step"].isNull() | (image["step"] != image["width"].cast("long") * ch), F.lit("step"))
            .when(F.octet_length(image["data"]).isNull()
                  | (F.octet_length(image["data"]) != image["height"].cast("long") * image["step"]), F.lit("length")))


def message_problem(joint_width: int | None = 6) -> Column:
    """Why a message cannot feed a dataset channel; null when it can.

    Checks in order: the payload its type calls for is missing, then the image
    checks, then a joint state with other than ``joint_width`` positions.
    """
    payload_missing = F.lit(False)
    for msg_type, payload in PAYLOAD_OF_TYPE.items():
        payload_missing = F.when(F.col("msg_type") == msg_type, F.col(payload).isNull()).otherwise(payload_missing)
    expr = F.when(payload_missing, F.lit("payload"))
    expr = expr.when(F.col("image").isNotNull(), image_problem(F.col("image")))
    if joint_width is not None:
        expr = expr.when(F.col("joints").isNotNull() & (F.coalesce(F.size("joints.position"), F.lit(-1)) != joint_width),
                         F.lit("width"))
    return expr


def usable(messages: DataFrame, joint_width: int | None = 6) -> DataFrame:
    """Messages that pass every check of :func:`message_problem`."""
    return messages.where(message_problem(joint_width).isNull())


def topic_code(topics: Sequence[str]) -> Column:
    """0-based index of ``topic`` in ``topics`` (null when absent)."""
    return (F.array_position(F.array(*[F.lit(t) for t in topics]), F.col("topic")) - 1).cast("int")


def stamped_keys(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    """(recording_id, stamp_us, msg_id, tcode) of the stamped messages of ``topics``.

    Copies are not removed here; the ordered scans drop them, aggregating
    map-side before their range shuffle.
    """
    return (messages.where(F.col("topic").isin(list(topics)) & F.col("stamp").isNotNull())
            .select("recording_id", F.unix_micros("stamp").alias("stamp_us"), "msg_id",
                    topic_code(topics).alias("tcode")))


def topic_scan(messages: DataFrame, topics: Sequence[str] = (CAM_LEFT, ARM1_POSE, ARM1_JOINTS)) -> DataFrame:
    """One row per distinct message of ``topics`` with its times and payload kind."""
    rows = messages.where(F.col("topic").isin(list(topics))).select(
        "recording_id", "msg_id", "topic",
        F.unix_micros("stamp").alias("stamp_us"), F.unix_micros("received_at").alias("received_us"),
        payload_kind().alias("kind"))
    return rows.dropDuplicates(["msg_id"]).select("recording_id", "msg_id", "topic", "stamp_us", "received_us", "kind")


TOPIC_SCAN_SQL = """
SELECT DISTINCT recording_id, msg_id, topic,
       epoch_us(stamp) AS stamp_us, epoch_us(received_at) AS received_us,
       CASE WHEN image IS NOT NULL THEN 'image' WHEN pose IS NOT NULL THEN 'pose'
            WHEN joints IS NOT NULL THEN 'joints' WHEN flag IS NOT NULL THEN 'flag' ELSE 'none' END AS kind
FROM topic_messages
WHERE topic IN ('/rig/cam_left/image_raw', '/arm1/measured_cp', '/arm1/measured_js')
"""
