"""The arm's pose at the very time of each frame, interpolated between the pose messages around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinesync.functions.geometry import as_array, named, quat_to_matrix, stage
from kinesync.operators.neighbours import with_neighbours
from kinesync.sources import messages as msgs

MAX_GAP_US = 50_000
AXES = ["x", "y", "z", "w"]


def unit_poses(messages: DataFrame, topic: str) -> DataFrame:
    """Stamped poses of ``topic`` with finite values as ``value``: position, and orientation scaled to unit length."""
    part = lambda p, c: F.col(f"pose.{p}.{c}")
    values = [part("position", c) for c in AXES[:3]] + [part("orientation", c) for c in AXES]
    largest = F.greatest(*[F.abs(part("orientation", c)) for c in AXES])
    finite = [v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")) for v in values]
    rows = messages.where((F.col("topic") == topic) & F.col("stamp").isNotNull())
    for f in finite:
        rows = rows.where(f)
    rows = rows.where(largest > 0).select("recording_id", F.unix_micros("stamp").alias("stamp_us"), "msg_id",
                                          *[v.alias(f"_p{i}") for i, v in enumerate(values[:3])],
                                          *[(v / largest).alias(f"_q{i}") for i, v in enumerate(values[3:])])
    q = named("_q", 4)
    length = F.sqrt(sum((x * x for x in q[1:]), q[0] * q[0]))
    return rows.select("recording_id", "stamp_us", "msg_id", F.struct(
        *[F.col(f"_p{i}").alias(f"p{i}") for i in range(3)], *[(x / length).alias(f"q{i}") for i, x in enumerate(q)]).alias("value"))


def with_pose_between(df: DataFrame, before: Column, after: Column, share: Column, out_col: str) -> DataFrame:
    """Add ``out_col``: the row-major 4x4 pose at ``share`` (0 to 1) of the way between two unit poses.

    The position moves on a straight line. The orientation turns at constant speed, the shorter way.
    """
    df = stage(df, {"_t": share, **{f"_a{i}": before[f"q{i}"] for i in range(4)}, **{f"_b{i}": after[f"q{i}"] for i in range(4)},
                    **{f"_m{i}": before[f"p{i}"] + share * (after[f"p{i}"] - before[f"p{i}"]) for i in range(3)}})
    a, b, t = named("_a", 4), named("_b", 4), F.col("_t")
    dot = sum((x * y for x, y in zip(a[1:], b[1:])), a[0] * b[0])
    df = stage(df, {"_sign": F.when(dot < 0, -1.0).otherwise(1.0)})
    sign = F.col("_sign")
    norm = lambda x: F.sqrt(sum((v * v for v in x[1:]), x[0] * x[0]))
    # Half the turn: exact for very small and for right angles, unlike the arc cosine.
    df = stage(df, {"_half": 2 * F.atan2(norm([x - sign * y for x, y in zip(a, b)]), norm([x + sign * y for x, y in zip(a, b)]))})
    half = F.col("_half")
    small = half < 1e-9
    df = stage(df, {"_wa": F.when(small, 1 - t).otherwise(F.sin((1 - t) * half) / F.sin(half)),
                    "_wb": sign * F.when(small, t).otherwise(F.sin(t * half) / F.sin(half))})
    df = stage(df, {f"_r{i}": F.col("_wa") * x + F.col("_wb") * y for i, (x, y) in enumerate(zip(a, b))})
    position = F.struct(*[F.col(f"_m{i}").alias(c) for i, c in enumerate(AXES[:3])])
    orientation = F.struct(*[F.col(f"_r{i}").alias(c) for i, c in enumerate(AXES)])
    df = df.withColumn(out_col, as_array(quat_to_matrix(position, orientation)))
    return df.drop("_t", "_sign", "_half", "_wa", "_wb", *[f"_{k}{i}" for k in "abr" for i in range(4)], *[f"_m{i}" for i in range(3)])


def frame_pose_interpolate(messages: DataFrame, frame_topic: str = msgs.CAM_LEFT, pose_topic: str = msgs.ARM1_POSE,
                           max_gap_us: int = MAX_GAP_US) -> DataFrame:
    """The arm pose at the time of every stamped frame: recording_id, msg_id, stamp_us, gap_us, arm1_cp.

    ``gap_us`` is the time between the two poses around the frame, 0 if one has the frame's own stamp, and null if
    there is no pose on one side. Poses at least ``max_gap_us`` apart are too far to interpolate: ``arm1_cp`` is null.
    """
    frames = (messages.where((F.col("topic") == frame_topic) & F.col("stamp").isNotNull())
              .select("recording_id", F.unix_micros("stamp").alias("stamp_us"), "msg_id").dropDuplicates(["msg_id"]))
    rows = with_neighbours(frames, unit_poses(messages, pose_topic), "recording_id")
    same = F.col("before.stamp_us") == F.col("stamp_us")
    gap = F.when(same, F.lit(0)).otherwise(F.col("after.stamp_us") - F.col("before.stamp_us"))
    rows = rows.select("recording_id", "msg_id", "stamp_us", gap.cast("long").alias("gap_us"), F.col("before.value").alias("_from"),
                       F.when(same, F.col("before.value")).otherwise(F.col("after.value")).alias("_to"),
                       F.when(same, 0.0).otherwise((F.col("stamp_us") - F.col("before.stamp_us")) / gap).alias("_share"))
    rows = with_pose_between(rows, F.col("_from"), F.col("_to"), F.col("_share"), "_pose")
    return rows.select("recording_id", "msg_id", "stamp_us", "gap_us", F.when(F.col("gap_us") < max_gap_us, F.col("_pose")).alias("arm1_cp"))
