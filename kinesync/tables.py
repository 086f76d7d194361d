"""Declared schemas of the input tables and a reader that enforces them.

Schemas are fixed, never inferred: a column that changes type upstream fails
the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampType()

IMAGE_MSG = T.StructType([
    T.StructField("height", I), T.StructField("width", I), T.StructField("encoding", S),
    T.StructField("step", I), T.StructField("data", T.BinaryType()),
])
XYZ = T.StructType([T.StructField(n, D) for n in ("x", "y", "z")])
XYZW = T.StructType([T.StructField(n, D) for n in ("x", "y", "z", "w")])
POSE_MSG = T.StructType([T.StructField("position", XYZ), T.StructField("orientation", XYZW)])
JOINT_MSG = T.StructType([
    T.StructField("name", T.ArrayType(S)), T.StructField("position", T.ArrayType(D)),
    T.StructField("velocity", T.ArrayType(D)), T.StructField("effort", T.ArrayType(D)),
])
FRAME = T.StructType([
    T.StructField("height", I), T.StructField("width", I), T.StructField("encoding", S),
    T.StructField("data", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "topic_messages": T.StructType([
        T.StructField("msg_id", L), T.StructField("recording_id", L), T.StructField("topic", S),
        T.StructField("msg_type", S), T.StructField("seq", L), T.StructField("frame_id", S),
        T.StructField("stamp", TS), T.StructField("received_at", TS),
        T.StructField("image", IMAGE_MSG), T.StructField("pose", POSE_MSG),
        T.StructField("joints", JOINT_MSG), T.StructField("flag", T.BooleanType()),
    ]),
    "robot_recordings": T.StructType([
        T.StructField("recording_id", L), T.StructField("name", S), T.StructField("robot", S),
        T.StructField("config_name", S), T.StructField("output", S),
        T.StructField("started_at", TS), T.StructField("stopped_at", TS), T.StructField("notes", S),
    ]),
    "camera_calibrations": T.StructType([
        T.StructField("calib_id", L), T.StructField("robot", S), T.StructField("camera", S),
        T.StructField("valid_from", TS), T.StructField("width", I), T.StructField("height", I),
        T.StructField("fx", D), T.StructField("fy", D), T.StructField("cx", D), T.StructField("cy", D),
        T.StructField("dist", T.ArrayType(D)), T.StructField("hand_eye", T.ArrayType(D)),
    ]),
    "channel_specs": T.StructType([
        T.StructField("spec_id", L), T.StructField("config_name", S), T.StructField("position", I),
        T.StructField("channel", S), T.StructField("topic", S), T.StructField("msg_type", S),
        T.StructField("dtype", S), T.StructField("shape", T.ArrayType(I)),
        T.StructField("chunk_rows", I), T.StructField("compression", S),
        T.StructField("decoder", S), T.StructField("resize_to", T.ArrayType(I)),
    ]),
    "stored_samples": T.StructType([
        T.StructField("recording_id", L), T.StructField("sample_idx", L), T.StructField("stamp", TS),
        T.StructField("camera_left_small", FRAME),
        T.StructField("arm1_cp", T.ArrayType(D)), T.StructField("arm1_jp", T.ArrayType(D)),
    ]),
    "export_lines": T.StructType([
        T.StructField("line_id", L), T.StructField("path", S), T.StructField("line_no", I),
        T.StructField("text", S),
    ]),
    "export_frames": T.StructType([
        T.StructField("path", S), T.StructField("modified_at", TS), T.StructField("length", L),
        T.StructField("content", T.BinaryType()),
    ]),
    "run_headers": T.StructType([
        T.StructField("msg_id", L), T.StructField("recording_id", L), T.StructField("topic", S),
        T.StructField("stamp", TS), T.StructField("received_at", TS),
    ]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).topic_messages``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
