"""Exported raw recordings read back into whole samples and appended to the stored dataset."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.functions.images import bmp_decode_udf
from kinesync.operators.numbering import dense_index
from kinesync.plans.csv_jobs import JOINT_FILE, POSE_FILE
from kinesync.plans.frames import FRAME_FILE_RE, resized
from kinesync.plans.record import append_samples
from kinesync.sources.files import holds_data, parse_indexed_lines
from kinesync.sources.samples import KEY, distinct_samples

SIZE = (8, 6)
PARTS = {"frame": "camera_left_small", "pose": "arm1_cp", "joints": "arm1_jp"}
COLUMNS = ["recording_id", "sample_idx", "source_idx", "stamp_us", *PARTS.values()]
SOURCE = ["recording_id", "source_idx"]


def exported_samples(export_lines: DataFrame, export_frames: DataFrame, size: tuple[int, int] = SIZE) -> DataFrame:
    """What an export holds for each recording and ``source_idx``: left frame (resized), arm pose and joints, null if lacking.

    Of several good lines for an index the last one counts, and of several valid frames the one with the greatest path.
    """
    def last_line(file_name: str, width: int, column: str) -> DataFrame:
        good, _ = parse_indexed_lines(export_lines, file_name, width, column, keep=("line_no", "line_id"))
        return (good.groupBy("recording_id", F.col("sample_idx").alias("source_idx"))
                .agg(F.max_by(column, F.struct("line_no", "line_id")).alias(column)))

    frames = (export_frames.where(F.regexp_extract("path", FRAME_FILE_RE, 2) == "left")
              .select("path", F.regexp_extract("path", FRAME_FILE_RE, 1).cast("long").alias("recording_id"),
                      F.regexp_extract("path", FRAME_FILE_RE, 3).cast("long").alias("source_idx"), bmp_decode_udf("content").alias("f"))
              .where("f.valid"))
    small = resized(F.col("f.bgr"), F.col("f.height"), F.col("f.width"), *size)
    frames = frames.select("path", *SOURCE, small.alias("data")).groupBy(*SOURCE).agg(F.max_by("data", "path").alias(PARTS["frame"]))
    return (frames.join(last_line(POSE_FILE, 16, PARTS["pose"]), SOURCE, "full")
            .join(last_line(JOINT_FILE, 6, PARTS["joints"]), SOURCE, "full"))


def store_samples(spark: SparkSession, stored: DataFrame, dataset_path: str) -> None:
    """Start a dataset at ``dataset_path`` from rows of stored samples, copies counted once."""
    rows = distinct_samples(stored, "stamp", *PARTS.values())
    rows = rows.select(*KEY, F.lit(None).cast("long").alias("source_idx"), F.unix_micros("stamp").alias("stamp_us"),
                       F.col("camera_left_small.data").alias("camera_left_small"), "arm1_cp", "arm1_jp")
    append_samples(spark, rows, dataset_path, "stored")


def import_raw(spark: SparkSession, export_lines: DataFrame, export_frames: DataFrame, dataset_path: str) -> DataFrame:
    """Append the export's whole samples to the dataset, after each recording's last one; return what was left out.

    The dataset keeps the index that a sample had in its export (``source_idx``). Indices of a recording that are there
    already are skipped, so the same export can be imported again without adding anything. The result lists incomplete
    indices: recording_id, source_idx and the ``missing`` parts.
    """
    found = exported_samples(export_lines, export_frames).checkpoint(eager=True)
    lacking = F.array_compact(F.array(*[F.when(F.col(column).isNull(), F.lit(part)) for part, column in PARTS.items()]))
    new = found.where(F.size(lacking) == 0)
    if holds_data(spark, dataset_path):
        known = spark.read.parquet(dataset_path).where("source_idx is not null").select(*SOURCE)
        new = new.join(known, SOURCE, "left_anti")
    if not new.isEmpty():
        places = dense_index(new.select(*SOURCE), ["recording_id"], ["source_idx"], "sample_idx", already_distinct=True)
        rows = new.join(places, SOURCE).withColumn("stamp_us", F.lit(None).cast("long")).select(*COLUMNS)
        append_samples(spark, rows, dataset_path, uuid.uuid4().hex)
    return found.select(*SOURCE, lacking.alias("missing")).where("size(missing) > 0")
