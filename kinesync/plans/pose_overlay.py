"""Exported frames with the instrument's place marked, to check calibrations by eye."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinesync.functions.images import bmp_decode_udf, bmp_encode_udf
from kinesync.operators.asof import calibration_at
from kinesync.operators.sizing import broadcast_if_small
from kinesync.plans.csv_jobs import pose_csv_scan
from kinesync.plans.frames import FRAME_FILE_RE
from kinesync.plans.geometry_jobs import with_origin_pixel
from kinesync.sources.files import write_binary_files

RED = (0, 0, 255)


@F.pandas_udf(T.BinaryType())
def mark_pixels_udf(bgr: pd.Series, width: pd.Series, places: pd.Series) -> pd.Series:
    """Row-major BGR bytes with the pixel of each (row, column) in ``places`` red."""
    out = []
    for data, w, marks in zip(bgr, width, places):
        pixels = np.frombuffer(data, np.uint8).reshape(-1, 3).copy()
        pixels[[m["row"] * w + m["column"] for m in marks]] = RED
        out.append(pixels.tobytes())
    return pd.Series(out, dtype=object)


def instrument_pixels(export_lines: DataFrame, recordings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """For each recording and index with pose lines: their number, and the pixels with the sensor's size and how many poses fall there."""
    poses, _ = pose_csv_scan(export_lines)
    rows = poses.join(recordings.select("recording_id", "robot", F.unix_micros("started_at").alias("start_us")), "recording_id", "left")
    rows = with_origin_pixel(calibration_at(rows, calibrations, "robot", "start_us", more=("width", "height")), "pose")
    same = rows.groupBy("recording_id", "sample_idx", "u", "v", "width", "height").agg(F.count("*").alias("n"))
    return same.groupBy("recording_id", "sample_idx").agg(F.sum("n").alias("poses"), F.collect_list(F.struct("u", "v", "width", "height", "n")).alias("pixels"))


def marked_frames(export_frames: DataFrame, export_lines: DataFrame, recordings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Every valid left frame with a pose of its index: path, recording_id, sample_idx, poses, visible, height, width, marked.

    Calibrations refer to the full sensor, frames are smaller: a mark falls on the frame's pixel that covers its place.
    ``visible`` counts the poses whose mark lies in the frame, and ``marked`` holds the pixels with those marks in red.
    """
    frames = export_frames.where(F.regexp_extract("path", FRAME_FILE_RE, 2) == "left").select(
        "path", F.regexp_extract("path", FRAME_FILE_RE, 1).cast("long").alias("recording_id"),
        F.regexp_extract("path", FRAME_FILE_RE, 3).cast("long").alias("sample_idx"), "content")
    rows = frames.join(broadcast_if_small(instrument_pixels(export_lines, recordings, calibrations)), ["recording_id", "sample_idx"])
    rows = rows.withColumn("frame", bmp_decode_udf("content")).where("frame.valid").drop("content")
    scaled = lambda x, size, full: F.floor((x + 0.5) * F.col(f"frame.{size}") / full)
    places = F.transform("pixels", lambda p: F.struct(scaled(p["v"], "height", p["height"]).alias("row"),
                                                      scaled(p["u"], "width", p["width"]).alias("column"), p["n"].alias("n")))
    inside = F.filter(places, lambda p: (p["row"] >= 0) & (p["row"] < F.col("frame.height")) & (p["column"] >= 0) & (p["column"] < F.col("frame.width")))
    rows = rows.withColumn("places", inside)
    return rows.select("path", "recording_id", "sample_idx", "poses", F.aggregate("places", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("visible"),
                       F.col("frame.height").alias("height"), F.col("frame.width").alias("width"),
                       mark_pixels_udf(F.col("frame.bgr"), F.col("frame.width"), F.col("places")).alias("marked"))


def pose_overlay(spark: SparkSession, export_frames: DataFrame, export_lines: DataFrame, recordings: DataFrame, calibrations: DataFrame,
                 out_dir: str) -> DataFrame:
    """Write each marked frame as an image under ``out_dir``, and return the frames with the image's name in ``file``.

    Names follow the exported ones, with a few letters for the exported path, since several exports can hold a frame.
    """
    rows = marked_frames(export_frames, export_lines, recordings, calibrations).withColumn(
        "file", F.format_string("r%d/imgs/left/camera_l_%05d_%s.bmp", "recording_id", "sample_idx", F.substring(F.sha2("path", 256), 1, 12)))
    rows = rows.checkpoint(eager=True)
    write_binary_files(rows.select("file", bmp_encode_udf("marked", "height", "width").alias("content")), out_dir, "file", "content").count()
    return rows
