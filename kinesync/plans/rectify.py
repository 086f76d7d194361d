"""Raw camera frames without lens distortion, for recordings that lack the rectified topic."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinesync.functions.geometry import dist_terms
from kinesync.operators.asof import calibration_at
from kinesync.operators.sizing import broadcast_if_small
from kinesync.plans.frames import bgr_columns
from kinesync.sources import messages as msgs

CAMERA_TOPICS = {"cam_left": msgs.CAM_LEFT, "cam_right": msgs.CAM_RIGHT}


def source_places(height: int, width: int, lens) -> tuple[np.ndarray, np.ndarray]:
    """(columns, rows) in the raw frame that each pixel of the rectified one shows, as height x width arrays.

    ``lens`` holds the sensor's width and height, fx, fy, cx, cy and the terms k1, k2, p1, p2, k3. Frames can be
    smaller than the sensor; pixel centres lie at whole numbers on both.
    """
    full_w, full_h, fx, fy, cx, cy, k1, k2, p1, p2, k3 = lens
    x = (((np.arange(width) + 0.5) * full_w / width - 0.5 - cx) / fx)[None, :]
    y = (((np.arange(height) + 0.5) * full_h / height - 0.5 - cy) / fy)[:, None]
    r2 = x * x + y * y
    radial = 1 + r2 * (k1 + r2 * (k2 + r2 * k3))
    u = fx * (x * radial + 2 * p1 * x * y + p2 * (r2 + 2 * x * x)) + cx
    v = fy * (y * radial + p1 * (r2 + 2 * y * y) + 2 * p2 * x * y) + cy
    return (u + 0.5) * width / full_w - 0.5, (v + 0.5) * height / full_h - 0.5


class Lens:
    """The pixels and weights that blend into each pixel of a rectified frame, worked out once for many frames."""

    def __init__(self, height: int, width: int, lens):
        columns, rows = source_places(height, width, lens)
        # Places beyond the black border are all alike; clipping keeps huge ones within whole numbers.
        columns, rows = np.clip(np.nan_to_num(columns, nan=-1), -1, width), np.clip(np.nan_to_num(rows, nan=-1), -1, height)
        left, top = np.floor(columns).astype(np.int64), np.floor(rows).astype(np.int64)
        right_share, lower_share = columns - left, rows - top
        self.shape = (height, width)
        self.corners = []
        for dy, dx in ((0, 0), (0, 1), (1, 0), (1, 1)):
            weight = (lower_share if dy else 1 - lower_share) * (right_share if dx else 1 - right_share)
            # One black pixel surrounds the frame, two at its far sides.
            self.corners.append((top + dy + 1, left + dx + 1, weight[:, :, None]))

    def rectify(self, bgr: bytes) -> bytes:
        frame = np.pad(np.frombuffer(bgr, np.uint8).reshape(*self.shape, 3), ((1, 2), (1, 2), (0, 0)))
        blend = sum(frame[rows, columns] * weight for rows, columns, weight in self.corners)
        return np.floor(blend + 0.5).astype(np.uint8).tobytes()


@F.pandas_udf(T.BinaryType())
def rectify_udf(bgr: pd.Series, height: pd.Series, width: pd.Series, lens: pd.Series) -> pd.Series:
    """Frames without distortion; ``lens`` as in :func:`source_places`. Frames without distortion terms stay as they are."""
    out, known, lens_of_frames = [], None, None
    for data, h, w, terms in zip(bgr, height, width, lens):
        if data is None or terms is None or np.isnan(np.asarray(terms, float)).any():
            out.append(None)
        elif not any(terms[6:]) or not len(data):
            out.append(data)
        else:
            key = (int(h), int(w), tuple(terms))
            if key != known:
                known, lens_of_frames = key, Lens(*key)
            out.append(lens_of_frames.rectify(data))
    return pd.Series(out, dtype=object)


def frame_rectify(messages: DataFrame, recordings: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Every stamped, convertible raw frame rectified: recording_id, msg_id, topic, stamp, calib_id, height, width, data.

    The calibration is the one in force for the frame's robot and camera at its stamp; without one, calib_id and data
    are null.
    """
    raw = messages.where(F.col("topic").isin(list(CAMERA_TOPICS.values())) & F.col("stamp").isNotNull() & F.col("image").isNotNull())
    rows = msgs.distinct_in_place(raw.select("recording_id", "msg_id", "topic", "stamp", "image"))
    rows = rows.select("recording_id", "msg_id", "topic", "stamp", *bgr_columns()).where("ok")
    rows = rows.join(broadcast_if_small(recordings.select("recording_id", "robot")), "recording_id", "left")
    rows = rows.withColumn("stamp_us", F.unix_micros("stamp"))
    parts = [calibration_at(rows.where(F.col("topic") == topic), calibrations, "robot", "stamp_us", camera, prefix="c_", more=("width", "height"))
             for camera, topic in CAMERA_TOPICS.items()]
    rows = parts[0].unionByName(parts[1])
    terms = [F.col(f"c_{c}").cast("double") for c in ("width", "height", "fx", "fy", "cx", "cy")]
    lens = F.when(F.col("c_calib_id").isNotNull(), F.array(*terms, *dist_terms(F.col("c_dist"))))
    return rows.select("recording_id", "msg_id", "topic", "stamp", F.col("c_calib_id").alias("calib_id"), "height", "width",
                       rectify_udf("bgr", "height", "width", lens).alias("data"))


def write_rectified(spark: SparkSession, messages: DataFrame, recordings: DataFrame, calibrations: DataFrame, out_dir: str) -> DataFrame:
    """Write the rectified frames as a table at ``out_dir``/frames, where exports find them by stamp, and read it back."""
    path = f"{out_dir.rstrip('/')}/frames"
    frame_rectify(messages, recordings, calibrations).write.parquet(path)
    return spark.read.parquet(path)
