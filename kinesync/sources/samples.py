"""Stored dataset rows: one row per (recording_id, sample_idx).

A chunk written twice after a restart leaves exact copies; they collapse on
the key. Callers project first so the de-duplication shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["recording_id", "sample_idx"]
CHANNELS = ("camera_left_small", "arm1_cp", "arm1_jp")


def distinct_samples(stored: DataFrame, *cols: str) -> DataFrame:
    keep = KEY + [c for c in cols if c not in KEY]
    return stored.select(*keep).dropDuplicates(KEY)


def stamp_us(col: str = "stamp"):
    return F.unix_micros(col)
