"""Size checks before broadcasting a join side.

A side is broadcast only when a bounded count shows it holds at most
``max_rows`` rows; the count stops reading after ``max_rows + 1`` rows, so
checking a large table costs little. Beyond the bound the plain join is left
to Spark, which shuffles both sides (and splits skewed partitions under
adaptive execution).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 100_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if at_most(df, max_rows) else df
