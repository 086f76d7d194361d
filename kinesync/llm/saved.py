"""Results that several later steps read are written once to the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinesync.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed and written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
