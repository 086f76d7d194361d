"""Loading the raw log into a de-duplicated message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinesync.sources.files import holds_data
from kinesync.sources.messages import distinct_in_place


def write_message_table(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Append the messages not yet stored to the table at ``path``, one row per msg_id.

    Copies collapse on msg_id; messages already in the table are skipped with
    an anti-join on msg_id, so loading the same input again adds nothing. The
    table is partitioned by recording.
    """
    new = distinct_in_place(messages)
    if holds_data(spark, path):
        stored = spark.read.parquet(path).select("msg_id")
        new = new.join(stored, "msg_id", "left_anti").checkpoint(eager=True)
    new.write.mode("append").partitionBy("recording_id").parquet(path)
    return spark.read.parquet(path)
