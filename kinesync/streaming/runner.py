"""Running stream jobs to the end of the available input, with restarts.

A ``StreamJob`` owns a work folder: ``checkpoint/<sink>`` for progress and
state, ``control`` for end-of-input markers and ``out/<sink>`` for results.
``run()`` processes all input available now and stops; calling it again
later resumes from the checkpoint, so a stopped job restarts without loss or
duplicates. ``finish()`` signals end of input and runs until every buffer is
flushed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kinesync.session import prepare
from kinesync.streaming.source import Feed, write_end_marker
from kinesync.tables import SCHEMAS

Sink = Callable[[DataFrame, str, str], object]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large per-recording state in RocksDB and checkpoint only its changes, unless the session chose.

    With changelog checkpointing a micro-batch uploads the keys it changed
    instead of a snapshot of all state.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    if changelog not in spark.conf.getAll:
        spark.conf.set(changelog, "true")


def parquet_sink(partition_cols: tuple[str, ...] = ()) -> Sink:
    """Append rows to a Parquet table; the file sink's log makes each batch land exactly once."""

    def start(df: DataFrame, path: str, checkpoint: str):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint))
        if partition_cols:
            w = w.partitionBy(*partition_cols)
        return w

    return start


def batch_sink(fn: Callable[[DataFrame, int], None]) -> Sink:
    """Hand each micro-batch to ``fn(df, batch_id)``; ``fn`` must be idempotent per batch id."""

    def start(df: DataFrame, path: str, checkpoint: str):
        return (df.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
                .foreachBatch(fn))

    return start


class StreamJob:
    """A set of streaming queries over one message log, run in availableNow steps."""

    def __init__(self, spark: SparkSession, log_dir: str, work_dir: str,
                 build: Callable[[Feed], dict[str, tuple[DataFrame, Sink]]],
                 max_files_per_trigger: int | None = 1, on_finish: Callable[["StreamJob"], None] | None = None,
                 table: str = "topic_messages"):
        prepare(spark)
        use_rocksdb_state(spark)
        self.spark = spark
        self.log_dir = log_dir
        self.work = work_dir.rstrip("/")
        self.control = f"{self.work}/control"
        self.build = build
        self.max_files = max_files_per_trigger
        self.on_finish = on_finish
        self.table = table
        self._markers = 0
        # An empty file makes the control folder exist on any file system.
        spark.createDataFrame([], SCHEMAS["topic_messages"]).write.mode("ignore").parquet(f"{self.control}/start")

    def out(self, name: str) -> str:
        return f"{self.work}/out/{name}"

    def run(self) -> None:
        """Process everything available now, then stop."""
        feed = Feed(self.spark, self.log_dir, self.control, self.max_files, self.table)
        queries = []
        for name, (df, sink) in self.build(feed).items():
            writer = sink(df, self.out(name), f"{self.work}/checkpoint/{name}")
            queries.append(writer.trigger(availableNow=True).start())
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def finish(self) -> None:
        """Signal end of input and flush every buffer.

        The run that reads the marker moves the watermark; Spark then runs one
        more batch without data, which fires every timer and releases the
        state. Where those batches are switched off, a second marker forces it.
        """
        write_end_marker(self.spark, self.control, "end-watermark")
        self.run()
        if self.spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", "true").lower() != "true":
            write_end_marker(self.spark, self.control, "end-flush")
            self.run()
        if self.on_finish is not None:
            self.on_finish(self)
