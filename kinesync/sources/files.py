"""Named output files written from Spark tasks, and exported CSV lines read back.

Spark's own writers name files ``part-*``; the exports here need fixed names
(``r<id>/pose_data.csv``, ``r<id>/imgs/left/camera_l_00012.bmp``). Tasks write
them through ``pyarrow.fs``, so the same code works on local disks, HDFS or
object stores. Names and bytes are deterministic, so a retried task rewrites
the same file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_RE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN])$"
INT_RE = r"^[+-]?[0-9]+$"
RECORDING_RE = r"^.*/r([0-9]+)/"  # the innermost such folder: a root may hold others


def _filesystem(uri: str):
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that tasks write where Spark reads: without one, the default file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(target).toString()


def holds_data(spark: SparkSession, path: str) -> bool:
    """Whether a table's folder holds anything but markers and hidden files. Overwriting partitions leaves no marker."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(target) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(target))


def join_path(root: str, rel: str) -> str:
    return root.rstrip("/") + "/" + rel.lstrip("/")


def _attempt_suffix() -> str:
    from pyspark import TaskContext

    ctx = TaskContext.get()
    return f".tmp-{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else ".tmp-driver"


class _CommittedFile:
    """A file written under an attempt-specific name and moved into place when complete.

    A task attempt that dies midway leaves only its own temporary file, never
    a truncated target; the attempt that finishes replaces the target whole.
    """

    def __init__(self, fs, target: str):
        self.fs, self.target = fs, target
        self.tmp = target + _attempt_suffix()
        self.stream = fs.open_output_stream(self.tmp)

    def write(self, data: bytes) -> None:
        self.stream.write(data)

    def close(self) -> None:
        self.stream.close()
        self.fs.move(self.tmp, self.target)


WRITTEN = T.StructType([T.StructField("file", T.StringType()), T.StructField("lines", T.LongType())])


def write_text_files(rows: DataFrame, root: str, file_col: str, order_col: str, line_col: str) -> DataFrame:
    """Write each ``file_col`` value as one text file of its lines in ``order_col`` order.

    Rows of one file go to one task and are streamed into the file batch by
    batch, so memory stays bounded whatever the file size. Returns one row
    per file with its relative name and line count (lazy: runs on action).
    """
    root = qualified(rows.sparkSession, root)
    ordered = (rows.select(file_col, order_col, line_col).repartition(file_col)
               .sortWithinPartitions(file_col, order_col))

    def write(batches: Iterator[pa.RecordBatch]):
        fs, base = _filesystem(root)
        current, stream, count = None, None, 0
        done_files, done_counts = [], []
        for batch in batches:
            files = batch.column(file_col).to_pylist()
            lines = batch.column(line_col).to_pylist()
            for f, line in zip(files, lines):
                if f != current:
                    if stream is not None:
                        stream.close()
                        done_files.append(current)
                        done_counts.append(count)
                    current, count = f, 0
                    target = join_path(base, f)
                    fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    stream = _CommittedFile(fs, target)
                stream.write((line + "\n").encode("utf-8"))
                count += 1
        if stream is not None:
            stream.close()
            done_files.append(current)
            done_counts.append(count)
        yield pa.RecordBatch.from_pydict({"file": done_files, "lines": done_counts})

    return ordered.mapInArrow(write, WRITTEN)


def write_binary_files(rows: DataFrame, root: str, file_col: str, content_col: str) -> DataFrame:
    """Write each row's ``content_col`` bytes to ``root/file_col``; returns the names written."""
    root = qualified(rows.sparkSession, root)
    schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("bytes", T.LongType())])

    def write(batches: Iterator[pa.RecordBatch]):
        fs, base = _filesystem(root)
        made = set()
        for batch in batches:
            names = batch.column(file_col).to_pylist()
            blobs = batch.column(content_col).to_pylist()
            for name, blob in zip(names, blobs):
                target = join_path(base, name)
                parent = target.rsplit("/", 1)[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                out = _CommittedFile(fs, target)
                out.write(blob)
                out.close()
            yield pa.RecordBatch.from_pydict({"file": names, "bytes": [len(b) for b in blobs]}, schema=None)

    return rows.select(file_col, content_col).mapInArrow(write, schema)


def read_lines(spark, pattern: str) -> DataFrame:
    """Lines of text files as (path, text); the path is the file's full name."""
    return spark.read.text(pattern).select(F.input_file_name().alias("path"), F.col("value").alias("text"))


# -- exported CSV lines ---------------------------------------------------------

def clean_text() -> F.Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("text"), "\r$", "")


def parse_number(c: F.Column) -> F.Column:
    return F.when(F.lower(c) == "nan", F.lit(float("nan"))).otherwise(c.try_cast("double"))


def parse_indexed_lines(lines: DataFrame, file_name: str, n_values: int, values_col: str, keep: tuple[str, ...] = ()):
    """Good and rejected data lines of exported ``file_name`` files (header at line 0).

    Good lines also have the columns of ``lines`` named in ``keep``.

    A good line has 1 + ``n_values`` comma-separated fields: an integer index,
    then numbers (plain, exponent or nan). Blank lines are ignored. Returns
    (good: recording_id, sample_idx, values; rejects: path, line_no, reason).
    """
    rows = (lines.where(F.col("path").endswith("/" + file_name))
            .withColumn("recording_id", F.regexp_extract("path", RECORDING_RE, 1).try_cast("long"))
            .withColumn("line", clean_text()))
    data = rows.where((F.col("line_no") > 0) & (F.trim(F.col("line")) != ""))
    data = data.withColumn("f", F.split("line", ",", -1))
    values = F.slice("f", 2, n_values)
    reason = (F.when(F.size("f") != n_values + 1, F.lit("fields"))
              .when(~F.col("f")[0].rlike(INT_RE) | F.col("f")[0].try_cast("long").isNull(), F.lit("index"))
              .when(~F.forall(values, lambda x: x.rlike(NUMBER_RE)), F.lit("number")))
    data = data.withColumn("reason", reason)
    good = data.where(F.col("reason").isNull()).select(
        "recording_id", F.col("f")[0].try_cast("long").alias("sample_idx"),
        F.transform(values, parse_number).alias(values_col), *keep)
    rejects = data.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "text")
    return good, rejects


def parse_episode_lines(lines: DataFrame):
    """Good and rejected data lines of per-episode ``ee_csv.csv`` files (7 numbers, no index)."""
    rx = r"/r([0-9]+)/([^/]+)/ee_csv\.csv$"
    rows = (lines.where(F.col("path").rlike(rx))
            .withColumn("recording_id", F.regexp_extract("path", rx, 1).try_cast("long"))
            .withColumn("episode", F.regexp_extract("path", rx, 2))
            .withColumn("line", clean_text()))
    data = rows.where((F.col("line_no") > 0) & (F.trim(F.col("line")) != ""))
    data = data.withColumn("f", F.split("line", ",", -1))
    reason = (F.when(F.size("f") != 7, F.lit("fields"))
              .when(~F.forall("f", lambda x: x.rlike(NUMBER_RE)), F.lit("number")))
    data = data.withColumn("reason", reason)
    names = ["x", "y", "z", "qx", "qy", "qz", "qw"]
    good = data.where(F.col("reason").isNull()).select(
        "recording_id", "episode", (F.col("line_no") - 1).cast("long").alias("row"),
        *[parse_number(F.col("f")[i]).alias(n) for i, n in enumerate(names)])
    rejects = data.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "text")
    return good, rejects
