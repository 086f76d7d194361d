"""One dataset for each recording, in a folder of its own that no other recording can take."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.plans.dataset import manifest
from kinesync.plans.record import record_dataset
from kinesync.plans.recordings import recording_folders
from kinesync.sources.files import _filesystem, join_path, qualified, write_binary_files

PART_SAMPLES = 2_000
LONGEST_NAME = 180


def safe_name(folder: str) -> str:
    """A file name for any folder name: bytes other than letters, digits, blanks and ``.-_`` as %XX, also a first dot or underscore.

    Very long names are cut and end in a hash. Different names stay different.
    """
    plain = re.sub(rb"[^A-Za-z0-9 ._-]|^[._]|[. ]$", lambda m: b"%%%02X" % m[0][0], folder.encode()).decode()
    return plain if len(plain) <= LONGEST_NAME else f"{plain[:LONGEST_NAME - 33]}%{sha256(folder.encode()).hexdigest()[:32]}"


def claim(fs, path: str, owner: str) -> bool:
    """Take ``path`` for ``owner``: a file that names the first one to ask. Asking again is safe, as after a lost task.

    On a local or shared disk the file appears whole or not at all, and only once. Other stores first look, then write.
    """
    from pyarrow import fs as pafs

    if fs.get_file_info(path).type == pafs.FileType.NotFound:
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        own = f"{path}.{uuid.uuid4().hex}" if isinstance(fs, pafs.LocalFileSystem) else path
        with fs.open_output_stream(own) as out:
            out.write(owner.encode())
        if own != path:
            try:
                os.link(own, path)
            except FileExistsError:
                pass
            os.remove(own)
    with fs.open_input_stream(path) as held:
        return held.read().decode() == owner


def _claim_folders(root: str, run: str, overwrite: bool):
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(root)
        for batch in batches:
            names = [safe_name(f) for f in batch.column("folder").to_pylist()]
            # Folders that differ only in case clash, so that they can move to systems that don't tell them apart.
            keys = [safe_name(f.lower()) for f in batch.column("folder").to_pylist()]
            owners = [f"{run} {i}" for i in batch.column("recording_id").to_pylist()]
            mine = [claim(fs, join_path(base, f"_taken/{k}"), o) or overwrite for k, o in zip(keys, owners)]
            yield pa.RecordBatch.from_arrays([batch.column("recording_id"), pa.array(names, pa.string()), pa.array(mine, pa.bool_())], ["recording_id", "directory", "mine"])

    return take


def _part_file(run: str):
    """One Parquet file of a recording's samples as a row: its name and bytes."""

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("sample_idx")
        name = f"{rows['directory'][0].as_py()}/part-{run}-{rows['sample_idx'][0].as_py():012d}.parquet"
        sink = pa.BufferOutputStream()
        pq.write_table(rows.drop_columns(["directory"]), sink, compression="gzip")
        return pa.table({"file": [name], "content": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

    return pack


def recording_datasets(spark: SparkSession, messages: DataFrame, recordings: DataFrame, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Write every recording's aligned samples as a dataset of its own under ``out_dir``; tell what each folder holds.

    Only recordings with samples count. A recording whose folder is taken, by an earlier run or by a recording that
    started before it, is refused and writes nothing. With ``overwrite`` none is refused: the folder's new samples
    replace its old ones (their files stay, but the folder's manifest no longer names them), and recordings that share a
    folder share its dataset. Each dataset has a ``_manifest.json`` with its conventions, channels and current files.

    Returns recording_id, folder, status, samples, first_stamp_us and last_stamp_us, as read back from the folder.
    """
    root, run = qualified(spark, out_dir), uuid.uuid4().hex
    rows = record_dataset(messages).checkpoint(eager=True)
    kept = recordings.join(rows.select("recording_id").distinct(), "recording_id", "left_semi")
    plan = recording_folders(kept, overwrite).checkpoint(eager=True)
    taken = (plan.where("status = 'created'").select("recording_id", "folder").repartition("recording_id")
             .mapInArrow(_claim_folders(root, run, overwrite), "recording_id long, directory string, mine boolean").checkpoint(eager=True).where("mine"))

    part = F.floor(F.col("sample_idx") / PART_SAMPLES)
    files = (rows.join(taken.select("recording_id", "directory"), "recording_id")
             .groupBy("recording_id", part.alias("part")).applyInArrow(_part_file(run), "file string, content binary"))
    write_binary_files(files, root, "file", "content").count()
    about = json.dumps(manifest() | {"files": f"part-{run}-*.parquet"}, indent=2)
    notes = taken.select("directory").distinct().select(F.concat("directory", F.lit("/_manifest.json")).alias("file"), F.lit(about.encode()).alias("content"))
    written = write_binary_files(notes, root, "file", "content").count()

    out = plan.join(taken, "recording_id", "left").withColumn("status", F.when(F.col("mine"), "created").otherwise("refused"))
    if not written:
        return out.select("recording_id", "folder", "status", F.lit(0).cast("long").alias("samples"), *[F.lit(None).cast("long").alias(c) for c in ("first_stamp_us", "last_stamp_us")])
    # A read by pattern names files with their folder, so that each recording is read from its own.
    back = spark.read.schema(rows.schema).parquet(f"{root}/*/part-{run}-*.parquet").groupBy("recording_id").agg(
        F.count("*").alias("samples"), F.min("stamp_us").alias("first_stamp_us"), F.max("stamp_us").alias("last_stamp_us"))
    return (out.join(back, "recording_id", "left")
            .select("recording_id", "folder", "status", F.coalesce("samples", F.lit(0)).alias("samples"), "first_stamp_us", "last_stamp_us"))


def read_recording(spark: SparkSession, out_dir: str, folder: str) -> DataFrame:
    """The dataset in one recording's folder."""
    root = join_path(qualified(spark, out_dir), safe_name(folder))
    fs, base = _filesystem(root)
    with fs.open_input_stream(join_path(base, "_manifest.json")) as about:
        files = json.loads(about.read())["files"]
    return spark.read.parquet(f"{root}/{files}")
