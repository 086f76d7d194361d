"""Select documents that resemble a target text collection, by importance resampling.

Two generative models over hashed one- and two-word runs, one of the target and one of all texts, give each document
a log weight: how much likelier the target model makes it. Adding Gumbel noise and taking the highest values draws
documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.saved import saved
from kinesync.llm.textblocks import hashed_runs, hashed_words, mix, row_blocks, text_bytes

PRIOR_RUNS = 50


def _runs(rows: pa.RecordBatch, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bucket of every run, row of every run)``."""
    words, first = hashed_words(*text_bytes(rows.column("text")), lower=True)
    pairs, pair_first = hashed_runs(words, first, 2)
    every = np.concatenate((words, mix(pairs, 9)))
    row = np.concatenate([np.repeat(np.arange(rows.num_rows), np.diff(f)) for f in (first, pair_first)])
    return (every % np.uint64(buckets)).astype(np.int64), row


def fit_ratio(documents: DataFrame, target: DataFrame, buckets: int = 1 << 16, max_target: int = 50_000) -> np.ndarray:
    """For each bucket, the log of its share in the target's texts over its share in all texts.

    All documents are counted. ``target`` names its documents by ``doc_id``; at most ``max_target`` of them, chosen by
    hash, describe it. With an empty target, every ratio is 0.
    """
    chosen = (target.where("doc_id is not null").select(F.col("doc_id").alias("target")).distinct()
              .orderBy(F.xxhash64("target"), "target").limit(max_target))
    marked = (documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("target"), "left")
              .select("text", F.col("target").isNotNull().alias("wanted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                bucket, row = _runs(rows, buckets)
                wanted = rows.column("wanted").to_numpy(zero_copy_only=False)
                counts[0] += np.bincount(bucket, minlength=buckets)
                counts[1] += np.bincount(bucket[wanted[row]], minlength=buckets)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(c[used]) for c in counts]], ["bucket", "all", "wanted"])

    found = (marked.mapInArrow(run, "bucket long, all long, wanted long").groupBy("bucket")
             .agg(F.sum("all").alias("all"), F.sum("wanted").alias("wanted")).toPandas())
    shares = np.zeros((2, buckets))
    shares[:, found["bucket"]] = found[["all", "wanted"]].to_numpy().T
    if not shares[1].sum():
        return np.zeros(buckets)
    prior = (shares[0] + 1e-3) / (shares[0] + 1e-3).sum()
    shares += PRIOR_RUNS * prior  # runs that the target lacks aren't impossible in it
    shares /= shares.sum(axis=1, keepdims=True)
    return np.log(shares[1]) - np.log(shares[0])


def resample(documents: DataFrame, ratio: np.ndarray, share: float, seed: int = 0) -> DataFrame:
    """``doc_id``, ``log_weight``, ``draw`` (the weight with noise) and ``kept``: whether it is among the best ``share``.

    The noise depends on the id and ``seed`` alone, so a rerun draws the same documents. A text without words weighs
    nothing: its ``log_weight`` and ``draw`` are null and it isn't kept. Equal draws are kept or left together.
    """
    buckets = len(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                bucket, row = _runs(rows, buckets)
                weight = np.bincount(row, ratio[bucket], rows.num_rows)
                ids = rows.column("doc_id").fill_null(-1).to_numpy().astype(np.uint64)
                uniform = ((mix(ids, 1000 + seed) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
                blank = np.bincount(row, minlength=rows.num_rows) == 0
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(weight, mask=blank), pa.array(weight - np.log(-np.log(uniform)), mask=blank)],
                    ["doc_id", "log_weight", "draw"])

    drawn = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInArrow(run, "doc_id long, log_weight double, draw double"))
    return drawn.withColumn("kept", F.coalesce(F.col("draw") >= F.lit(_nth_highest(drawn, "draw", share)), F.lit(False)))


def _nth_highest(df: DataFrame, column: str, share: float, bins: int = 1024) -> float:
    """The value that the highest ``share`` of a column's values reach. Each pass keeps the one of ``bins`` that holds it."""
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    left = round(share * n)
    if not left:
        return float("inf")
    while low < high:
        inside = df.where(F.col(column).between(low, high))
        place = F.least(F.floor((F.col(column) - low) / F.lit((high - low) / bins)), F.lit(bins - 1))
        for found in sorted(inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                            .collect(), reverse=True):
            if found["n"] >= left:
                break
            left -= found["n"]
        if (found["low"], found["high"]) == (low, high):
            break
        low, high = found["low"], found["high"]
        if found["n"] == left:
            break
    return low
