"""Pack tokenised documents into as few fixed-length training sequences as possible.

How pieces fit depends only on their lengths, so the layout is computed from a count for each length: at most
``capacity`` numbers, however many documents there are. Pieces above a third of a sequence are matched first, at most
two to a sequence, each with the fullest one that still takes it; shorter pieces then fill the tightest gaps. The
result is a list of ranges: so many pieces of one length go to so many sequences, at one offset. Each piece finds its
place from its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinesync.llm.saved import saved
from kinesync.llm.textblocks import row_blocks

#: Words, numbers, runs of other characters and white space: how the vocabulary's texts were cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ids of the vocabulary's markers, which count as one token also where a text holds their string.
MARKERS = {"<|endoftext|>": 50256}


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=MARKERS)


def token_pieces(documents: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """The token ids of every text, then ``end_id``, cut into pieces of at most ``capacity``.

    ``vocabulary`` is a file of byte-pair ranks that every executor can read. Only longer documents are cut, into
    full pieces after a first one with the rest. Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). A null or empty text is the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(_encoding(vocabulary).encode, allowed_special="all")
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                out = []
                for i, text in enumerate(rows.column("text").to_pylist()):
                    ids = np.array(encode(text or "") + [end_id], "<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                    out += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row, *columns = map(list, zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)),
                     *[pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))]],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary"))


def plan_layout(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as ``(length, first number, per sequence, first sequence, offset)``.

    From ``first number`` on, pieces of that length fill consecutive sequences from ``first sequence``, so many to
    each, starting at ``offset``. Longest first, always into the smallest gap that takes a piece.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    out, used = [], 0
    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        gap = length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            each = min(gap, capacity) // length
            if gap > capacity:
                first, n, gap = used, -(-left // each), capacity
                used += n
            else:
                first, n = gaps[gap].pop()
            full, rest = min(n, left // each), left % each if left // each < n else 0
            out.append((length, number, each, first, capacity - gap))
            for begin, many, items in ((first, full, each), (first + full, int(rest > 0), rest), (first + full + int(rest > 0), n - full - int(rest > 0), 0)):
                if many and gap > items * length:
                    gaps[gap - items * length].append((begin, many))
            number += full * each + rest
            left -= full * each + rest
    return out


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    Needs ``length`` (1 to ``capacity``); all other columns are kept. Sequences have no gaps before their end.
    """
    kinds, names = pieces.schema.simpleString()[7:-1], pieces.columns

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            own = np.empty(len(length), np.int64)
            own[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked)
            own += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)], [*batch.schema.names, "_own"])

    numbered = saved(pieces.withColumn("_part", F.spark_partition_id())
                     .mapInArrow(number, f"{kinds},_part:int,_own:bigint"))
    parts = numbered.groupBy("_part", "length").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    layout = np.array(plan_layout(counts, capacity), np.int64).reshape(-1, 5)
    layout = layout[np.lexsort((layout[:, 1], layout[:, 0]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = layout[:, 0] * (1 << 50) + layout[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            rank = batch.column("_own").to_numpy() + batch.column("_before").to_numpy()
            at = np.searchsorted(keys, length.astype(np.int64) * (1 << 50) + rank, side="right") - 1
            _, first, each, sequence, offset = layout[at].T
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in names] + [pa.array(sequence + (rank - first) // each), pa.array(offset + (rank - first) % each * length)],
                [*names, "sequence_id", "offset"])

    return (numbered.join(parts.select("_part", "length", "_before"), ["_part", "length"])
            .select(*names, "_own", "_before").mapInArrow(place, f"{kinds},sequence_id:bigint,offset:bigint"))
