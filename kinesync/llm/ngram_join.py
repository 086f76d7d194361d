"""Exact similarity join of documents by their word n-grams: a blocked product of the document by n-gram matrix.

Multiplying the matrix with itself counts the n-grams that two documents share. Most products can't reach the limit of
likeness, and sizes tell which. Put the n-grams of every document in one common order, rare ones first. Two documents
that are alike enough share one of the first few: all but the number that they must share, plus one. Documents that
share such a column are gathered in blocks.

A task multiplies the rows of a block, a strip of rows by a range of columns at a time, and adds up the overlaps. The
first few columns come first. They already rule out pairs that couldn't reach the limit even if all other columns were
shared, so only the rest are laid over each other in full. One link is passed on for each document that is tied to
another, not all pairs.

Blocks too large for a task are cut into tiles, which all hold one of the block's documents. Only rows that this doesn't
tie to that document's group meet the other tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.components import connected_components
from kinesync.llm.near_copies import shingle_sets
from kinesync.llm.saved import saved
from kinesync.llm.textblocks import mix, row_blocks
from kinesync.operators.sizing import at_most

SLOT_BITS = 22
CHUNK = 4_096
TILE_ROWS, TILE_GRAMS = 4_096, 2_000_000
STRIP, COLUMNS = 512, 2_048
BROADCAST_ROWS = 100_000
SET = ["n_shingles", "set_a", "set_b"]  # the size and two hashes of a set of n-grams
ROW = ["row_a", "row_b"]  # two hashes of a row's id and text


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                counts += np.bincount(_slots(shingle_sets(rows, words)[0]), minlength=len(counts))
        chunks = counts.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(chunks))), pa.array([np.minimum(c, 255).astype(np.uint8).tobytes() for c in chunks], pa.binary())], ["chunk", "counts"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
    if sums:
        levels = [np.log2(s + 1).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(levels, pa.binary())], ["chunk", "levels"])


def common_levels(texts: DataFrame, words: int) -> np.ndarray:
    """How common n-grams are, as a power of two for each of ``2 ** SLOT_BITS`` slots that they fall into by their hash.

    Always one byte for each slot, so that it can go to every task. It only orders n-grams: results don't depend on it.
    """
    parts = texts.mapInArrow(_count_slots(words), "chunk long, counts binary").repartition("chunk").mapInArrow(_add_up, "chunk long, levels binary")
    levels = np.zeros(1 << SLOT_BITS, np.uint8)
    for part in parts.collect():
        levels[part.chunk * CHUNK:(part.chunk + 1) * CHUNK] = np.frombuffer(part.levels, np.uint8)
    return levels


def _set_digests(words: int):
    """The size and hashes of each row's set of n-grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                grams, first = shingle_sets(rows, words)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams, k), dtype=np.uint64))) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in ("doc_id", *ROW)], pa.array(np.diff(first)), *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums]],
                    ["doc_id", *ROW, *SET])

    return run


def _telling_columns(levels: np.ndarray, words: int, similar_of_100: int):
    """The first few n-grams of each row in the common order: one of them is shared with any row that is alike enough.

    An n-gram is given by its place in that order: how common its slot is, then its hash.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                grams, first = shingle_sets(rows, words)
                size = np.diff(first)
                row = np.repeat(np.arange(len(size)), size)
                places = levels[_slots(grams)].astype(np.uint64) << np.uint64(56) | grams >> np.uint64(8)
                order = np.lexsort((places, row))
                few = size - -(-similar_of_100 * size // 100) + (size > 0)
                told = np.arange(len(grams)) - first[:-1][row] < few[row]
                ends = pa.array(np.concatenate(([0], np.cumsum(few))), pa.int32())
                yield pa.RecordBatch.from_arrays([*[rows.column(c) for c in ROW], pa.ListArray.from_arrays(ends, pa.array(places[order][told].view(np.int64)))],
                                                 [*ROW, "columns"])

    return run


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves out rows whose ``node`` the task has already given: repeated rows of the table."""
    seen = np.zeros(0, np.int64)
    for batch in batches:
        node = batch.column("node").to_numpy()
        new = np.zeros(len(node), bool)
        new[np.unique(node, return_index=True)[1]] = True
        new &= ~np.isin(node, seen)
        seen = np.concatenate((seen, node[new]))
        yield batch.filter(pa.array(new))


def _multiply(words: int, similar_of_100: int):
    """Groups of a block's rows that are alike enough, directly or over others, as far as the block can tell.

    The block has either the ``text`` of each row, or the first ``columns`` of it in the common order. Up to where the
    shorter of two such lists ends, it is known in how many n-grams two rows differ; beyond, they may share all. Rows of a
    group get ``tied_to``, one of them, and rows without a group are left out.
    """

    def run(block: pa.Table) -> pa.Table:
        node, nth = np.unique(block["node"].to_numpy(), return_index=True)
        block = block.take(pa.array(nth)).combine_chunks()
        if "text" in block.column_names:
            grams, first = shingle_sets(block.to_batches()[0], words)
            sets, size = np.split(grams, first[1:-1]), np.diff(first)
        else:
            sets, size = [x.values.to_numpy().view(np.uint64) for x in block["columns"]], block["n_shingles"].to_numpy()
        order = np.argsort(size, kind="stable")
        size, node, sets = size[order], node[order], [sets[i] for i in order]
        listed = np.array([len(s) for s in sets])
        ends = np.array([s[-1] if len(s) < n else np.uint64(0xFFFFFFFFFFFFFFFF) for s, n in zip(sets, size)], np.uint64)
        row = np.repeat(np.arange(len(size)), listed)
        _, column, rows_of = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, column = row[rows_of[column] > 1], (np.cumsum(rows_of > 1) - 1)[column[rows_of[column] > 1]]
        by_column = np.argsort(column, kind="stable")
        row, column = row[by_column], column[by_column]
        cuts = np.searchsorted(column, np.arange(0, column[-1] + 1 + COLUMNS, COLUMNS)) if len(column) else [0]
        known = np.stack([np.searchsorted(s, ends, side="right") for s in sets])  # how much of a row is known up to another's end

        linked = np.zeros((len(size), len(size)), bool)
        for low in range(0, len(size), STRIP):
            high = min(low + STRIP, len(size))
            far = int(np.searchsorted(similar_of_100 * size, 100 * size[high - 1], side="right"))  # beyond, rows are too large
            overlap = np.zeros((high - low, far - low), np.float32 if size[-1] < 1 << 24 else np.float64)
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = np.zeros((far - low, COLUMNS), overlap.dtype)
                here = (row[a:b] >= low) & (row[a:b] < far)
                part[row[a:b][here] - low, column[a:b][here] - k * COLUMNS] = 1
                overlap += part[:high - low] @ part.T
            both = size[low:high, None] + size[None, low:far]
            differ = known[low:high, low:far] + known[low:far, low:high].T - 2 * overlap.astype(np.int64)
            linked[low:high, low:far] = (100 + similar_of_100) * (both - differ) >= 2 * similar_of_100 * both
        linked |= linked.T
        tied_to = np.full(len(size), -1)
        for i in range(len(size)):
            reached = np.array([i] if tied_to[i] < 0 else [], np.int64)
            while len(reached):
                tied_to[reached] = i
                reached = np.flatnonzero(linked[reached].any(axis=0) & (tied_to < 0))
        tied = np.bincount(tied_to, minlength=len(size))[tied_to] > 1
        return pa.table({"node": node[tied], "key": block["key"].combine_chunks().take(pa.array(order[tied])), "tied_to": node[tied_to[tied]]})

    return run


def ngram_components(documents: DataFrame, words: int = 5, similar_of_100: int = 80) -> DataFrame:
    """The group of alike documents that each document belongs to, found exactly.

    Two documents are linked if their sets of distinct ``words``-word n-grams share at least ``similar_of_100`` percent of
    all that either has; a text with fewer words is one n-gram. Takes ``doc_id`` (integer) and ``text``, and returns a
    row per row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the smallest ``doc_id`` reachable over
    links, itself included). A null or blank text has an empty set and is linked with nothing. Repeated rows, and rows
    that share only their id, count by their texts. A row without an id doesn't name its group; one without any id has none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = texts.select("*", F.xxhash64("doc_id", "text").alias("row_a"), F.hash("doc_id", "text").cast("long").alias("row_b"))
    docs = saved(keyed.mapInArrow(_set_digests(words), "doc_id long, row_a long, row_b long, n_shingles long, set_a long, set_b long"))
    classes = saved(docs.where("n_shingles > 0").groupBy(*SET).agg(F.min("doc_id").alias("name"), F.min(F.struct(*ROW)).alias("row"))
                    .select(F.monotonically_increasing_id().alias("node"), *SET, "name", "row.*"))
    columns = keyed.mapInArrow(_telling_columns(common_levels(texts, words), words, similar_of_100), "row_a long, row_b long, columns array<long>")
    rows = saved(columns.join(classes.select("node", "n_shingles", *ROW), ROW).dropDuplicates(ROW))

    # Of two rows that share a column, it is among the very first ones of the smaller row.
    early = F.col("place") <= F.col("n_shingles") - F.ceil(2 * similar_of_100 * F.col("n_shingles") / (100 + similar_of_100))
    entries = rows.select("node", "n_shingles", F.posexplode("columns").alias("place", "column")).select("node", "n_shingles", early.alias("early"), "column")
    shared = (entries.groupBy("column").agg(F.min("node").alias("block"), F.max("node").alias("last"), F.max("early").alias("early"))
              .where("block < last and early").select("column", "block"))
    members = saved(entries.join(shared, "column").select("block", "node", "n_shingles").distinct())
    # Rows without another one of about their size in the block have no partner there.
    ratio = max(math.log(100 / similar_of_100), 0.01) * 1.001
    members = members.withColumn("level", F.floor(F.log("n_shingles") / ratio))
    near = (members.groupBy("block", "level").agg(F.count("*").alias("n"))
            .select("block", "n", F.explode(F.array(*[F.col("level") + k for k in (-1, 0, 1)])).alias("level"))
            .groupBy("block", "level").agg(F.sum("n").alias("n")).where("n > 1").select("block", "level"))
    members = saved(members.join(near, ["block", "level"]).drop("level"))
    tiles = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum("n_shingles") / TILE_GRAMS)).cast("int")
    members = members.join(members.groupBy("block").agg(tiles.alias("tiles"), F.min("node").alias("centre")), "block")
    own = F.pmod(F.hash("node"), F.col("tiles"))
    everywhere = F.sequence(F.lit(0), F.col("tiles") - 1)

    def product(keys: DataFrame) -> DataFrame:
        """Links ``a``, ``b`` between rows (``node``) of one block (``key``), first by their telling columns, then in full."""
        block = keys.schema["key"].dataType.simpleString()
        multiply = _multiply(words, similar_of_100)
        likely = saved(rows.select("node", "n_shingles", "columns").join(keys, "node").groupBy("key")
                       .applyInArrow(multiply, f"node long, key {block}, tied_to long"))
        wanted = (likely.groupBy("node").agg(F.collect_list(F.struct("key", "tied_to")).alias("blocks"))
                  .join(rows.select("node", *ROW), "node"))
        full = keyed.join(F.broadcast(wanted) if at_most(likely, BROADCAST_ROWS) else wanted, ROW).select("node", "text", "blocks")
        return (full.mapInArrow(_first_of_each, full.schema).select("node", "text", F.explode("blocks").alias("key")).groupBy("key")
                .applyInArrow(multiply, f"node long, key struct<key:{block},tied_to:long>, tied_to long")
                .select(F.col("node").alias("a"), F.col("tied_to").alias("b")))

    tile = F.explode(F.when(F.col("node") == F.col("centre"), everywhere).otherwise(F.array(own))).alias("tile")
    groups = saved(connected_components(product(members.select("node", "block", tile).select("node", F.struct("block", "tile").alias("key")))))

    large = members.where("tiles > 1")
    if not large.isEmpty():
        group = groups.select(F.col("node").alias("of"), "component")
        large = large.join(group, F.col("node") == F.col("of"), "left").withColumn("group", F.coalesce("component", "node")).drop("of", "component")
        centre = large.where("node = centre").select("block", F.col("group").alias("main"))
        large = saved(large.join(centre, "block").withColumn("loose", F.col("group") != F.col("main")))
        strays = large.where("loose").groupBy("block").agg(tiles.alias("stray_tiles"))
        large = large.join(strays, "block")
        stray = F.pmod(F.hash("node"), F.col("stray_tiles"))
        sides = [large.where("loose").select("node", "block", stray.alias("stray"), F.explode(everywhere).alias("tile")),
                 large.select("node", "block", F.explode(F.sequence(F.lit(0), F.col("stray_tiles") - 1)).alias("stray"), own.alias("tile"))]
        more = product(sides[0].unionByName(sides[1]).select("node", F.struct("block", "stray", "tile").alias("key")).distinct())
        groups = saved(connected_components(more.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))))

    named = classes.join(groups, "node", "left").select(*SET, "name", F.coalesce("component", "node").alias("component"))
    names = named.groupBy("component").agg(F.min("name").alias("component_id"))
    out = docs.join(named.join(names, "component").select(*SET, "component_id"), SET, "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
