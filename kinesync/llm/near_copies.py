"""Near-duplicate documents by MinHash sketches, banding and exact comparison of whole word-shingle sets.

Sketching: each round hashes every shingle of a set to one of ``bins`` places and a value; a place keeps its smallest
value. Rounds go on until every place is filled, and the last ``bins`` rounds fill one place each, so no coordinate
can stay empty. A long text is done after one or two rounds, so sketching costs about one hash per shingle.

Linking: documents with equal sets form a class, and only one of each class goes on. Classes that share a band of
their sketches meet in a bucket. A bucket isn't expanded into pairs. Its most central class, the one whose other
buckets are largest, is compared with each member. Members that aren't linked to it can only be linked to another
member by sharing some of the shingles in which they differ from it (``_differences`` says why), so the rest of the
pairs is found by joining on those few shingles. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.components import connected_components
from kinesync.llm.saved import saved
from kinesync.llm.textblocks import hashed_runs, hashed_words, mix, row_blocks, text_bytes

EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
OFTEN = 16  # members that share a difference before it counts as a common one


@dataclass(frozen=True)
class Likeness:
    """When two documents are linked: ``similar_of_100 * union <= 100 * intersection`` of their shingle sets."""

    shingle_words: int = 5
    similar_of_100: int = 80
    bands: int = 20
    band_rows: int = 4


def shingle_sets(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, first)``: the sorted distinct shingle hashes of every row, with lower-cased ASCII letters."""
    ends, data = text_bytes(batch.column("text"))
    runs, first = hashed_runs(*hashed_words(ends, data, lower=True), words)
    for i in np.flatnonzero(np.diff(first) > 1):
        runs[first[i]:first[i + 1]].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return runs[new], np.concatenate(([0], np.cumsum(new)))[first]


def sketches(shingles: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values per set. Two sets agree in a place about as often as they share their shingles."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(first) - 1, bins), EMPTY, np.uint64)
    flat = out.reshape(-1)
    for turn in range(2 * bins):
        h = mix(shingles, 100 + turn)
        place = ((h >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, row * bins + place, np.uint64(turn << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_rows = (out == EMPTY).any(axis=1)
        going_on = open_rows[row]
        if not going_on.any():
            break
        shingles, row = shingles[going_on], row[going_on]
    return out


def _sketch_rows(like: Likeness):
    bins = like.bands * like.band_rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                shingles, first = shingle_sets(rows, like.shingle_words)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles, k), dtype=np.uint64))) for k in (1, 2)]
                keys = np.tile(np.arange(like.bands, dtype=np.uint64), (rows.num_rows, 1))
                values = sketches(shingles, first, bins).reshape(rows.num_rows, like.bands, like.band_rows)
                for k in range(like.band_rows):
                    keys = mix(keys ^ values[:, :, k], k)
                at = np.arange(0, keys.size + 1, like.bands, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first)),
                     *[pa.array((s[first[1:]] - s[first[:-1]]).view(np.int64)) for s in sums],
                     pa.ListArray.from_arrays(at, pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return run


def _set_rows(like: Likeness):
    """Rows of ``(node, text, with)`` as ``(node, with, shingles)``, the sets in sorted order as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                shingles, first = shingle_sets(rows, like.shingle_words)
                data = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("node"), rows.column("with"), pa.array(data, pa.binary())],
                                                 ["node", "with", "shingles"])

    return run


def _pair_sets(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for a, b in zip(rows.column("set_a"), rows.column("set_b")):
        yield np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which values of sorted ``a`` are in sorted ``b``."""
    if not len(b):
        return np.zeros(len(a), bool)
    return b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a


def _compare(like: Likeness):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in _pair_sets(batch):
                both = int(_common(a, b).sum())
                linked.append(100 * both >= like.similar_of_100 * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                                             ["a", "b", "linked"])

    return run


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles that only one of a member and its bucket's centre has."""
    for batch in batches:
        found = []
        for x, c in _pair_sets(batch):
            found.append(np.concatenate((x[~_common(x, c)], mix(c[~_common(c, x)], 5))).view(np.int64))
        sizes = [pa.compute.binary_length(batch.column(s)).cast(pa.int64()) for s in ("set_a", "set_b")]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in ("a", "b", "loose", "group", "members")], *[pa.compute.divide(s, 8) for s in sizes],
             pa.array(found, pa.list_(pa.int64()))],
            ["node", "centre", "loose", "group", "members", "shingles", "centre_shingles", "differences"])


def _telling_differences(like: Likeness):
    """Each member's differences from its bucket's centre, as far as they are needed to find links.

    Let D(x) be the shingles that only one of x and the centre c has. With t the least similarity and
    k = (1 - t) / (1 + t), x and y are linked exactly if they differ in at most k(|x| + |y|) shingles. They differ in
    |D(x)| + |D(y)| - 2|D(x) & D(y)|. If x isn't linked to c then |D(x)| > k(|x| + |c|), and since D(y) has at least
    ||y| - |c|| shingles, x and y can only be linked if D(x) and D(y) share some. In one fixed order of all shingles,
    the first few of each already share one: all but the number that must be shared, plus one. Differences that many
    members have come last, so that the first few tell members apart. ``still`` counts the shingles of D(x) from this
    one on: a pair that first meets here shares no more than that.
    """
    k = (100 - like.similar_of_100) / (100 + like.similar_of_100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, elements, apart, places, sizes = [], [], [], [], []
            loose, x_sizes, c_sizes = (batch.column(c).to_pylist() for c in ("loose", "shingles", "centre_shingles"))
            for i, (d, often) in enumerate(zip(batch.column("differences"), batch.column("often"))):
                d = d.values.to_numpy()
                members = np.zeros(len(d), np.int64)
                if often.is_valid:
                    known, count = (often.values.field(f).to_numpy() for f in ("element", "n"))
                    order = np.argsort(known)
                    at = order[np.minimum(np.searchsorted(known, d, sorter=order), len(known) - 1)]
                    members = np.where(known[at] == d, count[at], 0)
                d = d[np.lexsort((d, members))]
                for is_loose in (False, True) if loose[i] else (False,):
                    shared = (len(d) - k * (x_sizes[i] + c_sizes[i]) if is_loose else len(d) + k * (c_sizes[i] - x_sizes[i])) / 2
                    few = d[:len(d) - max(1, int(np.ceil(shared - 1e-6))) + 1]
                    elements.append(few)
                    rows.append(np.full(len(few), i))
                    apart.append(np.full(len(few), is_loose))
                    places.append(len(d) - np.arange(len(few)))
                    sizes.append(np.full(len(few), len(d)))
            if not rows:
                continue
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c).take(at) for c in ("node", "centre", "group", "shingles")], pa.array(np.concatenate(elements)),
                 pa.array(np.concatenate(apart)), pa.array(np.concatenate(places)), pa.array(np.concatenate(sizes))],
                ["node", "centre", "group", "shingles", "element", "loose", "still", "apart"])

    return run


def _with_sets(texts: DataFrame, pairs: DataFrame, like: Likeness) -> DataFrame:
    """``pairs(a, b, ...)`` with the shingle sets of both. Texts are turned into sets before they travel to their partner."""
    partner = F.struct(*[c for c in pairs.columns if c != "a"])
    a = (texts.join(pairs.groupBy(F.col("a").alias("node")).agg(F.collect_list(partner).alias("with")), "node")
         .select("node", "text", "with"))
    a = (a.mapInArrow(_set_rows(like), f"node long, with {a.schema['with'].dataType.simpleString()}, shingles binary")
         .select(F.col("node").alias("a"), F.explode("with").alias("w"), F.col("shingles").alias("set_a"))
         .select("a", "w.*", "set_a"))
    b = (texts.join(pairs.select(F.col("b").alias("node")).distinct(), "node")
         .select("node", "text", F.lit(True).alias("with"))
         .mapInArrow(_set_rows(like), "node long, with boolean, shingles binary").select(F.col("node").alias("b"), F.col("shingles").alias("set_b")))
    return a.join(b, "b")


def near_copy_components(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """The group of near copies that each document belongs to.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns a row per row: ``doc_id``,
    ``n_shingles`` (size of its set of distinct word shingles; a text with fewer words counts as one shingle),
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and ``kept`` (it is that
    document). A null or blank text has no shingles and is linked with nothing. Rows that repeat an id and text
    get equal results. A row without an id is in its group, but only gives it its name (null) if no row there has one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs = saved(texts.mapInArrow(_sketch_rows(like), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = saved(docs.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    texts = texts.withColumnRenamed("doc_id", "node").where("node is not null")

    in_bucket = classes.select("node", F.explode("bands").alias("bucket"))
    sizes = in_bucket.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    met = saved(in_bucket.join(sizes, "bucket"))
    central = met.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = (met.join(central, "node").groupBy("bucket")
               .agg(F.max(F.struct("weight", "node"))["node"].alias("b")))
    texts = saved(texts.join(central, "node", "left_semi"))
    spokes = saved(met.join(centres, "bucket").where("node <> b").select(F.col("node").alias("a"), "b").distinct())
    compared = saved(_with_sets(texts, spokes, like).mapInArrow(_compare(like), "a long, b long, linked boolean"))
    links = compared.where("linked").select("a", "b")
    groups = saved(connected_components(links))

    more = _links_beside_centres(texts, compared, groups, like)
    groups = saved(connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more)))
    named = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    out = docs.join(named, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def _links_beside_centres(texts: DataFrame, compared: DataFrame, groups: DataFrame, like: Likeness) -> DataFrame:
    """Links between members of one bucket that don't both hang on its centre."""
    group_of = lambda side: groups.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
    known = (compared.join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
             .select("a", "b", F.coalesce("group_a", "a").alias("group_a"), F.coalesce("group_b", "b").alias("group_b"))
             .withColumn("loose", F.col("group_a") != F.col("group_b")))
    open_centres = (known.groupBy("b").agg(F.count("*").alias("members"), F.max("loose").alias("any_loose"))
                    .where("members > 1 and any_loose").select("b", "members"))
    members = known.join(open_centres, "b").select("a", "b", "loose", F.col("group_a").alias("group"), "members")
    apart = saved(_with_sets(texts, saved(members), like).mapInArrow(
        _differences, "node long, centre long, loose boolean, group long, members long, shingles long, centre_shingles long, differences array<long>"))
    often = (apart.select("centre", "members", F.explode("differences").alias("element"))
             .groupBy("centre", "element").agg(F.count("*").alias("n"), F.max("members").alias("members"))
             .where((F.col("n") >= OFTEN) & (F.col("n") * 32 >= F.col("members")))
             .groupBy("centre").agg(F.collect_list(F.struct("element", "n")).alias("often")))
    parts = (apart.join(often, "centre", "left").drop("members")
             .mapInArrow(_telling_differences(like), "node long, centre long, group long, shingles long, element long, loose boolean, still long, apart long"))
    side = lambda s: ["centre", "element", F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("group", "still", "apart", "shingles")]]
    loose, others = parts.where("loose").select(*side("a")), parts.where("not loose").select(*side("b"))
    can_link = (F.lit(100 + like.similar_of_100) * (F.col("apart_a") + F.col("apart_b") - 2 * F.least("still_a", "still_b"))
                <= F.lit(100 - like.similar_of_100) * (F.col("shingles_a") + F.col("shingles_b")))
    pairs = saved(loose.join(others, ["centre", "element"]).where((F.col("group_a") != F.col("group_b")) & can_link)
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    return (_with_sets(texts, pairs, like).mapInArrow(_compare(like), "a long, b long, linked boolean")
            .where("linked").select("a", "b"))
