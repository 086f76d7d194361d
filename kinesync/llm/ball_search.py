"""Exact top-k search by inner product: a ball tree per shard of the vectors, searched by branch and bound.

The inner product of a query with any vector of a ball is at most ``query . centre + |query| * radius``. Nodes are
visited in the order of that bound until it falls below the query's current k-th best score. Each query first
searches one shard; its k-th score there is passed on as the least score worth looking for in all others.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinesync.llm.saved import saved

LEAF = 64
FOUND = "query_id long, vec_id long, score long"


def build_tree(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A ball tree over the rows of ``vectors``, as flat arrays; its leaves are runs of ``order``."""
    order = np.arange(len(vectors))
    nodes, low, high, left = [(0, len(vectors))], [], [], []
    centres, radii = [], []
    for a, b in nodes:  # grows while it is walked
        own = vectors[order[a:b]]
        centre = own.mean(axis=0)
        centres.append(centre)
        radii.append(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        low.append(a)
        high.append(b)
        wide = int((own.max(axis=0) - own.min(axis=0)).argmax()) if own.shape[1] else 0
        if b - a <= LEAF or not radii[-1] > 0:
            left.append(-1)
            continue
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, wide], middle)]
        left.append(len(nodes))
        nodes += [(a, a + middle), (a + middle, b)]
    return {"order": order, "low": np.array(low), "high": np.array(high), "left": np.array(left),
            "centres": np.array(centres), "radii": np.array(radii)}


def search_tree(tree: dict[str, np.ndarray], vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, query_id: int,
                k: int, floor: float) -> list[tuple[float, int]]:
    """The ``k`` best ``(score, -id)`` of a shard, without the query itself; none below ``floor``.

    ``vectors`` and ``ids`` are in the tree's order.
    """
    bounds = tree["centres"] @ query + np.sqrt(query @ query) * tree["radii"]
    bounds += 1e-9 * np.abs(bounds) + 1e-3
    best: list[tuple[float, int]] = []
    waiting = [(-bounds[0], 0)]
    while waiting and -waiting[0][0] >= (max(floor, best[0][0]) if len(best) == k else floor):
        _, node = heapq.heappop(waiting)
        child = tree["left"][node]
        if child >= 0:
            for c in (child, child + 1):
                heapq.heappush(waiting, (-bounds[c], int(c)))
            continue
        a, b = tree["low"][node], tree["high"][node]
        scores = vectors[a:b] @ query
        least = best[0][0] if len(best) == k else floor
        for i in np.flatnonzero(scores >= least):
            if ids[a + i] != query_id:
                (heapq.heappushpop if len(best) == k else heapq.heappush)(best, (float(scores[i]), -int(ids[a + i])))
    return best


def _pack_shard(table: pa.Table) -> pa.Table:
    vectors = np.array(table["vector"].to_pylist(), np.float64).reshape(table.num_rows, -1)
    tree = build_tree(vectors)
    shard = {"tree": tree, "vectors": vectors[tree["order"]].astype(np.float32 if np.abs(vectors).max(initial=0) < 1 << 24 else np.float64),
             "ids": np.array(table["vec_id"])[tree["order"]]}
    return pa.table({"shard": table["shard"][:1], "size": table["size"][:1], "packed": [pickle.dumps(shard)]})


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, queries in zip(batch.column("packed"), batch.column("queries")):
                shard = pickle.loads(packed.as_py())
                vectors = shard["vectors"].astype(np.float64)
                out = [(q["query_id"], -i, int(s)) for q in queries.as_py()
                       for s, i in search_tree(shard["tree"], vectors, shard["ids"], np.array(q["vector"], np.float64), q["query_id"], k, q["floor"])]
                for at in range(0, len(out), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out[at:at + 50_000])], ["query_id", "vec_id", "score"])

    return run


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component as ``floor(scale * x)``; without nulls, infinite values and NaN.

    Rows without an id or with an empty vector are left out; rows that repeat an id count once, with the smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where("vec_id is not null and size(embedding) > 0").where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = 16_384, query_rows: int = 1_024) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has distinct ``vec_id`` and ``vector`` with whole numbers, whose products must stay below 2**53. A
    query isn't its own answer, and only vectors of its size are. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; equal scores rank by ``vec_id``.
    """
    vectors = saved(vectors.withColumn("size", F.size("vector")))
    shards = max(1, -(-vectors.count() // shard_rows))
    trees = saved(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                  .groupBy("shard", "size").applyInArrow(_pack_shard, "shard int, size int, packed binary"))
    queries = vectors.where(is_query).select(F.col("vec_id").alias("query_id"), "size", "vector")
    blocks = max(1, -(-queries.count() // query_rows))
    home = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(shards)).cast("int")

    def look(asked: DataFrame) -> DataFrame:
        block = F.pmod(F.xxhash64("query_id", F.lit(2)), F.lit(blocks))
        asked = asked.groupBy("shard", "size", block.alias("block")).agg(F.collect_list(F.struct("query_id", "vector", "floor")).alias("queries"))
        return trees.join(asked, ["shard", "size"]).select("packed", "queries").mapInArrow(_search(k), FOUND)

    first = saved(look(queries.select("*", home.alias("shard"), F.lit(float("-inf")).alias("floor"))))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("kth"))
    rest = (queries.join(kth, "query_id", "left").withColumn("home", home)
            .select("query_id", "size", "vector", F.coalesce("kth", F.lit(float("-inf"))).alias("floor"),
                    F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home"))).alias("shard")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(look(rest)).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
