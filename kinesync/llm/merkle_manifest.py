"""A Merkle manifest of a document table: one root hash, and for each document the proof that it is part of it.

The documents of each language are the leaves of a tree in order of ``doc_id``, and the trees' roots are the leaves of
one more tree. Two neighbouring nodes are hashed into their parent, and a last node without a neighbour by itself.

Trees are cut into blocks of ``2 ** BITS`` leaves. A task hashes a block up to its top, and further passes hash the tops
together, so no task sees a whole tree. To write the proofs, each part of the leaves (some neighbouring blocks, also
of several trees) lists the nodes that it can't work out itself, fetches them in one join, derives all nodes in
between, and reads the siblings of every leaf from them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinesync.llm.saved import saved

BITS = 10
PART_LEAVES = 8_192
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<sibling:string,left:boolean>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and itself, and a null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and the siblings in ``proof``: the manifest's own only if the leaf is unchanged."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(
        F.when(x["left"], F.concat(x["sibling"], node)).otherwise(F.concat(node, F.coalesce(x["sibling"], F.lit("")))), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [sha256((a + b).encode()).hexdigest() for a, b in zip_longest(nodes[::2], nodes[1::2], fillvalue="")]


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``nth``, their place in this order, from 0. One number for each task is all that meets in one place."""
    rows = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id()))
    task = F.shiftright("id", 33)
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", F.coalesce(before, F.lit(0)).alias("before"))
    return (rows.withColumn("task", task).join(F.broadcast(tasks), "task")
            .withColumn("nth", F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)).drop("id", "task", "before"))


def _climb(all_nodes: bool):
    """Hash one block of neighbouring nodes up by ``BITS`` levels, or to the root of its tree."""

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("pos")
        tree, level, pos, size = (block[c][0].as_py() for c in ("tree", "level", "pos", "size"))
        nodes, out = block["digest"].to_pylist(), []
        for _ in range(BITS):
            if size == 1:
                break
            nodes, level, pos, size = _parents(nodes), level + 1, pos // 2, (size + 1) // 2
            out += [(tree, level, pos + i, size, d) for i, d in enumerate(nodes)] if all_nodes else []
        columns = zip(*(out or [(tree, level, pos, size, nodes[0])]))
        return pa.table(dict(zip(("tree", "level", "pos", "size", "digest"), map(list, columns))))

    return run


def _upper_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes from ``BITS`` levels above the leaves on, and the roots of all smaller trees; ``size`` is that of their level."""
    kinds = "tree long, level long, pos long, size long, digest string"
    block = [F.col("tree"), F.shiftright("pos", BITS).alias("block")]
    most = leaves.agg(F.max("size")).first()[0] or 1
    nodes = saved(leaves.select("tree", F.lit(0).cast("long").alias("level"), "pos", "size", "digest")
                  .groupBy(*block).applyInArrow(_climb(False), kinds))
    done = nodes
    for step in range(1, math.ceil(math.log2(most) / BITS) if most > 1 else 0):
        nodes = saved(nodes.where((F.col("level") == step * BITS) & (F.col("size") > 1)).groupBy(*block).applyInArrow(_climb(True), kinds))
        done = done.unionByName(nodes)
    return done


def _missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fewest nodes from which, with blocks ``low`` to ``high`` of a tree, all nodes above those follow."""
    for batch in batches:
        out = []
        for part, tree, low, high, size in zip(*(batch.column(c).to_pylist() for c in ("part", "tree", "low", "high", "size"))):
            level, size = BITS, -(-size >> BITS)
            while size > 1:
                if low % 2:
                    out.append((part, tree, level, low - 1))
                if high % 2 == 0 and high + 1 < size:
                    out.append((part, tree, level, high + 1))
                level, low, high, size = level + 1, low // 2, high // 2, (size + 1) // 2
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["part", "tree", "level", "pos"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf of a part with the root of its tree and its own siblings, from the bottom up."""
    leaves = leaves.sort_by([("tree", "ascending"), ("pos", "ascending")])
    given = dict(zip(zip(*(fetched[c].to_pylist() for c in ("tree", "level", "pos"))), fetched["digest"].to_pylist()))
    tree, pos = leaves["tree"].to_numpy(), leaves["pos"].to_numpy()
    cuts = [0, *(np.flatnonzero(tree[1:] != tree[:-1]) + 1).tolist(), len(tree)]
    pool, roots, heights, places = [], [], [], []
    for a, b in zip(cuts, cuts[1:]):
        size, first, at = leaves["size"][a].as_py(), int(pos[a]), pos[a:b]
        nodes, level, key = leaves["digest"][a:b].to_pylist(), 0, int(tree[a])
        place = []
        while size > 1:
            if first % 2:
                first -= 1
                nodes.insert(0, given[key, level, first])
            if len(nodes) % 2 and first + len(nodes) < size:
                nodes.append(given[key, level, first + len(nodes)])
            place.append(np.where(at ^ 1 < size, len(pool) + (at ^ 1) - first, -1))
            pool += nodes
            nodes, level, first, at, size = _parents(nodes), level + 1, first // 2, at >> 1, (size + 1) // 2
        roots += nodes * (b - a)
        heights += [len(place)] * (b - a)
        places.append(np.stack(place, 1).reshape(-1) if place else np.zeros(0, np.int64))
    flat, ends = np.concatenate(places), np.concatenate(([0], np.cumsum(heights)))
    nth = np.arange(len(flat)) - np.repeat(ends[:-1], heights)
    left = (np.repeat(pos, heights) >> nth) % 2 == 1
    siblings = pa.array(pool, pa.string()).take(pa.array(flat, mask=flat < 0))
    proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([siblings, pa.array(left)], ["sibling", "left"]))
    return pa.table({"row": leaves["row"], "tree": leaves["tree"], "root": pa.array(roots, pa.string()), "proof": proof})


def _with_proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``row``, ``tree``, ``root`` and ``proof`` of every leaf."""
    part = F.floor((F.col("tree") + F.shiftleft(F.shiftright("pos", BITS), BITS)) / PART_LEAVES).alias("part")
    leaves = leaves.select("row", "tree", "pos", "size", "digest", part)
    block = F.shiftright("pos", BITS)
    wanted = (leaves.groupBy("part", "tree").agg(F.min(block).alias("low"), F.max(block).alias("high"), F.first("size").alias("size"))
              .mapInArrow(_missing, "part long, tree long, level long, pos long"))
    fetched = wanted.join(nodes.select("tree", "level", "pos", "digest"), ["tree", "level", "pos"])
    row = leaves.schema["row"].dataType.simpleString()
    return (leaves.groupBy("part").cogroup(fetched.groupBy("part"))
            .applyInArrow(_expand, f"row {row}, tree long, root string, proof {PROOF}"))


def manifest(documents: DataFrame, *more: Column) -> DataFrame:
    """The manifest of a table: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and any columns in ``more``.

    A leaf is the hash of the columns in ``FIELDS``; others don't count. ``subroot`` is the root of the language's tree,
    and ``proof`` lists the siblings on the way from the leaf to ``root``: null where a node has none. ``fold_proof``
    checks a row against the root. Rows without a language have a tree of their own, before all others. Rows with equal
    or missing ids are ordered by their leaf, missing ids first; repeated rows are leaves of their own. An empty table
    has no root.
    """
    extra = [f"more_{i}" for i in range(len(more))]
    rows = saved(documents.select("doc_id", "lang", leaf_digest(*map(F.col, FIELDS)).alias("digest"), *[c.alias(n) for c, n in zip(more, extra)]))
    names = documents.select(*more).columns
    rows = _numbered(rows, "lang", "doc_id", "digest")
    trees = rows.groupBy(F.col("lang").alias("of")).agg(F.min("nth").alias("tree"), F.count("*").alias("size"))
    leaves = (rows.join(trees, F.col("lang").eqNullSafe(F.col("of")))
              .select(F.struct("doc_id", F.col("digest").alias("leaf"), *extra).alias("row"), "tree", (F.col("nth") - F.col("tree")).alias("pos"), "size", "digest"))
    nodes = _upper_nodes(leaves)

    tops = _numbered(nodes.where("size = 1").select(F.col("tree").alias("of"), "digest"), "of")
    tops = tops.select(F.struct("of").alias("row"), F.lit(0).cast("long").alias("tree"), F.col("nth").alias("pos"),
                       F.lit(tops.count()).cast("long").alias("size"), "digest")
    above = _with_proofs(tops, _upper_nodes(tops)).select(F.col("row.of").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    return (_with_proofs(leaves, nodes).join(above, "tree")
            .select("row.doc_id", "row.leaf", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof"),
                    *[F.col(f"row.{e}").alias(n) for e, n in zip(extra, names)]))
