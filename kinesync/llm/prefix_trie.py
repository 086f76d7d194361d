"""The trie of conversations that start alike, with what could be saved by handling every shared start once.

A conversation is a list of turn ids. Sorted by these lists, the members of each node of the trie lie side by side, and
range shards cut that order into parts that fit a task. Within a shard the ids form padded matrices, sorted a band of
turns at a time. A node starts where an id, or any before it, differs from that of the conversation above: the changes
of all columns so far are kept in one mask, and sums over the stretches between them give a node's figures.

Nodes on the path of a shard's first or last conversation can go on in its neighbours. Shards give them in parts, which
are added up and folded from the last to the first. They are few: two paths for each shard.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.saved import saved

BAND = 8
SHARD_TURNS = 1_000_000
FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def turn_lists(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: two hashes of each turn's role and text, and the text's length.

    Turns are ordered by ``turn``, missing numbers first, and those of one number by role and hash. A missing role or
    text counts as empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.xxhash64(role, text).alias("a"),
                    F.xxhash64(F.lit(1), role, text).alias("b"), F.length(text).cast("long").alias("chars"))
    return (conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["chars"].alias("chars"))).alias("turns")))


def _order(first: np.ndarray, count: np.ndarray, ids: list[np.ndarray], conv: np.ndarray) -> np.ndarray:
    """The order of the lists ``ids[first:first + count]``, a list before those that go on from it, then by ``conv``."""
    place = np.zeros(len(count), np.int64)  # where the lists that are equal so far begin
    rows, done = np.arange(len(count)), 0
    while len(rows):
        column = done + np.arange(BAND)
        inside = column < count[rows, None]
        at = np.where(inside, first[rows, None] + column, 0)
        band = np.stack([inside, *[np.where(inside, x[at], 0) if len(x) else at for x in ids]], 2).reshape(len(rows), -1)
        order = np.lexsort((*band.T[::-1], place[rows]))
        rows, band = rows[order], band[order]
        group = place[rows]
        opens = np.concatenate(([True], group[1:] != group[:-1]))
        differs = opens | np.concatenate(([True], (band[1:] != band[:-1]).any(axis=1)))
        nth = np.arange(len(rows))
        start = np.maximum.accumulate(np.where(differs, nth, 0))
        place[rows] = group + start - np.maximum.accumulate(np.where(opens, nth, 0))
        done += BAND
        begins = np.flatnonzero(differs)
        going_on = (np.maximum.reduceat(count[rows], begins) > done) & (np.diff(np.append(begins, len(rows))) > 1)
        rows = rows[np.repeat(going_on, np.diff(np.append(begins, len(rows))))]
    return np.lexsort((conv, place))


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard. Those that can go on in other shards have a ``key``, and their figures leave each other out."""
    table = pa.Table.from_batches(kept) if (kept := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    shard, conv = table["shard"][0].as_py(), table["conv_id"].to_numpy()
    turns = table["turns"].combine_chunks()
    turns = turns if isinstance(turns, pa.ListArray) else pa.concat_arrays(turns.chunks)
    ids_a, ids_b, chars = (turns.flatten().field(k).to_numpy() for k in ("a", "b", "chars"))
    count = np.diff(turns.offsets.to_numpy())
    first = np.cumsum(count) - count
    order = _order(first, count, [ids_a, ids_b], conv)
    conv, count, first = conv[order], count[order], first[order]

    last, rows = len(conv) - 1, np.arange(len(conv))
    mask, node_of = np.zeros(len(conv), bool), np.full(len(conv), -1)
    mask[0] = True
    levels, total = [], 0
    for depth in range(int(count.max()) + 1):
        rows = rows[count[rows] >= depth]
        if depth:
            own, above = first[rows] + depth - 1, first[rows - 1] + depth - 1
            ends = (rows == 0) | (count[rows - 1] < depth)
            above = np.where(ends, own, above)
            mask[rows] |= ends | (ids_a[own] != ids_a[above]) | (ids_b[own] != ids_b[above])
        starts = np.flatnonzero(mask[rows])
        begin, parent = rows[starts], node_of[rows[starts]]
        size = np.diff(np.append(starts, len(rows)))
        node_of[rows] = np.repeat(total + np.arange(len(starts)), size)
        shared = np.zeros(len(starts), bool)
        shared[[node_of[r] - total for r in (0, last) if count[r] >= depth]] = True
        levels.append({"depth": np.full(len(starts), depth), "begin": begin, "parent": parent, "n_convs": size, "shared": shared,
                       "conv_id": np.minimum.reduceat(conv[rows], starts), "ending": np.add.reduceat((count[rows] == depth).astype(np.int64), starts),
                       "chars": chars[first[begin] + depth - 1] if depth else np.zeros(len(starts), np.int64)})
        total += len(starts)
    sizes = [len(level["begin"]) for level in levels]
    node = {k: np.concatenate([level[k] for level in levels]) for k in levels[0]}
    children, leaves = np.zeros(total, np.int64), np.zeros(total, np.int64)
    tokens = np.where(node["shared"], 0, (node["n_convs"] - 1) * node["chars"])
    for stop, size in zip(np.cumsum(sizes)[::-1], sizes[::-1]):
        own = np.arange(stop - size, stop)[~node["shared"][stop - size:stop]]
        leaves[own] += children[own] == 0
        up = own[node["parent"][own] >= 0]
        for figures, x in ((children, 1), (leaves, leaves[up]), (tokens, tokens[up])):
            np.add.at(figures, node["parent"][up], x)

    key = {}
    for row in {0, last}:
        path, at = sha256(), first[row]
        for depth in range(count[row] + 1):
            key[depth, row] = path.digest()
            if depth < count[row]:
                path.update(ids_a[at + depth].tobytes() + ids_b[at + depth].tobytes())
    keys: list[bytes | None] = [None] * total
    for i in np.flatnonzero(node["shared"]):
        depth, begin = int(node["depth"][i]), int(node["begin"][i])
        keys[i] = key[depth, 0 if begin == 0 else last]
    names = conv.astype(str)
    ending = [",".join(names[b:b + n]) for b, n in zip(node["begin"], node["ending"])]
    parent = node["parent"]
    up_key = [keys[p] if p >= 0 else None for p in parent]
    up_conv = pa.array(node["conv_id"][parent], mask=np.array([p < 0 or keys[p] is not None for p in parent]))
    yield pa.RecordBatch.from_arrays(
        [*[pa.array(x, pa.int64()) for x in (node["conv_id"], node["depth"], node["n_convs"], children, leaves, tokens)],
         up_conv, pa.array(keys, pa.binary()), pa.array(up_key, pa.binary()), pa.array((shard << 33) + node["begin"]), pa.array(node["chars"]),
         pa.array([e if k is not None and n else None for e, k, n in zip(ending, keys, node["ending"])], pa.string()),
         pa.array([sha256(e.encode()).hexdigest() if k is None else None for e, k in zip(ending, keys)], pa.string())],
        ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "parent_conv_id", "key", "parent", "place", "chars", "ending", "ends_sha256"])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the figures of shared nodes to those above them. Nodes come last to first, so each after all below it."""
    below = defaultdict(lambda: (0, 0, 0))
    for batch in batches:
        out = []
        for depth, n, chars, children, leaves, tokens in zip(*(batch.column(c).to_pylist() for c in (
                "depth", "n_convs", "chars", "n_children", "n_leaves", "saved_tokens"))):
            more = below.pop(depth + 1, (0, 0, 0))
            children += more[0]
            leaves += more[1] + (children == 0)
            tokens += more[2] + (n - 1) * chars
            side = below[depth]
            below[depth] = (side[0] + 1, side[1] + leaves, side[2] + tokens)
            out.append((children, leaves, tokens))
        if out:
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("key", "parent", "conv_id", "depth", "n_convs")], *[pa.array(c, pa.int64()) for c in zip(*out)]],
                                             ["key", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ids, which come in order and in parts."""
    key, state = None, sha256()
    for batch in batches:
        out = []
        for own, ids in zip(batch.column("key").to_pylist(), batch.column("ending").to_pylist()):
            if own != key:
                out += [(key, state.hexdigest())] if key is not None else []
                key, state = own, sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.string()))], ["key", "digest"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], ["key", "digest"])


def prefix_trie(lists: DataFrame) -> DataFrame:
    """A row for each distinct start of the conversations in ``lists`` (``conv_id``, ``turns``; see ``turn_lists``).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the parent's ``conv_id`` (null for
    the empty start), ``n_convs`` the members, ``n_children`` the starts one turn longer, ``n_leaves`` the starts below or
    at this one that nothing goes on from, and ``saved_tokens`` the characters saved below or at this one if each start's
    last text is read once instead of by every member. ``ends_sha256`` hashes the ids of the conversations that end here.
    A conversation without turns ends at the empty start. No conversations give no rows.
    """
    lists = saved(lists.select("conv_id", "turns"))
    turns = lists.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-turns // SHARD_TURNS))
    path = F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b")))
    nodes = saved(lists.repartitionByRange(shards, path, "conv_id").withColumn("shard", F.spark_partition_id().cast("long"))
                  .mapInArrow(_shard, f"{FIGURES}, parent_conv_id long, key binary, parent binary, place long, chars long, ending string, ends_sha256 string"))
    parts = nodes.where("key is not null")
    whole = (parts.groupBy("key").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("chars").alias("chars"),
                                      F.min("place").alias("place"), F.min("conv_id").alias("conv_id"),
                                      *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
             .repartition(1).sortWithinPartitions(F.desc("place"), F.desc("depth")))
    whole = saved(whole.mapInArrow(_fold, f"key binary, parent binary, {FIGURES}"))
    ends = (parts.where("ending is not null").select("key", "place", "ending").repartition("key").sortWithinPartitions("key", "place")
            .mapInArrow(_digests, "key binary, digest string"))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    up = whole.select(F.col("key").alias("parent"), F.col("conv_id").alias("up"))
    shared = whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    below = nodes.where("key is null and parent is not null").select("parent", "conv_id", "depth", *figures, "ends_sha256")
    edge = shared.select("parent", "conv_id", "depth", *figures, "ends_sha256").unionByName(below).join(up, "parent", "left")
    return (edge.select("conv_id", "depth", F.col("up").alias("parent_conv_id"), *figures, "ends_sha256")
            .unionByName(nodes.where("key is null and parent is null").select("conv_id", "depth", "parent_conv_id", *figures, "ends_sha256")))
