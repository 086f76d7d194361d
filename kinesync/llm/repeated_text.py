"""Passages that occur more than once in a collection, cut out of whole texts.

A byte goes if any string of ``length`` bytes over it also starts elsewhere. The strings (windows) of all texts are far
too many to sort together, so they are first told apart by their anchor: the stretch of ``GRAM`` bytes in a window
with the lowest hash. Equal windows have equal anchors at the same place, and neighbouring windows mostly share one.

1. Neighbouring windows with one anchor form a run. A run whose whole text occurs twice repeats in full, and an anchor
   that occurs once has no repeats. Counting settles both, and what is left are the edges of repeated passages.
2. Edge runs with the same anchor meet in a task, which sorts their windows as suffixes (``suffix_sort``): equal ones
   end up side by side. Equality is checked on the bytes.
3. An anchor with very many edge runs is told apart by more text around it: runs are cut by where in the window the
   anchor lies, and parts only meet if they agree in all bytes that such windows share. Parts that repeat in full are
   settled by counting again, parts alone with their bytes have no repeats, and the rest are cut in halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.llm.saved import saved
from kinesync.llm.suffix_sort import PrefixHashes, same_bytes, sort_suffixes
from kinesync.llm.textblocks import BLOCK_BYTES, mix, row_blocks, text_bytes

GRAM = 32
TASK_RUNS = 2_000
ROW = ["row_a", "row_b"]  # two hashes of a whole text: equal texts repeat in the same places
PAIRED = [*ROW, "start", "stop", "place", "settled", "passage"]
SPANS = "array<struct<start:long,stop:long>>"


def anchored_runs(ends: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, anchor place from start, anchor hash, text hash, other text hash)`` of every run."""
    n = len(data)
    first, last = ends[:-1], ends[1:] - length
    has = last >= first
    marks = np.zeros(n + 1, np.int8)
    marks[first[has]] = 1
    np.add.at(marks, last[has] + 1, -1)
    valid = np.cumsum(marks[:-1], dtype=np.int8) > 0
    if not valid.any():
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 3
    hashes, others = PrefixHashes(data), PrefixHashes(data, 1)
    at = np.arange(n - GRAM + 1)
    grams, width = hashes.of(at, at + GRAM), length - GRAM + 1
    bits = np.uint64(int(n).bit_length())
    keys = (grams >> bits << bits) | at.astype(np.uint64)  # equal hashes: the first one
    padded = np.full((len(keys) // width + 2) * width, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[:len(keys)] = keys
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    windows = np.flatnonzero(valid)
    anchor = (np.minimum(behind[windows], ahead[windows + width - 1]) & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    row = np.searchsorted(ends, windows, side="right") - 1
    begins = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))))
    count = np.diff(np.concatenate((begins, [len(windows)])))
    start, anchor, row = windows[begins], anchor[begins], row[begins]
    stop = start + count - 1 + length
    return row, start - ends[row], count, anchor - start, grams[anchor], hashes.of(start, stop), others.of(start, stop)


def _stretches(rows: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Blocks of texts. A very long text comes in overlapping parts, so that each of its windows is in one part."""
    ends, data = text_bytes(rows.column("text"))
    if rows.num_rows > 1 or len(data) <= 2 * BLOCK_BYTES:
        yield ends, data, 0
        return
    for start in range(0, len(data) - length + 1, BLOCK_BYTES):
        part = data[start:start + BLOCK_BYTES + length - 1]
        yield np.array([0, len(part)]), part, start


def _run_rows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                for ends, data, skipped in _stretches(rows, length):
                    row, start, count, place, *hashes = anchored_runs(ends, data, length)
                    packed = ((start + skipped) * length + count - 1) * length + place
                    yield pa.RecordBatch.from_arrays(
                        [*[rows.column(c).take(pa.array(row)) for c in ROW], pa.array(packed), *[pa.array(h.view(np.int64)) for h in hashes]],
                        [*ROW, "run", "anchor", "text_a", "text_b"])

    return run


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every wanted run of each row."""
    for batch in batches:
        for rows in row_blocks(batch, "text"):
            ends, data = text_bytes(rows.column("text"))
            wanted = rows.column("wanted")
            flat = wanted.flatten()
            row = np.repeat(np.arange(rows.num_rows), np.diff(wanted.offsets.to_numpy()))
            start = ends[row] + flat.field("start").to_numpy()
            stop = start + flat.field("bytes").to_numpy()
            text = pa.array([data[a:b].tobytes() for a, b in zip(start, stop)], pa.binary())
            yield pa.RecordBatch.from_arrays([*[rows.column(c).take(pa.array(row)) for c in ROW], *flat.flatten(), text],
                                             [*ROW, *[f.name for f in flat.type], "passage"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups of rows with one anchor and salt, some at a time."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        for part in row_blocks(batch, "passage", BLOCK_BYTES // 4):
            kept.append(part)
            table = pa.Table.from_batches(kept)
            if table["passage"].nbytes < BLOCK_BYTES // 4:
                continue
            keys = np.stack([table["anchor"].to_numpy(), table["salt"].to_numpy()])
            cut = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0))
            if len(cut):
                yield table.slice(0, int(cut[-1]) + 1)
                kept = table.slice(int(cut[-1]) + 1).to_batches()
    if kept:
        yield pa.Table.from_batches(kept)


def _pair_windows(length: int):
    """Sort the windows of each group. Gives the byte ranges of repeats, and the runs of very common anchors as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            common = table["spread"]
            for batch in table.filter(common).select([*ROW, "start", "place", "settled", "passage"]).to_batches():
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.nulls(batch.num_rows, pa.int64()), *batch.columns[3:]], PAIRED)
            table = table.filter(pa.compute.invert(common))
            if not table.num_rows:
                continue
            ends, data = text_bytes(pa.concat_arrays(table["passage"].chunks))
            start, place, settled = (table[c].to_numpy() for c in ("start", "place", "settled"))
            count = np.diff(ends) - length + 1
            member = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(member)) - np.repeat(np.cumsum(count) - count, count)
            key = np.stack([table["anchor"].to_numpy(), table["salt"].to_numpy()])
            group = np.concatenate(([0], np.cumsum((key[:, 1:] != key[:, :-1]).any(axis=0))))
            # Equal windows have their anchor at the same place.
            kind = group[member] * length + place[member] - nth
            order = np.argsort(kind, kind="stable")
            first = np.flatnonzero(np.concatenate(([True], kind[order][1:] != kind[order][:-1], [True])))
            hashes = PrefixHashes(data)
            at = sort_suffixes(hashes, (ends[member] + nth)[order], first, length)
            side = np.flatnonzero(hashes.equal(at[:-1], at[1:], length) & (kind[order][1:] == kind[order][:-1]))
            side = side[same_bytes(data, at[side], at[side + 1], length)]
            found = np.zeros(len(data) + 1, bool)
            found[at[side]] = found[at[side + 1]] = True

            windows = ends[member] + nth
            twice = found[windows] & ~settled[member]
            opens = np.flatnonzero(twice & ~(np.concatenate(([False], twice[:-1])) & (nth > 0)))
            closes = np.flatnonzero(twice & ~(np.concatenate((twice[1:], [False])) & (nth < count[member] - 1)))
            of, none = member[opens], len(opens)
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(table[c].to_numpy()[of]) for c in ROW], pa.array(start[of] + nth[opens]), pa.array(start[member[closes]] + nth[closes] + length),
                 pa.nulls(none, pa.int64()), pa.nulls(none, pa.bool_()), pa.nulls(none, pa.binary())], PAIRED)

    return run


def _parts(length: int, width: int):
    """Cut runs where the anchor's place in the window passes a multiple of ``width``.

    ``shared`` hashes the bytes that all windows of such a part have in common, also in other runs, and ``text_a`` and
    ``text_b`` all of the part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "passage"):
                ends, data = text_bytes(rows.column("passage"))
                place, windows = rows.column("place").to_numpy(), np.diff(ends) - length + 1
                low = (place - windows + 1) // width
                parts = place // width - low + 1
                row = np.repeat(np.arange(len(parts)), parts)
                bucket = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                most = np.minimum((bucket + 1) * width - 1, length - GRAM)  # bytes before the anchor, at most
                first = np.maximum(0, place[row] - most)
                last = np.minimum(windows[row] - 1, place[row] - bucket * width)
                anchor, begin, stop = ends[row] + place[row], ends[row] + first, ends[row] + last + length
                hashes = PrefixHashes(data)
                digests = [mix(hashes.of(anchor - bucket * width, anchor - most + length) ^ bucket.astype(np.uint64)), hashes.of(begin, stop), PrefixHashes(data, 1).of(begin, stop)]
                text = pa.array([data[a:b].tobytes() for a, b in zip(begin, stop)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c).take(pa.array(row)) for c in ROW], pa.array(rows.column("start").to_numpy()[row] + first), pa.array(place[row] - first),
                     rows.column("settled").take(pa.array(row)), text, *[pa.array(d.view(np.int64)) for d in digests]],
                    [*ROW, "start", "place", "settled", "passage", "shared", "text_a", "text_b"])

    return run


def _repeats_of_common(runs: DataFrame, length: int) -> DataFrame:
    """``row_a``, ``row_b``, ``start`` and ``stop`` of repeats among runs of very common anchors."""
    found = runs.select(*ROW, "start", F.col("start").alias("stop")).where("false")
    width = 1 << (length - GRAM).bit_length()
    while width > 1 and not runs.isEmpty():
        width //= 2
        parts = saved(runs.mapInArrow(_parts(length, width), "row_a long, row_b long, start long, place long, settled boolean, passage binary, "
                                                            "shared long, text_a long, text_b long"))
        same = ["shared", "text_a", "text_b"]
        kinds = parts.groupBy(*same).agg(F.count("*").alias("n"), F.max("settled").alias("settled"),
                                         F.min(F.struct(*ROW, "start", "place", "passage")).alias("one"))
        whole = parts.where("not settled").join(kinds.where("n > 1").select(*same), same)
        found = found.unionByName(whole.select(*ROW, "start", (F.col("start") + F.octet_length("passage")).alias("stop")))
        settled = F.col("settled") | (F.col("n") > 1)
        open_ = kinds.groupBy("shared").agg(F.count("*").alias("kinds"), F.min(settled).alias("all_settled")).where("kinds > 1 and not all_settled").select("shared")
        runs = saved(kinds.join(open_, "shared").select("one.*", settled.alias("settled")))
    return found


def repeated_spans(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``text`` and ``spans``: the byte ranges of ``text`` that repeat anywhere, as separate maximal runs.

    Texts are taken as UTF-8 bytes and windows don't cross from one to the next. Null and short texts have no spans.
    Equal texts of at least ``length`` bytes repeat in full, also where a row is repeated.
    """
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("row_a"), F.hash("text").cast("long").alias("row_b"))
    texts = keyed.where(F.octet_length("text") >= length).select(*ROW, "text")
    runs = saved(texts.mapInArrow(_run_rows(length), "row_a long, row_b long, run long, anchor long, text_a long, text_b long"))
    common = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    live = saved(runs.join(common, "anchor"))
    place, rest = F.col("run") % length, F.floor(F.col("run") / length)
    start, size = F.floor(rest / length), rest % length + length
    kinds = (live.groupBy("anchor", "text_a", "text_b")
             .agg(F.count("*").alias("n"), F.min(F.struct(*ROW, "run")).alias("one")))
    whole = (live.join(kinds.where("n > 1").select("text_a", "text_b", "anchor"), ["anchor", "text_a", "text_b"])
             .select(*ROW, start.alias("start"), (start + size).alias("stop")))

    edges = kinds.groupBy("anchor").agg(F.count("*").alias("members"), F.min("n").alias("least")).where("members > 1 and least = 1")
    edges = (kinds.join(edges, "anchor").select("anchor", "members", (F.col("n") > 1).alias("settled"), "one.*")
             .select(*ROW, F.struct("anchor", F.pmod("row_a", F.ceil(F.col("members") / TASK_RUNS)).cast("int").alias("salt"),
                                    (F.col("members") > TASK_RUNS).alias("spread"), "settled", start.alias("start"),
                                    size.alias("bytes"), place.alias("place")).alias("run"))
             .groupBy(*ROW).agg(F.collect_list("run").alias("wanted")))
    passages = (texts.join(edges, ROW).dropDuplicates(ROW)
                .mapInArrow(_passages, "row_a long, row_b long, anchor long, salt int, spread boolean, settled boolean, "
                                       "start long, bytes long, place long, passage binary"))
    paired = saved(passages.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt")
                   .mapInArrow(_pair_windows(length), "row_a long, row_b long, start long, stop long, place long, settled boolean, passage binary"))
    common = paired.where("passage is not null").drop("stop")
    ranges = (whole.unionByName(paired.where("passage is null").select(*ROW, "start", "stop"))
              .unionByName(_repeats_of_common(common, length))
              .groupBy(*ROW).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("ranges")))
    merged = F.aggregate("ranges", F.expr(f"cast(array() as {SPANS})"), lambda done, x: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= x["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                 F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["stop"], x["stop"]).alias("stop")))))
        .otherwise(F.concat(done, F.array(x))))
    spans = ranges.select(*ROW, merged.alias("spans"))
    return keyed.join(spans, ROW, "left").select("doc_id", "text", F.coalesce("spans", F.expr(f"cast(array() as {SPANS})")).alias("spans"))


def without_spans(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``rest``: the bytes of ``text`` outside ``spans``, in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_blocks(batch, "text"):
                ends, data = text_bytes(rows.column("text"))
                whole, out = data.tobytes(), []
                for a, b, spans in zip(ends[:-1].tolist(), ends[1:].tolist(), rows.column("spans").to_pylist()):
                    cuts = [a, *[a + x[k] for x in spans for k in ("start", "stop")], b]
                    out.append(b"".join(whole[i:j] for i, j in zip(cuts[::2], cuts[1::2])))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(ends)), rows.column("spans"), pa.array(out, pa.binary())],
                                                 ["doc_id", "n_bytes", "spans", "rest"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans")
            .mapInArrow(run, f"doc_id long, n_bytes long, spans {SPANS}, rest binary"))
