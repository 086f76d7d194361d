"""Exact sequential scans over range-partitioned data.

Approximate sync, rate limiting and sample-and-hold visit the messages of a
recording one by one, and each step depends on the state left by the last.
A single recording can hold a large share of all messages, so the scan must
not put a whole recording into one task.

``OrderedScan`` range-partitions the rows on (group keys, order keys); a hot
group is split over many partitions. Each partition runs a small state
machine (a *kernel*) over its rows in order inside ``mapInArrow``. Only the
first group of a partition may have started earlier, and its entry state is
the exit state of the previous partition. A first pass runs every partition
from a fresh state and reports its edges. Then the entry states are found in
one of three ways:

* kernels with an associative state (``combine``) fold the fresh exit
  states along each chain on the driver;
* kernels whose entry state matters only through a few rows at the start of
  a partition (``candidates`` and ``classify``) run every possible entry
  class in that first pass, and the driver picks the right one in order;
* kernels with ``tail_rows`` soon reach a state that a fresh start a few rows
  back would also reach, even if it never equals that of one certain fresh
  start. The first pass reports the states reached from each of a partition's
  last rows, a second one runs the next partition from each distinct one, and
  the driver picks the one that is right. A partition whose entry isn't among
  them runs once more.

In every case the answer is the same as one sequential pass.

Output rows can be numbered 0-based within their group in emission order:
each partition numbers its own outputs and adds the count of the group's
outputs in earlier partitions.

Only one small row per partition reaches the driver: its first and last group
key, the exit state of its last group and two counts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinesync.session import checkpoint_root

NO_COL = "_no"
PART_COL = "_part"

SUMMARY_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()),
    T.StructField("first_key", T.BinaryType()),
    T.StructField("last_key", T.BinaryType()),
    T.StructField("exit_state", T.BinaryType()),
    T.StructField("n_first", T.LongType()),
    T.StructField("n_last", T.LongType()),
    T.StructField("single", T.BooleanType()),
    T.StructField("cands", T.BinaryType()),
    T.StructField("tails", T.BinaryType()),
])


class Kernel:
    """A sequential state machine over the rows of one group.

    ``start`` gives the state of a fresh group; ``feed`` consumes a run of
    consecutive rows (a dict of NumPy arrays) and returns the new state and a
    dict of output columns (lists or arrays of equal length). States must be
    small and picklable; two states are equal when their pickles are.

    A kernel whose state is an associative summary of the rows seen (a
    running maximum, say) may define ``combine(earlier, later)``; boundary
    states are then folded in one pass instead of iterated.
    """

    output_fields: list[T.StructField] = []
    tail_rows = 0

    def start(self) -> Any:
        raise NotImplementedError

    def feed(self, state: Any, cols: dict[str, np.ndarray]) -> tuple[Any, dict[str, Sequence]]:
        raise NotImplementedError


def _py(v):
    return v.item() if hasattr(v, "item") else v


def _segments(group_arrays: list[np.ndarray], order_arrays: list[np.ndarray], prev_row):
    """Split a sorted batch into runs of equal group key and drop exact key repeats.

    Returns (keep mask, list of (start, end, key)) over the kept rows and the
    last full key of the batch. A row whose group and order keys equal the
    previous row's is a copy of the same message and is dropped.
    """
    n = len(group_arrays[0]) if group_arrays else len(order_arrays[0])
    all_arrays = group_arrays + order_arrays
    same_as_prev = np.ones(n, dtype=bool)
    for a in all_arrays:
        eq = np.empty(n, dtype=bool)
        eq[1:] = a[1:] == a[:-1]
        eq[0] = prev_row is not None
        same_as_prev &= eq
    if prev_row is not None and n:
        first_eq = all(_py(a[0]) == p for a, p in zip(all_arrays, prev_row))
        same_as_prev[0] = first_eq
    keep = ~same_as_prev
    last_row = tuple(_py(a[-1]) for a in all_arrays) if n else prev_row
    return keep, last_row


def _group_runs(group_arrays: list[np.ndarray], n: int):
    if n == 0:
        return []
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for a in group_arrays:
        change[1:] |= a[1:] != a[:-1]
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], n)
    return [(int(s), int(e), tuple(_py(a[s]) for a in group_arrays)) for s, e in zip(starts, ends)]


class OrderedScan:
    """Range-partitioned, sorted, de-duplicated rows ready for sequential kernels.

    ``group_cols`` identify independent sequences (a recording, or a recording
    and topic); ``order_cols`` order the rows within a group and must end in a
    unique message key, so that rows equal in all of them are copies.
    """

    def __init__(self, df: DataFrame, group_cols: list[str], order_cols: list[str],
                 num_partitions: int | None = None, already_distinct: bool = False):
        spark = df.sparkSession
        checkpoint_root(spark)
        self.group_cols = list(group_cols)
        self.order_cols = list(order_cols)
        self.columns = list(df.columns)
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = self.group_cols + self.order_cols
        # Copies share every key; dropping them first aggregates map-side, so even a message
        # copied into a large share of all rows never crowds one range partition. Inputs
        # already unique in their keys skip that shuffle.
        if not already_distinct:
            df = df.dropDuplicates(keys)
        ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
        # Rows carry the number of their partition: a later union or coalesce renumbers Spark's tasks.
        ranged = ranged.withColumn(PART_COL, F.spark_partition_id())
        # Materialise once: every pass must see the same partition boundaries,
        # and the checkpoint cuts the lineage so a lost executor re-reads it.
        self.data = ranged.checkpoint(eager=True)
        self.schema = self.data.schema

    # -- partition boundaries -------------------------------------------------
    @staticmethod
    def _continuations(summaries: dict) -> dict:
        """Map partition -> previous non-empty partition, where a group crosses the edge.

        ``summaries`` holds the state-pass row of every non-empty partition,
        with its first and last group key.
        """
        cont = {}
        prev = None
        for pid in sorted(summaries):
            s = summaries[pid]
            if prev is not None and pickle.loads(summaries[prev].last_key) == pickle.loads(s.first_key):
                cont[pid] = prev
            prev = pid
        return cont

    # -- the per-partition runner ----------------------------------------------
    def _runner(self, kernel: Kernel, entries: dict, offsets: dict, mode: str, number: bool,
                out_schema: pa.Schema | None, trials: dict | None = None):
        group_cols, order_cols = self.group_cols, self.order_cols
        in_cols = self.columns

        def run(batches: Iterator[pa.RecordBatch]):
            pid, entry, offset = None, None, 0
            prev_row = None
            cur_key = None
            state = None
            first_key = None
            n_first = 0
            n_cur = 0
            is_first_group = True
            use_cands = mode == "state" and hasattr(kernel, "candidates")
            cands = None  # (firsts, states, output counts) for the first group, or None
            cands_open = use_cands and not trials
            tail: dict[str, np.ndarray] = {}
            for batch in batches:
                if batch.num_rows == 0:
                    continue
                if pid is None:
                    pid = batch.column(PART_COL)[0].as_py()
                    offset = offsets.get(pid, 0)
                    if pid in entries:
                        entry = tuple(map(pickle.loads, entries[pid]))
                    if trials:
                        cands = (None, list(trials[pid]), [0] * len(trials[pid]))
                arrays = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in in_cols}
                keep, prev_row = _segments([arrays[c] for c in group_cols],
                                           [arrays[c] for c in order_cols], prev_row)
                if not keep.all():
                    arrays = {c: a[keep] for c, a in arrays.items()}
                n = len(arrays[in_cols[0]])
                runs = _group_runs([arrays[c] for c in group_cols], n)
                for r_i, (s, e, key) in enumerate(runs):
                    if key != cur_key:
                        if cur_key is not None and is_first_group:
                            n_first = n_cur
                            is_first_group = False
                        if cur_key is None:
                            first_key = key
                        cur_key = key
                        tail = {}
                        n_cur = 0
                        if is_first_group and entry is not None and entry[0] == key:
                            state = entry[1]
                        else:
                            state = kernel.start()
                    run_cols = {c: a[s:e] for c, a in arrays.items()}
                    if is_first_group and cands_open:
                        cands_open = False
                        found = kernel.candidates(run_cols, group_ends=r_i < len(runs) - 1)
                        if found is not None:
                            cands = (found[0], list(found[1]), [0] * len(found[1]))
                    if is_first_group and cands is not None:
                        for i, cs in enumerate(cands[1]):
                            cs, c_out = kernel.feed(cs, run_cols)
                            cands[1][i] = cs
                            cands[2][i] += len(next(iter(c_out.values()))) if c_out else 0
                    if mode == "state" and kernel.tail_rows:
                        tail = {c: np.concatenate([tail[c], a[-kernel.tail_rows:]])[-kernel.tail_rows:] if tail
                                else a[-kernel.tail_rows:] for c, a in run_cols.items()}
                    state, out = kernel.feed(state, run_cols)
                    m = len(next(iter(out.values()))) if out else 0
                    if mode == "output" and m:
                        cols = {}
                        for i, c in enumerate(group_cols):
                            cols[c] = [key[i]] * m
                        cols.update(out)
                        if number:
                            base = n_cur + (offset if is_first_group else 0)
                            cols[NO_COL] = np.arange(base, base + m, dtype=np.int64)
                        yield pa.RecordBatch.from_pydict(cols, schema=out_schema)
                    n_cur += m
            if mode == "state" and cur_key is not None:
                if is_first_group:
                    n_first = n_cur
                tails = [state]
                for k in range(len(next(iter(tail.values()))) if tail else 0):
                    reached = kernel.feed(kernel.start(), {c: a[k:] for c, a in tail.items()})[0]
                    if reached not in tails:
                        tails.append(reached)
                yield pa.RecordBatch.from_pydict({
                    "pid": [pid],
                    "first_key": [pickle.dumps(first_key)],
                    "last_key": [pickle.dumps(cur_key)],
                    "exit_state": [pickle.dumps(state)],
                    "n_first": [n_first],
                    "n_last": [n_cur],
                    "single": [is_first_group],
                    "cands": [pickle.dumps(cands) if cands is not None else None],
                    "tails": [pickle.dumps(tails)],
                }, schema=SUMMARY_SCHEMA_ARROW)

        return run

    def _state_pass(self, kernel: Kernel, entries: dict, pids: list[int] | None, trials: dict | None = None):
        """Summary rows (exit state, first and last key, counts) of partitions ``pids``, or of all."""
        df = self.data if pids is None else self.data.where(F.col(PART_COL).isin(pids))
        runner = self._runner(kernel, entries, {}, "state", False, None, trials)
        rows = df.mapInArrow(runner, SUMMARY_SCHEMA).collect()
        return {r.pid: r for r in rows}

    def _resolve(self, kernel: Kernel):
        """Entry states and output offsets that make every partition exact.

        The first pass runs every partition from a fresh state; it gives the
        partition edges and, for associative kernels, everything needed. Other
        kernels need a second pass over the partitions inside one long group.
        """
        summaries: dict[int, Any] = self._state_pass(kernel, {}, None)
        cont = self._continuations(summaries)
        if not cont:
            return {}, {}
        entries: dict[int, tuple] = {}
        combine = getattr(kernel, "combine", None)
        single_cont = [p for p in cont if summaries[p].single]
        if hasattr(kernel, "classify") and all(summaries[p].cands is not None for p in single_cont):
            # Each single-group partition ran every possible entry class in the first pass:
            # walk the partitions in order and pick the class of the actual entry.
            exits: dict[int, Any] = {}
            n_last: dict[int, int] = {}
            for pid in sorted(summaries):
                s = summaries[pid]
                exits[pid], n_last[pid] = pickle.loads(s.exit_state), s.n_last
                if pid not in cont:
                    continue
                prev = cont[pid]
                entries[pid] = (bytes(summaries[prev].last_key), pickle.dumps(exits[prev]))
                if s.single:
                    firsts, states, counts = pickle.loads(s.cands)
                    k = kernel.classify(exits[prev], firsts)
                    exits[pid] = kernel.candidate_exit(exits[prev], k, firsts, states[k])
                    n_last[pid] = counts[k]
            return entries, self._offsets(cont, summaries, n_last)
        if combine is not None:
            # Associative state: fold the fresh exit states along each chain.
            carried: dict[int, Any] = {}
            for pid, prev in sorted(cont.items()):
                s = summaries[prev]
                exit_state = pickle.loads(s.exit_state)
                if s.single and prev in carried:
                    exit_state = combine(carried[prev], exit_state)
                carried[pid] = exit_state
                entries[pid] = (bytes(s.last_key), pickle.dumps(exit_state))
        else:
            trials = {p: pickle.loads(summaries[cont[p]].tails) for p in single_cont}
            tried = self._state_pass(kernel, {}, single_cont, trials) if single_cont else {}
            exits = {p: pickle.loads(s.exit_state) for p, s in summaries.items()}
            n_last = {p: s.n_last for p, s in summaries.items()}
            for pid, prev in sorted(cont.items()):
                entries[pid] = (bytes(summaries[prev].last_key), pickle.dumps(exits[prev]))
                if pid not in trials:
                    continue
                if exits[prev] in trials[pid]:
                    _, states, counts = pickle.loads(tried[pid].cands)
                    k = trials[pid].index(exits[prev])
                    exits[pid], n_last[pid] = states[k], counts[k]
                else:
                    again = self._state_pass(kernel, entries, [pid])[pid]
                    exits[pid], n_last[pid] = pickle.loads(again.exit_state), again.n_last
            return entries, self._offsets(cont, summaries, n_last)
        return entries, self._offsets(cont, summaries, {p: s.n_last for p, s in summaries.items()})

    @staticmethod
    def _offsets(cont: dict, summaries: dict, n_last: dict) -> dict:
        """Outputs of a partition's first group in earlier partitions."""
        offsets: dict[int, int] = {}
        for pid, prev in sorted(cont.items()):
            offsets[pid] = n_last[prev] + (offsets.get(prev, 0) if summaries[prev].single else 0)
        return offsets

    def run(self, kernel: Kernel, number: bool = False) -> DataFrame:
        """Apply ``kernel`` to every group; returns group columns, kernel outputs and ``_no``."""
        entries, offsets = self._resolve(kernel)
        fields = [self.schema[c] for c in self.group_cols] + list(kernel.output_fields)
        if number:
            fields.append(T.StructField(NO_COL, T.LongType()))
        spark_schema = T.StructType(fields)
        arrow_schema = _to_arrow_schema(spark_schema)
        runner = self._runner(kernel, entries, offsets, "output", number, arrow_schema)
        return self.data.mapInArrow(runner, spark_schema)


def _to_arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


SUMMARY_SCHEMA_ARROW = _to_arrow_schema(SUMMARY_SCHEMA)
