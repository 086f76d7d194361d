"""Live alignment of very long recordings, split at pauses.

Messages at least the slop apart never share a sample, so a pause of that
length cuts a recording into stretches that can be aligned on their own. Where
the pauses lie is only known once late messages are in. State is therefore
kept by slot of event time, not by recording, so one recording spreads over
many tasks. A slot is released as a whole when no accepted message can still
fall into it: stretches with a pause on both sides are aligned right there.
What touches a neighbouring slot without a pause goes on to a second step,
which joins such pieces by recording and holds only the open end of the last
one. A recording without any pause takes that path whole.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from kinesync.operators.kernels import ApproxSyncKernel

SLOT_US = 600_000_000
#: The slot of pieces that go on to be joined; real slots are stamps after 1970 and so never negative.
JOINED = -1

L = T.LongType()
SAMPLE_COLS = ("stretch_us", "sample_no", "stamp_us", "spread_us")


class StretchAligner:
    """Approximate-time samples of ordered rows, numbered within each stretch; ``slop_us`` must be positive."""

    def __init__(self, n_topics: int, slop_us: int, depth: int, id_cols):
        self.kernel = ApproxSyncKernel(n_topics, slop_us, depth, id_cols)
        self.slop = slop_us
        self.columns = [*SAMPLE_COLS, *id_cols]

    def align(self, before, rows: pd.DataFrame):
        """(state after, samples) of ``rows`` in (stamp, msg_id) order; ``before`` is the state of an open stretch or None."""
        state, last, stretch, count = before or (self.kernel.start(), None, None, 0)
        stamps = rows["stamp_us"].to_numpy(np.int64)
        first_gap = self.slop if last is None else stamps[0] - last
        starts = stamps[np.append(first_gap, np.diff(stamps)) >= self.slop]
        if first_gap < self.slop:
            starts = np.append(stretch, starts)
        state, out = self.kernel.feed(state, {c: rows[c].to_numpy() for c in ("stamp_us", "msg_id", "tcode")})
        samples = pd.DataFrame({c: np.asarray(out[c], dtype=np.int64) for c in self.columns if c in out})
        of = starts[np.searchsorted(starts, samples["stamp_us"].to_numpy(), side="right") - 1]
        samples["stretch_us"] = of
        samples["sample_no"] = np.arange(len(of)) - np.searchsorted(of, of) + np.where(of == stretch, count, 0)
        open_count = int((of == starts[-1]).sum()) + (count if starts[-1] == stretch else 0)
        return (state, int(stamps[-1]), int(starts[-1]), open_count), samples[self.columns]


class _SlotProcessor(StatefulProcessor):
    """Keeps one slot's messages until it is final, then aligns its closed stretches and hands on the rest."""

    def __init__(self, aligner: StretchAligner, slot_us: int, horizon_us: int, out_names):
        self.aligner = aligner
        self.slot_us = slot_us
        self.horizon = horizon_us
        self.out_names = out_names

    def init(self, handle) -> None:
        self.handle = handle
        self.arrived = handle.getListState("arrived", "rows binary")

    def handleInputRows(self, key, rows, timerValues):
        # Arrivals before the watermark can be copies from a slot already released.
        wm_us = timerValues.getCurrentWatermarkInMs() * 1000
        new = pd.concat([r.loc[r["received_us"] >= wm_us, ["stamp_us", "msg_id", "tcode"]] for r in rows])
        if len(new):
            if not self.arrived.exists():
                self.handle.registerTimer(-(-((key[1] + 1) * self.slot_us + self.horizon) // 1000))
            self.arrived.appendValue((new.to_numpy(np.int64).tobytes(),))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        blocks = [np.frombuffer(r[0], np.int64).reshape(-1, 3) for r in self.arrived.get()]
        self.arrived.clear()
        rows = pd.DataFrame(np.concatenate(blocks), columns=["stamp_us", "msg_id", "tcode"])
        rows = rows.drop_duplicates("msg_id").sort_values(["stamp_us", "msg_id"], ignore_index=True)
        for part in self._pieces(key[1] * self.slot_us, rows):
            if len(part):
                yield part.assign(recording_id=key[0]).reindex(columns=self.out_names, fill_value=0)

    def close(self) -> None:
        pass

    def _pieces(self, start_us: int, rows: pd.DataFrame):
        stamps, slop = rows["stamp_us"].to_numpy(), self.aligner.slop
        cuts = np.flatnonzero(np.diff(stamps) >= slop) + 1
        open_left = stamps[0] - start_us < slop
        open_right = start_us + self.slot_us - stamps[-1] <= slop - 1
        lo = (cuts[0] if len(cuts) else len(rows)) if open_left else 0
        hi = (cuts[-1] if len(cuts) else 0) if open_right else len(rows)
        if lo < hi:
            _, samples = self.aligner.align(None, rows[lo:hi])
            yield samples.assign(slot=start_us // self.slot_us)
        ends = np.ones(len(rows), bool)
        ends[lo:max(lo, hi)] = False
        yield rows[ends].assign(slot=JOINED)


class _JoinProcessor(StatefulProcessor):
    """Aligns the pieces that touch across slots; finished samples pass through by slot."""

    def __init__(self, aligner: StretchAligner):
        self.aligner = aligner

    def init(self, handle) -> None:
        self.open = handle.getValueState("open", "state binary")

    def handleInputRows(self, key, rows, timerValues):
        out_cols = ["recording_id", *self.aligner.columns]
        if key[1] != JOINED:
            for part in rows:
                yield part[out_cols]
            return
        # All pieces of earlier slots came in this micro-batch or before: slots are released in order.
        pieces = pd.concat(list(rows)).sort_values(["stamp_us", "msg_id"])
        before = pickle.loads(self.open.get()[0]) if self.open.exists() else None
        after, samples = self.aligner.align(before, pieces)
        self.open.update((pickle.dumps(after),))
        if len(samples):
            yield samples.assign(recording_id=key[0])[out_cols]

    def close(self) -> None:
        pass


def stretch_samples(events: DataFrame, aligner: StretchAligner, horizon_us: int, slot_us: int = SLOT_US) -> DataFrame:
    """Samples of a stream of accepted messages: recording_id, stretch_us, sample_no, stamp_us, spread_us and the ids.

    ``events`` has recording_id, msg_id, received_us, stamp_us and tcode, and a watermark on its arrival time.
    """
    ids = [c for c in aligner.columns if c not in SAMPLE_COLS]
    between = ["recording_id", "slot", "msg_id", "tcode", *SAMPLE_COLS, *ids]
    fields = lambda names: T.StructType([T.StructField(c, L) for c in names])
    slots = events.withColumn("slot", F.floor(F.col("stamp_us") / F.lit(slot_us))).groupBy("recording_id", "slot")
    released = slots.transformWithStateInPandas(_SlotProcessor(aligner, slot_us, horizon_us, between), fields(between), "Append", "EventTime")
    return released.groupBy("recording_id", "slot").transformWithStateInPandas(
        _JoinProcessor(aligner), fields(["recording_id", *aligner.columns]), "Append", "None")
