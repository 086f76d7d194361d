"""Alerts while recording: no aligned sample within the timeout after a recording's start.

An alert can't wait for late messages, so it is raised from what has arrived
and followed by changes: a later row of the same recording corrects its
figures or withdraws it. Adding a message never moves the first sample to a
later time. The state of a recording is therefore only its messages up to the
first sample known, and a new one is looked for from the earliest new message on.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from kinesync.operators.kernels import ApproxSyncKernel

MINUTE_US = 60_000_000
COLS = ["stamp_us", "msg_id", "tcode"]
CHANGES = "recording_id long, change_no long, raised boolean, first_sample_us long, wait_us long"


class _AlertProcessor(StatefulProcessor):
    def __init__(self, kernel: ApproxSyncKernel, timeout_us: int, horizon_us: int):
        self.kernel = kernel
        self.timeout = timeout_us
        self.horizon = horizon_us

    def init(self, handle) -> None:
        self.handle = handle
        self.meta = handle.getValueState("meta", "blob binary")
        self.minutes = handle.getMapState("minutes", "minute long", "rows binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues):
        wm_us = timerValues.getCurrentWatermarkInMs() * 1000
        new = pd.concat(list(rows))
        new = new[new["received_us"] >= wm_us]  # earlier ones can be copies of messages no longer kept
        if len(new):
            start = int(new["start_us"].iloc[0])
            meta = pickle.loads(self.meta.get()[0]) if self.meta.exists() else {
                "first": None, "settled": False, "latest": start, "shown": (False, None), "changes": 0, "start": start}
            meta["latest"] = max(meta["latest"], int(new["received_us"].max()))
            if not meta["settled"]:
                useful = new[(new["tcode"] >= 0) & (new["stamp_us"] <= (np.inf if meta["first"] is None else meta["first"]))]
                if len(useful):
                    self._keep(useful[COLS].to_numpy(np.int64))
                    self._look(meta, int(useful["stamp_us"].min()))
            yield from self._report(key, meta, wm_us)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._report(key, pickle.loads(self.meta.get()[0]), timerValues.getCurrentWatermarkInMs() * 1000)

    def _keep(self, rows: np.ndarray) -> None:
        minutes = rows[:, 0] // MINUTE_US
        for m in np.unique(minutes).tolist():
            known = self.minutes.getValue((m,))[0] if self.minutes.containsKey((m,)) else b""
            self.minutes.updateValue((m,), (bytes(known) + rows[minutes == m].tobytes(),))

    def _look(self, meta: dict, since_us: int) -> None:
        """Find the first sample again; before ``since_us`` nothing is new, and so no sample."""
        state = self.kernel.start()
        for m in sorted(k[0] for k in self.minutes.keys()):
            if m < (since_us - self.kernel.slop) // MINUTE_US:
                continue
            if meta["first"] is not None and m > meta["first"] // MINUTE_US:
                self.minutes.removeKey((m,))
                continue
            rows = pd.DataFrame(np.frombuffer(self.minutes.getValue((m,))[0], np.int64).reshape(-1, 3), columns=COLS)
            rows = rows.drop_duplicates("msg_id").sort_values(["stamp_us", "msg_id"])
            state, out = self.kernel.feed(state, {c: rows[c].to_numpy() for c in COLS})
            if len(out["stamp_us"]):
                meta["first"] = int(out["stamp_us"][0])

    def _report(self, key, meta: dict, wm_us: int):
        """Forget what is final, then tell what changed about the alert."""
        final_us = wm_us - self.horizon
        meta["settled"] = meta["settled"] or (meta["first"] is not None and meta["first"] < final_us)
        kept = []
        for m in [k[0] for k in self.minutes.keys()]:
            if meta["settled"] or (m + 1) * MINUTE_US + self.kernel.slop <= final_us:
                self.minutes.removeKey((m,))
            else:
                kept.append(m)
        first, deadline = meta["first"], meta["start"] + self.timeout
        passed = max(meta["latest"], wm_us) > deadline
        raised = passed and (first is None or first > deadline)
        now = (raised, first if raised else None)
        changed = now != meta["shown"]
        if changed:
            meta["shown"] = now
            meta["changes"] += 1
        self.meta.update((pickle.dumps(meta),))
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        wakes = [] if passed else [deadline // 1000 + 1]
        if kept:
            wakes.append(((min(kept) + 1) * MINUTE_US + self.kernel.slop + self.horizon) // 1000 + 1)
        if wakes:
            self.handle.registerTimer(max(min(wakes), wm_us // 1000 + 1))
        if changed:
            wait = None if now[1] is None else now[1] - meta["start"]
            yield pd.DataFrame({"recording_id": [key[0]], "change_no": [meta["changes"]], "raised": [raised],
                                "first_sample_us": pd.array([now[1]], "Int64"), "wait_us": pd.array([wait], "Int64")})


def alert_changes(events: DataFrame, kernel: ApproxSyncKernel, timeout_us: int, horizon_us: int) -> DataFrame:
    """Changes of each recording's alert, numbered by ``change_no``: raised or corrected (``raised``), or withdrawn.

    ``events`` has recording_id, start_us, msg_id, received_us, stamp_us and tcode, below zero for messages that only
    show that time passes, and a watermark on its arrival time.
    """
    return events.groupBy("recording_id").transformWithStateInPandas(
        _AlertProcessor(kernel, timeout_us, horizon_us), CHANGES, "Append", "EventTime")


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all ``changes``, at most one for each recording."""
    last = changes.groupBy("recording_id").agg(F.max_by(F.struct("raised", "first_sample_us", "wait_us"), "change_no").alias("last"))
    return last.where("last.raised").select("recording_id", "last.first_sample_us", "last.wait_us")
