"""Event-time ordered processing of a live message log.

Messages arrive in ``received_at`` order, but the sequential kernels
(alignment, rate limit, episodes, holds) must see each recording's messages
in stamp order. A message is accepted when it arrives at most ``horizon``
after its stamp. With a watermark on ``received_at``, every later accepted
message has ``received_at >= watermark`` and therefore a stamp of at least
``watermark - horizon``; so all buffered messages stamped before that bound
are final and can be fed to the kernel in order. The result equals one batch
pass over the accepted messages, whatever the micro-batch sizes.

One ``transformWithStateInPandas`` step per job, keyed by recording, holds:

* the accepted rows that are not yet final (keys and small payloads only),
  as map state keyed by minute of event time, so an arrival rewrites only its
  minute and a release drops whole minutes;
* the ids of recent arrivals, keyed by ten seconds of arrival time, to drop
  copies (a copy arrives with its original's arrival time);
* the kernel state and the number of rows emitted so far (for numbering).

A minute is dropped once final, and an arrival bucket once the watermark
passes it (Spark then drops any later copy as late). An end-of-input marker
moves the watermark past every stamp and flushes the buffers; kernels with a
``finish`` method then emit their last rows. An event-time timer per
recording wakes it when its oldest buffered minute may be final.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from kinesync.operators.scan import Kernel

HORIZON_US = 6 * 3600 * 1_000_000
END_OF_INPUT_MS = 253_402_214_400_000 // 2  # about the year 5985: later than any real arrival
NO_COL = "_no"


BUFFER_BUCKET_US = 60_000_000
SEEN_BUCKET_US = 10_000_000


class _OrderedProcessor(StatefulProcessor):
    def __init__(self, kernel: Kernel, key_cols, event_col, order_cols, feed_cols, keep_cols, horizon_us,
                 number, out_names):
        self.kernel = kernel
        self.key_cols = key_cols
        self.event_col = event_col
        self.order_cols = order_cols
        self.feed_cols = feed_cols
        self.keep_cols = keep_cols
        self.horizon = horizon_us
        self.number = number
        self.out_names = out_names

    def init(self, handle) -> None:
        self.handle = handle
        self.meta = handle.getValueState("meta", "blob binary")
        self.buffer = handle.getMapState("buffer", "bucket long", "rows binary")
        self.seen = handle.getMapState("seen", "bucket long", "ids binary")

    def handleInputRows(self, key, rows, timerValues):
        parts = [p[self.keep_cols] for p in rows if len(p)]
        new = pd.concat(parts, ignore_index=True) if parts else None
        yield from self._step(key, timerValues.getCurrentWatermarkInMs(), new)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield from self._step(key, timerValues.getCurrentWatermarkInMs(), None)

    def close(self) -> None:
        pass

    # -- state helpers ------------------------------------------------------------
    def _emit(self, key, out: dict, start_no: int):
        m = len(next(iter(out.values()))) if out else 0
        if not m:
            return None
        cols = {c: [key[i]] * m for i, c in enumerate(self.key_cols)}
        cols.update({k: list(v) if not isinstance(v, np.ndarray) else v for k, v in out.items()})
        if self.number:
            cols[NO_COL] = np.arange(start_no, start_no + m, dtype=np.int64)
        return pd.DataFrame(cols, columns=self.out_names)

    def _new_arrivals(self, new: pd.DataFrame, wm_us: int) -> pd.DataFrame:
        # Mirror the watermark: an arrival older than it is late (a copy of a handled message).
        new = new[new["received_us"] >= wm_us - 1000].drop_duplicates("msg_id")
        if not len(new):
            return new
        buckets = (new["received_us"] // SEEN_BUCKET_US).to_numpy(np.int64)
        keep = np.ones(len(new), bool)
        ids = new["msg_id"].to_numpy(np.int64)
        for b in np.unique(buckets).tolist():
            mask = buckets == b
            stored = self.seen.getValue((b,)) if self.seen.containsKey((b,)) else None
            known = np.frombuffer(stored[0], dtype=np.int64) if stored else np.empty(0, np.int64)
            fresh = mask & ~np.isin(ids, known)
            keep &= ~mask | fresh
            self.seen.updateValue((b,), (np.concatenate([known, ids[fresh]]).tobytes(),))
        return new[keep]

    def _buffer(self, rows: pd.DataFrame) -> None:
        buckets = (rows[self.event_col] // BUFFER_BUCKET_US).to_numpy(np.int64)
        for b in np.unique(buckets).tolist():
            part = rows[buckets == b]
            if self.buffer.containsKey((b,)):
                part = pd.concat([pickle.loads(self.buffer.getValue((b,))[0]), part], ignore_index=True)
            self.buffer.updateValue((b,), (pickle.dumps(part, protocol=pickle.HIGHEST_PROTOCOL),))

    def _release(self, cutoff_us: int | None) -> pd.DataFrame | None:
        """Remove and return the buffered rows stamped before ``cutoff_us`` (all rows when None)."""
        ready = []
        for b in sorted(k[0] for k in self.buffer.keys()):
            if cutoff_us is not None and b * BUFFER_BUCKET_US >= cutoff_us:
                break
            part = pickle.loads(self.buffer.getValue((b,))[0])
            if cutoff_us is None or (b + 1) * BUFFER_BUCKET_US <= cutoff_us:
                ready.append(part)
                self.buffer.removeKey((b,))
                continue
            final = part[self.event_col].to_numpy(np.int64) < cutoff_us
            if final.any():
                ready.append(part[final])
                self.buffer.updateValue((b,), (pickle.dumps(part[~final].reset_index(drop=True),
                                                            protocol=pickle.HIGHEST_PROTOCOL),))
        return pd.concat(ready, ignore_index=True) if ready else None

    def _step(self, key, wm_ms: int, new):
        wm_us = wm_ms * 1000
        end = wm_ms >= END_OF_INPUT_MS
        meta = pickle.loads(self.meta.get()[0]) if self.meta.exists() else {
            "k": self.kernel.start(), "n": 0, "done": False}
        if new is not None and len(new):
            new = self._new_arrivals(new, wm_us)
            if len(new):
                self._buffer(new)
        outs = []
        ready = self._release(None if end else wm_us - self.horizon)
        if ready is not None and len(ready):
            ready = ready.sort_values(self.order_cols, kind="mergesort")
            meta["k"], out = self.kernel.feed(meta["k"], {c: ready[c].to_numpy() for c in self.feed_cols})
            df = self._emit(key, out, meta["n"])
            if df is not None:
                meta["n"] += len(df)
                outs.append(df)
        if end and hasattr(self.kernel, "finish") and not meta["done"]:
            meta["k"], out = self.kernel.finish(meta["k"])
            meta["done"] = True
            df = self._emit(key, out, meta["n"])
            if df is not None:
                meta["n"] += len(df)
                outs.append(df)
        for b in [k[0] for k in self.seen.keys()]:
            if (b + 1) * SEEN_BUCKET_US <= wm_us - 1000:
                self.seen.removeKey((b,))
        self.meta.update((pickle.dumps(meta, protocol=pickle.HIGHEST_PROTOCOL),))
        for t in list(self.handle.listTimers()):
            self.handle.deleteTimer(t)
        if not end:
            # Wake when the oldest buffered minute may hold final rows, else at end of input.
            first = min((k[0] for k in self.buffer.keys()), default=None)
            wake_ms = END_OF_INPUT_MS - 1 if first is None else (first * BUFFER_BUCKET_US + self.horizon) // 1000 + 1
            self.handle.registerTimer(max(wake_ms, wm_ms + 1))
        yield from outs


def ordered_stream(events: DataFrame, kernel: Kernel, key_cols: Sequence[str], event_col: str,
                   order_cols: Sequence[str], feed_cols: Sequence[str], horizon_us: int = HORIZON_US,
                   number: bool = False) -> DataFrame:
    """Run ``kernel`` over each key's rows in ``order_cols`` order as they become final.

    ``events`` must be a streaming DataFrame with a watermark on
    ``received_at`` and columns ``key_cols``, ``msg_id``, ``received_us``,
    ``event_col`` (microseconds) and ``feed_cols``. Rows whose ``msg_id`` was
    seen before are copies and are dropped. Returns ``key_cols``, the kernel
    outputs and, with ``number``, ``_no``: the 0-based output position per key.
    """
    key_cols = list(key_cols)
    order_cols = list(order_cols)
    feed_cols = list(feed_cols)
    keep_cols = list(dict.fromkeys([event_col, "msg_id", "received_us", *order_cols, *feed_cols]))
    schema = events.schema
    out_fields = [schema[c] for c in key_cols] + list(kernel.output_fields)
    if number:
        out_fields.append(T.StructField(NO_COL, T.LongType()))
    out_schema = T.StructType(out_fields)
    processor = _OrderedProcessor(kernel, key_cols, event_col, order_cols, feed_cols, keep_cols, int(horizon_us),
                                  number, [f.name for f in out_fields])
    return events.groupBy(*key_cols).transformWithStateInPandas(processor, out_schema, "Append", "EventTime")
