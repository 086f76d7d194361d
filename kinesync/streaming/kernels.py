"""Kernels that streams add on top of the batch ones.

A stream cannot rank or number in a second pass, so episode numbering,
window totals and tick generation run inside the same ordered step, as kernels
chained after the alignment kernel. ``finish`` emits what only end of input
makes final (the last window, the last ticks).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import types as T

from kinesync.operators.scan import Kernel

L = T.LongType()


class Chain(Kernel):
    """Feed the outputs of ``first`` to ``second``; only ``second``'s outputs leave."""

    def __init__(self, first: Kernel, second: Kernel):
        self.first = first
        self.second = second
        self.output_fields = list(second.output_fields)

    def start(self):
        return (self.first.start(), self.second.start())

    def feed(self, state, cols):
        s1, s2 = state
        s1, out1 = self.first.feed(s1, cols)
        mid = {k: np.asarray(v) for k, v in out1.items()}
        s2, out2 = self.second.feed(s2, mid)
        return (s1, s2), out2

    def finish(self, state):
        s1, s2 = state
        if hasattr(self.second, "finish"):
            s2, out = self.second.finish(s2)
            return (s1, s2), out
        return state, {}


class WindowTotalKernel(Kernel):
    """Rows per window of ``stamp_us`` and the running total, emitted when a window closes.

    Rows arrive in stamp order, so a window is closed by the first row of a
    later window or by end of input. Empty windows never appear.
    """

    output_fields = [T.StructField("window_start_us", L), T.StructField("samples", L), T.StructField("total", L)]

    def __init__(self, window_us: int):
        self.window = window_us

    def start(self):
        return (None, 0, 0)

    def feed(self, state, cols):
        cur, n, total = state
        out = {"window_start_us": [], "samples": [], "total": []}
        for s in np.asarray(cols.get("stamp_us", []), dtype=np.int64).tolist():
            w = (s // self.window) * self.window
            if cur is not None and w != cur:
                total += n
                out["window_start_us"].append(cur)
                out["samples"].append(n)
                out["total"].append(total)
                n = 0
            cur = w
            n += 1
        return (cur, n, total), out

    def finish(self, state):
        cur, n, total = state
        if cur is None or n == 0:
            return state, {}
        return (cur, 0, total + n), {"window_start_us": [cur], "samples": [n], "total": [total + n]}


class EpisodeNumberKernel(Kernel):
    """Number episodes that hold frames, and frames within an episode, as frames arrive in order.

    Input: the output of ``SwitchEpisodeKernel`` (msg_id, stamp_us, ep_t, ep_id).
    """

    output_fields = [T.StructField("msg_id", L), T.StructField("episode_id", L), T.StructField("frame_idx", L)]

    def start(self):
        return (None, -1, 0)

    def feed(self, state, cols):
        key, ep, idx = state
        out = {"msg_id": [], "episode_id": [], "frame_idx": []}
        for m, t, i in zip(np.asarray(cols.get("msg_id", [])).tolist(), np.asarray(cols.get("ep_t", [])).tolist(),
                           np.asarray(cols.get("ep_id", [])).tolist()):
            if (t, i) != key:
                key, ep, idx = (t, i), ep + 1, 0
            out["msg_id"].append(m)
            out["episode_id"].append(ep)
            out["frame_idx"].append(idx)
            idx += 1
        return (key, ep, idx), out


class TickHoldKernel(Kernel):
    """Latest message of each topic at every tick of a fixed-rate clock, ticks made on the fly.

    Rows: ``t_us``, ``msg_id``, ``tcode`` and ``start_us`` (the clock origin).
    A tick is final once a message stamped after it has been seen; the ticks
    up to the last stamp are emitted at end of input. A message stamped
    exactly at a tick counts for it. Ticks before every topic has a message
    are dropped.
    """

    def __init__(self, n_topics: int, step_us: int, id_names: Sequence[str]):
        self.n = n_topics
        self.step = step_us
        self.id_names = list(id_names)
        self.output_fields = [T.StructField("tick_us", L)] + [T.StructField(c, L) for c in self.id_names]

    def start(self):
        return (tuple([None] * self.n), None, 0, None)

    def _ticks(self, latest, start, k, bound, inclusive, out):
        while True:
            t = start + k * self.step
            if t > bound or (t == bound and not inclusive):
                return k
            if None not in latest:
                out["tick_us"].append(t)
                for name, v in zip(self.id_names, latest):
                    out[name].append(v)
            k += 1

    def feed(self, state, cols):
        latest, start, k, last = state
        latest = list(latest)
        out = {"tick_us": [], **{c: [] for c in self.id_names}}
        for t, m, c, s0 in zip(np.asarray(cols["t_us"]).tolist(), np.asarray(cols["msg_id"]).tolist(),
                               np.asarray(cols["tcode"]).tolist(), np.asarray(cols["start_us"]).tolist()):
            if start is None:
                start = int(s0)
            k = self._ticks(latest, start, k, t, False, out)
            latest[c] = m
            last = t
        return (tuple(latest), start, k, last), out

    def finish(self, state):
        latest, start, k, last = state
        out = {"tick_us": [], **{c: [] for c in self.id_names}}
        if start is None or last is None:
            return state, out
        k = self._ticks(list(latest), start, k, last, True, out)
        return (latest, start, k, last), out


class WithPayloads(Kernel):
    """Attach each matched message's payload to the samples of an alignment kernel.

    ``payloads`` lists (column, topic code, field): rows of that topic carry
    the value in that column. Values are kept only while their message is
    pending in the alignment lists (at most ``depth`` per topic), so the state
    stays small.
    """

    def __init__(self, sync: Kernel, id_cols: Sequence[str], payloads: Sequence[tuple[str, int, T.StructField]]):
        self.sync = sync
        self.id_cols = list(id_cols)
        self.payloads = list(payloads)
        self.output_fields = list(sync.output_fields) + [f for _, _, f in self.payloads]

    def start(self):
        return (self.sync.start(), {})

    def feed(self, state, cols):
        inner, store = state
        store = dict(store)
        codes = np.asarray(cols["tcode"])
        ids = np.asarray(cols["msg_id"])
        for name, code, _ in self.payloads:
            values = cols[name]
            for i in np.flatnonzero(codes == code):
                store[int(ids[i])] = values[i]
        inner, out = self.sync.feed(inner, cols)
        out = dict(out)
        for name, code, _ in self.payloads:
            out[name] = [store.get(int(m)) for m in out[self.id_cols[code]]]
        keep = self.sync.pending_ids(inner)
        return (inner, {m: v for m, v in store.items() if m in keep}), out
