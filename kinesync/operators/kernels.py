"""Sequential state machines used by the ordered scans.

Each kernel sees the rows of one group in order, in runs, and carries a small
state between runs. They run inside Spark tasks (see ``scan.OrderedScan``) and
are plain Python, so tests can also drive them directly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import types as T

from kinesync.operators.scan import Kernel

L = T.LongType()


class ApproxSyncKernel(Kernel):
    """Approximate-time join of N topics, each message used at most once.

    Rows: ``stamp_us``, ``msg_id``, ``tcode`` (0..N-1), visited in (stamp,
    msg_id) order. Each topic keeps its ``depth`` newest pending messages. When
    every topic has one and the newest of each span less than ``slop_us``,
    they form a sample and leave the lists. With ``period_us`` set, samples
    are also rate limited: the first is kept and then each whose stamp is more
    than ``period_us`` after the last kept one; alignment is not affected.

    State: (pending lists per topic, last kept stamp).
    Output per sample: stamp_us (newest message), spread_us, trigger_id and
    one msg_id column per topic, named by ``id_names``.
    """

    tail_rows = 32

    def __init__(self, n_topics: int, slop_us: int, depth: int, id_names: Sequence[str],
                 period_us: int | None = None):
        self.n = n_topics
        self.slop = slop_us
        self.depth = depth
        self.period = period_us
        self.id_names = list(id_names)
        self.output_fields = [T.StructField("stamp_us", L), T.StructField("spread_us", L),
                              T.StructField("trigger_id", L)] + [T.StructField(c, L) for c in self.id_names]

    def start(self):
        return (tuple(() for _ in range(self.n)), None)

    @staticmethod
    def pending_ids(state) -> set:
        """Message ids still waiting in the pending lists."""
        return {m for q in state[0] for _, m in q}

    def feed(self, state, cols):
        lists_t, last = state
        pend = [list(x) for x in lists_t]
        depth, slop, period = self.depth, self.slop, self.period
        out_stamp, out_spread, out_trig = [], [], []
        out_ids = [[] for _ in range(self.n)]
        for s, m, t in zip(cols["stamp_us"].tolist(), cols["msg_id"].tolist(), cols["tcode"].tolist()):
            lst = pend[t]
            lst.append((s, m))
            if len(lst) > depth:
                del lst[0]
            if all(pend):
                lo = hi = s
                for q in pend:
                    v = q[-1][0]
                    if v < lo:
                        lo = v
                    if v > hi:
                        hi = v
                if hi - lo < slop:
                    ids = [q.pop()[1] for q in pend]
                    if period is None or last is None or hi - last > period:
                        last = hi
                        out_stamp.append(hi)
                        out_spread.append(hi - lo)
                        out_trig.append(m)
                        for i, v in enumerate(ids):
                            out_ids[i].append(v)
        out = {"stamp_us": out_stamp, "spread_us": out_spread, "trigger_id": out_trig}
        for name, vals in zip(self.id_names, out_ids):
            out[name] = vals
        if len(cols["stamp_us"]):
            # A pending message at least ``slop`` older than the newest visited one can never
            # join a sample again, and it is older than every other entry of its list, so
            # dropping it changes nothing but makes states from different pasts equal sooner.
            bound = int(cols["stamp_us"][-1]) - slop
            pend = [[x for x in q if x[0] > bound] for q in pend]
        return (tuple(tuple(q) for q in pend), last), out


class ThrottleKernel(Kernel):
    """Keep the first row and each row more than ``period_us`` after the last kept one.

    Rows: ``stamp_us``, ``msg_id`` in order, and the ``carry`` columns, which
    kept rows pass on. State: last kept stamp. The kept rows follow a chain of
    "first row strictly after last + period" lookups, so the work is one
    binary search per kept row.

    The state before a run matters only through which row it keeps first, and
    that row lies within one period of the run's first stamp. ``candidates``
    lists one entry state per possible first kept row, and ``classify`` tells
    which of them an actual entry state behaves like, so partition edges are
    resolved without passing states from partition to partition.
    """

    def __init__(self, period_us: int, carry: list[T.StructField] | None = None):
        self.period = period_us
        self.carry = list(carry or [])
        self.output_fields = [T.StructField("msg_id", L), T.StructField("stamp_us", L)] + self.carry

    def start(self):
        return None

    def candidates(self, cols, group_ends: bool):
        """(stamps, states): one entry state per possible first kept row of a run, or None.

        ``cols`` are the run's first rows; None when they do not reach one
        period past the first stamp and the run goes on beyond them.
        """
        stamps = np.asarray(cols["stamp_us"], dtype=np.int64)
        if len(stamps) == 0:
            return None
        window = stamps[stamps <= stamps[0] + self.period]
        firsts = np.unique(window).tolist()
        if len(window) < len(stamps):
            firsts.append(int(stamps[len(window)]))
        elif not group_ends:
            return None
        states = [d - self.period - 1 for d in firsts]
        # Last: an entry state so late that no row of the window is kept.
        states.append(int(stamps[0]))
        return firsts, states

    def classify(self, entry, firsts) -> int:
        """Index of the candidate that keeps the same first row as ``entry``."""
        if entry is None:
            return 0
        for i, d in enumerate(firsts):
            if d > entry + self.period:
                return i
        return len(firsts)

    def candidate_exit(self, entry, index: int, firsts, exit_state):
        """The exit state of a run entered with ``entry``, from its candidate's exit state.

        The last candidate keeps no row, so the entry state passes through unchanged.
        """
        return exit_state if index < len(firsts) else entry

    def feed(self, state, cols):
        stamps = cols["stamp_us"]
        ids = cols["msg_id"]
        n = len(stamps)
        last = state
        i = 0 if last is None else int(np.searchsorted(stamps, last + self.period, side="right"))
        keep = []
        while i < n:
            keep.append(i)
            last = int(stamps[i])
            i = int(np.searchsorted(stamps, last + self.period, side="right"))
        idx = np.asarray(keep, dtype=np.int64)
        out = {"msg_id": ids[idx], "stamp_us": stamps[idx]}
        for f in self.carry:
            out[f.name] = np.asarray(cols[f.name])[idx]
        return last, out


class HoldKernel(Kernel):
    """Latest message of each topic at every tick (backward as-of join).

    Rows: ``t_us``, ``kind`` (0 message, 1 tick), ``msg_id`` (tick number for
    ticks), ``tcode``. Messages sort before ticks of the same time, so a
    message stamped exactly at a tick counts. State: latest msg_id per topic.
    Ticks where some topic has no message yet give nothing.
    """

    def __init__(self, n_topics: int, id_names: Sequence[str]):
        self.n = n_topics
        self.id_names = list(id_names)
        self.output_fields = [T.StructField("tick_us", L)] + [T.StructField(c, L) for c in self.id_names]

    def start(self):
        return tuple([None] * self.n)

    @staticmethod
    def combine(earlier, later):
        """Latest per topic: the later partition's where it saw the topic, else the earlier one's."""
        return tuple(e if v is None else v for e, v in zip(earlier, later))

    def feed(self, state, cols):
        latest = list(state)
        ticks = []
        out_ids = [[] for _ in range(self.n)]
        for t, k, m, c in zip(cols["t_us"].tolist(), cols["kind"].tolist(),
                              cols["msg_id"].tolist(), cols["tcode"].tolist()):
            if k == 0:
                latest[c] = m
            elif None not in latest:
                ticks.append(t)
                for i, v in enumerate(latest):
                    out_ids[i].append(v)
        out = {"tick_us": ticks}
        for name, vals in zip(self.id_names, out_ids):
            out[name] = vals
        return tuple(latest), out


class SwitchEpisodeKernel(Kernel):
    """Assign frames to episodes of a record switch.

    Rows: ``t_us``, ``kind`` (0 switch, 1 frame), ``msg_id``, ``flag``.
    Switches sort before frames of the same time. A switch turning the state
    from off to on starts an episode, identified by the switch's (time,
    msg_id); a repeated "on" does not. Frames seen while on are emitted with
    the key of their episode. State: (on, episode time, episode msg_id, first
    switch of the run as (flag, time, msg_id)).

    The state after a run depends on the state before it only through its
    first switch, so partitions combine in one pass (``combine``).
    """

    output_fields = [T.StructField("msg_id", L), T.StructField("stamp_us", L),
                     T.StructField("ep_t", L), T.StructField("ep_id", L)]

    def start(self):
        return (False, None, None, None)

    @staticmethod
    def combine(earlier, later):
        """State after ``earlier`` then a run whose fresh exit state is ``later``."""
        first = later[3]
        if first is None:
            return earlier
        on_before = earlier[0]
        f_flag, f_t, f_m = first
        # A run starting off treats its first "on" as a new episode; after an "on" it repeats the old one.
        if on_before and f_flag and (later[1], later[2]) == (f_t, f_m):
            return (later[0], earlier[1], earlier[2], first)
        return later

    def feed(self, state, cols):
        on, ep_t, ep_id, first = state
        o_m, o_t, o_et, o_ei = [], [], [], []
        for t, k, m, f in zip(cols["t_us"].tolist(), cols["kind"].tolist(),
                              cols["msg_id"].tolist(), cols["flag"].tolist()):
            if k == 0:
                f = bool(f)
                if first is None:
                    first = (f, t, m)
                if f and not on:
                    ep_t, ep_id = t, m
                on = f
            elif on:
                o_m.append(m)
                o_t.append(t)
                o_et.append(ep_t)
                o_ei.append(ep_id)
        return (on, ep_t, ep_id, first), {"msg_id": o_m, "stamp_us": o_t, "ep_t": o_et, "ep_id": o_ei}


class TickEpisodeKernel(Kernel):
    """Fixed-rate sampling of a pose and a frame while a record switch is on.

    Rows: ``t_us``, ``kind`` (0 switch by received time, 1 pose, 2 frame,
    3 tick), ``msg_id``, ``flag`` and the pose values ``x..qw``. At each tick the
    switch state is the flag of the latest switch message (off before any); an
    episode is a maximal run of on ticks, keyed by its first tick. On ticks
    with both a pose and a frame are emitted.

    State: (on, run start, pose, frame, seen), where ``seen`` records what a
    run saw of the switch: None before its first switch, else (first tick
    before that switch or None, whether a tick came while off after it, first
    tick after it or None). That is all ``combine`` needs to continue an
    earlier state, so partitions resolve in one pass.
    """

    POSE = ("x", "y", "z", "qx", "qy", "qz", "qw")
    output_fields = ([T.StructField("tick_us", L), T.StructField("run_start", L)]
                     + [T.StructField(c, T.DoubleType()) for c in POSE]
                     + [T.StructField("frame_msg_id", L)])

    def start(self):
        return (False, None, None, None, None, None)

    @staticmethod
    def combine(earlier, later):
        on, run, pose, frame = earlier[:4]
        l_on, l_run, l_pose, l_frame, seen, first_tick = later
        pose = pose if l_pose is None else l_pose
        frame = frame if l_frame is None else l_frame
        if seen is None:
            # No switch: every tick of the later run had the earlier switch state.
            if first_tick is not None:
                run = (run if run is not None else first_tick) if on else None
            return (on, run, pose, frame, None, None)
        pre_tick, off_after, post_tick = seen
        if off_after:
            return (l_on, l_run, pose, frame, seen, first_tick)
        if pre_tick is not None:
            run = (run if run is not None else pre_tick) if on else None
        if post_tick is not None:
            run = run if run is not None else post_tick
        return (l_on, run, pose, frame, seen, first_tick)

    def feed(self, state, cols):
        on, run_start, pose, frame, seen, first_tick = state
        out = {c: [] for c in ("tick_us", "run_start", *self.POSE, "frame_msg_id")}
        pose_cols = [cols[c].tolist() for c in self.POSE]
        for i, (t, k, m, f) in enumerate(zip(cols["t_us"].tolist(), cols["kind"].tolist(),
                                             cols["msg_id"].tolist(), cols["flag"].tolist())):
            if k == 0:
                on = bool(f)
                if seen is None:
                    seen = (first_tick, False, None)
            elif k == 1:
                pose = tuple(pc[i] for pc in pose_cols)
            elif k == 2:
                frame = m
            else:
                if first_tick is None:
                    first_tick = t
                if seen is not None:
                    pre, off_after, post = seen
                    seen = (pre, off_after or not on, post if post is not None else t)
                if not on:
                    run_start = None
                    continue
                if run_start is None:
                    run_start = t
                if pose is not None and frame is not None:
                    out["tick_us"].append(t)
                    out["run_start"].append(run_start)
                    for c, v in zip(self.POSE, pose):
                        out[c].append(v)
                    out["frame_msg_id"].append(frame)
        return (on, run_start, pose, frame, seen, first_tick), out


class RunningMaxKernel(Kernel):
    """Flag rows whose ``value`` is below the maximum of the earlier rows of the group.

    Rows: ``value`` and ``msg_id`` in order. State: the running maximum.
    """

    output_fields = [T.StructField("msg_id", L), T.StructField("below", T.BooleanType())]

    def start(self):
        return None

    @staticmethod
    def combine(earlier, later):
        if earlier is None:
            return later
        if later is None:
            return earlier
        return max(earlier, later)

    def feed(self, state, cols):
        v = cols["value"].astype(np.int64)
        if len(v) == 0:
            return state, {"msg_id": [], "below": []}
        prior = np.empty(len(v), dtype=np.float64)
        prior[0] = -np.inf if state is None else state
        if len(v) > 1:
            prior[1:] = np.maximum.accumulate(v[:-1]).astype(np.float64)
            if state is not None:
                prior[1:] = np.maximum(prior[1:], state)
        below = v < prior
        top = int(v.max()) if state is None else max(int(v.max()), state)
        return top, {"msg_id": cols["msg_id"], "below": below}


class GapKernel(Kernel):
    """Gap from each row's ``stamp_us`` to the previous row's in the group (null for the first).

    State: the last stamp seen. "Last" is associative, so partition edges are
    resolved in one pass.
    """

    output_fields = [T.StructField("msg_id", L), T.StructField("dt_us", L)]

    def start(self):
        return None

    @staticmethod
    def combine(earlier, later):
        return earlier if later is None else later

    def feed(self, state, cols):
        s = np.asarray(cols["stamp_us"], dtype=np.int64)
        if len(s) == 0:
            return state, {"msg_id": [], "dt_us": []}
        prev = np.empty(len(s), dtype=np.float64)
        prev[0] = np.nan if state is None else state
        prev[1:] = s[:-1]
        dt = s - prev
        dt_out = [None if np.isnan(v) else int(v) for v in dt]
        return int(s[-1]), {"msg_id": cols["msg_id"], "dt_us": dt_out}
