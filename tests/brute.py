"""Plain-Python statements of the alignment rules, one message at a time, for comparison."""

from collections import defaultdict


def by_recording(rows, key=lambda r: (r["stamp_us"], r["msg_id"])):
    groups = defaultdict(dict)
    for r in rows:
        groups[r["recording_id"]][r["msg_id"]] = r  # copies collapse on msg_id
    return {rec: sorted(g.values(), key=key) for rec, g in groups.items()}


def approx_sync(rows, topics, slop, depth):
    out = []
    for rec, msgs in by_recording([r for r in rows if r["topic"] in topics and r["stamp_us"] is not None]).items():
        pending = {t: [] for t in topics}
        n = 0
        for m in msgs:
            q = pending[m["topic"]]
            q.append(m)
            if len(q) > depth:
                q.pop(0)
            if all(pending[t] for t in topics):
                heads = [pending[t][-1] for t in topics]
                stamps = [h["stamp_us"] for h in heads]
                if max(stamps) - min(stamps) < slop:
                    out.append((rec, n, max(stamps), max(stamps) - min(stamps), *[h["msg_id"] for h in heads]))
                    n += 1
                    for t in topics:
                        pending[t].pop()
    return sorted(out)


def rate_limit(rows, topic, period):
    out = []
    for rec, msgs in by_recording([r for r in rows if r["topic"] == topic and r["stamp_us"] is not None]).items():
        last = None
        for m in msgs:
            if last is None or m["stamp_us"] - last > period:
                out.append((rec, m["msg_id"], m["stamp_us"]))
                last = m["stamp_us"]
    return sorted(out)


def sample_and_hold(rows, starts, topics, step):
    out = []
    for rec, msgs in by_recording([r for r in rows if r["topic"] in topics and r["stamp_us"] is not None]).items():
        last = max(m["stamp_us"] for m in msgs)
        t = starts[rec]
        while t <= last:
            latest = {}
            for m in msgs:
                if m["stamp_us"] <= t:
                    latest[m["topic"]] = m["msg_id"]
            if all(tp in latest for tp in topics):
                out.append((rec, t, *[latest[tp] for tp in topics]))
            t += step
    return sorted(out)


def episodes(rows, frame_topic, switch_topic):
    out = []
    recs = by_recording(rows, key=lambda r: (r["msg_id"],))
    for rec, msgs in recs.items():
        switches = sorted((m["received_us"], m["msg_id"], m["flag"]) for m in msgs if m["topic"] == switch_topic)
        starts = []
        on = False
        for t, mid, f in switches:
            if f and not on:
                starts.append((t, mid))
            on = f
        frames = sorted((m["stamp_us"], m["msg_id"]) for m in msgs
                        if m["topic"] == frame_topic and m["stamp_us"] is not None)
        held = defaultdict(list)
        for s, mid in frames:
            before = [sw for sw in switches if sw[0] <= s]
            if before and before[-1][2]:
                ep = max(st for st in starts if st[0] <= s)
                held[ep].append((s, mid))
        for eid, ep in enumerate(sorted(held)):
            for idx, (_, mid) in enumerate(sorted(held[ep])):
                out.append((rec, mid, eid, idx))
    return sorted(out)


def tick_episodes(rows, starts, pose_topic, frame_topic, switch_topic, step):
    """(recording, episode_id, frame_idx, tick, pose x, frame msg_id) for on ticks with both values."""
    out = []
    for rec, msgs in by_recording(rows, key=lambda r: (r["msg_id"],)).items():
        stamped = [m for m in msgs if m["stamp_us"] is not None]
        if not stamped:
            continue
        last = max(m["stamp_us"] for m in stamped)
        switches = sorted((m["received_us"], m["msg_id"], m["flag"]) for m in msgs if m["topic"] == switch_topic)
        poses = sorted((m["stamp_us"], m["msg_id"], m["pose"]["position"]["x"]) for m in stamped
                       if m["topic"] == pose_topic)
        frames = sorted((m["stamp_us"], m["msg_id"]) for m in stamped if m["topic"] == frame_topic)
        t, ep, idx, prev_on, kept_in_run = starts[rec], -1, 0, False, False
        while t <= last:
            before = [s for s in switches if s[0] <= t]
            on = bool(before and before[-1][2])
            p = [x for x in poses if x[0] <= t]
            f = [x for x in frames if x[0] <= t]
            if on and not prev_on:
                kept_in_run = False
            if on and p and f:
                if not kept_in_run:
                    ep, idx, kept_in_run = ep + 1, 0, True
                out.append((rec, ep, idx, t, p[-1][2], f[-1][1]))
                idx += 1
            prev_on = on
            t += step
    return sorted(out)
