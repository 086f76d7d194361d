"""Alignment operators against plain-Python statements of their rules.

Logs are generated with jitter, dropped messages, copies, equal stamps,
silent topics and a long recording; every operator is run with one and with
many partitions, so a recording split across partitions must give the same
answer as one sequential pass.
"""

import random

import pytest
from pyspark.sql import functions as F

import brute
from logs import messages
from kinesync.operators import align
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT, SWITCH

TOPICS = [CAM_LEFT, ARM1_POSE, ARM1_JOINTS]


def generated_log(seed, n_recordings=3, length=400):
    """A made-up message log: three sensor topics and a record switch per recording."""
    rnd = random.Random(seed)
    rows = []
    mid = 0
    for rec in range(1, n_recordings + 1):
        base = rec * 10_000_000_000
        n = length * (4 if rec == 1 else 1)  # recording 1 holds most messages
        for topic, period in zip(TOPICS, (33_333, 10_000, 20_000)):
            if rec == 3 and topic == ARM1_JOINTS:
                continue  # a silent topic: recording 3 makes no sample
            t = base
            for _ in range(n):
                t += period + rnd.randint(-3_000, 3_000)
                if rnd.random() < 0.05:
                    continue  # dropped
                mid += 1
                stamp = t if rnd.random() > 0.02 else base  # a few share one stamp
                row = {"msg_id": mid, "recording_id": rec, "topic": topic, "stamp_us": stamp,
                       "received_us": stamp + rnd.randint(0, 5_000)}
                rows.append(row)
                if rnd.random() < 0.02:
                    rows.append(dict(row))  # an exact copy
        # the record switch, by arrival time
        t = base
        for k in range(8):
            t += rnd.randint(200_000, 3_000_000)
            mid += 1
            rows.append({"msg_id": mid, "recording_id": rec, "topic": SWITCH, "stamp_us": None,
                         "received_us": t, "flag": rnd.random() < 0.6})
    rnd.shuffle(rows)
    return rows


def collect(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def log(spark):
    rows = generated_log(7)
    return rows, messages(spark, rows)


@pytest.mark.parametrize("parts", [1, 9])
def test_sync_approx_matches_rule(log, parts):
    rows, df = log
    want = brute.approx_sync(rows, TOPICS, 50_000, 10)
    got = collect(align.sync_approx(df, num_partitions=parts),
                  ["recording_id", "sample_no", "stamp_us", "spread_us", "cam_msg_id", "pose_msg_id", "joints_msg_id"])
    assert got == want
    assert len(want) > 100


def test_sync_uses_each_message_once(log):
    _, df = log
    s = align.sync_approx(df, num_partitions=5)
    ids = s.select(F.explode(F.array("cam_msg_id", "pose_msg_id", "joints_msg_id")).alias("m"))
    assert ids.count() == ids.distinct().count()
    assert s.where(F.col("spread_us") >= 50_000).count() == 0


@pytest.mark.parametrize("parts", [1, 6])
def test_rate_limit_matches_rule(log, parts):
    rows, df = log
    want = brute.rate_limit(rows, ARM1_POSE, 50_000)
    got = collect(align.rate_limit(df, num_partitions=parts), ["recording_id", "msg_id", "stamp_us"])
    assert got == want


def test_rate_limit_drops_equal_stamp(spark):
    rows = [{"msg_id": i, "topic": ARM1_POSE, "stamp_us": s} for i, s in
            enumerate([0, 50_000, 50_001, 50_001, 100_001, 100_002, 200_000], start=1)]
    got = collect(align.rate_limit(messages(spark, rows)), ["msg_id", "stamp_us"])
    # 50_000 is exactly one period after 0, and 100_001 exactly one after 50_001: both dropped.
    assert got == [(1, 0), (3, 50_001), (6, 100_002), (7, 200_000)]


@pytest.mark.parametrize("parts", [1, 7])
def test_sample_and_hold_matches_rule(spark, parts):
    rows = generated_log(11, n_recordings=2, length=60)
    starts = {1: 10_000_000_000 + 5, 2: 20_000_000_000 - 100_000}
    recs = spark.createDataFrame([(r, s) for r, s in starts.items()], "recording_id long, start_us long").select(
        "recording_id", F.timestamp_micros("start_us").alias("started_at"))
    hold_topics = [ARM1_POSE, ARM1_JOINTS, CAM_LEFT]
    want = brute.sample_and_hold(rows, starts, hold_topics, 33_333)
    got = collect(align.sample_and_hold(messages(spark, rows), recs, num_partitions=parts),
                  ["recording_id", "tick_us", "pose_msg_id", "joints_msg_id", "cam_msg_id"])
    assert got == want
    assert len(want) > 50


@pytest.mark.parametrize("parts", [1, 11])
def test_episode_split_matches_rule(log, parts):
    rows, df = log
    want = brute.episodes(rows, CAM_LEFT, SWITCH)
    got = collect(align.episode_split(df, num_partitions=parts), ["recording_id", "msg_id", "episode_id", "frame_idx"])
    assert got == want
    assert len(want) > 10


def test_sample_index_is_dense(log):
    rows, df = log
    idx = align.sample_index(df)
    per = idx.groupBy("recording_id", "topic").agg(F.count("*").alias("n"), F.max("idx").alias("hi"),
                                                   F.countDistinct("idx").alias("d"))
    assert per.where((F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0
    distinct_stamped = len({r["msg_id"] for r in rows if r["stamp_us"] is not None})
    assert idx.count() == distinct_stamped


def test_sync_exact_keeps_shared_stamps(spark):
    from kinesync.sources.messages import CAM_RIGHT
    rows = [{"msg_id": 1, "topic": CAM_LEFT, "stamp_us": 100}, {"msg_id": 2, "topic": CAM_RIGHT, "stamp_us": 100},
            {"msg_id": 3, "topic": CAM_LEFT, "stamp_us": 200}, {"msg_id": 4, "topic": CAM_RIGHT, "stamp_us": 201},
            {"msg_id": 5, "topic": CAM_RIGHT, "stamp_us": 100}]
    got = collect(align.sync_exact(messages(spark, rows)), ["stamp_us", "left_msg_id", "right_msg_id"])
    assert got == [(100, 1, 5)]


def test_sync_on_odd_tables(spark, data_root):
    from kinesync.tables import read_table
    m = read_table(spark, f"{data_root}/odd", "topic_messages")
    s = align.sync_approx(m)
    ids = s.select(F.explode(F.array("cam_msg_id", "pose_msg_id", "joints_msg_id")).alias("m"))
    assert ids.count() == ids.distinct().count()
    assert s.where((F.col("spread_us") >= 50_000) | (F.col("spread_us") < 0)).count() == 0


def test_rate_limit_on_periodic_stream_over_many_partitions(spark):
    # A steady 30 Hz stream limited to 20 Hz: chains started at different rows never
    # merge, so each partition's entry must be carried from its predecessor exactly.
    rows = [{"msg_id": i + 1, "recording_id": 1, "topic": ARM1_POSE, "stamp_us": i * 33_333} for i in range(3_000)]
    want = brute.rate_limit(rows, ARM1_POSE, 50_000)
    got = collect(align.rate_limit(messages(spark, rows), num_partitions=12), ["recording_id", "msg_id", "stamp_us"])
    assert got == want
    assert len(want) == 1_500


def test_switch_state_combines_like_one_pass():
    from kinesync.operators.kernels import SwitchEpisodeKernel

    import numpy as np
    k = SwitchEpisodeKernel()
    rnd = random.Random(3)
    for _ in range(300):
        rows = sorted((rnd.randint(0, 50), rnd.randint(0, 1), i, rnd.random() < 0.5) for i in range(12))
        cols = {"t_us": np.array([r[0] for r in rows]), "kind": np.array([r[1] for r in rows]),
                "msg_id": np.array([r[2] for r in rows]), "flag": np.array([r[3] for r in rows], dtype=object)}
        cut = rnd.randint(0, 12)
        left = {c: a[:cut] for c, a in cols.items()}
        right = {c: a[cut:] for c, a in cols.items()}
        whole, _ = k.feed(k.start(), cols)
        a, _ = k.feed(k.start(), left)
        b, _ = k.feed(k.start(), right)
        assert k.combine(a, b)[:3] == whole[:3] or not whole[0] and not k.combine(a, b)[0]


@pytest.mark.parametrize("parts", [1, 10])
def test_rate_limited_sync_matches_rule(log, parts):
    from kinesync.plans.record import kept_samples

    rows, df = log
    samples = brute.approx_sync(rows, TOPICS, 50_000, 10)
    want, last, n = [], {}, {}
    for rec, _, stamp, spread, *ids in samples:  # emission order within each recording
        if rec not in last or stamp - last[rec] > 50_000:
            want.append((rec, n.get(rec, 0), stamp, spread, *ids))
            last[rec] = stamp
            n[rec] = n.get(rec, 0) + 1
    got = collect(kept_samples(df, joint_width=None, num_partitions=parts),
                  ["recording_id", "sample_idx", "stamp_us", "spread_us", "cam_msg_id", "pose_msg_id",
                   "joints_msg_id"])
    assert got == sorted(want)


def test_tick_episode_state_combines_like_one_pass():
    from kinesync.operators.kernels import TickEpisodeKernel

    import numpy as np
    k = TickEpisodeKernel()
    rnd = random.Random(4)
    for _ in range(400):
        rows = sorted((rnd.randint(0, 40), rnd.choice([0, 0, 1, 2, 3, 3, 3]), i, rnd.random() < 0.5)
                      for i in range(14))
        cols = {"t_us": np.array([r[0] for r in rows]), "kind": np.array([r[1] for r in rows]),
                "msg_id": np.array([r[2] for r in rows]), "flag": np.array([r[3] for r in rows], dtype=object)}
        for c in TickEpisodeKernel.POSE:
            cols[c] = np.array([float(r[2]) for r in rows])
        cuts = sorted(rnd.sample(range(15), 2))
        parts = [{c: a[lo:hi] for c, a in cols.items()} for lo, hi in ((0, cuts[0]), (cuts[0], cuts[1]), (cuts[1], 14))]
        whole, want = k.feed(k.start(), cols)
        state = k.start()
        for part in parts:  # fold fresh summaries, as partition edges are resolved
            fresh, _ = k.feed(k.start(), part)
            state = k.combine(state, fresh)
        assert state[:4] == whole[:4]
        state, got = k.start(), {c: [] for c in want}
        for part in parts:  # and a run continued from the combined state gives the same rows
            state, out = k.feed(state, part)
            for c in got:
                got[c] += list(out[c])
        assert got == {c: list(v) for c, v in want.items()}


@pytest.mark.parametrize("parts", [1, 9])
def test_episode_ticks_match_rule(spark, parts):
    from kinesync.plans.record import episode_ticks
    from kinesync.sources.messages import ARM2_POSE

    rnd = random.Random(21)
    rows, mid = [], 0
    starts = {1: 1_000_000, 2: 2_000_000}
    for rec, base in starts.items():
        for topic, period in ((ARM2_POSE, 10_000), (CAM_LEFT, 33_333)):
            t = base - 50_000
            for _ in range(240):
                t += period + rnd.randint(-2_000, 2_000)
                mid += 1
                pose = {"position": {"x": float(mid), "y": 0.0, "z": 0.0},
                        "orientation": {"x": 0.0, "y": 0.0, "z": 0.0, "w": 1.0}}
                rows.append({"msg_id": mid, "recording_id": rec, "topic": topic, "stamp_us": t,
                             "pose": pose if topic == ARM2_POSE else None})
        t = base
        for _ in range(10):
            t += rnd.randint(50_000, 1_500_000)
            mid += 1
            rows.append({"msg_id": mid, "recording_id": rec, "topic": SWITCH, "stamp_us": None, "received_us": t,
                         "flag": rnd.random() < 0.6})
    recs = spark.createDataFrame(list(starts.items()), "recording_id long, s long").select(
        "recording_id", F.timestamp_micros("s").alias("started_at"))
    want = brute.tick_episodes(rows, starts, ARM2_POSE, CAM_LEFT, SWITCH, 33_333)
    got = collect(episode_ticks(messages(spark, rows), recs, num_partitions=parts),
                  ["recording_id", "episode_id", "frame_idx", "tick_us", "x", "frame_msg_id"])
    assert got == want
    assert len({(r[0], r[1]) for r in want}) > 3


def test_rate_limit_when_whole_partitions_keep_nothing(spark):
    # Two rows per partition, ten microseconds apart, and a period spanning several partitions.
    rows = [{"msg_id": i + 1, "recording_id": 1, "topic": ARM1_POSE, "stamp_us": i * 10} for i in range(40)]
    want = brute.rate_limit(rows, ARM1_POSE, 75)
    got = collect(align.rate_limit(messages(spark, rows), period_us=75, num_partitions=20),
                  ["recording_id", "msg_id", "stamp_us"])
    assert got == want


def test_scan_survives_a_message_copied_many_times(spark):
    # One made-up message repeated into most rows of the log.
    rows = [{"msg_id": i + 1, "recording_id": 1, "topic": ARM1_POSE, "stamp_us": i * 30_000} for i in range(200)]
    rows += [dict(rows[50]) for _ in range(3_000)]
    want = brute.rate_limit(rows, ARM1_POSE, 50_000)
    got = collect(align.rate_limit(messages(spark, rows), num_partitions=8), ["recording_id", "msg_id", "stamp_us"])
    assert got == want
