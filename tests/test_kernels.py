"""Properties of the sequential kernels, checked on many generated inputs without Spark."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from kinesync.operators.kernels import ApproxSyncKernel, ThrottleKernel
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT

TOPICS = [CAM_LEFT, ARM1_POSE, ARM1_JOINTS]
stamps_st = st.lists(st.integers(0, 400), min_size=1, max_size=40).map(sorted)


@settings(max_examples=300, deadline=None)
@given(stamps=stamps_st, period=st.integers(1, 60), lag=st.integers(0, 200), fresh=st.booleans())
def test_rate_limit_entry_behaves_like_its_candidate(stamps, period, lag, fresh):
    k = ThrottleKernel(period)
    cols = {"stamp_us": np.array(stamps, dtype=np.int64), "msg_id": np.arange(len(stamps), dtype=np.int64)}
    firsts, states = k.candidates(cols, group_ends=True)
    entry = None if fresh else stamps[0] - lag  # the last kept stamp before this run is never later than its start
    want_state, want = k.feed(entry, cols)
    idx = k.classify(entry, firsts)
    got_state, got = k.feed(states[idx], cols)
    assert want_state == k.candidate_exit(entry, idx, firsts, got_state)
    assert want["msg_id"].tolist() == got["msg_id"].tolist()


@st.composite
def logs(draw):
    n = draw(st.integers(1, 60))
    rows = []
    for i in range(n):
        rows.append({"msg_id": i + 1, "recording_id": 1, "topic": draw(st.sampled_from(TOPICS)),
                     "stamp_us": draw(st.integers(0, 300_000))})
    cuts = sorted(draw(st.lists(st.integers(0, n), max_size=4)))
    return rows, cuts


@settings(max_examples=300, deadline=None)
@given(case=logs(), slop=st.sampled_from([10_000, 50_000]), depth=st.integers(1, 4))
def test_alignment_in_pieces_equals_the_rule(case, slop, depth):
    rows, cuts = case
    ordered = sorted(rows, key=lambda r: (r["stamp_us"], r["msg_id"]))
    k = ApproxSyncKernel(3, slop, depth, ["a", "b", "c"])
    cols = {"stamp_us": np.array([r["stamp_us"] for r in ordered], dtype=np.int64),
            "msg_id": np.array([r["msg_id"] for r in ordered], dtype=np.int64),
            "tcode": np.array([TOPICS.index(r["topic"]) for r in ordered], dtype=np.int64)}
    state, got = k.start(), []
    for lo, hi in zip([0, *cuts], [*cuts, len(ordered)]):  # state carried across pieces, pruned after each
        state, out = k.feed(state, {c: a[lo:hi] for c, a in cols.items()})
        got += list(zip(out["stamp_us"], out["spread_us"], out["a"], out["b"], out["c"]))
    want = [tuple(r[2:]) for r in brute.approx_sync(rows, TOPICS, slop, depth)]
    assert [tuple(int(x) for x in g) for g in got] == want


@st.composite
def split_rows(draw, kinds):
    n = draw(st.integers(1, 30))
    rows = sorted((draw(st.integers(0, 100)), draw(st.sampled_from(kinds)), i, draw(st.integers(0, 2)))
                  for i in range(n))
    cuts = sorted(draw(st.lists(st.integers(0, n), max_size=3)))
    return rows, cuts


def fold(kernel, cols, cuts):
    """Combine the fresh exit states of each piece, as partition edges are resolved."""
    n = len(next(iter(cols.values())))
    state = kernel.start()
    for lo, hi in zip([0, *cuts], [*cuts, n]):
        fresh, _ = kernel.feed(kernel.start(), {c: a[lo:hi] for c, a in cols.items()})
        state = kernel.combine(state, fresh)
    return state


@settings(max_examples=300, deadline=None)
@given(case=split_rows([0, 0, 1]))
def test_hold_state_folds_like_one_pass(case):
    from kinesync.operators.kernels import HoldKernel

    rows, cuts = case
    k = HoldKernel(3, ["a", "b", "c"])
    cols = {"t_us": np.array([r[0] for r in rows]), "kind": np.array([r[1] for r in rows]),
            "msg_id": np.array([r[2] for r in rows]), "tcode": np.array([r[3] for r in rows])}
    whole, _ = k.feed(k.start(), cols)
    assert fold(k, cols, cuts) == whole


@settings(max_examples=300, deadline=None)
@given(case=split_rows([0]))
def test_gap_state_folds_like_one_pass(case):
    from kinesync.operators.kernels import GapKernel

    rows, cuts = case
    k = GapKernel()
    cols = {"stamp_us": np.array([r[0] for r in rows], dtype=np.int64), "msg_id": np.array([r[2] for r in rows])}
    whole, _ = k.feed(k.start(), cols)
    assert fold(k, cols, cuts) == whole


@settings(max_examples=300, deadline=None)
@given(case=split_rows([0]))
def test_running_max_state_folds_like_one_pass(case):
    from kinesync.operators.kernels import RunningMaxKernel

    rows, cuts = case
    k = RunningMaxKernel()
    cols = {"value": np.array([r[3] * 37 - r[0] for r in rows], dtype=np.int64), "msg_id": np.array([r[2] for r in rows])}
    whole, want = k.feed(k.start(), cols)
    assert fold(k, cols, cuts) == whole
    state, got = k.start(), []
    n = len(rows)
    for lo, hi in zip([0, *cuts], [*cuts, n]):  # continuing from each folded state gives the same flags
        state, out = k.feed(state, {c: a[lo:hi] for c, a in cols.items()})
        got += list(out["below"])
    assert got == list(want["below"])
