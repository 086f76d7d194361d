"""Poses interpolated at frame times, against turns worked out by angle and axis on rows made up for the test."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinesync.operators.neighbours import with_neighbours
from kinesync.plans.pose_at_frames import frame_pose_interpolate
from kinesync.sources.messages import ARM1_POSE, CAM_LEFT

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
SCHEMA = ("recording_id long, msg_id long, topic string, stamp timestamp, "
          "pose struct<position:struct<x:double,y:double,z:double>, orientation:struct<x:double,y:double,z:double,w:double>>")


def _at(us):
    return None if us is None else START + dt.timedelta(microseconds=us)


def _frame(msg_id, us, recording=1):
    return recording, msg_id, CAM_LEFT, _at(us), None


def _pose(msg_id, us, degrees, x=0.0, length=1.0, axis=(0, 0, 1), recording=1):
    half = math.radians(degrees) / 2
    turn = [length * math.sin(half) * a for a in axis] + [length * math.cos(half)]
    return recording, msg_id, ARM1_POSE, _at(us), ((x, 1.0, 2.0), tuple(map(float, turn)))


def _run(spark, rows):
    return {r.msg_id: r for r in frame_pose_interpolate(spark.createDataFrame(rows, SCHEMA)).collect()}


def _turned(degrees, x):
    c, s = math.cos(math.radians(degrees)), math.sin(math.radians(degrees))
    return [c, -s, 0, x, s, c, 0, 1, 0, 0, 1, 2, 0, 0, 0, 1]


@pytest.mark.parametrize("first, last, share, degrees", [
    (0, 90, 0.5, 45), (10, 350, 0.25, 5), (20, 20, 0.3, 20), (0, 1e-7, 0.5, 5e-8), (-170, 170, 0.5, 180), (350, 370, 0.5, 0)])
def test_turns_at_constant_speed_the_shorter_way(spark, first, last, share, degrees):
    rows = [_pose(1, 0, first, 0.0, 0.98), _pose(2, 40_000, last, 4.0, -3.0), _frame(3, int(40_000 * share)), _frame(3, int(40_000 * share))]
    found = _run(spark, rows)
    assert list(found) == [3] and found[3].gap_us == 40_000
    assert np.allclose(found[3].arm1_cp, _turned(degrees, 4 * share), atol=1e-9)


def test_half_turn_goes_either_way(spark):
    matrix = _run(spark, [_pose(1, 0, 0), _pose(2, 40_000, 180), _frame(3, 10_000)])[3].arm1_cp
    assert any(np.allclose(matrix, _turned(d, 0), atol=1e-9) for d in (45, -45))


def test_gaps_missing_neighbours_and_unusable_poses(spark):
    nan = float("nan")
    rows = [_frame(10, 0), _pose(1, 5, 0), _frame(11, 5), _frame(12, 6), _pose(2, 50_004, 0), _frame(13, 50_004), _frame(14, 50_005), _pose(3, 100_004, 0),
            _frame(15, 100_005), _frame(16, None), _pose(4, 100_004, 90), _frame(17, 100_004), _frame(18, 7, recording=2),
            _pose(5, 7, 0, x=nan), _pose(6, 8, 0, length=0.0), _pose(7, None, 0), (1, 8, ARM1_POSE, _at(9), None)]
    found = _run(spark, rows)
    assert {k: r.gap_us for k, r in found.items()} == {10: None, 11: 0, 12: 49_999, 13: 0, 14: 50_000, 15: None, 17: 0, 18: None}
    assert {k for k, r in found.items() if r.arm1_cp is None} == {10, 14, 15, 18}
    assert np.allclose(found[17].arm1_cp, _turned(90, 0))  # of two poses with one stamp, the later id


def test_neighbours_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    values = [(int(g), int(t), int(i)) for i, (g, t) in enumerate(zip(rng.integers(0, 3, 120), rng.integers(-300, 300, 120)))]
    points = [(int(g), int(t), 1000 + i) for i, (g, t) in enumerate(zip(rng.integers(0, 4, 200), rng.integers(-350, 350, 200)))]
    schema = "recording_id long, stamp_us long, msg_id long"
    got = with_neighbours(spark.createDataFrame(points, schema), spark.createDataFrame(values, schema).withColumn("value", F.struct("msg_id")),
                          "recording_id", bucket_us=40)
    want = {}
    for g, t, i in points:
        own = [v[1:] for v in values if v[0] == g]
        want[i] = (max((v for v in own if v[0] <= t), default=(None, None))[1], min((v for v in own if v[0] > t), default=(None, None))[1])
    assert {r.msg_id: (r.before and r.before.value.msg_id, r.after and r.after.value.msg_id) for r in got.collect()} == want
