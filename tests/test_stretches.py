"""Long live runs split at pauses: samples equal those of whole recordings, wherever slots and files are cut."""

import random

import pytest
from pyspark.sql import functions as F

from kinesync.operators import align
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT
from kinesync.streaming import jobs as sj
from kinesync.streaming.source import accepted
from kinesync.tables import SCHEMAS
from logs import ts

HORIZON_US = 3_000_000
SLOP_US = 50_000


def paused_runs():
    """A made-up log in arrival order: run 1 pauses, also for exactly the slop; run 2 never does."""
    rnd, rows, mid = random.Random(8), [], 0
    for run, pauses in ((1, (30_000, SLOP_US - 1, SLOP_US, 400_000, 3_000_000)), (2, (0,))):
        start = 100_000_000
        for _ in range(14):
            end = start
            for topic, period in ((CAM_LEFT, 33_000), (ARM1_POSE, 10_000), (ARM1_JOINTS, 20_000)):
                for k in range(rnd.randint(200_000, 600_000) // period if run == 1 else 400_000 // period + 1):
                    mid += 1
                    stamp = start + k * period
                    end = max(end, stamp)
                    delay = rnd.choice([1_000] * 20 + [900_000, HORIZON_US, HORIZON_US + 1])
                    rows.append((mid, run, topic, ts(stamp), ts(stamp + delay)))
            start = end + rnd.choice(pauses) + (0 if run == 1 else 10_000)
    rows += rnd.sample(rows, 30)
    return sorted(rows, key=lambda r: (r[4], r[0]))


@pytest.mark.parametrize("slot_us", [500_000, 600_000_000])
def test_samples_equal_those_of_whole_recordings(spark, tmp_path, slot_us):
    rows = paused_runs()
    log, work = str(tmp_path / "log"), str(tmp_path / "job")
    job = lambda: sj.stretch_job(spark, log, work, horizon_us=HORIZON_US, slot_us=slot_us)
    third = len(rows) // 3 + 1
    for k in range(3):
        spark.createDataFrame(rows[k * third:(k + 1) * third], SCHEMAS["run_headers"]).coalesce(1).write.parquet(f"{log}/{k}")
        if k == 1:
            job().run()
    last = job()  # restarts from the checkpoint
    last.run()
    last.finish()
    used = accepted(spark.createDataFrame(rows, SCHEMAS["run_headers"]), HORIZON_US)
    starts, before = {}, {}
    for run, stamp in sorted({(r.recording_id, r.us) for r in used.select("recording_id", F.unix_micros("stamp").alias("us")).collect()}):
        pause = stamp - before.get(run, stamp - SLOP_US) >= SLOP_US
        starts[run, stamp] = stamp if pause else starts[run, before[run]]
        before[run] = stamp
    want, numbers = [], {}
    for s in align.sync_approx(used).orderBy("recording_id", "sample_no").collect():
        stretch = (s.recording_id, starts[s.recording_id, s.stamp_us])
        numbers[stretch] = numbers.get(stretch, -1) + 1
        want.append((*stretch, numbers[stretch], s.stamp_us, s.spread_us, s.cam_msg_id, s.pose_msg_id, s.joints_msg_id))
    assert sorted(tuple(r) for r in sj.read_sync(last).collect()) == sorted(want)
    assert len({s for s in numbers if s[0] == 1}) > 4 and len({s for s in numbers if s[0] == 2}) == 1
