"""Stream jobs equal their batch twins over the accepted messages, across files, copies and restarts.

The log is written as several files in arrival order. Some messages arrive
late but within the horizon (they must be used), some beyond it (dropped),
and some copies arrive in a later file than their original.
"""

import random

from pyspark.sql import functions as F

from logs import messages
from kinesync.operators import align
from kinesync.plans import record, stats
from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT, SWITCH
from kinesync.streaming import jobs as sj
from kinesync.streaming.source import accepted

HORIZON_US = 2_000_000
TOPICS = [CAM_LEFT, ARM1_POSE, ARM1_JOINTS]


def arrival_log(seed=5):
    """A made-up log in arrival order, with late, too-late and unset-stamp messages."""
    rnd = random.Random(seed)
    rows, mid = [], 0
    for rec in (1, 2):
        base = rec * 100_000_000
        for topic, period in zip(TOPICS, (33_333, 10_000, 20_000)):
            t = base
            for _ in range(300):
                t += period + rnd.randint(-2_000, 2_000)
                mid += 1
                delay = rnd.randint(0, 3_000)
                if rnd.random() < 0.05:
                    delay = rnd.randint(100_000, HORIZON_US)  # late, still accepted
                elif rnd.random() < 0.01:
                    delay = HORIZON_US + rnd.randint(1, 5_000_000)  # too late: dropped
                rows.append({"msg_id": mid, "recording_id": rec, "topic": topic, "stamp_us": t,
                             "received_us": t + delay})
        t = base
        for _ in range(6):
            t += rnd.randint(300_000, 2_000_000)
            mid += 1
            rows.append({"msg_id": mid, "recording_id": rec, "topic": SWITCH, "stamp_us": None,
                         "received_us": t, "flag": rnd.random() < 0.6})
    mid += 1
    rows.append({"msg_id": mid, "recording_id": 2, "topic": ARM1_POSE, "stamp_us": 0,
                 "received_us": 200_500_000})  # an unset stamp
    for rec, topic in ((1, ARM1_POSE), (3, CAM_LEFT)):  # messages without a stamp, one of them all that its recording has
        mid += 1
        rows.append({"msg_id": mid, "recording_id": rec, "topic": topic, "stamp_us": None, "received_us": 200_600_000 + mid})
    rows.sort(key=lambda r: r["received_us"])
    return rows


def run_job(spark, tmp_path, make_job, without_stamp=False):
    rows = arrival_log()
    log_dir = str(tmp_path / "log")
    work = str(tmp_path / "job")
    size = len(rows) // 6 + 1
    chunks = [rows[i:i + size] for i in range(0, len(rows), size)]
    for k in range(len(chunks) - 1):
        chunks[k + 1] = chunks[k][-3:] + chunks[k + 1]
    for k, chunk in enumerate(chunks[:3]):
        messages(spark, chunk).coalesce(1).write.parquet(f"{log_dir}/part-{k:03d}")
    make_job(log_dir, work).run()
    for k, chunk in enumerate(chunks[3:], start=3):
        messages(spark, chunk).coalesce(1).write.parquet(f"{log_dir}/part-{k:03d}")
    job = make_job(log_dir, work)  # a new job object: restart from the checkpoint
    job.run()
    job.finish()
    written = [r for chunk in chunks for r in chunk]
    batch_input = accepted(messages(spark, written), HORIZON_US, without_stamp)
    return job, batch_input


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_sync_equals_batch(spark, tmp_path):
    job, acc = run_job(spark, tmp_path, lambda log, work: sj.sync_job(spark, log, work, horizon_us=HORIZON_US))
    cols = ["recording_id", "sample_no", "stamp_us", "spread_us", "cam_msg_id", "pose_msg_id", "joints_msg_id"]
    want = rows_of(align.sync_approx(acc), cols)
    assert rows_of(sj.read_sync(job), cols) == want
    assert len(want) > 100


def test_stream_rate_limit_equals_batch(spark, tmp_path):
    job, acc = run_job(spark, tmp_path, lambda log, work: sj.rate_limit_job(spark, log, work, horizon_us=HORIZON_US))
    cols = ["recording_id", "msg_id", "stamp_us"]
    assert rows_of(sj.read_rate_limit(job), cols) == rows_of(align.rate_limit(acc), cols)


def test_stream_episodes_equal_batch(spark, tmp_path):
    job, acc = run_job(spark, tmp_path, lambda log, work: sj.episode_job(spark, log, work, horizon_us=HORIZON_US))
    cols = ["recording_id", "msg_id", "episode_id", "frame_idx"]
    want = rows_of(align.episode_split(acc), cols)
    assert rows_of(sj.read_episodes(job), cols) == want
    assert len(want) > 0


def test_stream_progress_equals_batch(spark, tmp_path):
    job, acc = run_job(spark, tmp_path, lambda log, work: sj.progress_job(spark, log, work, window_us=1_000_000,
                                                                          horizon_us=HORIZON_US))
    cols = ["recording_id", "window_start_us", "samples", "total"]
    want = rows_of(stats.progress_counts(record.kept_samples(acc), 1_000_000), cols)
    assert rows_of(sj.read_progress(job), cols) == want
    assert len(want) > 4


def test_stream_hold_and_timeout_equal_batch(spark, tmp_path):
    recs = spark.createDataFrame([(1, 100_000_000 + 7), (2, 200_000_000 - 3_000_000), (3, 190_000_000)],
                                 "recording_id long, s long").select("recording_id",
                                                                     F.timestamp_micros("s").alias("started_at"))
    job, acc = run_job(spark, tmp_path / "hold",
                       lambda log, work: sj.hold_job(spark, log, work, recs, horizon_us=HORIZON_US))
    cols = ["recording_id", "tick_us", "pose_msg_id", "joints_msg_id", "cam_msg_id"]
    want = rows_of(align.sample_and_hold(acc, recs), cols)
    assert rows_of(sj.read_ticks(job), cols) == want
    assert len(want) > 100
    job, acc = run_job(spark, tmp_path / "timeout", lambda log, work: sj.first_sample_timeout_job(
        spark, log, work, recs, timeout_us=1_000_000, horizon_us=HORIZON_US), without_stamp=True)
    cols = ["recording_id", "first_sample_us", "wait_us"]
    want = rows_of(stats.first_sample_timeout(acc, recs, align.sync_approx(acc), 1_000_000), cols)
    assert rows_of(sj.read_alerts(job), cols) == want
    assert [r[0] for r in want] == [2, 3]  # recording 2 started 3 s before its first sample, and 3 has none


def test_stream_ingest_stores_each_message_once(spark, tmp_path):
    job, acc = run_job(spark, tmp_path, lambda log, work: sj.ingest_job(spark, log, work, horizon_us=HORIZON_US), without_stamp=True)
    loaded = sj.read_output(job, "messages")
    assert loaded.count() == loaded.select("msg_id").distinct().count() == acc.select("msg_id").distinct().count()
    cols = ["recording_id", "topic", "messages", "copies", "first_stamp_us", "last_stamp_us", "late"]
    assert rows_of(sj.read_ingest_summary(job), cols) == rows_of(stats.message_ingest_summary(acc), cols)


def test_stream_ingest_writes_one_file_per_recording_and_hour(spark, tmp_path):
    hour = 3_600_000_000
    rows = [{"msg_id": i, "recording_id": i % 3, "topic": ARM1_POSE, "stamp_us": (1 + i % 2) * hour + i} for i in range(300)]
    messages(spark, rows).write.parquet(str(tmp_path / "log/part-0"))
    job = sj.ingest_job(spark, str(tmp_path / "log"), str(tmp_path / "job"), max_files_per_trigger=None)
    job.run()
    assert sj.read_output(job, "messages").count() == 300
    for recording in range(3):
        assert len(list((tmp_path / f"job/out/messages/recording_id={recording}").glob("*.parquet"))) <= 2


def test_stream_flushes_without_empty_batches(spark, tmp_path):
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    spark.conf.set(key, "false")
    try:
        job, acc = run_job(spark, tmp_path,
                           lambda log, work: sj.rate_limit_job(spark, log, work, horizon_us=HORIZON_US))
    finally:
        spark.conf.set(key, "true")
    cols = ["recording_id", "msg_id", "stamp_us"]
    assert rows_of(sj.read_rate_limit(job), cols) == rows_of(align.rate_limit(acc), cols)
