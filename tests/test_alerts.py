"""Alerts are raised before late messages are in, then corrected or withdrawn."""

from kinesync.sources.messages import ARM1_JOINTS, ARM1_POSE, CAM_LEFT
from kinesync.streaming import jobs as sj
from logs import messages, ts

S = 1_000_000
START = 1_000 * S


def test_alerts_follow_late_messages(spark, tmp_path):
    """Made-up recordings: 1 gets its early sample late, 2 a later sample, 3 falls silent, 4 is on time."""
    recordings = spark.createDataFrame([(r, ts(START)) for r in (1, 2, 3, 4)], "recording_id long, started_at timestamp")
    ids = iter(range(1, 1_000))

    def sample(recording, stamp, received):
        return [dict(msg_id=next(ids), recording_id=recording, topic=t, stamp_us=START + stamp + i, received_us=START + received + i)
                for i, t in enumerate((CAM_LEFT, ARM1_POSE, ARM1_JOINTS))]

    log, work = str(tmp_path / "log"), str(tmp_path / "job")

    def arrive(name, rows):
        messages(spark, sorted(rows, key=lambda r: r["received_us"])).coalesce(1).write.parquet(f"{log}/{name}")
        job = sj.first_sample_timeout_job(spark, log, work, recordings)
        job.run()
        return job, {r.recording_id: (r.first_sample_us, r.wait_us) for r in sj.read_alerts(job).collect()}

    lone = lambda recording, at: sample(recording, at, at)[:1]
    early, late = sample(1, 5 * S, 100 * S), sample(2, 30 * S, 90 * S)
    _, alerts = arrive("a", lone(1, 11 * S) + lone(2, 11 * S) + lone(3, 2 * S) + sample(4, 3 * S, 3 * S) + lone(4, 12 * S))
    assert alerts == {1: (None, None), 2: (None, None)}
    _, alerts = arrive("b", sample(2, 70 * S, 70 * S) + sample(1, 75 * S, 75 * S))
    assert alerts == {1: (START + 75 * S + 2, 75 * S + 2), 2: (START + 70 * S + 2, 70 * S + 2)}
    _, alerts = arrive("c", early + early + late)
    assert alerts == {2: (START + 30 * S + 2, 30 * S + 2)}
    _, alerts = arrive("d", lone(4, 700 * S))  # other recordings move the clock past the timeout of the silent one
    assert alerts == {2: (START + 30 * S + 2, 30 * S + 2), 3: (None, None)}
    job, _ = arrive("e", lone(4, 701 * S))
    job.finish()
    assert {r.recording_id for r in sj.read_alerts(job).collect()} == {2, 3}
