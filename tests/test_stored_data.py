"""Stored datasets keep their rows and channels when they are merged into or appended to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kinesync.plans import dataset, record
from kinesync.sources import files, ingest
from kinesync.sources import messages as msgs

ROWS = "recording_id long, sample_idx long, stamp_us long, arm1_jp array<double>"


def _rows(spark, recording, first, n, value=1.0):
    return spark.createDataFrame([(recording, i, i * 10, [value] * 6) for i in range(first, first + n)], ROWS)


def _stored(spark, path):
    return {(r.recording_id, r.sample_idx): r.arm1_jp[0] for r in spark.read.parquet(path).collect()}


def test_merging_one_row_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "ds")
    dataset.sample_upsert(spark, _rows(spark, 1, 0, 3).unionByName(_rows(spark, 2, 0, 2)), path)
    dataset.sample_upsert(spark, _rows(spark, 1, 1, 1, 5.0), path)
    dataset.sample_upsert(spark, _rows(spark, 1, 3, 1, 7.0), path)
    assert _stored(spark, path) == {(1, 0): 1.0, (1, 1): 5.0, (1, 2): 1.0, (1, 3): 7.0, (2, 0): 1.0, (2, 1): 1.0}


def test_append_after_merge_continues_and_keeps_channels(spark, tmp_path):
    path = str(tmp_path / "ds")
    dataset.sample_upsert(spark, _rows(spark, 1, 0, 3).withColumn("batch_id", F.lit("stored")), path)
    record.append_samples(spark, _rows(spark, 1, 0, 2, 9.0), path, "new")
    assert _stored(spark, path) == {(1, 0): 1.0, (1, 1): 1.0, (1, 2): 1.0, (1, 3): 9.0, (1, 4): 9.0}
    with pytest.raises(ValueError):
        record.append_samples(spark, _rows(spark, 1, 0, 2).drop("arm1_jp"), path, "lacking")


def test_second_ingest_without_marker_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "log")
    log = spark.createDataFrame([(1, 7), (2, 7), (2, 7)], "msg_id long, recording_id long")
    ingest.write_message_table(spark, log, path)
    (tmp_path / "log" / "_SUCCESS").unlink()
    assert ingest.write_message_table(spark, log, path).count() == 2


def test_scans_survive_coalesce_and_union(spark):
    t0 = dt.datetime(2026, 2, 2, 10)
    rows = [(i * 2 + k, 1, t, t0 + dt.timedelta(milliseconds=33 * i + k)) for i in range(400)
            for k, t in enumerate(("/a", "/b"))]
    log = spark.createDataFrame(rows, "msg_id long, recording_id long, topic string, stamp timestamp")
    df = log.where("topic = '/a'").select("recording_id", "topic", F.unix_micros("stamp").alias("stamp_us"), "msg_id")
    from kinesync.operators.numbering import dense_index

    numbered = dense_index(df, ["recording_id", "topic"], ["stamp_us", "msg_id"], "no", num_partitions=6)
    want = sorted((r.msg_id, r.no) for r in numbered.collect())
    assert [n for _, n in want] == list(range(400))
    assert sorted((r.msg_id, r.no) for r in numbered.coalesce(1).collect()) == want
    other = spark.range(5).select(F.lit(9).cast("long").alias("recording_id"), F.lit("x").alias("topic"),
                                  F.lit(0).cast("long").alias("stamp_us"), (F.col("id") + 10_000).alias("msg_id"), F.col("id").alias("no"))
    both = other.unionByName(numbered).where("msg_id < 10000")
    assert sorted((r.msg_id, r.no) for r in both.collect()) == want


def test_bad_lines_and_headers_are_set_aside(spark):
    # Made-up lines: an index of twenty digits, and a root folder that looks like a recording's.
    lines = spark.createDataFrame([("/mnt/r2/raw/r15/joint_data.csv", i, t) for i, t in enumerate(
        [",j1,j2,j3,j4,j5,j6", "0,1,2,3,4,5,6", "12345678901234567890,1,2,3,4,5,6"])], "path string, line_no int, text string")
    good, rejects = files.parse_indexed_lines(lines, "joint_data.csv", 6, "v")
    assert [(r.recording_id, r.sample_idx) for r in good.collect()] == [(15, 0)]
    assert [(r.line_no, r.reason) for r in rejects.collect()] == [(2, "index")]
    image = "struct<height:int,width:int,encoding:string,step:int,data:binary>"
    bad = spark.createDataFrame([((2_000_000_000, 700_000_000, "bgr8", 2_100_000_000, b"x"),)], f"image {image}")
    assert bad.select(msgs.image_problem(F.col("image")).alias("p")).first().p == "length"


def test_alignment_edges_settle_in_a_few_passes(spark, monkeypatch):
    """Topics of equal rate never forget where they started, so edges can't settle by waiting for that."""
    from kinesync.operators.align import align_keys
    from kinesync.operators.scan import OrderedScan

    rows = [(1, i * 33_333 + k * 9_000, i * 3 + k, k) for i in range(1500) for k in range(3)]
    keys = spark.createDataFrame(rows, "recording_id long, stamp_us long, msg_id long, tcode int")
    passes = []
    real = OrderedScan._state_pass
    monkeypatch.setattr(OrderedScan, "_state_pass", lambda self, *a, **k: passes.append(1) or real(self, *a, **k))
    names = ["a", "b", "c"]
    got = sorted(tuple(r) for r in align_keys(keys, 3, names, num_partitions=32).collect())
    assert len(passes) <= 3
    assert got == sorted(tuple(r) for r in align_keys(keys, 3, names, num_partitions=1).collect())


@pytest.mark.parametrize("job, table", [("pose_csv_scan", "export_lines"), ("joint_csv_scan", "export_lines"), 
                                        ("frame_scan", "export_frames"), ("frame_to_bgr", "topic_messages"), ("joint_csv_export", "stored_samples")])
def test_jobs_write_what_they_set_aside(spark, data_root, monkeypatch, tmp_path, job, table):
    from kinesync import jobs

    monkeypatch.setattr(jobs, "fresh_dir", lambda spark, name: str(tmp_path))
    good = getattr(jobs, job)(spark, f"{data_root}/sf0.1")
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert good.count() > 0 and rejects.count() > 0
