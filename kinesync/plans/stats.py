"""Per-recording and per-topic statistics of the message log and of aligned samples.

Counts use two-level aggregation: first per message (which folds copies,
map-side), then per group, so only keys cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinesync.operators.kernels import GapKernel, RunningMaxKernel
from kinesync.operators.numbering import dense_index
from kinesync.operators.scan import OrderedScan

LATE_US = 5 * 60 * 1_000_000
WINDOW_US = 4_000_000
TIMEOUT_US = 10_000_000


def per_message(messages: DataFrame, *group: str) -> DataFrame:
    """One row per msg_id with its copy count and the group/time columns."""
    return (messages.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.first(c).alias(c) for c in group],
        F.first(F.unix_micros("stamp")).alias("stamp_us"),
        F.first(F.unix_micros("received_at")).alias("received_us")))


def message_ingest_summary(messages: DataFrame) -> DataFrame:
    """Per recording and topic: distinct messages, copies, stamp range and late arrivals."""
    per = per_message(messages, "recording_id", "topic")
    late = (F.col("received_us") - F.col("stamp_us")) > LATE_US
    return per.groupBy("recording_id", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.sum("n_rows") - F.count(F.lit(1))).alias("copies"),
        F.min("stamp_us").alias("first_stamp_us"), F.max("stamp_us").alias("last_stamp_us"),
        F.count(F.when(late, F.lit(1))).alias("late"))


MESSAGE_INGEST_SQL = """
WITH per AS (
  SELECT msg_id, count(*) AS n_rows, any_value(recording_id) AS recording_id, any_value(topic) AS topic,
         any_value(epoch_us(stamp)) AS stamp_us, any_value(epoch_us(received_at)) AS received_us
  FROM topic_messages GROUP BY msg_id
)
SELECT recording_id, topic, count(*) AS messages, sum(n_rows) - count(*) AS copies,
       min(stamp_us) AS first_stamp_us, max(stamp_us) AS last_stamp_us,
       count(*) FILTER (WHERE received_us - stamp_us > 300000000) AS late
FROM per GROUP BY recording_id, topic
"""


def arrival_lateness(messages: DataFrame, threshold_us: int = LATE_US,
                     num_partitions: int | None = None) -> DataFrame:
    """Per recording and topic: late messages, worst delay, and messages received out of stamp order."""
    rows = (messages.where(F.col("stamp").isNotNull())
            .select("recording_id", "topic", "msg_id", F.unix_micros("stamp").alias("value"),
                    F.unix_micros("received_at").alias("received_us")))
    scan = OrderedScan(rows, ["recording_id", "topic"], ["received_us", "msg_id"], num_partitions)
    flags = scan.run(RunningMaxKernel())
    delays = (scan.data.dropDuplicates(["msg_id"])
              .select("msg_id", "recording_id", "topic", (F.col("received_us") - F.col("value")).alias("delay")))
    joined = delays.join(flags.select("msg_id", "below"), "msg_id")
    return joined.groupBy("recording_id", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("delay") > threshold_us, F.lit(1))).alias("late"),
        F.max("delay").alias("max_delay_us"),
        F.count(F.when(F.col("below"), F.lit(1))).alias("out_of_order"))


def stamped_distinct(messages: DataFrame) -> DataFrame:
    return (messages.where(F.col("stamp").isNotNull())
            .select("recording_id", "topic", "msg_id", F.unix_micros("stamp").alias("stamp_us"))
            .dropDuplicates(["msg_id"]))


def sample_rate(messages: DataFrame) -> DataFrame:
    """Gap to the previous message of the same recording and topic, and its frequency."""
    scan = OrderedScan(stamped_distinct(messages), ["recording_id", "topic"], ["stamp_us", "msg_id"],
                       already_distinct=True)
    gaps = scan.run(GapKernel())
    dt = F.col("dt_us")
    return gaps.select("recording_id", "topic", "msg_id", "dt_us", F.when(dt != 0, F.lit(1e6) / dt).alias("rate_hz"))


SAMPLE_RATE_SQL = """
WITH d AS (SELECT DISTINCT msg_id, recording_id, topic, epoch_us(stamp) AS s FROM topic_messages WHERE stamp IS NOT NULL),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY recording_id, topic ORDER BY s, msg_id) AS dt_us FROM d)
SELECT recording_id, topic, msg_id, dt_us, CASE WHEN dt_us <> 0 THEN 1000000.0 / dt_us END AS rate_hz FROM g
"""


def topic_rate_summary(messages: DataFrame) -> DataFrame:
    """Per recording and topic: count, lower-median gap, largest gap and gaps over 2.5 medians."""
    gaps = sample_rate(messages).where(F.col("dt_us").isNotNull())
    counts = stamped_distinct(messages).groupBy("recording_id", "topic").agg(F.count(F.lit(1)).alias("messages"))
    ranked = dense_index(gaps, ["recording_id", "topic"], ["dt_us", "msg_id"], "rank", already_distinct=True)
    n_gaps = gaps.groupBy("recording_id", "topic").agg(F.count(F.lit(1)).alias("n"), F.max("dt_us").alias("max_dt_us"))
    med = (ranked.join(n_gaps, ["recording_id", "topic"])
           .where(F.col("rank") == F.ceil(F.col("n") / 2) - 1)
           .select("recording_id", "topic", F.col("dt_us").alias("median_dt_us"), "max_dt_us"))
    long = (gaps.join(med, ["recording_id", "topic"])
            .groupBy("recording_id", "topic")
            .agg(F.count(F.when(F.col("dt_us") > F.lit(2.5) * F.col("median_dt_us"), F.lit(1))).alias("long_gaps")))
    return (counts.join(med, ["recording_id", "topic"], "left").join(long, ["recording_id", "topic"], "left")
            .select("recording_id", "topic", "messages", "median_dt_us", "max_dt_us",
                    F.coalesce("long_gaps", F.lit(0)).alias("long_gaps")))


TOPIC_RATE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT msg_id, recording_id, topic, epoch_us(stamp) AS s FROM topic_messages WHERE stamp IS NOT NULL),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY recording_id, topic ORDER BY s, msg_id) AS dt FROM d),
r AS (SELECT *, row_number() OVER (PARTITION BY recording_id, topic ORDER BY dt, msg_id) AS rk,
             count(dt) OVER (PARTITION BY recording_id, topic) AS n FROM g WHERE dt IS NOT NULL),
m AS (SELECT recording_id, topic, max(CASE WHEN rk = ceil(n / 2) THEN dt END) AS median_dt_us, max(dt) AS max_dt_us
      FROM r GROUP BY recording_id, topic)
SELECT c.recording_id, c.topic, c.messages, m.median_dt_us, m.max_dt_us,
       coalesce((SELECT count(*) FROM g WHERE g.recording_id = c.recording_id AND g.topic = c.topic
                 AND g.dt > 2.5 * m.median_dt_us), 0) AS long_gaps
FROM (SELECT recording_id, topic, count(*) AS messages FROM d GROUP BY ALL) c
LEFT JOIN m USING (recording_id, topic)
"""


def recording_summary(messages: DataFrame, kept: DataFrame) -> DataFrame:
    """Per recording: messages per payload kind and kept dataset samples (``kept``: recording_id rows)."""
    kinds = (messages.select("msg_id", "recording_id", F.col("image").isNotNull().alias("i"),
                             F.col("pose").isNotNull().alias("p"), F.col("joints").isNotNull().alias("j"),
                             F.col("flag").isNotNull().alias("f"))
             .dropDuplicates(["msg_id"])
             .groupBy("recording_id").agg(*[F.count(F.when(F.col(c), F.lit(1))).alias(n) for c, n in
                                            (("i", "images"), ("p", "poses"), ("j", "joint_states"), ("f", "switches"))]))
    samples = kept.groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"))
    out = kinds.join(samples, "recording_id", "left")
    n = F.coalesce(F.col("samples"), F.lit(0))
    return out.select("recording_id", "images", "poses", "joint_states", "switches", n.alias("samples"),
                      n.alias("frames"))


def progress_counts(kept: DataFrame, window_us: int = WINDOW_US) -> DataFrame:
    """Kept samples per 4-second window of stamp, and the running total per recording.

    The running total is a window over per-window counts: its size grows with
    recording duration, not with message volume.
    """
    win = kept.select("recording_id", (F.floor(F.col("stamp_us") / window_us) * window_us).cast("long").alias("window_start_us"))
    per = win.groupBy("recording_id", "window_start_us").agg(F.count(F.lit(1)).alias("samples"))
    w = Window.partitionBy("recording_id").orderBy("window_start_us").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("total", F.sum("samples").over(w))


def sync_quality(messages: DataFrame, samples: DataFrame, topics, id_cols) -> DataFrame:
    """Per recording with any message of ``topics``: samples, unmatched messages per topic, spread."""
    rows = messages.where(F.col("topic").isin(list(topics))).select("recording_id", "msg_id", "topic", "stamp")
    per = rows.dropDuplicates(["msg_id"])
    names = [c.replace("_msg_id", "") for c in id_cols]
    counts = per.groupBy("recording_id").agg(
        *[F.count(F.when((F.col("topic") == t) & F.col("stamp").isNotNull(), F.lit(1))).alias(f"n_{n}")
          for t, n in zip(topics, names)])
    s = samples.groupBy("recording_id").agg(F.count(F.lit(1)).alias("samples"),
                                            F.avg("spread_us").alias("mean_spread_us"),
                                            F.max("spread_us").alias("max_spread_us"))
    out = counts.join(s, "recording_id", "left")
    k = F.coalesce(F.col("samples"), F.lit(0))
    return out.select("recording_id", k.alias("samples"),
                      *[(F.col(f"n_{n}") - k).alias(f"unmatched_{n}") for n in names],
                      "mean_spread_us", "max_spread_us")


def latest_sample(samples: DataFrame, id_cols) -> DataFrame:
    """The last emitted sample of each recording and the number of samples."""
    last = F.max_by(F.struct("stamp_us", *id_cols), F.col("sample_no"))
    out = samples.groupBy("recording_id").agg(last.alias("s"), F.count(F.lit(1)).alias("samples"))
    return out.select("recording_id", "s.stamp_us", *[f"s.{c}" for c in id_cols], "samples")


def first_sample_timeout(messages: DataFrame, recordings: DataFrame, samples: DataFrame,
                         timeout_us: int = TIMEOUT_US) -> DataFrame:
    """Recordings whose first aligned sample is missing or came more than the timeout after the start."""
    present = messages.select("recording_id").distinct()
    first = samples.groupBy("recording_id").agg(F.min("stamp_us").alias("first_sample_us"))
    rec = recordings.select("recording_id", F.unix_micros("started_at").alias("start_us")).join(present, "recording_id")
    out = rec.join(first, "recording_id", "left").withColumn("wait_us", F.col("first_sample_us") - F.col("start_us"))
    return out.where(F.col("first_sample_us").isNull() | (F.col("wait_us") > timeout_us)).select(
        "recording_id", "first_sample_us", "wait_us")


def dataset_integrity(stored: DataFrame) -> DataFrame:
    """Per stored recording: copies, missing positions, conflicting rows and zero-filled or odd channels."""
    key = ["recording_id", "sample_idx"]
    rows = stored.groupBy("recording_id").agg(F.count(F.lit(1)).alias("rows"))
    variants = stored.withColumn("_stamp_us", F.unix_micros("stamp")).drop("stamp").distinct()
    zero_jp = F.coalesce((F.size("arm1_jp") > 0) & F.forall("arm1_jp", lambda x: x == 0), F.lit(False))
    bad_width = (F.coalesce(F.size("arm1_cp"), F.lit(-1)) != 16) | (F.coalesce(F.size("arm1_jp"), F.lit(-1)) != 6)
    per = variants.groupBy(*key).agg(
        F.count(F.lit(1)).alias("variants"),
        F.max(zero_jp.cast("int")).alias("zero_jp"),
        F.max(bad_width.cast("int")).alias("bad_width"),
        F.max(F.col("camera_left_small").isNull().cast("int")).alias("null_frame"))
    agg = per.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("samples"), F.max("sample_idx").alias("max_idx"),
        F.count(F.when(F.col("variants") > 1, F.lit(1))).alias("conflicting"),
        F.sum("zero_jp").alias("zero_jp"), F.sum("bad_width").alias("bad_width"),
        F.sum("null_frame").alias("null_frames"))
    out = rows.join(agg, "recording_id")
    return out.select("recording_id", "rows", "samples", (F.col("rows") - F.col("samples")).alias("repeated"),
                      "max_idx", (F.col("max_idx") + 1 - F.col("samples")).alias("missing"), "conflicting",
                      F.col("zero_jp").cast("long").alias("zero_jp"), F.col("bad_width").cast("long").alias("bad_width"),
                      F.col("null_frames").cast("long").alias("null_frames"))


DATASET_INTEGRITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM stored_samples),
per AS (
  SELECT recording_id, sample_idx, count(*) AS variants,
         max(CASE WHEN len(arm1_jp) > 0 AND list_min(arm1_jp) = 0 AND list_max(arm1_jp) = 0 THEN 1 ELSE 0 END) AS zero_jp,
         max(CASE WHEN coalesce(len(arm1_cp), -1) <> 16 OR coalesce(len(arm1_jp), -1) <> 6 THEN 1 ELSE 0 END) AS bad_width,
         max(CASE WHEN camera_left_small IS NULL THEN 1 ELSE 0 END) AS null_frame
  FROM v GROUP BY recording_id, sample_idx
)
SELECT r.recording_id, r.rows, a.samples, r.rows - a.samples AS repeated, a.max_idx,
       a.max_idx + 1 - a.samples AS missing, a.conflicting, a.zero_jp, a.bad_width, a.null_frames
FROM (SELECT recording_id, count(*) AS rows FROM stored_samples GROUP BY recording_id) r
JOIN (SELECT recording_id, count(*) AS samples, max(sample_idx) AS max_idx,
             count(*) FILTER (WHERE variants > 1) AS conflicting, sum(zero_jp) AS zero_jp,
             sum(bad_width) AS bad_width, sum(null_frame) AS null_frames
      FROM per GROUP BY recording_id) a USING (recording_id)
"""

ARRIVAL_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT msg_id, recording_id, topic, epoch_us(stamp) AS s, epoch_us(received_at) AS r
           FROM topic_messages WHERE stamp IS NOT NULL),
o AS (SELECT *, max(s) OVER (PARTITION BY recording_id, topic ORDER BY r, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT recording_id, topic, count(*) AS messages, count(*) FILTER (WHERE r - s > 300000000) AS late,
       max(r - s) AS max_delay_us, count(*) FILTER (WHERE s < prior_max) AS out_of_order
FROM o GROUP BY recording_id, topic
"""
