"""Alignment of topics in time: approximate and exact sync, rate limit, hold, episodes.

All ordered logic runs as exact sequential scans over range-partitioned keys
(``OrderedScan``); payloads are joined back afterwards, so only
(recording, stamp, msg_id, topic) moves through the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.operators.kernels import (ApproxSyncKernel, HoldKernel, SwitchEpisodeKernel,
                                        ThrottleKernel)
from kinesync.operators.numbering import dense_index
from kinesync.operators.scan import NO_COL, OrderedScan
from kinesync.sources.messages import (ARM1_JOINTS, ARM1_POSE, CAM_LEFT, CAM_RIGHT, SWITCH,
                                       stamped_keys)

SYNC_TOPICS = (CAM_LEFT, ARM1_POSE, ARM1_JOINTS)
SYNC_ID_COLS = ("cam_msg_id", "pose_msg_id", "joints_msg_id")
SLOP_US = 50_000
DEPTH = 10
DATASET_PERIOD_US = 50_000
HOLD_STEP_US = 33_333
HOLD_TOPICS = (ARM1_POSE, ARM1_JOINTS, CAM_LEFT)
HOLD_ID_COLS = ("pose_msg_id", "joints_msg_id", "cam_msg_id")
TICK_CHUNK = 4096


def align_keys(keys: DataFrame, n_topics: int, id_cols: Sequence[str], slop_us: int = SLOP_US,
               depth: int = DEPTH, period_us: int | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Approximate-time join over keys (recording_id, stamp_us, msg_id, tcode).

    Returns recording_id, sample_no (0-based in emission order), stamp_us,
    spread_us, trigger_id and one msg_id column per topic. With ``period_us``
    only the samples the rate limit keeps are returned, and sample_no numbers
    the kept samples.
    """
    scan = OrderedScan(keys, ["recording_id"], ["stamp_us", "msg_id"], num_partitions)
    if period_us is None:
        out = scan.run(ApproxSyncKernel(n_topics, slop_us, depth, id_cols), number=True)
        return out.select("recording_id", F.col(NO_COL).alias("sample_no"), "stamp_us", "spread_us",
                          "trigger_id", *id_cols)
    # Rate limit the samples in a second scan. A sample's stamp is that of the message that
    # completed it, so (stamp, trigger) is emission order; the limit's entry state resolves
    # in one pass, while the alignment state forgets within the slop.
    samples = scan.run(ApproxSyncKernel(n_topics, slop_us, depth, id_cols)).select(
        "recording_id", "stamp_us", F.col("trigger_id").alias("msg_id"), "spread_us", *id_cols)
    limit = OrderedScan(samples, ["recording_id"], ["stamp_us", "msg_id"], num_partitions, already_distinct=True)
    carry = [limit.schema[c] for c in ("spread_us", *id_cols)]
    kept = limit.run(ThrottleKernel(period_us, carry), number=True)
    return kept.select("recording_id", F.col(NO_COL).alias("sample_no"), "stamp_us", "spread_us",
                       F.col("msg_id").alias("trigger_id"), *id_cols)


def sync_approx(messages: DataFrame, topics: Sequence[str] = SYNC_TOPICS,
                id_cols: Sequence[str] = SYNC_ID_COLS, slop_us: int = SLOP_US, depth: int = DEPTH,
                num_partitions: int | None = None) -> DataFrame:
    """Aligned samples of ``topics``: each message used at most once, spread below the slop."""
    keys = stamped_keys(messages, topics)
    out = align_keys(keys, len(topics), id_cols, slop_us, depth, None, num_partitions)
    return out.drop("trigger_id")


def rate_limit(messages: DataFrame, topic: str = ARM1_POSE, period_us: int = DATASET_PERIOD_US,
               num_partitions: int | None = None) -> DataFrame:
    """Messages of ``topic`` kept by the rate limit: first kept, then each more than a period later."""
    keys = stamped_keys(messages, [topic]).drop("tcode")
    scan = OrderedScan(keys, ["recording_id"], ["stamp_us", "msg_id"], num_partitions)
    return scan.run(ThrottleKernel(period_us)).select("recording_id", "msg_id", "stamp_us")


def sync_exact(messages: DataFrame, topics: Sequence[str] = (CAM_LEFT, CAM_RIGHT),
               id_cols: Sequence[str] = ("left_msg_id", "right_msg_id")) -> DataFrame:
    """Stamps at which every topic has a message; per topic the largest msg_id there.

    A plain aggregation on (recording, stamp): copies do not change a max, and
    partial aggregation keeps the shuffle small.
    """
    rows = messages.where(F.col("topic").isin(list(topics)) & F.col("stamp").isNotNull())
    aggs = [F.max(F.when(F.col("topic") == t, F.col("msg_id"))).alias(c) for t, c in zip(topics, id_cols)]
    out = rows.groupBy("recording_id", F.unix_micros("stamp").alias("stamp_us")).agg(*aggs)
    for c in id_cols:
        out = out.where(F.col(c).isNotNull())
    return out


def tick_counts(messages: DataFrame, recordings: DataFrame, topics: Sequence[str] | None,
                step_us: int) -> DataFrame:
    """Per recording: first tick (started_at) and the number of ticks up to its last stamp."""
    rows = messages.where(F.col("stamp").isNotNull())
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    last = rows.groupBy("recording_id").agg(F.max(F.unix_micros("stamp")).alias("last_us"))
    starts = recordings.select("recording_id", F.unix_micros("started_at").alias("start_us"))
    joined = starts.join(last, "recording_id")
    n = F.when(F.col("last_us") >= F.col("start_us"),
               F.floor((F.col("last_us") - F.col("start_us")) / F.lit(step_us)) + 1).otherwise(F.lit(0))
    return joined.select("recording_id", "start_us", n.cast("long").alias("n_ticks"))


def ticks(counts: DataFrame, step_us: int, chunk: int = TICK_CHUNK) -> DataFrame:
    """One row per tick (recording_id, k, t_us); long recordings are split into chunks first.

    Expanding in two levels keeps any one row from generating more than
    ``chunk`` ticks, and the chunk rows are spread out before the second level.
    """
    c = (counts.where(F.col("n_ticks") > 0)
         .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.floor((F.col("n_ticks") - 1) / F.lit(chunk)).cast("long")))))
    c = c.repartition("recording_id", "chunk")
    lo = F.col("chunk") * F.lit(chunk)
    hi = F.least(F.col("n_ticks") - 1, lo + F.lit(chunk - 1))
    t = c.withColumn("k", F.explode(F.sequence(lo, hi)))
    return t.select("recording_id", "k", (F.col("start_us") + F.col("k") * F.lit(step_us)).alias("t_us"))


def sample_and_hold(messages: DataFrame, recordings: DataFrame, step_us: int = HOLD_STEP_US,
                    topics: Sequence[str] = HOLD_TOPICS, id_cols: Sequence[str] = HOLD_ID_COLS,
                    num_partitions: int | None = None) -> DataFrame:
    """Latest message of each topic at every tick from started_at; ticks before all topics have one are dropped."""
    keys = stamped_keys(messages, topics)
    msg_rows = keys.select("recording_id", F.col("stamp_us").alias("t_us"), F.lit(0).alias("kind"),
                           "msg_id", "tcode")
    tick_rows = ticks(tick_counts(messages, recordings, topics, step_us), step_us).select(
        "recording_id", "t_us", F.lit(1).alias("kind"), F.col("k").alias("msg_id"), F.lit(-1).alias("tcode"))
    both = msg_rows.unionByName(tick_rows)
    scan = OrderedScan(both, ["recording_id"], ["t_us", "kind", "msg_id"], num_partitions)
    return scan.run(HoldKernel(len(topics), id_cols)).select("recording_id", "tick_us", *id_cols)


def switch_frames(messages: DataFrame, frame_topic: str = CAM_LEFT, switch_topic: str = SWITCH,
                  num_partitions: int | None = None) -> DataFrame:
    """Frames taken while the switch was on, with the key of the episode they belong to."""
    sw = messages.where(F.col("topic") == switch_topic).select(
        "recording_id", F.unix_micros("received_at").alias("t_us"), F.lit(0).alias("kind"), "msg_id",
        F.col("flag"))
    fr = messages.where((F.col("topic") == frame_topic) & F.col("stamp").isNotNull()).select(
        "recording_id", F.unix_micros("stamp").alias("t_us"), F.lit(1).alias("kind"), "msg_id",
        F.lit(None).cast("boolean").alias("flag"))
    scan = OrderedScan(sw.unionByName(fr), ["recording_id"], ["t_us", "kind", "msg_id"], num_partitions)
    return scan.run(SwitchEpisodeKernel())


def episode_split(messages: DataFrame, frame_topic: str = CAM_LEFT, switch_topic: str = SWITCH,
                  num_partitions: int | None = None) -> DataFrame:
    """Left frames taken while recording, with episode_id per recording and frame_idx per episode."""
    frames = switch_frames(messages, frame_topic, switch_topic, num_partitions)
    return number_episodes(frames, ["ep_t", "ep_id"], ["stamp_us", "msg_id"], "frame_idx").select(
        "recording_id", "msg_id", "episode_id", "frame_idx")


def number_episodes(rows: DataFrame, episode_key: list[str], order_cols: list[str],
                    idx_col: str) -> DataFrame:
    """episode_id: 0-based rank of the episode key per recording; ``idx_col``: position within it."""
    eps = rows.select("recording_id", *episode_key).distinct()
    eps = dense_index(eps, ["recording_id"], episode_key, "episode_id", already_distinct=True)
    rows = dense_index(rows, ["recording_id", *episode_key], order_cols, idx_col, already_distinct=True)
    return rows.join(eps, ["recording_id", *episode_key])


def sample_index(messages: DataFrame) -> DataFrame:
    """0-based position of every stamped message within its recording and topic."""
    rows = (messages.where(F.col("stamp").isNotNull())
            .select("recording_id", "topic", "msg_id", F.unix_micros("stamp").alias("stamp_us"))
            .dropDuplicates(["msg_id"]))
    return dense_index(rows, ["recording_id", "topic"], ["stamp_us", "msg_id"], "idx", already_distinct=True).select(
        "recording_id", "topic", "msg_id", "idx")


SAMPLE_INDEX_SQL = """
SELECT recording_id, topic, msg_id,
       row_number() OVER (PARTITION BY recording_id, topic ORDER BY epoch_us(stamp), msg_id) - 1 AS idx
FROM (SELECT DISTINCT msg_id, recording_id, topic, stamp FROM topic_messages WHERE stamp IS NOT NULL)
"""

SYNC_EXACT_SQL = """
SELECT recording_id, epoch_us(stamp) AS stamp_us,
       max(CASE WHEN topic = '/rig/cam_left/image_raw' THEN msg_id END) AS left_msg_id,
       max(CASE WHEN topic = '/rig/cam_right/image_raw' THEN msg_id END) AS right_msg_id
FROM topic_messages
WHERE stamp IS NOT NULL AND topic IN ('/rig/cam_left/image_raw', '/rig/cam_right/image_raw')
GROUP BY recording_id, epoch_us(stamp)
HAVING left_msg_id IS NOT NULL AND right_msg_id IS NOT NULL
"""
