"""Stored datasets: scan, describe, chunking, lookup, merge, completeness and channel specs."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinesync.operators.sizing import broadcast_if_small
from kinesync.sources import messages as msgs
from kinesync.sources.samples import CHANNELS, KEY, distinct_samples

CONVENTIONS = ("Units are metres. Quaternions are ordered [qx, qy, qz, qw]. Poses are T_world_obj "
               "(object in world frame), row-major 4x4. Frames are rows of 8-bit BGR pixels.")

# dtype and row shape of each stored channel.
STORED_CHANNELS = {
    "camera_left_small": ("uint8", [6, 8, 3]),
    "arm1_cp": ("float64", [4, 4]),
    "arm1_jp": ("float64", [6]),
}


def dataset_scan(stored: DataFrame, channels: Sequence[str] = ("arm1_cp", "arm1_jp")) -> DataFrame:
    """Chosen channels of a stored dataset, one row per distinct sample; unknown names are an error."""
    unknown = [c for c in channels if c not in STORED_CHANNELS]
    if unknown:
        raise ValueError(f"unknown channels: {unknown}")
    return distinct_samples(stored, *channels).select(*KEY, *channels)


def channel_select(stored: DataFrame, channel_specs: DataFrame, recordings: DataFrame,
                   config: str = "hand_eye_small") -> DataFrame:
    """Stored samples of the recordings made with ``config``, with its channels as columns in its order.

    The configuration is the ordered channel list of ``channel_specs`` (a
    small fixed table read on the driver). A configuration that names a
    channel twice, or a channel the dataset does not store, is an error.
    """
    names = [c["channel"] for c in config_topics(channel_specs, config)]
    if not names:
        raise ValueError(f"unknown configuration {config}")
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        raise ValueError(f"configuration {config} names channels twice: {twice}")
    absent = [n for n in names if n not in STORED_CHANNELS]
    if absent:
        raise ValueError(f"configuration {config} names channels the dataset lacks: {absent}")
    users = recordings.where(F.col("config_name") == config).select("recording_id")
    rows = distinct_samples(stored, *names).join(broadcast_if_small(users), "recording_id", "left_semi")
    return rows.select(*KEY, *names)


def bad_shape(channel: str) -> F.Column:
    c = F.col(channel)
    if channel == "camera_left_small":
        return (F.octet_length(c["data"]) != 144) | (c["height"] != 6) | (c["width"] != 8)
    return F.size(c) != (16 if channel == "arm1_cp" else 6)


def dataset_describe(stored: DataFrame) -> DataFrame:
    """One row per channel: rows, present values, dtype, row shape and badly shaped values."""
    rows = distinct_samples(stored, *CHANNELS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for ch in CHANNELS:
        aggs += [F.count(ch).alias(f"{ch}__present"),
                 F.count(F.when(F.col(ch).isNotNull() & bad_shape(ch), F.lit(1))).alias(f"{ch}__bad")]
    agg = rows.agg(*aggs)
    parts = []
    for ch in CHANNELS:
        dtype, shape = STORED_CHANNELS[ch]
        parts.append(agg.select(F.lit(ch).alias("channel"), "rows", F.col(f"{ch}__present").alias("present"),
                                F.lit(dtype).alias("dtype"), F.lit("x".join(map(str, shape))).alias("shape"),
                                F.col(f"{ch}__bad").alias("bad_shape")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest(channels: dict[str, tuple[str, list[int]]] = STORED_CHANNELS) -> dict:
    return {"conventions": CONVENTIONS,
            "channels": [{"name": n, "dtype": d, "shape": s} for n, (d, s) in channels.items()]}


def write_manifest(path: str, channels: dict[str, tuple[str, list[int]]] = STORED_CHANNELS) -> None:
    """Store channel dtypes, shapes and the conventions text beside a dataset's Parquet files."""
    from kinesync.sources.files import _filesystem, join_path

    fs, base = _filesystem(path)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(join_path(base, "_manifest.json")) as out:
        out.write(json.dumps(manifest(channels), indent=2).encode("utf-8"))


def chunk_pack(stored: DataFrame, size: int = 100) -> DataFrame:
    """Write chunks of ``size`` consecutive positions: row count, first/last index and stamps in order.

    A chunk holds at most ``size`` rows, so collecting its stamps is bounded.
    """
    rows = distinct_samples(stored, "stamp").withColumn("chunk_id", F.floor(F.col("sample_idx") / size).cast("long"))
    agg = rows.groupBy("recording_id", "chunk_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("sample_idx").alias("first_idx"), F.max("sample_idx").alias("last_idx"),
        F.array_sort(F.collect_list(F.struct("sample_idx", F.unix_micros("stamp").alias("s")))).alias("_st"))
    return agg.select("recording_id", "chunk_id", "rows", "first_idx", "last_idx",
                      F.transform("_st", lambda x: x["s"]).alias("stamps"))


CHUNK_PACK_SQL = """
SELECT recording_id, sample_idx // 100 AS chunk_id, count(*) AS rows, min(sample_idx) AS first_idx,
       max(sample_idx) AS last_idx, list(epoch_us(stamp) ORDER BY sample_idx) AS stamps
FROM (SELECT DISTINCT ON (recording_id, sample_idx) recording_id, sample_idx, stamp FROM stored_samples)
GROUP BY recording_id, sample_idx // 100
"""


def sample_lookup(stored: DataFrame, positions: Sequence[int] = (0, 3, 30)) -> DataFrame:
    """Stored samples at the given positions of every recording (filter pushed to the scan)."""
    rows = stored.where(F.col("sample_idx").isin([int(p) for p in positions]))
    rows = distinct_samples(rows, "stamp", "arm1_cp", "arm1_jp", "camera_left_small")
    return rows.select(*KEY, F.unix_micros("stamp").alias("stamp_us"), "arm1_cp", "arm1_jp",
                       F.col("camera_left_small.data").alias("frame"))


SAMPLE_LOOKUP_SQL = """
SELECT DISTINCT ON (recording_id, sample_idx) recording_id, sample_idx, epoch_us(stamp) AS stamp_us,
       arm1_cp, arm1_jp, camera_left_small.data AS frame
FROM stored_samples WHERE sample_idx IN (0, 3, 30)
"""


def by_recording(rows: DataFrame, samples_per_file: int = 10_000) -> DataFrame:
    """``rows`` arranged so that each file of a partitioned write holds a stretch of one recording."""
    return rows.repartition("recording_id", F.floor(F.col("sample_idx") / samples_per_file))


def dataset_rows(stored: DataFrame) -> DataFrame:
    """Stored rows in dataset form: key, stamp_us and the channels."""
    return distinct_samples(stored, "stamp", *CHANNELS).select(
        *KEY, F.unix_micros("stamp").alias("stamp_us"), *CHANNELS)


def sample_upsert(spark: SparkSession, incoming: DataFrame, dataset_path: str) -> DataFrame:
    """Merge ``incoming`` rows into the Parquet dataset at ``dataset_path`` by (recording_id, sample_idx).

    Incoming rows replace stored rows with the same key; only the recordings
    present in ``incoming`` are rewritten (dynamic partition overwrite). The
    merged partitions are checkpointed before the overwrite, so the job never
    reads files it is replacing. Merging the same rows again changes nothing.
    """
    from kinesync.sources.files import holds_data

    rows = incoming.dropDuplicates(KEY)
    if holds_data(spark, dataset_path):
        current = spark.read.parquet(dataset_path)
        touched = rows.select("recording_id").distinct()
        kept = (current.join(touched, "recording_id", "left_semi")
                .join(rows.select(*KEY), KEY, "left_anti"))
        merged = kept.unionByName(rows.select(*current.columns)).checkpoint(eager=True)
    else:
        merged = rows
    (by_recording(merged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("recording_id").parquet(dataset_path))
    return spark.read.parquet(dataset_path)


def missing_channels() -> F.Column:
    """Names of the channels of a stored sample that hold no data, in channel order."""
    def empty_array(c):
        return F.col(c).isNull() | (F.size(c) == 0) | F.forall(c, lambda x: x == 0)

    return F.array_compact(F.array(
        F.when(F.col("camera_left_small").isNull(), F.lit("camera_left_small")),
        F.when(empty_array("arm1_cp"), F.lit("arm1_cp")),
        F.when(empty_array("arm1_jp"), F.lit("arm1_jp"))))


def sample_complete(stored: DataFrame) -> DataFrame:
    """Whether every channel of a stored sample holds data, and which do not."""
    rows = distinct_samples(stored, *CHANNELS).withColumn("missing", missing_channels())
    return rows.select(*KEY, (F.size("missing") == 0).alias("complete"), "missing")


def uint8_wrap(values: F.Column) -> F.Column:
    """Cast numbers to uint8 as NumPy assignment does: truncate toward zero, then wrap modulo 256."""
    return F.transform(values, lambda x: F.pmod(F.when(F.isnan(x.cast("double")), F.lit(0))
                                                .otherwise(x.cast("double")).cast("long"), F.lit(256)).cast("int"))


def coerce(values: F.Column, dtype: str) -> F.Column:
    """Values of an array column cast to a channel dtype (``uint8`` or ``float64``)."""
    if dtype == "uint8":
        return uint8_wrap(values)
    if dtype == "float64":
        return F.transform(values, lambda x: x.cast("double"))
    raise ValueError(f"unsupported dtype {dtype}")


def dtype_coerce(stored: DataFrame, channel_specs: DataFrame, config: str = "hand_eye_small") -> DataFrame:
    """Every stored channel value cast to its configured dtype, one row per sample and channel.

    Frames become their bytes as uint8 values; float channels stay doubles.
    Output: recording_id, sample_idx, channel, dtype, values array<double>.
    """
    specs = {r.channel: r.dtype for r in channel_specs.where(F.col("config_name") == config)
             .select("channel", "dtype").collect()}
    rows = distinct_samples(stored, *CHANNELS)
    parts = []
    for ch in CHANNELS:
        dtype = specs.get(ch)
        if dtype is None:
            continue
        if ch == "camera_left_small":
            raw = F.transform(F.split(F.hex(F.col(ch)["data"]), r"(?<=\G..)"), lambda h: F.conv(h, 16, 10).cast("long"))
            raw = F.filter(raw, lambda x: x.isNotNull())
        else:
            raw = F.col(ch)
        parts.append(rows.select(*KEY, F.lit(ch).alias("channel"), F.lit(dtype).alias("dtype"),
                                 F.transform(coerce(raw, dtype), lambda x: x.cast("double")).alias("values")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def config_validate(channel_specs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per configuration: channels in order, sorted problems (duplicates, unknown topics, dtypes), valid."""
    seen = messages.select("topic").distinct().withColumn("_seen", F.lit(True))
    specs = channel_specs.join(seen, "topic", "left")
    dup = F.count(F.lit(1)).over(Window.partitionBy("config_name", "channel"))
    specs = specs.withColumn("_dup", dup)
    problems = F.array_compact(F.array(
        F.when(F.col("_dup") > 1, F.concat(F.lit("duplicate:"), F.col("channel"))),
        F.when(F.col("_seen").isNull(), F.concat(F.lit("unknown_topic:"), F.col("topic"))),
        F.when(~F.col("dtype").isin("uint8", "float64"), F.concat(F.lit("dtype:"), F.col("channel")))))
    agg = specs.groupBy("config_name").agg(
        F.array_sort(F.collect_list(F.struct("position", "channel"))).alias("_ch"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(problems)))).alias("problems"))
    return agg.select("config_name", F.transform("_ch", lambda x: x["channel"]).alias("channels"), "problems",
                      (F.size("problems") == 0).alias("valid"))


def config_topics(channel_specs: DataFrame, config: str) -> list[dict]:
    """Channels of a configuration in order, as plain dicts (a small fixed table)."""
    rows = (channel_specs.where(F.col("config_name") == config).orderBy("position")
            .select("channel", "topic", "msg_type", "dtype", "shape", "decoder", "resize_to").collect())
    return [r.asDict() for r in rows]


def sample_validate(messages: DataFrame, channel_specs: DataFrame, config: str = "hand_eye_small") -> DataFrame:
    """Messages of a configuration's topics that fail a check, with the first failed check."""
    specs = channel_specs.where(F.col("config_name") == config).select("topic", "position", "shape")
    first = specs.groupBy("topic").agg(F.min_by("shape", "position").alias("shape"))
    rows = messages.join(broadcast_if_small(first), "topic")
    reason = msgs.message_problem(None)
    width_bad = (F.col("joints").isNotNull()
                 & (F.coalesce(F.size("joints.position"), F.lit(-1)) != F.aggregate("shape", F.lit(1), lambda a, x: a * x)))
    reason = F.coalesce(reason, F.when(width_bad, F.lit("width")))
    found = rows.select("recording_id", "msg_id", "topic", reason.alias("reason"))
    return found.where(F.col("reason").isNotNull()).dropDuplicates(["msg_id"])


SAMPLE_COMPLETE_SQL = """
WITH s AS (SELECT DISTINCT ON (recording_id, sample_idx) * FROM stored_samples),
m AS (
  SELECT recording_id, sample_idx, list_filter([
      CASE WHEN camera_left_small IS NULL THEN 'camera_left_small' END,
      CASE WHEN arm1_cp IS NULL OR len(arm1_cp) = 0 OR list_bool_and(list_transform(arm1_cp, lambda v: v = 0))
           THEN 'arm1_cp' END,
      CASE WHEN arm1_jp IS NULL OR len(arm1_jp) = 0 OR list_bool_and(list_transform(arm1_jp, lambda v: v = 0))
           THEN 'arm1_jp' END], lambda c: c IS NOT NULL) AS missing
  FROM s
)
SELECT recording_id, sample_idx, len(missing) = 0 AS complete, missing FROM m
"""

CONFIG_VALIDATE_SQL = """
WITH probs AS (
  SELECT config_name, 'duplicate:' || channel AS p FROM channel_specs GROUP BY config_name, channel HAVING count(*) > 1
  UNION SELECT config_name, 'unknown_topic:' || topic FROM channel_specs
        WHERE topic NOT IN (SELECT DISTINCT topic FROM topic_messages)
  UNION SELECT config_name, 'dtype:' || channel FROM channel_specs WHERE dtype NOT IN ('uint8', 'float64')
), p AS (SELECT config_name, list(DISTINCT p ORDER BY p) AS problems FROM probs GROUP BY config_name),
c AS (SELECT config_name, list(channel ORDER BY position) AS channels FROM channel_specs GROUP BY config_name)
SELECT c.config_name, c.channels, coalesce(p.problems, []) AS problems, len(coalesce(p.problems, [])) = 0 AS valid
FROM c LEFT JOIN p USING (config_name)
"""


CHANNEL_SELECT_SQL = """
SELECT DISTINCT ON (s.recording_id, s.sample_idx) s.recording_id, s.sample_idx, s.camera_left_small, s.arm1_cp, s.arm1_jp
FROM stored_samples s
WHERE s.recording_id IN (SELECT recording_id FROM robot_recordings WHERE config_name = 'hand_eye_small')
"""
