"""End-to-end recording jobs: aligned datasets, raw exports and episode exports.

The plan of every job is: scan the log with a declared schema, set rejected
messages aside, align keys only (range-partitioned ordered scan), rate limit
and number in the same pass, then join the payloads of the kept samples back
by msg_id. Frames are judged and resized where they are read, and full frames
are only fetched for kept samples, so dropped frames never cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.functions import processors
from kinesync.functions.geometry import as_array, quat_to_matrix
from kinesync.functions.images import bmp_encode_udf, to_bgr_udf
from kinesync.operators.align import DEPTH, SLOP_US, align_keys, number_episodes, tick_counts, ticks
from kinesync.operators.asof import calibration_at
from kinesync.operators.kernels import TickEpisodeKernel
from kinesync.operators.scan import OrderedScan
from kinesync.operators.sizing import broadcast_if_small
from kinesync.plans.csv_jobs import JOINT_FILE, JOINT_HEADER, POSE_FILE, POSE_HEADER, indexed_csv_rows
from kinesync.plans.dataset import by_recording, config_validate, write_manifest
from kinesync.plans.frames import resized_frames
from kinesync.plans.geometry_jobs import with_origin_pixel
from kinesync.sources import messages as msgs
from kinesync.sources.files import holds_data, join_path, qualified, write_binary_files, write_text_files

DATASET_TOPICS = (msgs.CAM_LEFT, msgs.ARM1_POSE, msgs.ARM1_JOINTS)
DATASET_IDS = ("cam_msg_id", "pose_msg_id", "joints_msg_id")
DATASET_PERIOD_US = 50_000
SMALL_SIZE = (8, 6)

RAW_TOPICS = (msgs.CAM_LEFT, msgs.CAM_RIGHT, msgs.CAM_LEFT_RECT, msgs.ARM1_POSE, msgs.ARM1_JOINTS)
RAW_IDS = ("left_msg_id", "right_msg_id", "rect_msg_id", "pose_msg_id", "joints_msg_id")
RAW_PERIOD_US = 200_000

EPISODE_STEP_US = 33_333
EPISODE_HEADER = ",".join(["arm2_pose.position.x", "arm2_pose.position.y", "arm2_pose.position.z",
                           "arm2_pose.orientation.x", "arm2_pose.orientation.y", "arm2_pose.orientation.z",
                           "arm2_pose.orientation.w"])


def rejected_messages(messages: DataFrame, topics: Sequence[str], joint_width: int | None = 6) -> DataFrame:
    """Messages of ``topics`` that cannot feed the dataset, with the reason (quarantine table)."""
    rows = messages.where(F.col("topic").isin(list(topics))).select(
        "recording_id", "msg_id", "topic", msgs.message_problem(joint_width).alias("reason"))
    return rows.where(F.col("reason").isNotNull()).dropDuplicates(["msg_id"])


def kept_samples(messages: DataFrame, topics: Sequence[str] = DATASET_TOPICS, id_cols: Sequence[str] = DATASET_IDS,
                 period_us: int = DATASET_PERIOD_US, slop_us: int = SLOP_US, depth: int = DEPTH,
                 joint_width: int | None = 6, num_partitions: int | None = None) -> DataFrame:
    """Aligned, rate-limited, numbered samples: recording_id, sample_idx, stamp_us, spread_us, ids."""
    valid = msgs.usable(messages.where(F.col("topic").isin(list(topics))), joint_width)
    keys = msgs.stamped_keys(valid, topics)
    out = align_keys(keys, len(topics), id_cols, slop_us, depth, period_us, num_partitions)
    return out.withColumnRenamed("sample_no", "sample_idx").drop("trigger_id")


def payload(messages: DataFrame, topic: str, column: str, id_col: str, wanted: DataFrame | None = None) -> DataFrame:
    """(id_col, column) of the distinct messages of one topic, ready to join on msg_id.

    With ``wanted``, a stored table with ``id_col``, other messages go before copies are removed.
    """
    rows = messages.where(F.col("topic") == topic)
    if wanted is not None:
        ids = wanted.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("msg_id"))
        rows = rows.join(broadcast_if_small(ids), "msg_id", "left_semi")
    return msgs.distinct(rows, column).withColumnRenamed("msg_id", id_col)


def decode_dataset(kept: DataFrame, messages: DataFrame, size: tuple[int, int] = SMALL_SIZE) -> DataFrame:
    """Join the payloads of kept samples and decode them into dataset channels."""
    frames = resized_frames(messages, msgs.CAM_LEFT, size).select(F.col("msg_id").alias("cam_msg_id"), "data")
    rows = (kept.join(frames, "cam_msg_id")
            .join(payload(messages, msgs.ARM1_POSE, "pose", "pose_msg_id"), "pose_msg_id")
            .join(payload(messages, msgs.ARM1_JOINTS, "joints", "joints_msg_id"), "joints_msg_id"))
    return rows.select("recording_id", "sample_idx", "stamp_us", F.col("data").alias("camera_left_small"),
                       as_array(quat_to_matrix(F.col("pose.position"), F.col("pose.orientation"))).alias("arm1_cp"),
                       F.col("joints.position").alias("arm1_jp"))


def record_dataset(messages: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The aligned dataset rows: left frame (8x6 BGR), arm pose matrix and joints at up to 20 Hz."""
    return decode_dataset(kept_samples(messages, num_partitions=num_partitions), messages)


def write_dataset(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write dataset rows as gzip Parquet partitioned by recording, with the manifest beside them."""
    (by_recording(rows).write.mode(mode).option("compression", "gzip").partitionBy("recording_id").parquet(path))
    write_manifest(qualified(rows.sparkSession, path))


def run_record_dataset(spark: SparkSession, messages: DataFrame, out_dir: str) -> DataFrame:
    """Write the rejects and the dataset under ``out_dir``; return the dataset read back."""
    rejected_messages(messages, DATASET_TOPICS).write.mode("overwrite").parquet(join_path(out_dir, "rejects"))
    data_dir = join_path(out_dir, "dataset")
    write_dataset(record_dataset(messages), data_dir)
    back = spark.read.parquet(data_dir)
    return back.select("recording_id", "sample_idx", "stamp_us", "camera_left_small", "arm1_cp", "arm1_jp")


class BatchAlreadyAppended(RuntimeError):
    pass


def append_samples(spark: SparkSession, new_rows: DataFrame, dataset_path: str, batch_id: str) -> None:
    """Append whole samples, numbered 0-based per recording, after each recording's stored maximum.

    ``new_rows`` must hold every column of the dataset but ``batch_id``. That column marks the rows of a batch, so
    data and mark are written as one: a batch that is already there fails and changes nothing.
    """
    rows = new_rows.withColumn("batch_id", F.lit(batch_id))
    if holds_data(spark, dataset_path):
        stored = spark.read.parquet(dataset_path)
        lacking = set(stored.columns) ^ set(rows.columns)
        if lacking:
            raise ValueError(f"columns of only one side: {sorted(lacking)}")
        if stored.where(F.col("batch_id") == batch_id).limit(1).count():
            raise BatchAlreadyAppended(batch_id)
        last = stored.groupBy("recording_id").agg((F.max("sample_idx") + 1).alias("_base"))
        rows = rows.join(last, "recording_id", "left").withColumn(
            "sample_idx", F.col("sample_idx") + F.coalesce("_base", F.lit(0))).select(*stored.columns)
    (by_recording(rows).write.mode("append").option("compression", "gzip")
     .partitionBy("recording_id").parquet(dataset_path))


def pose_pixels_live(messages: DataFrame, recordings: DataFrame, calibrations: DataFrame,
                     num_partitions: int | None = None) -> DataFrame:
    """Left-camera pixel of the instrument for every kept dataset sample, straight from the log."""
    kept = kept_samples(messages, num_partitions=num_partitions)
    rows = kept.join(payload(messages, msgs.ARM1_POSE, "pose", "pose_msg_id"), "pose_msg_id")
    rows = rows.join(recordings.select("recording_id", "robot"), "recording_id", "left")
    rows = rows.withColumn("m", as_array(quat_to_matrix(F.col("pose.position"), F.col("pose.orientation"))))
    rows = calibration_at(rows, calibrations, "robot", "stamp_us")
    return with_origin_pixel(rows, "m").select("recording_id", "sample_idx", "stamp_us", "u", "v")


# -- raw export -----------------------------------------------------------------

def raw_samples(messages: DataFrame, recordings: DataFrame, delay_us: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Kept samples of the raw export: five topics aligned, rectified frame gating, 5 Hz."""
    starts = recordings.select("recording_id", F.unix_micros("started_at").alias("_start"))
    rows = (messages.where(F.col("topic").isin(list(RAW_TOPICS)))
            .join(starts, "recording_id")
            .where(F.unix_micros("stamp") >= F.col("_start") + F.lit(delay_us)).drop("_start"))
    return kept_samples(rows, RAW_TOPICS, RAW_IDS, RAW_PERIOD_US, num_partitions=num_partitions)


def frame_rel_path(camera: str) -> F.Column:
    return F.format_string(f"imgs/{camera}/camera_{camera[0]}_%05d.bmp", F.col("sample_idx"))


def export_raw_dataset(spark: SparkSession, messages: DataFrame, recordings: DataFrame, out_dir: str,
                       delay_us: int = 0) -> DataFrame:
    """Write pose/joint CSVs per recording and one BMP per sample and camera; return the kept rows."""
    kept = raw_samples(messages, recordings, delay_us).checkpoint(eager=True)
    rows = (kept.join(payload(messages, msgs.ARM1_POSE, "pose", "pose_msg_id"), "pose_msg_id")
            .join(payload(messages, msgs.ARM1_JOINTS, "joints", "joints_msg_id"), "joints_msg_id")
            .select("recording_id", "sample_idx", "stamp_us",
                    as_array(quat_to_matrix(F.col("pose.position"), F.col("pose.orientation"))).alias("arm1_cp"),
                    F.col("joints.position").alias("arm1_jp"),
                    frame_rel_path("left").alias("left_file"), frame_rel_path("right").alias("right_file")))
    rows = rows.checkpoint(eager=True)
    for cam, topic, id_col in (("left", msgs.CAM_LEFT, "left_msg_id"), ("right", msgs.CAM_RIGHT, "right_msg_id")):
        frames = kept.select("recording_id", "sample_idx", id_col).join(payload(messages, topic, "image", id_col, kept), id_col)
        img = F.col("image")
        bgr = to_bgr_udf(img["data"], img["height"], img["width"], img["encoding"], img["step"])
        files = frames.select(
            F.concat(F.format_string("r%d/", F.col("recording_id")), frame_rel_path(cam)).alias("file"),
            bmp_encode_udf(bgr, img["height"], img["width"]).alias("content"))
        write_binary_files(files, out_dir, "file", "content").count()
    recs = recordings.select("recording_id")
    for values, file_name, header in (("arm1_cp", POSE_FILE, POSE_HEADER), ("arm1_jp", JOINT_FILE, JOINT_HEADER)):
        lines = indexed_csv_rows(rows, recs, values, file_name, header)
        write_text_files(lines, out_dir, "file", "order", "line").count()
    return rows.select("recording_id", "sample_idx", "stamp_us", "left_file", "right_file", "arm1_cp", "arm1_jp")


# -- episodes -------------------------------------------------------------------

def episode_ticks(messages: DataFrame, recordings: DataFrame, step_us: int = EPISODE_STEP_US,
                  num_partitions: int | None = None) -> DataFrame:
    """Kept 30 Hz ticks while recording: episode and frame numbers, arm2 pose and frame msg_id."""
    nan = F.lit(None).cast("double")
    pose_cols = ["x", "y", "z", "qx", "qy", "qz", "qw"]
    blank = [nan.alias(c) for c in pose_cols]
    sw = messages.where(F.col("topic") == msgs.SWITCH).select(
        "recording_id", F.unix_micros("received_at").alias("t_us"), F.lit(0).alias("kind"), "msg_id", "flag", *blank)
    pose_vals = [F.col("pose.position.x"), F.col("pose.position.y"), F.col("pose.position.z"),
                 F.col("pose.orientation.x"), F.col("pose.orientation.y"), F.col("pose.orientation.z"),
                 F.col("pose.orientation.w")]
    poses = messages.where((F.col("topic") == msgs.ARM2_POSE) & F.col("stamp").isNotNull()).select(
        "recording_id", F.unix_micros("stamp").alias("t_us"), F.lit(1).alias("kind"), "msg_id",
        F.lit(None).cast("boolean").alias("flag"), *[v.alias(c) for v, c in zip(pose_vals, pose_cols)])
    frames = messages.where((F.col("topic") == msgs.CAM_LEFT) & F.col("stamp").isNotNull()).select(
        "recording_id", F.unix_micros("stamp").alias("t_us"), F.lit(2).alias("kind"), "msg_id",
        F.lit(None).cast("boolean").alias("flag"), *blank)
    tk = ticks(tick_counts(messages, recordings, None, step_us), step_us).select(
        "recording_id", "t_us", F.lit(3).alias("kind"), F.col("k").alias("msg_id"),
        F.lit(None).cast("boolean").alias("flag"), *blank)
    rows = sw.unionByName(poses).unionByName(frames).unionByName(tk)
    scan = OrderedScan(rows, ["recording_id"], ["t_us", "kind", "msg_id"], num_partitions)
    out = scan.run(TickEpisodeKernel())
    numbered = number_episodes(out, ["run_start"], ["tick_us"], "frame_idx")
    return numbered.select("recording_id", "episode_id", "frame_idx", "tick_us", *pose_cols, "frame_msg_id",
                           "run_start")


def record_episodes(spark: SparkSession, messages: DataFrame, recordings: DataFrame, out_dir: str,
                    step_us: int = EPISODE_STEP_US) -> DataFrame:
    """Write ee_csv.csv and one left frame per kept tick for every episode; return the kept ticks.

    Frames that can't be converted have no file and are listed under ``rejects``.
    """
    rows = episode_ticks(messages, recordings, step_us).checkpoint(eager=True)
    folder = F.concat(F.format_string("r%d/", F.col("recording_id")),
                      F.date_format(F.timestamp_micros("run_start"), "yyyyMMdd_HHmmss"),
                      F.format_string("_e%03d", F.col("episode_id")))
    pose_cols = ["x", "y", "z", "qx", "qy", "qz", "qw"]
    heads = rows.select(folder.alias("d")).distinct().select(
        F.concat(F.col("d"), F.lit("/ee_csv.csv")).alias("file"), F.lit(-1).cast("long").alias("order"),
        F.lit(EPISODE_HEADER).alias("line"))
    body = rows.select(F.concat(folder, F.lit("/ee_csv.csv")).alias("file"), F.col("frame_idx").alias("order"),
                       F.concat_ws(",", *[F.col(c).cast("string") for c in pose_cols]).alias("line"))
    write_text_files(heads.unionByName(body), out_dir, "file", "order", "line").count()
    frames = rows.join(payload(messages, msgs.CAM_LEFT, "image", "frame_msg_id", rows), "frame_msg_id")
    img = F.col("image")
    bgr = to_bgr_udf(img["data"], img["height"], img["width"], img["encoding"], img["step"])
    reason = msgs.image_problem(img)
    (frames.where(reason.isNotNull()).select("recording_id", "episode_id", "frame_idx", "frame_msg_id", reason.alias("reason"))
     .write.parquet(join_path(out_dir, "rejects")))
    files = frames.where(reason.isNull()).select(
        F.concat(folder, F.format_string("/frame%06d_left.bmp", F.col("frame_idx"))).alias("file"),
        bmp_encode_udf(bgr, img["height"], img["width"]).alias("content"))
    write_binary_files(files, out_dir, "file", "content").count()
    return rows.select("recording_id", "episode_id", "frame_idx", "tick_us", *pose_cols, "frame_msg_id")


# -- configuration-driven recording ---------------------------------------------

def refused_recordings(recordings: DataFrame, channel_specs: DataFrame) -> DataFrame:
    """Recordings that ``record_by_config`` can't sample, since their configuration is unknown or names a channel twice."""
    names = channel_specs.groupBy("config_name").agg((F.count("*") > F.countDistinct("channel")).alias("twice"))
    reason = F.when(F.col("twice").isNull(), F.lit("unknown_config")).when(F.col("twice"), F.lit("duplicate_channel"))
    return (recordings.join(broadcast_if_small(names), "config_name", "left").where(reason.isNotNull())
            .select("recording_id", "config_name", reason.alias("reason")))


def record_by_config(messages: DataFrame, recordings: DataFrame, channel_specs: DataFrame,
                     period_us: int = DATASET_PERIOD_US) -> DataFrame:
    """Run the dataset job per configuration on the recordings that use it.

    Long output, one row per (sample, channel): recording_id, config_name,
    sample_idx, stamp_us, channel, dtype, shape, data (uint8 channels) and
    values (float64 channels). Recordings whose configuration names a channel
    twice give no rows; ``refused_recordings`` lists them.
    """
    specs = channel_specs.orderBy("config_name", "position").collect()
    configs: dict[str, list[dict]] = {}
    for r in specs:
        configs.setdefault(r.config_name, []).append(r.asDict())
    used = {r.config_name for r in recordings.select("config_name").distinct().collect()}
    parts = []
    for name, chans in sorted(configs.items()):
        names = [c["channel"] for c in chans]
        if name not in used or len(set(names)) != len(names):
            continue
        topics = list(dict.fromkeys(c["topic"] for c in chans))
        ids = [f"id{i}" for i in range(len(topics))]
        recs = recordings.where(F.col("config_name") == name).select("recording_id")
        mine = messages.join(recs, "recording_id", "left_semi")
        joint_width = next((int(c["shape"][0]) for c in chans if c["decoder"] == "joint_positions"), None)
        kept = kept_samples(mine, topics, ids, period_us, joint_width=joint_width)
        for ch in chans:
            id_col = ids[topics.index(ch["topic"])]
            col_name = msgs.PAYLOAD_OF_TYPE[ch["msg_type"]]
            src = payload(mine, ch["topic"], col_name, id_col)
            tensor = processors.get(ch["decoder"])(ch)
            part = kept.select("recording_id", "sample_idx", "stamp_us", id_col).join(src, id_col).select(
                "recording_id", F.lit(name).alias("config_name"), "sample_idx", "stamp_us",
                F.lit(ch["channel"]).alias("channel"), F.lit(ch["dtype"]).alias("dtype"),
                F.lit("x".join(str(s) for s in ch["shape"])).alias("shape"),
                (tensor if ch["dtype"] == "uint8" else F.lit(None).cast("binary")).alias("data"),
                (tensor if ch["dtype"] == "float64" else F.lit(None).cast("array<double>")).alias("values"))
            parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def channel_processor(messages: DataFrame, channel_specs: DataFrame) -> DataFrame:
    """Each channel's processor applied to every message of its topic, checked against the channel shape.

    One row per message and channel of every valid configuration: config_name,
    recording_id, msg_id, channel, dtype, n_values (bytes for uint8, values for
    float64) and valid. Channels that decode a topic alike share one decoding.
    """
    valid = config_validate(channel_specs, messages).where("valid").select("config_name")
    topics: dict[tuple, dict[tuple, list[dict]]] = {}
    for r in channel_specs.join(valid, "config_name", "left_semi").orderBy("config_name", "position").collect():
        decoding = (r.decoder, r.dtype, tuple(r["shape"]), tuple(r.resize_to or ()))
        topics.setdefault((r.topic, r.msg_type), {}).setdefault(decoding, []).append(r.asDict())
    out = messages.sparkSession.createDataFrame([], "config_name string, recording_id long, msg_id long, channel string, "
                                                    "dtype string, n_values int, valid boolean")
    for (topic, msg_type), decodings in topics.items():
        col_name = msgs.PAYLOAD_OF_TYPE[msg_type]
        rows = messages.where((F.col("topic") == topic) & F.col(col_name).isNotNull())
        if col_name == "image":
            rows = rows.where(msgs.image_problem(F.col("image")).isNull())
        alike = list(decodings.values())
        rows = rows.select("recording_id", "msg_id", *[processors.get(c[0]["decoder"])(c[0]).alias(f"_t{i}") for i, c in enumerate(alike)])
        cells = [F.struct(F.lit(ch["config_name"]).alias("config_name"), F.lit(ch["channel"]).alias("channel"), F.lit(ch["dtype"]).alias("dtype"),
                          processors.tensor_size(F.col(f"_t{i}"), ch["dtype"]).alias("n_values"),
                          processors.shape_ok(F.col(f"_t{i}"), ch).alias("valid")) for i, c in enumerate(alike) for ch in c]
        judged = rows.select("recording_id", "msg_id", F.array(*cells).alias("cells")).dropDuplicates(["msg_id"])
        out = out.unionByName(judged.select("recording_id", "msg_id", F.explode("cells").alias("cell"))
                              .select("recording_id", "msg_id", "cell.*"))
    return out
