"""Stream versions of the alignment jobs.

Each ``*_job`` function returns a :class:`StreamJob` over a live message log.
Call ``run()`` whenever new files may have arrived, ``finish()`` when the
log is complete, and read the result with the matching ``read_*`` function.
Once finished, every result equals the batch job over the accepted messages
(see :func:`kinesync.streaming.source.accepted`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinesync.functions.geometry import as_array, quat_to_matrix
from kinesync.functions.images import bmp_encode_udf, small_bgr_udf, to_bgr_udf
from kinesync.operators.sizing import broadcast_if_small
from kinesync.plans import dataset
from kinesync.plans.csv_jobs import JOINT_FILE, JOINT_HEADER, POSE_FILE, POSE_HEADER, indexed_csv_rows
from kinesync.plans.record import RAW_IDS, RAW_PERIOD_US, RAW_TOPICS, SMALL_SIZE, frame_rel_path
from kinesync.sources.files import write_binary_files, write_text_files

from kinesync.operators.align import (DEPTH, HOLD_ID_COLS, HOLD_STEP_US, HOLD_TOPICS, SLOP_US, SYNC_ID_COLS,
                                      SYNC_TOPICS)
from kinesync.operators.kernels import ApproxSyncKernel, SwitchEpisodeKernel, ThrottleKernel
from kinesync.plans.record import DATASET_IDS, DATASET_PERIOD_US, DATASET_TOPICS
from kinesync.plans.stats import LATE_US, TIMEOUT_US, WINDOW_US
from kinesync.sources import messages as msgs
from kinesync.streaming.alerts import alert_changes, standing_alerts
from kinesync.streaming.kernels import (Chain, EpisodeNumberKernel, TickHoldKernel,
                                        WindowTotalKernel, WithPayloads)
from kinesync.streaming.ordered import HORIZON_US, NO_COL, ordered_stream
from kinesync.streaming.runner import StreamJob, batch_sink, parquet_sink
from kinesync.streaming.source import Feed, accepted, event_us
from kinesync.streaming.stretches import SLOT_US, StretchAligner, stretch_samples
from kinesync.tables import SCHEMAS


def keyed(stream: DataFrame, topics: Sequence[str], horizon_us: int = HORIZON_US) -> DataFrame:
    """Accepted messages of ``topics`` as ordered-scan keys: recording, times, msg_id, topic code."""
    rows = accepted(stream.where(F.col("topic").isin(list(topics))), horizon_us)
    return rows.select("recording_id", "msg_id", "received_at", F.unix_micros("received_at").alias("received_us"),
                       event_us().alias("stamp_us"), msgs.topic_code(topics).alias("tcode"))


def _samples(feed: Feed, topics, id_cols, slop_us, depth, period_us, horizon_us, usable: bool):
    source = msgs.usable(feed.log) if usable else feed.log
    ev = feed.timed(keyed(source, topics, horizon_us))
    out = ordered_stream(ev, ApproxSyncKernel(len(topics), slop_us, depth, id_cols, period_us),
                         ["recording_id"], "stamp_us", ["stamp_us", "msg_id"], ["stamp_us", "msg_id", "tcode"],
                         horizon_us, number=True)
    return out


# -- jobs ------------------------------------------------------------------------------

def sync_job(spark: SparkSession, log_dir: str, work_dir: str, topics: Sequence[str] = SYNC_TOPICS,
             id_cols: Sequence[str] = SYNC_ID_COLS, slop_us: int = SLOP_US, depth: int = DEPTH,
             horizon_us: int = HORIZON_US, max_files_per_trigger: int | None = 1) -> StreamJob:
    """Approximate-time samples appended as they become final (see ``align.sync_approx``)."""

    def build(feed):
        out = _samples(feed, topics, id_cols, slop_us, depth, None, horizon_us, usable=False)
        out = out.select("recording_id", F.col(NO_COL).alias("sample_no"), "stamp_us", "spread_us", *id_cols)
        return {"samples": (out, parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def stretch_job(spark: SparkSession, log_dir: str, work_dir: str, topics: Sequence[str] = SYNC_TOPICS,
                id_cols: Sequence[str] = SYNC_ID_COLS, slop_us: int = SLOP_US, depth: int = DEPTH,
                horizon_us: int = HORIZON_US, slot_us: int = SLOT_US, max_files_per_trigger: int | None = 1) -> StreamJob:
    """The samples of :func:`sync_job` over a log of message headers, numbered within stretches between pauses.

    One long recording is aligned by many tasks at once (see ``streaming.stretches``).
    """

    def build(feed):
        out = stretch_samples(feed.timed(keyed(feed.log, topics, horizon_us)),
                              StretchAligner(len(topics), slop_us, depth, id_cols), horizon_us, slot_us)
        return {"samples": (out, parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger, table="run_headers")


def rate_limit_job(spark: SparkSession, log_dir: str, work_dir: str, topic: str = msgs.ARM1_POSE,
                   period_us: int = DATASET_PERIOD_US, horizon_us: int = HORIZON_US,
                   max_files_per_trigger: int | None = 1) -> StreamJob:
    """Messages of one topic kept by the rate limit; the state is the last kept stamp."""

    def build(feed):
        ev = feed.timed(keyed(feed.log, [topic], horizon_us))
        out = ordered_stream(ev, ThrottleKernel(period_us), ["recording_id"], "stamp_us",
                             ["stamp_us", "msg_id"], ["stamp_us", "msg_id"], horizon_us)
        return {"kept": (out.select("recording_id", "msg_id", "stamp_us"), parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def progress_job(spark: SparkSession, log_dir: str, work_dir: str, window_us: int = WINDOW_US,
                 horizon_us: int = HORIZON_US, max_files_per_trigger: int | None = 1) -> StreamJob:
    """Kept dataset samples per window of stamp with running totals, one row per closed window."""

    def build(feed):
        ev = feed.timed(keyed(msgs.usable(feed.log), DATASET_TOPICS, horizon_us))
        kernel = Chain(ApproxSyncKernel(len(DATASET_TOPICS), SLOP_US, DEPTH, DATASET_IDS, DATASET_PERIOD_US),
                       WindowTotalKernel(window_us))
        out = ordered_stream(ev, kernel, ["recording_id"], "stamp_us", ["stamp_us", "msg_id"],
                             ["stamp_us", "msg_id", "tcode"], horizon_us)
        return {"windows": (out, parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def first_sample_timeout_job(spark: SparkSession, log_dir: str, work_dir: str, recordings: DataFrame,
                             timeout_us: int = TIMEOUT_US, horizon_us: int = HORIZON_US,
                             max_files_per_trigger: int | None = 1) -> StreamJob:
    """An alert for each recording without an aligned sample within the timeout, raised while it records.

    A recording is alerted by its own first message after the timeout, or, when it has fallen silent, once the arrival
    watermark passes the timeout. Later messages correct or withdraw alerts: :func:`read_alerts` gives those that stand.
    """
    starts = recordings.select("recording_id", F.unix_micros("started_at").alias("start_us"))

    def build(feed):
        rows = accepted(feed.log, horizon_us, without_stamp=True)
        received = F.unix_micros("received_at")
        code = F.when(F.col("stamp").isNotNull(), msgs.topic_code(SYNC_TOPICS))  # others only show that time passes
        rows = rows.select("recording_id", "msg_id", "received_at", received.alias("received_us"),
                           F.coalesce(event_us(), received).alias("stamp_us"), F.coalesce(code, F.lit(-1)).alias("tcode"))
        kernel = ApproxSyncKernel(len(SYNC_TOPICS), SLOP_US, DEPTH, SYNC_ID_COLS)
        changes = alert_changes(feed.timed(rows.join(starts, "recording_id")), kernel, timeout_us, horizon_us)
        return {"alert_changes": (changes, parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def episode_job(spark: SparkSession, log_dir: str, work_dir: str, frame_topic: str = msgs.CAM_LEFT,
                switch_topic: str = msgs.SWITCH, horizon_us: int = HORIZON_US,
                max_files_per_trigger: int | None = 1) -> StreamJob:
    """Frames taken while the record switch is on, numbered by episode as they become final."""

    def build(feed):
        rows = accepted(feed.log.where(F.col("topic").isin(frame_topic, switch_topic)), horizon_us)
        is_switch = F.col("topic") == F.lit(switch_topic)
        ev = feed.timed(rows.select("recording_id", "msg_id", "received_at",
                                    F.unix_micros("received_at").alias("received_us"), event_us().alias("t_us"),
                                    F.when(is_switch, 0).otherwise(1).alias("kind"),
                                    F.when(is_switch, F.col("flag")).alias("flag")))
        kernel = Chain(SwitchEpisodeKernel(), EpisodeNumberKernel())
        out = ordered_stream(ev, kernel, ["recording_id"], "t_us", ["t_us", "kind", "msg_id"],
                             ["t_us", "kind", "msg_id", "flag"], horizon_us)
        return {"frames": (out.select("recording_id", "msg_id", "episode_id", "frame_idx"), parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def hold_job(spark: SparkSession, log_dir: str, work_dir: str, recordings: DataFrame,
             step_us: int = HOLD_STEP_US, topics: Sequence[str] = HOLD_TOPICS,
             id_cols: Sequence[str] = HOLD_ID_COLS, horizon_us: int = HORIZON_US,
             max_files_per_trigger: int | None = 1) -> StreamJob:
    """Latest message of each topic at every tick from the recording's start, appended as ticks become final."""
    starts = recordings.select("recording_id", F.unix_micros("started_at").alias("start_us"))

    def build(feed):
        ev = feed.timed(keyed(feed.log, topics, horizon_us).join(starts, "recording_id"))
        ev = ev.withColumnRenamed("stamp_us", "t_us")
        out = ordered_stream(ev, TickHoldKernel(len(topics), step_us, id_cols), ["recording_id"], "t_us",
                             ["t_us", "msg_id"], ["t_us", "msg_id", "tcode", "start_us"], horizon_us)
        return {"ticks": (out, parquet_sink())}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def ingest_job(spark: SparkSession, log_dir: str, work_dir: str, horizon_us: int = HORIZON_US,
               max_files_per_trigger: int | None = 1) -> StreamJob:
    """Load accepted messages into a table with one row per msg_id, partitioned by recording.

    Copies share their arrival time, so de-duplication on (msg_id,
    received_at) under the arrival watermark keeps state only for messages
    that a copy can still follow. Rows per recording and topic, copies
    included, are counted per micro-batch into a small table whose batch
    folders are overwritten on replay, so a restart never counts twice.

    De-duplication spreads a recording over all tasks. Its messages are
    brought together by hour of arrival before they are written: else every
    task would write a file for every recording.
    """
    counts_dir = f"{work_dir.rstrip('/')}/out/row_counts"

    def count_rows(df: DataFrame, batch_id: int) -> None:
        (df.groupBy("recording_id", "topic").agg(F.count(F.lit(1)).alias("rows"))
         .coalesce(1).write.mode("overwrite").parquet(f"{counts_dir}/batch_id={batch_id}"))

    def build(feed):
        rows = accepted(feed.log, horizon_us, without_stamp=True)
        distinct = feed.timed(rows).dropDuplicates(["msg_id", "received_at"])
        distinct = distinct.repartition("recording_id", F.date_trunc("hour", "received_at"))
        return {"messages": (distinct, parquet_sink(("recording_id",))),
                "row_counts_log": (rows.select("recording_id", "topic"), batch_sink(count_rows))}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)


def record_job(spark: SparkSession, log_dir: str, work_dir: str, size: tuple[int, int] = SMALL_SIZE,
               horizon_us: int = HORIZON_US, max_files_per_trigger: int | None = 1) -> StreamJob:
    """The dataset job on a live log: aligned, 20 Hz, numbered, decoded rows appended per recording.

    Messages are decoded to their small dataset form as they arrive, so the
    state holds a 144-byte frame rather than the logged image; rejected
    messages go to a quarantine table, once per message.
    """
    w, h = size
    img = F.col("image")
    small = small_bgr_udf(img["data"], img["height"], img["width"], img["encoding"], img["step"], F.lit(w), F.lit(h))
    tcode = msgs.topic_code(DATASET_TOPICS)
    payloads = [("camera_left_small", 0, T.StructField("camera_left_small", T.BinaryType())),
                ("arm1_cp", 1, T.StructField("arm1_cp", T.ArrayType(T.DoubleType()))),
                ("arm1_jp", 2, T.StructField("arm1_jp", T.ArrayType(T.DoubleType())))]

    def build(feed):
        topic_rows = accepted(feed.log.where(F.col("topic").isin(list(DATASET_TOPICS))), horizon_us)
        ev = msgs.usable(topic_rows).select(
            "recording_id", "msg_id", "received_at", F.unix_micros("received_at").alias("received_us"),
            event_us().alias("stamp_us"), tcode.alias("tcode"),
            F.when(tcode == 0, small).alias("camera_left_small"),
            F.when(tcode == 1, as_array(quat_to_matrix(F.col("pose.position"), F.col("pose.orientation"))))
            .alias("arm1_cp"),
            F.when(tcode == 2, F.col("joints.position")).alias("arm1_jp"))
        kernel = WithPayloads(ApproxSyncKernel(len(DATASET_TOPICS), SLOP_US, DEPTH, DATASET_IDS, DATASET_PERIOD_US),
                              DATASET_IDS, payloads)
        out = ordered_stream(feed.timed(ev), kernel, ["recording_id"], "stamp_us", ["stamp_us", "msg_id"],
                             ["stamp_us", "msg_id", "tcode", "camera_left_small", "arm1_cp", "arm1_jp"],
                             horizon_us, number=True)
        rows = out.select("recording_id", F.col(NO_COL).alias("sample_idx"), "stamp_us", "camera_left_small",
                          "arm1_cp", "arm1_jp")
        problems = topic_rows.withColumn("reason", msgs.message_problem()).where(F.col("reason").isNotNull())
        rejects = (feed.timed(problems.select("recording_id", "msg_id", "topic", "reason", "received_at"))
                   .dropDuplicates(["msg_id", "received_at"]).drop("received_at"))
        return {"dataset": (rows, parquet_sink(("recording_id",))), "rejects": (rejects, parquet_sink())}

    job = StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger)
    dataset.write_manifest(job.out("dataset"))
    return job


def export_raw_job(spark: SparkSession, log_dir: str, work_dir: str, recordings: DataFrame, delay_us: int = 0,
                   horizon_us: int = HORIZON_US, max_files_per_trigger: int | None = 1) -> StreamJob:
    """The raw export on a live log: five topics, the rectified frame gating, 5 Hz, files per kept sample.

    The state holds, per buffered camera message, only the log file it came
    from; each micro-batch reads the kept frames back from those files
    (filtered by msg_id) and writes one BMP per kept sample and camera under
    ``out/files/r<recording>/imgs/...``. Names depend only on the sample, so a
    replayed batch rewrites identical files. Rows go to CSV part files and to
    a table whose batch folders are overwritten on replay; ``finish()`` then
    writes ``pose_data.csv`` and ``joint_data.csv`` for every recording, with
    headers even when a recording kept no sample.
    """
    starts = recordings.select("recording_id", F.unix_micros("started_at").alias("start_us"))
    recording_ids = recordings.select("recording_id")
    tcode = msgs.topic_code(RAW_TOPICS)
    arr = T.ArrayType(T.DoubleType())
    payloads = [("left_src", 0, T.StructField("left_src", T.StringType())),
                ("right_src", 1, T.StructField("right_src", T.StringType())),
                ("arm1_cp", 3, T.StructField("arm1_cp", arr)), ("arm1_jp", 4, T.StructField("arm1_jp", arr))]
    work = work_dir.rstrip("/")
    files_dir = f"{work}/out/files"
    rows_dir = f"{work}/out/rows"

    def frames_of(df: DataFrame, id_col: str, src_col: str) -> DataFrame:
        """The kept samples' frames of one camera, read back from their log files."""
        refs = df.select("recording_id", "sample_idx", F.col(id_col).alias("msg_id"), src_col)
        sources = [r[0] for r in refs.select(src_col).distinct().collect()]
        logged = (spark.read.schema(SCHEMAS["topic_messages"]).parquet(*sources)
                  .select("msg_id", "image").dropDuplicates(["msg_id"]))
        return refs.join(broadcast_if_small(refs.select("msg_id")).join(logged, "msg_id"), "msg_id")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            if df.limit(1).count():
                for cam, id_col, src_col in (("left", "left_msg_id", "left_src"), ("right", "right_msg_id", "right_src")):
                    img = F.col("image")
                    bgr = to_bgr_udf(img["data"], img["height"], img["width"], img["encoding"], img["step"])
                    files = frames_of(df, id_col, src_col).select(
                        F.concat(F.format_string("r%d/", F.col("recording_id")), frame_rel_path(cam)).alias("file"),
                        bmp_encode_udf(bgr, img["height"], img["width"]).alias("content"))
                    write_binary_files(files, files_dir, "file", "content").count()
            for values, name in (("arm1_cp", "pose_data"), ("arm1_jp", "joint_data")):
                lines = df.select(F.format_string(f"r%d/parts/{name}-%06d.csv", F.col("recording_id"),
                                                  F.lit(batch_id)).alias("file"),
                                  F.col("sample_idx").alias("order"),
                                  F.concat_ws(",", F.col("sample_idx").cast("string"),
                                              F.array_join(F.transform(values, lambda v: v.cast("string")), ","))
                                  .alias("line"))
                write_text_files(lines, files_dir, "file", "order", "line").count()
            rows = df.select("recording_id", "sample_idx", "stamp_us", frame_rel_path("left").alias("left_file"),
                             frame_rel_path("right").alias("right_file"), "arm1_cp", "arm1_jp")
            rows.write.mode("overwrite").parquet(f"{rows_dir}/batch_id={batch_id}")
        finally:
            df.unpersist()

    def assemble_csv(job: StreamJob) -> None:
        rows = read_export(job)
        for values, file_name, header in (("arm1_cp", POSE_FILE, POSE_HEADER), ("arm1_jp", JOINT_FILE, JOINT_HEADER)):
            lines = indexed_csv_rows(rows, recording_ids, values, file_name, header)
            write_text_files(lines, files_dir, "file", "order", "line").count()

    def build(feed):
        logged = feed.log.where(F.col("topic").isin(list(RAW_TOPICS))).withColumn("_src", F.col("_metadata.file_path"))
        rows = accepted(logged, horizon_us)
        rows = (msgs.usable(rows).join(starts, "recording_id")
                .where(F.unix_micros("stamp") >= F.col("start_us") + F.lit(int(delay_us))))
        src = F.col("_src")
        ev = rows.select(
            "recording_id", "msg_id", "received_at", F.unix_micros("received_at").alias("received_us"),
            event_us().alias("stamp_us"), tcode.alias("tcode"),
            F.when(tcode == 0, src).alias("left_src"), F.when(tcode == 1, src).alias("right_src"),
            F.when(tcode == 3, as_array(quat_to_matrix(F.col("pose.position"), F.col("pose.orientation"))))
            .alias("arm1_cp"),
            F.when(tcode == 4, F.col("joints.position")).alias("arm1_jp"))
        kernel = WithPayloads(ApproxSyncKernel(len(RAW_TOPICS), SLOP_US, DEPTH, RAW_IDS, RAW_PERIOD_US),
                              RAW_IDS, payloads)
        out = ordered_stream(feed.timed(ev), kernel, ["recording_id"], "stamp_us", ["stamp_us", "msg_id"],
                             ["stamp_us", "msg_id", "tcode", "left_src", "right_src", "arm1_cp", "arm1_jp"],
                             horizon_us, number=True)
        samples = out.select("recording_id", F.col(NO_COL).alias("sample_idx"), "stamp_us", "left_msg_id",
                             "right_msg_id", "left_src", "right_src", "arm1_cp", "arm1_jp")
        return {"samples": (samples, batch_sink(write_batch))}

    return StreamJob(spark, log_dir, work_dir, build, max_files_per_trigger, on_finish=assemble_csv)


# -- results -----------------------------------------------------------------------------

def read_output(job: StreamJob, name: str) -> DataFrame:
    return job.spark.read.parquet(job.out(name))


def read_sync(job: StreamJob) -> DataFrame:
    return read_output(job, "samples")


def read_rate_limit(job: StreamJob) -> DataFrame:
    return read_output(job, "kept")


def read_progress(job: StreamJob) -> DataFrame:
    return read_output(job, "windows").select("recording_id", "window_start_us", "samples", "total")


def read_alerts(job: StreamJob) -> DataFrame:
    return standing_alerts(read_output(job, "alert_changes"))


def read_episodes(job: StreamJob) -> DataFrame:
    return read_output(job, "frames")


def read_dataset(job: StreamJob) -> DataFrame:
    return read_output(job, "dataset").select("recording_id", "sample_idx", "stamp_us", "camera_left_small",
                                              "arm1_cp", "arm1_jp")


def read_export(job: StreamJob) -> DataFrame:
    return read_output(job, "rows").select("recording_id", "sample_idx", "stamp_us", "left_file", "right_file",
                                           "arm1_cp", "arm1_jp")


def read_ticks(job: StreamJob) -> DataFrame:
    return read_output(job, "ticks").select("recording_id", "tick_us", *HOLD_ID_COLS)


def read_ingest_summary(job: StreamJob) -> DataFrame:
    """Per recording and topic, from the loaded table: messages, copies, stamp range and late arrivals."""
    loaded = read_output(job, "messages")
    late = (F.unix_micros("received_at") - F.unix_micros("stamp")) > F.lit(LATE_US)
    per = loaded.groupBy("recording_id", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(F.unix_micros("stamp")).alias("first_stamp_us"),
        F.max(F.unix_micros("stamp")).alias("last_stamp_us"),
        F.count(F.when(late, F.lit(1))).alias("late"))
    rows = read_output(job, "row_counts").groupBy("recording_id", "topic").agg(F.sum("rows").alias("rows"))
    out = per.join(rows, ["recording_id", "topic"])
    return out.select("recording_id", "topic", "messages", (F.col("rows") - F.col("messages")).alias("copies"),
                      "first_stamp_us", "last_stamp_us", "late")
