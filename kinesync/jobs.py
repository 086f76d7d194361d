"""Runnable jobs: one function per job taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write files (exports, datasets) put them in a fresh folder under
the session's checkpoint root and return what they read back. Each function
returns a DataFrame; nothing is collected on the driver beyond small
configuration lookups and per-partition scan summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.operators import align, asof
from kinesync.plans import csv_jobs, dataset, frames, geometry_jobs, motion, pose_at_frames, record, recordings, stats
from kinesync.plans import pose_overlay as overlay
from kinesync.plans import raw_import as importing
from kinesync.plans import rectify
from kinesync.plans import recording_datasets as own_datasets
from kinesync.plans.config_datasets import write_config_datasets
from kinesync.session import fresh_dir, prepare
from kinesync.sources import messages as msgs
from kinesync.sources.files import join_path
from kinesync.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    prepare(spark)
    return Tables(spark, root)


def _with_rejects(good: DataFrame, rejects: DataFrame, out_dir: str) -> DataFrame:
    """``good``, once the rows set aside are written as a table to ``out_dir``/rejects."""
    rejects.write.parquet(join_path(out_dir, "rejects"))
    return good


# -- alignment ------------------------------------------------------------------

def sync_approx(spark: SparkSession, root: str) -> DataFrame:
    return align.sync_approx(_t(spark, root).topic_messages)


def sync_exact(spark: SparkSession, root: str) -> DataFrame:
    return align.sync_exact(_t(spark, root).topic_messages)


def sample_and_hold(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return align.sample_and_hold(t.topic_messages, t.robot_recordings)


def rate_limit(spark: SparkSession, root: str) -> DataFrame:
    return align.rate_limit(_t(spark, root).topic_messages)


def sample_index(spark: SparkSession, root: str) -> DataFrame:
    return align.sample_index(_t(spark, root).topic_messages)


def sample_rate(spark: SparkSession, root: str) -> DataFrame:
    return stats.sample_rate(_t(spark, root).topic_messages)


def episode_split(spark: SparkSession, root: str) -> DataFrame:
    return align.episode_split(_t(spark, root).topic_messages)


def _default_sync(spark: SparkSession, root: str):
    m = _t(spark, root).topic_messages
    return m, align.sync_approx(m)


def latest_sample(spark: SparkSession, root: str) -> DataFrame:
    _, s = _default_sync(spark, root)
    return stats.latest_sample(s, align.SYNC_ID_COLS)


def sync_quality(spark: SparkSession, root: str) -> DataFrame:
    m, s = _default_sync(spark, root)
    return stats.sync_quality(m, s, align.SYNC_TOPICS, align.SYNC_ID_COLS)


def first_sample_timeout(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    m = t.topic_messages
    return stats.first_sample_timeout(m, t.robot_recordings, align.sync_approx(m))


# -- message log ----------------------------------------------------------------

def topic_scan(spark: SparkSession, root: str) -> DataFrame:
    return msgs.topic_scan(_t(spark, root).topic_messages)


def message_ingest(spark: SparkSession, root: str) -> DataFrame:
    from kinesync.sources.ingest import write_message_table

    m = _t(spark, root).topic_messages
    write_message_table(spark, m, fresh_dir(spark, "messages"))
    return stats.message_ingest_summary(m)


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    return stats.arrival_lateness(_t(spark, root).topic_messages)


def topic_rate_summary(spark: SparkSession, root: str) -> DataFrame:
    return stats.topic_rate_summary(_t(spark, root).topic_messages)


def recording_summary(spark: SparkSession, root: str) -> DataFrame:
    m = _t(spark, root).topic_messages
    return stats.recording_summary(m, record.kept_samples(m))


def progress_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.progress_counts(record.kept_samples(_t(spark, root).topic_messages))


# -- CSV and frame files ----------------------------------------------------------

def pose_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return _with_rejects(*csv_jobs.pose_csv_scan(_t(spark, root).export_lines), fresh_dir(spark, "pose_csv_scan"))


def joint_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return _with_rejects(*csv_jobs.joint_csv_scan(_t(spark, root).export_lines), fresh_dir(spark, "joint_csv_scan"))


def episode_csv_scan(spark: SparkSession, root: str) -> DataFrame:
    return _with_rejects(*csv_jobs.episode_csv_scan(_t(spark, root).export_lines), fresh_dir(spark, "episode_csv_scan"))


def joint_csv_export(spark: SparkSession, root: str) -> DataFrame:
    stored, out = _t(spark, root).stored_samples, fresh_dir(spark, "joint_csv")
    return _with_rejects(*csv_jobs.joint_csv_export(spark, stored, out), out)


def pose_csv_export(spark: SparkSession, root: str) -> DataFrame:
    stored, out = _t(spark, root).stored_samples, fresh_dir(spark, "pose_csv")
    return _with_rejects(*csv_jobs.pose_csv_export(spark, stored, out), out)


def frame_scan(spark: SparkSession, root: str) -> DataFrame:
    files = _t(spark, root).export_frames
    invalid = frames.frame_index(files).where("not valid").drop("valid")
    return _with_rejects(frames.frame_scan(files), invalid, fresh_dir(spark, "frame_scan"))


def frame_export(spark: SparkSession, root: str) -> DataFrame:
    stored, out = _t(spark, root).stored_samples, fresh_dir(spark, "frames")
    return _with_rejects(*frames.frame_export(stored, out), out)


def frame_pose_join(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return csv_jobs.frame_pose_join(t.export_frames, t.export_lines)


def raw_export_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return csv_jobs.raw_export_audit(t.export_lines, t.export_frames)


def frame_to_bgr(spark: SparkSession, root: str) -> DataFrame:
    log = _t(spark, root).topic_messages
    return _with_rejects(frames.frame_to_bgr(log), frames.frame_rejects(log), fresh_dir(spark, "frame_to_bgr"))


def frame_resize(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return frames.frame_resize(t.topic_messages, t.channel_specs)


def frame_swap_channels(spark: SparkSession, root: str) -> DataFrame:
    return frames.frame_swap_channels(_t(spark, root).stored_samples)


def frame_paths(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return frames.frame_paths(t.stored_samples, t.robot_recordings)


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    return frames.zero_fill(_t(spark, root).stored_samples)


# -- schema, validation and datasets ----------------------------------------------

def sample_validate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    path = join_path(fresh_dir(spark, "sample_validate"), "rejects")
    dataset.sample_validate(t.topic_messages, t.channel_specs).write.parquet(path)
    return spark.read.parquet(path)


def sample_complete(spark: SparkSession, root: str) -> DataFrame:
    return dataset.sample_complete(_t(spark, root).stored_samples)


def dtype_coerce(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dataset.dtype_coerce(t.stored_samples, t.channel_specs)


def config_validate(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dataset.config_validate(t.channel_specs, t.topic_messages)


def channel_processor(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return record.channel_processor(t.topic_messages, t.channel_specs)


def dataset_scan(spark: SparkSession, root: str) -> DataFrame:
    return dataset.dataset_scan(_t(spark, root).stored_samples)


def channel_select(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return dataset.channel_select(t.stored_samples, t.channel_specs, t.robot_recordings)


def dataset_describe(spark: SparkSession, root: str) -> DataFrame:
    stored = _t(spark, root).stored_samples
    record.write_dataset(dataset.dataset_rows(stored), join_path(fresh_dir(spark, "describe"), "dataset"))
    return dataset.dataset_describe(stored)


def chunk_pack(spark: SparkSession, root: str) -> DataFrame:
    return dataset.chunk_pack(_t(spark, root).stored_samples)


def sample_lookup(spark: SparkSession, root: str) -> DataFrame:
    return dataset.sample_lookup(_t(spark, root).stored_samples)


def sample_upsert(spark: SparkSession, root: str) -> DataFrame:
    rows = dataset.dataset_rows(_t(spark, root).stored_samples)
    path = fresh_dir(spark, "upsert")
    dataset.sample_upsert(spark, rows, path)
    merged = dataset.sample_upsert(spark, rows, path)
    return merged.select("recording_id", "sample_idx", "stamp_us", "camera_left_small", "arm1_cp", "arm1_jp")


def dataset_integrity(spark: SparkSession, root: str) -> DataFrame:
    return stats.dataset_integrity(_t(spark, root).stored_samples)


def dataset_append(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    path = fresh_dir(spark, "append")
    existing = dataset.dataset_rows(t.stored_samples).withColumn("batch_id", F.lit("stored"))
    path = path + "/dataset"
    existing.write.partitionBy("recording_id").parquet(path)
    frame = F.struct(F.lit(record.SMALL_SIZE[1]).alias("height"), F.lit(record.SMALL_SIZE[0]).alias("width"),
                     F.lit("bgr8").alias("encoding"), F.col("camera_left_small").alias("data"))
    new_rows = record.record_dataset(t.topic_messages).withColumn(
        "camera_left_small", F.when(F.col("camera_left_small").isNotNull(), frame))
    record.append_samples(spark, new_rows, path, "aligned-log")
    back = spark.read.parquet(path)
    source = F.when(F.col("batch_id") == "stored", "stored").otherwise("new")
    return back.select("recording_id", "sample_idx", "stamp_us", source.alias("source"))


# -- geometry -----------------------------------------------------------------------

def pose_to_matrix(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.pose_to_matrix(_t(spark, root).topic_messages)


def pose_scale(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.pose_scale(_t(spark, root).topic_messages)


def joint_positions(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.joint_positions(_t(spark, root).topic_messages)


def tensor_reshape(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.tensor_reshape(_t(spark, root).stored_samples)


def transform_invert(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.transform_invert(_t(spark, root).camera_calibrations)


def calibration_asof(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return asof.calibration_asof(t.robot_recordings, t.camera_calibrations)


def transform_compose(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return geometry_jobs.transform_compose(t.stored_samples, t.robot_recordings, t.camera_calibrations)


def pose_to_rvec_tvec(spark: SparkSession, root: str) -> DataFrame:
    return geometry_jobs.pose_to_rvec_tvec(_t(spark, root).stored_samples)


def project_points(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return geometry_jobs.project_points(t.stored_samples, t.robot_recordings, t.camera_calibrations)


def pose_pixels_live(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return record.pose_pixels_live(t.topic_messages, t.robot_recordings, t.camera_calibrations)


def reproject_poses(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return csv_jobs.reproject_poses(t.export_lines, t.robot_recordings, t.camera_calibrations)


# -- end-to-end jobs -------------------------------------------------------------------

def record_dataset(spark: SparkSession, root: str) -> DataFrame:
    return record.run_record_dataset(spark, _t(spark, root).topic_messages, fresh_dir(spark, "record"))


def export_raw_dataset(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return record.export_raw_dataset(spark, t.topic_messages, t.robot_recordings, fresh_dir(spark, "raw"))


def record_episodes(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return record.record_episodes(spark, t.topic_messages, t.robot_recordings, fresh_dir(spark, "episodes"))


def record_by_config(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return _with_rejects(record.record_by_config(t.topic_messages, t.robot_recordings, t.channel_specs),
                         record.refused_recordings(t.robot_recordings, t.channel_specs), fresh_dir(spark, "by_config"))


def config_datasets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return write_config_datasets(spark, t.topic_messages, t.channel_specs, fresh_dir(spark, "config_datasets"))


def recording_folders(spark: SparkSession, root: str) -> DataFrame:
    return recordings.recording_folders(_t(spark, root).robot_recordings)


def recording_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return recordings.recording_catalog(t.robot_recordings, t.topic_messages, t.stored_samples, t.export_lines,
                                        t.export_frames, t.camera_calibrations)


# -- checks and imports of recorded data ----------------------------------------

def frame_pose_interpolate(spark: SparkSession, root: str) -> DataFrame:
    return pose_at_frames.frame_pose_interpolate(_t(spark, root).topic_messages)


def pose_overlay(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = overlay.pose_overlay(spark, t.export_frames, t.export_lines, t.robot_recordings, t.camera_calibrations, fresh_dir(spark, "marked_frames"))
    return rows.select("path", "recording_id", "sample_idx", "poses", "visible", "marked")


def frame_rectify(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    rows = rectify.write_rectified(spark, t.topic_messages, t.robot_recordings, t.camera_calibrations, fresh_dir(spark, "rectified"))
    return rows.select("recording_id", "msg_id", "calib_id", "data")


def raw_import(spark: SparkSession, root: str) -> DataFrame:
    """The stored samples together with those of all exported recordings, read back from one dataset."""
    t = _t(spark, root)
    out_dir = fresh_dir(spark, "raw_import")
    path = join_path(out_dir, "dataset")
    importing.store_samples(spark, t.stored_samples, path)
    left_out = importing.import_raw(spark, t.export_lines, t.export_frames, path)
    return _with_rejects(spark.read.parquet(path).select(*importing.COLUMNS), left_out, out_dir)


def recording_datasets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return own_datasets.recording_datasets(spark, t.topic_messages, t.robot_recordings, fresh_dir(spark, "recordings"))


def motion_dataset(spark: SparkSession, root: str) -> DataFrame:
    return motion.record_motion(spark, _t(spark, root).topic_messages, fresh_dir(spark, "motion"))
