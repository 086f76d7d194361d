"""Recording folders and the overview catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.operators.asof import calibration_at
from kinesync.operators.sizing import broadcast_if_small


def folder_name() -> F.Column:
    """Recording folder: the name without surrounding white space, else the start time yyyyMMdd_HHmmss."""
    trimmed = F.regexp_replace(F.col("name"), r"^\s+|\s+$", "")
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.date_format("started_at", "yyyyMMdd_HHmmss")).otherwise(trimmed)


def recording_folders(recordings: DataFrame, overwrite: bool = False) -> DataFrame:
    """Folder and status per recording; clashing folders (equal ignoring case) refuse all but the first."""
    rows = recordings.select("recording_id", "started_at", folder_name().alias("folder"))
    rows = rows.withColumn("_key", F.lower("folder"))
    # The first claimant per folder, by partial aggregation: a folder name shared by many
    # recordings never gathers them in one task.
    firsts = rows.groupBy("_key").agg(F.min(F.struct("started_at", "recording_id"))["recording_id"].alias("_first"))
    rows = rows.join(broadcast_if_small(firsts), "_key")
    first = F.col("recording_id") == F.col("_first")
    status = F.lit("created") if overwrite else F.when(first, "created").otherwise("refused")
    return rows.select("recording_id", "folder", status.alias("status"))


def recording_catalog(recordings: DataFrame, messages: DataFrame, stored: DataFrame, export_lines: DataFrame,
                      export_frames: DataFrame, calibrations: DataFrame) -> DataFrame:
    """One row per recording with its folder, duration and counts of messages, samples and exports."""
    rec = recordings.select("recording_id", "robot", "started_at", "stopped_at", folder_name().alias("folder"))
    msg = (messages.select("recording_id", "msg_id", "topic").dropDuplicates(["msg_id"])
           .groupBy("recording_id").agg(F.count(F.lit(1)).alias("messages"),
                                        F.countDistinct("topic").alias("topics")))
    st = (stored.select("recording_id", "sample_idx").distinct().groupBy("recording_id")
          .agg(F.count(F.lit(1)).alias("stored")))
    def per_path(df, name):
        # Every /r<id>/ folder mentioned in a path counts the row for that id.
        ids = F.regexp_extract_all("path", F.lit(r"/r([0-9]+)/"), F.lit(1))
        return (df.select(F.explode(F.array_distinct(ids)).alias("rid"))
                .groupBy(F.col("rid").cast("long").alias("recording_id")).agg(F.count(F.lit(1)).alias(name)))

    lines = per_path(export_lines, "csv_lines")
    frames = per_path(export_frames, "frame_files")
    out = (rec.join(msg, "recording_id", "left").join(st, "recording_id", "left")
           .join(lines, "recording_id", "left").join(frames, "recording_id", "left"))
    out = out.withColumn("start_us", F.unix_micros("started_at"))
    out = calibration_at(out, calibrations, "robot", "start_us")
    dur = (F.unix_micros("stopped_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return out.select("recording_id", "folder", dur.alias("duration_s"),
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                        for c in ("messages", "topics", "stored", "csv_lines", "frame_files")],
                      "calib_id")


RECORDING_FOLDERS_SQL = r"""
WITH r AS (
  SELECT recording_id, started_at,
         CASE WHEN coalesce(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') = ''
              THEN strftime(started_at, '%Y%m%d_%H%M%S') ELSE regexp_replace(name, '^\s+|\s+$', '', 'g') END AS folder
  FROM robot_recordings
)
SELECT recording_id, folder,
       CASE WHEN row_number() OVER (PARTITION BY lower(folder) ORDER BY started_at, recording_id) = 1
            THEN 'created' ELSE 'refused' END AS status
FROM r
"""
