"""The message log as a stream, its acceptance rule and the end-of-input signal.

A live log is a folder that receives Parquet files in arrival order. A job
reads it together with its own control folder; writing an end-of-input
marker there moves the watermark past every stamp, so buffered state is
flushed on the next run. The marker is a message row with the reserved
topic ``END_TOPIC``, arriving after ``END_OF_INPUT_MS``, and is removed right
after the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinesync.sources.messages import SWITCH
from kinesync.streaming.ordered import END_OF_INPUT_MS, HORIZON_US
from kinesync.tables import SCHEMAS

END_TOPIC = "__end_of_input__"
#: How far behind the newest arrival a message may still come in, as when several robots write files side by side.
#: Later ones are dropped. A longer delay keeps more state and puts results off by as much.
ARRIVAL_DELAY_MS = 600_000


class Feed:
    """The raw log stream of a job and the control stream that ends it.

    ``timed(df)`` attaches the end-of-input control rows to a job's own
    projection of the log and sets the watermark on ``received_at``. Doing it
    after the job's filters matters: Spark pushes filters that do not use the
    event-time column below the watermark, where they would drop the marker.
    """

    def __init__(self, spark: SparkSession, log_dir: str, control_dir: str,
                 max_files_per_trigger: int | None = None, table: str = "topic_messages"):
        reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        self.log = reader.parquet(log_dir)
        self.control = spark.readStream.schema(SCHEMAS["topic_messages"]).option("recursiveFileLookup", "true").parquet(control_dir)

    def timed(self, df: DataFrame) -> DataFrame:
        """``df`` plus the control rows, with the arrival watermark; the markers move it, then leave."""
        ctl = self.control.select(*[F.col("received_at") if f.name == "received_at"
                                    else F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])
        both = df.unionByName(ctl).withWatermark("received_at", f"{ARRIVAL_DELAY_MS} milliseconds")
        return both.where(F.unix_millis("received_at") < F.lit(END_OF_INPUT_MS))


def event_us():
    """Event time in microseconds: the stamp, or the arrival time of switch messages (they have no header)."""
    return F.when(F.col("topic") == F.lit(SWITCH), F.unix_micros("received_at")).otherwise(F.unix_micros("stamp"))


def accepted(messages: DataFrame, horizon_us: int = HORIZON_US, without_stamp: bool = False) -> DataFrame:
    """Messages that arrived at most ``horizon_us`` after their event time.

    Drops those with an unset stamp, which lies decades before their arrival. Messages without an event time can't be
    late: they are kept if ``without_stamp`` is set, for jobs that don't place messages in time. Works on batch and
    streaming frames, so the batch result a stream must equal is computed with the same rule.
    """
    ev = event_us()
    return messages.where(F.coalesce(F.unix_micros("received_at") - ev <= F.lit(int(horizon_us)), F.lit(without_stamp)))


def write_end_marker(spark: SparkSession, control_dir: str, name: str) -> None:
    """Append one end-of-input marker file named ``name`` to the job's control folder."""
    end = dt.datetime.fromtimestamp((END_OF_INPUT_MS + ARRIVAL_DELAY_MS) / 1000, tz=dt.timezone.utc).replace(tzinfo=None)
    row = [(-1, -1, END_TOPIC, "", -1, None, None, end, None, None, None, None)]
    df = spark.createDataFrame(row, SCHEMAS["topic_messages"])
    df.coalesce(1).write.mode("overwrite").parquet(f"{control_dir.rstrip('/')}/{name}")
