"""The values just before and after points in time, also in very long groups.

Time is cut into buckets, so one long recording is spread over many tasks. A point whose neighbour lies in another
bucket takes it from a small table with the first and last value of every bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_US = 10_000_000


def with_neighbours(points: DataFrame, values: DataFrame, group: str, bucket_us: int = BUCKET_US) -> DataFrame:
    """``points`` with ``before`` and ``after``: the neighbouring values of their group, or null.

    Both tables have ``group``, ``stamp_us`` and ``msg_id``; ``values`` has a struct ``value`` besides. ``before`` is the
    value with the greatest (stamp, id) stamped at or before the point, ``after`` the one with the least stamped after
    it; both are structs of ``stamp_us``, ``msg_id`` and ``value``. Copies of values change nothing.
    """
    entry = F.struct("stamp_us", "msg_id", "value")
    kind = values.schema["value"].dataType.simpleString()
    rows = (points.select(group, "stamp_us", "msg_id", F.lit(1).alias("is_point"), F.lit(None).cast(f"struct<stamp_us:bigint,msg_id:bigint,value:{kind}>").alias("entry"))
            .unionByName(values.select(group, "stamp_us", "msg_id", F.lit(0).alias("is_point"), entry.alias("entry")))
            .withColumn("bucket", F.floor(F.col("stamp_us") / bucket_us)))
    order = ["stamp_us", "is_point", "msg_id"]

    def last_so_far(column: str, keys: list[str], by: list[Column], end: int) -> Column:
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, end))

    edges = rows.groupBy(group, "bucket").agg(F.min("entry").alias("first"), F.max("entry").alias("last"))
    edges = edges.select(group, "bucket", last_so_far("last", [group], [F.col("bucket")], -1).alias("earlier"),
                         last_so_far("first", [group], [F.desc("bucket")], -1).alias("later"))
    near = (rows.withColumn("before", last_so_far("entry", [group, "bucket"], [F.col(c) for c in order], 0))
            .withColumn("after", last_so_far("entry", [group, "bucket"], [F.desc(c) for c in order], 0))
            .where("is_point = 1"))
    return near.join(edges, [group, "bucket"]).select(
        group, "stamp_us", "msg_id", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))
