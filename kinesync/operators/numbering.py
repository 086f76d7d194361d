"""Skew-safe numbering and neighbour lookups within groups.

A window partitioned by recording puts a whole recording into one task. Here
rows are range-partitioned on (group, order), so a hot group spreads over many
partitions, and each partition numbers its own rows in one ordered pass
(``OrderedScan`` with a pass-through kernel). Only the first group of a
partition can have started in an earlier one; its offset is the row count of
that group in the partitions before, found from one small summary row per
partition. No row is joined back and nothing but those summaries is shuffled
or collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinesync.operators.scan import NO_COL, Kernel, OrderedScan


class PassKernel(Kernel):
    """Emit every row unchanged; the scan adds its position in the group."""

    def __init__(self, fields):
        self.output_fields = list(fields)

    def start(self):
        return None

    @staticmethod
    def combine(earlier, later):
        return None

    def feed(self, state, cols):
        return state, {f.name: cols[f.name] for f in self.output_fields}


def dense_index(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str,
                num_partitions: int | None = None, already_distinct: bool = False) -> DataFrame:
    """Add ``out_col``: 0-based position of each row in its group, in ``order_cols`` order.

    ``order_cols`` must make rows unique within a group; rows equal in all of
    the group and order columns are treated as copies and kept once. Pass
    ``already_distinct`` when no two rows share those columns.
    """
    scan = OrderedScan(df, list(group_cols), list(order_cols), num_partitions, already_distinct)
    rest = [c for c in df.columns if c not in group_cols]
    out = scan.run(PassKernel([scan.schema[c] for c in rest]), number=True)
    return out.select(*df.columns, F.col(NO_COL).alias(out_col))
