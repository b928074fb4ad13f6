"""Running totals over very large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A group's rows fall into 2**20 ranges of their order key, in 2**10 blocks of
# 2**10 ranges; no window below spans more than 2**10 sums or one range's rows.
RANGE_BITS = 20
BLOCK_BITS = 10


def with_total_before(rows: DataFrame, group: str, order: str, ties: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come earlier.

    ``order`` is a 64-bit hash column, which spreads a group's rows evenly over
    the ranges; ``ties`` decides between equal hashes.  ``group`` must not be
    null.  ``rows`` is read twice, so pass a stored table.
    """
    ranged = rows.withColumn("_range", F.shiftrightunsigned(F.col(order), 64 - RANGE_BITS).cast("int"))
    block = F.shiftright("_range", BLOCK_BITS)
    earlier = lambda window: F.coalesce(F.sum("_sum").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranged.groupBy(group, "_range").agg(F.sum(value).alias("_sum")).withColumn("_block", block)
    blocks = (
        ranges.groupBy(group, "_block")
        .agg(F.sum("_sum").alias("_sum"))
        .select(group, "_block", earlier(Window.partitionBy(group).orderBy("_block")).alias("_before_block"))
    )
    offsets = (
        ranges.withColumn("_in_block", earlier(Window.partitionBy(group, "_block").orderBy("_range")))
        .join(blocks, [group, "_block"])
        .select(group, "_range", (F.col("_before_block") + F.col("_in_block")).alias("_offset"))
    )
    in_range = Window.partitionBy(group, "_range").orderBy(order, ties, value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_in_range", F.coalesce(F.sum(value).over(in_range), F.lit(0)))
        .join(offsets, [group, "_range"])
        .withColumn(name, F.col("_offset") + F.col("_in_range"))
        .drop("_range", "_offset", "_in_range")
    )
