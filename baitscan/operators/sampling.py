"""Seeded, exact-size splits: stratified 70/30 and a plain 70% sample.

Rows are ordered by a seeded 64-bit hash of their key, so the same seed and rows
always give the same split, and rows with equal content are placed
independently.  Sizes are exact, not expected values:

* stratified: n_test = ceil(0.3 n); each stratum gets floor(n_test n_s / n),
  and the strata with the largest remainders get one more until the total is
  n_test;
* sample: round(0.7 n) rows, halves to even.

No row is ranked but those of one hash bucket per stratum: the bucket's row
counts tell in which bucket the selected rows end, and the last selected row of
that bucket is the bound that every other row is compared with.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baitscan import config

BUCKETS = 1024


def _last_selected(rows: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per stratum, the ``_place`` of its last selected row; strata without any have no row."""
    # At most (strata x BUCKETS) rows.
    buckets = rows.groupBy("_stratum", "_place._bucket").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy("_stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.withColumn("_offset", F.coalesce(F.sum("_bn").over(running), F.lit(0)))
    same = F.col("_stratum").eqNullSafe(F.col("_of"))
    left = F.col("_quota") - F.col("_offset")
    ends = offsets.join(F.broadcast(quotas), same).filter((left > 0) & (left <= F.col("_bn")))
    # One row per stratum.
    ends = ends.select("_of", F.col("_bucket").alias("_end"), left.alias("_left"))
    at_end = rows.join(F.broadcast(ends), same & (F.col("_place._bucket") == F.col("_end")))
    rank = F.row_number().over(Window.partitionBy("_of").orderBy("_place"))
    return at_end.withColumn("_rank", rank).filter("_rank = _left").select("_of", F.col("_place").alias("_last"))


def _quota_table(df: DataFrame, fraction: float, stratified: bool) -> DataFrame:
    """Per stratum: how many of its rows go to the 'selected' side."""
    counts = df.groupBy("_stratum").agg(F.count(F.lit(1)).alias("_ns"))
    everyone = Window.partitionBy()
    n = F.sum("_ns").over(everyone)
    # A decimal, since 0.7 n in floating point can miss the half that decides the rounding.
    share = F.lit(Decimal(str(fraction))) * n
    if not stratified:
        # One stratum: round half to even, as Python's round() does.
        return counts.select(F.col("_stratum").alias("_of"), F.bround(share, 0).cast("bigint").alias("_quota"))
    n_sel = F.ceil(share).cast("bigint")
    exact = n_sel * F.col("_ns") / n
    base = counts.withColumn("_exact", exact).withColumn("_base", F.floor("_exact")).withColumn(
        "_n_sel", n_sel
    )
    short = F.col("_n_sel") - F.sum("_base").over(everyone)
    by_remainder = Window.partitionBy().orderBy(F.desc(F.col("_exact") - F.col("_base")), "_stratum")
    return base.select(
        F.col("_stratum").alias("_of"),
        (F.col("_base") + F.when(F.row_number().over(by_remainder) <= short, 1).otherwise(0))
        .cast("bigint")
        .alias("_quota"),
    )


def _split(df: DataFrame, key: str, stratum: Column, fraction: float, stratified: bool, seed: int) -> DataFrame:
    """Add ``_selected``; values of ``key`` are unique."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    place = F.struct(F.pmod(h, F.lit(BUCKETS)).alias("_bucket"), h.alias("_h"), F.col(key).alias("_key"))
    rows = df.withColumn("_stratum", stratum).withColumn("_place", place)
    quotas = _quota_table(rows.select("_stratum"), fraction, stratified)
    last = _last_selected(rows.select("_stratum", "_place"), quotas)
    joined = rows.join(F.broadcast(last), F.col("_stratum").eqNullSafe(F.col("_of")), "left")
    selected = F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False))
    return joined.withColumn("_selected", selected).drop("_stratum", "_place", "_of", "_last")


def stratified_split(
    df: DataFrame,
    key: str = "sample_id",
    label: str = "label",
    test_fraction: float = 0.3,
    seed: int = config.DEFAULT_SEED,
) -> DataFrame:
    """Add ``split`` = 'train' or 'test', keeping each label's share of the test rows."""
    out = _split(df, key, F.col(label), test_fraction, True, seed)
    return out.withColumn("split", F.when(F.col("_selected"), "test").otherwise("train")).drop("_selected")


def seeded_sample(
    df: DataFrame,
    key: str = "sample_id",
    fraction: float = 0.7,
    seed: int = config.DEFAULT_SEED,
) -> DataFrame:
    """Add ``role`` = 'train' for exactly round(fraction n) rows and 'rest' for the others."""
    out = _split(df, key, F.lit(0), fraction, False, seed)
    return out.withColumn("role", F.when(F.col("_selected"), "train").otherwise("rest")).drop("_selected")
