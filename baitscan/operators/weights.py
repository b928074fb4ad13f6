"""Stored weight profiles: validation and re-scoring under each valid profile.

A profile is valid when each of the five factors has exactly one row and that
row's weight is not null (names compared exactly).  Negative weights and sums
past 100 are allowed.

Re-scoring does not pair every message with every profile row.  A message's
five factor flags form a 5-bit pattern, so each valid profile has only 32
possible scores: those are generated per profile (a 32-row explode), and
messages are equi-joined to them on the pattern and a salt, so that a common
pattern (such as "nothing fired") is spread over many tasks instead of one.  The
pattern table has 32 rows per profile and salt; Spark broadcasts it if it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baitscan import config
from baitscan.functions import risk as R

SALT_BUCKETS = 16


def _names_where(cond) -> Column:
    return F.array_compact(F.array(*[F.when(cond(n), F.lit(n)) for n in config.FACTOR_NAMES]))


def validate_profiles(weights: DataFrame) -> DataFrame:
    """profile, valid, missing, repeated, null_weight (factor lists in breakdown order)."""
    aggs = []
    for n in config.FACTOR_NAMES:
        is_n = F.col("factor") == n
        aggs.append(F.count_if(is_n).alias(f"rows_{n}"))
        aggs.append(F.count_if(is_n & F.col("weight").isNull()).alias(f"nulls_{n}"))
        aggs.append(F.max(F.when(is_n, F.col("weight"))).alias(f"w_{n}"))
    per = weights.groupBy("profile").agg(*aggs)
    missing = _names_where(lambda n: F.col(f"rows_{n}") == 0)
    repeated = _names_where(lambda n: F.col(f"rows_{n}") > 1)
    null_weight = _names_where(lambda n: F.col(f"nulls_{n}") > 0)
    out = per.select(
        "profile",
        missing.alias("missing"),
        repeated.alias("repeated"),
        null_weight.alias("null_weight"),
        *[F.col(f"w_{n}").cast("int").alias(f"w_{n}") for n in config.FACTOR_NAMES],
    )
    valid = (F.size("missing") == 0) & (F.size("repeated") == 0) & (F.size("null_weight") == 0)
    return out.withColumn("valid", valid)


def pattern_bits(flags: dict[str, Column]) -> Column:
    """5-bit pattern of fired factors, bit i for the i-th factor in breakdown order."""
    bits = F.lit(0)
    for i, n in enumerate(config.FACTOR_NAMES):
        bits = bits + F.when(flags[n], F.lit(1 << i)).otherwise(F.lit(0))
    return bits.cast("int")


def profile_patterns(profiles: DataFrame) -> DataFrame:
    """For every valid profile, the score and level of each of the 32 fired-factor patterns."""
    valid = profiles.filter("valid")
    pats = valid.select("profile", *[f"w_{n}" for n in config.FACTOR_NAMES], F.explode(F.sequence(F.lit(0), F.lit(31))).alias("pattern"))
    contribs = [
        F.when((F.col("pattern").bitwiseAND(F.lit(1 << i))) != 0, F.col(f"w_{n}")).otherwise(F.lit(0))
        for i, n in enumerate(config.FACTOR_NAMES)
    ]
    score = R.capped_score(contribs)
    return pats.select("profile", F.col("pattern").cast("int"), score.alias("total_score")).withColumn(
        "risk_level", R.risk_level("total_score")
    )


def rescore(messages: DataFrame, patterns: DataFrame, key: str = "mail_id") -> DataFrame:
    """(key, profile, total_score, risk_level) for every message under every profile in ``patterns``.

    ``messages`` needs ``key`` and ``pattern``.
    """
    salted = messages.withColumn("_salt", F.pmod(F.xxhash64(F.col(key)), F.lit(SALT_BUCKETS)))
    spread = patterns.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted.join(spread, ["pattern", "_salt"]).select(key, "profile", "total_score", "risk_level")
