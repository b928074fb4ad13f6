"""DataFrame transforms from parsed messages to scored messages.

``with_body_and_links`` -> ``with_heuristic_intent`` -> ``with_score`` are
narrow projections: a scan adds no shuffle and, on parsed messages, no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baitscan import config
from baitscan.functions import intent as I
from baitscan.functions import risk as R
from baitscan.functions import text as X


def with_body_and_links(df: DataFrame) -> DataFrame:
    """From the parse pass's chosen part to ``body_text`` and ``links``."""
    out = df.withColumn("body_text", X.body_text("body_part", "body_is_html"))
    return out.withColumn("links", X.extract_links("body_text")).drop("body_part", "body_is_html")


def with_search_text(df: DataFrame, subject: str = "subject", body: str = "body_text") -> DataFrame:
    return df.withColumn("_search_text", X.search_text(subject, body))


def with_heuristic_intent(df: DataFrame, links: str = "links") -> DataFrame:
    """Add the keyword ``intent`` struct; the search text is computed once per row."""
    if "_search_text" not in df.columns:
        df = with_search_text(df)
    return df.withColumn("intent", I.heuristic_intent(F.col("_search_text"), F.col(links))).drop("_search_text")


def with_factor_flags(df: DataFrame, intent: str = "intent", prefix: str = "") -> DataFrame:
    flags = R.factor_flags(intent)
    return df.select("*", *[flags[name].alias(prefix + name) for name in config.FACTOR_NAMES])


FLAG_COLUMNS = tuple(f"_fired_{n}" for n in config.FACTOR_NAMES)


def with_score(
    df: DataFrame,
    intent: str = "intent",
    weights: Mapping[str, int] | None = None,
    keep_flags: bool = False,
) -> DataFrame:
    """Add ``total_score``, ``risk_level`` and the five-entry ``factors`` breakdown."""
    flagged = with_factor_flags(df, intent, prefix="_fired_")
    scored = score_from_flags(flagged, weights)
    if keep_flags:
        return scored.withColumnsRenamed(dict(zip(FLAG_COLUMNS, config.FACTOR_NAMES)))
    return scored.drop(*FLAG_COLUMNS)


def score_from_flags(df: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Score, level and breakdown from the ``_fired_<factor>`` flag columns (kept)."""
    w = R.check_weights(weights or config.DEFAULT_WEIGHTS)
    weight_values = [w[n] for n in config.FACTOR_NAMES]
    scored = df.withColumn(
        "total_score",
        R.capped_score([R.contribution(f, wt) for f, wt in zip(FLAG_COLUMNS, weight_values)]),
    )
    scored = scored.withColumn("risk_level", R.risk_level("total_score"))
    return scored.withColumn("factors", R.factor_breakdown(list(FLAG_COLUMNS), weight_values))


def with_added_factors(df: DataFrame, added: Sequence[tuple[str, int, Column]]) -> DataFrame:
    """Raise the scores of scored messages by further factors: (name, weight, condition).

    A condition is a boolean column over the message and its ``intent``; null
    counts as false.  The factors follow the standard ones in ``factors``.
    """
    entries = []
    for name, weight, condition in added:
        points = F.when(condition, F.lit(int(weight))).otherwise(F.lit(0))
        entries.append(F.struct(F.lit(name).alias("name"), F.lit(int(weight)).alias("weight"), points.alias("contribution")))
    if not entries:
        return df
    factors = F.concat("factors", F.array(*entries))
    total = F.aggregate("factors", F.lit(0), lambda total, factor: total + factor["contribution"])
    return df.withColumn("factors", factors).withColumn("total_score", R.capped_score([total])).withColumn("risk_level", R.risk_level("total_score"))


def scan_messages(df: DataFrame, weights: Mapping[str, int] | None = None) -> DataFrame:
    """Message table (with ``body_text`` and ``links``) -> intent, score, level, factors."""
    return with_score(with_heuristic_intent(df), weights=weights)
