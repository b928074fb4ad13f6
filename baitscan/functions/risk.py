"""Risk factors, score, breakdown and level as Column expressions over an intent struct.

Factors read only the intent.  Its strings are lower-cased and searched for
scoring keywords by plain substring; a null or empty field never fires.  A
list field fires when any element contains a keyword: the elements are joined
with U+0000, which no keyword contains, so one ``contains`` per keyword over
the joined text is exactly "some element contains it" and stays compiled code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from baitscan import config

FACTOR_TYPE = "array<struct<name:string,weight:int,contribution:int>>"


def _any_term(text: Column, terms: Sequence[str]) -> Column:
    lowered = F.lower(text)
    hit = F.lit(False)
    for term in dict.fromkeys(terms):
        hit = hit | lowered.contains(term)
    return F.coalesce(hit, F.lit(False))


def _joined(items: Column) -> Column:
    return F.array_join(F.coalesce(items, F.array().cast("array<string>")), "\u0000")


def claimed_identity_mismatch(intent: Column) -> Column:
    return _any_term(intent["claimed_identity"], config.IDENTITY_MISMATCH_TERMS)


def urgency_high(intent: Column) -> Column:
    return _any_term(_joined(intent["urgency_signals"]), config.URGENCY_HIGH_TERMS)


def authority_spoof(intent: Column) -> Column:
    return _any_term(_joined(intent["authority_signals"]), config.AUTHORITY_SPOOF_TERMS)


def payload_links(intent: Column) -> Column:
    return _any_term(_joined(intent["payload_targets"]), config.PAYLOAD_LINK_TERMS)


def action_request(intent: Column) -> Column:
    return _any_term(intent["requested_action"], config.ACTION_REQUEST_TERMS)


FACTOR_RULES = {
    "claimed_identity_mismatch": claimed_identity_mismatch,
    "urgency_high": urgency_high,
    "authority_spoof": authority_spoof,
    "payload_links": payload_links,
    "action_request": action_request,
}


def factor_flags(intent: Column | str) -> dict[str, Column]:
    """One boolean Column per factor, in breakdown order."""
    i = F.col(intent) if isinstance(intent, str) else intent
    return {name: FACTOR_RULES[name](i) for name in config.FACTOR_NAMES}


def check_weights(weights: Mapping[str, int]) -> dict[str, int]:
    """Every factor needs a weight, even one that never fires."""
    missing = [name for name in config.FACTOR_NAMES if weights.get(name) is None]
    if missing:
        raise ValueError(f"weights missing for factors: {', '.join(missing)}")
    return {name: int(weights[name]) for name in config.FACTOR_NAMES}


def contribution(flag: Column | str, weight: Column | int) -> Column:
    f = F.col(flag) if isinstance(flag, str) else flag
    w = weight if isinstance(weight, Column) else F.lit(int(weight))
    return F.when(f, w).otherwise(F.lit(0))


def capped_score(contributions: Sequence[Column]) -> Column:
    """Sum of contributions capped at 100; no floor, so negative weights can go below 0."""
    total = contributions[0]
    for c in contributions[1:]:
        total = total + c
    return F.least(F.lit(config.SCORE_CAP), total).cast("int")


def factor_breakdown(flags: Sequence[Column | str], weights: Sequence[Column | int]) -> Column:
    """Array of (name, weight, contribution) in breakdown order."""
    entries = []
    for name, flag, weight in zip(config.FACTOR_NAMES, flags, weights):
        w = weight if isinstance(weight, Column) else F.lit(int(weight))
        entries.append(
            F.struct(
                F.lit(name).alias("name"),
                w.cast("int").alias("weight"),
                contribution(flag, w).cast("int").alias("contribution"),
            )
        )
    return F.array(*entries)


def risk_level(score: Column | str) -> Column:
    """HIGH at 70 or more, MEDIUM at 40 or more, LOW above 0, else MINIMAL."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s >= config.HIGH_AT, "HIGH")
        .when(s >= config.MEDIUM_AT, "MEDIUM")
        .when(s > 0, "LOW")
        .otherwise("MINIMAL")
    )


def triggered_factors(factors: Column | str) -> Column:
    """Names of the factors with a positive contribution, in breakdown order."""
    f = F.col(factors) if isinstance(factors, str) else factors
    return F.transform(F.filter(f, lambda e: e["contribution"] > 0), lambda e: e["name"])
