"""Jobs over stored weight profiles (``risk_weights``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitscan.functions import risk as R
from baitscan.operators import weights as W
from baitscan.operators.scan import with_heuristic_intent
from baitscan.plans import inbound


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/risk_weights.parquet").select("profile", "factor", "weight")


def validate_weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: missing, repeated and null-weight factors, and whether it can be used."""
    return W.validate_profiles(profiles(spark, data_dir)).select(
        "profile", "valid", "missing", "repeated", "null_weight"
    )


def rescore_with_weight_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and level of every distinct inbound message under every valid profile.

    Invalid profiles are rejected before any message is scored.
    """
    patterns = W.profile_patterns(W.validate_profiles(profiles(spark, data_dir)))
    df = with_heuristic_intent(inbound.deliveries(spark, data_dir, columns=["mail_id", "pattern"]))
    flags = R.factor_flags("intent")
    with_pattern = df.withColumn("pattern", W.pattern_bits(flags))
    msgs = inbound.distinct(with_pattern, ["mail_id", "pattern"])
    return W.rescore(msgs, patterns)


# The weight-profile check stated in DuckDB SQL (view risk_weights), for checking validate_weight_profiles.
PROFILE_CHECK_SQL = """
SELECT profile, len(missing) = 0 AND len(repeated) = 0 AND len(null_weight) = 0 AS valid,
  missing, repeated, null_weight
FROM (
  SELECT profile,
    list_filter([CASE WHEN c0 = 0 THEN 'claimed_identity_mismatch' END, CASE WHEN c1 = 0 THEN 'urgency_high' END, CASE WHEN c2 = 0 THEN 'authority_spoof' END, CASE WHEN c3 = 0 THEN 'payload_links' END, CASE WHEN c4 = 0 THEN 'action_request' END], lambda x: x IS NOT NULL) AS missing,
    list_filter([CASE WHEN c0 > 1 THEN 'claimed_identity_mismatch' END, CASE WHEN c1 > 1 THEN 'urgency_high' END, CASE WHEN c2 > 1 THEN 'authority_spoof' END, CASE WHEN c3 > 1 THEN 'payload_links' END, CASE WHEN c4 > 1 THEN 'action_request' END], lambda x: x IS NOT NULL) AS repeated,
    list_filter([CASE WHEN z0 > 0 THEN 'claimed_identity_mismatch' END, CASE WHEN z1 > 0 THEN 'urgency_high' END, CASE WHEN z2 > 0 THEN 'authority_spoof' END, CASE WHEN z3 > 0 THEN 'payload_links' END, CASE WHEN z4 > 0 THEN 'action_request' END], lambda x: x IS NOT NULL) AS null_weight
  FROM (SELECT profile, count_if(factor = 'claimed_identity_mismatch') AS c0, count_if(factor = 'claimed_identity_mismatch' AND weight IS NULL) AS z0, count_if(factor = 'urgency_high') AS c1, count_if(factor = 'urgency_high' AND weight IS NULL) AS z1, count_if(factor = 'authority_spoof') AS c2, count_if(factor = 'authority_spoof' AND weight IS NULL) AS z2, count_if(factor = 'payload_links') AS c3, count_if(factor = 'payload_links' AND weight IS NULL) AS z3, count_if(factor = 'action_request') AS c4, count_if(factor = 'action_request' AND weight IS NULL) AS z4 FROM risk_weights GROUP BY profile)
)"""
