"""Reports over scored messages: one input row per message.

Each function takes a DataFrame of distinct, scored messages (the output of a
scan, or a stored messages table scored with ``operators.scan``) and needs only
the columns it names.  Grouped counts combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baitscan import config
from baitscan.functions import text as X


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def risk_level_counts(scored: DataFrame) -> DataFrame:
    """Messages per risk level and their share of all messages (needs risk_level)."""
    counts = scored.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n_messages"))
    total = counts.agg(F.sum("n_messages")).scalar()
    return counts.select("risk_level", "n_messages", (F.col("n_messages") / total).alias("share"))


def mailbox_risk_summary(scored: DataFrame) -> DataFrame:
    """Per mailbox: messages, counts by level, mean and highest score."""
    lvl = F.col("risk_level")
    return scored.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(lvl == "HIGH").alias("n_high"),
        F.count_if(lvl == "MEDIUM").alias("n_medium"),
        F.count_if(lvl == "LOW").alias("n_low"),
        F.count_if(lvl == "MINIMAL").alias("n_minimal"),
        F.avg("total_score").alias("mean_score"),
        F.max("total_score").alias("max_score"),
    )


def daily_risk_counts(scored: DataFrame) -> DataFrame:
    """Messages per UTC receipt day and risk level."""
    return scored.groupBy(utc_day(F.col("received_at")).alias("day"), "risk_level").agg(
        F.count(F.lit(1)).alias("n_messages")
    )


def factor_trigger_rates(flagged: DataFrame) -> DataFrame:
    """How often each factor fires, all five listed (needs one boolean column per factor)."""
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(n)).alias(n) for n in config.FACTOR_NAMES],
    )
    stacked = ", ".join(f"'{n}', `{n}`" for n in config.FACTOR_NAMES)
    long = agg.selectExpr("n", f"stack({len(config.FACTOR_NAMES)}, {stacked}) as (factor, n_fired)")
    return long.select(
        "factor",
        F.col("n_fired").cast("bigint"),
        F.coalesce(F.try_divide(F.col("n_fired"), F.col("n")), F.lit(0.0)).cast("double").alias("rate"),
    )


def top_risky_per_mailbox(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scoring messages of each mailbox (score desc, received asc, id asc).

    The rank filter is planned as a window group limit, which keeps only the top
    k per mailbox in each map task before the shuffle, so a mailbox holding a
    large share of all mail sends at most k rows per task.
    """
    w = Window.partitionBy("mailbox").orderBy(F.desc("total_score"), F.asc("received_at"), F.asc("mail_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("mailbox", F.col("rank").cast("int"), "mail_id", "total_score", "risk_level")
    )


def link_host_counts(scored: DataFrame) -> DataFrame:
    """Per linked host: link occurrences, messages and the highest score among them.

    Links are first counted per (message, host); messages are already
    partitioned by mail_id, so that step needs no shuffle of its own.
    """
    per_message = (
        scored.select("mail_id", "total_score", F.explode("links").alias("url"))
        .groupBy("mail_id", X.url_host("url").alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("total_score").alias("score"))
    )
    return per_message.groupBy("host").agg(
        F.sum("n").alias("n_links"),
        F.count(F.lit(1)).alias("n_messages"),
        F.max("score").alias("max_score"),
    )


def signal_term_counts(with_intent: DataFrame) -> DataFrame:
    """Messages per urgency and authority keyword found (needs intent)."""
    urgency = with_intent.select(F.lit("urgency").alias("kind"), F.explode("intent.urgency_signals").alias("term"))
    authority = with_intent.select(
        F.lit("authority").alias("kind"), F.explode("intent.authority_signals").alias("term")
    )
    return urgency.unionByName(authority).groupBy("kind", "term").agg(F.count(F.lit(1)).alias("n_messages"))


def sender_risk_summary(scored: DataFrame) -> DataFrame:
    """Per From header value: messages, HIGH messages and highest score."""
    return scored.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("risk_level") == "HIGH").alias("n_high"),
        F.max("total_score").alias("max_score"),
    )


def attachment_type_counts(scored: DataFrame) -> DataFrame:
    """Per attachment MIME type: attachments, messages and HIGH messages."""
    per_message = (
        scored.select("mail_id", "risk_level", F.explode("attachments.mime_type").alias("mime_type"))
        .groupBy("mail_id", "mime_type")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.col("risk_level") == "HIGH").alias("high"))
    )
    return per_message.groupBy("mime_type").agg(
        F.sum("n").alias("n_attachments"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("high").alias("n_high_messages"),
    )


def approx_distinct_senders_per_mailbox(messages: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per mailbox (1% standard error)."""
    return messages.groupBy("mailbox").agg(
        F.approx_count_distinct("sender", 0.01).cast("double").alias("est_senders")
    )


def approx_score_quantiles_per_mailbox(scored: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile score per mailbox from a mergeable quantile summary."""
    q = F.percentile_approx("total_score", [0.5, 0.9, 0.99], 10000)
    return scored.groupBy("mailbox").agg(q.alias("q")).select(
        "mailbox",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_link_hosts(messages: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all link occurrences, with their counts.

    Host counts are combined map-side, so the shuffle carries one row per host
    and task; the total is a scalar subquery over that already-reduced table.
    Counts are exact, and the cut sits at 95% of ``share`` so that hosts at the
    share are kept and hosts well below it are not.
    """
    urls = messages.select(F.explode("links").alias("url"))
    hosts = urls.select(X.url_host("url").alias("host")).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    total = hosts.agg(F.sum("n")).scalar()
    return hosts.filter(F.col("n") >= total * (share * 0.95)).select(
        "host", F.col("n").cast("double").alias("est_links")
    )
