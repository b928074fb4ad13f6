"""Jobs over the gateway spool (``inbound_mail``): parsing, intent, scoring and reports.

Every job works on distinct messages: one row per ``mail_id`` from its
earliest-ingested delivery.  Deliveries are parsed and scored where they are
stored (a narrow stage), and only the columns a job needs are shuffled by the
dedupe aggregate.  Each function takes the folder that holds the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan import config
from baitscan.functions import intent as I
from baitscan.functions import text as X
from baitscan.operators import reports as R
from baitscan.operators.dedupe import first_copies, parsed_if_new
from baitscan.operators.scan import with_heuristic_intent, with_score
from baitscan.session import job_folder
from baitscan.sources.inbound import parsed_deliveries, read_spool, spool_path

SCORED_COLUMNS = (
    "mail_id", "mailbox", "received_at", "sender", "subject", "links",
    "total_score", "risk_level", "factors",
)


def deliveries(
    spark: SparkSession, data_dir: str, with_html: bool = False, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parsed deliveries; only the spool columns in ``columns`` are read and carried past the parse."""
    spool = read_spool(spark, spool_path(data_dir))
    if columns is not None:
        spool = spool.select(*[c for c in spool.columns if c in ("mail_id", "ingested_at", "raw") or c in columns])
    return parsed_deliveries(spool, with_html=with_html)


def distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per mail_id (earliest ingested_at) with ``columns``."""
    cols = [c for c in columns if c not in ("mail_id", "ingested_at")] + ["ingested_at"]
    out = first_copies(df, key="mail_id", order="ingested_at", columns=cols)
    return out if "ingested_at" in columns else out.drop("ingested_at")


def messages(spark: SparkSession, data_dir: str, columns: Sequence[str], with_html: bool = False) -> DataFrame:
    """Distinct parsed messages with the requested columns."""
    return distinct(deliveries(spark, data_dir, with_html, columns), columns)


def intents(spark: SparkSession, data_dir: str, columns: Sequence[str] = ("mail_id", "intent")) -> DataFrame:
    """Distinct messages with their keyword intent."""
    return distinct(with_heuristic_intent(deliveries(spark, data_dir, columns=columns)), columns)


def scored(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SCORED_COLUMNS,
    keep_flags: bool = False,
) -> DataFrame:
    """Distinct messages scored with the keyword intent and default weights."""
    df = with_score(with_heuristic_intent(deliveries(spark, data_dir, columns=columns)), keep_flags=keep_flags)
    return distinct(df, columns)


# --- spool and message projections -------------------------------------------------


def dedupe_inbound_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per mail_id from its first-landed delivery, with the number of deliveries."""
    spool = read_spool(spark, spool_path(data_dir))
    return first_copies(spool, key="mail_id", order="ingested_at", copies_col="n_copies").select(
        "mail_id", "mailbox", "received_at", "ingested_at", "raw", "n_copies"
    )


def mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender, reply-to, return-path, subject and date of each message."""
    return messages(spark, data_dir, ["mail_id", "sender", "reply_to", "return_path", "subject", "date"])


def mail_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable body text of each message."""
    return messages(spark, data_dir, ["mail_id", "body_text"])


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text/html part of every message as plain text, numbered depth-first."""
    df = messages(spark, data_dir, ["mail_id", "html_parts"], with_html=True)
    return df.select("mail_id", F.posexplode("html_parts").alias("part_index", "html")).select(
        "mail_id", F.col("part_index").cast("int"), X.html_to_text("html").alias("text")
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The http(s) links of each message's body, in order with repeats."""
    return messages(spark, data_dir, ["mail_id", "links"])


def link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link occurrence with its 0-based position in the body."""
    df = messages(spark, data_dir, ["mail_id", "links"])
    return df.select("mail_id", F.posexplode("links").alias("position", "url")).select(
        "mail_id", F.col("position").cast("int"), "url"
    )


def attachment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per named attachment with its file name and MIME type."""
    df = messages(spark, data_dir, ["mail_id", "attachments"])
    return df.select("mail_id", F.posexplode("attachments").alias("position", "a")).select(
        "mail_id", F.col("position").cast("int"), F.col("a.filename").alias("filename"),
        F.col("a.mime_type").alias("mime_type"),
    )


def classifier_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject and body joined, the text the classifier reads."""
    df = messages(spark, data_dir, ["mail_id", "subject", "body_text"])
    return df.select("mail_id", X.classifier_text("subject", "body_text").alias("text"))


# --- keyword intent ------------------------------------------------------------------


def _with_text(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    found = expr(X.search_text("subject", "body_text"))
    return distinct(deliveries(spark, data_dir, columns=()).withColumn(name, found), ["mail_id", name])


def urgency_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_text(spark, data_dir, "urgency_signals", I.urgency_signals)


def authority_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_text(spark, data_dir, "authority_signals", I.authority_signals)


def claimed_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_text(spark, data_dir, "claimed_identity", I.claimed_identity)


def requested_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_text(spark, data_dir, "requested_action", I.requested_action)


def heuristic_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    return intents(spark, data_dir)


# --- factors, score and level --------------------------------------------------------


def _factor(spark: SparkSession, data_dir: str, factor: str) -> DataFrame:
    df = scored(spark, data_dir, ["mail_id", factor], keep_flags=True)
    return df.select("mail_id", F.col(factor).alias("fired"))


def claimed_identity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factor(spark, data_dir, "claimed_identity_mismatch")


def urgency_high(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factor(spark, data_dir, "urgency_high")


def authority_spoof(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factor(spark, data_dir, "authority_spoof")


def payload_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factor(spark, data_dir, "payload_links")


def action_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return _factor(spark, data_dir, "action_request")


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir, ["mail_id", "total_score"])


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored(spark, data_dir, ["mail_id", "total_score", "risk_level"])


def factor_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows per message: each factor's weight, contribution and whether it fired."""
    df = scored(spark, data_dir, ["mail_id", "factors"])
    return df.select("mail_id", F.posexplode("factors").alias("ordinal", "f")).select(
        "mail_id",
        F.col("ordinal").cast("int"),
        F.col("f.name").alias("factor"),
        F.col("f.weight").alias("weight"),
        F.col("f.contribution").alias("contribution"),
        (F.col("f.contribution") > 0).alias("triggered"),
    )


def scan_inbound_mail(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every distinct message and write the scored table; returns the written table.

    The table is written sorted by mail_id within each file, so Parquet row-group
    statistics let lookups by mail_id skip most of it.
    """
    out = output_path or job_folder(spark, "scan_inbound_mail")
    scored(spark, data_dir).sortWithinPartitions("mail_id").write.parquet(out)
    return spark.read.parquet(out)


def merge_into_messages(spark: SparkSession, spool: DataFrame, table_path: str) -> DataFrame:
    """Parse ``spool`` and add its messages to the table at ``table_path``, keyed by mail_id.

    Within the run each mail_id keeps its earliest-ingested delivery; a mail_id
    already in the table is left as it is, so re-running over the same or a
    longer prefix of the spool (which lands in ingested_at order) adds only new
    messages.  Every parsed message must have a sender and a body.
    """
    parsed = parsed_if_new(spool, "mail_id", table_path, parsed_deliveries)
    ok = F.assert_true(F.col("sender").isNotNull() & F.col("body_text").isNotNull(), "message without sender or body")
    parsed = parsed.filter(ok.isNull())
    fresh = distinct(parsed, MESSAGE_COLUMNS + ("ingested_at",))
    fresh.sortWithinPartitions("mail_id").write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


MESSAGE_COLUMNS = (
    "mail_id", "mailbox", "received_at", "sender", "reply_to", "return_path", "subject", "date",
    "body_text", "links", "attachments",
)


def ingest_inbound_messages(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the spool's messages into the messages table (one row per mail_id) and return it."""
    table_path = table_path or f"{job_folder(spark, 'inbound_messages')}/table"
    merged = merge_into_messages(spark, read_spool(spark, spool_path(data_dir)), table_path)
    return merged.select(*MESSAGE_COLUMNS)


# --- reports (the report logic lives in operators.reports) ---------------------------


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per risk level and their share of all messages."""
    return R.risk_level_counts(scored(spark, data_dir, ["mail_id", "risk_level"]))


def mailbox_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mailbox: messages, counts by level, mean and highest score."""
    return R.mailbox_risk_summary(scored(spark, data_dir, ["mail_id", "mailbox", "total_score", "risk_level"]))


def daily_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per UTC receipt day and risk level."""
    return R.daily_risk_counts(scored(spark, data_dir, ["mail_id", "received_at", "risk_level"]))


def factor_trigger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each risk factor fires, all five listed."""
    return R.factor_trigger_rates(scored(spark, data_dir, ["mail_id", *config.FACTOR_NAMES], keep_flags=True))


def top_risky_per_mailbox(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k highest-scoring messages of each mailbox, for review."""
    cols = ["mail_id", "mailbox", "received_at", "total_score", "risk_level"]
    return R.top_risky_per_mailbox(scored(spark, data_dir, cols), k)


def link_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linked host: link occurrences, messages and the highest score among them."""
    return R.link_host_counts(scored(spark, data_dir, ["mail_id", "links", "total_score"]))


def signal_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per urgency and authority keyword found."""
    return R.signal_term_counts(intents(spark, data_dir))


def sender_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per From header value: messages, HIGH messages and highest score."""
    return R.sender_risk_summary(scored(spark, data_dir, ["mail_id", "sender", "total_score", "risk_level"]))


def attachment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attachment MIME type: attachments, messages and HIGH messages."""
    return R.attachment_type_counts(scored(spark, data_dir, ["mail_id", "attachments", "risk_level"]))


def approx_distinct_senders_per_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct senders per mailbox."""
    return R.approx_distinct_senders_per_mailbox(messages(spark, data_dir, ["mail_id", "mailbox", "sender"]))


def approx_score_quantiles_per_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile score per mailbox."""
    return R.approx_score_quantiles_per_mailbox(scored(spark, data_dir, ["mail_id", "mailbox", "total_score"]))


def approx_top_link_hosts(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all link occurrences."""
    return R.approx_top_link_hosts(messages(spark, data_dir, ["mail_id", "links"]), share)


def scored_messages_table(spark: SparkSession, table_path: str, weights=None) -> DataFrame:
    """Score a stored messages table (one row per mail_id, as ``ingest_inbound_messages`` writes).

    Reports over a stored table skip parsing and deduplication entirely; the
    scan is a narrow projection over the Parquet columns a report reads.
    """
    return with_score(with_heuristic_intent(spark.read.parquet(table_path)), weights=weights, keep_flags=True)


# The spool's first copies stated in DuckDB SQL (view inbound_mail), for checking dedupe_inbound_mail.
FIRST_COPIES_SQL = """
SELECT mail_id, arg_min(mailbox, ingested_at) AS mailbox, arg_min(received_at, ingested_at) AS received_at,
  min(ingested_at) AS ingested_at, arg_min(raw, ingested_at) AS raw, count(*)::BIGINT AS n_copies
FROM inbound_mail GROUP BY mail_id"""
