"""The mail gateway's spool: raw messages with their mailbox and times.

``inbound_mail`` holds one row per delivery; a message (``mail_id``) can be
delivered more than once and exact repeats occur.  Every inbound job works on
the distinct messages, each taken from its earliest-ingested row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from baitscan.operators.scan import with_body_and_links
from baitscan.sources.mime import parse_mail, spread_for_parsing

SPOOL_COLUMNS = ("mail_id", "mailbox", "received_at", "ingested_at", "raw")


def read_spool(spark: SparkSession, path: str) -> DataFrame:
    """Read the spool table at ``path`` (Parquet)."""
    return spark.read.parquet(path).select(*SPOOL_COLUMNS)


def spool_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/inbound_mail.parquet"


def parsed_deliveries(spool: DataFrame, with_html: bool = False, headerless_text: bool = False) -> DataFrame:
    """Every delivery parsed, with ``body_text`` and ``links``; not yet deduplicated.

    Parsing before deduplication keeps raw bytes out of the shuffle: the
    dedupe aggregate then moves only the parsed (or scored) columns a job needs.
    """
    parsed = parse_mail(spread_for_parsing(spool), "raw", with_html=with_html, headerless_text=headerless_text)
    return with_body_and_links(parsed)
