"""Streams over a landing folder: restarts lose and repeat nothing; final sinks equal the batch jobs."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from baitscan.plans import inbound


def _land(src: str, folder: str, start: int, stop: int, chunks: int = 4) -> None:
    """Copy rows [start, stop) of the spool, in ingested_at order, as ``chunks`` Parquet files."""
    table = pq.read_table(f"{src}/inbound_mail.parquet").sort_by("ingested_at").slice(start, stop - start)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-table.num_rows // chunks))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), f"{folder}/inbound_mail-{start + i:08d}.parquet")


def _rows(df, key="mail_id"):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[0])


def test_spool_merge_over_growing_prefixes(spark, odd, tmp_path):
    table = pq.read_table(f"{odd}/inbound_mail.parquet").sort_by("ingested_at")
    target = str(tmp_path / "messages")
    for cut in (table.num_rows // 3, table.num_rows // 3, table.num_rows):
        folder = str(tmp_path / f"prefix{cut}")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(table.slice(0, cut), f"{folder}/inbound_mail.parquet")
        merged = inbound.ingest_inbound_messages(spark, folder, target)
    once = inbound.messages(spark, odd, list(inbound.MESSAGE_COLUMNS))
    assert merged.count() == once.count()
    assert _rows(merged.select("mail_id", "sender", "body_text")) == _rows(once.select("mail_id", "sender", "body_text"))


def test_reports_over_a_stored_messages_table_match_the_spool_jobs(spark, odd, tmp_path):
    from baitscan.operators import reports

    table = str(tmp_path / "messages")
    inbound.ingest_inbound_messages(spark, odd, table)
    stored = inbound.scored_messages_table(spark, table)
    pairs = [
        (reports.mailbox_risk_summary(stored), inbound.mailbox_risk_summary(spark, odd)),
        (reports.link_host_counts(stored), inbound.link_host_counts(spark, odd)),
        (reports.factor_trigger_rates(stored), inbound.factor_trigger_rates(spark, odd)),
        (reports.attachment_type_counts(stored), inbound.attachment_type_counts(spark, odd)),
    ]
    for from_table, from_spool in pairs:
        assert sorted(map(tuple, from_table.collect())) == sorted(map(tuple, from_spool.collect()))
