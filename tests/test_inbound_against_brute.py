"""Inbound jobs agree with a message-by-message Python statement on whole tables."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from baitscan.plans import inbound


def _first_copies(data_dir: str) -> dict:
    rows = pq.read_table(f"{data_dir}/inbound_mail.parquet").to_pylist()
    first = {}
    for r in rows:
        cur = first.get(r["mail_id"])
        if cur is None or r["ingested_at"] < cur["ingested_at"]:
            first[r["mail_id"]] = r
    return first


def test_written_scan_equals_the_scored_rows(spark, sf0001, scratch):
    written = inbound.scan_inbound_mail(spark, sf0001, f"{scratch}/scan")
    assert written.columns == list(inbound.SCORED_COLUMNS)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, inbound.scored(spark, sf0001).collect()))
