"""New terms and exposure over time, against plain Python counts."""

from __future__ import annotations

import math
import os
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from baitscan.plans import inbound, trends
from .test_senders import spool_of


def terms(message: dict) -> set[str]:
    text = f"{message['subject']} {message['body_text']}" if message["subject"] else message["body_text"]
    return set(re.findall(r"\w{2,}", text.lower()))


def test_mail_of_one_period_has_no_new_terms(spark, tmp_path):
    assert trends.new_lure_terms(spark, spool_of(tmp_path, [("a@x.example", 0), ("b@x.example", 9)])).count() == 0


def reached(spark, data_dir: str) -> dict:
    """Exact numbers of mailboxes and senders per day and range."""
    rows = [(row.received_at.date(), row.mailbox, row.sender, row.risk_level in ("HIGH", "MEDIUM")) for row in inbound.scored(spark, data_dir).collect()]
    found = {}
    for day in {row[0] for row in rows}:
        for n in (1, 7, 30):
            risky = [row for row in rows if row[3] and timedelta(0) <= day - row[0] < timedelta(days=n)]
            found[day, n] = (len({row[1] for row in risky}), len({row[2] for row in risky}))
    return found


def test_exposure_in_steps_equals_exact_counts(spark, sf001, tmp_path):
    table, folder = str(tmp_path / "days"), tmp_path / "spool"
    os.makedirs(folder)
    rows = pq.read_table(f"{sf001}/inbound_mail.parquet").sort_by("ingested_at")
    for stop in (len(rows) // 3, len(rows) // 2, len(rows), len(rows)):
        pq.write_table(rows.slice(0, stop), folder / "inbound_mail.parquet")
        got = {(row.day, row.n_days): (row.est_mailboxes, row.est_senders) for row in trends.rolling_risk_exposure(spark, str(folder), table).collect()}
        want = reached(spark, str(folder))
        assert got.keys() == want.keys()
        assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(got[key], want[key]))
