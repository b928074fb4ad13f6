"""Bursts per sender: batch and stream agree, late mail and borders included."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from baitscan.operators.bursts import bursts_of, sender_days
from baitscan.streaming.bursts import stream_sender_bursts

from .test_senders import spool_of

DAY = timedelta(hours=24)


def expected(messages: list[tuple]) -> set[tuple]:
    """Bursts of (sender, received_at, mailbox, score), message by message."""
    found: list[list] = []
    for sender, at, mailbox, score in sorted(messages):
        if not found or found[-1][0] != sender or at - found[-1][2] > DAY:
            found.append([sender, at, at, 0, set(), score])
        last = found[-1]
        last[2], last[3], last[5] = at, last[3] + 1, max(last[5], score)
        last[4].add(mailbox)
    return {(sender, start, end, n, len(mailboxes), score) for sender, start, end, n, mailboxes, score in found}


def naive(rows) -> set[tuple]:
    return {tuple(x.replace(tzinfo=None) if isinstance(x, datetime) else x for x in row) for row in rows}


def test_borders_of_a_burst(spark):
    start, tick = datetime(2026, 3, 1, 23, 30), timedelta(microseconds=1)
    # Made-up times: exactly a day apart, a little more, and two messages of one moment.
    times = {"a": [start, start + DAY, start + 2 * DAY], "b": [start, start + DAY + tick], "c": [start, start], "d": [start, start + 30 * DAY, start + 29.5 * DAY]}
    rows = [(sender, at, f"{i % 2}@example.com", 10 * i) for sender, listed in times.items() for i, at in enumerate(listed)]
    messages = spark.createDataFrame([*rows, (None, start, "x", 1)], "sender string, received_at timestamp, mailbox string, total_score int")
    assert naive(bursts_of(sender_days(messages)).collect()) == expected(rows)


def test_late_mail_joins_two_bursts(spark, tmp_path):
    folder = str(tmp_path / "spool")
    os.makedirs(folder)
    hours = lambda mails: spool_of(folder, [(sender, 60 * hour) for sender, hour in mails])
    hours([("a@x.example", 0), ("a@x.example", 40), ("b@x.example", 1)])
    assert stream_sender_bursts(spark, folder, str(tmp_path / "ledger")).count() == 3
    late = pq.read_table(f"{hours([('A <a@x.example>', 20)])}/inbound_mail.parquet")
    pq.write_table(late.set_column(0, "mail_id", pa.array([99], pa.int64())), f"{folder}/inbound_mail-late.parquet")
    got = {(row.sender, row.n_messages) for row in stream_sender_bursts(spark, folder, str(tmp_path / "ledger")).collect()}
    assert got == {("a@x.example", 3), ("b@x.example", 1)}
