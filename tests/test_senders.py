"""Imitated senders and names, against comparisons of all pairs."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from baitscan.functions.address import first_address, first_domain, first_name
from baitscan.plans import senders


def distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def spool_of(folder, mails: list[tuple[str, int]]) -> str:
    """A spool of made-up messages: From header and minute of receipt."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    times = pa.array([datetime(2026, 3, 1) + timedelta(minutes=minute) for _, minute in mails], pa.timestamp("us", "UTC"))
    raws = [f"From: {sender}\nSubject: x\n\nhello\n".encode() for sender, _ in mails]
    columns = {"mail_id": pa.array(range(len(mails)), pa.int64()), "mailbox": ["a@example.com"] * len(mails), "received_at": times, "ingested_at": times, "raw": pa.array(raws, pa.binary())}
    pq.write_table(pa.table(columns), f"{folder}/inbound_mail.parquet")
    return str(folder)


HEADERS = [
    ("Ann Lee <ann@example.com>", "ann lee", "ann@example.com"),
    ('"Lee,  Ann (boss@bank.example)" <Ann@Example.com>, b@example.org', "lee, ann (boss@bank.example)", "ann@example.com"),
    ("pay@bank.example <x@evil.example>", "pay@bank.example", "x@evil.example"),
    ("undisclosed; late@example.com", None, "late@example.com"),
    ('"open <c@example.com>', '"open', "c@example.com"),
    ("  <d@example.com>", None, "d@example.com"),
    ("nobody", None, None), ("", None, None), (None, None, None),
]


def test_names_and_addresses_of_headers(spark):
    headers = spark.createDataFrame([(i, header) for i, (header, _, _) in enumerate(HEADERS)], "i int, h string")
    got = headers.select("i", first_name("h"), first_address("h"), first_domain("h")).orderBy("i").collect()
    assert [tuple(row)[1:] for row in got] == [(name, address, address and address.split("@")[1]) for _, name, address in HEADERS]


def all_lookalikes(messages: list[tuple]) -> set[tuple]:
    found = set()
    for kind, value_of in (("address", lambda address: address), ("domain", lambda address: address.split("@")[1])):
        seen = defaultdict(list)
        for _, at, _, address in messages:
            if address:
                seen[value_of(address)].append(at)
        values = sorted(seen, key=lambda value: (min(seen[value]), value))
        for i, known in enumerate(values):
            found |= {(kind, known, other, len(seen[other])) for other in values[i + 1 :] if abs(len(known) - len(other)) < 3 and distance(known, other) <= 2}
    return found


def test_a_factor_fires_for_an_imitated_domain(spark, tmp_path):
    mails = [("pay@paypal.example", 0), ("pay@paypa1.example", 5), ("x@pay-pa1.example", 6), ("Ä@ä.example", 7), ("a@b.example", 8), ("@", 9)]
    data_dir = spool_of(tmp_path, mails)
    scanned = {row.mail_id: row for row in senders.scan_with_lookalike_factor(spark, data_dir, weight=40).collect()}
    assert [scanned[i].imitated for i in range(6)] == [None, "paypal.example", "paypa1.example", None, "ä.example", None]
    assert [scanned[i].total_score for i in range(6)] == [0, 40, 40, 0, 40, 0]
    assert scanned[1].risk_level == "MEDIUM" and scanned[1].factors[-1].asDict() == {"name": "lookalike_domain", "weight": 40, "contribution": 40}


def new_addresses(messages: list[tuple]) -> set[tuple]:
    found = set()
    for mail_id, at, name, address in messages:
        earlier = [other for _, when, shown, other in messages if shown == name and other and when < at]
        if name and address and earlier and address not in earlier:
            found.add((mail_id, name, address, len(set(earlier)), len(earlier)))
    return found


def test_equal_times_are_not_earlier(spark, tmp_path):
    mails = [("Ann  LEE <a@x.example>", 0), ("ann lee <b@x.example>", 0), ('"Ann Lee" <c@x.example>', 70), ("Ann Lee <c@x.example>", 70), ("Ann Lee <b@x.example>", 80), ("Ann Lee <d@x.example>", 75), ("Bo <a@x.example>", 90)]
    data_dir = spool_of(tmp_path, mails)
    got = {tuple(row) for row in senders.known_name_new_address(spark, data_dir).collect()}
    assert got == {(2, "ann lee", "c@x.example", 2, 2), (3, "ann lee", "c@x.example", 2, 2), (5, "ann lee", "d@x.example", 3, 4)}
