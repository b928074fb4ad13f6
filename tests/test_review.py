"""Review jobs, and mail that is made to break parsers (all messages here are made up)."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from baitscan.functions.address import first_domain
from baitscan.functions.intent import requested_action
from baitscan.functions.text import html_to_text, strip_whitespace
from baitscan.operators.components import connected_components
from baitscan.plans.archives import ingest_eml_messages
from baitscan.sources.mime import parse_message

NESTED = b"From: deep@example.com\nSubject: Deep\n" + b"".join(b'Content-Type: multipart/mixed; boundary="b%d"\n\n--b%d\n' % (i, i) for i in range(1500)) + b"\nx"
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def spool(spark, folder, raws):
    rows = [(i, "a@corp.example.com", T0, T0 + dt.timedelta(minutes=i), bytearray(raw)) for i, raw in enumerate(raws)]
    spark.createDataFrame(rows, "mail_id long, mailbox string, received_at timestamp, ingested_at timestamp, raw binary").write.parquet(f"{folder}/inbound_mail.parquet")


def test_nested_and_undecodable_mail_keeps_its_headers(spark):
    deep = parse_message(NESTED)
    assert (deep["sender"], deep["subject"], deep["parse_error"]) == ("deep@example.com", "Deep", "error")
    odd = parse_message(b"From: :\xff;[]==\nSubject: s\n\nbody")
    assert odd["subject"] == "s" and odd["sender"].encode()
    kinds = {b"": "empty", b" \n\t": "empty", b"%PDF-1.4\n\nx": "no_header", b"A: b": None, b"From x y\nA: b\n\n\xff": "bad_text", b"A: b\n\nplain": None}
    assert {raw: parse_message(raw)["parse_error"] for raw in kinds} == kinds


def test_html_and_blanks_take_linear_time(spark):
    texts = ["<" * 10**6, parse_message(b"Content-Type: multipart/mixed; boundary=b\n\n--b\nContent-Type: text/html\n\n" + b"<script>" * 10**5 + b"\n--b--")["body_part"]]
    start = time.perf_counter()
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [r[0] for r in frame.select(html_to_text("text")).collect()] == [texts[0], ""]
    assert spark.createDataFrame([("a" + " " * 10**6 + "b  \x1c",)], "text string").select(F.length(strip_whitespace("text"))).first()[0] == 10**6 + 2
    assert time.perf_counter() - start < 20


@pytest.mark.parametrize("html, text", [
    ("<p>Dear <b>user</b>,<br/>see &amp; act</p>", "Dear user,\nsee &amp; act"),
    ("<style>p{}</style>a<SCRIPT type='x'>if (1<2) {}</SCRIPT>b", "ab"),
    ("1 < 2 and no tag", "1 < 2 and no tag"), ("<script>never closed", "never closed"), ("x<br >y<BR>z", "x\ny\nz"),
])
def test_html_text_by_hand(spark, html, text):
    assert spark.createDataFrame([(html,)], "h string").select(html_to_text("h")).first()[0] == text


def test_action_passage_by_hand(spark):
    text = "0123456789 abcdefghij please click the link below to keep your mailbox open for another year"
    found = spark.createDataFrame([(text,), ("click",), ("nothing to do",)], "t string").select(requested_action(F.col("t"))).collect()
    assert [r[0] for r in found] == ["9 abcdefghij please click the link below to keep your mailbox open for", "click", None]


def test_first_domain_of_headers(spark):
    cases = {
        "a@X.example.com": "x.example.com", '"b@evil.example" <c@d.example>': "d.example", "b@evil.example <c@d.example>": "d.example", "<>": None, "": None,
        "No address": None, "one@a.example, two@b.example": "a.example", "(x@y.example) z@w.example": "w.example", None: None, "@": None,
    }
    got = spark.createDataFrame([(case,) for case in cases], "h string").select("h", first_domain("h").alias("d")).collect()
    assert {r.h: r.d or None for r in got} == cases


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(50, 52), (52, 51), (60, 60)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {50: 50, 51: 50, 52: 50}


def test_export_that_grows_in_any_way_is_ingested_once(spark, odd, tmp_path):
    files = spark.read.parquet(f"{odd}/eml_files.parquet").orderBy("path")
    table = f"{tmp_path}/messages"
    for step, n in enumerate((3, 6, 9)):
        files.limit(n).write.parquet(f"{tmp_path}/{step}/eml_files.parquet")
        paths = [r.path for r in ingest_eml_messages(spark, f"{tmp_path}/{step}", table).collect()]
        assert len(paths) == len(set(paths)) == n
