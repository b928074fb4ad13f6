"""mbox splitting and .eml parsing against plain Python."""

from __future__ import annotations

import os
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from baitscan.operators import dedupe
from baitscan.plans import archives


def _py_pieces(content: bytes) -> list[bytes]:
    text = content.decode("latin-1")
    return [p.encode("latin-1") for p in re.split(r"\n(?=From )", text) if p.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f")]


def test_mbox_edge_cases(spark):
    # made-up archive: leading blank lines, CRLF, an unescaped body 'From ' line,
    # an escaped '>From ' line and a bare separator with no message
    archive = (
        b"\r\n\r\nFrom a@example.com Mon Jan  5 10:00:00 2026\r\nFrom: a@example.com\r\nSubject: one\r\n\r\n"
        b"hello\r\nFrom here on it is a new piece\r\nmore text\r\n"
        b"From b@example.com Mon Jan  5 11:00:00 2026\nFrom: b@example.com\nSubject: two\n\n>From the start\n"
        b"From MAILER-DAEMON Mon Jan  5 12:00:00 2026\n"
    )
    df = spark.createDataFrame([("/x.mbox", archive)], "path string, content binary")
    got = archives.mbox_messages(df).orderBy("msg_index").collect()
    assert [(r.msg_index, r.sender, r.subject) for r in got] == [
        (0, "a@example.com", "one"), (1, "", None), (2, "b@example.com", "two"), (3, "", None)]
    assert got[2].body_text == ">From the start"


@pytest.mark.parametrize("size", [1, 3, 40, 5000])
def test_pieces_do_not_depend_on_where_blocks_end(spark, size):
    # Made-up archives: one without a first separator, one in CRLF with a copy, one long message, and blanks.
    first = b"Subject: no envelope\n\nhello\nFrom b Mon Jan 5\nSubject: \xc3\xa9\xff\n\nFrom\n\n From x\nFrom "
    copy = b"From a Mon Jan 5\r\nSubject: one\r\n\r\nhi\r\n"
    archives_bytes = {"/a": first, "/b": copy + b"\n" + copy + b"\n" + copy, "/c": b"From c\n\n" + b"long " * 60, "/d": b"\n \n"}
    rows, block_id = [], 7_000_000_000_000_000_000
    for path, content in archives_bytes.items():
        for start in range(0, len(content), size):
            rows.append((block_id, path, content[start:start + size]))
            block_id += 1 + start % 3
    blocks = spark.createDataFrame(rows, "block_id long, path string, content binary").repartition(3)
    want = {(path, i, piece) for path, content in archives_bytes.items() for i, piece in enumerate(_py_pieces(content))}
    for stretch in (8, None):
        got = [(r.path, r.msg_index, bytes(r.content)) for r in archives.block_pieces(blocks, stretch).collect()]
        assert len(got) == len(want) and set(got) == want


def test_archives_in_blocks_give_the_same_messages_as_whole_ones(spark, odd, tmp_path, monkeypatch):
    whole = pq.read_table(f"{odd}/mbox_archives.parquet").to_pylist()
    rows = [(r["path"], r["content"][start:start + size]) for i, r in enumerate(whole) for size in (700 + 311 * i,) for start in range(0, len(r["content"]), size)]
    blocks = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "block_id long, path string, content binary")
    blocks.write.parquet(str(tmp_path / "mbox_blocks.parquet"))
    monkeypatch.setattr(archives, "STRETCH_BYTES", 20_000)
    by_place = lambda df: sorted(map(tuple, df.collect()), key=lambda r: r[:2])
    assert by_place(archives.ingest_large_mbox_messages(spark, str(tmp_path))) == by_place(archives.ingest_mbox_messages(spark, odd))


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_ingest_moves_no_raw_mail(spark, odd, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(dedupe, "BROADCAST_KEYS", limit)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = spark.read.parquet(f"{odd}/eml_files.parquet").select("path", "content")
        table = str(tmp_path / "table")
        files.limit(5).select("path").write.parquet(table)
        new = dedupe.parsed_if_new(files, "path", table, archives.parse_files)
        plan = spark._jvm.PythonSQLUtils.explainString(new._jdf.queryExecution(), "formatted")
        moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert all("content#" not in columns for columns in moved)
        assert new.count() == files.count() - 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
