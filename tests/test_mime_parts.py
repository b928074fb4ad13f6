"""Mail is parsed a few messages at a time."""

from __future__ import annotations

import pyarrow as pa

from baitscan.sources import mime


def test_parts_are_small_and_keep_all_rows_in_order():
    raws = [b"x" * 10_000] * 900 + [None, b"", b"y" * (3 * mime.BYTES_AT_ONCE), b"z"]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(raws))), "raw": pa.array(raws, pa.binary())})
    parts = list(mime._small_parts(batch, "raw"))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    sizes = [sum(len(raw or b"") for raw in part["raw"].to_pylist()) for part in parts]
    assert all(size <= mime.BYTES_AT_ONCE or len(part) == 1 for size, part in zip(sizes, parts))
    assert [len(part) for part in mime._small_parts(batch.slice(0, 0), "raw")] == [0]


def test_workers_get_small_batches_of_mail(spark):
    before = spark.conf.get(mime.BATCH_SETTING)
    try:
        spark.conf.set(mime.BATCH_SETTING, "10000")
        mail = spark.range(3).selectExpr("id", "CAST(concat('Subject: ', id, '\n\nText') AS BINARY) AS raw")
        assert [row.subject for row in mime.parse_mail(mail).orderBy("id").collect()] == ["0", "1", "2"]
        assert int(spark.conf.get(mime.BATCH_SETTING)) <= 500
    finally:
        spark.conf.set(mime.BATCH_SETTING, before)
