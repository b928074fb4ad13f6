"""The stages one after the other, on the smallest tables and on odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of tokenizer files")


def test_stages_keep_the_documents_columns_and_only_remove_what_they_reject(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        rows = docs.collect()
        assert docs.columns == columns and rows
        assert all(r.n_chars == len(r.text) and set(r.text.split("\n")) <= set(texts[r.doc_id].split("\n")) for r in rows)
        if name != "source_mix":
            assert len({r.doc_id for r in rows}) == len(rows)
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in rows}


def test_stages_accept_odd_and_missing_rows(spark):
    text = "Plain words of a short text that a reader would call prose, long enough to pass, with no word said again."
    rows = [(1, text, "en", "a", 0, "x"), (1, text, "en", "a", 0, "x"), (None, text + " And more.", None, None, None, None), (2, None, None, None, None, None), (3, "", "", "", 0, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame.limit(0), "").collect() == [], name
        result = stage(spark, frame, "")
        assert name == "packing" or result.columns == frame.columns
        assert result.count() > 0, name
