"""Labeled CSV round trips, odd rows included."""

from __future__ import annotations

import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from baitscan.sources.labeled import read_labeled_csv, write_labeled_csv

# Odd but made-up corpus rows: blanks, quotes, commas, line breaks, non-ASCII.
ODD = [
    ("", 1, None), ("  lead and trail  ", 0, "bec "), ("a,b", 1, ""), ('say "hi"', 0, "x"),
    ("line1\nline2", 1, "y"), ("cr\ronly", 0, None), ("tab\there", 1, "z"), ("été ünï 日本", 0, "n"),
    ("\r\n", 1, None), (" ", 0, " "), ('"', 1, None), ("trail\n", 0, "Newsletter"),
]


def test_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(ODD, "text string, label int, subtype string")
    path = os.path.join(scratch, "corpus")
    write_labeled_csv(df, path)
    back = read_labeled_csv(spark, path)
    assert back.schema.simpleString() == "struct<text:string,label:int,subtype:string>"
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ODD, key=repr)


def test_file_without_subtype(spark, scratch):
    path = os.path.join(scratch, "two.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('text,label\n"hello, there",1\nplain,0\n')
    rows = sorted(map(tuple, read_labeled_csv(spark, path).collect()))
    assert rows == [("hello, there", 1, None), ("plain", 0, None)]


ODD_CHARS = st.sampled_from(list('ab ,"\n\r\t\'é日;') + ["  ", '""', "\r\n"])
TEXTS = st.lists(ODD_CHARS, max_size=12).map("".join)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXTS, st.integers(0, 1), st.one_of(st.none(), TEXTS)), min_size=1, max_size=20))
def test_generated_rows_round_trip(spark, scratch, rows):
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_labeled_csv(spark.createDataFrame(rows, "text string, label int, subtype string"), path)
    back = sorted(map(tuple, read_labeled_csv(spark, path).collect()), key=repr)
    assert back == sorted(rows, key=repr)
