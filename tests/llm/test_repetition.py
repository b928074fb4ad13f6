"""Repetitions in texts, against their definition applied word by word."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from baitscan.llm.repetition import collapse_repetitions, lyndon_lengths, repetition_report, runs_of, text_runs


def longest_lyndon(items: list) -> list[int]:
    """A Lyndon word is smaller than every proper end of itself."""
    lyndon = lambda word: all(word < word[k:] for k in range(1, len(word)))
    return [max(e - i for e in range(i + 1, len(items) + 1) if lyndon(items[i:e])) for i in range(len(items))]


def all_runs(items: list) -> list[tuple[int, int, int]]:
    smallest = {}
    for period in range(1, len(items)):
        same = [items[i] == items[i + period] for i in range(len(items) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i + period - start
                if length >= 2 * period:
                    smallest.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in smallest.items() if length >= max(6, 4 * period))


PERIODIC = st.builds(lambda before, root, times, after: before + root * times + after, *(st.lists(st.integers(0, 2), max_size=5) for _ in range(2)), st.integers(0, 6), st.lists(st.integers(0, 2), max_size=5))


@settings(max_examples=400, deadline=None)
@given(PERIODIC)
def test_repetitions_equal_their_definition(items):
    ranks = [sorted(set(items)).index(item) for item in items]
    assert lyndon_lengths(ranks) == longest_lyndon(ranks)
    assert runs_of(items) == text_runs([b"%d" % item for item in items]) == all_runs(items)


def test_long_texts_take_linear_time():
    words = [b"%d" % (i % 1000) for i in range(200_000)]
    assert text_runs(words) == [(0, 200_000, 1000)]
    assert text_runs([b"a"] * 200_000) == [(0, 200_000, 1)]


def test_odd_rows_and_other_columns(spark):
    # The texts are made up for this test.
    rows = [
        (1, "so so so so so so it goes", "x", 0),
        (1, "so so so so so so it goes", "x", 0),
        (2, None, None, 1),
        (3, " \t\n", "x", 2),
        (None, "a b\na b a\tb a  b a c", "x", 3),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in collapse_repetitions(documents).collect()]
    kept = (1, [(0, 6, 1)], "so it goes")
    assert sorted(found, key=repr) == sorted([kept, kept, (2, [], ""), (3, [], ""), (None, [(0, 9, 2)], "a b c")], key=repr)
    report = {row.doc_id: row for row in repetition_report(documents).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(report[None]) == (None, 1, 0, 9, 2, 4500, digest("0,9,2\n"), digest("a b c"))
    assert tuple(report[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert repetition_report(documents.limit(0)).collect() == []


def test_the_first_longest_repetition_is_reported(spark):
    text = "a a a a a a x b b b b b b b y c c c c c c c"
    row = repetition_report(spark.createDataFrame([(1, text)], "doc_id int, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 7, 7, 1)
