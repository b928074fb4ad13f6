"""Spelling variants, against a comparison of all pairs of words."""

from __future__ import annotations

from os.path import commonprefix

from hypothesis import given, settings
from hypothesis import strategies as st

from baitscan.llm import spelling
from baitscan.llm.spelling import one_edit_pairs, spelling_variants


def one_edit(one: str, other: str) -> bool:
    longer, shorter = sorted((one, other), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(one, other)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abc", max_size=6), min_size=1, max_size=40), st.integers(0, 3), st.integers(1, 7))
def test_composition_accepts_the_pairs_one_edit_apart(words, first, last):
    words = sorted(words)
    pairs = [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit(a, b) and first <= len(commonprefix([a, b])) < last]
    assert sorted(tuple(sorted(pair)) for pair in one_edit_pairs(words, first, last)) == pairs


# Made-up words and how often each occurs.
COUNTS = {
    "northern": 200, "norther": 30, "northen": 5, "nothern": 40, "nothen": 5, "northerns": 4, "southern": 60, "sauthern": 12, "sauthen": 5,
    "aaaaaa": 100, "aaaaaaa": 20, "aaaaaaaa": 5, "áaaaaa": 20, "éaaaaa": 20, "letter": 25, "letters": 25, "better": 5, "short": 99, "x" * 3000: 25, "x" * 3001: 5,
}


def expected(counts: dict[str, int]) -> set[tuple]:
    counts = {word: n for word, n in counts.items() if n >= 5 and len(word) >= 6}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = [(i, f"{word.upper() if i % 2 and word.isascii() else word}, ", "x") for word, n in COUNTS.items() for i in range(n)]
    rows += [(1, None, "x"), (None, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, word string")
    assert set(map(tuple, spelling_variants(documents).collect())) == expected(COUNTS)
    # Partitions of more than 20 words are halved again.
    monkeypatch.setattr(spelling, "CROWDED", 20)
    words = {f"{a}{b}rrrr": 5 + 30 * (a == b) for a in "abcdefg" for b in "abcdefg"}
    documents = spark.createDataFrame([(1, f"{word} " * n) for word, n in words.items()], "doc_id long, text string")
    assert set(map(tuple, spelling_variants(documents).collect())) == expected(words)
    assert spelling_variants(documents.limit(0)).collect() == []
