"""Near-duplicate classes against all pairs."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from baitscan.llm.near_duplicates import document_classes, near_duplicate_classes


def plain_components(nodes, links) -> dict:
    low = {node: node for node in nodes}

    def root(node):
        while low[node] != node:
            node = low[node]
        return node

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        low[b] = a
    return {node: root(node) for node in nodes}


def words_of(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def share_of_words(one: str, other: str) -> float:
    """The words in five-word passages of both texts, as a share of all their words."""
    texts = [text.encode().lower().split() for text in (one, other)]
    passages = [[tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] for words in texts]
    both = set(passages[0]) & set(passages[1])
    shared = min(len({at for i, passage in enumerate(own) if passage in both for at in range(i, i + len(passage))}) for own in passages)
    return shared / (len(texts[0]) + len(texts[1]) - shared)


def test_classes_link_what_all_pairs_link(spark):
    rng = np.random.default_rng(8)
    texts = []
    for size in (30, 12, 5, 1, 1, 1):  # groups of copies with a few words changed
        origin = [f"w{i}" for i in rng.integers(0, 3000, 300)]
        for _ in range(size):
            copy = list(origin)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = f"x{rng.integers(1 << 30)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), "too short", "too short", "Too Short", "", None, " ", "one two three four five six"]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()}
    sets, links = [words_of(t or "") for t in texts], []
    for a, b in combinations(range(len(texts)), 2):
        union = len(sets[a] | sets[b])
        if (texts[a] or "") == (texts[b] or "") or union and len(sets[a] & sets[b]) >= 0.8 * union:
            links.append((a, b))
    want = plain_components(range(len(texts)), links)
    assert got == want
    assert near_duplicate_classes(frame.limit(0)).collect() == []
    odd = [(None, texts[0]), (3, texts[0]), (3, texts[0]), (None, "nobody else has this")]
    assert sorted((str(r.doc_id), r.class_id) for r in near_duplicate_classes(spark.createDataFrame(odd, "doc_id long, text string")).collect() if r.class_id) == [("3", 3), ("3", 3), ("None", 3)]


def test_near_copies_among_many_texts_with_one_long_passage(spark):
    rng = np.random.default_rng(5)
    new_words = lambda n: [f"w{i}" for i in rng.integers(0, 1 << 40, n)]
    passage, texts = new_words(320), []
    for _ in range(500):  # pairs that share two thirds of their own words, too
        both = new_words(56)
        texts += [" ".join(passage + both + new_words(24)) for _ in range(2)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()} == {i: i - i % 2 for i in range(1000)}


def test_groups_of_similar_texts_among_many_with_one_long_passage(spark):
    rng = np.random.default_rng(6)
    new_words = lambda n: [f"w{i}" for i in rng.integers(0, 1 << 40, n)]
    passage, texts, size = new_words(320), [], 50
    for _ in range(20):  # too many share a group's words for all of them to meet
        group = new_words(56)
        texts += [" ".join(passage + group + new_words(24)) for _ in range(size)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()} == {i: i - i % size for i in range(len(texts))}


def test_copies_with_scattered_changes_in_a_large_group(spark):
    rng = np.random.default_rng(7)
    new_words = lambda n: [f"w{i}" for i in rng.integers(0, 1 << 40, n)]
    origin = new_words(200)
    texts = [" ".join(origin)]
    for _ in range(119):  # one word in 25 differs from the origin, so a fifth of the shingles
        copy = list(origin)
        for at in rng.choice(len(copy), 8, replace=False):
            copy[at] = new_words(1)[0]
        texts.append(" ".join(copy))
    texts += [" ".join(new_words(200)) for _ in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(frame).collect()} == {i: 0 if i < 120 else i for i in range(150)}


def test_planted_copies_of_the_table(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = {r.doc_id: r.class_id for r in document_classes(spark, sf001).collect()}
    holders, sets = defaultdict(set), {doc_id: words_of(text) for doc_id, text in texts.items()}
    for doc_id, found in sets.items():
        for shingle in found:
            holders[shingle].add(doc_id)
    pairs = {pair for docs in holders.values() if len(docs) <= 40 for pair in combinations(sorted(docs), 2)}
    clear = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.85 * len(sets[a] | sets[b])]
    assert clear and all(got[a] == got[b] for a, b in clear)
    shares = {(a, b): share_of_words(texts[a], texts[b]) for a, b in pairs if len(sets[a] & sets[b]) >= 0.2 * len(sets[a] | sets[b])}
    assert all(got[a] == got[b] for (a, b), share in shares.items() if share >= 0.95)
    least = plain_components(texts, [pair for pair, share in shares.items() if share >= 0.8])
    assert all(least[doc_id] == least[class_id] for doc_id, class_id in got.items())
