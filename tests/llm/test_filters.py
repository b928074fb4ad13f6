"""Quality rules, line deduplication, mixing and vector search against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from baitscan.llm.line_dedup import document_line_dedup, drop_repeated_lines
from baitscan.llm.mixing import mix_sources
from baitscan.llm.quality import document_quality, good_documents, quality
from baitscan.llm.search import Tree, top_inner_products

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = np.array(list("etaoinshrdlu"))
# Made up for the tests: words of random letters stand for prose.
ODD = [None, "", "\n\n", "   ", "one two three\x1cfour", "a a a a a a a a a a a a", "# * $ % & | < > x y z w"]


def prose(rng, n: int, power: int = 3) -> str:
    vocabulary = ["".join(rng.choice(LETTERS, rng.integers(2, 9))) for _ in range(9000)]
    return " ".join(vocabulary[int(9000 * x**power)] for x in rng.random(n))


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {window for window, n in Counter(windows).items() if n > 1}
    repeated = len({i + j for i, window in enumerate(windows) if window in often for j in range(5)})
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated,
        len(words) < 10 or 100 * repeated > 20 * len(words),
    )


def test_quality_measures_and_verdicts(spark):
    noise = "".join(map(chr, np.random.default_rng(1).integers(33, 127, 30000)))
    noisy = " ".join(noise[i : i + 20] for i in range(0, 30000, 20))
    marked = " ".join(f"{word}{'*#$%'[i % 4] * 3}" for i, word in enumerate(prose(np.random.default_rng(2), 2000).split()))
    texts = [*ODD, "x\ny\nx\n \n \n", noisy, marked]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("doc_id", quality(F.col("text")).alias("q")).collect()
    got = {row.doc_id: row.q for row in rows}
    for i, text in enumerate(texts):
        assert tuple(got[i])[:6] == plain_measures(text), text
    assert [(got[i].base_failed, got[i].kept) for i in (len(texts) - 2, len(texts) - 1)] == [(False, False)] * 2


def test_long_prose_is_judged_as_its_parts_are(spark):
    long = prose(np.random.default_rng(6), 180_000, power=4)
    noise = "".join(map(chr, np.random.default_rng(7).integers(33, 127, 400_000)))
    texts = [long[:100_000], long, long[:100_000] + " " + noise, long[:150_000] + " same words again" * 2000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [row.kept for row in frame.select("doc_id", quality(F.col("text")).getField("kept").alias("kept")).orderBy("doc_id").collect()] == [True, True, False, False]


def test_bands_keep_the_documents_labelled_good(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in document_quality(spark, sf001).where("NOT base_failed").collect() if r.doc_id in labels]
    good, bad = ([kept for label, kept in judged if label == wanted] for wanted in (1, 0))
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.6 * len(bad)


def test_noise_fails_a_text_wherever_it_stands(spark, sf001):
    # The noise is made up for this test.
    good = spark.read.parquet(f"{sf001}/documents.parquet").where("length(text) BETWEEN 800 AND 3000 AND lang = 'en'").select("doc_id", "text")
    texts = [row.text for row in good.join(document_quality(spark, sf001).where("kept"), "doc_id").orderBy("doc_id").limit(60).collect()]
    joined = [" ".join(texts[i : i + 6]) for i in range(0, 60, 6)]
    noise = "".join(random.Random(7).choices(string.printable[:94], k=3900))
    kept = lambda rows: [row.kept for row in spark.createDataFrame(rows, "text string").select(quality(F.col("text")).getField("kept").alias("kept")).collect()]
    clean = [text for text, good in zip(joined, kept([(text,) for text in joined])) if good]
    assert len(clean) >= 5
    assert not any(kept([(text[:at] + " " + noise + " " + text[at:],) for text in clean for at in (0, len(text) // 2, len(text))]))


def test_good_documents_keep_their_columns(spark):
    rows = [(1, prose(np.random.default_rng(2), 12), "x"), (2, "short", None), (None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert [tuple(r) for r in good_documents(frame).collect()] == rows[:1]


def test_document_quality_of_the_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:7] for r in document_quality(spark, sf0001).collect()}
    assert got == {doc_id: plain_measures(text) for doc_id, text in texts.items()}


def plain_line_dedup(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    result = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        stay = [line for line in lines if len(holders.get(key(line), ())) < 2 or min(holders[key(line)]) == doc_id]
        result[doc_id] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return result


def test_repeated_lines_stay_in_their_first_document_only(spark):
    texts = {
        1: "A shared LINE here\nown line of one\nshort\nown line of one", 2: "\ta shared line HERE \r\nshort\n\nown line of two", 3: "a shared line here", 4: None, 5: "",
        6: "ÀÉ shared line", 7: "àé shared line", 8: " a shared line here", 9: "ééééé", 10: "ééééé", 11: "éééééééééé\nx", 12: "x\nÉÉÉÉÉÉÉÉÉÉ\néééééééééé",
    }
    frame = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, n_lines int")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(frame).collect()}
    assert got == plain_line_dedup(texts)
    assert drop_repeated_lines(frame.limit(0)).collect() == []
    twice = drop_repeated_lines(spark.createDataFrame([(1, texts[1]), (1, texts[1]), (None, texts[1])], "doc_id long, text string"))
    assert {r.n_dropped for r in twice.collect()} == {0}


def test_line_dedup_of_the_table(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in document_line_dedup(spark, sf0001).collect()}
    want = {k: (n, dropped, hashlib.sha256(text.encode()).hexdigest()) for k, (n, dropped, text) in plain_line_dedup(texts).items()}
    assert got == want and any(n for _, n, _ in got.values())


def plain_targets(sizes: dict, weights=(5, 2, 1), budget=1.5, most=2) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    total, full = budget * sum(sizes.values()), {}
    while True:
        rest = {name: w for name, w in weight.items() if name not in full}
        level = (total - sum(full.values())) / sum(rest.values()) if rest else 0
        over = {name: most * sizes[name] for name, w in rest.items() if w * level > most * sizes[name]}
        if not over:
            return full | {name: w * level for name, w in rest.items()}
        full |= over


def test_mix_gives_each_source_its_target(spark):
    rng = np.random.default_rng(3)
    # One source holds most rows, one has a single long document, one has no words.
    sources = ["b"] * 300 + ["a"] * 20 + [None] * 30 + ["é", "z", "z"] + ["c"] * 10 + ["empty"] * 2
    texts = ["w " * int(n) for n in rng.integers(0, 60, len(sources))]
    texts[350], texts[-1], texts[-2], texts[0] = "long\t" * 5000, None, " ", None
    frame = spark.createDataFrame([(i, t, s, "clash") for i, (t, s) in enumerate(zip(texts, sources))], "doc_id long, text string, source string, size string")
    got = mix_sources(frame).collect()
    words = [len(WORD.findall(t or "")) for t in texts]
    totals = defaultdict(int)
    for source, n in zip(sources, words):
        totals[source] += n
    targets, taken = plain_targets(totals), defaultdict(int)
    assert sorted(r.doc_id for r in got) == list(range(len(sources)))
    for row in got:
        assert row.size == words[row.doc_id] and row.source_size == totals[row.source] and 0 <= row.taken <= 2 * row.size
        assert abs(row.target - targets[row.source]) < 1e-6
        taken[row.source] += row.taken
    assert all(abs(taken[source] - targets[source]) <= 0.5 for source in totals)
    assert mix_sources(frame.repartition(7)).collect() == got
    assert mix_sources(frame.limit(0)).collect() == []


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    points = np.floor(rng.normal(size=(700, 8)) * 20)
    points[100:140] = points[0]  # equal scores
    rows = [(i, [float(x) for x in point]) for i, point in enumerate(points)]
    frame = spark.createDataFrame(rows, "vec_id long, point array<double>").repartition(3)
    got = top_inner_products(frame, frame.where("vec_id % 50 = 0")).collect()
    want = []
    for query in range(0, 700, 50):
        scores = sorted((-int(points[query] @ points[i]), i) for i in range(700) if i != query)[:5]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)]
    assert sorted(map(tuple, got)) == want
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0, 5.0]), (2, [])], "vec_id long, point array<double>")
    assert sorted(map(tuple, top_inner_products(few, few.where("vec_id = 0")).collect())) == [(0, 1, 1, 2), (0, 2, 2, 0)]
    assert top_inner_products(few.limit(0), few.limit(0)).collect() == []


def test_the_kth_score_of_one_tree_spares_leaves_of_the_next():
    rng = np.random.default_rng(8)
    # Made-up vectors: those of the second tree score lower.
    near, far = (Tree(np.arange(4096) + shift, np.floor(rng.normal(size=(4096, 4)) * scale), leaf_rows=32) for shift, scale in ((0, 300), (5000, 100)))
    for query in np.floor(rng.normal(size=(20, 4)) * 100):
        best = near.search(-1, query, near.bounds(query[None])[0], 5)
        alone = far.search(-1, query, far.bounds(query[None])[0], 5)
        visited = far.visited
        after = far.search(-1, query, far.bounds(query[None])[0], 5, known=best[-1][0])
        assert far.visited - visited < visited
        assert sorted(best + after)[:5] == sorted(best + alone)[:5]
        far.visited = 0
