"""TF-IDF vocabulary and features against plain Python; the fit is the stated minimum."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.functions import vector_to_array

from baitscan.operators import classifier as C
from baitscan.plans import labeled



def _tokens(text):
    return [t for t in re.findall(r"(?:[^\W]|_){2,}", text.lower())]


@pytest.fixture(scope="module")
def corpus_rows(sf001):
    return pq.read_table(f"{sf001}/labeled_mail.parquet").to_pylist()


def test_vocabulary_matches_counts(spark, sf001, corpus_rows):
    train = [r for r in corpus_rows if r["dataset"] == "train"]
    total, docs = Counter(), Counter()
    for r in train:
        toks = _tokens(r["text"])
        total.update(toks)
        docs.update(set(toks))
    top = sorted(total, key=lambda t: (-total[t], t))[:1000]
    got = {r.term: r for r in labeled.tfidf_vocabulary(spark, sf001).collect()}
    assert set(got) == set(top)
    for i, term in enumerate(sorted(top)):
        g = got[term]
        assert g.term_index == i
        assert (g.total_count, g.doc_freq) == (total[term], docs[term])
        assert g.idf == pytest.approx(math.log((1 + len(train)) / (1 + docs[term])) + 1)


def test_features_are_unit_tfidf(spark, sf001, corpus_rows):
    vocab = {r.term: r for r in labeled.tfidf_vocabulary(spark, sf001).collect()}
    got = {r.sample_id: r for r in labeled.tfidf_features(spark, sf001).collect()}
    assert len(got) == len(corpus_rows)
    for r in corpus_rows:
        counts = Counter(t for t in _tokens(r["text"]) if t in vocab)
        vec = {vocab[t].term_index: c * vocab[t].idf for t, c in counts.items()}
        norm = math.sqrt(sum(v * v for v in vec.values()))
        g = got[r["sample_id"]]
        assert g.term_indices == sorted(vec)
        assert g.values == pytest.approx([vec[i] / norm for i in sorted(vec)])


def test_fit_is_the_regularised_minimum(spark, sf001):
    train = labeled._train_rows(spark, sf001).select("text", "label")
    model, _ = C.fit_classifier(spark, train)
    rows = model.transform(C.with_tokens(train)).select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([r.x for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    lr = model.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    p = 1.0 / (1.0 + np.exp(-(x @ w + b)))
    # gradient of 0.5 |w|^2 + sum log-loss; the Hessian is at least the identity,
    # so |w - w*| <= |gradient|
    assert np.abs(w + x.T @ (p - y)).max() < 1e-4
    assert abs(np.sum(p - y)) < 1e-3


def test_evaluation_falls_back_to_a_seeded_sample(spark, sf001, tmp_path):
    import pyarrow as pa

    table = pq.read_table(f"{sf001}/labeled_mail.parquet")
    table = table.set_column(table.schema.get_field_index("dataset"), "dataset",
                             pa.array(["test"] * table.num_rows))
    pq.write_table(table, f"{tmp_path}/labeled_mail.parquet")
    row = labeled.evaluate_classifier(spark, str(tmp_path)).collect()[0]
    assert row.fallback is True
    assert row.support == table.num_rows - round(0.7 * table.num_rows)
    assert 0.0 <= row.f1 <= 1.0


def test_saved_model_is_reused_for_the_same_rows(spark, sf001):
    model_a, _, path_a = labeled.fitted(spark, sf001)
    model_b, vocab, path_b = labeled.fitted(spark, sf001)
    assert path_a == path_b
    assert list(model_b.stages[-1].coefficients) == list(model_a.stages[-1].coefficients)
    assert vocab.count() == len(model_b.stages[0].vocabulary)
