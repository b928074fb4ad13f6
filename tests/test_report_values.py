"""Report jobs against plain Python over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from baitscan.plans import  labeled

KEYS = ("claimed_identity", "requested_action", "urgency_signals", "authority_signals", "payload_targets")


def rows(df) -> set[tuple]:
    collected = [tuple(row) for row in df.collect()]
    assert len(collected) == len(set(collected))
    return set(collected)


def chosen_replies(data_dir: str) -> dict[int, str | None]:
    chosen: dict[int, str | None] = {}
    for row in sorted(pq.read_table(f"{data_dir}/model_responses.parquet").to_pylist(), key=lambda row: row["attempt"]):
        if chosen.get(row["mail_id"]) is None:
            chosen[row["mail_id"]] = row["response"]
    return chosen


def metrics(pairs: list[tuple[int, int]]) -> tuple:
    count = Counter(pairs)
    tp, fp, fn, tn = (count[pair] for pair in ((1, 1), (0, 1), (1, 0), (0, 0)))
    ratio = lambda part, whole: part / whole if whole else 0.0
    return ratio(tp, tp + fp), ratio(tp, tp + fn), ratio(2 * tp, 2 * tp + fp + fn), len(pairs), tp, fp, fn, tn


def test_classifier_reports_follow_its_coefficients(spark, sf001):
    weights = {row.term: row.coefficient for row in labeled.train_classifier(spark, sf001).collect()}
    intercept = weights.pop(None)
    terms = sorted(weights)
    vectors = {row.sample_id: (row.term_indices, row["values"]) for row in labeled.tfidf_features(spark, sf001).collect()}
    tests = {row["sample_id"]: row for row in pq.read_table(f"{sf001}/labeled_mail.parquet").to_pylist() if row["dataset"] == "test"}
    chance = {i: 1 / (1 + math.exp(-intercept - sum(weights[terms[at]] * value for at, value in zip(*vectors[i])))) for i in tests}
    got = {row.sample_id: row for row in labeled.predict_phishing(spark, sf001).collect()}
    assert {i: row.probability for i, row in got.items()} == pytest.approx(chance)
    assert {i: row.predicted for i, row in got.items()} == {i: int(p > 0.5) for i, p in chance.items()}

    ranked = {}
    for sign, direction in ((-1, "phishing"), (1, "not_phishing")):
        extreme = sorted(weights, key=lambda term: (sign * weights[term], term))[:20]
        for rank, term in enumerate(sorted(extreme, key=lambda term: (-abs(weights[term]), term)), 1):
            ranked[direction, rank] = (term, weights[term])
    assert {(row.direction, row.rank): (row.term, row.coefficient) for row in labeled.top_phishing_terms(spark, sf001).collect()} == ranked

    rules = {row.sample_id: row.predicted for row in labeled.evaluate_rules(spark, sf001).collect()}
    want = {("classifier", None): metrics([(row["label"], int(chance[i] > 0.5)) for i, row in tests.items()]), ("rules", None): metrics([(row["label"], rules[i]) for i, row in tests.items()])}
    for subtype in {row["subtype"] for row in tests.values()} - {None}:
        pairs = [(row["label"], rules[i]) for i, row in tests.items() if row["subtype"] == subtype]
        if len({label for label, _ in pairs}) == 2:
            want["rules", subtype] = metrics(pairs)
    got = {(row.detector, row.subtype): tuple(row)[2:] for row in labeled.evaluate_detectors(spark, sf001).collect()}
    assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key]) for key in want)


def test_exported_and_split_corpora(spark, sf0001, tmp_path):
    corpus = pq.read_table(f"{sf0001}/labeled_mail.parquet").to_pylist()
    exported = Counter(map(tuple, labeled.export_labeled_splits(spark, sf0001, str(tmp_path / "splits")).collect()))
    assert exported == Counter((row["dataset"], row["text"], row["label"], row["subtype"]) for row in corpus)

    row = labeled.train_baseline_classifier(spark, sf0001, str(tmp_path / "baseline")).first()
    assert (row.n_train, row.n_test) == (len(corpus) - math.ceil(0.3 * len(corpus)), math.ceil(0.3 * len(corpus)))
    written = [labeled.read_labeled_csv(spark, str(tmp_path / "baseline" / name)).count() for name in ("train", "test")]
    assert written == [row.n_train, row.n_test] and np.all([0 <= row[name] <= 1 for name in ("precision", "recall", "f1")])
