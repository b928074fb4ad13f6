"""What labeled rows say about detectors: intervals of their metrics, probabilities of scores, better weights.

Each function first counts the rows in Spark by the few ways in which they can
differ.  What follows works on those counts alone, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baitscan import config
from baitscan.operators.weights import pattern_bits

RESAMPLES = 20_000
METRICS = ("precision", "recall", "f1")


def _ratio(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.divide(part, whole, out=np.zeros(np.shape(whole)), where=np.asarray(whole) != 0)


def _metrics(tp: np.ndarray, fp: np.ndarray, fn: np.ndarray) -> np.ndarray:
    return np.stack([_ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)], -1)


def difference_intervals(judged: DataFrame, one: str, other: str, label: str = "label", seed: int = config.DEFAULT_SEED, resamples: int = RESAMPLES) -> DataFrame:
    """Estimates and 95% intervals of two detectors' metrics and of their differences.

    ``judged`` has the label and each detector's verdict, 1 or 0, in a column named
    after it.  A resample counts every row k times, with k from a Poisson
    distribution of mean 1.  Rows with equal label and verdicts can be drawn
    together, because the sum of their counts is Poisson distributed too, with
    their number as mean; so the rows are read once, however many resamples there
    are.  Equal rows and seed give equal intervals.
    """
    kinds = [(y, a, b) for y in (0, 1) for a in (0, 1) for b in (0, 1)]
    counted = {tuple(row)[:3]: row.n for row in judged.groupBy((F.col(label) == 1).cast("int"), one, other).agg(F.count("*").alias("n")).collect()}
    counts = np.array([counted.get(kind, 0) for kind in kinds])

    def values(times: np.ndarray) -> np.ndarray:
        def total(wanted: Callable[[int, int], bool], detector: int) -> np.ndarray:
            return times[..., [wanted(kind[0], kind[detector]) for kind in kinds]].sum(-1).astype(float)

        both = [_metrics(*(total(lambda y, p, pair=pair: (y, p) == pair, detector) for pair in ((1, 1), (0, 1), (1, 0)))) for detector in (1, 2)]
        return np.stack([*both, both[0] - both[1]], -2)

    estimates = values(counts)
    drawn = values(np.random.default_rng(seed).poisson(counts, (resamples, len(kinds))))
    low, high = np.quantile(drawn, (0.025, 0.975), axis=0, method="inverted_cdf")
    rows = [
        (detector, metric, *(float(x[i, j]) for x in (estimates, low, high)))
        for i, detector in enumerate((one, other, "difference"))
        for j, metric in enumerate(METRICS)
    ]
    return judged.sparkSession.createDataFrame(rows, "detector string, metric string, estimate double, low double, high double")


def fit_calibration(judged: DataFrame, score: str = "total_score", label: str = "label") -> IsotonicRegressionModel | None:
    """The function from score to probability that never falls and has the least squared error, or None without rows."""
    scores = judged.groupBy(F.col(score).cast("double").alias("score")).agg(F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("n"))
    if scores.isEmpty():
        return None
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="n", predictionCol="probability").fit(scores)


def with_probability(scored: DataFrame, calibration: IsotonicRegressionModel | None, score: str = "total_score") -> DataFrame:
    """Add ``probability``: linear between the scores that were fitted, level beyond them, null without a calibration."""
    if calibration is None:
        return scored.withColumn("probability", F.lit(None).cast("double"))
    return calibration.transform(scored.withColumn("score", F.col(score).cast("double"))).drop("score")


def tuned_weights(
    flagged: DataFrame, defaults: Mapping[str, int] = config.DEFAULT_WEIGHTS, choices: Sequence[int] = tuple(range(0, 45, 5)), cutoff: int = 50
) -> list[tuple[str, dict[str, int], float, float]]:
    """The default and the tuned profile: name, weights, F1 on the training rows and on the test rows.

    ``flagged`` has dataset, label and a boolean column per factor.  A text counts
    as phishing where the weights of its factors add up to more than ``cutoff``.
    All combinations of ``choices`` are tried on the training rows; of equally good
    ones the nearest to the defaults wins, then the one with the smaller weight
    where they first differ.
    """
    factors = config.FACTOR_NAMES
    pattern = pattern_bits({name: F.col(name) for name in factors}).alias("pattern")
    rows = flagged.groupBy("dataset", (F.col("label") == 1).cast("int").alias("y"), pattern).agg(F.count("*").alias("n")).collect()
    counts = np.zeros((2, 2, 1 << len(factors)))
    for row in rows:
        if row.dataset in ("train", "test"):
            counts[int(row.dataset == "test"), row.y, row.pattern] += row.n
    fired = np.array([[pattern >> i & 1 for pattern in range(1 << len(factors))] for i in range(len(factors))])

    def f1(weights: np.ndarray) -> np.ndarray:
        """Per row of weights the F1 on the training rows and on the test rows."""
        positive = (weights @ fired > cutoff).astype(float)
        tp, fp = (positive @ counts[:, y].T for y in (1, 0))
        return _metrics(tp, fp, counts[:, 1].sum(-1) - tp)[..., 2]

    standard = np.array([defaults[name] for name in factors])
    candidates = np.array(list(product(choices, repeat=len(factors))))  # in the order that decides between equals
    train = f1(candidates)[:, 0]
    away = np.abs(candidates - standard).sum(1)
    best = candidates[np.lexsort((away, -train))[0]]
    profiles = (("default", standard), ("tuned", best))
    return [(name, dict(zip(factors, map(int, weights))), *map(float, f1(weights[None])[0])) for name, weights in profiles]
