"""Detection quality: confusion counts and precision, recall and F1 of the phishing class.

All metrics come from one aggregate of four conditional counts, combined
map-side, so only a handful of numbers per group cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("precision", "recall", "f1", "support", "tp", "fp", "fn", "tn")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: Column | str = "label", predicted: Column | str = "predicted") -> list[Column]:
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(predicted) if isinstance(predicted, str) else predicted
    return [
        F.count(F.lit(1)).alias("support"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
        F.count_if((y != 1) & (p != 1)).alias("tn"),
    ]


def metric_columns(tp: Column | str = "tp", fp: Column | str = "fp", fn: Column | str = "fn") -> list[Column]:
    tp, fp, fn = (F.col(c) if isinstance(c, str) else c for c in (tp, fp, fn))
    return [
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def binary_metrics(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Precision, recall, F1, support and the four confusion counts, overall or per group.

    Without groups the result is one row even for an empty input (all zeros).
    """
    grouped = df.groupBy(*group_by) if group_by else df
    counts = grouped.agg(*confusion_aggs(label, predicted))
    return counts.select(*group_by, *metric_columns(), *[F.col(c).cast("bigint") for c in METRIC_COLUMNS[3:]])


def metrics_by_group(
    df: DataFrame, group: str, label: str = "label", predicted: str = "predicted"
) -> DataFrame:
    """Per non-null ``group`` value that has both classes: metrics and support.

    A table without the ``group`` column has no groups, so the result is empty.
    """
    if group not in df.columns:
        df = df.withColumn(group, F.lit(None).cast("string"))
    y = F.col(label)
    counts = (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(*confusion_aggs(label, predicted), F.min(y).alias("_lo"), F.max(y).alias("_hi"))
        .filter(F.col("_lo") != F.col("_hi"))
    )
    return counts.select(group, *metric_columns(), *[F.col(c).cast("bigint") for c in METRIC_COLUMNS[3:]])


def threshold_sweep(
    df: DataFrame,
    score: str = "total_score",
    label: str = "label",
    thresholds: Sequence[int] = tuple(range(0, 100, 10)),
) -> DataFrame:
    """Metrics for 'positive when score > threshold' at each threshold.

    Rows are first reduced to counts per (label, score); every threshold is then
    a conditional sum over that small table, all in one aggregate.
    """
    hist = df.groupBy(label, score).agg(F.count(F.lit(1)).alias("_n"))
    y, s, n = F.col(label), F.col(score), F.col("_n")
    aggs = []
    for t in thresholds:
        pos = s > t
        aggs += [
            F.coalesce(F.sum(F.when(pos, n)), F.lit(0)).alias(f"pos_{t}"),
            F.coalesce(F.sum(F.when(pos & (y == 1), n)), F.lit(0)).alias(f"tp_{t}"),
            F.coalesce(F.sum(F.when(pos & (y != 1), n)), F.lit(0)).alias(f"fp_{t}"),
            F.coalesce(F.sum(F.when(~pos & (y == 1), n)), F.lit(0)).alias(f"fn_{t}"),
        ]
    wide = hist.agg(*aggs)
    rows = ", ".join(f"{t}, `pos_{t}`, `tp_{t}`, `fp_{t}`, `fn_{t}`" for t in thresholds)
    long = wide.selectExpr(f"stack({len(thresholds)}, {rows}) as (threshold, n_positive, tp, fp, fn)")
    return long.select(
        F.col("threshold").cast("int"),
        F.col("n_positive").cast("bigint"),
        *metric_columns("tp", "fp", "fn"),
    )
