"""Keep one row per key: the copy that landed first, and only keys that a table lacks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baitscan.session import stored

# So many keys fit in every task's memory.
BROADCAST_KEYS = 1_000_000


def first_copies(
    df: DataFrame,
    key: str = "mail_id",
    order: str = "ingested_at",
    copies_col: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key`` taken from its row with the smallest ``order``.

    Rows equal in ``key`` and ``order`` must be identical copies, so which of
    them wins does not matter.  ``copies_col``, when given, counts all rows of
    the key, exact repeats included.

    This is one hash-partitioned aggregate on ``key``; ``min_by`` and ``count``
    are combined map-side first, so a key holding a large share of all rows is
    reduced to one row per map task before the shuffle.
    """
    cols = [c for c in (columns or df.columns) if c not in (key,)]
    payload = F.struct(*[F.col(c) for c in cols])
    aggs = [F.min_by(payload, F.col(order)).alias("_first")]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(key).agg(*aggs)
    selected = [F.col(key)] + [F.col(f"_first.{c}").alias(c) for c in cols]
    if copies_col:
        selected.append(F.col(copies_col))
    return out.select(*selected)


def parsed_if_new(rows: DataFrame, key: str, table_path: str, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``parse`` gives for the rows whose ``key`` the table at ``table_path`` does not hold.

    Rows of raw mail are large, so they never cross the network: the new keys are
    found first and sent to where the rows are.  If they are too many for that, as
    in a first large load, all rows are parsed and the known ones dropped after it.
    """
    try:
        known = rows.sparkSession.read.parquet(table_path).select(key)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return parse(rows)
    new = stored(rows.select(key).distinct().join(known, key, "left_anti"), "new_keys")
    if new.count() <= BROADCAST_KEYS:
        return parse(rows.join(F.broadcast(new), key, "left_semi"))
    return parse(rows).join(new, key, "left_semi")
