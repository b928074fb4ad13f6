"""Pairs of strings that a few typing errors tell apart, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baitscan.session import stored

EDITS = 2


def shortened(text: Column, most: int) -> Column:
    """Hashes of all strings that ``text`` becomes when up to ``most`` characters are left out, itself included."""

    def without_one(entry: Column) -> Column:
        """``entry`` without each of its characters from ``at`` on, so that no two are left out in both orders."""
        size, rest = F.length(entry["text"]), F.length(entry["text"]) - entry["at"] + 1
        places = F.when(rest > 0, F.sequence(entry["at"], size)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(F.concat(F.left(entry["text"], at - 1), F.right(entry["text"], size - at)).alias("text"), at.alias("at")))

    entries = found = F.array(F.struct(text.alias("text"), F.lit(1).alias("at")))
    for _ in range(most):
        entries = F.flatten(F.transform(entries, without_one))
        found = F.concat(found, entries)
    return F.array_distinct(F.transform(found, lambda entry: F.xxhash64(entry["text"])))


def lookalikes(values: DataFrame, most: int = EDITS) -> DataFrame:
    """The pairs of ``value`` within a ``kind`` that ``most`` edits or fewer turn into each other: kind, one, other.

    An edit inserts, deletes or replaces one character.  ``one`` is the smaller
    value; each pair comes once.  Two such values become equal when up to ``most``
    characters are left out of each, so only values that share a shortened form
    are compared.  Unlike their common parts, such as a domain, few values share one.
    """
    values = values.select("kind", "value").where("value IS NOT NULL").distinct()
    keys = stored(values.select("kind", "value", F.explode(shortened(F.col("value"), most)).alias("key")), "shortened_values")
    shared = keys.groupBy("kind", "key").agg(F.count("*").alias("n")).where("n > 1").select("kind", "key")
    keys = stored(keys.join(shared, ["kind", "key"], "left_semi"), "shared_keys")
    one, other = (keys.withColumnRenamed("value", name) for name in ("one", "other"))
    pairs = one.join(other, ["kind", "key"]).where("one < other").select("kind", "one", "other").distinct()
    return pairs.where(F.levenshtein("one", "other", most) >= 0)
