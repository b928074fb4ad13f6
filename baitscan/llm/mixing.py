"""Mixing sources to target weights by weighted fair queueing.

Each source's documents queue in shuffled order.  A document's virtual finish
time is the number of words its source has served by then, divided by the
source's target; serving by finish time interleaves the sources in proportion,
and at time 1 every source has given its target and the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan.llm.positions import with_total_before
from baitscan.llm.tables import table, whole_text
from baitscan.session import stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_REPEATS = 2
WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(sizes: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS) -> DataFrame:
    """One row per source: source, source_no, source_size and target, in words.

    The sources, in order of their names and null last, take the weights in
    turn and share ``budget`` times all words.  No target exceeds ``most`` times
    the words its source has; what is cut off there goes to the other sources by
    weight.  The windows here span one row per source, not the documents.
    """
    by_name, by_level = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    upto = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
        .withColumn("limit", most * F.col("source_size"))
    )
    # Raise all targets in proportion to the weights.  A source is full if there
    # is budget enough to raise every source to its level and fill the lower ones.
    measured = (
        sources.withColumn("budget", budget * F.sum("source_size").over(everything))
        .withColumn("lower", F.sum("limit").over(upto) - F.col("limit"))
        .withColumn("others", F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight"))
        .withColumn("full", F.col("lower") * F.col("weight") + F.col("limit") * F.col("others") <= F.col("budget") * F.col("weight"))
    )
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    rest_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * rest / rest_weight)
    return measured.select("source", "source_no", "source_size", target.alias("target"))


def mix_sources(documents: DataFrame, weights=WEIGHTS, budget: float = BUDGET, most: float = MOST_REPEATS) -> DataFrame:
    """What the mix takes of each document, in the order in which it is served.

    Uses the columns doc_id, text and source.  Returns doc_id, source, size (its
    words), source_size, target, finish (virtual time at which it is first
    served in full) and taken (the words that the mix takes of it, repeats
    counted).  A source whose target exceeds its words starts over; the last
    document served at time 1 is taken in part, so each source gives its target
    to the word.  A null text has no words, and a null source is a source of its
    own.  The shuffle depends on doc_id alone, so reruns agree.
    """
    sizes = stored(
        documents.select(
            "doc_id",
            "source",
            F.regexp_count(whole_text("text"), F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64(F.lit("mix"), "doc_id").alias("order"),
        ),
        "document_sizes",
    )
    targets = stored(source_targets(sizes, weights, budget, most), "source_targets")
    known = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    served = with_total_before(stored(known, "queued_documents"), "source_no", "order", "doc_id", "size", "before")
    target = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(target / F.col("source_size"))).otherwise(0)
    last_round = F.greatest(F.lit(0), F.least("size", target - rounds * F.col("source_size") - F.col("before")))
    return served.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.when(F.col("target") > 0, (F.col("before") + F.col("size")) / F.col("target")).alias("finish"),
        (rounds * F.col("size") + last_round).cast("long").alias("taken"),
    ).orderBy(F.col("finish").asc_nulls_last(), "doc_id")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, as often as the mix takes them.

    Whole documents only: one that the mix takes in part stays if that is at
    least half of it.  Documents without words go.
    """
    mix = mix_sources(documents).groupBy("doc_id").agg((F.sum("taken") / F.nullif(F.sum("size"), F.lit(0))).alias("times"))
    copies = stored(mix.select(F.col("doc_id").alias("_mixed"), F.round("times").cast("int").alias("_copies")).where("_copies > 0"), "document_copies")
    return (
        documents.join(copies, documents["doc_id"].eqNullSafe(copies["_mixed"]))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(*documents.columns)
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source."""
    mix = mix_sources(table(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")
