"""Jobs that follow inbound mail over time: new words, and how far risky mail reaches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.functions.text import classifier_text
from baitscan.operators.classifier import tokens
from baitscan.operators.scan import with_heuristic_intent, with_score
from baitscan.plans.inbound import deliveries, distinct
from baitscan.session import job_folder, stored
from baitscan.sources.inbound import parsed_deliveries, read_spool, spool_path

RECENT_SECONDS = 720 * 3600
# Estimates from sketches of this size are off by 0.7% on average, and by 5% practically never.
SKETCH_SIZE = 14


def log_likelihood_ratio(counts: Sequence[Sequence[Column]]) -> Column:
    """2 * sum of O * ln(O / E) over a table of counts O, with E as expected from its margins."""
    rows = [sum(row[1:], row[0]) for row in counts]
    columns = [sum(column[1:], column[0]) for column in zip(*counts)]
    total = sum(rows[1:], rows[0])
    term = lambda o, row, column: F.when(o > 0, o * F.log(o * total / (row * column))).otherwise(0.0)
    terms = [term(counts[i][j].cast("double"), rows[i], columns[j]) for i in range(len(rows)) for j in range(len(columns))]
    return 2 * sum(terms[1:], terms[0])


def new_lure_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that a larger share of the last 30 days' messages has than of earlier ones, at least two of them."""
    parsed = deliveries(spark, data_dir, columns=["mail_id", "received_at"])
    terms = F.array_distinct(tokens(classifier_text("subject", "body_text"))).alias("terms")
    messages = stored(distinct(parsed.select("mail_id", "ingested_at", "received_at", terms), ["mail_id", "received_at", "terms"]), "message_terms")
    latest = messages.agg(F.max("received_at")).scalar()
    dated = messages.select("terms", (F.unix_micros("received_at") > F.unix_micros(latest) - RECENT_SECONDS * 1_000_000).alias("recent"))
    totals = dated.agg(F.count_if("recent").alias("all_recent"), F.count_if(~F.col("recent")).alias("all_earlier"))
    found = dated.select("recent", F.explode("terms").alias("term")).groupBy("term").agg(F.count_if("recent").alias("n_recent"), F.count_if(~F.col("recent")).alias("n_earlier"))
    with_totals = found.where("n_recent >= 2").join(F.broadcast(totals), F.col("all_earlier") > 0)
    grown = with_totals.where("n_recent * all_earlier > n_earlier * all_recent")
    n = {name: F.col(name) for name in ("n_recent", "n_earlier", "all_recent", "all_earlier")}
    counts = [[n["n_recent"], n["n_earlier"]], [n["all_recent"] - n["n_recent"], n["all_earlier"] - n["n_earlier"]]]
    return grown.select("term", "n_recent", "n_earlier", log_likelihood_ratio(counts).alias("score"))


def update_daily_exposure(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Add the mail that has landed since the last run to the daily summaries at ``table``, and return them.

    A run adds one row per UTC day on which any of its messages was received: day,
    sketches of the mailboxes that risky messages reached and of their senders, and
    ``through``, the time up to which mail has landed.  Sketches of a day are merged
    when they are read, so late mail only adds a row.  Of mail that is summed up
    already, only ids and landing times are read again, to leave out re-deliveries.
    """
    spool = read_spool(spark, spool_path(data_dir))
    try:
        through = spark.read.parquet(table).agg(F.max("through")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        through = None
    firsts = spool.groupBy("mail_id").agg(F.min("ingested_at").alias("ingested_at"))
    if through is not None:
        firsts, spool = (part.where(F.col("ingested_at") > F.lit(through)) for part in (firsts, spool))
    latest = spool.agg(F.max("ingested_at")).scalar()
    scored = with_score(with_heuristic_intent(parsed_deliveries(spool))).select("mail_id", "ingested_at", "received_at", "mailbox", "sender", "risk_level")
    fresh = scored.join(firsts, ["mail_id", "ingested_at"], "left_semi")
    # An empty string would not count, so every value gets a mark in front.
    sketch = lambda name: F.hll_sketch_agg(F.when(F.col("risk_level").isin("HIGH", "MEDIUM"), F.concat(F.lit("="), name)), SKETCH_SIZE)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86_400).cast("int"))
    days = fresh.groupBy(day.alias("day")).agg(sketch("mailbox").alias("mailboxes"), sketch("sender").alias("senders"))
    days.withColumn("through", latest).write.mode("append").parquet(table)
    return spark.read.parquet(table)


def exposure(days: DataFrame, ranges: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For each day and each number of days up to it, how many mailboxes risky mail reached and from how many senders."""
    spans = F.explode(F.array(*(F.lit(n) for n in ranges))).alias("n_days")
    summed = days.select("day", "mailboxes", "senders", spans).select(
        F.explode(F.sequence("day", F.date_add("day", F.col("n_days") - 1))).alias("day"), "n_days", "mailboxes", "senders"
    )
    estimate = lambda name: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("double")
    merged = summed.groupBy("day", "n_days").agg(estimate("mailboxes").alias("est_mailboxes"), estimate("senders").alias("est_senders"))
    return merged.join(days.select("day").distinct(), "day", "left_semi")


def rolling_risk_exposure(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the daily summaries up to date and report the last 1, 7 and 30 days for every day with mail."""
    return exposure(update_daily_exposure(spark, data_dir, table or f"{job_folder(spark, 'risk_exposure')}/days"))
