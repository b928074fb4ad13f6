"""Jobs that compare senders with those of earlier mail: imitated addresses and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan.functions.address import address_domain, first_address, first_name
from baitscan.operators.lookalikes import lookalikes
from baitscan.operators.scan import with_added_factors, with_heuristic_intent, with_score
from baitscan.plans.inbound import deliveries, distinct
from baitscan.session import job_folder, stored

LOOKALIKE_WEIGHT = 25


def sender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender address and per sender domain: when it was first seen, and in how many messages."""
    parsed = deliveries(spark, data_dir, columns=["mail_id", "received_at"]).withColumn("address", first_address("sender"))
    messages = distinct(parsed.select("mail_id", "ingested_at", "received_at", "address"), ["mail_id", "received_at", "address"])
    kinds = F.array(
        F.struct(F.lit("address").alias("kind"), F.col("address").alias("value")),
        F.struct(F.lit("domain").alias("kind"), address_domain("address").alias("value")),
    )
    seen = messages.where("address IS NOT NULL").select("received_at", F.inline(kinds))
    return seen.groupBy("kind", "value").agg(F.min("received_at").alias("first_seen"), F.count("*").alias("n_messages"))


def suspects(values: DataFrame) -> DataFrame:
    """kind, known, suspect and n_messages: the later value of each pair of lookalikes imitates the earlier one."""
    values = stored(values, "sender_values")
    about = lambda name: values.select("kind", F.col("value").alias(name), F.struct("first_seen", "value").alias(f"{name}_seen"), F.col("n_messages").alias(f"{name}_messages"))
    pairs = lookalikes(values).join(about("one"), ["kind", "one"]).join(about("other"), ["kind", "other"])
    in_order = F.col("one_seen") < F.col("other_seen")
    return pairs.select(
        "kind",
        F.when(in_order, F.col("one")).otherwise(F.col("other")).alias("known"),
        F.when(in_order, F.col("other")).otherwise(F.col("one")).alias("suspect"),
        F.when(in_order, F.col("other_messages")).otherwise(F.col("one_messages")).alias("n_messages"),
    )


def lookalike_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender addresses and domains that differ by one or two characters from ones seen before."""
    return suspects(sender_values(spark, data_dir))


def scan_with_lookalike_factor(spark: SparkSession, data_dir: str, weight: int = LOOKALIKE_WEIGHT, output_path: str | None = None) -> DataFrame:
    """Score inbound mail with a sixth factor, which fires for senders whose domain imitates a known one.

    Writes the scored table, keyed by mail_id; ``imitated`` names the domain, of
    several the first in order, and is null where the factor does not fire.
    """
    out = output_path or job_folder(spark, "scan_with_lookalike_factor")
    scored = with_score(with_heuristic_intent(deliveries(spark, data_dir, columns=["mail_id"]))).withColumn("domain", address_domain(first_address("sender")))
    messages = stored(distinct(scored, ["mail_id", "domain", "total_score", "risk_level", "factors"]), "scored_senders")
    imitated = suspects(sender_values(spark, data_dir)).where("kind = 'domain'").groupBy(F.col("suspect").alias("domain")).agg(F.min("known").alias("imitated"))
    raised = with_added_factors(messages.join(imitated, "domain", "left"), [("lookalike_domain", weight, F.col("imitated").isNotNull())])
    raised.select("mail_id", "imitated", "total_score", "risk_level", "factors").write.parquet(out)
    return spark.read.parquet(out)


def known_name_new_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that show a name known from earlier mail, but come from an address never seen with it.

    A name can stand on a large part of all mail, so earlier messages are counted
    by hour first, and one by one only within an hour.
    """
    parsed = deliveries(spark, data_dir, columns=["mail_id", "received_at"])
    parsed = parsed.select("mail_id", "ingested_at", "received_at", first_name("sender").alias("name"), first_address("sender").alias("address"))
    messages = distinct(parsed, ["mail_id", "received_at", "name", "address"]).where("name IS NOT NULL AND address IS NOT NULL")
    messages = stored(messages.withColumn("hour", F.floor(F.unix_seconds("received_at") / 3600)), "named_senders")

    firsts = messages.groupBy("name", "address").agg(F.min("received_at").alias("received_at")).withColumn("new", F.lit(1))
    # One row per name and time at which messages show it, with the addresses that are new with it then.
    times = (
        messages.groupBy("name", "hour", "received_at").agg(F.count("*").alias("n"))
        .join(firsts.groupBy("name", "received_at").agg(F.sum("new").alias("new")), ["name", "received_at"], "left")
        .withColumn("new", F.coalesce("new", F.lit(0)))
    )
    times = stored(times, "name_times")
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_hour = Window.partitionBy("name").orderBy("hour")
    hours = times.groupBy("name", "hour").agg(F.sum("n").alias("n"), F.sum("new").alias("new"))
    hours = hours.select("name", "hour", before("n", by_hour).alias("n_before"), before("new", by_hour).alias("new_before"))
    within = Window.partitionBy("name", "hour").orderBy("received_at")
    counted = times.select("name", "hour", "received_at", before("n", within).alias("n"), before("new", within).alias("new")).join(hours, ["name", "hour"])
    known = counted.select("name", "received_at", (F.col("new") + F.col("new_before")).alias("n_addresses"), (F.col("n") + F.col("n_before")).alias("n_messages"))
    return (
        messages.join(firsts.drop("new"), ["name", "address", "received_at"], "left_semi")
        .join(known.where("n_messages > 0"), ["name", "received_at"])
        .select("mail_id", "name", "address", "n_addresses", "n_messages")
    )
