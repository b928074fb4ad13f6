"""Bursts of mail per sender: messages that follow each other within a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def sender_days(messages: DataFrame) -> DataFrame:
    """Messages summed up by sender, mailbox and UTC day: first, last, n_messages, max_score.

    ``messages`` has sender, mailbox, received_at and total_score; those without a
    sender are left out.  Such sums can be added up again.
    """
    day = F.floor(F.unix_micros("received_at") / DAY_MICROS).alias("day")
    return (
        messages.where("sender IS NOT NULL")
        .groupBy("sender", day, "mailbox")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count("*").alias("n_messages"), F.max("total_score").alias("max_score"))
    )


def bursts_of(days: DataFrame) -> DataFrame:
    """The bursts in what ``sender_days`` gives, one row each.

    Messages of one day always belong together, so only a sender's days are put in
    order, never its messages.
    """
    sums = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_messages").alias("n_messages"), F.max("max_score").alias("max_score")]
    in_order = Window.partitionBy("sender").orderBy("day")
    starts = F.coalesce(F.unix_micros("first") > F.unix_micros(F.lag("last").over(in_order)) + DAY_MICROS, F.lit(True))
    by_day = days.groupBy("sender", "day").agg(*sums).withColumn("starts", starts)
    numbered = by_day.withColumn("burst", F.count_if("starts").over(in_order))
    mailboxes = days.join(numbered.select("sender", "day", "burst"), ["sender", "day"]).select("sender", "burst", "mailbox").distinct()
    reached = mailboxes.groupBy("sender", "burst").agg(F.count("*").alias("n_mailboxes"))
    return (
        numbered.groupBy("sender", "burst")
        .agg(*sums)
        .join(reached, ["sender", "burst"])
        .select("sender", F.col("first").alias("burst_start"), F.col("last").alias("burst_end"), "n_messages", "n_mailboxes", "max_score")
    )
