"""Bursts of mail per sender, kept up to date while mail lands.

The ledger has two tables with a folder per micro-batch.  ``days`` holds sums of
the batch's messages by sender, mailbox and day; ``bursts`` holds all bursts of
the senders that the batch has mail from, late mail included, which can join two
bursts into one.  A sender's bursts are those of the latest batch that has any.  A
batch that is replayed after a restart replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.functions.address import first_address
from baitscan.operators.bursts import bursts_of, sender_days
from baitscan.operators.scan import score_from_flags
from baitscan.session import job_folder
from baitscan.streaming.inbound import _flagged_deliveries, first_arrivals, spool_stream

DAYS = "sender string, day bigint, mailbox string, first timestamp, last timestamp, n_messages bigint, max_score int"
BURSTS = "sender string, burst_start timestamp, burst_end timestamp, n_messages bigint, n_mailboxes bigint, max_score int"


def _entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def current_bursts(spark: SparkSession, ledger: str) -> DataFrame:
    """The bursts as of the last batch."""
    bursts = _entries(spark, f"{ledger}/bursts", BURSTS)
    latest = bursts.groupBy("sender").agg(F.max("batch_id").alias("batch_id"))
    return bursts.join(latest, ["sender", "batch_id"], "left_semi").drop("batch_id")


def stream_sender_bursts(spark: SparkSession, data_dir: str, ledger: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Track how long each sender's bursts last, how many mailboxes they reach and how risky they are.

    A burst goes on as long as each message comes at most 24 hours after the one
    before.  Returns the bursts after the mail that has landed so far.
    """
    ledger = (ledger or f"{job_folder(spark, 'stream_sender_bursts')}/ledger").rstrip("/")
    flagged = _flagged_deliveries(spool_stream(spark, data_dir), ["mail_id", "mailbox", "received_at", first_address("sender").alias("sender")])
    # Empty entries keep the ledger readable before any batch has run.
    for name, schema in (("days", DAYS), ("bursts", BURSTS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{ledger}/{name}/batch_id=-1")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        sender_days(batch).write.mode("overwrite").parquet(f"{ledger}/days/batch_id={batch_id}")
        days = _entries(spark, f"{ledger}/days", DAYS).where(F.col("batch_id") <= batch_id)
        heard = days.where(F.col("batch_id") == batch_id).select("sender").distinct()
        bursts_of(days.join(heard, "sender", "left_semi")).write.mode("overwrite").parquet(f"{ledger}/bursts/batch_id={batch_id}")

    query = (
        score_from_flags(first_arrivals(flagged))
        .writeStream.foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint or f"{ledger}-checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_bursts(spark, ledger)
