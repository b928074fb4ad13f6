"""Jobs over all mail at once: the gateway spool, exported files and mbox archives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.functions import text as X
from baitscan.operators import classifier as C
from baitscan.operators.dedupe import first_copies
from baitscan.operators.scan import scan_messages
from baitscan.plans import labeled
from baitscan.plans.archives import mbox_messages, parse_files
from baitscan.session import job_folder
from baitscan.sources.inbound import parsed_deliveries, read_spool, spool_path
from baitscan.sources.mime import spread_for_parsing

IDENTITY = ("sender", "subject", "date", "body_text")
SOURCES = ("eml_files", "inbound_mail", "mbox_archives")


def _content(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select("path", "content")


def _comparable(body: Column | str) -> Column:
    """The body with plain line feeds and without white space at its end, which transport changes."""
    return F.rtrim(F.replace(body, F.lit("\r\n"), F.lit("\n")), F.lit(" \t\r\n"))


def merged_messages(occurrences: DataFrame) -> DataFrame:
    """One row per distinct message of ``occurrences`` (source and the IDENTITY columns).

    Messages are the same when sender, subject, date and comparable body are.
    ``n_copies`` counts them and ``sources`` names where they were found.
    """
    found = [F.bool_or(F.col("source") == name).alias(name) for name in SOURCES]
    merged = occurrences.withColumn("body_text", _comparable("body_text")).groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("n_copies"), *found)
    sources = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in SOURCES]))
    return merged.select(*IDENTITY, "n_copies", sources.alias("sources"))


def build_mail_corpus(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Merge all mail into one scored table with one row per distinct message, and write it.

    Input without header fields takes part with its text as the body.
    """
    out = output_path or job_folder(spark, "mail_corpus")
    deliveries = parsed_deliveries(read_spool(spark, spool_path(data_dir)), headerless_text=True)
    found = {
        "inbound_mail": first_copies(deliveries, columns=IDENTITY),
        "eml_files": parse_files(spread_for_parsing(_content(spark, data_dir, "eml_files")), headerless_text=True),
        "mbox_archives": mbox_messages(_content(spark, data_dir, "mbox_archives"), headerless_text=True),
    }
    first, *others = [messages.select(F.lit(name).alias("source"), *IDENTITY) for name, messages in found.items()]
    for messages in others:
        first = first.unionByName(messages)
    scored = scan_messages(merged_messages(first).withColumn("links", X.extract_links("body_text")))
    scored.select(*IDENTITY, "n_copies", "sources", "total_score", "risk_level").write.parquet(out)
    return spark.read.parquet(out)


def score_archives_with_saved_model(
    spark: SparkSession, data_dir: str, output_path: str | None = None, model_dir: str | None = None
) -> DataFrame:
    """Phishing probability of every exported file and archived message, written as a table.

    The classifier is the one saved in ``model_dir`` for the same training rows;
    it is fitted only when there is none.
    """
    out = output_path or job_folder(spark, "archive_predictions")
    model, _, _ = labeled.fitted(spark, data_dir, model_dir)
    files = parse_files(spread_for_parsing(_content(spark, data_dir, "eml_files"))).withColumn("msg_index", F.lit(0))
    pieces = mbox_messages(_content(spark, data_dir, "mbox_archives"))
    text = X.classifier_text("subject", "body_text").alias("text")
    texts = files.select(F.lit("eml_files").alias("source"), "path", "msg_index", text).unionByName(
        pieces.select(F.lit("mbox_archives").alias("source"), "path", "msg_index", text))
    C.predict(model, texts).select("source", "path", "msg_index", "probability", "predicted").write.parquet(out)
    return spark.read.parquet(out)
