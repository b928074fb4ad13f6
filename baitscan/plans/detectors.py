"""Jobs that apply the trained classifier to inbound mail and set it beside the keyword rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.functions import text as X
from baitscan.operators import classifier as C
from baitscan.operators.comparison import fit_calibration, with_probability
from baitscan.operators.scan import scan_messages
from baitscan.plans import inbound, labeled
from baitscan.session import job_folder


def classify_inbound_mail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier probability and verdict for every distinct inbound message."""
    model, _, _ = labeled.fitted(spark, data_dir)
    mails = inbound.deliveries(spark, data_dir, columns=())
    texts = mails.select("mail_id", "ingested_at", X.classifier_text("subject", "body_text").alias("text"))
    return inbound.distinct(C.predict(model, texts), ["mail_id", "probability", "predicted"])


def detector_agreement_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound messages per (keyword risk level, classifier verdict).

    Both detectors judge each delivery where it is stored, so no join is needed
    and only their verdicts are shuffled.
    """
    model, _, _ = labeled.fitted(spark, data_dir)
    mails = scan_messages(inbound.deliveries(spark, data_dir, columns=()))
    texts = mails.select(
        "mail_id", "ingested_at", "risk_level", X.classifier_text("subject", "body_text").alias("text"))
    return (
        inbound.distinct(C.predict(model, texts), ["mail_id", "risk_level", "predicted"])
        .groupBy("risk_level", "predicted")
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def calibrated_phishing_probability(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The share of phishing that labeled mail with a message's score shows, for every distinct message.

    Writes two tables: ``messages``, which is returned, and ``test_error`` with the
    mean squared error of this probability and of score / 100 on the test rows.
    """
    out = output_path or job_folder(spark, "calibrated_phishing_probability")
    judged = labeled.rules_judgement(labeled.corpus(spark, data_dir).select("dataset", "label", "text"), with_links=True).drop("probability")
    calibration = fit_calibration(judged.where("dataset = 'train'"))
    error = lambda probability: F.avg(F.pow(F.col("label") - probability, 2))
    tests = with_probability(judged.where("dataset = 'test'"), calibration)
    tests.agg(error(F.col("probability")).alias("calibrated"), error(F.col("total_score") / 100).alias("plain")).write.parquet(f"{out}/test_error")
    with_probability(inbound.scored(spark, data_dir, ["mail_id", "total_score"]), calibration).write.parquet(f"{out}/messages")
    return spark.read.parquet(f"{out}/messages")
