"""Labeled text corpora: CSV read and write, and lifting texts into message rows.

CSV layout: header ``text,label[,subtype]``; fields holding a comma, quote or
line break are quoted, quotes doubled; a null is an empty field and an empty
string is ``""``.  No white space is trimmed either way, so files round-trip
exactly.  Records may span lines, so each file is read by one task; a large
corpus should be written as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan import config
from baitscan.sources.mime import ATTACHMENT_TYPE

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Marks a quoted empty field while reading, so that "" reads as '' and an
# empty unquoted field as null.
_EMPTY_MARK = "\u0001empty\u0001"


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rows of ``text STRING, label INT, subtype STRING``; subtype is null when the file has none."""
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .option("inferSchema", "false")
        .csv(path)
    )

    def field(name: str):
        c = F.col(name)
        return F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)

    subtype = field("subtype") if "subtype" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        field("text").cast("string").alias("text"),
        F.col("label").cast("int").alias("label"),
        subtype.cast("string").alias("subtype"),
    )


def write_labeled_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``text, label, subtype`` as CSV with a header."""
    df.select("text", F.col("label").cast("int"), "subtype").write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_labeled_table(spark: SparkSession, path: str) -> DataFrame:
    """The labeled corpus table (Parquet): sample_id, dataset, text, label, subtype."""
    return spark.read.parquet(path).select("sample_id", "dataset", "text", "label", "subtype")


def labeled_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/labeled_mail.parquet"


def text_to_messages(df: DataFrame, text: str = "text", with_links: bool = False) -> DataFrame:
    """Lift each text to a message row: fixed sender, subject '', the text as body.

    Links stay empty unless ``with_links``, in which case they are extracted
    from the text like a mail body's.
    """
    from baitscan.functions.text import extract_links

    empty_links = F.array().cast("array<string>")
    others = [c for c in df.columns if c != text]
    return df.select(
        *others,
        F.lit(config.LIFTED_SENDER).alias("sender"),
        F.lit(None).cast("string").alias("reply_to"),
        F.lit(None).cast("string").alias("return_path"),
        F.lit("").alias("subject"),
        F.lit(None).cast("string").alias("date"),
        F.col(text).alias("body_text"),
        (extract_links(text) if with_links else empty_links).alias("links"),
        F.array().cast(ATTACHMENT_TYPE).alias("attachments"),
    )
