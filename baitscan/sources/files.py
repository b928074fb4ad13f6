"""Mail files on storage: a folder of .eml files or mbox archives, read with Spark's binaryFile source.

The result has the file-listing shape every archive job takes
(path, modified_at, length, content).  Path, time and length filters given as
arguments are applied by the source before any file content is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_mail_files(
    spark: SparkSession,
    path: str,
    glob: str = "*",
    recursive: bool = True,
    modified_after: str | None = None,
) -> DataFrame:
    """One row per file under ``path`` whose name matches ``glob``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option(
        "recursiveFileLookup", str(recursive).lower()
    )
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    df = reader.load(path)
    return df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")


def stream_mail_files(spark: SparkSession, path: str, glob: str = "*", files_per_batch: int = 1000) -> DataFrame:
    """New files under ``path`` as a stream; the checkpoint of the consuming query remembers what was read."""
    df = (
        spark.readStream.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .load(path)
    )
    return df.select("path", F.col("modificationTime").alias("modified_at"), "length", "content")
