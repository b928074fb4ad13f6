"""Reading the corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 500


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver found it.

    Where it is installed on the executors, or sent with ``--py-files``, this changes nothing.
    """
    root, environment = str(Path(__file__).parents[2]), spark.sparkContext.environment
    paths = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table (a file or a folder of parts)."""
    let_workers_import(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, after lowering the session's Arrow batches to ``BATCH_ROWS``.

    Whole texts are large, and a task holds a batch several times over, in the
    JVM and in Python.
    """
    let_workers_import(df.sparkSession)
    conf = df.sparkSession.conf
    rows = int(conf.get(BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        conf.set(BATCH_SETTING, str(BATCH_ROWS))
    return df


def whole_text(text: str | Column) -> Column:
    """The text, with null as an empty one."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
