"""Session settings and the shared folder where jobs keep their outputs.

Jobs that write tables, checkpoints or models put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, S3, a shared mount).  Where it is unset, they use a folder in
the session's warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE coalesces small shuffles and splits
# skewed ones; Arrow batches stay small because raw mail rows can be large.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "baitscan", **conf: str) -> SparkSession:
    """Return a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def lasting_root(spark: SparkSession) -> str:
    """The shared folder itself, which later sessions find again; each session's own one lies in it."""
    return checkpoint_root(spark).rsplit("/", 1)[0]


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/baitscan-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/baitscan/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps start from the files, so neither a lost executor nor a second
    use repeats the work behind them.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
