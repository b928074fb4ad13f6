"""Batch calls of a caller-supplied language model, with retries, as a log table.

``call_model`` runs on executors with ``mapInPandas``: the model function is
created once per task (so clients and connections are reused within it), each
prompt gets up to ``max_attempts`` tries with exponential back-off, and every
attempt becomes a log row ``(key, attempt, requested_at, response)`` with a
null response for a failed try, the same shape as a stored reply log.
``requested_at`` is a point in time, whatever the session's time zone.

Replies are not repeatable, so write the log before using it twice: a task
retry or a second action would call the model again.  The number of
partitions bounds how many calls run at once, one per task.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOG_FIELDS = [
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
]

ModelFactory = Callable[[], Callable[[str, float], str | None]]


def call_model(
    prompts: DataFrame,
    model_factory: ModelFactory,
    key: str = "mail_id",
    prompt_col: str = "prompt",
    max_attempts: int = 3,
    timeout: float = 30.0,
    backoff: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Call the model for every prompt; returns the attempt log.

    ``model_factory()`` is invoked once per task and must return a function
    ``(prompt, timeout) -> reply`` that raises or returns None on failure.
    Waits between attempts are backoff, 2 x backoff, ...  The prompts are spread
    over ``partitions`` tasks (default: the session's shuffle partitions).
    """
    names = [key, "attempt", "requested_at", "response"]
    schema = T.StructType([T.StructField(key, prompts.schema[key].dataType), *LOG_FIELDS])
    tasks = partitions or int(prompts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for batch in batches:
            log = []
            for k, text in zip(batch[key], batch[prompt_col]):
                for attempt in range(1, max_attempts + 1):
                    asked = datetime.now(timezone.utc)
                    try:
                        reply = model(text, timeout)
                    except Exception:
                        reply = None
                    log.append((k, attempt, asked, reply))
                    if reply is not None:
                        break
                    if attempt < max_attempts and backoff > 0:
                        time.sleep(backoff * 2 ** (attempt - 1))
            yield pd.DataFrame(log, columns=names)

    return prompts.select(key, prompt_col).repartition(tasks).mapInPandas(run, schema)


def known_replies(spark: SparkSession, path: str) -> DataFrame:
    """prompt_key and response of every prompt that ``ask_once`` has asked, null where every try failed."""
    try:
        asked = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        asked = spark.createDataFrame([], "prompt_key string, response string")
    return asked.groupBy("prompt_key").agg(F.max("response").alias("response"))


def ask_once(
    prompts: DataFrame,
    model_factory: ModelFactory,
    path: str,
    prompts_per_task: int = 100,
    ask_failed_again: bool = False,
    max_attempts: int = 3,
    **call_options,
) -> DataFrame:
    """Ask the prompts that have no reply in the table at ``path``, and return all replies in it.

    ``prompts`` has prompt_key and prompt, one row each.  Every task adds its
    replies to the table when it ends, while the others go on, so a run that is
    stopped loses no more than the tasks at work (on stores whose committer
    publishes files only at the end of a job, all replies since its start).
    Prompts that failed at every try are not asked again unless told so.
    """
    spark = prompts.sparkSession
    known = known_replies(spark, path)
    left = prompts.join(known.where("response IS NOT NULL") if ask_failed_again else known, "prompt_key", "left_anti")
    tasks = -(-left.count() // prompts_per_task)
    if tasks:
        log = call_model(left, model_factory, key="prompt_key", max_attempts=max_attempts, partitions=tasks, **call_options)
        outcome = log.where(F.col("response").isNotNull() | (F.col("attempt") == max_attempts)).select("prompt_key", "response")
        outcome.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
    return known_replies(spark, path)
