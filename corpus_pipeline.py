"""From raw documents to packed training sequences, in five stages.

Every stage takes the table its predecessor left and returns the next one; all
but the last return documents with their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from baitscan.llm.line_dedup import documents_without_repeated_lines
from baitscan.llm.mixing import mixed_documents
from baitscan.llm.near_duplicates import distinct_documents
from baitscan.llm.packing import pack_documents
from baitscan.llm.quality import good_documents
from baitscan.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has."""
    return documents_without_repeated_lines(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return distinct_documents(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences.

    The tokenizer is ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_lines),
    ("near_duplicates", keep_distinct),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
