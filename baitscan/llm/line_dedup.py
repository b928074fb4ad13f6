"""Removing lines that many documents share.

Lines are compared by a key: the line without white space at its ends, in lower
case.  Every document's different keys are counted by hash, and lines found in
too many documents stay only in the first of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, table, whole_text
from baitscan.session import stored

MIN_CHARS = 10
MIN_DOCUMENTS = 2


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """The 128-bit hash of each line's key, or None where the key is too short.

    On bytes, Python strips and lower-cases ASCII characters only.
    """
    keys = [line.strip().lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(key) if len(key) >= min_chars and len(key.decode()) >= min_chars else None for key in keys]


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per document the hashes of the lines it has to drop, as the array ``drop``.

    Documents that keep all their lines have no row.  A row without doc_id
    neither counts nor drops lines; rows with the same doc_id are one document.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, hashes = [], []
            for row, text in enumerate(batch.column("text")):
                found = set(line_keys(text.as_py().encode(), min_chars)) - {None}
                owners += [row] * len(found)
                hashes += found
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(hashes, pa.binary())], ["doc_id", "line"]
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = in_small_batches(documents).where("doc_id IS NOT NULL").select("doc_id", whole_text("text").alias("text"))
    lines = stored(texts.mapInArrow(keys, f"doc_id {id_type}, line binary"), "line_keys")
    shared = (
        lines.groupBy("line")
        .agg(F.count_distinct("doc_id").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_documents)
    )
    # As a table of its own, the join may split a line that very many documents hold.
    shared = stored(shared, "repeated_lines")
    return lines.join(shared, "line").where("doc_id <> first").groupBy("doc_id").agg(F.collect_set("line").alias("drop"))


def without_lines(text: Column, drop: Column, min_chars: int = MIN_CHARS) -> Column:
    """A struct: the text without the lines in ``drop``, n_lines before and n_dropped."""

    def rebuild(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, dropped = [], [], []
        for text, drop in zip(texts, drops):
            text, drop = text.as_py(), set(drop.as_py() or ())
            if drop:
                raw = text.encode()
                lines = raw.split(b"\n")
                stay = [line for line, key in zip(lines, line_keys(raw, min_chars)) if key not in drop]
                kept.append(b"\n".join(stay).decode())
                before.append(len(lines))
                dropped.append(len(lines) - len(stay))
            else:
                kept.append(text)
                before.append(text.count("\n") + 1)
                dropped.append(0)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], ["text", "n_lines", "n_dropped"]
        )

    return F.arrow_udf(rebuild, "struct<text:string,n_lines:long,n_dropped:long>")(whole_text(text), drop)


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document's doc_id and its remaining text, with n_lines and n_dropped.

    A line is dropped if its key has ``min_chars`` characters or more, occurs in
    ``min_documents`` documents or more, and this is not the document with the
    smallest doc_id among them.  The other lines keep their order.  A null text
    is one empty line.  Uses only the columns doc_id and text.
    """
    documents = documents.select("doc_id", "text")
    found = documents.join(repeated_lines(documents, min_chars, min_documents), "doc_id", "left")
    return found.select("doc_id", without_lines(F.col("text"), F.col("drop"), min_chars).alias("kept")).select("doc_id", "kept.*")


def documents_without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, after ``drop_repeated_lines``.

    ``n_chars``, where there is such a column, follows the text.  Documents of
    which no word is left go.
    """
    drops = repeated_lines(documents).toDF("_dropped_from", "_dropped_lines")
    found = documents.join(drops, documents["doc_id"] == drops["_dropped_from"], "left")
    kept = found.withColumn("text", without_lines(F.col("text"), F.col("_dropped_lines")).getField("text")).where(F.col("text").rlike("[^\\x20\\x09-\\x0D]"))
    if "n_chars" in documents.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return kept.select(*documents.columns)


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line deduplication leaves of every document, as a hash of its text."""
    kept = drop_repeated_lines(table(spark, data_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
