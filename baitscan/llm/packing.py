"""Packing documents into fixed-length training sequences by minimum bin slack.

Each sequence in turn takes the longest piece left and the combination of other
available lengths that fills the rest best, found by a subset-sum over bits.
Only how many pieces have each length matters for that, so the plan is made from
a table of at most ``capacity`` counts, whatever the size of the corpus; the
pieces themselves stay distributed and look up their place by length and rank.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.positions import with_total_before
from baitscan.llm.tables import in_small_batches, table, whole_text
from baitscan.llm.tokens import load_encoder
from baitscan.session import stored

CAPACITY = 1024
END_OF_DOCUMENT = 2


def token_pieces(texts: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Each text's token ids plus ``end``, cut into pieces of at most ``capacity``.

    Only a longer document is cut; all its pieces but the first are full.
    Returns doc_id, piece, start, length and ids_crc32 (of the ids as unsigned
    little-endian 32-bit integers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            owners, rows = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py()), end).astype("<u4")
                stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - capacity) if piece else 0
                    owners.append(row)
                    rows.append((piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    whole = in_small_batches(texts).select("doc_id", whole_text("text").alias("text"))
    return whole.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def fullest_bin(available: dict[int, int], capacity: int) -> Counter:
    """The longest available length, and others that leave the least slack beside it."""
    longest = max(available)
    room = capacity - longest
    sums = 1  # bit s is set if some combination adds up to s
    mask = (1 << (room + 1)) - 1
    seen = []
    for length in sorted((x for x in available if x <= room), reverse=True):
        for _ in range(min(available[length] - (length == longest), room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            seen.append((length, sums))
            sums = grown
        if sums >> room & 1:
            break
    chosen, left = Counter([longest]), sums.bit_length() - 1
    for length, before in reversed(seen):
        if not before >> left & 1:
            chosen[length] += 1
            left -= length
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    A row (length, first_rank, end_rank, per_sequence, first_sequence, offset)
    places the ranks from first_rank up to end_rank: ``per_sequence`` of them
    side by side from ``offset`` in each sequence from first_sequence on.  A
    combination is used for as many sequences as the counts allow, so the number
    of rows depends on ``capacity`` and not on the number of pieces.
    """
    left, placed, plan, sequence = {x: n for x, n in counts.items() if n}, Counter(), [], 0
    while left:
        chosen = fullest_bin(left, capacity)
        repeats = min(left[length] // uses for length, uses in chosen.items())
        offset = 0
        for length, uses in chosen.items():
            plan.append((length, placed[length], placed[length] + uses * repeats, uses, sequence, offset))
            placed[length] += uses * repeats
            offset += uses * length
            left[length] -= uses * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces that have doc_id, piece and length.

    ``pieces`` is read several times, so pass a stored table.  An empty table
    gives an empty result.
    """
    spark = pieces.sparkSession
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, at long",
    )
    ordered = pieces.withColumn("_order", F.xxhash64("doc_id", "piece")).withColumn("_one", F.lit(1).cast("long"))
    ranked = with_total_before(ordered, "length", "_order", "piece", "_one", "_rank")
    slot = F.col("_rank") - F.col("first_rank")
    here = (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    return (
        ranked.join(F.broadcast(plan), "length")
        .where(here)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(slot / F.col("per_sequence")))
        .withColumn("offset", F.col("at") + slot % F.col("per_sequence") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise the columns doc_id and text, and pack every piece.

    A null text counts as an empty document, which is one end token.  Repeated
    rows are packed as often as they occur.
    """
    return pack(stored(token_pieces(documents, tokenizer, capacity), "token_pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of 1,024-token training sequences."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents", "doc_id", "text"), path)
