"""Token counts of whole texts under a public tokenizer file.

Texts travel to Python in Arrow batches and only their lengths come back.  Long
texts are cut where no token can span the cut, and the pieces are encoded in
groups of about equal size in bytes, so that no call holds much more than
``GROUP_BYTES`` of text whatever the mix of short and long texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, table, whole_text

PIECE_CHARS = 1 << 16
GROUP_BYTES = 1 << 20
TOKEN_LIMIT = 1024

# How a byte-level BPE tokenizer splits text into words before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank after a non-blank: byte-level words never span this place.
WORD_START = re.compile(r"(?<=\S) ")


class Encoder:
    """Token ids of texts as arrays of 32-bit integers.

    ``cuts`` tells whether texts may be cut at ``WORD_START`` with equal results.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], cuts: bool):
        self.encode, self.cuts = encode, cuts

    def pieces(self, text: str) -> Iterator[str]:
        start = 0
        while self.cuts and len(text) - start > PIECE_CHARS and (at := WORD_START.search(text, start + PIECE_CHARS)):
            yield text[start : at.start()]
            start = at.start()
        yield text[start:]

    def ids(self, text: str) -> np.ndarray:
        return np.concatenate([ids for piece in self.pieces(text) for ids in self.encode([piece])])

    def lengths(self, texts: Iterable[str]) -> np.ndarray:
        """The number of tokens of each text."""
        totals: list[int] = []
        group: list[str] = []
        owners: list[int] = []
        size = 0

        def count() -> None:
            for owner, ids in zip(owners, self.encode(group)):
                totals[owner] += len(ids)
            group.clear()
            owners.clear()

        for text in texts:
            totals.append(0)
            for piece in self.pieces(text):
                group.append(piece)
                owners.append(len(totals) - 1)
                size += len(piece)
                if size >= GROUP_BYTES:
                    count()
                    size = 0
        count()
        return np.array(totals, np.int64)


def byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes to rank, if merging by rank equals the file's merges.

    That holds for a plain byte-level BPE whose merged tokens are numbered in
    the order of the merges.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split.get("add_prefix_space") and not spec.get("normalizer") and not model.get("dropout")
        and not model.get("ignore_merges") and not spec.get("truncation") and not spec.get("padding")
    )
    if not plain:
        return None
    # Printable Latin-1 bytes stand for themselves, the others for code points from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    vocabulary = model["vocab"]
    merged = ["".join(merge if isinstance(merge, list) else merge.split(" ")) for merge in model["merges"]]
    if any(vocabulary[token] != 256 + i for i, token in enumerate(merged)):
        return None
    return {bytes(byte_of[char] for char in token): rank for token, rank in vocabulary.items()}


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file: ``.json`` (tokenizers) or ``.model`` (sentencepiece).

    It adds no begin, end or other special tokens; special strings inside a
    text are read as the file's library reads them by default.  A plain
    byte-level BPE file is run by tiktoken, which gives the same ids faster.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return Encoder(lambda texts: [np.array(ids, np.uint32) for ids in model.encode(texts, num_threads=1)], cuts=False)

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = spec.get("added_tokens", [])
    ranks = byte_ranks(spec)
    if ranks and all(token["special"] and not (token["lstrip"] or token["rstrip"] or token["single_word"] or " " in token["content"]) for token in added):
        import tiktoken

        special = {token["content"]: token["id"] for token in added}
        model = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> np.ndarray:
            # Its pattern search gives up on very long white space, which no place to cut divides.
            return model.encode_to_numpy(text, allowed_special="all") if len(text) <= 2 * PIECE_CHARS else library_encode(path, [text])[0]

        return Encoder(lambda texts: [encode(text) for text in texts], cuts=True)
    return Encoder(lambda texts: library_encode(path, texts), cuts=False)


@lru_cache(maxsize=2)
def load_library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    import tokenizers

    library = tokenizers.Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return library


def library_encode(path: str, texts: list[str]) -> list[np.ndarray]:
    return [np.array(found.ids, np.uint32) for found in load_library(path).encode_batch_fast(texts, add_special_tokens=False)]


def count_tokens(texts: DataFrame, tokenizer: str) -> DataFrame:
    """One row per row of ``texts``: doc_id, n_bytes (UTF-8) and n_tokens.

    Uses only the columns doc_id and text.  A null text counts as an empty one
    (0 bytes, 0 tokens); repeated rows and null ids stay as they are.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            counted = encoder.lengths(text.as_py() for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counted)], ["doc_id", "n_bytes", "n_tokens"])

    whole = in_small_batches(texts).select("doc_id", whole_text("text").alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return whole.mapInArrow(lengths, f"doc_id {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed one training sequence.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(table(spark, data_dir, "documents", "doc_id", "text"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
