"""Quality rules: counts over words and lines, and compression bands.

Text that says the same again and again compresses far better than prose of its
length, and noise compresses far worse.  Both limits depend on the length,
because a compressor needs some text before it finds anything to refer to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
BLANKS = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"

LEVEL = 3
CHUNK_BYTES = 4096
# Length in bytes, and the lowest and highest ratio of bytes to zstandard bytes
# that prose of this length has, as measured on labelled documents; between two
# lengths the limits are interpolated over the logarithm of the length.
BANDS = (
    (50, 0.60, 1.20),
    (100, 0.70, 1.40),
    (300, 0.95, 1.72),
    (1000, 1.25, 2.08),
    (3000, 1.45, 2.28),
    (10000, 1.60, 2.43),
    (30000, 1.70, 2.56),
    (100000, 1.75, 2.66),
)
# The ratio of clean prose goes on rising beyond the last length, so longer texts
# are measured in equal parts of at most that many bytes.
PART_BYTES = BANDS[-1][0]
# The share of a document's parts, and of its chunks, that may lie outside their band.
MAX_ODD_CHUNKS = 0.2

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, ratio double, odd_chunks double, kept boolean"
)


def in_band(n_bytes: np.ndarray, ratio: np.ndarray, bands=BANDS) -> np.ndarray:
    lengths, low, high = np.array(bands).T
    at = np.log(np.maximum(n_bytes, 1))
    return (ratio >= np.interp(at, np.log(lengths), low)) & (ratio <= np.interp(at, np.log(lengths), high))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    # Words and windows are compared by 64-bit hashes within one text.
    hashed = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = hashed[: 1 - WINDOW].copy()
    for i in range(1, WINDOW):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(29)
        windows += hashed[i : len(words) - WINDOW + 1 + i]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    starts = np.flatnonzero(np.isin(windows, repeated))
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(change)))


def equal_parts(raw: bytes, most: int) -> list[bytes]:
    """``raw`` as the fewest parts of about equal size that have at most ``most`` bytes each."""
    size = -(-len(raw) // max(1, -(-len(raw) // most)))
    return [raw[i : i + size] for i in range(0, len(raw), size)] if raw else [raw]


def odd_share(parts: list[bytes], compressor: zstandard.ZstdCompressor) -> tuple[float, int]:
    """The share of parts outside the band of their length, and the compressed size of all."""
    lengths, packed = np.array([(len(part), len(compressor.compress(part))) for part in parts]).T
    return float(np.mean(~in_band(lengths, lengths / packed))), int(packed.sum())


def measure(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
    odd_parts, packed = odd_share(equal_parts(raw, PART_BYTES), compressor)
    kept = not failed and odd_parts <= MAX_ODD_CHUNKS
    odd = 0.0
    if kept and len(raw) >= 2 * CHUNK_BYTES:
        # Noise that two chunks share lies in one of those that start half a chunk later.
        shifted = raw[CHUNK_BYTES // 2 : -CHUNK_BYTES // 2]
        odd = max(odd_share(equal_parts(part, CHUNK_BYTES), compressor)[0] for part in (raw, shifted))
        kept = odd <= MAX_ODD_CHUNKS
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, BLANKS))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        failed,
        len(raw) / packed,
        odd,
        kept,
    )


def quality(text: Column) -> Column:
    """A struct of the measures of one text and the verdict ``kept``.

    A null text counts as an empty one, which has no words and is not kept.
    ``ratio`` is that of all parts of a long text together.  ``odd_chunks`` is
    measured on texts of two chunks or more that passed all else, whose every part
    lies in some chunk.
    """

    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        names = [field.split()[0] for field in MEASURES.split(", ")]
        for batch in batches:
            rows = [measure(value.as_py() or "", compressor) for value in batch]
            kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
            types = [kinds[field.split()[1]] for field in MEASURES.split(", ")]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)

    return F.arrow_udf(assess, f"struct<{MEASURES.replace(' ', ':').replace(',:', ',')}>")(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    judged = in_small_batches(table(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", quality(F.col("text")).alias("quality"))
    return judged.select("doc_id", "quality.*")


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    return in_small_batches(documents).where(quality(F.col("text")).getField("kept"))
