"""Token ids of a corpus in compressed files that answer questions without being unpacked.

A shard is one file with the token ids of many documents as a wavelet matrix: one
plane for each bit of the ids, from the highest to the lowest, each ordered by the
bits before it.  Counting ones before a place leads from plane to plane, and so to
the token at a place, to how often a token occurs in a range, and back from the
last plane to its places.  Planes are stored in blocks that are compressed one by
one, with the number of ones before each.

A file holds, after ``MAGIC``, three 64-bit integers (tokens, planes, bytes of the
next part), the documents with their ends as an Arrow stream, for each plane the
ends of its blocks in the file and the ones before each block as 64-bit integers,
and the blocks.  All numbers are little-endian.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan.llm.tables import in_small_batches, let_workers_import, table, whole_text
from baitscan.llm.tokens import load_encoder
from baitscan.session import job_folder

MAGIC = b"wavelet1"
BLOCK_BITS = 1 << 15
SHARD_TOKENS = 1 << 22
END_OF_DOCUMENT = 0


def pack_shard(ids: np.ndarray, documents: pa.RecordBatch) -> bytes:
    """The file of one shard; ``documents`` has doc_id and end, the ids up to each document's end."""
    planes = max(1, int(ids.max(initial=0)).bit_length())
    compressor = zstandard.ZstdCompressor(level=1, write_content_size=False)
    blocks, ends, before = [], [], []
    for shift in reversed(range(planes)):
        bits = (ids >> shift & 1).astype(bool)
        size, ones = 0, [0]
        for start in range(0, len(ids), BLOCK_BITS):
            part = bits[start : start + BLOCK_BITS]
            plain = np.packbits(part).tobytes()
            packed = compressor.compress(plain)
            blocks.append(min(plain, packed, key=len))  # a block of full length is not compressed
            ends.append(len(blocks[-1]))
            ones.append(ones[-1] + int(np.count_nonzero(part)))
        before.append(ones)
        ids = np.concatenate([ids[~bits], ids[bits]])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(documents)
    listed = sink.getvalue().to_pybytes()
    numbers = lambda values: np.array(values, "<i8").tobytes()
    return b"".join([MAGIC, numbers([len(ids), planes, len(listed)]), listed, numbers(np.cumsum([0, *ends])), numbers(before), *blocks])


class Shard:
    """One shard's file: its documents, and the token ids of all of them, in order."""

    def __init__(self, data: bytes):
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a file of token ids")
        self.size, planes, listed = (int(x) for x in np.frombuffer(data, "<i8", 3, len(MAGIC)))
        at = len(MAGIC) + 24
        self.documents = pa.ipc.open_stream(data[at : at + listed]).read_next_batch()
        at += listed
        count = -(-self.size // BLOCK_BITS)
        self.ends = np.frombuffer(data, "<i8", planes * count + 1, at)
        at += self.ends.nbytes
        self.ones = np.frombuffer(data, "<i8", planes * (count + 1), at).reshape(planes, count + 1)
        self.blocks = memoryview(data)[at + self.ones.nbytes :]
        self.zeros = [self.size - int(ones[-1]) for ones in self.ones]
        self.starts = np.minimum(np.arange(count + 1) * BLOCK_BITS, self.size)

    def bits(self, plane: int, block: int) -> np.ndarray:
        at = plane * (len(self.starts) - 1) + block
        size = int(self.starts[block + 1] - self.starts[block])
        packed, length = self.blocks[self.ends[at] : self.ends[at + 1]], -(-size // 8)
        plain = packed if len(packed) == length else zstandard.ZstdDecompressor().decompress(packed, max_output_size=length)
        return np.unpackbits(np.frombuffer(plain, np.uint8), count=size).view(bool)

    def rank(self, plane: int, place: int) -> int:
        """How many ones a plane has before a place."""
        block, rest = divmod(place, BLOCK_BITS)
        return int(self.ones[plane, block]) + (int(np.count_nonzero(self.bits(plane, block)[:rest])) if rest else 0)

    def select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """The places in a plane of the ones, or the zeros, with these numbers (from 0, ascending)."""
        before = self.ones[plane] if bit else self.starts - self.ones[plane]
        blocks = np.searchsorted(before, ranks, "right") - 1
        found = [ranks[:0]]
        for block in np.unique(blocks):
            inside = np.flatnonzero(self.bits(plane, block) == bool(bit))
            found.append(self.starts[block] + inside[ranks[blocks == block] - before[block]])
        return np.concatenate(found)

    def token(self, place: int) -> int:
        """The token id at a place."""
        if not 0 <= place < self.size:
            raise IndexError(place)
        value = 0
        for plane, zeros in enumerate(self.zeros):
            bit, ones = int(self.bits(plane, place // BLOCK_BITS)[place % BLOCK_BITS]), self.rank(plane, place)
            place = zeros + ones if bit else place - ones
            value = 2 * value + bit
        return value

    def occurrences(self, token: int, start: int = 0, end: int | None = None) -> tuple[int, int]:
        """Where the last plane's order has the occurrences of a token between two places."""
        end = self.size if end is None else end
        if token >> len(self.zeros):
            return 0, 0
        for plane, zeros in enumerate(self.zeros):
            ones = self.rank(plane, start), self.rank(plane, end)
            if token >> (len(self.zeros) - 1 - plane) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs between two places."""
        first, last = self.occurrences(token, start, end)
        return last - first

    def places(self, token: int) -> np.ndarray:
        """All places of a token, ascending."""
        found = np.arange(*self.occurrences(token))
        for plane in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - plane) & 1
            found = self.select(plane, bit, found - self.zeros[plane] * bit)
        return found

    def ids(self) -> np.ndarray:
        """All token ids."""
        values = np.zeros(self.size, np.uint32)
        for plane in reversed(range(len(self.zeros))):
            bits = np.concatenate([np.zeros(0, bool), *(self.bits(plane, block) for block in range(len(self.starts) - 1))])
            above = bits.astype(np.uint32) << np.uint32(len(self.zeros) - 1 - plane)
            above[~bits] |= values[: self.zeros[plane]]
            above[bits] |= values[self.zeros[plane] :]
            values = above
        return values


def write_token_index(documents: DataFrame, tokenizer: str, folder: str, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write the token ids of the columns doc_id and text as shards in ``folder``, a new one.

    Documents follow each other by doc_id, null first, equal ids by a hash of
    their texts; each ends with the id ``end``.  A null text is an empty one.  A
    shard ends with the document that fills it.  ``folder`` is any place that both
    the executors and pyarrow can reach by its address.  Returns the list of
    shards, as ``token_shards`` does.  A task that runs again writes new files, and
    only files of tasks that were finished are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, number = load_encoder(tokenizer), TaskContext.get().partitionId(), 0
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        size = 0

        def shard() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays(names)
            listed = pa.RecordBatch.from_arrays([doc_ids, pa.array(np.cumsum([len(own) for own in ids]), pa.int64())], ["doc_id", "end"])
            place, path = fs.FileSystem.from_uri(folder)
            path = f"{path}/{task:06d}-{number:04d}-{uuid.uuid4().hex}.wavelet"
            joined = np.concatenate(ids)
            data = pack_shard(joined.astype(np.uint16) if joined.max(initial=0) < 1 << 16 else joined, listed)
            with place.open_output_stream(path) as file:
                file.write(data)
            row = [[task], [number], [path.rsplit("/", 1)[1]], doc_ids[:1], doc_ids[-1:], [len(ids)], [size], [len(data)]]
            types = [pa.int32(), pa.int32(), pa.string(), doc_ids.type, doc_ids.type, pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(row, types)], columns)

        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                ids.append(np.append(encoder.ids(text.as_py()), np.uint32(end)))
                names.append(batch.column("doc_id")[row : row + 1])
                size += len(ids[-1])
                if size >= SHARD_TOKENS:
                    yield shard()
                    names, ids, size, number = [], [], 0, number + 1
        if ids:
            yield shard()

    columns = ["task", "number", "file", "first_id", "last_id", "n_documents", "n_tokens", "n_bytes"]
    id_type = documents.schema["doc_id"].dataType.simpleString()
    place, path = fs.FileSystem.from_uri(folder)
    place.create_dir(path)
    texts = in_small_batches(documents).select("doc_id", whole_text("text").alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    shards = ordered.mapInArrow(write, f"task int, number int, file string, first_id {id_type}, last_id {id_type}, n_documents long, n_tokens long, n_bytes long")
    shards.write.parquet(f"{folder}/shards")
    return token_shards(documents.sparkSession, folder)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in ``folder``: file, first_id, last_id, n_documents, n_tokens, n_bytes and start.

    ``start`` counts the token ids of all shards before.
    """
    shards = spark.read.parquet(f"{folder}/shards").withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
    earlier = lambda window: F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per task that wrote shards.
    tasks = shards.groupBy("task").agg(F.sum("n_tokens").alias("n_tokens")).select("task", earlier(Window.orderBy("task")).alias("before"))
    within = shards.withColumn("start", earlier(Window.partitionBy("task").orderBy("number")))
    return within.join(tasks, "task").withColumn("start", F.col("start") + F.col("before")).drop("before", "task", "number")


def per_shard(shards: DataFrame, answer, schema: str) -> DataFrame:
    """What ``answer`` returns, as one record batch, for the start and the contents of every shard."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, file in zip(batch.column("start").to_pylist(), batch.column("file").to_pylist()):
                place, path = fs.FileSystem.from_uri(file)
                with place.open_input_stream(path) as stream:
                    yield from answer(start, Shard(stream.read()))

    let_workers_import(shards.sparkSession)
    return shards.select("start", "file").repartition(max(1, shards.count())).mapInArrow(read, schema)


def indexed_documents(shards: DataFrame) -> DataFrame:
    """doc_id, start (token ids of all documents before) and ids (unsigned 32-bit, little-endian) of every document."""

    def documents(start: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        ids, doc_ids = shard.ids().astype("<u4"), shard.documents.column("doc_id")
        starts = np.concatenate([[0], shard.documents.column("end").to_numpy()])
        for first in range(0, len(doc_ids), 1000):
            own = starts[first : first + 1001]
            offsets = pa.array(((own - own[0]) * 4).astype(np.int64)).buffers()[1]
            data = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(own) - 1, [None, offsets, pa.py_buffer(ids[own[0] : own[-1]])])
            yield pa.RecordBatch.from_arrays([doc_ids[first : first + 1000], pa.array(start + own[:-1]), data.cast(pa.binary())], ["doc_id", "start", "ids"])

    id_type = shards.schema["first_id"].dataType.simpleString()
    return per_shard(shards, documents, f"doc_id {id_type}, start long, ids binary")


def token_occurrences(shards: DataFrame, tokens: Iterable[int]) -> DataFrame:
    """token, doc_id and place (from 0 in its document) of every occurrence of the given token ids."""
    tokens = sorted(set(tokens))

    def occurrences(start: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        ends = shard.documents.column("end").to_numpy()
        for token in tokens:
            places = shard.places(token)
            owners = np.searchsorted(ends, places, "right")
            inside = places - np.concatenate([[0], ends])[owners]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), token)), shard.documents.column("doc_id").take(pa.array(owners)), pa.array(inside)], ["token", "doc_id", "place"])

    id_type = shards.schema["first_id"].dataType.simpleString()
    return per_shard(shards, occurrences, f"token long, doc_id {id_type}, place long")


def token_totals(shards: DataFrame, tokens: Iterable[int]) -> DataFrame:
    """token and n: how often the given token ids occur in the corpus."""
    tokens = sorted(set(tokens))

    def totals(start: int, shard: Shard) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array([shard.count(token) for token in tokens], pa.int64())], ["token", "n"])

    return per_shard(shards, totals, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def document_token_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Index all documents and read them back: each one's place, length and a checksum of its ids.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shards = write_token_index(table(spark, data_dir, "documents", "doc_id", "text"), path, job_folder(spark, "token_index"))
    n_tokens = F.expr("octet_length(ids) div 4")
    return indexed_documents(shards).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
