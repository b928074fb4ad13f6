"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles: how often each occurs,
times how rare it is in the corpus.  Improved consistent weighted sampling draws
shingles so that two documents draw the same one with a probability equal to
their weighted Jaccard similarity.  Documents that agree on all samples of a
band are compared exactly, and linked documents form a class.

The comparison counts the words in passages that both texts have, whatever their
weight.  Counting shingles instead would lose near copies: one changed word
alters five shingles, and in a large group of copies the words they share are the
commoner ones.

A bucket's members first meet only its lightest one, which joins most of a group
of copies.  Then, where a bucket still holds several classes, members of
different classes meet.  Texts that share a long passage with very many others
fill large buckets.  Two of them that are similar beyond that passage also share
shingles that fewer texts hold.  If few do, all holders of such a shingle meet; if
many do, they meet the lightest holder.  Members of large buckets also meet in
narrower ones, which agree on more bands.  So the work grows with the documents,
not with their pairs.

The lightest one is enough because of this: if a text c holds all that a and b have
in common and is no heavier than b, then a is at least as similar to c as to b.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from baitscan.llm.tables import in_small_batches, table, whole_text
from baitscan.operators.components import connected_components
from baitscan.session import stored

WORDS = 5
SIMILARITY = 0.8
# Two texts that differ in scattered words, one in twelve, draw the same shingle with a
# probability of about 0.42 and so agree on a band in 96% of cases; one in twenty, in 99.9%.
BANDS = 18
BAND_SAMPLES = 2
# Pairs whose samples agree less than this are not compared: a pair with one word in
# twelve changed falls below it once in about 200 times.
LEAST_AGREEMENT = 0.2
# Shingles in at least this share of documents weigh less, the more the commoner.
# There are at most (mean shingles of a document / COMMON_SHARE) of them, however
# large the corpus, so their table can be broadcast.
COMMON_SHARE = 0.01
RARE_WEIGHT = 1.5
# A bucket holds the documents that agree on a band, or on this many bands in a row.
DEPTHS = (1, 2, 4, 8)
# In buckets, and among the holders of a shingle, up to this size all classes meet;
# in larger ones all meet the lightest.
SMALL_BUCKET = 32

KNOWN_WORDS = 1 << 17
COUNTED_AT_ONCE = 1 << 21
SAMPLED_AT_ONCE = 1 << 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of the words met lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sequence(text: str, hashes: WordHashes) -> tuple[np.ndarray, int]:
    """The hashes of a text's shingles in text order, and how many words each has.

    Words are separated by ASCII white space and compared without ASCII case.  A
    text of fewer than five words is one shingle; one without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64), WORDS
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    found = values[: len(words) - width + 1].copy()
    for i in range(1, width):
        found ^= found >> np.uint64(32)
        found *= MULTIPLIER
        found += values[i : len(words) - width + 1 + i]
    found ^= found >> np.uint64(29)
    return found, width


def shingles(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's different shingles, ascending, and how often each occurs."""
    return np.unique(shingle_sequence(text, hashes)[0], return_counts=True)


def words_shared(own: np.ndarray, other: np.ndarray, width: int) -> int:
    """How many words of a text lie in shingles that the other text has, too."""
    return int(np.count_nonzero(np.convolve(np.isin(own, other), np.ones(width, np.int64))))


def common_shingles(texts: DataFrame, share: float = COMMON_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """The shingles in at least ``share`` of all documents, ascending, and their shares.

    Tasks count the documents of each shingle in runs of about two million
    shingles and pass on those found twice or more in a run; what that leaves out
    is at most one document per run.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, parts, size, documents = WordHashes(), [], 0, 0

        def run() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *parts]), return_counts=True)
            often = n >= max(2, share / 10 * documents)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(found[often].view(np.int64), 0)), pa.array(np.append(n[often], 0)), pa.array([0] * int(often.sum()) + [documents])],
                ["shingle", "n", "documents"],
            )

        for batch in batches:
            for text in batch.column("text"):
                found, _ = shingles(text.as_py(), hashes)
                parts.append(found)
                size += len(found)
                documents += 1
                if size >= COUNTED_AT_ONCE:
                    yield run()
                    parts, size, documents = [], 0, 0
        yield run()

    counted = stored(texts.select("text").mapInArrow(count, "shingle long, n long, documents long"), "shingle_counts")
    total = counted.agg(F.sum("documents")).first()[0] or 0
    rows = counted.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, share * total)).collect()
    values = np.array([row.shingle for row in rows], np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.array([row.n / total for row in rows])[order]


def weights(found: np.ndarray, times: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Term frequency times inverse document frequency, the latter from 1 to RARE_WEIGHT."""
    idf = np.full(len(found), RARE_WEIGHT)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], found), len(common[0]) - 1)
        known = common[0][at] == found
        rarity = np.log(np.minimum(common[1][at[known]], 1)) / np.log(COMMON_SHARE)
        idf[known] = 1 + (RARE_WEIGHT - 1) * np.minimum(rarity, 1)
    return times * idf


@lru_cache(maxsize=1)
def sampling_tables() -> tuple[np.ndarray, ...]:
    """65,536 equally likely values each of the distributions that sampling draws from.

    r and c are gamma(2, 1) variables and b is uniform; returned are r, 1 / r, b
    and log c, looked up by 16 bits of a shingle's hash.
    """
    share = (np.arange(1 << 16) + 0.5) / (1 << 16)
    grid = np.linspace(0, 40, 400_001)
    gamma = np.interp(share, 1 - (1 + grid) * np.exp(-grid), grid)
    return tuple(x.astype(np.float32) for x in (gamma, 1 / gamma, share, np.log(gamma)))


def samples(found: np.ndarray, weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The samples of several documents, whose shingles follow each other from ``starts`` on.

    For each sample every shingle gets a value that depends on itself and on its
    weight alone, and a document draws its lowest.  A sample is identified by
    the shingle and the level of its weight.
    """
    r, r_inverse, b, log_c = sampling_tables()
    log_weight = np.log(weight).astype(np.float32)
    positions = np.arange(len(found), dtype=np.uint64)
    drawn = np.empty((len(starts), BANDS * BAND_SAMPLES), np.uint64)
    for k in range(drawn.shape[1]):
        mixed = (found + np.uint64((k + 1) * 0xD1342543DE82EF95 % (1 << 64))) * MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        parts = mixed.view(np.uint16).reshape(-1, 4)
        scale, shift = r[parts[:, 3]], b[parts[:, 2]]
        level = np.floor(log_weight * r_inverse[parts[:, 3]] + shift)
        value = log_c[parts[:, 1]] - scale * (level - shift + np.float32(1)) + np.float32(64)
        # Positive floats sort as their bits do, so one integer holds value and place.
        lowest = np.minimum.reduceat(value.view(np.uint32).astype(np.uint64) << np.uint64(32) | positions, starts)
        at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        drawn[:, k] = found[at] * MULTIPLIER + level[at].astype(np.int64).view(np.uint64) + np.uint64(k)
    return drawn


def signatures(texts: DataFrame, common) -> DataFrame:
    """doc_id, text_key, weight, the key of each band and 16 bits of each sample, per row.

    Texts without words have no bands.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            keys, drawn, waiting, size = [], [None] * len(batch), [], 0
            total = [0.0] * len(batch)

            def draw() -> None:
                starts = np.cumsum([0, *(len(found) for _, found, _ in waiting[:-1])])
                found, weight = (np.concatenate([one[i] for one in waiting]) for i in (1, 2))
                for (row, _, _), own in zip(waiting, samples(found, weight, starts)):
                    drawn[row] = own

            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                keys.append(xxhash.xxh3_128_digest(text.encode()))
                found, times = shingles(text, hashes)
                if len(found):
                    waiting.append((row, found, weights(found, times, common.value)))
                    total[row] = float(waiting[-1][2].sum())
                    size += len(found)
                if waiting and size >= SAMPLED_AT_ONCE:
                    draw()
                    waiting, size = [], 0
            if waiting:
                draw()
            bands, sketches = [], []
            for own in drawn:
                groups = own.reshape(BANDS, BAND_SAMPLES) if own is not None else ()
                bands.append([xxhash.xxh3_64_intdigest(group.tobytes(), i) - (1 << 63) for i, group in enumerate(groups)])
                sketches.append((own >> np.uint64(40)).astype(np.uint16).tobytes() if own is not None else b"")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(total), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["doc_id", "text_key", "weight", "bands", "sketch"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {id_type}, text_key binary, weight double, bands array<long>, sketch binary")


def shingle_holders(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Which of ``texts`` (doc_id, weight, text) meet because they share a shingle.

    Returns bucket, first and node of the holders of each shingle that few texts
    have, and the pairs (a, b) of the lightest holder and another one for each
    shingle that more have.  Shingles with the same holders make one bucket.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for node, rank, text in zip(*(batch.column(name) for name in ("doc_id", "rank", "text"))):
                found, _ = shingles(text.as_py(), hashes)
                yield pa.RecordBatch.from_arrays([pa.repeat(node, len(found)), pa.repeat(rank, len(found)), pa.array(found.view(np.int64))], ["node", "rank", "shingle"])

    # One integer that sorts by weight, in eighths, and tells texts of equal weight apart.
    eighths = F.least(F.floor(F.col("weight") * 8), F.lit((1 << 31) - 1))
    ranked = texts.select("doc_id", F.shiftleft(eighths, 32).bitwiseOR(F.xxhash64("doc_id").bitwiseAND((1 << 32) - 1)).alias("rank"), "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    holders = stored(ranked.mapInArrow(split, f"node {id_type}, rank long, shingle long"), "shingle_holders")
    held = stored(holders.groupBy("shingle").agg(F.count("*").alias("n"), F.min("rank").alias("lowest")).where("n > 1"), "shared_shingles")

    rare = held.where(F.col("n") <= SMALL_BUCKET).select("shingle")
    together = holders.join(rare, "shingle", "left_semi").groupBy("shingle").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    buckets = together.select("nodes").distinct().select(F.xxhash64("nodes").alias("bucket"), F.col("nodes")[0].alias("first"), F.explode("nodes").alias("node"))

    often = held.where(F.col("n") > SMALL_BUCKET).select("shingle", "lowest")
    towards = holders.join(often, "shingle").where("rank <> lowest").select("lowest", F.col("node").alias("b")).distinct()
    lightest = ranked.select(F.col("rank").alias("lowest"), F.col("doc_id").alias("a")).distinct()
    return buckets, towards.join(lightest, "lowest").select("a", "b")


@F.arrow_udf(DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The share of equal samples."""
    if not len(left):
        return pa.array([], pa.float64())
    left, right = (np.frombuffer(b"".join(side.to_pylist()), np.uint16).reshape(len(side), -1) for side in (left, right))
    return pa.array(np.mean(left == right, axis=1))


def similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts share ``similarity`` or more of all their words.

    Words count as shared where they lie in a shingle of both texts; their number
    is divided by that of both texts' words, shared ones counted once.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, last = WordHashes(), (None, None)
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left = left.as_py()
                if last[0] != left:
                    last = (left, shingle_sequence(left, hashes))
                (one, width), (other, other_width) = last[1], shingle_sequence(right.as_py(), hashes)
                shared = min(words_shared(one, other, width), words_shared(other, one, other_width))
                words = len(one) + width + len(other) + other_width - 2
                keep.append(shared >= similarity * (words - shared) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    id_type = pairs.schema["a"].dataType.simpleString()
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(compare, f"a {id_type}, b {id_type}")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id, class_id and text_key of every row of ``documents``.

    Rows are of one class if their texts are equal, or linked, directly or
    through others, by sharing ``similarity`` or more of their words (``similar``).  ``class_id`` is
    the smallest doc_id of the class.  A null text counts as an empty one; texts
    without words are linked to equal texts only.  A row without doc_id gets the
    class of its text, null if no other row has it.  Uses only doc_id and text.
    """
    spark = documents.sparkSession
    texts = in_small_batches(documents).select("doc_id", whole_text("text").alias("text"))
    common = spark.sparkContext.broadcast(common_shingles(texts))
    signed = stored(signatures(texts, common), "signatures")

    # One node for each different text, named by its smallest doc_id; a doc_id on
    # rows of different texts joins them.
    nodes = stored(
        signed.where("doc_id IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("node"), F.any_value("weight").alias("weight"), F.any_value("bands").alias("bands"), F.any_value("sketch").alias("sketch")),
        "distinct_texts",
    )
    members = nodes.select("node", "weight", "bands", F.posexplode("bands").alias("at", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    ring = F.concat("bands", "bands")
    keys = F.array(*(F.struct(F.lit(depth).alias("depth"), F.xxhash64(F.slice(ring, F.col("at") + 1, depth)).alias("bucket")) for depth in DEPTHS))
    held = stored(members.join(shared, "band", "left_semi").select("node", "weight", "at", F.inline(keys)), "bucket_members")
    lightest = F.min(F.struct("weight", "node")).getField("node")
    buckets = stored(held.groupBy("bucket").agg(lightest.alias("first"), F.count("*").alias("n")).where("n > 1"), "buckets")
    crowded = stored(held.drop("weight").join(buckets, "bucket"), "shared_buckets")
    sketches = nodes.select("node", "sketch")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that are similar; only texts of pairs whose samples agree are fetched."""
        agreeing = (
            pairs.join(sketches.toDF("a", "left"), "a")
            .join(sketches.toDF("b", "right"), "b")
            .where(agreement("left", "right") >= LEAST_AGREEMENT)
            .select("a", "b")
        )
        agreeing = stored(agreeing, "candidate_pairs")
        asked = stored(agreeing.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
        compared = stored(texts.join(asked, "doc_id").select(F.col("doc_id").alias("node"), "text"), "candidate_texts")
        return stored(similar(agreeing, compared, similarity), "links")

    links = linked(crowded.where("node <> first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct())
    classes = stored(connected_components(links), "classes")

    class_of = lambda column: classes.select(F.col("node").alias(column), F.col("component").alias(f"{column}_class"))
    widest = crowded.where(F.col("n") <= SMALL_BUCKET).groupBy("node", "at").agg(F.min(F.struct("depth", "bucket", "first")).alias("widest"))
    packed = stored(crowded.where((F.col("depth") == 1) & (F.col("n") > SMALL_BUCKET)).select("node").distinct().join(nodes, "node").select(F.col("node").alias("doc_id"), "weight"), "crowded_texts")
    rare, towards_lightest = shingle_holders(stored(texts.join(packed, "doc_id").distinct(), "texts_of_crowded"))
    known = (
        widest.select("node", "widest.bucket", "widest.first")
        .unionByName(rare)
        .join(class_of("node"), "node", "left")
        .join(class_of("first"), "first", "left")
        .select("bucket", "node", F.coalesce("node_class", "node").alias("class"), F.coalesce("first_class", "first").alias("first_class"))
        .withColumn("outside", F.col("class") != F.col("first_class"))
    )
    known = stored(known, "bucket_classes")
    outside = known.where("outside").select("bucket", F.col("node").alias("a"), F.col("class").alias("a_class"))
    across = (
        outside.join(known.select("bucket", F.col("node").alias("b"), F.col("class").alias("b_class"), "outside"), "bucket")
        .where("a_class <> b_class AND (a < b OR NOT outside)")
        .select("a", "b")
    )
    apart = (
        towards_lightest.join(class_of("a"), "a", "left")
        .join(class_of("b"), "b", "left")
        .where(F.coalesce("a_class", "a") != F.coalesce("b_class", "b"))
        .select("a", "b")
    )
    links = links.union(linked(across.union(apart).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()))
    classes = connected_components(links)
    named = nodes.select("node", "text_key").join(classes, "node", "left").select("text_key", F.coalesce("component", "node").alias("class_id"))
    return signed.select("doc_id", "text_key").join(named, "text_key", "left").select("doc_id", "class_id", "text_key")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all columns.

    Of rows with the same doc_id one stays; rows without doc_id go.
    """
    classes = stored(near_duplicate_classes(documents).where("doc_id IS NOT NULL"), "document_classes")
    # The documents to drop are few beside those to keep, whose texts need not move.
    more = stored(classes.where("doc_id <> class_id").select("doc_id").distinct(), "dropped_documents")
    again = stored(classes.where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated_rows")
    once = documents.where("doc_id IS NOT NULL").join(more.union(again), "doc_id", "left_anti")
    return once.union(documents.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*documents.columns)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", "class_id")
