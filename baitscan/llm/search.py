"""Exact search for the vectors with the highest inner products.

The vectors are cut into shards, each a KD-tree: median splits down to small
leaves, every node with its tight bounding box.  Blocks of queries meet every
shard.  A query visits a shard's nodes best first, by the highest inner product
that any point of the box could have, and stops where that is below its kth best
score so far, which a task carries from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from baitscan.llm.tables import table
from baitscan.session import stored

SHARD_ROWS = 4096
LEAF_ROWS = 128
BLOCK_ROWS = 1024
# Blocks of queries whose kth scores a task remembers.
KNOWN_BLOCKS = 4096
BEST = 5
QUERY_EVERY = 50
SCALE = 256


class Tree:
    """A KD-tree over the rows of ``points``; node i has the children 2i and 2i + 1."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.lexsort((ids,))
        self.spans, self.low, self.high = {}, {}, {}
        todo = [(1, 0, len(ids))]
        while todo:
            node, start, end = todo.pop()
            rows = order[start:end]
            inside = points[rows]
            self.spans[node], self.low[node], self.high[node] = (start, end), inside.min(0), inside.max(0)
            widest = int(np.argmax(self.high[node] - self.low[node]))
            if end - start > leaf_rows and self.high[node][widest] > self.low[node][widest]:
                middle = (end - start) // 2
                order[start:end] = rows[np.argpartition(inside[:, widest], middle, kind="introselect")]
                todo += [(2 * node, start, start + middle), (2 * node + 1, start + middle, end)]
        self.ids, self.points = ids[order], points[order]
        self.nodes = {node: i for i, node in enumerate(self.spans)}
        self.visited = 0  # leaves, over all searches

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query could have within each node's box."""
        low, high = np.array(list(self.low.values())), np.array(list(self.high.values()))
        return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T

    def search(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int, known: float = np.inf) -> list[tuple]:
        """The best of this tree's candidates, at most ``k``: (-score, id).

        Candidates with a -score above ``known`` are left out; it is the kth best
        of other trees.
        """
        heap, best, worst = [(-bounds[0], 1)], [], known
        while heap:
            bound, node = heapq.heappop(heap)
            if bound > worst:
                break
            if 2 * node in self.nodes:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(heap, (-bounds[self.nodes[child]], child))
                continue
            self.visited += 1
            start, end = self.spans[node]
            scores = -(self.points[start:end] @ query)
            found = [(scores[i], self.ids[start + i]) for i in np.flatnonzero(scores <= worst) if self.ids[start + i] != query_id]
            best = sorted(best + found)[:k]
            worst = min(worst, best[-1][0]) if len(best) == k else worst
        return best


def packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """The vectors as blocks of at most ``rows``, each one row: ids and components as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(ids: list, points: list) -> pa.RecordBatch:
            width = max(1, *map(len, points))
            matrix = np.zeros((len(ids), width))
            for row, point in enumerate(points):
                matrix[row, : len(point)] = point
            columns = [[np.array(ids, np.int64).tobytes()], [matrix.tobytes()], [width]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int32()))], [f"{name}_{c}" for c in ("ids", "points", "width")])

        ids, points = [], []
        for batch in batches:
            ids += batch.column("vec_id").to_pylist()
            points += [value.values.to_numpy() for value in batch.column("point")]
            while len(ids) >= rows:
                yield block(ids[:rows], points[:rows])
                ids, points = ids[rows:], points[rows:]
        if ids:
            yield block(ids, points)

    return vectors.mapInArrow(pack, f"{name}_ids binary, {name}_points binary, {name}_width int")


def unpacked(ids: bytes, points: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(points).reshape(len(ids), width)


def resized(points: np.ndarray, width: int) -> np.ndarray:
    """The points with zeros added or components removed that no partner has."""
    return np.pad(points[:, :width], ((0, 0), (0, max(0, width - points.shape[1]))))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """Each query's ``k`` vectors of the highest inner product, equal ones by smaller id.

    Both tables have vec_id (long) and point (array<double> of whole numbers,
    whose inner products stay below 2**53).  Returns query_id, rank (from 1),
    vec_id and score.  A query is no candidate of its own.  A missing component
    counts as 0; a repeated row is a candidate as often as it occurs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(block: tuple, best: list) -> pa.RecordBatch:
            rows = [(query, vector, -score) for query, found in zip(block[0], best) for score, vector in found]
            query, vector, score = np.array(rows, np.int64).reshape(-1, 3).T
            return pa.RecordBatch.from_arrays([pa.array(query), pa.array(vector), pa.array(score)], ["query_id", "vec_id", "score"])

        shard, known = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard_ids"] != shard:
                    shard = row["shard_ids"]
                    tree = Tree(*unpacked(row["shard_ids"], row["shard_points"], row["shard_width"]))
                block = unpacked(row["query_ids"], row["query_points"], row["query_width"])
                asked = resized(block[1], tree.points.shape[1])
                key = xxhash.xxh3_128_digest(row["query_ids"] + row["query_points"])
                worst = known.pop(key, None)
                worst = np.full(len(asked), np.inf) if worst is None else worst
                best = [tree.search(*one, k=k, known=limit) for *one, limit in zip(block[0], asked, tree.bounds(asked), worst)]
                known[key] = np.minimum(worst, [found[-1][0] if len(found) == k else np.inf for found in best])
                if len(known) > KNOWN_BLOCKS:
                    known.pop(next(iter(known)))
                yield results(block, best)

    shards = stored(packed(vectors, SHARD_ROWS, "shard"), "vector_shards")
    blocks = stored(packed(queries, BLOCK_ROWS, "query"), "query_blocks")
    found = blocks.crossJoin(shards).mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are scaled by 256 and rounded down, so scores are exact.
    Embeddings that are null, or hold a null, infinite or NaN component, take no
    part.
    """
    component = lambda x: F.floor(SCALE * x.cast("double")).cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (
        table(spark, data_dir, "embeddings", "vec_id", "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
        .select("vec_id", F.transform("embedding", component).alias("point"))
    )
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
