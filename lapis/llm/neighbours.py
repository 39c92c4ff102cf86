"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree's node picks a vector and splits the rest by their distance from it. For a query at a known
distance from that vector, the triangle inequality bounds the distances of either half; a half that
cannot hold a nearer vector than those found is passed over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a tree, and in its leaves.
SHARD = 16_384
LEAF = 256

#: Queries that one task puts to a shard.
QUERIES_AT_ONCE = 8_192


def distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision."""
    gap = points - to
    return np.sqrt(np.einsum("...i,...i->...", gap, gap))


class Best:
    """The nearest vectors found so far for each query, nearest first, ties by id."""

    def __init__(self, n: int, k: int):
        self.distance, self.id = np.full((n, k), np.inf), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, distance: np.ndarray, ids: np.ndarray) -> None:
        k = self.distance.shape[1]
        distance = np.concatenate([self.distance[queries], distance], 1)
        ids = np.concatenate([self.id[queries], np.broadcast_to(ids, (len(queries), ids.shape[-1]))], 1)
        order = np.lexsort((ids, distance), axis=1)[:, :k]
        self.distance[queries], self.id[queries] = np.take_along_axis(distance, order, 1), np.take_along_axis(ids, order, 1)


class VantageTree:
    """A tree over vectors. Equal distances from a node's vector may lie in either half."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        self.ids, self.points, self.inner = ids, points, None
        if len(ids) > leaf:
            self.vantage = points[0]
            away = distances(points, self.vantage)
            order = np.argsort(away, kind="stable")
            halves = np.split(order, [len(order) // 2])
            self.inner = [(VantageTree(ids[h], points[h], leaf), away[h].min(), away[h].max()) for h in halves]
            self.ids = self.points = None

    def search(self, best: Best, own: np.ndarray, queries: np.ndarray, which: np.ndarray, factor: float) -> None:
        """Offer this tree's vectors to the queries ``which``, except those with a query's own id.

        A half is passed over if its bound times ``factor`` is beyond the farthest neighbour found.
        """
        if not len(which):
            return
        if self.inner is None:
            for part in np.array_split(which, -(-len(which) // 128)):
                away = distances(self.points[None], queries[part][:, None])
                away[own[part][:, None] == self.ids] = np.inf
                best.add(part, away, np.where(np.isinf(away), np.iinfo(np.int64).max, self.ids))
            return
        away = distances(queries[which], self.vantage)
        bounds = [np.maximum(np.maximum(low - away, away - high), 0) for _, low, high in self.inner]
        near = bounds[0] <= bounds[1]
        for half, first in ((0, near), (1, ~near), (0, ~near), (1, near)):
            bound = bounds[half][first]
            # The margin keeps ties that rounding would hide.
            open_ = bound * factor <= best.distance[which[first], -1] * (1 + 1e-9) + 1e-12
            self.inner[half][0].search(best, own, queries, which[first][open_], factor)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, k: int = 10, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest other vectors of each row that meets the condition ``queries``.

    ``vectors`` has ``vec_id`` and ``embedding``; all usable ones are indexed, in shards of about
    ``SHARD``, and every shard answers every query. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller id. With ``factor`` 1
    the answer is exact; a larger one skips more. Rows without id take no part, nor do vectors of
    another length than the query's. An id that occurs with several vectors asks with the smallest.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    asked = rows.filter(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sizes = rows.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).collect()
    shards = {r.width: -(-r.n // SHARD) for r in sizes}
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = F.create_map(*(F.lit(x) for pair in shards.items() for x in pair))[F.size("embedding")]
    blocks = -(-asked.count() // QUERIES_AT_ONCE) or 1
    # Each shard meets each block of queries in one task.
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    held = rows.select(
        F.size("embedding").alias("width"), F.pmod(F.xxhash64("vec_id"), count).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding",
    )
    sent = asked.select(F.size("embedding").alias("width"), F.explode(F.sequence(F.lit(0), (count - 1).cast("int"))).alias("shard"), block.alias("block"), "vec_id", "embedding")

    def search(points: pa.Table, wanted: pa.Table) -> pa.Table:
        out = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not len(points) or not len(wanted):
            return pa.table(out)
        width = points["width"][0].as_py()
        ids, own = points["vec_id"].to_numpy(), wanted["vec_id"].to_numpy()
        place, ask = (t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (points, wanted))
        best = Best(len(own), k)
        VantageTree(ids, place).search(best, own, ask, np.arange(len(own)), factor)
        found = np.isfinite(best.distance)
        return pa.table({"query_id": np.repeat(own, found.sum(1)), "vec_id": best.id[found], "score": best.distance[found]})

    keys = ("width", "shard", "block")
    found = held.groupBy(*keys).cogroup(sent.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
