"""The largest inner products, found exactly by an index of distances from pivots.

Every vector is keyed by its nearest pivot and its distance from it. Vectors in that order are cut into
rings: all of one pivot, at neighbouring distances. For a query, the triangle inequality bounds how
near a ring's vectors can be, and with their greatest length, how large their inner products. Rings are
searched from the largest bound down, until no bound reaches the last of the best products found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.llm.text import stored

#: Pivots are centres of groups among at most this many vectors.
SAMPLE = 8_192
PIVOTS = 64

#: Vectors in a ring, and rings that one task searches for so many queries.
RING = 256
RINGS_AT_ONCE = 256
QUERIES_AT_ONCE = 4_096

_NONE = np.iinfo(np.int64).min


def fixed_point(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null where the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances of all points from all pivots."""
    out = np.empty((len(points), len(pivots)))
    for k, pivot in enumerate(pivots):
        gap = points - pivot
        out[:, k] = np.sqrt(np.einsum("ij,ij->i", gap, gap))
    return out


def choose_pivots(points: np.ndarray, count: int = PIVOTS, rounds: int = 8) -> np.ndarray:
    """Centres of groups of near points, by repeated averaging from points that lie far apart."""
    chosen, away = [points[0]], np.full(len(points), np.inf)
    while len(chosen) < min(count, len(points)):
        away = np.minimum(away, _distances(points, chosen[-1:])[:, 0])
        if not away.any():
            break
        chosen.append(points[away.argmax()])
    pivots = np.array(chosen)
    for _ in range(rounds):
        nearest = _distances(points, pivots).argmin(1)
        for k in range(len(pivots)):
            if (mine := nearest == k).any():
                pivots[k] = points[mine].mean(0)
    return pivots


class Best:
    """The largest products found so far for each query, largest first, ties by id."""

    def __init__(self, queries: int, k: int):
        self.score, self.id = np.full((queries, k), _NONE), np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer one ring's vectors, with a row of ``scores`` for each query; ``_NONE`` is no score."""
        k = self.score.shape[1]
        least = self.score[queries, -1]
        if scores.shape[1] > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > _NONE))
        touched = np.unique(row)
        if not len(touched):
            return
        row = np.append(np.repeat(touched, k), row)
        score = np.append(self.score[queries[touched]].ravel(), scores[row[len(touched) * k :], column])
        found = np.append(self.id[queries[touched]].ravel(), ids[column])
        order = np.lexsort((found, ~score, row))
        row, score, found = row[order], score[order], found[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        self.score[queries[row[kept]], place[kept]] = score[kept]
        self.id[queries[row[kept]], place[kept]] = found[kept]


def search_rings(rings: list[tuple], pivots: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[Best, int]:
    """The best products of each query with the rings' vectors, and how many pairs were multiplied.

    A ring is its pivot's number, its least and greatest distance from it, its greatest squared length,
    its ids and its vectors. A vector with the query's own id is left out.
    """
    best, compared = Best(len(own), k), 0
    asked = queries.astype(np.float64)
    squared, away = np.einsum("ij,ij->i", asked, asked), _distances(asked, pivots)
    pivot, low, high, longest = (np.array(x) for x in list(zip(*rings))[:4])
    away = away[:, pivot]
    gap = np.maximum(np.maximum(low - away, away - high), 0)
    # The margin covers rounding: a bound is never below a product.
    bound = (squared[:, None] + longest - gap**2) / 2 + 1e-9 * (squared[:, None] + longest) + 1
    order, most = np.argsort(-bound, axis=1), np.abs(queries).max(initial=0)
    open_ = np.arange(len(own))
    for step in range(len(rings)):
        ring = order[open_, step]
        open_ = open_[bound[open_, ring] >= best.score[open_, -1]]
        if not len(open_):
            break
        ring = order[open_, step]
        for r in np.unique(ring):
            who, ids, vectors = open_[ring == r], rings[r][4], rings[r][5]
            # Products of whole numbers are exact in doubles up to 2**53, and much faster.
            exact = float(most) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53
            scores = (asked[who] @ vectors.astype(np.float64).T).astype(np.int64) if exact else queries[who] @ vectors.T
            scores[own[who][:, None] == ids] = _NONE
            best.add(who, scores, ids)
            compared += scores.size
    return best, compared


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, width)


def build_rings(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The index of ``vec_id`` and ``vector``: a row for each ring of at most ``RING`` vectors."""
    width, size = pivots.shape[1], RING

    def key(batches):
        for batch in batches:
            points = _matrix(pa.chunked_array([batch["vector"]]), width).astype(np.float64)
            away = _distances(points, pivots)
            nearest = away.argmin(1)
            yield batch.append_column("pivot", pa.array(nearest, pa.int32())).append_column("away", pa.array(away[np.arange(len(away)), nearest]))

    def cut(batches):
        for batch in batches:
            pivot, away = batch["pivot"].to_numpy(), batch["away"].to_numpy()
            points = _matrix(pa.chunked_array([batch["vector"]]), width)
            longest = np.einsum("ij,ij->i", points.astype(np.float64), points.astype(np.float64))
            first = np.append(0, np.flatnonzero(pivot[1:] != pivot[:-1]) + 1)
            at = np.concatenate([np.arange(a, b, size) for a, b in zip(first, [*first[1:], len(pivot)])]) if len(pivot) else first[:0]
            ends = np.append(at[1:], len(pivot))[: len(at)]
            offsets = pa.array(np.append(at, len(pivot)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array(pivot[at]), pa.array(away[at]), pa.array(away[ends - 1]), pa.array([longest[a:b].max() for a, b in zip(at, ends)], pa.float64()),
                pa.ListArray.from_arrays(offsets, batch["vec_id"]), pa.ListArray.from_arrays(pa.array(np.append(at, len(pivot)) * width, pa.int32()), pa.array(points.ravel())),
            ], ["pivot", "low", "high", "longest", "ids", "vectors"])

    keyed = stored(rows.mapInArrow(key, "vec_id long, vector array<long>, pivot int, away double"), "keyed")
    # Ids spread vectors at one distance, such as copies, over several tasks.
    ordered = keyed.repartitionByRange("pivot", "away", "vec_id").sortWithinPartitions("pivot", "away", "vec_id")
    return stored(ordered.mapInArrow(cut, "pivot int, low double, high double, longest double, ids array<long>, vectors array<long>"), "rings")


def top_products(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` largest inner products of each row that meets the condition ``queries`` with other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller id. The answer is exact for every choice of
    pivots, as long as products fit 64 bits. Null and empty vectors, those with null components, and rows
    without id take no part; vectors of different lengths are never compared. An id that occurs with
    several vectors asks with the smallest of them.
    """
    spark = vectors.sparkSession
    fine = F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())
    rows = stored(vectors.filter(fine).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), F.coalesce(queries, F.lit(False)).alias("asks")), "vectors")
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.LongType())])
    found = spark.createDataFrame([], schema)
    for width, in rows.select(F.size("vector")).distinct().collect():
        found = found.union(_search(rows.filter(F.size("vector") == width), width, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(rows: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of each group of rings' best products, for vectors of one length."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(SAMPLE).select("vector").toArrow()
    pivots = choose_pivots(_matrix(sample["vector"], width).astype(np.float64))
    rings = build_rings(rows.select("vec_id", "vector"), pivots)
    asked = rows.filter("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    groups, blocks = (-(-n // at_once) or 1 for n, at_once in ((rings.count(), RINGS_AT_ONCE), (asked.count(), QUERIES_AT_ONCE)))
    # Each group has rings of all pivots and distances, and meets each block of queries in one task.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rings.withColumn("group", F.pmod(F.xxhash64("pivot", "low", "ids"), F.lit(groups)).cast("int")).withColumn("block", every(blocks))
    sent = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("group", every(groups))

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(held) or not len(wanted):
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        own, ids = wanted["vec_id"].to_numpy(), [x.values.to_numpy() for x in held["ids"]]
        points = [x.values.to_numpy().reshape(-1, width) for x in held["vectors"]]
        keys = (held[n].to_pylist() for n in ("pivot", "low", "high", "longest"))
        best, _ = search_rings(list(zip(*keys, ids, points)), pivots, own, _matrix(wanted["vector"], width), k)
        some = best.score > _NONE
        return pa.table({"query_id": np.repeat(own, some.sum(1)), "vec_id": best.id[some], "score": best.score[some]})

    return held.groupBy("group", "block").cogroup(sent.groupBy("group", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
