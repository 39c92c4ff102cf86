import math
import random

import numpy as np
from pyspark.sql import functions as F

from lapis.llm import inner_products
from lapis.llm.inner_products import choose_pivots, fixed_point, search_rings, top_products

SCHEMA = "vec_id long, vector array<long>, pivot string"


def brute(rows, k):
    fine = [(i, v) for i, v in rows if i is not None and v and None not in v]
    asks = {}
    for i, v in fine:
        if i % 10 == 0:
            asks[i] = min(asks.get(i, v), v)
    products = {q: sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in fine if i != q and len(a) == len(b))[:k] for q, a in asks.items()}
    return {(q, n, i, -s) for q, found in products.items() for n, (s, i) in enumerate(found, 1)}


def test_search_is_exact(spark, monkeypatch):
    rng = random.Random(2)
    near = lambda c: [c * (-1) ** j + rng.randrange(-9, 10) for j in range(5)]
    rows = [(k, near(rng.choice((0, 40, -90)))) for k in range(900)] + [(k, [7] * 5) for k in range(1000, 1300)]
    rows += [(2000, None), (2010, []), (2020, [1, None, 1, 1, 1]), (None, [9] * 5), (2030, [0] * 5), (20, [1, 2, 3, 4, 5])]
    rows += [(3000, [2**30, -(2**30)]), (3001, [2**30, 1]), (3002, [-1, 5]), (4000, [3])]
    for name, value in (("RING", 16), ("RINGS_AT_ONCE", 12), ("QUERIES_AT_ONCE", 40), ("SAMPLE", 100), ("PIVOTS", 5)):
        monkeypatch.setattr(inner_products, name, value)
    table = spark.createDataFrame([(i, v, "") for i, v in rows], SCHEMA).repartition(3)
    assert {tuple(r) for r in top_products(table, F.col("vec_id") % 10 == 0, 7).collect()} == brute(rows, 7)
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_bounds_spare_most_products():
    """Queries near a few of many groups multiply few pairs, and still find the best."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    points = (1000 * (centres := centres / np.linalg.norm(centres, axis=1)[:, None]).repeat(100, 0) + rng.normal(size=(4000, 12)) * 20).astype(np.int64)
    pivots = choose_pivots(points[::4].astype(float), 40)
    away = np.linalg.norm(points[:, None] - pivots, axis=2)
    nearest, rings = away.argmin(1), []
    for p in range(len(pivots)):
        mine = np.flatnonzero(nearest == p)
        mine = mine[np.argsort(away[mine, p])]
        for part in (mine[k : k + 25] for k in range(0, len(mine), 25)):
            rings.append((p, away[part[0], p], away[part[-1], p], (points[part] ** 2).sum(1).max(), part, points[part]))
    own = np.arange(0, 4000, 50)
    best, compared = search_rings(rings, pivots, own, points[own], 10)
    scores = points[own] @ points.T
    scores[np.arange(len(own)), own] = np.iinfo(np.int64).min
    assert (best.score == np.sort(scores, axis=1)[:, :-11:-1]).all()
    assert compared < 0.2 * scores.size


def test_fixed_point(spark):
    given = [[0.5, -0.0001, 1.0], [math.nan], [None], None, [math.inf], []]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(given)], "k int, v array<float>")
    got = [r.v for r in rows.select("k", fixed_point(F.col("v"), 1024).alias("v")).orderBy("k").collect()]
    assert got == [[512, -1, 1024], None, None, None, None, []]
