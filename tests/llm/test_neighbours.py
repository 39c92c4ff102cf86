import math
import random

import pytest
from pyspark.sql import functions as F

from lapis.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, k):
    fine = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    return {(q, n): (i, pytest.approx(d)) for q, a in fine if q % 10 == 0 for n, (d, i) in enumerate(sorted((math.dist(a, b), i) for i, b in fine if i != q)[:k], 1)}


def test_factor_one_is_exact(spark, monkeypatch):
    rng = random.Random(12)
    near = lambda c: [c + rng.randrange(-8, 9) / 16 for _ in range(6)]
    rows = [(k, near(rng.choice((0, 4, 9)))) for k in range(900)] + [(k, [1.0] * 6) for k in range(1000, 1100)]
    rows += [(2000, None), (2010, [0.0] * 6), (2020, [None] * 6), (2030, [math.nan] * 6), (2040, [math.inf] * 6), (2050, []), (None, [1.0] * 6)]
    monkeypatch.setattr(neighbours, "LEAF", 16)
    monkeypatch.setattr(neighbours, "SHARD", 400)
    monkeypatch.setattr(neighbours, "QUERIES_AT_ONCE", 50)
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, 7).collect()}
    assert got == brute(rows, 7)
    some = neighbours.nearest(table, F.col("vec_id") % 10 == 0, 7, factor=1.5).collect()
    assert sum((r.vec_id, r.score) == got[r.query_id, r.rank] for r in some) >= 0.9 * len(got)


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(0, [1.0], 0), (3, [2.0], 0)], SCHEMA)
    assert [tuple(r) for r in neighbours.nearest(one, F.col("vec_id") == 0).collect()] == [(0, 1, 3, 1.0)]
    assert neighbours.nearest(one.limit(0), F.lit(True)).count() == 0
