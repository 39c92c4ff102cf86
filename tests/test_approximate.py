"""Approximate statistics within their stated error bounds, checked against exact answers."""

from __future__ import annotations

import math

from landed import duckdb_for

from lapis.plans import dashboard_jobs, transform_jobs


def test_unit_price_quantiles_rank_within_one_percent(spark, sf_check):
    got = {r.product_code: r for r in transform_jobs.approx_unit_price_quantiles(spark, sf_check).collect()}
    con = duckdb_for(sf_check)
    exact = con.execute(
        "SELECT ncmCode, list_sort(list(metricFOB::DOUBLE / metricKG::DOUBLE)) FROM trade_bronze "
        "WHERE ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0 GROUP BY ncmCode"
    ).fetchall()
    assert len(got) == len(exact)
    for code, values in exact:
        n = len(values)
        row = got[code]
        assert row.n_rows == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{code}: {v} is not a value of the group"
            assert any(abs(r - target) <= slack for r in ranks), f"{code} q={q}: ranks {ranks[:3]} vs {target}"


def test_approximate_counts_within_five_percent(spark, sf_check):
    approx = dashboard_jobs.approx_overview_kpis(spark, sf_check).collect()[0]
    con = duckdb_for(sf_check)
    from lapis.plans.reference_sql import statement

    exports = statement("exports")
    exact = con.execute(
        f"SELECT count(DISTINCT country), count(DISTINCT product), count(DISTINCT state), count(*), sum(value_usd) "
        f"FROM ({exports})"
    ).fetchone()
    for got, want in zip((approx.n_countries, approx.n_products, approx.n_states), exact[:3]):
        allowed = max(1 if want < 20 else 0, 0.05 * want)
        assert abs(got - want) <= allowed
    assert approx.n_rows == exact[3]
    assert math.isclose(approx.total_usd, exact[4], rel_tol=1e-9)
