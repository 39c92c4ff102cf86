"""Queries without reference SQL, checked by exact round trips against their parts."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from lapis import schemas
from lapis.operators import reports
from lapis.plans import dashboard_jobs
from lapis.plans.pipeline import Pipeline, query_marts, run_transform_job
from lapis.sources.storage import WRITE_PREFIX, land_batches, landed_batches, new_work_root, read_bronze


def _tidy(rows, key, metrics):
    return {(key(r), m): float(getattr(r, m)) for r in rows for m in metrics}


def test_dashboard_overview_equals_its_figures(spark, sf_small):
    got = {}
    for r in dashboard_jobs.dashboard_overview(spark, sf_small).collect():
        got.setdefault(r.figure, {})[(r.key, r.metric)] = r.value
    sliced = reports.slice_exports(Pipeline.from_source_dir(spark, sf_small).exports)
    expected = {
        "kpis": _tidy(reports.overview_kpis(sliced).collect(), lambda r: None,
                      ["total_usd", "n_countries", "n_products", "n_states", "n_rows"]),
        "monthly_trend": _tidy(reports.monthly_trend(sliced).collect(), lambda r: r.period, ["value_usd"]),
        "top_countries": _tidy(reports.top_countries(sliced).collect(), lambda r: r.country, ["value_usd", "rank"]),
        "product_mix": _tidy(reports.product_mix(sliced).collect(), lambda r: r.product, ["value_usd", "share"]),
        "state_breakdown": _tidy(reports.state_breakdown(sliced).collect(), lambda r: r.state, ["value_usd", "rank"]),
        "top_country_heatmap": _tidy(reports.top_country_heatmap(sliced).collect(), lambda r: r.country,
                                     [f"m{m:02d}" for m in range(1, 13)]),
    }
    assert set(got) == set(expected)
    for figure, values in expected.items():
        assert set(got[figure]) == set(values), figure
        for k, v in values.items():
            assert math.isclose(got[figure][k], v, rel_tol=1e-9, abs_tol=1e-9), (figure, k)


def test_query_marts_binds_arguments_over_published_tables(spark, sf_small):
    root = new_work_root(spark, "test-marts")
    run_transform_job(Pipeline.from_source_dir(spark, sf_small), root).collect()
    out = query_marts(spark, root, "SELECT year, total_usd FROM annual_totals WHERE year >= :y", {"y": 2022})
    from lapis.sources.storage import read_published

    direct = read_published(spark, root, "annual_totals").filter(F.col("year") >= 2022)
    assert sorted(tuple(r) for r in out.collect()) == sorted(
        tuple(r) for r in direct.select("year", "total_usd").collect())
    assert out.count() > 0
    # A value with a quote is bound, not spliced into the text.
    quoted = query_marts(spark, root, "SELECT count(*) AS n FROM presence WHERE country = :c", {"c": "Côte d'Ivoire"})
    assert quoted.collect()[0].n >= 0


def test_only_marked_batches_are_read(spark):
    root = new_work_root(spark, "test-marks")
    # Rows made up for the test; batch 8 stands for one whose landing stopped before it was marked.
    df = spark.createDataFrame([(7, 2024, 1, "1", "A", "X", "68021000", "d", "ES", 10, 1, "comex", None)],
                               schemas.TRADE_BRONZE)
    df.withColumn("batch_id", F.lit(8).cast("bigint")).write.partitionBy("batch_id").parquet(
        f"{root}/trade_bronze/{WRITE_PREFIX}stopped")
    assert land_batches(df, root, "trade_bronze") == [7]
    landed = read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE)
    assert [r.batch_id for r in landed.collect()] == [7]
    assert land_batches(df.withColumn("batch_id", F.lit(8).cast("bigint")), root, "trade_bronze") == [8]
    assert read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE).count() == 2


def test_a_batch_landed_twice_at_once_counts_once(spark):
    root = new_work_root(spark, "test-marks")
    # Rows made up for the test.
    df = spark.createDataFrame([(b, 2024, 1, "1", "A", "X", "68021000", "d", "ES", 10, 1, "comex", None) for b in (1, 2, 3)],
                               schemas.TRADE_BRONZE)
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda _: land_batches(df, root, "trade_bronze"), range(3)))
    assert landed_batches(spark, root, "trade_bronze") == [1, 2, 3]
    assert sorted(r.batch_id for r in read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE).collect()) == [1, 2, 3]
