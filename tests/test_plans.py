"""Job behaviour and physical plans: restart safety, broadcasts with checked sizes, pruning,
no Python in the marts, and results that do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowcompare import assert_same_rows

from lapis.operators import cleaning, marts
from lapis.plans.pipeline import MissingInput, Pipeline, published_marts, run_transform_job
from lapis.sources.storage import new_work_root, publish_table, read_published


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stop(RuntimeError):
    pass


def test_transform_restart_leaves_clean_tables(spark, sf_small):
    clean_root = new_work_root(spark, "test-clean")
    clean = {r.table_name: r.row_count for r in run_transform_job(Pipeline.from_source_dir(spark, sf_small), clean_root).collect()}
    assert len(clean) == 17
    root = new_work_root(spark, "test-restart")
    seen = []

    def stop_after_four(name, path):
        seen.append(name)
        if len(seen) == 4:
            raise Stop()

    with pytest.raises(Stop):
        run_transform_job(Pipeline.from_source_dir(spark, sf_small), root, on_published=stop_after_four)
    again = {r.table_name: r.row_count for r in run_transform_job(Pipeline.from_source_dir(spark, sf_small), root).collect()}
    assert again == clean
    stored = {n: df.count() for n, df in published_marts(spark, root).items()}
    assert stored == clean


def test_uncommitted_version_is_ignored(spark):
    root = new_work_root(spark, "test-versions")
    publish_table(spark.range(3), root, "t")
    publish_table(spark.range(5), root, "t")
    assert read_published(spark, root, "t").count() == 5
    # A version folder without the commit marker stands for a write that was stopped.
    spark.range(100).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/v99999999999999999999-stopped")
    assert read_published(spark, root, "t").count() == 5


def test_missing_trade_fails_clearly(spark, tmp_path):
    with pytest.raises(MissingInput):
        Pipeline.from_source_dir(spark, str(tmp_path))


def test_marts_stay_in_the_jvm_and_broadcast_small_sides(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    plan = _plan(p.vulnerability)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    exports_plan = _plan(p.exports)
    assert exports_plan.count("BroadcastHashJoin") >= 2  # price statistics and monthly rates
    assert "BroadcastNestedLoopJoin" not in _plan(p.opportunities)
    assert "CartesianProduct" not in _plan(p.opportunities)


def test_scan_reads_only_needed_columns(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    p.reconciliation.collect()
    plan = _plan(p.trade_bronze.select(F.sum("metricFOB")))
    assert "ReadSchema: struct<metricFOB:bigint>" in plan


def test_published_exports_prune_years(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    root = new_work_root(spark, "test-prune")
    publish_table(p.exports, root, "exports", ["year"])
    exports = read_published(spark, root, "exports")
    plan = _plan(exports.filter(F.col("year") == 2024))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    one = marts.convert_currency(cleaning.repair_price_outliers(p.trade_bronze.coalesce(1)), p.fx_monthly)
    many = marts.convert_currency(cleaning.repair_price_outliers(p.trade_bronze.repartition(13)), p.fx_monthly)
    assert_same_rows([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()], one.columns,
                     key=list(range(9)))


def test_exports_keep_the_silver_dollar_total(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    silver = p.trade.agg(F.sum("value_usd")).first()[0]
    gold = p.exports.agg(F.sum("value_usd")).first()[0]
    assert gold == pytest.approx(silver, rel=1e-12)


def test_hhi_bounds(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    for r in p.hhi_destination.collect():
        assert 1.0 / r.n_countries - 1e-4 <= r.hhi_destination <= 1.0


def test_settings_scale_with_input():
    from lapis.session import MAX_SHUFFLE_PARTITIONS, MB, recommended_settings

    small = recommended_settings(12 * MB, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(small["spark.sql.files.maxPartitionBytes"]) == 4 * MB
    big = recommended_settings(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == MAX_SHUFFLE_PARTITIONS == 20_000
    assert int(recommended_settings(1024**4, 800)["spark.sql.shuffle.partitions"]) == 8192
    assert int(big["spark.sql.files.maxPartitionBytes"]) == 128 * MB


def test_latest_only_reads_one_batch_per_bronze_table(spark, sf_small):
    full = Pipeline.from_source_dir(spark, sf_small)
    latest = Pipeline.from_source_dir(spark, sf_small, latest_only=True)
    batches = {r.batch_id for r in latest.trade_bronze.select("batch_id").distinct().collect()}
    assert len(batches) == 1
    assert latest.trade_bronze.count() < full.trade_bronze.count()
    assert latest.markets.count() == full.markets.count()


def test_settled_trade_is_shuffled_once(spark, sf_small):
    from lapis.operators.landings import settled_trade

    settled = settled_trade(Pipeline.from_source_dir(spark, sf_small).trade_bronze)
    assert settled._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_currency_by_month_adds_up_to_the_mart(spark, sf_small):
    p = Pipeline.from_source_dir(spark, sf_small)
    by_month = marts.convert_currency(p.trade, p.fx_monthly, ("year", "month", "period"))
    sums = [df.agg(F.sum("value_usd"), F.sum("value_local")).first() for df in (by_month, p.exports)]
    assert tuple(sums[0]) == pytest.approx(tuple(sums[1])) and by_month.count() == p.exports.select("period").distinct().count()


def test_exports_are_looked_up_by_one_key(spark):
    """Missing names stay values of their own; rows made up for the test."""
    rows = [(2024, 1, name, "1", "X", "68021000", "d", "ES", value, 1.0) for name, value in (("A", 1.0), (None, 2.0), ("A", 4.0), (None, 8.0))]
    names = "year int, month int, country string, country_code string, continent string, product_code string, product string, state string"
    summed = marts.sum_exports(spark.createDataFrame(rows, f"{names}, value_usd double, weight_kg double"))
    assert {(r.country, r.period, r.value_usd, r.weight_kg) for r in summed.collect()} == {("A", "2024-01", 5.0, 2.0), (None, "2024-01", 10.0, 2.0)}
    assert "hashpartitioning(" in _plan(summed) and "hashpartitioning(year" not in _plan(summed)


def test_latest_batch_is_found_among_batches(spark):
    """The later of two batches that landed at the same time counts; rows made up for the test."""
    from lapis.operators.quality import latest_batch

    rows = [(1, "2024-01-02"), (2, "2024-01-03"), (3, "2024-01-01"), (3, "2024-01-03"), (3, None), (4, None)]
    landed = spark.createDataFrame(rows, "batch_id long, day string").select("batch_id", F.to_timestamp("day").alias("ingested_at"))
    found = latest_batch(landed)
    assert [r.batch_id for r in found.collect()] == [3, 3, 3]
    assert "hashpartitioning(batch_id" in _plan(found)
