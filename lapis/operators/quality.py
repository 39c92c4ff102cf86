"""Checks and audits: reconciliation, row counts, batch inventory and data-quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.operators.cleaning import trade_is_valid, unit_price
from lapis.operators.marts import MAX_BROADCAST_MONTHS, fallback_rate
from lapis.sources.storage import broadcast_if_small

# Allowed difference, in percent, between the bronze and the gold trade totals.
RECONCILE_TOLERANCE_PCT = 1.0
# Rank accuracy of the approximate unit-price quantiles: 1 / 10000 of a group's rows.
QUANTILE_ACCURACY = 10_000


def reconcile_totals(
    raw: DataFrame, exports: DataFrame, tolerance: float = RECONCILE_TOLERANCE_PCT
) -> DataFrame:
    """Compare the raw bronze dollar total (no filter at all) with the exports total.

    One row: both totals (NULL as 0), the difference in percent of bronze and a status:
    ``SKIPPED`` when bronze is not positive, ``WARN`` above ``tolerance``, else ``OK``.
    """
    spark = raw.sparkSession
    bronze = raw.select(F.coalesce(F.sum(F.col("metricFOB").cast("double")), F.lit(0.0))).scalar()
    gold = exports.select(F.coalesce(F.sum("value_usd"), F.lit(0.0))).scalar()
    base = spark.range(1).select(bronze.alias("bronze_usd"), gold.alias("gold_usd"))
    diff = F.when(
        F.col("bronze_usd") > 0,
        F.abs(F.col("bronze_usd") - F.col("gold_usd")) / F.col("bronze_usd") * F.lit(100.0),
    )
    status = (
        F.when(~(F.col("bronze_usd") > 0), F.lit("SKIPPED"))
        .when(F.col("diff_pct") > F.lit(float(tolerance)), F.lit("WARN"))
        .otherwise(F.lit("OK"))
    )
    return base.withColumn("diff_pct", diff).withColumn("status", status)


def table_row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each named table, as an audit table (``table_name``, ``row_count``)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_controls(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and a control total of each named table: the sum of its first column of doubles.

    The total ignores nulls; it is null if there is no such column or no value in it.
    """
    def control(name: str, df: DataFrame) -> DataFrame:
        first = next((c for c, kind in df.dtypes if kind == "double"), None)
        total = F.sum(first) if first else F.lit(None)
        return df.agg(F.count(F.lit(1)).alias("row_count"), total.cast("double").alias("control_total")).select(
            F.lit(name).alias("table_name"), "row_count", "control_total"
        )

    return reduce(lambda a, b: a.unionByName(b), (control(name, df) for name, df in tables.items()))


def destination_name_variants(trade: DataFrame) -> DataFrame:
    """Destination codes written with two or more distinct names, with those names.

    Counted in two aggregations (per code and name, then per code), so the names of one code are
    gathered only after they are distinct.
    """
    pairs = (
        trade.filter(F.col("country_code").isNotNull() & F.col("country").isNotNull())
        .groupBy("country_code", "country")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        pairs.groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("country")).alias("names"),
            F.sum("_rows").alias("n_rows"),
        )
        .filter(F.col("n_names") >= 2)
        .select("country_code", F.col("n_names").cast("bigint"), "names", F.col("n_rows").cast("bigint"))
    )


def fx_fallback_months(trade: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """Trade months without a usable monthly rate, which convert at the fallback rate."""
    per_period = trade.groupBy("period").agg(F.count(F.lit(1)).alias("n_rows"))
    rated = broadcast_if_small(fx_monthly.filter(F.col("avg_rate").isNotNull()).select("period"), MAX_BROADCAST_MONTHS)
    missing = per_period.join(rated, "period", "left_anti")
    return missing.select("period", fallback_rate(fx_monthly).alias("fallback_rate"), F.col("n_rows").cast("bigint"))


def batch_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per bronze table and batch: rows (repeats included) and first and last landing time."""
    parts = [
        df.select(F.lit(name).alias("source_table"), "batch_id", "ingested_at") for name, df in tables.items()
    ]
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return stacked.groupBy("source_table", "batch_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def latest_batch(bronze: DataFrame) -> DataFrame:
    """Rows of the most recently landed batch: greatest ``ingested_at``, ties to the greater id.

    The batch id is found by a scalar subquery over two columns, which compares the batches' own
    latest times; on a table partitioned by batch the filter on it prunes every other batch's files.
    """
    batches = bronze.groupBy("batch_id").agg(F.max("ingested_at").alias("ingested_at"))
    latest = batches.select(F.max(F.struct("ingested_at", "batch_id"))["batch_id"]).scalar()
    return bronze.filter(F.col("batch_id") == latest)


def approx_unit_price_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 99th percentile of unit price per product code (valid rows).

    ``percentile_approx`` merges per-partition sketches, so a code holding a large share of the
    rows is summarised on every executor rather than gathered in one task.
    """
    p = unit_price()
    q = (
        raw.filter(trade_is_valid())
        .groupBy(F.col("ncmCode").alias("product_code"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile_approx(p, [0.5, 0.99], accuracy).alias("_q"),
        )
    )
    return q.select("product_code", "n_rows", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p99"))
