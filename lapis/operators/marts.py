"""Silver to gold: the exports mart and the marts built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import round_half_away, safe_divide
from lapis.functions.text import month_period
from lapis.sources.storage import broadcast_if_small

# The nine dimensions of the exports mart.
EXPORT_DIMENSIONS = (
    "year",
    "month",
    "period",
    "country",
    "country_code",
    "continent",
    "product_code",
    "product",
    "state",
)

# Monthly rates have one row per calendar month; this bound only guards against a broken feed.
MAX_BROADCAST_MONTHS = 1_000_000


def fallback_rate(fx_monthly: DataFrame):
    """The conversion rate for months without their own: mean of all usable monthly means.

    Returned as a scalar-subquery column (NULL when no month has a rate).
    """
    return fx_monthly.select(F.avg("avg_rate")).scalar()


def convert_currency(trade: DataFrame, fx_monthly: DataFrame, dimensions: Sequence[str] = EXPORT_DIMENSIONS) -> DataFrame:
    """The exports mart: silver trade summed by its nine dimensions and converted to reais.

    Trade is summed before its rates are looked up. NULL is a value of its own in every dimension.
    Figures that need few ``dimensions`` can be summed by these alone; year, month and period are always needed.
    """
    return apply_rates(sum_exports(trade, dimensions), fx_monthly)


def sum_exports(trade: DataFrame, dimensions: Sequence[str] = EXPORT_DIMENSIONS) -> DataFrame:
    """Value and weight of silver trade by dimensions of the exports mart, all nine by default."""
    # ``period`` follows from year and month, so it is rebuilt after the aggregation instead of
    # being hashed and shuffled as a ninth key.
    # Spark looks up one struct in its hash table much quicker than many separate text keys.
    keys = F.struct(*(d for d in dimensions if d != "period"))
    return (
        trade.groupBy(keys.alias("_keys"))
        .agg(F.sum("value_usd").alias("value_usd"), F.sum("weight_kg").alias("weight_kg"))
        .select("_keys.*", "value_usd", "weight_kg")
        .withColumn("period", month_period("year", "month"))
    )


def apply_rates(summed: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """The exports mart from its sums: each month's value at the month's rate.

    Monthly rates are small and broadcast after a size check. A month without a rate uses
    :func:`fallback_rate`, one constant rather than a nearest month.
    """
    rates = broadcast_if_small(
        fx_monthly.select(F.col("period").alias("_fx_period"), F.col("avg_rate").alias("_rate")),
        MAX_BROADCAST_MONTHS,
    )
    # The fallback is averaged over the materialised monthly rates, not the raw quotes.
    fallback = rates.select(F.avg("_rate")).scalar()
    joined = summed.join(rates, summed["period"] == rates["_fx_period"], "left")
    converted = joined.withColumn("fx_rate", F.coalesce(F.col("_rate"), fallback))
    return converted.select(
        *(d for d in EXPORT_DIMENSIONS if d in summed.columns),
        "value_usd",
        "weight_kg",
        "fx_rate",
        (F.col("value_usd") * F.col("fx_rate")).alias("value_local"),
    )


def annual_totals(exports: DataFrame) -> DataFrame:
    """Per year: dollars, reais, tonnes and exact counts of distinct destination and product codes."""
    return exports.groupBy("year").agg(
        F.sum("value_usd").alias("total_usd"),
        F.sum("value_local").alias("total_local"),
        (F.sum("weight_kg") / F.lit(1000.0)).alias("total_tonnes"),
        F.count_distinct("country_code").alias("n_countries"),
        F.count_distinct("product_code").alias("n_products"),
    )


def rank_destinations(exports: DataFrame) -> DataFrame:
    """Destinations ranked within each year by value, with their percent of the year.

    Groups are (year, country, continent); the rank is a row number (ties by country, then
    continent, ascending, NULL last). The window runs over the summed table, one row per
    destination and year.
    """
    dest = exports.groupBy("year", "country", "continent").agg(F.sum("value_usd").alias("value_usd"))
    by_year = Window.partitionBy("year")
    ordered = by_year.orderBy(
        F.col("value_usd").desc(), F.col("country").asc_nulls_last(), F.col("continent").asc_nulls_last()
    )
    return dest.select(
        "year",
        "country",
        "continent",
        "value_usd",
        round_half_away(
            safe_divide(F.col("value_usd") * F.lit(100.0), F.sum("value_usd").over(by_year)), 2
        ).alias("pct_total"),
        F.row_number().over(ordered).cast("bigint").alias("rank"),
    )


def product_prices(bulletin: DataFrame) -> DataFrame:
    """Per month and product: summed volume and value, and price as the ratio of the sums.

    The published price column is not used; the price is NULL when either sum is NULL or the
    volume is 0.
    """
    return (
        bulletin.groupBy("period", "product")
        .agg(F.sum("volume_m2").alias("volume_m2"), F.sum("value_usd").alias("value_usd"))
        .withColumn("price_m2", safe_divide(F.col("value_usd"), F.col("volume_m2")))
    )
