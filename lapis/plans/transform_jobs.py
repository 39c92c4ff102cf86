"""Batch jobs over a folder of landed tables: build, publish and audit the silver, gold and
metric tables.

Every job takes a Spark session and the folder holding the landed tables
(``<folder>/<table>.parquet``), reads them with explicit schemas and returns a DataFrame.
Jobs that replace a table do so under ``out_root``, or else write it to a fresh folder of the session's
checkpoint root, and return the published rows read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapis.operators import cleaning, metrics, quality
from lapis.plans.pipeline import (
    PARTITIONING,
    MissingInput,
    Pipeline,
    published_marts,
    query_marts as _query_marts,
    run_transform_job as _run_transform_job,
)
from lapis.sources.storage import new_work_root, publish_table, read_published


def _publish(spark: SparkSession, df: DataFrame, name: str, out_root: str | None = None) -> DataFrame:
    """Replace table ``name`` under ``out_root``, or write it to a fresh work folder, and return it read back."""
    root = out_root or new_work_root(spark, name)
    publish_table(df, root, name, PARTITIONING.get(name))
    return read_published(spark, root, name, df.schema)


# ---- silver ------------------------------------------------------------------------------


def build_trade_silver(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Silver trade: valid bronze rows, typed and renamed, price outliers repaired."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.trade, "trade", out_root)


def rejected_trade_rows(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Quarantine of the bronze trade rows the cleaning drops, with the rule each breaks."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, cleaning.rejected_trade_rows(p.trade_bronze), "trade_rejected", out_root)


def repaired_trade_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of the unit-price repair: replaced rows with their before and after values."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return cleaning.repaired_trade_rows(p.trade_bronze)


def unit_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product code, the unit-price mean, deviation and repair bounds."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return cleaning.unit_price_stats(p.trade_bronze)


def approx_unit_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of unit price per product code."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return quality.approx_unit_price_quantiles(p.trade_bronze)


def build_fx_silver(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly dollar rates from all landed daily quotes."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.fx_monthly, "fx_monthly", out_root)


def build_production_silver(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Mineral production per year and substance."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.production, "production", out_root)


def build_bulletin_silver(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed bulletin rows from landed bulletin lines."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.bulletin, "bulletin", out_root)


# ---- gold --------------------------------------------------------------------------------


def build_exports_gold(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """The exports mart, converted to reais, partitioned by year."""
    p = Pipeline.from_source_dir(spark, source_dir)
    if p.trade_bronze.limit(1).count() == 0:
        raise MissingInput("silver trade is missing: the bronze trade table has no rows")
    return _publish(spark, p.exports, "exports", out_root)


def build_annual_totals(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Yearly dollar, real and tonne totals with distinct destination and product code counts."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.annual_totals, "annual_totals", out_root)


def build_destination_ranking(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Destinations ranked within each year by value, with their percent of the year."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.ranking, "ranking", out_root)


def build_product_prices(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly product prices; not built (empty result) when there are no bulletin rows."""
    p = Pipeline.from_source_dir(spark, source_dir)
    if p.bulletin_bronze.limit(1).count() == 0:
        return p.prices
    return _publish(spark, p.prices, "prices", out_root)


# ---- metrics -----------------------------------------------------------------------------


def _with_presence(spark: SparkSession, source_dir: str) -> Pipeline:
    """Inputs of figures on current presence, which needs no more of exports than years and names."""
    p = Pipeline.from_source_dir(spark, source_dir)
    p.presence = metrics.latest_presence(p.exports_by("year", "country"))
    return p


def destination_hhi(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Yearly Herfindahl concentration over destination names, with their number."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.hhi_destination, "hhi_destination", out_root)


def product_hhi(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Yearly Herfindahl concentration over product descriptions."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.hhi_product, "hhi_product", out_root)


def export_seasonality(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Yearly coefficient of variation of monthly export totals."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.seasonality, "seasonality", out_root)


def compute_vulnerability_index(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Yearly vulnerability score and risk level from exports summed by what it needs."""
    p = Pipeline.from_source_dir(spark, source_dir)
    p.exports = p.exports_by("year", "month", "country", "product")
    return _publish(spark, p.vulnerability, "vulnerability", out_root)


def latest_presence(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Export value per destination name in the latest year of the mart."""
    p = _with_presence(spark, source_dir)
    return _publish(spark, p.presence, "presence", out_root)


def compute_opportunity_radar(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Target markets matched to destinations, scored and classified by exploration."""
    p = _with_presence(spark, source_dir)
    return _publish(spark, p.opportunities, "opportunities", out_root)


def market_potential(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each scored market's reachable potential beside current presence, and the gap."""
    return metrics.market_potential(_with_presence(spark, source_dir).opportunities)


def compute_price_appreciation(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Product prices against twelve rows earlier, with the raw/processed category."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.appreciation, "appreciation", out_root)


def compute_upgrading_ratio(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Monthly ratio of mean processed price to mean raw price."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _publish(spark, p.upgrading, "upgrading", out_root)


def production_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly production per substance with its change from the year before."""
    return metrics.production_trend(Pipeline.from_source_dir(spark, source_dir).production)


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, how much export value is converted at the fallback rate, and what that means."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return metrics.currency_exposure(p.exports, p.fx_monthly)


# ---- checks and audits ---------------------------------------------------------------------


def reconcile_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw bronze dollar total against the exports total, with a status."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return p.reconciliation


def destination_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destination codes written with more than one name in silver trade."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return quality.destination_name_variants(cleaning.normalize_trade(p.trade_bronze))


def fx_fallback_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade months without a usable monthly rate and the fallback rate they use."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return quality.fx_fallback_months(cleaning.normalize_trade(p.trade_bronze), p.fx_monthly)


def scan_latest_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the most recently landed trade batch only."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return quality.latest_batch(p.trade_bronze)


def batch_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and landing times of every landed batch of the four bronze tables."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return quality.batch_inventory(
        {
            "trade_bronze": p.trade_bronze,
            "fx_bronze": p.fx_bronze,
            "production_bronze": p.production_bronze,
            "bulletin_bronze": p.bulletin_bronze,
        }
    )


# ---- the whole job -----------------------------------------------------------------------


def run_transform_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every table of the chain into a fresh folder and return their row counts."""
    p = Pipeline.from_source_dir(spark, source_dir)
    return _run_transform_job(p, new_work_root(spark, "transform"))


# A sample ad hoc statement with a bound argument: yearly totals from a given year on.
SAMPLE_MARTS_SQL = (
    "SELECT t.year, t.total_usd, v.score, v.risk_level "
    "FROM annual_totals t JOIN vulnerability v ON t.year = v.year "
    "WHERE t.year >= :since ORDER BY t.year"
)


def query_marts(spark: SparkSession, source_dir: str, sql: str = SAMPLE_MARTS_SQL,
                args: dict | None = None) -> DataFrame:
    """Publish the marts, then run an ad hoc SQL statement with bound arguments over them."""
    p = Pipeline.from_source_dir(spark, source_dir)
    root = new_work_root(spark, "marts")
    _run_transform_job(p, root).count()
    if args is None:
        first = published_marts(spark, root, ("annual_totals",))["annual_totals"]
        args = {"since": int(first.agg({"year": "min"}).first()[0])}
    return _query_marts(spark, root, sql, args)

