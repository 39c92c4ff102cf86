"""Every operator of the library under one import.

Most names are the operators themselves; a few thin adapters give the shape a caller of the
dashboard or the jobs expects (a batch id argument, a keyword list).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis import schemas
from lapis.functions.text import RAW_PRODUCT_KEYWORDS, product_category
from lapis.operators.cleaning import (
    monthly_fx,
    normalize_bulletin,
    normalize_trade,
    production_by_substance,
    rejected_trade_rows,
    repair_price_outliers,
    repaired_trade_rows,
    unit_price_stats,
)
from lapis.operators.marts import annual_totals, convert_currency, product_prices, rank_destinations
from lapis.operators.metrics import (
    hhi_destination,
    hhi_product,
    latest_presence,
    market_potential,
    match_markets,
    opportunity_radar,
    opportunity_score,
    price_appreciation,
    seasonality,
    upgrading_ratio,
    vulnerability_index,
)
from lapis.operators.landings import relanded_trade_rows, settled_quotes, settled_trade
from lapis.operators.names import similar_market_names
from lapis.operators.quality import (
    approx_unit_price_quantiles,
    batch_inventory,
    destination_name_variants,
    fx_fallback_months,
    latest_batch,
    reconcile_totals,
    table_row_counts,
)
from lapis.operators.reports import (
    annual_mean_yoy,
    approx_overview_kpis,
    compare_years,
    comparison_laggards,
    comparison_leaders,
    comparison_totals,
    cumulative_appreciation,
    destination_concentration,
    dimension_values,
    executive_summary,
    latest_index_delta,
    latest_upgrading_ratio,
    monthly_trend,
    opportunity_kpis,
    overview_kpis,
    product_mix,
    recent_prices,
    slice_exports,
    slice_price_metrics,
    state_breakdown,
    top_countries,
    top_country_heatmap,
    volume_by_category,
)
from lapis.operators.scenarios import agreed_names, carried_rates, conform_names, destination_loss
from lapis.operators.sector import growth_drivers, sector_panorama
from lapis.plans.pipeline import Pipeline, query_marts, run_transform_job
from lapis.sources.bulletins import flatten_bulletin_tables, union_batches
from lapis.sources.reference import market_reference, stamp_lineage
from lapis.sources.storage import land_batches, publish_table, read_bronze


def append_bronze(df: DataFrame, root: str, name: str, batch_id: int) -> list[int]:
    """Land ``df`` as batch ``batch_id`` of bronze table ``name`` (skipped if already landed)."""
    return land_batches(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), root, name)


def scan_bronze(spark: SparkSession, root: str, name: str, latest_only: bool = False) -> DataFrame:
    """Every landed batch of a bronze table (an absent table reads as empty)."""
    return read_bronze(spark, root, name, schemas.TABLES[name], latest_only=latest_only)


def run_pipeline(spark: SparkSession, bronze_root: str, markets: DataFrame, out_root: str) -> DataFrame:
    """Bronze → silver → gold → metrics → reconciliation over the bronze batches under a root."""
    return run_transform_job(Pipeline.from_bronze_root(spark, bronze_root, markets), out_root)


def categorize_product(df: DataFrame, keywords: Iterable[str] = RAW_PRODUCT_KEYWORDS,
                       col: str = "product") -> DataFrame:
    """Add ``category``: ``RAW`` when the name holds a keyword in any case, else ``PROCESSED``."""
    return df.withColumn("category", product_category(col, tuple(keywords)))


def price_yoy(prices: DataFrame, lag: int = 12, keywords: Iterable[str] = RAW_PRODUCT_KEYWORDS) -> DataFrame:
    """Each product's price against the one ``lag`` rows earlier (see :func:`price_appreciation`)."""
    return price_appreciation(prices, tuple(keywords), lag)


__all__ = sorted(
    name for name, value in globals().items()
    if callable(value) and not name.startswith("_") and getattr(value, "__module__", "").startswith("lapis")
)
