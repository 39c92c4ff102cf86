"""Dashboard jobs over a folder of published marts or of landed tables, one per page figure.

Each job reads the marts it needs, or builds them (see :class:`lapis.plans.pipeline.Pipeline`), and
returns the figure for the given selection (``years``, ``countries``, ``products``; ``base_year``
and ``target_year`` for comparisons) or the dashboard's default one. Figures that the dashboard shows
per dimension or per size return every variant in one frame, tagged by a ``dim`` or ``n``
column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.operators import cleaning, metrics, reports
from lapis.plans.pipeline import Pipeline
from lapis.sources.storage import checkpoint_root

# Leading-destination group sizes shown on the vulnerability page: continent subtotals of the
# top 12 and shares within the top 8.
CONCENTRATION_SIZES = (8, 12)


def _price_pipeline(spark: SparkSession, folder: str) -> Pipeline:
    return Pipeline.from_folder(spark, folder)


def _pipeline(spark: SparkSession, folder: str) -> Pipeline:
    """Inputs of figures on exports.

    A figure reads the exports mart several times (for its default selection too), so the mart is
    built once if ``folder`` has landed tables, and not at all if it has published marts.
    """
    return Pipeline.from_folder(spark, folder).materialize("exports")


def _default_slice(p: Pipeline, **selection: Sequence) -> DataFrame:
    """The exports of the chosen ``years``, ``countries`` and ``products``, else the default ones."""
    return reports.slice_exports(p.exports, **selection)


# ---- overview page -------------------------------------------------------------------------


def slice_exports(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Exports rows of the default overview slice."""
    return _default_slice(_pipeline(spark, source_dir), **selection)


def dimension_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Choosable values of the year, destination, product and state filters, in order."""
    p = Pipeline.from_folder(spark, source_dir)
    # Repairs change no name, so one pass over the valid rows is enough.
    return reports.dimension_values(p.exports if "exports" in p.published else cleaning.normalize_trade(p.trade_bronze))


def overview_kpis(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Headline figures of the default slice."""
    return reports.overview_kpis(_default_slice(_pipeline(spark, source_dir), **selection))


def approx_overview_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the whole mart with approximate distinct counts."""
    return reports.approx_overview_kpis(Pipeline.from_folder(spark, source_dir).exports)


def monthly_trend(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Export value per month of the default slice."""
    return reports.monthly_trend(_default_slice(_pipeline(spark, source_dir), **selection))


def top_countries(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """The ten largest destinations of the default slice."""
    return reports.top_countries(_default_slice(_pipeline(spark, source_dir), **selection))


def product_mix(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Value and share per product of the default slice."""
    return reports.product_mix(_default_slice(_pipeline(spark, source_dir), **selection))


def state_breakdown(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Value per state of origin of the default slice, ranked."""
    return reports.state_breakdown(_default_slice(_pipeline(spark, source_dir), **selection))


def top_country_heatmap(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Calendar-month matrix of the eight largest destinations of the default slice."""
    return reports.top_country_heatmap(_default_slice(_pipeline(spark, source_dir), **selection))


def dashboard_overview(spark: SparkSession, source_dir: str, **selection: Sequence) -> DataFrame:
    """Every overview figure of the default slice in one tidy frame, computed by one action.

    The slice is materialised once (checkpointed) and each figure reads it. Rows are
    ``(figure, key, metric, value)``: headline counts (no key), the monthly trend (key =
    period), top destinations, product mix and states (key = name; value and rank or share), and
    the heatmap (key = destination, metric = month column).
    """
    p = _pipeline(spark, source_dir)
    checkpoint_root(spark)
    sliced = _default_slice(p, **selection).checkpoint(eager=True)

    def tidy(df: DataFrame, figure: str, key: str | None, metrics: list[str]) -> DataFrame:
        k = F.col(key).cast("string") if key else F.lit(None).cast("string")
        stacked = F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        )
        return df.select(F.lit(figure).alias("figure"), k.alias("key"), stacked.alias("_m")).select(
            "figure", "key", "_m.metric", "_m.value"
        )

    parts = [
        tidy(reports.overview_kpis(sliced), "kpis", None,
             ["total_usd", "n_countries", "n_products", "n_states", "n_rows"]),
        tidy(reports.monthly_trend(sliced), "monthly_trend", "period", ["value_usd"]),
        tidy(reports.top_countries(sliced), "top_countries", "country", ["value_usd", "rank"]),
        tidy(reports.product_mix(sliced), "product_mix", "product", ["value_usd", "share"]),
        tidy(reports.state_breakdown(sliced), "state_breakdown", "state", ["value_usd", "rank"]),
        tidy(reports.top_country_heatmap(sliced), "top_country_heatmap", "country",
             [f"m{m:02d}" for m in range(1, 13)]),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---- comparison page -----------------------------------------------------------------------


def _compared(spark: SparkSession, source_dir: str, **years: int) -> DataFrame:
    exports = Pipeline.from_folder(spark, source_dir).exports_by("year", *reports.COMPARE_DIMENSIONS)
    return reports.compare_years(exports, **years)


def compare_years(spark: SparkSession, source_dir: str, **years: int) -> DataFrame:
    """The two latest years side by side for every destination, product, state and month."""
    return _compared(spark, source_dir, **years)


def comparison_totals(spark: SparkSession, source_dir: str, **years: int) -> DataFrame:
    """Totals of the two compared years and their change."""
    exports = Pipeline.from_folder(spark, source_dir).exports_by("year", "country")
    return reports.comparison_totals(reports.compare_years(exports, dims=("country",), **years))


def comparison_leaders(spark: SparkSession, source_dir: str, **years: int) -> DataFrame:
    """Per dimension, the ten greatest target-year values."""
    return reports.comparison_leaders(_compared(spark, source_dir, **years))


def comparison_laggards(spark: SparkSession, source_dir: str, **years: int) -> DataFrame:
    """Per dimension, the fifteen lowest percent changes, flagged when falling."""
    return reports.comparison_laggards(_compared(spark, source_dir, **years))


# ---- vulnerability and radar pages -----------------------------------------------------------


def latest_index_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest vulnerability score and its change from the previous year."""
    return reports.latest_index_delta(_pipeline(spark, source_dir).vulnerability)


def destination_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading destinations of the latest scored year, for the groups of 8 and 12."""
    p = _pipeline(spark, source_dir)
    parts = [reports.destination_concentration(p.ranking, p.vulnerability, n) for n in CONCENTRATION_SIZES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row text summary of the latest year."""
    p = _pipeline(spark, source_dir)
    return reports.executive_summary(p.annual_totals, p.vulnerability, p.ranking)


def opportunity_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of scored markets for every status."""
    p = Pipeline.from_folder(spark, source_dir)
    if not p.published:
        p.presence = metrics.latest_presence(p.exports_by("year", "country"))
    return reports.opportunity_kpis(p.opportunities)


# ---- price page ------------------------------------------------------------------------------


def _price_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.slice_price_metrics(_price_pipeline(spark, source_dir).appreciation)


def slice_price_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appreciation rows of the default price slice (every product and category)."""
    return _price_slice(spark, source_dir)


def cumulative_appreciation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price of the first and last month of the price slice and the change."""
    return reports.cumulative_appreciation(_price_slice(spark, source_dir))


def volume_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bulletin volume per month and category of the price slice."""
    return reports.volume_by_category(_price_slice(spark, source_dir))


def annual_mean_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly year-over-year change per calendar year of the price slice."""
    return reports.annual_mean_yoy(_price_slice(spark, source_dir))


def latest_upgrading_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Processed-to-raw price ratio of the latest bulletin month."""
    return reports.latest_upgrading_ratio(_price_pipeline(spark, source_dir).upgrading)


def recent_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most recent product prices with positive volume."""
    return reports.recent_prices(_price_pipeline(spark, source_dir).prices)
