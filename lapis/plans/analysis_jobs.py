"""Analyses over a folder of landed tables, or of published marts where those are enough."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import round_half_away, safe_divide
from lapis.functions.text import month_period
from lapis.operators import cleaning, landings, marts, metrics, names, quality, reports, scenarios, sector
from lapis.plans.ingest_jobs import ingest_industry_feed
from lapis.plans.pipeline import PARTITIONING, Pipeline
from lapis.sources.snapshots import TableSet, commit_set, current_set
from lapis.sources.storage import new_work_root, publish_table, read_version

CUBE = "selection"


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as table ``name`` to a new folder and read back."""
    return read_version(spark, publish_table(df, new_work_root(spark, name), name, PARTITIONING.get(name)), df.schema)


def destination_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each destination's absence would cost in the latest year, and how vulnerable it would leave exports."""
    p = Pipeline.from_folder(spark, source_dir)
    return scenarios.destination_loss(p.exports_by("year", "month", "country", "product"))


def relanded_trade_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trade batch, the rows and value that an earlier batch had landed already."""
    return landings.relanded_trade_rows(Pipeline.from_source_dir(spark, source_dir).trade_bronze)


def conformed_vulnerability(spark: SparkSession, source_dir: str) -> DataFrame:
    """The yearly vulnerability with one agreed name for each destination code, beside the published one."""
    p = Pipeline.from_source_dir(spark, source_dir)
    exports = p.exports_by("year", "month", "country", "country_code", "product")
    agreed = _written(spark, scenarios.agreed_names(cleaning.normalize_trade(p.trade_bronze)), "destination_names")

    def index(rows: DataFrame) -> DataFrame:
        return metrics.vulnerability_index(metrics.hhi_destination(rows), metrics.hhi_product(rows), metrics.seasonality(rows))

    published = index(exports).select("year", F.col("n_countries").alias("published_countries"), F.col("score").alias("published_score"))
    return index(scenarios.conform_names(exports, agreed)).join(published, "year").select(
        "year", "hhi_destination", "n_countries", "score", "risk_level", "published_countries", "published_score"
    )


def carried_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly exports at the last known exchange rate beside the published conversion.

    The exports mart converted at these rates is written too, as table ``exports_carried``.
    """
    p = Pipeline.from_folder(spark, source_dir).materialize("exports")
    months = _written(spark, scenarios.carried_rates(p.exports, p.fx_monthly), "carried_rates")
    carried = p.exports.drop("fx_rate", "value_local").join(F.broadcast(months.select("period", F.col("rate").alias("fx_rate"))), "period")
    publish_table(carried.withColumn("value_local", F.col("value_usd") * F.col("fx_rate")).select(*p.exports.columns), new_work_root(spark, "exports-carried"), "exports_carried", ["year"])
    totals = p.exports.groupBy("period").agg(F.sum("value_usd").alias("value_usd"), F.sum("value_local").alias("published_local"))
    return totals.join(months, "period").select(
        "period", "value_usd", "rate_period", "rate", "months_carried", (F.col("value_usd") * F.col("rate")).alias("value_local"), "published_local"
    )


def settled_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly exports with re-landed records and superseded quotes counted once, beside the published totals.

    The settled exports mart is written too; the landed tables stay as they are.
    """
    p = Pipeline.from_source_dir(spark, source_dir)
    trade = _written(spark, landings.settled_trade(p.trade_bronze), "trade_settled")
    quotes = landings.settled_quotes(p.fx_bronze)
    settled = Pipeline(spark, trade, quotes, p.production_bronze, p.bulletin_bronze, p.markets).materialize("exports")
    totals = lambda exports, name: exports.groupBy("year").agg(F.sum("value_usd").alias(f"{name}_usd"), F.sum("value_local").alias(f"{name}_local"))
    # Rates change by month, so yearly totals need no other dimension.
    published = marts.convert_currency(p.trade, p.fx_monthly, ("year", "month", "period"))
    return totals(published, "published").join(totals(settled.exports, "settled"), "year", "full").select(
        "year", "published_usd", "settled_usd", "published_local", "settled_local"
    )


def similar_market_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target markets scored on every destination name that means them, however it is written."""
    p = Pipeline.from_source_dir(spark, source_dir)
    presence = _written(spark, metrics.latest_presence(p.exports_by("year", "country")), "presence")
    return names.similar_market_names(p.markets, presence)


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each destination's yearly change came from volume, price, and products won or lost."""
    return sector.growth_drivers(Pipeline.from_source_dir(spark, source_dir).trade)


def sector_panorama(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exports, vulnerability, exchange rate, production, bulletin sales and employment, year by year."""
    p = Pipeline.from_source_dir(spark, source_dir).materialize("exports")
    industry = cleaning.normalize_industry(quality.latest_batch(ingest_industry_feed(spark, source_dir)))
    return sector.sector_panorama(p.annual_totals, p.vulnerability, p.fx_monthly, p.production, p.prices, industry)


def publish_selection_cube(spark: SparkSession, source_dir: str, out_root: str) -> None:
    """Publish the table that answers every dashboard selection, from marts or landed tables."""
    exports = Pipeline.from_folder(spark, source_dir).exports
    cube, tables = reports.selection_cube(exports), TableSet(out_root.rstrip("/"))
    tables.add(CUBE, cube.schema, publish_table(cube, tables.root, CUBE, ["year"]))
    commit_set(spark, tables)


def dashboard_selection(
    spark: SparkSession, source_dir: str, years: Sequence[int] = (2019, 2022), countries: Sequence[str] = ("China", "Itália", "México"),
    products: Sequence[str] = (), base_year: int = 2019, target_year: int = 2022,
) -> DataFrame:
    """Every dashboard figure of a user's own selection, from the published selection table alone.

    ``source_dir`` may have that table, as :func:`publish_selection_cube` leaves it; otherwise it is
    published first, once for all figures. An empty list means every value.
    """
    tables = current_set(spark, source_dir)
    if tables is None or CUBE not in tables.folders:
        root = new_work_root(spark, "selection")
        publish_selection_cube(spark, source_dir, root)
        tables = current_set(spark, root)
    return reports.selection_figures(tables.read(spark, CUBE), list(years), list(countries), list(products), base_year, target_year)


def figure_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each year's exports and vulnerability looked at the end of every calendar year of landing.

    Each state of knowledge has only the trade rows and quotes landed by then, also for outlier repair and
    exchange rates. There is one state, and one pass over the trade rows, for each year in which some landed.
    """
    p = Pipeline.from_source_dir(spark, source_dir)
    landed = F.year("ingested_at")
    states = sorted(r[0] for r in p.trade_bronze.select(landed).distinct().collect())
    parts = []
    for before, state in zip([None, *states], states):
        known = replace(p, trade_bronze=p.trade_bronze.filter(landed <= state), fx_bronze=p.fx_bronze.filter(landed <= state))
        sums = known.exports_by("year", "month", "country", "product")
        rates = _written(spark, known.fx_monthly, "fx_monthly")
        months = sums.groupBy("year", month_period("year", "month").alias("period")).agg(F.sum("value_usd").alias("usd"))
        rate = F.coalesce("avg_rate", marts.fallback_rate(rates))
        totals = months.join(rates, "period", "left").groupBy("year").agg(F.sum("usd").alias("total_usd"), F.sum(F.col("usd") * rate).alias("total_local"))
        index = metrics.vulnerability_index(metrics.hhi_destination(sums), metrics.hhi_product(sums), metrics.seasonality(sums))
        parts.append(totals.join(index, "year").select(F.lit(state).alias("known_in"), F.lit(before).cast("int").alias("_before"), "year", "total_usd", "total_local", "score", "risk_level"))
    if not parts:
        return spark.createDataFrame([], "known_in int, year int, total_usd double, total_local double, score double, risk_level string, revised_pct double")
    year = Window.partitionBy("year").orderBy("known_in")
    old = F.when(F.lag("known_in").over(year) == F.col("_before"), F.lag("total_usd").over(year))
    revised = round_half_away(safe_divide((F.col("total_usd") - old) * 100.0, old), 2)
    return reduce(lambda a, b: a.unionByName(b), parts).withColumn("revised_pct", revised).drop("_before")


def stone_supply_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stone from quarry to port: tonnes mined, exports and bulletin sales by year."""
    p = Pipeline.from_source_dir(spark, source_dir)
    trade = _written(spark, p.trade.groupBy("year", "product").agg(F.sum("weight_kg").alias("weight_kg"), F.sum("value_usd").alias("value_usd")), "trade_products")
    return sector.stone_supply_chain(_written(spark, p.production, "production"), trade, _written(spark, p.prices, "prices"))
