"""Dashboard figures: slices of the marts and the aggregates, rankings and comparisons on them.

Every figure is a lazy DataFrame over the marts; nothing is collected to the driver. Default
selections (latest years, first destinations) are themselves small DataFrames joined to the
slice, and top-k figures use ``orderBy().limit()``, which Spark runs as a distributed top-k.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import round_half_away, round_half_even, safe_divide
from lapis.functions.text import month_period
from lapis.operators.ordering import with_global_position, with_group_positions

DEFAULT_YEARS = 3
DEFAULT_COUNTRIES = 5
TOP_COUNTRIES = 10
HEATMAP_COUNTRIES = 8
LEADERS = 10
LAGGARDS = 15
RECENT_PRICES = 20
COMPARE_DIMENSIONS = ("country", "product", "state", "month")
FILTER_DIMENSIONS = ("year", "country", "product", "state")


def _rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of an already-limited frame (a few rows) in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def _in_list(col: str, values: Sequence | None, empty_means_all: bool) -> Column:
    """Membership in a chosen list; NULL never passes. See :func:`slice_exports` for ``None``."""
    c = F.col(col)
    if values is None or (len(values) == 0 and empty_means_all):
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.coalesce(c.isin(list(values)), F.lit(False))


# --------------------------------------------------------------------------------------------
# Overview slice
# --------------------------------------------------------------------------------------------


def default_years(exports: DataFrame, n: int = DEFAULT_YEARS) -> DataFrame:
    """The ``n`` greatest years of the mart."""
    return exports.select("year").distinct().orderBy(F.col("year").desc()).limit(n)


def default_countries(exports: DataFrame, n: int = DEFAULT_COUNTRIES) -> DataFrame:
    """The first ``n`` non-null destination names in code-point order."""
    return (
        exports.select("country")
        .filter(F.col("country").isNotNull())
        .distinct()
        .orderBy("country")
        .limit(n)
    )


def slice_exports(
    exports: DataFrame,
    years: Sequence[int] | None = None,
    countries: Sequence[str] | None = None,
    products: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the exports mart in the chosen years, destination names and products.

    An empty list means every value; NULL names never pass. ``None`` for years or countries
    picks the dashboard's default (the three greatest years, the first five names); ``None``
    for products means every product. Values are bound as plain values, so names with quotes
    or other characters match as written.
    """
    out = exports
    if years is None:
        out = out.join(F.broadcast(default_years(exports)), "year", "left_semi")
    else:
        out = out.filter(_in_list("year", years, True))
    if countries is None:
        out = out.join(F.broadcast(default_countries(exports)), "country", "left_semi")
    else:
        out = out.filter(_in_list("country", countries, True))
    out = out.filter(_in_list("product", products, True)).filter(F.col("country").isNotNull())
    return out.select(*exports.columns)


def dimension_values(exports: DataFrame, dims: Sequence[str] | str = FILTER_DIMENSIONS) -> DataFrame:
    """Choosable values of dashboard filters in order, marking the default selection.

    One row per distinct value of each of ``dims`` (NULL included, placed last); ``value`` is the
    value as text; positions follow numeric order for years and code-point order for text. The
    default selection is the three greatest years, the first five destination names, and every
    product and state. All dimensions are listed by one pass over the mart and one ordering.
    """
    dims = (dims,) if isinstance(dims, str) else tuple(dims)
    for d in dims:
        if d not in FILTER_DIMENSIONS:
            raise ValueError(f"unknown filter dimension {d!r}")
    items = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(d).alias("dim"),
                    F.col(d).cast("string").alias("value"),
                    (F.col(d).cast("double") if d == "year" else F.lit(None).cast("double")).alias("num"),
                )
                for d in dims
            ]
        )
    )
    distinct = exports.select(items.alias("_i")).select("_i.*").distinct()
    ranked = with_group_positions(
        distinct, ["dim"], [F.col("num").asc_nulls_last(), F.col("value").asc_nulls_last()], "position"
    )
    non_null = ranked.groupBy("dim").agg(F.count("value").alias("_n"))
    position = F.col("position")
    selected = (
        F.when(F.col("dim") == "year", position > F.col("_n") - F.lit(DEFAULT_YEARS))
        .when(F.col("dim") == "country", position <= F.lit(DEFAULT_COUNTRIES))
        .otherwise(F.lit(True))
    )
    return ranked.join(non_null, "dim").select(
        "dim", "value", position, (F.col("value").isNotNull() & selected).alias("default_selected")
    )


def overview_kpis(sliced: DataFrame) -> DataFrame:
    """Headline figures of a slice; no row for an empty slice.

    Of a :func:`selection_cube`, the rows of the mart that it sums are counted.
    """
    rows = F.coalesce(F.sum("n_rows"), F.lit(0)) if "n_rows" in sliced.columns else F.count(F.lit(1))
    return sliced.agg(
        F.sum("value_usd").alias("total_usd"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("product").alias("n_products"),
        F.count_distinct("state").alias("n_states"),
        rows.alias("n_rows"),
    ).filter(F.col("n_rows") > 0)


def selection_cube(exports: DataFrame) -> DataFrame:
    """The exports mart summed by what a dashboard user can choose, with ``n_rows`` of the mart in each sum.

    It answers every selection, and is far smaller than the mart.
    """
    return exports.groupBy("year", "month", "country", "product", "state").agg(
        F.sum("value_usd").alias("value_usd"), F.count(F.lit(1)).alias("n_rows")
    )


def selection_figures(
    cube: DataFrame, years: Sequence[int] | None, countries: Sequence[str] | None, products: Sequence[str] | None, base_year: int, target_year: int
) -> DataFrame:
    """Every figure of one user's selection as ``figure``, ``item``, ``month`` and ``value``.

    The overview figures are those of the chosen slice (see :func:`slice_exports`); the comparison of
    the two years, by destination, is of all exports. ``month`` is given in the heatmap only.
    """
    sliced = slice_exports(cube, years, countries, products)

    def rows(df: DataFrame, figure: str | None, item: str | None, cells: dict[str, tuple[str | None, int | None]]) -> DataFrame:
        """One row for each of the columns ``cells``, named by its own figure or by ``figure``, with a month."""
        parts = [
            F.struct(F.lit(figure or name).alias("figure"), F.lit(month).cast("int").alias("month"), F.col(c).cast("double").alias("value"))
            for c, (name, month) in cells.items()
        ]
        label = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(label.alias("item"), F.inline(F.array(*parts))).select("figure", "item", "month", "value")

    value = {"value_usd": (None, None)}
    parts = [
        rows(overview_kpis(sliced), None, None, {c: (c, None) for c in ("total_usd", "n_countries", "n_products", "n_states", "n_rows")}),
        rows(monthly_trend(sliced), "monthly_trend", "period", value),
        rows(top_countries(sliced), "top_countries", "country", value),
        rows(product_mix(sliced), "product_mix", "product", value),
        rows(_value_by(sliced, "state"), "state_breakdown", "state", value),
        rows(top_country_heatmap(sliced), "top_country_heatmap", "country", {f"m{m:02d}": (None, m) for m in range(1, 13)}),
        rows(compare_years(cube, ("country",), base_year, target_year), "compare_years", "dim_value", {"change_abs": (None, None)}),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def approx_overview_kpis(exports: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Headline figures of the whole mart with approximate distinct counts (HyperLogLog++).

    Totals and row counts are exact. At ``rsd = 0.01`` counts are within 3 % of the exact
    value with overwhelming probability, and exact for small cardinalities.
    """
    return exports.agg(
        F.sum("value_usd").alias("total_usd"),
        F.approx_count_distinct("country", rsd).alias("n_countries"),
        F.approx_count_distinct("product", rsd).alias("n_products"),
        F.approx_count_distinct("state", rsd).alias("n_states"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def monthly_trend(sliced: DataFrame) -> DataFrame:
    """Export value per (year, month) of a slice with its ``YYYY-MM`` label."""
    return (
        sliced.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("value_usd").alias("value_usd"))
        .select("year", "month", month_period("year", "month").alias("period"), "value_usd")
    )


def _value_by(sliced: DataFrame, dim: str) -> DataFrame:
    return (
        sliced.filter(F.col(dim).isNotNull()).groupBy(dim).agg(F.sum("value_usd").alias("value_usd"))
    )


def top_countries(sliced: DataFrame, n: int = TOP_COUNTRIES) -> DataFrame:
    """The ``n`` destination names with the greatest value (ties by name); rank 1 is the greatest."""
    order = [F.col("value_usd").desc(), F.col("country").asc()]
    top = _value_by(sliced, "country").orderBy(*order).limit(n)
    return _rank_rows(top, order)


def product_mix(sliced: DataFrame) -> DataFrame:
    """Value per product description and its share of the slice (NULL products dropped)."""
    by_product = _value_by(sliced, "product")
    total = by_product.select(F.sum("value_usd")).scalar()
    return by_product.withColumn("share", safe_divide(F.col("value_usd"), total))


def state_breakdown(sliced: DataFrame) -> DataFrame:
    """Value per state of origin, ranked largest first (ties by state)."""
    by_state = _value_by(sliced, "state")
    return with_global_position(by_state, [F.col("value_usd").desc(), F.col("state").asc()], "rank")


def top_country_heatmap(sliced: DataFrame, n: int = HEATMAP_COUNTRIES) -> DataFrame:
    """Destination by calendar-month matrix of value for the ``n`` largest destinations.

    Each month column sums that calendar month over every year of the slice, 0 where empty.
    """
    leaders = (
        _value_by(sliced, "country")
        .orderBy(F.col("value_usd").desc(), F.col("country").asc())
        .limit(n)
        .select("country")
    )
    rows = sliced.join(F.broadcast(leaders), "country", "left_semi")
    months = [
        F.sum(F.when(F.col("month") == m, F.col("value_usd")).otherwise(F.lit(0.0))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return rows.groupBy("country").agg(*months)


# --------------------------------------------------------------------------------------------
# Year comparison
# --------------------------------------------------------------------------------------------


def default_comparison_years(exports: DataFrame) -> tuple[Column, Column]:
    """Scalar columns: the second-greatest and the greatest year of the mart (one subquery)."""
    top2 = exports.select("year").distinct().orderBy(F.col("year").desc()).limit(2)
    years = top2.agg(
        F.struct(
            F.when(F.count("year") == 2, F.min("year")).alias("base"), F.max("year").alias("target")
        )
    ).scalar()
    return years["base"], years["target"]


def compare_years(
    exports: DataFrame,
    dims: Sequence[str] = COMPARE_DIMENSIONS,
    base_year: int | None = None,
    target_year: int | None = None,
) -> DataFrame:
    """Value of two years side by side for each value of each ``dims`` dimension.

    One scan of the two years and one aggregation with grouping sets covers every dimension.
    A NULL key is a value of its own. ``change_pct`` divides by the base value (by 1 when it is
    0), times 100, rounded half-even to 1 place. Defaults: the two latest years.
    """
    for d in dims:
        if d not in COMPARE_DIMENSIONS:
            raise ValueError(f"unknown comparison dimension {d!r}")
    if base_year is None or target_year is None:
        b_default, t_default = default_comparison_years(exports)
    a = F.lit(base_year) if base_year is not None else b_default
    b = F.lit(target_year) if target_year is not None else t_default
    two_years = exports.filter((F.col("year") == a) | (F.col("year") == b)).select(
        "year", "value_usd", *[F.col(d).cast("string").alias(d) for d in dims]
    )
    value_base = F.sum(F.when(F.col("year") == a, F.col("value_usd")).otherwise(F.lit(0.0)))
    value_target = F.sum(F.when(F.col("year") == b, F.col("value_usd")).otherwise(F.lit(0.0)))
    grouped = two_years.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id(*dims).alias("_gid"),
        value_base.alias("value_base"),
        value_target.alias("value_target"),
    )
    # grouping_id has a 1 bit for every column not grouped; the one grouped column has a 0 bit.
    n = len(dims)
    dim_name = F.when(F.lit(False), F.lit(None))
    dim_value = F.when(F.lit(False), F.lit(None))
    for i, d in enumerate(dims):
        gid = (2**n - 1) - 2 ** (n - 1 - i)
        dim_name = dim_name.when(F.col("_gid") == gid, F.lit(d))
        dim_value = dim_value.when(F.col("_gid") == gid, F.col(d))
    change = F.col("value_target") - F.col("value_base")
    denom = F.when(F.col("value_base") == 0, F.lit(1.0)).otherwise(F.col("value_base"))
    return grouped.select(
        dim_name.alias("dim"),
        dim_value.cast("string").alias("dim_value"),
        "value_base",
        "value_target",
        change.alias("change_abs"),
        round_half_even(change / denom * F.lit(100.0), 1).alias("change_pct"),
    )


def comparison_totals(compared: DataFrame) -> DataFrame:
    """Both year totals, their difference and percent change (0 when the base total is not positive)."""
    t = compared.agg(
        F.coalesce(F.sum("value_base"), F.lit(0.0)).alias("total_base"),
        F.coalesce(F.sum("value_target"), F.lit(0.0)).alias("total_target"),
    )
    change = F.col("total_target") - F.col("total_base")
    return t.select(
        "total_base",
        "total_target",
        change.alias("change_abs"),
        F.when(F.col("total_base") > 0, change / F.col("total_base") * F.lit(100.0))
        .otherwise(F.lit(0.0))
        .alias("change_pct"),
    )


def _top_per_dim(
    compared: DataFrame, order: Sequence[Column], n: int, dims: Sequence[str]
) -> DataFrame:
    """The first ``n`` rows of each comparison dimension in ``order``.

    A comparison has a handful of dimensions, so each one is limited separately (a distributed
    top-k) and the small results are unioned.
    """
    parts = []
    for d in dims:
        top = compared.filter(F.col("dim") == d).orderBy(*order).limit(n)
        parts.append(_rank_rows(top, order))
    return reduce(lambda x, y: x.unionByName(y), parts)


def comparison_leaders(
    compared: DataFrame, n: int = LEADERS, dims: Sequence[str] = COMPARE_DIMENSIONS
) -> DataFrame:
    """Per dimension, the ``n`` values with the greatest target-year value."""
    order = [F.col("value_target").desc(), F.col("dim_value").asc_nulls_last()]
    top = _top_per_dim(compared, order, n, dims)
    return top.select("dim", "dim_value", "value_base", "value_target", "change_pct", "rank")


def comparison_laggards(
    compared: DataFrame, n: int = LAGGARDS, dims: Sequence[str] = COMPARE_DIMENSIONS
) -> DataFrame:
    """Per dimension, the ``n`` values with the lowest percent change, flagged when falling."""
    order = [F.col("change_pct").asc(), F.col("dim_value").asc_nulls_last()]
    top = _top_per_dim(compared, order, n, dims)
    return top.select(
        "dim", "dim_value", "change_pct", (F.col("change_pct") < 0).alias("falling"), "rank"
    )


# --------------------------------------------------------------------------------------------
# Vulnerability and destination pages
# --------------------------------------------------------------------------------------------


def latest_index_delta(vulnerability: DataFrame) -> DataFrame:
    """Latest score and level, the previous year's score (0 without one) and the change."""
    last_two = vulnerability.orderBy(F.col("year").desc()).limit(2)
    agg = last_two.agg(
        F.max("year").alias("year"),
        F.max_by("score", "year").alias("score"),
        F.max_by("risk_level", "year").alias("risk_level"),
        F.when(F.count(F.lit(1)) == 2, F.min_by("score", "year")).otherwise(F.lit(0.0)).alias("previous_score"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.filter(F.col("_n") > 0).select(
        "year", "score", "risk_level", "previous_score", (F.col("score") - F.col("previous_score")).alias("delta")
    )


def destination_concentration(ranking: DataFrame, vulnerability: DataFrame, n: int) -> DataFrame:
    """Leading ``n`` destinations of the latest scored year, continent subtotals and group shares."""
    latest = vulnerability.select(F.max("year")).scalar()
    kept = ranking.filter((F.col("year") == latest) & (F.col("rank") <= n))
    by_continent = Window.partitionBy("continent")
    everything = Window.partitionBy()
    return kept.select(
        F.lit(n).cast("int").alias("n"),
        "country",
        "continent",
        "value_usd",
        "pct_total",
        "rank",
        F.sum("value_usd").over(by_continent).alias("continent_usd"),
        safe_divide(F.col("value_usd"), F.sum("value_usd").over(everything)).alias("group_share"),
    )


def executive_summary(annual: DataFrame, vulnerability: DataFrame, ranking: DataFrame) -> DataFrame:
    """One-row text summary of the latest year.

    Year, total and destination count from the latest annual totals; score and level from the
    latest vulnerability row; the three leading destinations of the latest ranked year written
    as ``name (12.3%)`` (share rounded to 1 place) joined by ``, ``.
    """
    spark = annual.sparkSession
    t = annual.agg(F.max_by(F.struct("year", "total_usd", "n_countries"), "year").alias("t")).scalar()
    v = vulnerability.agg(F.max_by(F.struct("score", "risk_level"), "year").alias("v")).scalar()
    latest_ranked = ranking.select(F.max("year")).scalar()
    label = F.concat(
        F.coalesce(F.col("country"), F.lit("None")),
        F.lit(" ("),
        F.format_string("%.1f", round_half_away("pct_total", 1)),
        F.lit("%)"),
    )
    top3 = (
        ranking.filter((F.col("year") == latest_ranked) & (F.col("rank") <= 3))
        .agg(F.array_sort(F.collect_list(F.struct("rank", label.alias("label")))).alias("items"))
        .select(F.when(F.size("items") > 0, F.array_join(F.col("items.label"), ", ")))
        .scalar()
    )
    return spark.range(1).select(
        t["year"].cast("int").alias("year"),
        t["total_usd"].alias("total_usd"),
        t["n_countries"].cast("bigint").alias("n_countries"),
        v["score"].alias("score"),
        v["risk_level"].alias("risk_level"),
        top3.alias("top3"),
    )


# --------------------------------------------------------------------------------------------
# Radar page
# --------------------------------------------------------------------------------------------


def opportunity_kpis(opportunities: DataFrame, statuses: Sequence[str] | None = None) -> DataFrame:
    """Counts of scored rows shown for the chosen statuses (default all; empty list none)."""
    sel = _in_list("status", statuses, False)
    return opportunities.agg(
        F.count(F.when(sel, F.lit(1))).alias("n_markets"),
        F.count(F.when(sel & (F.col("status") == "UNEXPLORED"), F.lit(1))).alias("n_unexplored"),
        F.count(F.when(sel & (F.col("status") == "UNDEREXPLORED"), F.lit(1))).alias("n_underexplored"),
    )


# --------------------------------------------------------------------------------------------
# Price page
# --------------------------------------------------------------------------------------------


def slice_price_metrics(
    appreciation: DataFrame,
    products: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Appreciation rows of the chosen products and categories (default all; empty list none)."""
    return appreciation.filter(
        _in_list("product", products, False) & _in_list("category", categories, False)
    )


def cumulative_appreciation(sliced: DataFrame) -> DataFrame:
    """Mean price in the first and last month of a slice and the percent change between them."""
    per_period = sliced.groupBy("period").agg(F.avg("price_m2").alias("p"))
    agg = per_period.agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min_by("p", "period").alias("price_first"),
        F.max_by("p", "period").alias("price_last"),
    )
    change = (
        F.when(F.col("price_first").isNull() | F.col("price_last").isNull(), F.lit(None))
        .when(F.col("price_first") == 0, F.lit(0.0))
        .otherwise((F.col("price_last") - F.col("price_first")) / F.col("price_first") * F.lit(100.0))
    )
    return agg.filter(F.col("first_period").isNotNull()).withColumn("change_pct", change.cast("double"))


def volume_by_category(sliced: DataFrame) -> DataFrame:
    """Volume per month and category (0 when every volume is NULL)."""
    return sliced.groupBy("period", "category").agg(
        F.coalesce(F.sum("volume_m2"), F.lit(0.0)).alias("volume_m2")
    )


def annual_mean_yoy(sliced: DataFrame) -> DataFrame:
    """Mean of the rounded monthly year-over-year changes per calendar year (NULLs skipped)."""
    return sliced.groupBy(F.substring("period", 1, 4).alias("year")).agg(
        F.avg("yoy_pct").alias("mean_yoy_pct")
    )


def latest_upgrading_ratio(upgrading: DataFrame) -> DataFrame:
    """The ratio of the latest month (possibly NULL); no row when there are no months."""
    return (
        upgrading.agg(F.max("period").alias("period"), F.max_by("ratio", "period").alias("ratio"))
        .filter(F.col("period").isNotNull())
    )


def recent_prices(prices: DataFrame, n: int = RECENT_PRICES) -> DataFrame:
    """The ``n`` most recent prices with positive volume (then by product, NULL last), numbered."""
    order = [F.col("period").desc(), F.col("product").asc_nulls_last()]
    top = prices.filter(F.coalesce(F.col("volume_m2") > 0, F.lit(False))).orderBy(*order).limit(n)
    return _rank_rows(top, order, "position").select("position", "period", "product", "price_m2")

