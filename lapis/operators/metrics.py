"""Gold to metrics: market vulnerability, market opportunity and price appreciation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import round_half_away, safe_divide
from lapis.functions.text import PROCESSED, RAW, RAW_PRODUCT_KEYWORDS, product_category
from lapis.operators.marts import fallback_rate

# Vulnerability index weights of destination concentration, product concentration and
# seasonality, and the risk-level cut-offs on the unrounded score.
VULNERABILITY_WEIGHTS = (0.5, 0.3, 0.2)
HIGH_RISK = 0.65
MEDIUM_RISK = 0.35

# Opportunity score: weight of market size, growth and risk, and the share-of-market cut-offs
# between underexplored, developing and mature markets.
SIZE_WEIGHT = 0.4
GROWTH_WEIGHT = 0.3
RISK_WEIGHT = 0.3
UNDEREXPLORED_SHARE = 0.05
DEVELOPING_SHARE = 0.15
# Reachable share of a market shown beside current presence.
REACHABLE_SHARE = 0.08

# Year-over-year price change compares with the row this many rows earlier.
YOY_LAG = 12


# --------------------------------------------------------------------------------------------
# Market vulnerability
# --------------------------------------------------------------------------------------------


def _hhi(exports: DataFrame, dim: str) -> DataFrame:
    """Per year: sum of squared shares of ``dim`` groups (0-1) and the number of groups.

    Two aggregations: value per (year, group), then per year ``Σv² / (Σv)²``, which equals the
    sum of squared shares without a window or a join back to the year totals.
    """
    groups = exports.groupBy("year", dim).agg(F.sum("value_usd").alias("v"))
    per_year = groups.groupBy("year").agg(
        F.sum(F.col("v") * F.col("v")).alias("sq"),
        F.sum("v").alias("total"),
        F.count(F.lit(1)).alias("n"),
    )
    hhi = safe_divide(F.col("sq"), F.col("total") * F.col("total"))
    return per_year.select("year", round_half_away(hhi, 4).alias("hhi"), F.col("n").cast("bigint").alias("n"))


def hhi_destination(exports: DataFrame) -> DataFrame:
    """Yearly Herfindahl index of export value over destination names, with their number."""
    h = _hhi(exports, "country")
    return h.select("year", F.col("hhi").alias("hhi_destination"), F.col("n").alias("n_countries"))


def hhi_product(exports: DataFrame) -> DataFrame:
    """Yearly Herfindahl index of export value over product descriptions (not codes)."""
    return _hhi(exports, "product").select("year", F.col("hhi").alias("hhi_product"))


def seasonality(exports: DataFrame) -> DataFrame:
    """Yearly coefficient of variation of monthly export totals, rounded to 4 places.

    Months without exports are not filled with zero; one month, or a zero mean, gives NULL.
    """
    monthly = exports.groupBy("year", "month").agg(F.sum("value_usd").alias("v"))
    per_year = monthly.groupBy("year").agg(F.stddev_samp("v").alias("sd"), F.avg("v").alias("mean"))
    return per_year.select("year", round_half_away(safe_divide(F.col("sd"), F.col("mean")), 4).alias("cv"))


def score_and_level(
    destination: Column, product: Column, season: Column, weights: tuple[float, float, float] = VULNERABILITY_WEIGHTS
) -> tuple[Column, Column]:
    """Vulnerability score, to 4 places, and risk level of rounded components; the level uses the unrounded score."""
    wd, wp, ws = (F.lit(float(w)) for w in weights)
    raw = wd * destination + wp * product + ws * F.least(season, F.lit(1.0))
    level = F.when(raw >= F.lit(HIGH_RISK), F.lit("HIGH")).when(raw >= F.lit(MEDIUM_RISK), F.lit("MEDIUM")).otherwise(F.lit("LOW"))
    return round_half_away(raw, 4), level


def vulnerability_index(
    destination: DataFrame,
    product: DataFrame,
    season: DataFrame,
    weights: tuple[float, float, float] = VULNERABILITY_WEIGHTS,
) -> DataFrame:
    """Yearly vulnerability score from the rounded concentration and seasonality components.

    Years present in both concentration tables; missing seasonality counts as 0 (reported
    uncapped, capped at 1 inside the score). The level uses the unrounded score.
    """
    joined = destination.join(product, "year").join(season, "year", "left")
    seas = F.coalesce(F.col("cv"), F.lit(0.0))
    score, level = score_and_level(F.col("hhi_destination"), F.col("hhi_product"), seas, weights)
    return joined.select(
        "year",
        "hhi_destination",
        "hhi_product",
        seas.alias("seasonality"),
        "n_countries",
        score.alias("score"),
        level.alias("risk_level"),
    )


# --------------------------------------------------------------------------------------------
# Market opportunity
# --------------------------------------------------------------------------------------------


def latest_presence(exports: DataFrame) -> DataFrame:
    """Export value per destination name in the latest year of the mart, even if partial."""
    latest = exports.select(F.max("year")).scalar()
    return (
        exports.filter(F.col("year") == latest)
        .groupBy("country")
        .agg(F.sum("value_usd").alias("value_usd"))
    )


def _substrings(text: Column) -> Column:
    """Every non-empty substring of ``text`` (used as equi-join keys for containment)."""
    n = F.char_length(text)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda i: F.transform(F.sequence(i, n), lambda j: F.substring(text, i, j - i + 1)),
        )
    )


def match_markets(markets: DataFrame, presence: DataFrame) -> DataFrame:
    """Left containment join: each market with every destination name that contains it.

    Letter case is ignored (accented letters too) but accents, blanks and Unicode form are not;
    NULL names never match; a market without matches keeps one row with NULL
    ``matched_country``. Containment is turned into an equi-join: every substring of a lowered
    destination name is a key, joined to the lowered market name, so neither side is compared
    with every row of the other.
    """
    names = presence.filter(F.col("country").isNotNull())
    keys = names.select(
        "country", "value_usd", F.explode(F.array_distinct(_substrings(F.lower("country")))).alias("_key")
    )
    m = markets.withColumn("_key", F.lower("pais"))
    matched = m.join(keys, "_key", "left")
    return matched.select(
        "pais", "mercado_bi", "crescimento", "risco", F.col("country").alias("matched_country"), "value_usd"
    )


def opportunity_score(matched: DataFrame) -> DataFrame:
    """Score and classify each market match by size, growth, risk and current presence.

    With ``x`` the matched export value (0 without a match) and ``r = x / (size · 1e9)``:
    ``score = round(0.4·size·(1+0.3·growth)·(1−r)·(1−0.3·risk), 3)``, not clamped; status
    ``UNEXPLORED`` when ``x = 0``, ``UNDEREXPLORED`` below 5 %, ``DEVELOPING`` below 15 %,
    otherwise ``MATURE``.
    """
    x = F.coalesce(F.col("value_usd"), F.lit(0.0))
    size = F.col("mercado_bi")
    r = safe_divide(x, size * F.lit(1e9))
    score = (
        (size * F.lit(SIZE_WEIGHT))
        * (F.lit(1.0) + F.col("crescimento") * F.lit(GROWTH_WEIGHT))
        * (F.lit(1.0) - r)
        * (F.lit(1.0) - F.col("risco") * F.lit(RISK_WEIGHT))
    )
    status = (
        F.when(x == 0, F.lit("UNEXPLORED"))
        .when(r < F.lit(UNDEREXPLORED_SHARE), F.lit("UNDEREXPLORED"))
        .when(r < F.lit(DEVELOPING_SHARE), F.lit("DEVELOPING"))
        .otherwise(F.lit("MATURE"))
    )
    return matched.select(
        F.col("pais").alias("market"),
        "matched_country",
        F.col("mercado_bi").alias("size_bn"),
        F.col("crescimento").alias("growth"),
        F.col("risco").alias("risk"),
        (x / F.lit(1e9)).alias("presence_bn"),
        round_half_away(score, 3).alias("score"),
        status.alias("status"),
    )


def opportunity_radar(markets: DataFrame, exports: DataFrame) -> DataFrame:
    """Markets scored against current presence: latest presence, containment match, score."""
    return opportunity_score(match_markets(markets, latest_presence(exports)))


def market_potential(opportunities: DataFrame, share: float = REACHABLE_SHARE) -> DataFrame:
    """Reachable potential (``size · share``) beside presence, and the gap between them."""
    potential = F.col("size_bn") * F.lit(float(share))
    return opportunities.select(
        "market",
        "matched_country",
        potential.alias("potential_bn"),
        "presence_bn",
        (potential - F.col("presence_bn")).alias("gap_bn"),
    )


# --------------------------------------------------------------------------------------------
# Price appreciation
# --------------------------------------------------------------------------------------------


def price_appreciation(
    prices: DataFrame, keywords: tuple[str, ...] = RAW_PRODUCT_KEYWORDS, lag: int = YOY_LAG
) -> DataFrame:
    """Each product's price against the price ``lag`` rows earlier, and its category.

    Rows, not months: a gap in a product's months shifts the comparison. The change in percent
    is rounded to 2 places and NULL on a NULL or zero base. The window spans one product's
    monthly rows.
    """
    w = Window.partitionBy("product").orderBy("period")
    base = F.lag("price_m2", lag).over(w)
    with_base = prices.select(
        "period",
        "product",
        "volume_m2",
        "value_usd",
        "price_m2",
        product_category("product", keywords).alias("category"),
        base.alias("_base"),
    )
    change = F.col("price_m2") - F.col("_base")
    return with_base.select(
        "period",
        "product",
        "volume_m2",
        "value_usd",
        "price_m2",
        "category",
        change.alias("yoy_abs"),
        round_half_away(safe_divide(change * F.lit(100.0), F.col("_base")), 2).alias("yoy_pct"),
    )


def upgrading_ratio(appreciation: DataFrame) -> DataFrame:
    """Per month: mean processed price, mean raw price and their ratio to 2 places."""
    per_period = appreciation.groupBy("period").agg(
        F.avg(F.when(F.col("category") == PROCESSED, F.col("price_m2"))).alias("processed_price"),
        F.avg(F.when(F.col("category") == RAW, F.col("price_m2"))).alias("raw_price"),
    )
    return per_period.withColumn(
        "ratio", round_half_away(safe_divide(F.col("processed_price"), F.col("raw_price")), 2)
    )


# --------------------------------------------------------------------------------------------
# Production and currency
# --------------------------------------------------------------------------------------------


def production_trend(production: DataFrame) -> DataFrame:
    """Each substance's yearly tonnes and value with their change from the calendar year before.

    A gap in the years leaves the next year without a change. Percents are rounded to 2 places and
    NULL on a zero base. The window spans one substance's yearly rows.
    """
    w = Window.partitionBy("substance").orderBy("year")
    columns = {}
    for figure, name in (("tonnes", "tonnes"), ("value_local", "value")):
        base = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag(figure).over(w))
        change = F.col(figure) - base
        columns[f"{name}_change"] = change
        columns[f"{name}_pct"] = round_half_away(safe_divide(change * F.lit(100.0), base), 2)
    return production.select("year", "substance", "tonnes", "value_local", *(c.alias(n) for n, c in columns.items()))


def currency_exposure(exports: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """Per year, export value of months with and without a rate of their own, in both currencies.

    ``quoted_at_fallback`` is what the quoted months would give at the fallback rate;
    ``fallback_share`` the part of the year's local value that rests on it. Without any rate the
    local figures are NULL.
    """
    months = exports.groupBy("year", "period").agg(F.sum("value_usd").alias("usd"))
    rates = fx_monthly.filter(F.col("avg_rate").isNotNull())
    quoted = F.col("avg_rate").isNotNull()
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    years = months.join(rates, "period", "left").groupBy("year").agg(
        total(F.when(quoted, F.col("usd"))).alias("quoted_usd"),
        total(F.when(~quoted, F.col("usd"))).alias("unquoted_usd"),
        total(F.col("usd") * F.col("avg_rate")).alias("own"),
    ).withColumn("fallback", fallback_rate(fx_monthly))
    local = years.select(
        "year", "quoted_usd", "unquoted_usd",
        F.when(F.col("fallback").isNotNull(), F.col("own")).alias("quoted_local"),
        (F.col("quoted_usd") * F.col("fallback")).alias("quoted_at_fallback"),
        (F.col("unquoted_usd") * F.col("fallback")).alias("unquoted_local"),
    )
    share = safe_divide(F.col("unquoted_local"), F.col("quoted_local") + F.col("unquoted_local"))
    return local.withColumn("fallback_share", share)
