"""Bronze to silver: typed, validated and repaired tables.

The trade feed is the only fact-sized input. Its cleaning is one filter, one aggregate of unit
price statistics per product code (partial aggregation before the shuffle, so a dominant code
costs no more than any other) and one join of the facts with that small statistics table.
Nothing here uses a window over the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapis.functions.numeric import nan_to_null, parse_plain_number, strip_blanks
from lapis.functions.text import month_period
from lapis.sources.storage import broadcast_if_small

# Outlier repair threshold: a unit price more than this many sample standard deviations away
# from its product code's mean is replaced.
OUTLIER_SIGMAS = 3.0

# Largest statistics table (one row per product code) that is broadcast to the facts.
MAX_BROADCAST_CODES = 2_000_000

SILVER_TRADE_COLUMNS = (
    "year",
    "month",
    "period",
    "country_code",
    "country",
    "continent",
    "product_code",
    "product",
    "state",
    "value_usd",
    "weight_kg",
)


def trade_is_valid() -> Column:
    """The silver validity test: a code, and a positive value and weight (NULL fails)."""
    return F.coalesce(
        F.col("ncmCode").isNotNull() & (F.col("metricFOB") > 0) & (F.col("metricKG") > 0),
        F.lit(False),
    )


def unit_price() -> Column:
    """Value per kilogram of a bronze trade row."""
    return F.col("metricFOB").cast("double") / F.col("metricKG").cast("double")


def normalize_trade(raw: DataFrame) -> DataFrame:
    """Typed silver trade rows from bronze, before price repair.

    Keeps rows passing :func:`trade_is_valid`, renames to English names, builds ``period`` as
    ``YYYY-MM`` and keeps repeated rows: the same shipment key legitimately occurs many times.
    Text is left exactly as landed.
    """
    return raw.filter(trade_is_valid()).select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_period(F.col("year"), F.col("month")).alias("period"),
        F.col("countryCode").alias("country_code"),
        F.col("countryName").alias("country"),
        F.col("continent"),
        F.col("ncmCode").alias("product_code"),
        F.col("ncmDesc").alias("product"),
        F.col("state"),
        F.col("metricFOB").cast("double").alias("value_usd"),
        F.col("metricKG").cast("double").alias("weight_kg"),
    )


def rejected_trade_rows(raw: DataFrame) -> DataFrame:
    """Bronze trade rows the silver cleaning drops, with the first rule each one breaks.

    ``NULL_CODE`` (no code), then ``BAD_VALUE`` (value NULL or not positive), then
    ``BAD_WEIGHT`` (weight NULL or not positive). All bronze columns are kept unchanged.
    """
    reason = (
        F.when(F.col("ncmCode").isNull(), F.lit("NULL_CODE"))
        .when(F.coalesce(F.col("metricFOB") <= 0, F.lit(True)), F.lit("BAD_VALUE"))
        .otherwise(F.lit("BAD_WEIGHT"))
    )
    return raw.filter(~trade_is_valid()).withColumn("reason", reason)


def unit_price_stats(raw: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Per product code: row count, mean and sample standard deviation of unit price, and bounds.

    Over valid bronze rows (repeats counted, before repair). The deviation is NULL for a single
    row, and so are the bounds ``mean ± sigmas·sd``.
    """
    p = unit_price()
    return (
        raw.filter(trade_is_valid())
        .groupBy(F.col("ncmCode").alias("product_code"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(p).alias("mean_price"),
            F.stddev_samp(p).alias("sd_price"),
        )
        .withColumns(
            {
                "lower_bound": F.col("mean_price") - F.lit(sigmas) * F.col("sd_price"),
                "upper_bound": F.col("mean_price") + F.lit(sigmas) * F.col("sd_price"),
            }
        )
    )


def price_parts(raw: DataFrame) -> DataFrame:
    """What :func:`merge_price_parts` needs of some trade rows: per product code, the count, mean, squared
    deviation and range of unit prices."""
    p = unit_price()
    return raw.filter(trade_is_valid()).groupBy(F.col("ncmCode").alias("product_code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(p).alias("mean_price"), (F.var_pop(p) * F.count(F.lit(1))).alias("squares"),
        F.min(p).alias("least"), F.max(p).alias("most"),
    )


def merge_price_parts(parts: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """:func:`unit_price_stats` of all rows together, from the :func:`price_parts` of groups of them."""
    means = parts.groupBy("product_code").agg((F.sum(F.col("mean_price") * F.col("n_rows")) / F.sum("n_rows")).alias("_mean"))
    gap = F.col("mean_price") - F.col("_mean")
    merged = parts.join(means, "product_code").groupBy("product_code").agg(
        F.sum("n_rows").alias("n_rows"), F.first("_mean").alias("mean_price"), F.sum(F.col("squares") + F.col("n_rows") * gap * gap).alias("_squares"),
        (F.min("least") == F.max("most")).alias("_equal"),
    )
    # Equal prices have no deviation, whatever rounding leaves of it.
    spread = F.when(F.col("_equal"), F.lit(0.0)).otherwise(F.sqrt(F.col("_squares") / (F.col("n_rows") - 1)))
    return merged.withColumn("sd_price", F.when(F.col("n_rows") > 1, spread)).select(
        "product_code", "n_rows", "mean_price", "sd_price",
        (F.col("mean_price") - sigmas * F.col("sd_price")).alias("lower_bound"), (F.col("mean_price") + sigmas * F.col("sd_price")).alias("upper_bound"),
    )


def _with_repair(raw: DataFrame, sigmas: float, stats: DataFrame | None = None) -> DataFrame:
    """Valid bronze rows joined to their code's statistics, with the repaired value.

    The statistics have one row per product code; they are materialised, and broadcast when
    their size is checked small, so the facts are never shuffled on a skewed code.
    """
    stats = broadcast_if_small(unit_price_stats(raw, sigmas) if stats is None else stats, MAX_BROADCAST_CODES)
    valid = raw.filter(trade_is_valid())
    joined = valid.join(stats, valid["ncmCode"] == stats["product_code"], "left")
    p = unit_price()
    is_outlier = F.coalesce(
        (F.col("sd_price") > 0) & ((p > F.col("upper_bound")) | (p < F.col("lower_bound"))),
        F.lit(False),
    )
    return joined.withColumns(
        {
            "_outlier": is_outlier,
            "_repaired": F.when(
                is_outlier, F.col("mean_price") * F.col("metricKG").cast("double")
            ).otherwise(F.col("metricFOB").cast("double")),
        }
    )


def repair_price_outliers(raw: DataFrame, sigmas: float = OUTLIER_SIGMAS, stats: DataFrame | None = None) -> DataFrame:
    """Silver trade: :func:`normalize_trade` with unit-price outliers repaired once.

    Per product code, with mean ``m`` and sample deviation ``s`` of value/weight over all valid
    rows (outliers included), a row whose unit price is strictly outside ``m ± sigmas·s`` gets
    ``value_usd = m · weight_kg``. A NULL ``s`` changes nothing; no row is dropped and weights
    never change. ``stats``, as of :func:`unit_price_stats`, may cover more rows than ``raw`` has.
    """
    return _silver_select(_with_repair(raw, sigmas, stats))


def _silver_select(rep: DataFrame) -> DataFrame:
    """Silver columns of joined bronze rows, taking the repaired value."""
    return rep.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        month_period(F.col("year"), F.col("month")).alias("period"),
        F.col("countryCode").alias("country_code"),
        F.col("countryName").alias("country"),
        F.col("continent"),
        F.col("ncmCode").alias("product_code"),
        F.col("ncmDesc").alias("product"),
        F.col("state"),
        F.col("_repaired").alias("value_usd"),
        F.col("metricKG").cast("double").alias("weight_kg"),
    )


def repaired_trade_rows(raw: DataFrame, sigmas: float = OUTLIER_SIGMAS) -> DataFrame:
    """Audit of the repair: each silver row whose value was replaced, before and after."""
    rep = _with_repair(raw, sigmas).filter(F.col("_outlier"))
    return rep.select(
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.col("countryCode").alias("country_code"),
        F.col("state"),
        F.col("ncmCode").alias("product_code"),
        F.col("metricKG").cast("double").alias("weight_kg"),
        F.col("metricFOB").cast("double").alias("value_before"),
        F.col("_repaired").alias("value_after"),
        F.col("mean_price"),
        F.col("sd_price"),
    )


def monthly_fx(quotes: DataFrame) -> DataFrame:
    """One dollar rate per calendar month: the mean of the month's quote rows.

    Every landed row counts (a day landed in three batches counts three times, revisions are
    averaged in). NULL and NaN rates are skipped; a month whose rates are all unusable has a
    NULL rate; rows without a date are dropped.
    """
    return (
        quotes.filter(F.col("data").isNotNull())
        .groupBy(F.date_format("data", "yyyy-MM").alias("period"))
        .agg(F.avg(nan_to_null("usd_brl")).alias("avg_rate"))
    )


def production_by_substance(raw: DataFrame) -> DataFrame:
    """Mineral production per year and substance (names compared exactly, NULL a group)."""
    return raw.groupBy(
        F.col("ano").cast("int").alias("year"), F.col("substancia").alias("substance")
    ).agg(
        F.sum(F.col("producao_ton").cast("double")).alias("tonnes"),
        F.sum(F.col("valor_brl").cast("double")).alias("value_local"),
        F.avg(F.col("preco_medio_ton").cast("double")).alias("avg_price"),
    )


def normalize_industry(raw: DataFrame) -> DataFrame:
    """Typed silver rows of industrial statistics: one per bronze row, in the unit that the source gives.

    The year is NULL unless its text has exactly four digits, and the value unless its text is a plain
    number (``-``, ``...`` and ``X`` stand for missing values).
    """
    year = strip_blanks("D1N")
    return raw.select(
        F.when(year.rlike("^[0-9]{4}$"), year.cast("int")).alias("year"),
        F.col("D2N").alias("variable"),
        parse_plain_number("V").alias("value"),
        F.col("MN").alias("unit"),
    )


def normalize_bulletin(raw: DataFrame, decimal_separator: str = ".") -> DataFrame:
    """Typed silver bulletin rows: one per bronze line, measures read as numbers.

    Text that is not a plain number in the chosen decimal convention (placeholders, empty,
    thousands separators under ``'.'``) becomes NULL.
    """
    return raw.select(
        F.col("mes").alias("period"),
        F.col("produto").alias("product"),
        parse_plain_number("fob_usd", decimal_separator).alias("value_usd"),
        parse_plain_number("volume_m2", decimal_separator).alias("volume_m2"),
        parse_plain_number("preco_m2_usd", decimal_separator).alias("price_m2"),
    )
