"""Figures that bring several sources, or two years, together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.functions.numeric import safe_divide
from lapis.operators.names import stones_of_products, unaccented_form

#: The industrial statistics' variable for employed persons.
EMPLOYEES = "Pessoal ocupado"


def growth_drivers(trade: DataFrame) -> DataFrame:
    """Each destination's change in exports from the year before, by what caused it.

    A product, by its code without dots, that was sold in both years changes by volume, at the mean of both
    prices, and by price, at the mean of both weights. Others were won or lost. The four parts add up to
    ``change_usd``. Years without trade in the year before are left out. Both years meet in one aggregation:
    every row counts for its own year and as the past of the next.
    """
    code = F.regexp_replace("product_code", r"\.", "")
    sold = trade.groupBy("year", "country_code", code.alias("product_code")).agg(F.sum("value_usd").alias("v"), F.sum("weight_kg").alias("w"))
    roles = F.inline(F.array(F.struct(F.lit(0).alias("after"), F.lit(True).alias("now")), F.struct(F.lit(1).alias("after"), F.lit(False).alias("now"))))
    sold = sold.select("*", roles).withColumn("year", F.col("year") + F.col("after"))
    at = lambda c, now: F.sum(F.when(F.col("now") == now, F.col(c)))
    pairs = sold.groupBy("year", "country_code", "product_code").agg(at("v", True).alias("v1"), at("w", True).alias("w1"), at("v", False).alias("v0"), at("w", False).alias("w0"))
    years = trade.select("year").distinct()
    years = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    p0, p1 = F.col("v0") / F.col("w0"), F.col("v1") / F.col("w1")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return pairs.join(F.broadcast(years), "year").groupBy("year", "country_code").agg(
        (total("v1") - total("v0")).alias("change_usd"), total((F.col("w1") - F.col("w0")) * (p0 + p1) / 2).alias("volume_usd"),
        total((p1 - p0) * (F.col("w0") + F.col("w1")) / 2).alias("price_usd"),
        total(F.when(F.col("v0").isNull(), F.col("v1"))).alias("won_usd"), (-total(F.when(F.col("v1").isNull(), F.col("v0")))).alias("lost_usd"),
    )


def sector_panorama(
    annual_totals: DataFrame, vulnerability: DataFrame, fx_monthly: DataFrame, production: DataFrame, prices: DataFrame, industry: DataFrame
) -> DataFrame:
    """The whole sector year by year; what a source lacks is null.

    Every source gives rows of its own year and figures, and one aggregation puts them side by side.
    Exchange rates and scores alone do not make a year.
    """
    year = F.substring("period", 1, 4).try_cast("int")
    figures = {
        "exports_usd": (annual_totals, F.col("year"), "total_usd", F.sum), "exports_tonnes": (annual_totals, F.col("year"), "total_tonnes", F.sum),
        "score": (vulnerability, F.col("year"), "score", F.max), "avg_rate": (fx_monthly, year, "avg_rate", F.avg),
        "production_tonnes": (production, F.col("year"), "tonnes", F.sum), "bulletin_usd": (prices, year, "value_usd", F.sum),
        "employees": (industry.withColumn("value", F.when(F.col("variable") == EMPLOYEES, F.col("value"))), F.col("year"), "value", F.max),
    }
    parts = [
        df.groupBy(by.alias("year")).agg(function(column).alias("_value")).select(
            "year", F.lit(name not in ("score", "avg_rate")).alias("_found"), *(F.col("_value").alias(n) if n == name else F.lit(None).cast("double").alias(n) for n in figures)
        )
        for name, (df, by, column, function) in figures.items()
    ]
    years = reduce(lambda a, b: a.unionByName(b), parts).filter("year is not null").groupBy("year").agg(
        F.some("_found").alias("_found"), *(F.max(n).alias(n) for n in figures)
    ).filter("_found")
    ratio = safe_divide(F.col("exports_tonnes"), F.col("production_tonnes")).alias("export_ratio")
    return years.select("year", "exports_usd", "exports_tonnes", "score", "avg_rate", "production_tonnes", ratio, "bulletin_usd", "employees")


def stone_supply_chain(production: DataFrame, trade: DataFrame, prices: DataFrame) -> DataFrame:
    """Yearly tonnes mined, exports and bulletin sales of each stone; null is what names no stone.

    Stones are the substances of ``production``. Products of the other two belong to the stone that their
    name holds (see :func:`lapis.operators.names.stones_of_products`). What a source lacks is null.
    """
    trade = trade.groupBy("year", "product").agg((F.sum("weight_kg") / 1000).alias("exported_tonnes"), F.sum("value_usd").alias("exported_usd"))
    sales = prices.groupBy(F.substring("period", 1, 4).try_cast("int").alias("year"), "product").agg(
        F.sum("volume_m2").alias("bulletin_m2"), F.sum("value_usd").alias("bulletin_usd")
    )
    mined = production.select("year", F.nullif(unaccented_form("substance"), F.lit("")).alias("stone"), F.col("tonnes").alias("mined_tonnes"))
    stones = mined.select("stone").filter("stone is not null").distinct()
    known = stones_of_products(trade.select("product").union(sales.select("product")), stones)
    parts = (mined, trade.join(known, "product", "left").drop("product"), sales.join(known, "product", "left").drop("product"))
    figures = ("mined_tonnes", "exported_tonnes", "exported_usd", "bulletin_m2", "bulletin_usd")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("year", "stone").agg(*(F.sum(c).alias(c) for c in figures))
