"""What-if figures: exports without one destination, under agreed names, or at other exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import round_half_away, safe_divide
from lapis.operators import metrics


def destination_loss(exports: DataFrame) -> DataFrame:
    """For each destination of the latest year, the value lost and the vulnerability left without it.

    ``exports`` needs ``year``, ``month``, ``country``, ``product`` and ``value_usd``. Each destination is
    taken out of the year's totals, so the index is not computed again for every one. A null name is a
    destination too. Months in which only this destination bought are absent from what is left, not zero.
    The last three figures are null for an only destination.
    """
    rows = exports.filter(F.col("year") == exports.select(F.max("year")).scalar())
    own = lambda *dims: rows.groupBy(*dims).agg(F.sum("value_usd").alias("v"))
    total, n_countries = (own("country").select(f).scalar() for f in (F.sum("v"), F.count(F.lit(1))))
    months = own("month")
    mean, n_months = (months.select(f).scalar() for f in (F.avg("v"), F.count(F.lit(1))))
    # What a destination takes off the sum of squares of the year's groups, of products as of months.
    # Monthly totals are measured from their mean, which keeps the difference of large squares precise.
    squares = lambda dim: own(dim).select(F.sum(F.col("v") * F.col("v"))).scalar()
    around = months.select(F.sum((F.col("v") - mean) * (F.col("v") - mean))).scalar()
    group = F.col("all")
    zero = F.lit(0.0)

    def effects(dim: str, **columns) -> DataFrame:
        window = Window.partitionBy(dim)
        seen = own("country", dim).withColumns({"all": F.sum("v").over(window), "alone": F.count(F.lit(1)).over(window) == 1})
        return seen.select("country", *(columns.get(c, zero).alias(c) for c in ("v", "v2", "product", "month1", "month2", "gone")))

    left, alone = group - F.col("v") - mean, F.col("alone")
    at = group - mean
    parts = own("country").select("country", "v", (F.col("v") * F.col("v")).alias("v2"), *(zero.alias(c) for c in ("product", "month1", "month2", "gone")))
    parts = parts.unionByName(effects("product", product=(group - F.col("v")) * (group - F.col("v")) - group * group))
    parts = parts.unionByName(effects(
        "month", month1=F.when(alone, -at).otherwise(-F.col("v")), month2=F.when(alone, -at * at).otherwise(left * left - at * at), gone=alone.cast("double"),
    ))
    lost = parts.groupBy("country").agg(*(F.sum(c).alias(c) for c in ("v", "v2", "product", "month1", "month2", "gone")))
    kept = F.col("total") - F.col("v")
    n = F.col("n_months") - F.col("gone")
    deviation = F.when(n > 1, F.sqrt(F.greatest((F.col("around") + F.col("month2") - F.col("month1") * F.col("month1") / n) / (n - 1), zero)))
    without = lost.withColumns({
        "total": total, "n_months": n_months, "around": around, "some": n_countries > 1,
        "destinations": squares("country"), "products": squares("product"),
    }).withColumns({
        "hhi_without": F.when(F.col("some"), round_half_away(safe_divide(F.col("destinations") - F.col("v2"), kept * kept), 4)),
        "hhi_product": round_half_away(safe_divide(F.col("products") + F.col("product"), kept * kept), 4),
        "season": F.coalesce(round_half_away(safe_divide(deviation, kept / n), 4), zero),
    })
    score, level = metrics.score_and_level(F.col("hhi_without"), F.col("hhi_product"), F.col("season"))
    published = metrics.vulnerability_index(metrics.hhi_destination(rows), metrics.hhi_product(rows), metrics.seasonality(rows))
    return without.select(
        "country", F.col("v").alias("lost_usd"), (F.col("v") * 100.0 / F.col("total")).alias("lost_pct"), "hhi_without",
        F.when(F.col("some"), score).alias("score_without"), F.when(F.col("some"), level).alias("risk_without"),
        published.select(F.max("score")).scalar().alias("score"),
    )


def agreed_names(trade: DataFrame) -> DataFrame:
    """One name for each destination code: the one that most rows carry, of equals the first by code point."""
    named = trade.filter(F.col("country_code").isNotNull() & F.col("country").isNotNull())
    counts = named.groupBy("country_code", "country").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("country_code").agg(F.min(F.struct((-F.col("n")).alias("n"), "country"))["country"].alias("agreed_name"))


def conform_names(exports: DataFrame, names: DataFrame) -> DataFrame:
    """``exports`` with every destination under its code's agreed name; without one, it keeps its own."""
    return exports.join(names, "country_code", "left").withColumn("country", F.coalesce("agreed_name", "country")).drop("agreed_name").select(*exports.columns)


def carried_rates(periods: DataFrame, fx_monthly: DataFrame) -> DataFrame:
    """For each ``period``, the last known monthly rate: ``rate_period``, ``rate`` and ``months_carried``.

    Before the first known rate that one is used, and the months are negative. Without any rate all three
    are null. Both tables are read in one pass in the order of their months; there are as many rows as
    calendar months.
    """
    rate = F.struct(F.col("period").alias("rate_period"), F.col("avg_rate").alias("rate"))
    known = fx_monthly.filter(F.col("avg_rate").isNotNull()).select("period", rate.alias("known"), F.lit(False).alias("asked"))
    wanted = periods.select("period").distinct().select("period", F.lit(None).cast(known.schema["known"].dataType).alias("known"), F.lit(True).alias("asked"))
    # Months with a rate come before questions about the same month.
    months = Window.orderBy("period", "asked")
    before = F.last("known", True).over(months.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("known", True).over(months.rowsBetween(0, Window.unboundedFollowing))
    found = known.unionByName(wanted).withColumn("known", F.coalesce(before, after)).filter("asked")
    number = lambda period: F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")
    return found.select("period", "known.*", (number(F.col("period")) - number(F.col("known.rate_period"))).alias("months_carried"))
