"""Names that mean the same although they are written differently: markets, and stones in product names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis.operators import metrics

#: Shorter names must be contained; a slip in them could make another name.
SHORTEST_WITH_SLIP = 5


def unaccented(name: str | None) -> str | None:
    """A name in lower case, without accents and without blanks at the ends."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", name.lower())
    return "".join(c for c in letters if not unicodedata.category(c).startswith("M")).strip()


def plain(name: str | None) -> str | None:
    """:func:`unaccented`, with single blanks."""
    return None if name is None else " ".join(unaccented(name).split())


@F.pandas_udf(T.StringType())
def plain_form(names: pd.Series) -> pd.Series:
    """:func:`plain` for a column; meant for distinct names, not for fact rows."""
    return names.map(plain)


def _slips(name: Column) -> Column:
    """The name and everything that dropping one character makes of it.

    Names that differ by one inserted, dropped or replaced character have one of these in common.
    """
    n = F.char_length(name)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, n)))
    return F.when(n >= SHORTEST_WITH_SLIP, F.array_distinct(F.concat(F.array(name), shorter)))


def similar_market_names(markets: DataFrame, presence: DataFrame) -> DataFrame:
    """Each market scored on all destination names that mean it, and what an exact match misses.

    A name means a market if its plain form contains the market's, or if both have at least
    ``SHORTEST_WITH_SLIP`` characters and differ by one. ``names`` are in code-point order. One name may
    serve several markets; null matches nothing.
    """
    names = presence.filter(F.col("country").isNotNull()).withColumn("_name", plain_form("country"))
    wanted = markets.withColumns({"_market": plain_form("pais"), "_id": F.monotonically_increasing_id()})
    # Ids are given once, so that both joins see the same.
    wanted = wanted.checkpoint()
    inside = names.select("country", F.explode(F.array_distinct(metrics._substrings(F.col("_name")))).alias("_key"))
    inside = wanted.join(inside, F.col("_market") == F.col("_key")).select("_id", "country")
    near = wanted.select("_id", "_market", F.explode(_slips(F.col("_market"))).alias("_key")).join(
        names.select("country", "_name", F.explode(_slips(F.col("_name"))).alias("_key")), "_key"
    ).filter(F.levenshtein("_market", "_name") == 1).select("_id", "country")
    pairs = inside.union(near).distinct().join(presence, "country").join(wanted.select("_id", "pais"), "_id")
    exact = F.lower("country").contains(F.lower("pais"))
    found = pairs.groupBy("_id").agg(
        F.array_sort(F.collect_list("country")).alias("names"), F.sum("value_usd").alias("value_usd"),
        F.sum(F.when(~exact, F.col("value_usd"))).alias("_missed"),
    )
    rows = wanted.join(found, "_id", "left").withColumn("matched_country", F.struct(F.coalesce("names", F.array().cast("array<string>")).alias("names"), (F.coalesce("_missed", F.lit(0.0)) / 1e9).alias("missed_bn")))
    scored = metrics.opportunity_score(rows)
    return scored.select("market", "matched_country.names", "presence_bn", "matched_country.missed_bn", "score", "status")


@F.pandas_udf(T.StringType())
def unaccented_form(names: pd.Series) -> pd.Series:
    """:func:`unaccented` for a column of distinct names."""
    return names.map(unaccented)


def whole_parts(name: str | None, longest: int) -> list[tuple[int, str]]:
    """Every part of a name, with its start, that has no letter or digit directly before or after it.

    Parts of more than ``longest`` characters are left out.
    """
    if not name:
        return []
    cuts = [k for k in range(len(name) + 1) if k in (0, len(name)) or not name[k - 1].isalnum() or not name[k].isalnum()]
    starts = [k for k in cuts if k == 0 or not name[k - 1].isalnum()]
    ends = [k for k in cuts if k == len(name) or not name[k].isalnum()]
    return [(a, name[a:b]) for a in starts for b in ends if a < b <= a + longest]


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("part", T.StringType())])))
def _whole_parts(names: pd.Series, longest: pd.Series) -> pd.Series:
    return pd.Series([[{"start": a, "part": p} for a, p in whole_parts(n, k)] for n, k in zip(names, longest)])


def stones_of_products(products: DataFrame, stones: DataFrame) -> DataFrame:
    """Each distinct ``product`` with the ``stone`` that its name holds; products without one are left out.

    Case and accents do not matter, but a stone must stand on its own: ``quartzo`` is not in ``quartzito``. Of
    several, the first counts, and of those that begin together the longest. Parts of the names are join
    keys, so no name is compared with every stone.
    """
    longest = stones.select(F.max(F.char_length("stone"))).first()[0] or 0
    names = products.select("product").filter("product is not null").distinct().withColumn("_name", unaccented_form("product"))
    parts = names.select("product", F.explode(_whole_parts("_name", F.lit(longest))).alias("_at"))
    found = parts.join(stones.select("stone"), F.col("_at.part") == F.col("stone"))
    first = F.min(F.struct("_at.start", (-F.char_length("stone")).alias("size"), "stone"))
    return found.groupBy("product").agg(first["stone"].alias("stone"))
