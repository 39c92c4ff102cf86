"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapis.llm.text import spread, stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for links ``a``, ``b``.

    Rounds of two steps turn every component into a star: each node hands its larger, then its
    smaller neighbours to the smallest one it knows. The number of rounds grows with the logarithm
    of the longest path. Each round is written to the shared folder, so that a lost executor costs
    no earlier round. Nodes without links are not returned.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.filter("a != b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
        large = both.join(spread(least), "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(spread(least), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        links = stored(small.filter("a != b").distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Count and checksum; unchanged if a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
