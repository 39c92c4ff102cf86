"""Bulletin lines from tables already extracted from the monthly bulletin documents."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BULLETIN_FEED = "centrorochas"
BULLETIN_LINE_COLUMNS = ("produto", "fob_usd", "volume_m2", "preco_m2_usd")


def flatten_bulletin_tables(tables: DataFrame) -> DataFrame:
    """One bronze bulletin line per data row of each extracted table.

    ``tables`` has one row per table (``batch_id``, ``month``, ``cells``: rows of cells). The first
    row of a table is its header and is dropped, as is every row with fewer than four cells
    (section titles, totals). Cells 0-3 are product, value, volume and published price, kept as
    text; a fifth cell (change) is ignored. Repeated rows and tables stay repeated.
    """
    rows = tables.select(
        "batch_id", "month", F.posexplode("cells").alias("pos", "row")
    ).filter((F.col("pos") > 0) & (F.coalesce(F.size("row"), F.lit(-1)) >= 4))
    return rows.select(
        "batch_id",
        F.col("month").alias("mes"),
        *[F.get(F.col("row"), i).alias(c) for i, c in enumerate(BULLETIN_LINE_COLUMNS)],
        F.lit(BULLETIN_FEED).alias("source"),
    )


def union_batches(frames: Iterable[DataFrame | None]) -> DataFrame | None:
    """Bag union of batches by column name; missing batches (None) are skipped.

    Columns absent from some batches are filled with NULL. Returns None when no batch is given.
    """
    present = [f for f in frames if f is not None]
    if not present:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)
