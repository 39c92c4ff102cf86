"""Lineage stamps and the target-market reference list."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapis.schemas import MARKETS


# Target markets of Brazilian stone: name, size in US$ bn, yearly growth, risk from 0 to 1. Names are
# matched to destination names as written.
TARGET_MARKETS = (
    ("Índia", 2.8, 0.12, 0.3),
    ("Emirados Árabes", 1.9, 0.09, 0.2),
    ("Austrália", 1.4, 0.07, 0.1),
    ("Canadá", 1.2, 0.05, 0.1),
    ("Polônia", 0.9, 0.08, 0.2),
    ("Japão", 1.6, 0.03, 0.1),
    ("Coreia do Sul", 0.8, 0.05, 0.1),
    ("Reino Unido", 1.1, 0.04, 0.2),
    ("França", 1.0, 0.03, 0.1),
    ("Arabia Saudita", 1.5, 0.10, 0.3),
)


def stamp_lineage(df: DataFrame, source: str, ingested_at: Column | dt.datetime | None = None) -> DataFrame:
    """Add the ``source`` tag and the ``ingested_at`` landing time (a naive timestamp).

    ``ingested_at`` defaults to the local time at which the plan runs.
    """
    if ingested_at is None:
        ts = F.localtimestamp()
    elif isinstance(ingested_at, Column):
        ts = ingested_at.cast("timestamp_ntz")
    else:
        ts = F.lit(ingested_at).cast("timestamp_ntz")
    return df.withColumns({"source": F.lit(source), "ingested_at": ts})


def market_reference(spark: SparkSession, rows: Iterable[tuple[str, float, float, float]] = TARGET_MARKETS) -> DataFrame:
    """A target-market list from inline rows: (market name, size in US$ bn, growth, risk 0-1)."""
    return spark.createDataFrame([(m, float(s), float(g), float(r)) for m, s, g, r in rows], MARKETS)
