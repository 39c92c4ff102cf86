"""Explicit schemas of the landed (bronze) tables and of the payload feed.

Reading with these schemas avoids inference and pins every type: codes stay text so that
leading zeros survive, times are naive timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LINEAGE = [
    T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
]

TRADE_FIELDS = [
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("countryCode", T.StringType()),
    T.StructField("countryName", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("ncmCode", T.StringType()),
    T.StructField("ncmDesc", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("metricFOB", T.LongType()),
    T.StructField("metricKG", T.LongType()),
]

TRADE_BRONZE = T.StructType([T.StructField("batch_id", T.LongType()), *TRADE_FIELDS, *_LINEAGE])

FX_BRONZE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("data", T.TimestampNTZType()),
        T.StructField("usd_brl", T.DoubleType()),
        *_LINEAGE,
    ]
)

PRODUCTION_BRONZE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ano", T.LongType()),
        T.StructField("substancia", T.StringType()),
        T.StructField("producao_ton", T.LongType()),
        T.StructField("valor_brl", T.LongType()),
        T.StructField("preco_medio_ton", T.LongType()),
        *_LINEAGE,
    ]
)

BULLETIN_BRONZE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("mes", T.StringType()),
        T.StructField("produto", T.StringType()),
        T.StructField("fob_usd", T.StringType()),
        T.StructField("volume_m2", T.StringType()),
        T.StructField("preco_m2_usd", T.StringType()),
        *_LINEAGE,
    ]
)

# Industrial statistics rows keep the feed's own column keys.
INDUSTRY_COLUMNS = ("NC", "D1N", "D2N", "V", "MN")
INDUSTRY_BRONZE = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        *[T.StructField(c, T.StringType()) for c in INDUSTRY_COLUMNS],
        *_LINEAGE,
    ]
)

BULLETIN_CELLS = T.StructType(
    [
        T.StructField("table_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)

LANDED_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

MARKETS = T.StructType(
    [
        T.StructField("pais", T.StringType()),
        T.StructField("mercado_bi", T.DoubleType()),
        T.StructField("crescimento", T.DoubleType()),
        T.StructField("risco", T.DoubleType()),
    ]
)

# Schemas of the landed tables by name.
TABLES = {
    "trade_bronze": TRADE_BRONZE,
    "fx_bronze": FX_BRONZE,
    "production_bronze": PRODUCTION_BRONZE,
    "bulletin_bronze": BULLETIN_BRONZE,
    "industry_bronze": INDUSTRY_BRONZE,
    "bulletin_cells": BULLETIN_CELLS,
    "landed_payloads": LANDED_PAYLOADS,
    "markets": MARKETS,
}
