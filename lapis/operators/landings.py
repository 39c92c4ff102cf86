"""Records that several ingest runs landed: which batches repeat earlier ones, and the data without that.

A run may append its whole history again. Records are compared by all columns of a row but those that
tell of its landing; null equals null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapis.functions.numeric import nan_to_null
from lapis.operators.cleaning import trade_is_valid
from lapis.schemas import TRADE_FIELDS
from lapis.sources.storage import broadcast_if_small

RECORD = tuple(f.name for f in TRADE_FIELDS)

#: One row for each ingest run.
MAX_BROADCAST_BATCHES = 1_000_000


def fingerprint(columns: tuple[str, ...] = RECORD) -> Column:
    """16 bytes that are equal for rows with equal values in ``columns``."""
    values = [F.col(c).cast("string") for c in columns]
    # Lengths keep values apart: ("ab", "c") is not ("a", "bc").
    return F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))))


def relanded_trade_rows(raw: DataFrame) -> DataFrame:
    """Per batch, how many of its rows an earlier batch had landed already, and their value.

    Batches are in the order of their last ``ingested_at``, then of their id. ``known_usd`` counts only
    rows that the silver cleaning keeps, before any repair. ``replay`` marks batches without a new record.
    """
    batches = broadcast_if_small(raw.groupBy("batch_id").agg(F.max("ingested_at").alias("landed_at")), MAX_BROADCAST_BATCHES)
    # A record's rows in one batch become one row before they meet those of other batches.
    records = raw.groupBy(fingerprint().alias("record"), "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(trade_is_valid(), F.col("metricFOB").cast("double"))).alias("usd"),
    ).join(batches, "batch_id")
    landing = F.struct("landed_at", "batch_id")
    known = records.withColumn("known", landing > F.min(landing).over(Window.partitionBy("record")))
    return known.groupBy("batch_id").agg(
        F.first("landed_at").alias("landed_at"), F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("n_known"),
        F.coalesce(F.sum(F.when(F.col("known"), F.col("usd"))), F.lit(0.0)).alias("known_usd"), F.every("known").alias("replay"),
    )


def settled_trade(raw: DataFrame) -> DataFrame:
    """Each trade record as often as the one batch that holds it most often; the columns of landing are null.

    Repeats within a batch stay, since they are shipments of their own. Copies in other batches go.
    """
    # Dealt by the columns that exports are summed by, rows meet in one shuffle for both counts, and what
    # is written from here has the rows of each sum together.
    raw = raw.repartition(*(c for c in RECORD if c not in ("metricFOB", "metricKG")))
    counts = raw.groupBy("batch_id", *RECORD).agg(F.count(F.lit(1)).alias("_n")).groupBy(*RECORD).agg(F.max("_n").alias("_n"))
    rows = counts.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return rows.select(*(F.col(f.name) if f.name in RECORD else F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema))


def settled_quotes(quotes: DataFrame) -> DataFrame:
    """For each quote day, the usable rate that landed last, of equals that of the greater batch."""
    usable = quotes.withColumn("usd_brl", nan_to_null("usd_brl")).filter(F.col("usd_brl").isNotNull())
    last = F.max_by(F.struct("batch_id", "usd_brl", "source", "ingested_at"), F.struct("ingested_at", "batch_id"))
    return usable.groupBy("data").agg(last.alias("_last")).select("data", "_last.*").select(*quotes.columns)
