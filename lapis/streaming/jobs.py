"""Structured Streaming jobs that keep the monthly tables and bronze trade current as data lands.

The monthly rate, monthly trade totals and product price tables are kept by streams that write the
sums of each micro-batch beside the table, under the micro-batch's own number (see
:func:`run_summing_stream`). The keys it touched are then summed over all micro-batches and upserted
into a published table (see :func:`upsert`), so late rows update their own month and a replayed
micro-batch writes the same values again. Executors write nothing but ordinary tables: the streams
run wherever batch jobs do, with no state store on the executors.

The trade-payload stream lands each ingest run once its lowest usable attempt is known, so an
attempt that arrives late never lets a higher attempt land first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis import schemas
from lapis.functions.numeric import nan_to_null, safe_divide
from lapis.functions.text import month_period
from lapis.operators.cleaning import normalize_bulletin, trade_is_valid
from lapis.sources import payloads as P
from lapis.sources.storage import (
    current_version,
    land_batches,
    land_parts,
    landed_parts,
    new_work_root,
    publish_table,
    read_bronze,
    read_published,
)


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """A streaming read of the Parquet files landing in ``folder`` with an explicit schema.

    Files are taken oldest first. ``file_glob`` names files, or folders whose files are all taken, as
    Spark writes a table. With ``recursive`` it names files only, also those in sub-folders.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
    elif file_glob:
        folder = f"{folder.rstrip('/')}/{file_glob}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def upsert(changed: DataFrame, root: str, name: str, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``changed`` and add new keys, as a new version.

    Keys match null-safely, so a NULL product is a key like any other. An empty micro-batch
    writes nothing.
    """
    spark = changed.sparkSession
    if changed.isEmpty():
        return
    path = current_version(spark, root, name)
    if path is None:
        merged = changed
    else:
        kept = _of_keys(spark.read.parquet(path), changed, keys, "left_anti")
        merged = kept.unionByName(changed)
    publish_table(merged.coalesce(max(1, spark.sparkContext.defaultParallelism)), root, name)


def _of_keys(rows: DataFrame, other: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows whose keys ``other`` has (``left_semi``) or lacks (``left_anti``); NULL equals NULL."""
    named = other.select(*(F.col(k).alias(f"_{k}") for k in keys))
    return rows.join(named, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), how)


def run_upserting_stream(
    aggregated: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
    root: str,
    name: str,
    keys: list[str],
    checkpoint: str,
) -> DataFrame:
    """Run an update-mode aggregation until the available input is consumed; return the table.

    For aggregates of any kind, whose state Spark keeps on the executors. Sums need none: see
    :func:`run_summing_stream`.
    """
    spark = aggregated.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        # Read several times by the upsert; kept so that the stateful plan runs once.
        changed = finish(batch).cache()
        try:
            upsert(changed, root, name, keys)
        finally:
            changed.unpersist()

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_published(spark, root, name)


def run_summing_stream(
    rows: DataFrame,
    sums: Callable[[DataFrame], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    root: str,
    name: str,
    keys: list[str],
    checkpoint: str,
) -> DataFrame:
    """Keep a table of sums per key until the available input is consumed; return the table.

    ``sums`` gives, for the rows of one micro-batch, the ``keys`` and columns that can be added up;
    they land as one all-or-nothing batch per epoch, so a replayed epoch is not counted twice.
    ``finish`` turns the totals of the changed keys into rows of the table.
    """
    spark, state_root = rows.sparkSession, f"{root}/_sums"

    def write(batch: DataFrame, epoch_id: int) -> None:
        part = sums(batch).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        land_batches(part.coalesce(max(1, spark.sparkContext.defaultParallelism)), state_root, name, batch_col="epoch")
        parts = read_bronze(spark, state_root, name, part.schema, batch_col="epoch")
        touched = _of_keys(parts, parts.filter(F.col("epoch") == epoch_id), keys, "left_semi")
        added = [F.sum(c).alias(c) for c in part.columns if c not in (*keys, "epoch")]
        upsert(finish(touched.groupBy(*keys).agg(*added)), root, name, keys)

    query = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_published(spark, root, name)


# --------------------------------------------------------------------------------------------
# Monthly aggregates
# --------------------------------------------------------------------------------------------


def fx_monthly_state(quotes: DataFrame) -> DataFrame:
    """Running sum and count of usable rates per month."""
    rate = nan_to_null("usd_brl")
    return (
        quotes.filter(F.col("data").isNotNull())
        .groupBy(F.date_format("data", "yyyy-MM").alias("period"))
        .agg(F.sum(rate).alias("rate_sum"), F.count(rate).alias("rate_n"))
    )


def fx_monthly_rows(state: DataFrame) -> DataFrame:
    return state.select("period", safe_divide(F.col("rate_sum"), F.col("rate_n").cast("double")).alias("avg_rate"))


def trade_monthly_state(trade: DataFrame) -> DataFrame:
    """Running totals of valid trade rows per month, before any repair."""
    return (
        trade.filter(trade_is_valid())
        .groupBy(month_period("year", "month").alias("period"))
        .agg(
            F.sum(F.col("metricFOB").cast("double")).alias("raw_value_usd"),
            F.sum(F.col("metricKG").cast("double")).alias("weight_kg"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def product_price_state(lines: DataFrame) -> DataFrame:
    """Running volume and value per month and product of bulletin lines."""
    return (
        normalize_bulletin(lines)
        .groupBy("period", "product")
        .agg(F.sum("volume_m2").alias("volume_m2"), F.sum("value_usd").alias("value_usd"))
    )


def product_price_rows(state: DataFrame) -> DataFrame:
    return state.withColumn("price_m2", safe_divide(F.col("value_usd"), F.col("volume_m2")))


def _stream_root(spark: SparkSession, label: str, out_root: str | None) -> tuple[str, str]:
    """Table root and checkpoint of a stream: a stable ``out_root`` resumes where it stopped;
    without one, a fresh folder of the checkpoint root is used."""
    root = out_root.rstrip("/") if out_root else new_work_root(spark, label)
    return root, f"{root}/_checkpoint"


def stream_fx_monthly(spark: SparkSession, source_dir: str, file_glob: str = "fx_bronze*.parquet",
                      recursive: bool = False, out_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly dollar rates maintained by a stream over the quote files landing in a folder."""
    root, ck = _stream_root(spark, "stream-fx", out_root)
    quotes = read_stream(spark, source_dir, schemas.FX_BRONZE, file_glob, max_files_per_trigger, recursive)
    return run_summing_stream(quotes, fx_monthly_state, fx_monthly_rows, root, "fx_monthly", ["period"], f"{ck}/sums")


def stream_monthly_trade_totals(spark: SparkSession, source_dir: str, file_glob: str = "trade_bronze*.parquet",
                                recursive: bool = False, out_root: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly totals of valid trade rows maintained by a stream over the trade files landing."""
    root, ck = _stream_root(spark, "stream-trade", out_root)
    trade = read_stream(spark, source_dir, schemas.TRADE_BRONZE, file_glob, max_files_per_trigger, recursive)
    out = run_summing_stream(trade, trade_monthly_state, lambda d: d, root, "trade_monthly", ["period"], f"{ck}/sums")
    return out.select("period", "raw_value_usd", "weight_kg", F.col("n_rows").cast("bigint"))


def stream_product_prices(spark: SparkSession, source_dir: str, file_glob: str = "bulletin_bronze*.parquet",
                          recursive: bool = False, out_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly product prices maintained by a stream over the bulletin files landing."""
    root, ck = _stream_root(spark, "stream-prices", out_root)
    lines = read_stream(spark, source_dir, schemas.BULLETIN_BRONZE, file_glob, max_files_per_trigger, recursive)
    out = run_summing_stream(
        lines, product_price_state, product_price_rows, root, "prices", ["period", "product"], f"{ck}/sums"
    )
    return out.select("period", "product", "volume_m2", "value_usd", "price_m2")


# --------------------------------------------------------------------------------------------
# Trade payloads
# --------------------------------------------------------------------------------------------

OBSERVATIONS = "trade_attempts"
CANDIDATES = "trade_candidates"
# One light row per trade attempt seen by the stream, and the bodies of usable attempts only;
# both are kept as one all-or-nothing batch per micro-batch (epoch).
_OBS_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)


def _best_attempts(observations: DataFrame) -> DataFrame:
    """Per run: the lowest usable attempt and the failed attempts below it."""
    return observations.groupBy("run_id").agg(
        F.min(F.when(F.col("accepted"), F.col("attempt"))).alias("best"),
        F.collect_set(F.when(~F.col("accepted"), F.col("attempt"))).alias("failed"),
    )


def _settled(per_run: DataFrame) -> DataFrame:
    """Runs whose lowest usable attempt ``k`` is known: attempts 1..k-1 were all seen and failed."""
    lower_failed = F.size(F.filter("failed", lambda a: a < F.col("best")))
    return per_run.filter(F.col("best").isNotNull() & (lower_failed == F.col("best") - 1))


def _rows_of_runs(spark: SparkSession, state_root: str, chosen: DataFrame, bronze_root: str) -> DataFrame:
    """Decoded rows, with their ``epoch``, of the ``chosen`` payloads that are not yet in bronze.

    Every payload of a run's chosen attempt counts. Only the epochs that hold one are read.
    """
    done = spark.createDataFrame(landed_parts(spark, bronze_root, "trade_bronze", ("batch_id", "epoch")), "run_id bigint, epoch bigint")
    missing = chosen.join(done, ["run_id", "epoch"], "left_anti")
    bodies = read_bronze(spark, state_root, CANDIDATES, _CANDIDATE_SCHEMA, batch_col="epoch")
    picked = bodies.join(missing, ["epoch", "run_id", "attempt"], "left_semi")
    return P.decode_envelope_json(picked.withColumn("feed", F.lit(P.TRADE_FEED)), keep=("epoch",))


def _chosen(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id``, ``attempt`` and ``epoch`` of the usable payloads of each run's lowest usable attempt."""
    best = runs.select("run_id", F.col("best").alias("attempt"))
    return observations.filter("accepted").join(best, ["run_id", "attempt"], "left_semi").select("run_id", "attempt", "epoch").distinct()


def stream_trade_payload_batches(payload_stream: DataFrame, bronze_root: str, checkpoint: str) -> None:
    """Run the trade-payload stream over the available input and land every payload once.

    Each micro-batch records the trade attempts it saw and the bodies of the usable ones (one
    all-or-nothing batch per epoch, so a replayed epoch is not recorded twice), then re-decides
    only the runs it touched and lands those that became settled. A run's payloads land in parts, one for
    each epoch that brought some, so those that arrive late are added. Runs that still wait for a lower
    attempt do not land; :func:`read_trade_stream` adds what they have so far. It also leaves out parts of
    an attempt that a lower one replaced, which can happen if that one had failed before.
    """
    spark = payload_stream.sparkSession
    state_root = f"{checkpoint}/state"

    def write(batch: DataFrame, epoch_id: int) -> None:
        trade = batch.filter(F.col("feed") == P.TRADE_FEED).withColumns(
            {
                "accepted": F.coalesce(P.trade_accepts(), F.lit(False)),
                "epoch": F.lit(epoch_id).cast("bigint"),
            }
        )
        land_batches(
            trade.filter("accepted").select(*_CANDIDATE_SCHEMA.fieldNames()), state_root, CANDIDATES,
            batch_col="epoch",
        )
        land_batches(trade.select(*_OBS_SCHEMA.fieldNames()), state_root, OBSERVATIONS, batch_col="epoch")
        obs = read_bronze(spark, state_root, OBSERVATIONS, _OBS_SCHEMA, batch_col="epoch")
        touched = obs.filter(F.col("epoch") == epoch_id).select("run_id").distinct()
        relevant = obs.join(touched, "run_id", "left_semi")
        rows = _rows_of_runs(spark, state_root, _chosen(relevant, _settled(_best_attempts(relevant))), bronze_root)
        land_parts(rows, bronze_root, "trade_bronze", ("batch_id", "epoch"))

    query = (
        payload_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/query")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_trade_stream(spark: SparkSession, bronze_root: str, checkpoint: str) -> DataFrame:
    """Trade rows of all runs seen by the stream, as a batch ingest of the same payloads gives them.

    Settled runs are read from bronze. A run that waits for a lower attempt shows its lowest usable
    one, which a lower attempt replaces when it arrives.
    """
    state_root = f"{checkpoint}/state"
    obs = read_bronze(spark, state_root, OBSERVATIONS, _OBS_SCHEMA, batch_col="epoch")
    chosen = _chosen(obs, _best_attempts(obs).filter("best is not null"))
    waiting = _rows_of_runs(spark, state_root, chosen, bronze_root)
    parted = T.StructType([*schemas.TRADE_BRONZE.fields, T.StructField("epoch", T.LongType())])
    landed = read_bronze(spark, bronze_root, "trade_bronze", parted)
    current = landed.join(chosen.select(F.col("run_id").alias("batch_id"), "epoch"), ["batch_id", "epoch"], "left_semi")
    return current.unionByName(waiting).select(*schemas.TRADE_BRONZE.fieldNames())


def stream_trade_payloads(spark: SparkSession, source_dir: str, file_glob: str = "landed_payloads*.parquet",
                          recursive: bool = False, out_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze trade rows landed by a stream over the payload files landing in a folder."""
    root, ck = _stream_root(spark, "stream-payloads", out_root)
    stream = read_stream(spark, source_dir, schemas.LANDED_PAYLOADS, file_glob, max_files_per_trigger, recursive)
    stream_trade_payload_batches(stream, f"{root}/bronze", ck)
    return read_trade_stream(spark, f"{root}/bronze", ck)
