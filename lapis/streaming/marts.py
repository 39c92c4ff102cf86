"""All published tables kept current while batches of the four bronze feeds go on landing.

Each feed is a stream. A micro-batch adds its valid trade rows, or partial sums of its rows, to the
state below ``<root>/_state``, under its own number, so a repeated micro-batch changes nothing. Once the
streams have taken what had landed, the tables that the new state changes are written, and a new set of
tables is committed.

An outlier's repair depends on all rows of its product code, also those that arrive later. Trade rows
and exports are therefore kept in buckets by product code, each in a folder of its own. Only buckets
that received rows are computed again; the new set takes over the folders of all others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapis import schemas
from lapis.functions.numeric import safe_divide
from lapis.operators import cleaning, marts, quality
from lapis.plans.pipeline import Pipeline, publish_stages, published_marts
from lapis.sources.snapshots import TableSet, commit_set, current_set
from lapis.sources.storage import land_batches, landed_batches, list_dirs, new_work_root, part_folders, publish_table, read_bronze, read_table
from lapis.streaming.jobs import fx_monthly_rows, fx_monthly_state, read_stream

#: Product codes are dealt to so many buckets.
BUCKETS = 32

_TRADE_ROWS = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("bucket", T.IntegerType()), *schemas.TRADE_FIELDS])
_STATE = {
    "trade_rows": _TRADE_ROWS,
    "trade_prices": "epoch long, product_code string, n_rows long, mean_price double, squares double, least double, most double",
    "trade_total": "epoch long, metricFOB long",
    "fx": "epoch long, period string, rate_sum double, rate_n long",
    "production": "epoch long, year int, substance string, tonnes double, value_local double, price_sum double, price_n long",
    "bulletin": "epoch long, period string, product string, value_usd double, volume_m2 double, price_m2 double",
}


def _schema(name: str) -> T.StructType:
    kind = _STATE[name]
    return T._parse_datatype_string(kind) if isinstance(kind, str) else kind


def _bucket(code: Column) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(BUCKETS)).cast("int")


def _state(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_bronze(spark, f"{root}/_state", name, _schema(name), batch_col="epoch")


def _keep(df: DataFrame, root: str, name: str, epoch: int, within: tuple[str, ...] = ()) -> None:
    land_batches(df.withColumn("epoch", F.lit(epoch).cast("long")), f"{root}/_state", name, batch_col="epoch", within=within)


def _take_trade(batch: DataFrame, root: str, epoch: int) -> None:
    fields = [f.name for f in schemas.TRADE_FIELDS]
    valid = batch.filter(cleaning.trade_is_valid()).select(_bucket(F.col("ncmCode")).alias("bucket"), *fields)
    _keep(valid, root, "trade_rows", epoch, ("bucket",))
    # Prices are taken from the rows as kept, so that both always agree.
    kept = _state(batch.sparkSession, root, "trade_rows").filter(F.col("epoch") == epoch)
    _keep(cleaning.price_parts(kept), root, "trade_prices", epoch)
    _keep(batch.agg(F.sum("metricFOB").alias("metricFOB")), root, "trade_total", epoch)


def _take_fx(batch: DataFrame, root: str, epoch: int) -> None:
    _keep(fx_monthly_state(batch), root, "fx", epoch)


def _take_production(batch: DataFrame, root: str, epoch: int) -> None:
    price = F.col("preco_medio_ton").cast("double")
    sums = batch.groupBy(F.col("ano").cast("int").alias("year"), F.col("substancia").alias("substance")).agg(
        F.sum(F.col("producao_ton").cast("double")).alias("tonnes"), F.sum(F.col("valor_brl").cast("double")).alias("value_local"),
        F.sum(price).alias("price_sum"), F.count(price).alias("price_n"),
    )
    _keep(sums, root, "production", epoch)


def _take_bulletin(batch: DataFrame, root: str, epoch: int) -> None:
    _keep(cleaning.normalize_bulletin(batch), root, "bulletin", epoch)


FEEDS: dict[str, Callable[[DataFrame, str, int], None]] = {
    "trade_bronze": _take_trade, "fx_bronze": _take_fx, "production_bronze": _take_production, "bulletin_bronze": _take_bulletin,
}


def take_landed(feeds: dict[str, DataFrame], root: str) -> None:
    """Take everything that the streams in ``feeds`` offer now into the state below ``root``."""
    def write(take):
        return lambda batch, epoch: take(batch, root, epoch)

    running = [
        stream.writeStream.foreachBatch(write(FEEDS[name])).option("checkpointLocation", f"{root}/_checkpoint/{name}").trigger(availableNow=True).start()
        for name, stream in feeds.items()
    ]
    for query in running:
        query.awaitTermination()


def _buckets(folders: list[str]) -> dict[int, str]:
    return {int(folder.rpartition("=")[2]): folder for folder in folders}


def _write_buckets(df: DataFrame, root: str, name: str, code: str = "product_code") -> list[str]:
    path = publish_table(df.withColumn("_bucket", _bucket(F.col(code))), root, name, ["_bucket"])
    return [f"{path}/{d}" for d in list_dirs(df.sparkSession, path)]


def refresh_marts(spark: SparkSession, root: str, markets: DataFrame) -> bool:
    """Write what the state changed since the last set of tables, and commit a new set.

    Returns whether there is a new one: not without trade rows, nor without changes.
    """
    state = f"{root}/_state"
    seen = {name: landed_batches(spark, state, name, "epoch") for name in _STATE}
    old = current_set(spark, root)
    before = old.notes["epochs"] if old else {name: [] for name in _STATE}
    new = {name: sorted(set(seen[name]) - set(before[name])) for name in _STATE}
    if not seen["trade_rows"] or not any(new.values()):
        return False
    fx = fx_monthly_rows(_state(spark, root, "fx").groupBy("period").agg(F.sum("rate_sum").alias("rate_sum"), F.sum("rate_n").alias("rate_n")))
    tables = TableSet(root, notes={"epochs": seen})
    rows_of = part_folders(spark, state, "trade_rows")
    touched = sorted({int(d.rpartition("=")[2]) for epoch in new["trade_rows"] for d in list_dirs(spark, rows_of[f"epoch={epoch}"]) if d.startswith("bucket=")})

    # Trade: repair the codes of touched buckets, with the statistics of all rows.
    rows = _state(spark, root, "trade_rows").filter(F.col("bucket").isin(touched))
    trade = cleaning.repair_price_outliers(rows, stats=cleaning.merge_price_parts(_state(spark, root, "trade_prices")))
    written = _write_buckets(trade, root, "trade") if touched else []
    kept = lambda name: [f"{root}/{f}" for b, f in _buckets(old.folders[name]).items() if b not in touched] if old else []
    changed = TableSet(root)
    changed.add("trade", trade.schema, *written)
    tables.add("trade", trade.schema, *written, *kept("trade"))

    # Exports: sum what was repaired anew. New rates apply to all sums, also those that stay.
    sums = marts.sum_exports(changed.read(spark, "trade"))
    rest = kept("exports")
    if rest and new["fx"]:
        changed.add("exports", old.schemas["exports"], *rest)
        sums = sums.unionByName(changed.read(spark, "exports").select(*sums.columns))
        rest = []
    exports = marts.apply_rates(sums, fx)
    tables.add("exports", exports.schema, *_write_buckets(exports, root, "exports"), *rest)

    bulletin = T.StructType(_schema("bulletin").fields[1:])
    lines_of = part_folders(spark, state, "bulletin")
    tables.add("bulletin", bulletin, *(lines_of[f"epoch={epoch}"] for epoch in seen["bulletin"]))
    production = _state(spark, root, "production").groupBy("year", "substance").agg(
        F.sum("tonnes").alias("tonnes"), F.sum("value_local").alias("value_local"), safe_divide(F.sum("price_sum"), F.sum("price_n").cast("double")).alias("avg_price"),
    )
    done = {name: tables.read(spark, name) for name in ("trade", "exports", "bulletin")}
    for name, df in (("fx_monthly", fx), ("production", production)):
        tables.add(name, df.schema, publish_table(df, root, name))
        done[name] = tables.read(spark, name)
    empty = lambda name: spark.createDataFrame([], schemas.TABLES[name])
    # The reconciliation needs only the dollar total of the landed rows.
    pipeline = Pipeline(spark, _state(spark, root, "trade_total"), *(empty(n) for n in ("fx_bronze", "production_bronze", "bulletin_bronze")), markets)
    publish_stages(pipeline, tables, done, bool(seen["bulletin"]))
    commit_set(spark, tables)
    return True


def stream_all_marts(spark: SparkSession, source_dir: str, recursive: bool = False, out_root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and a control total of every published table, kept by streams over the landed feeds.

    With ``out_root``, a call goes on where the last one ended or was stopped.
    """
    root = out_root.rstrip("/") if out_root else new_work_root(spark, "stream-marts")
    take_landed({n: read_stream(spark, source_dir, schemas.TABLES[n], f"{n}*.parquet", max_files_per_trigger, recursive) for n in FEEDS}, root)
    refresh_marts(spark, root, read_table(spark, source_dir, "markets", schemas.MARKETS))
    return quality.table_controls(spark, published_marts(spark, root))
