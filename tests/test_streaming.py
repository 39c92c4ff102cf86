"""Streaming jobs fed batch by batch, out of order, against the batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import duckdb
import pytest
from landed import data_root
from rowcompare import assert_same_rows

from lapis import schemas
from lapis.operators import cleaning, marts
from lapis.sources.storage import new_work_root
from lapis.streaming import jobs as S


def _land_by_batch(src: str, table: str, order: str = "DESC") -> str:
    """Copy a landed table into a fresh folder, one file per batch, latest batch first."""
    landing = tempfile.mkdtemp(prefix=f"landing-{table}-")
    con = duckdb.connect()
    batches = [r[0] for r in con.execute(
        f"SELECT DISTINCT batch_id FROM read_parquet('{src}/{table}.parquet') ORDER BY 1 {order}").fetchall()]
    for i, b in enumerate(batches):
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{src}/{table}.parquet') WHERE batch_id = {b}) "
            f"TO '{landing}/{table}-{i:04d}.parquet' (FORMAT parquet)"
        )
    return landing


def test_fx_stream_matches_batch_months(spark):
    src = f"{data_root()}/sf0.001"
    landing = _land_by_batch(src, "fx_bronze")
    root = new_work_root(spark, "test-stream-fx")
    quotes = S.read_stream(spark, landing, schemas.FX_BRONZE, "fx_bronze*.parquet", 1)
    got = S.run_upserting_stream(S.fx_monthly_state(quotes), S.fx_monthly_rows, root, "fx_monthly", ["period"], f"{root}/_ck")
    expected = cleaning.monthly_fx(spark.read.schema(schemas.FX_BRONZE).parquet(f"{src}/fx_bronze.parquet"))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns, key=[0])


def test_price_stream_matches_batch_prices(spark):
    src = f"{data_root()}/odd"
    landing = _land_by_batch(src, "bulletin_bronze", "ASC")
    root = new_work_root(spark, "test-stream-prices")
    lines = S.read_stream(spark, landing, schemas.BULLETIN_BRONZE, "bulletin_bronze*.parquet", 1)
    got = S.run_upserting_stream(S.product_price_state(lines), S.product_price_rows, root, "prices",
                                 ["period", "product"], f"{root}/_ck").select("period", "product", "volume_m2",
                                                                              "value_usd", "price_m2")
    bronze = spark.read.schema(schemas.BULLETIN_BRONZE).parquet(f"{src}/bulletin_bronze.parquet")
    expected = marts.product_prices(cleaning.normalize_bulletin(bronze))
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()], got.columns, key=[0, 1])


def test_trade_stream_counts_late_rows_in_their_month(spark):
    src = f"{data_root()}/sf0.001"
    landing = _land_by_batch(src, "trade_bronze")
    root = new_work_root(spark, "test-stream-trade")
    trade = S.read_stream(spark, landing, schemas.TRADE_BRONZE, "trade_bronze*.parquet", 2)
    got = S.run_upserting_stream(S.trade_monthly_state(trade), lambda d: d, root, "t", ["period"], f"{root}/_ck")
    con = duckdb.connect()
    expected = con.execute(
        f"SELECT year::VARCHAR || '-' || lpad(month::VARCHAR, 2, '0'), sum(metricFOB::DOUBLE), sum(metricKG::DOUBLE), count(*) "
        f"FROM read_parquet('{src}/trade_bronze.parquet') WHERE ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0 GROUP BY 1"
    ).fetchall()
    actual = [tuple(r) for r in got.select("period", "raw_value_usd", "weight_kg", "n_rows").collect()]
    assert_same_rows(actual, expected, ["period", "raw", "kg", "n"], key=[0])


def _payload_file(spark, folder: str, name: str, rows) -> None:
    """Write made-up payload rows as one landed file."""
    df = spark.createDataFrame(rows, schemas.LANDED_PAYLOADS).toPandas()
    con = duckdb.connect()
    con.register("p", df)
    con.execute(f"COPY (SELECT * REPLACE (fetched_at::TIMESTAMP AS fetched_at) FROM p) TO '{folder}/{name}.parquet' (FORMAT parquet)")


def test_lower_attempt_wins_after_a_resume(spark):
    """Made-up payloads: attempt 2 arrives in the first run of the stream, attempt 1 in the second."""
    t = dt.datetime(2024, 1, 1)
    body = lambda v: json.dumps({"data": {"list": [{"year": 2024, "month": 1, "ncmCode": "68021000", "metricFOB": v, "metricKG": 1}]}})
    landing, root = tempfile.mkdtemp(prefix="landing-late-"), new_work_root(spark, "test-stream-late")
    values = lambda: sorted(r.metricFOB for r in S.stream_trade_payloads(spark, landing, out_root=root).collect())
    _payload_file(spark, landing, "landed_payloads-0", [(1, 1, "comex", 2, 200, t, body(222))])
    assert values() == [222]
    _payload_file(spark, landing, "landed_payloads-1", [(2, 1, "comex", 1, 200, t, body(111)), (3, 1, "comex", 1, 200, t, body(112))])
    assert values() == [111, 112]


def test_stream_resumes_from_its_checkpoint(spark):
    src = f"{data_root()}/sf0.001"
    landing = tempfile.mkdtemp(prefix="landing-resume-")
    con = duckdb.connect()
    batches = [r[0] for r in con.execute(
        f"SELECT DISTINCT batch_id FROM read_parquet('{src}/trade_bronze.parquet') ORDER BY 1").fetchall()]
    half = len(batches) // 2

    def land(part):
        for b in part:
            con.execute(f"COPY (SELECT * FROM read_parquet('{src}/trade_bronze.parquet') WHERE batch_id = {b}) "
                        f"TO '{landing}/trade_bronze-{b:06d}.parquet' (FORMAT parquet)")

    root = new_work_root(spark, "test-stream-resume")
    land(batches[:half])
    first = S.stream_monthly_trade_totals(spark, landing, out_root=root)
    n_first = first.agg({"n_rows": "sum"}).first()[0]
    land(batches[half:])
    second = S.stream_monthly_trade_totals(spark, landing, out_root=root)
    expected = con.execute(
        f"SELECT count(*) FROM read_parquet('{src}/trade_bronze.parquet') "
        f"WHERE ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0").fetchone()[0]
    assert 0 < n_first < expected
    assert second.agg({"n_rows": "sum"}).first()[0] == expected


def _controls(df):
    return [tuple(r) for r in df.collect()]


def test_streamed_marts_equal_one_transform(spark):
    """Batches land in either order and in pieces of several sizes; calls in between change nothing."""
    from lapis.operators.quality import table_controls
    from lapis.plans.pipeline import Pipeline, published_marts, run_transform_job
    from lapis.streaming.marts import FEEDS, stream_all_marts

    src = f"{data_root()}/odd"
    whole = new_work_root(spark, "test-whole")
    run_transform_job(Pipeline.from_source_dir(spark, src), whole)
    expected = published_marts(spark, whole)
    for order, at_once, calls in (("DESC", None, 3), ("ASC", 5, 1)):
        landing, root = tempfile.mkdtemp(prefix="landing-marts-"), new_work_root(spark, "test-stream-marts")
        con = duckdb.connect()
        con.execute(f"COPY (FROM read_parquet('{src}/markets.parquet')) TO '{landing}/markets.parquet' (FORMAT parquet)")
        pieces = []
        for table in FEEDS:
            batches = con.execute(f"SELECT DISTINCT batch_id FROM read_parquet('{src}/{table}.parquet') ORDER BY 1 {order}").fetchall()
            size = -(-len(batches) // 6)
            pieces += [(k, table, [b for b, in batches[k * size : k * size + size]]) for k in range(6) if batches[k * size : k * size + size]]
        for call in range(calls):
            for k, table, batches in pieces:
                if k % calls == call:
                    con.execute(f"COPY (FROM read_parquet('{src}/{table}.parquet') WHERE batch_id IN {(*batches, -1)}) TO '{landing}/{table}-{k}.parquet' (FORMAT parquet)")
            got = stream_all_marts(spark, landing, out_root=root, max_files_per_trigger=at_once)
        assert_same_rows(_controls(got), _controls(table_controls(spark, expected)), got.columns, key=[0])
        again = stream_all_marts(spark, landing, out_root=root)
        assert_same_rows(_controls(again), _controls(got), got.columns, key=[0])
        streamed = published_marts(spark, root)
        for name in ("exports", "vulnerability", "production"):
            assert_same_rows(*([tuple(r) for r in t[name].collect()] for t in (streamed, expected)), streamed[name].columns, key=list(range({"exports": 9, "production": 2}.get(name, 1))))


def _as_folders(spark, *tables: str) -> str:
    """Copies of landed tables, each written by Spark as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="landing-folders-")
    for table in tables:
        spark.read.parquet(f"{data_root()}/odd/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_marts_from_tables_in_folders(spark):
    from lapis.streaming.marts import FEEDS, stream_all_marts

    got = stream_all_marts(spark, _as_folders(spark, *FEEDS, "markets"))
    assert_same_rows(_controls(got), _controls(stream_all_marts(spark, f"{data_root()}/odd")), got.columns, key=[0])


def test_rates_from_a_table_in_a_folder(spark):
    got = S.stream_fx_monthly(spark, _as_folders(spark, "fx_bronze"))
    expected = cleaning.monthly_fx(spark.read.schema(schemas.FX_BRONZE).parquet(f"{data_root()}/odd/fx_bronze.parquet"))
    assert_same_rows(_controls(got), _controls(expected), got.columns, key=[0])


def test_trade_totals_from_a_table_in_a_folder(spark):
    got = S.stream_monthly_trade_totals(spark, _as_folders(spark, "trade_bronze"))
    bronze = spark.read.schema(schemas.TRADE_BRONZE).parquet(f"{data_root()}/odd/trade_bronze.parquet")
    assert_same_rows(_controls(got), _controls(S.trade_monthly_state(bronze)), got.columns, key=[0])


def test_prices_from_a_table_in_a_folder(spark):
    got = S.stream_product_prices(spark, _as_folders(spark, "bulletin_bronze"))
    bronze = spark.read.schema(schemas.BULLETIN_BRONZE).parquet(f"{data_root()}/odd/bulletin_bronze.parquet")
    expected = marts.product_prices(cleaning.normalize_bulletin(bronze)).select(*got.columns)
    assert_same_rows(_controls(got), _controls(expected), got.columns, key=[0, 1])


@pytest.mark.parametrize("stream", [S.stream_fx_monthly, S.stream_monthly_trade_totals, S.stream_product_prices])
def test_sums_need_no_state_on_executors(spark, stream):
    """The streams give the same rows in a session that cannot start a state store, also file by file."""
    source, key = f"{data_root()}/odd", "spark.sql.streaming.stateStore.providerClass"
    expected = stream(spark, source)
    spark.conf.set(key, "there.is.no.such.Provider")
    try:
        got = stream(spark, _as_folders(spark, "fx_bronze", "trade_bronze", "bulletin_bronze"), max_files_per_trigger=1)
    finally:
        spark.conf.unset(key)
    assert_same_rows(_controls(got), _controls(expected), got.columns, key=[0, 1] if "product" in got.columns else [0])
