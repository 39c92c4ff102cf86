"""Payload decoding, attempt choice, quarantine and batch landing on made-up responses.

Every payload body below is invented for the tests; none comes from a real service.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lapis import schemas
from lapis.sources.bulletins import flatten_bulletin_tables, union_batches
from lapis.sources.storage import land_batches, landed_batches, new_work_root, read_bronze

T0 = dt.datetime(2024, 3, 1, 8, 0, 0)


def payload_rows(spark, rows):
    """rows: (payload_id, run_id, feed, attempt, status, body)."""
    return spark.createDataFrame(
        [(pid, run, feed, att, st, T0 + dt.timedelta(minutes=pid), body) for pid, run, feed, att, st, body in rows],
        schemas.LANDED_PAYLOADS,
    )


def trade_body(records):
    return json.dumps({"data": {"list": records}})


REC = {"year": 2024, "month": 2, "countryCode": "074", "countryName": "Índia ", "continent": "Ásia",
       "ncmCode": "68022100", "ncmDesc": "Mármore", "state": "ES", "metricFOB": "1200", "metricKG": 300}


def test_bulletin_tables_flatten(spark):
    cells = spark.createDataFrame(
        [
            (1, 5, "2024-01", 1, [["Produto", "US$", "m²", "US$/m²"], ["Granito", "1.234,5", "10", "123", "+1%"],
                                  ["Total"], ["Mármore", None, "5", "9"]]),
            (2, 5, "2024-01", 2, [["Produto", "US$", "m²", "US$/m²"]]),
        ],
        schemas.BULLETIN_CELLS,
    )
    out = flatten_bulletin_tables(cells).collect()
    assert [(r.produto, r.fob_usd, r.volume_m2, r.preco_m2_usd, r.mes) for r in out] == [
        ("Granito", "1.234,5", "10", "123", "2024-01"), ("Mármore", None, "5", "9", "2024-01")]
    both = union_batches([flatten_bulletin_tables(cells), None, flatten_bulletin_tables(cells).drop("source")])
    assert both.count() == 4 and both.filter(F.col("source").isNull()).count() == 2


def test_landing_is_idempotent_and_batches_are_whole(spark):
    root = new_work_root(spark, "test-landing")
    rows = [(1, 2024, 1, "1", "A", "X", "68021000", "d", "ES", 10, 1, "comex", T0)] * 3
    df = spark.createDataFrame(rows, schemas.TRADE_BRONZE)
    assert land_batches(df, root, "trade_bronze") == [1]
    assert land_batches(df, root, "trade_bronze") == []  # already landed: skipped
    again = df.withColumn("batch_id", F.lit(2).cast("bigint"))
    land_batches(again, root, "trade_bronze")
    assert landed_batches(spark, root, "trade_bronze") == [1, 2]
    all_rows = read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE)
    assert all_rows.agg(F.sum("metricFOB")).first()[0] == 60  # re-landed history doubles the sums
    latest = read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE, latest_only=True)
    assert latest.count() == 3 and {r.batch_id for r in latest.collect()} == {2}


def test_lineage_stamp_and_inline_markets(spark):
    from lapis.operators import metrics
    from lapis.sources.reference import market_reference, stamp_lineage

    stamped = stamp_lineage(spark.range(2), "comex", T0).collect()
    assert {(r.source, r.ingested_at) for r in stamped} == {("comex", T0)}
    markets = market_reference(spark, [("Chile", 3, 0.02, 0.14)])
    presence = spark.createDataFrame([("Chile", 1.0)], "country string, value_usd double")
    assert metrics.match_markets(markets, presence).collect()[0].matched_country == "Chile"


def test_many_small_batches_share_files(spark):
    """Also after a landing that was stopped between two batches; rows made up for the test."""
    from lapis.sources.storage import part_folders

    rows = [(b, 2024, 1, "1", "A", "X", "68021000", "d", "ES", b, 1, "comex", T0) for b in range(60) for _ in range(2)]
    df, root = spark.createDataFrame(rows, schemas.TRADE_BRONZE), new_work_root(spark, "test-many")
    seen = []

    def stop(batch: int) -> None:
        seen.append(batch)
        if len(seen) == 3:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        land_batches(df, root, "trade_bronze", on_batch=stop)
    landed = lambda: sorted(r.batch_id for r in read_bronze(spark, root, "trade_bronze", schemas.TRADE_BRONZE).collect())
    assert landed() == [0, 0, 1, 1, 2, 2] and landed_batches(spark, root, "trade_bronze") == seen
    assert land_batches(df, root, "trade_bronze") == list(range(3, 60))
    assert landed() == sorted(r[0] for r in rows)
    assert len(set(part_folders(spark, root, "trade_bronze").values())) == 2
