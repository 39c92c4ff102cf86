"""Faults in feeds and writes: odd JSON, failed writes, equal prices, marts read instead of rebuilt."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lapis import schemas
from lapis.__main__ import main
from lapis.operators import cleaning
from lapis.plans import dashboard_jobs
from lapis.sources.storage import new_work_root, read_published

DAY = dt.datetime(2024, 1, 1)


def _payloads(spark, *rows):
    """Made-up payload rows of (run, feed, body)."""
    return spark.createDataFrame([(k, run, feed, 1, 200, DAY, body) for k, (run, feed, body) in enumerate(rows)], schemas.LANDED_PAYLOADS)


@pytest.mark.parametrize("parts", [1, 3])
def test_equal_prices_are_never_outliers(spark, parts):
    row = {"year": 2024, "month": 1, "ncmCode": "68021000", "metricFOB": 1, "metricKG": 10}
    rows = [tuple(row.get(f.name) for f in schemas.TRADE_BRONZE) for _ in range(3)]
    raw = spark.createDataFrame(rows, schemas.TRADE_BRONZE).repartition(parts)
    assert cleaning.repaired_trade_rows(raw).count() == 0


def test_ingest_transform_and_figures_in_turn(spark, sf_small, capsys):
    bronze, marts = new_work_root(spark, "test-chain"), new_work_root(spark, "test-chain")
    assert main(["ingest", sf_small, bronze]) == main(["transform", bronze, marts]) == 0
    assert read_published(spark, marts, "prices").count() > 0
    assert read_published(spark, marts, "opportunities").count() > 0
    capsys.readouterr()
    exports = read_published(spark, marts, "exports")
    year = exports.agg(F.min("year")).first()[0]
    got = dashboard_jobs.overview_kpis(spark, marts, years=[year], countries=[])
    expected = exports.filter((F.col("year") == year) & F.col("country").isNotNull()).agg(F.sum("value_usd")).first()[0]
    assert got.first().total_usd == pytest.approx(expected)
    files = dashboard_jobs.compare_years(spark, marts).inputFiles()
    assert files and all("/exports/" in f for f in files)  # nothing is rebuilt from landed rows
