"""Tables published as one set, and the job that fills them from fetched responses."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from lapis.operators.quality import table_controls
from lapis.plans import dashboard_jobs
from lapis.plans.pipeline import MissingInput, Pipeline, published_marts, run_transform_job
from lapis.sources.snapshots import TableSet, commit_set, current_set
from lapis.sources.storage import new_work_root, publish_table


class Stop(RuntimeError):
    pass


def _stopping_after(n: int):
    seen = []

    def hook(name, path):
        seen.append(name)
        if len(seen) >= n:
            raise Stop

    return hook


def test_readers_keep_the_last_complete_set(spark, sf_small):
    """A transform stopped in any of its four waves leaves readers an error first, and later the old tables."""
    whole = Pipeline.from_source_dir(spark, sf_small)
    root = new_work_root(spark, "test-sets")
    with pytest.raises(Stop):
        run_transform_job(whole, root, on_published=_stopping_after(1))
    for reader in (published_marts, dashboard_jobs.overview_kpis, dashboard_jobs.slice_exports):
        with pytest.raises(MissingInput):
            reader(spark, root)
    half = Pipeline(spark, whole.trade_bronze.filter(F.col("year") < 2022), whole.fx_bronze, whole.production_bronze, whole.bulletin_bronze, whole.markets)
    run_transform_job(half, root)
    before = [tuple(r) for r in table_controls(spark, published_marts(spark, root)).collect()]
    for n in (1, 5, 9, 16):
        with pytest.raises(Stop):
            run_transform_job(whole, root, on_published=_stopping_after(n))
        assert [tuple(r) for r in table_controls(spark, published_marts(spark, root)).collect()] == before
    run_transform_job(whole, root)
    assert published_marts(spark, root)["annual_totals"].count() > 4


def test_a_table_that_was_not_published_is_missed(spark, tmp_path):
    root = str(tmp_path)
    tables = TableSet(root)
    numbers = spark.range(5).withColumn("half", F.col("id") / 2)
    tables.add("numbers", numbers.schema, *(publish_table(numbers, root, "numbers") for _ in range(2)))
    tables.add("nothing", numbers.schema)
    commit_set(spark, tables)
    found = published_marts(spark, root)
    assert [tuple(r) for r in table_controls(spark, found).collect()] == [("numbers", 10, 10.0), ("nothing", 0, None)]
    with pytest.raises(MissingInput):
        published_marts(spark, root, ("exports",))
    with pytest.raises(MissingInput):
        Pipeline.from_folder(spark, root).exports
    with pytest.raises(ValueError):
        tables.add("elsewhere", numbers.schema, "/somewhere/else")
    assert current_set(spark, f"{root}/none") is None
