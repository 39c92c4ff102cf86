"""Figures as they were known at the end of each year, against a transform of just what had landed."""

from __future__ import annotations

import shutil

import duckdb
import pytest

from lapis.plans import transform_jobs
from lapis.plans.analysis_jobs import figure_revisions


def test_each_state_equals_a_build_of_what_had_landed(spark, sf_small, tmp_path):
    got = {(r.known_in, r.year): r for r in figure_revisions(spark, sf_small).collect()}
    states = sorted({k for k, _ in got})
    assert len(states) > 2
    con, expected = duckdb.connect(), {}
    for state in (states[0], states[1], states[-1]):
        folder = tmp_path / str(state)
        shutil.copytree(sf_small, folder, ignore=lambda _, names: [n for n in names if n.startswith(("trade_bronze", "fx_bronze"))])
        folder.chmod(0o755)  # the tables copied may be read-only
        for table in ("trade_bronze", "fx_bronze"):
            con.execute(f"COPY (FROM read_parquet('{sf_small}/{table}.parquet') WHERE year(ingested_at) <= {state}) TO '{folder}/{table}.parquet' (FORMAT parquet)")
        totals = {r.year: r for r in transform_jobs.build_annual_totals(spark, str(folder)).collect()}
        for r in transform_jobs.compute_vulnerability_index(spark, str(folder)).collect():
            expected[state, r.year] = (totals[r.year].total_usd, totals[r.year].total_local, r.score, r.risk_level)
        assert {y for k, y in got if k == state} == set(totals)
    for key, (usd, local, score, level) in expected.items():
        r = got[key]
        assert (r.total_usd, r.total_local, r.score, r.risk_level) == (pytest.approx(usd), local and pytest.approx(local), score, level)
    for (state, year), r in got.items():
        old = got.get((states[states.index(state) - 1], year)) if state != states[0] else None
        assert r.revised_pct == (pytest.approx((r.total_usd - old.total_usd) / old.total_usd * 100, abs=0.0051) if old else None)
