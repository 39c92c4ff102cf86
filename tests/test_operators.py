"""Operators on small hand-built inputs with answers worked out by hand.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapis import schemas
from lapis.functions.numeric import parse_plain_number, round_half_away, round_half_even
from lapis.operators import cleaning, marts, metrics, quality, reports

TS = dt.datetime(2024, 1, 1, 12, 0, 0)


def trade_row(code="68021000", fob=1, kg=1, year=2024, month=1, country="China", code_c="160",
              continent="Ásia", desc="Granito polido", state="ES", batch=1):
    return (batch, year, month, code_c, country, continent, code, desc, state, fob, kg, "comex", TS)


def trade(spark, rows):
    return spark.createDataFrame(rows, schemas.TRADE_BRONZE)


def fx(spark, rows):
    return spark.createDataFrame([(1, d, r, "bcb", TS) for d, r in rows], schemas.FX_BRONZE)


# ---- cleaning -------------------------------------------------------------------------------


def test_validity_rules_keep_only_valid_rows_and_duplicates(spark):
    rows = [
        trade_row(code=None),
        trade_row(fob=0),
        trade_row(kg=-1),
        trade_row(fob=None),
        trade_row(fob=5, kg=2),
        trade_row(fob=5, kg=2),
    ]
    df = trade(spark, rows)
    silver = cleaning.normalize_trade(df).collect()
    assert len(silver) == 2
    assert {(r.value_usd, r.weight_kg, r.period) for r in silver} == {(5.0, 2.0, "2024-01")}
    reasons = sorted(r.reason for r in cleaning.rejected_trade_rows(df).collect())
    assert reasons == ["BAD_VALUE", "BAD_VALUE", "BAD_WEIGHT", "NULL_CODE"]
    assert len(silver) + len(reasons) == len(rows)


def test_outlier_is_repaired_to_mean_times_weight(spark):
    df = trade(spark, [trade_row(fob=1)] * 10 + [trade_row(fob=100)])
    stats = cleaning.unit_price_stats(df).collect()[0]
    assert stats.mean_price == pytest.approx(10.0)
    assert stats.sd_price == pytest.approx(29.85, abs=0.01)
    values = sorted(r.value_usd for r in cleaning.repair_price_outliers(df).collect())
    assert values == [1.0] * 10 + [pytest.approx(10.0)]
    audit = cleaning.repaired_trade_rows(df).collect()
    assert len(audit) == 1 and audit[0].value_before == 100.0 and audit[0].value_after == pytest.approx(10.0)


@pytest.mark.parametrize("rows", [[1] * 9 + [100], [100]])
def test_small_groups_are_never_repaired(spark, rows):
    df = trade(spark, [trade_row(fob=v) for v in rows])
    values = sorted(r.value_usd for r in cleaning.repair_price_outliers(df).collect())
    assert values == sorted(float(v) for v in rows)
    assert cleaning.repaired_trade_rows(df).count() == 0


def test_repair_keeps_rows_and_weights(spark):
    rows = [trade_row(fob=v, kg=w) for v, w in [(1, 1)] * 10 + [(100, 1), (7, 3)]]
    df = trade(spark, rows)
    out = cleaning.repair_price_outliers(df)
    assert out.count() == len(rows)
    assert out.agg(F.sum("weight_kg")).first()[0] == sum(r[10] for r in rows)


def test_reconciliation_warns_on_repaired_gap(spark):
    df = trade(spark, [trade_row(fob=1)] * 10 + [trade_row(fob=100)])
    exports = marts.convert_currency(cleaning.repair_price_outliers(df), cleaning.monthly_fx(fx(spark, [])))
    r = quality.reconcile_totals(df, exports).collect()[0]
    assert (r.bronze_usd, r.gold_usd) == (110.0, pytest.approx(20.0))
    assert r.diff_pct == pytest.approx(81.818, abs=0.001)
    assert r.status == "WARN"


def test_reconciliation_skips_without_bronze_value(spark):
    df = trade(spark, [trade_row(fob=None)])
    exports = marts.convert_currency(cleaning.repair_price_outliers(df), cleaning.monthly_fx(fx(spark, [])))
    r = quality.reconcile_totals(df, exports).collect()[0]
    assert (r.bronze_usd, r.gold_usd, r.diff_pct, r.status) == (0.0, 0.0, None, "SKIPPED")


def test_monthly_fx_and_fallback_rate(spark):
    quotes = fx(spark, [(dt.datetime(2024, 1, 2), 4.0), (dt.datetime(2024, 1, 3), 6.0),
                        (dt.datetime(2024, 2, 1), 8.0), (dt.datetime(2024, 2, 2), float("nan")),
                        (dt.datetime(2024, 2, 3), None), (None, 100.0)])
    monthly = {r.period: r.avg_rate for r in cleaning.monthly_fx(quotes).collect()}
    assert monthly == {"2024-01": 5.0, "2024-02": 8.0}
    t = cleaning.repair_price_outliers(trade(spark, [trade_row(month=3, fob=10)]))
    row = marts.convert_currency(t, cleaning.monthly_fx(quotes)).collect()[0]
    assert row.fx_rate == pytest.approx(6.5)  # mean of the monthly means, not 6 nor February's 8
    assert row.value_local == pytest.approx(65.0)


def test_conversion_without_any_rate_gives_null(spark):
    t = cleaning.repair_price_outliers(trade(spark, [trade_row(fob=10)]))
    row = marts.convert_currency(t, cleaning.monthly_fx(fx(spark, []))).collect()[0]
    assert row.fx_rate is None and row.value_local is None and row.value_usd == 10.0


def test_bulletin_numbers_and_ratio_of_sums_price(spark):
    raw = spark.createDataFrame(
        [
            (1, "2024-01", "Granito", "100", "10", "9", "centrorochas", TS),
            (1, "2024-01", "Granito", " 100 ", "30", "-", "centrorochas", TS),
            (1, "2024-02", "Granito", "1.234,5", "0", "n/d", "centrorochas", TS),
            (1, "2024-02", "Granito", "—", None, "", "centrorochas", TS),
        ],
        schemas.BULLETIN_BRONZE,
    )
    silver = cleaning.normalize_bulletin(raw)
    assert [r.value_usd for r in silver.collect()] == [100.0, 100.0, None, None]
    prices = {r.period: r for r in marts.product_prices(silver).collect()}
    assert prices["2024-01"].price_m2 == pytest.approx(5.0)
    assert prices["2024-02"].price_m2 is None and prices["2024-02"].volume_m2 == 0.0


def test_comma_decimal_option(spark):
    df = spark.createDataFrame([("1.234,5",), ("12,25",), ("x",)], "t string")
    got = [r[0] for r in df.select(parse_plain_number("t", ",")).collect()]
    assert got == [1234.5, 12.25, None]


# ---- vulnerability --------------------------------------------------------------------------


def _exports(spark, rows):
    """Exports rows of (year, month, country, product, value)."""
    data = [
        (y, m, f"{y}-{m:02d}", c, "1", "X", "p", p, "ES", float(v), 1.0, 5.0, 5.0 * v)
        for y, m, c, p, v in rows
    ]
    schema = (
        "year int, month int, period string, country string, country_code string, continent string, "
        "product_code string, product string, state string, value_usd double, weight_kg double, "
        "fx_rate double, value_local double"
    )
    return spark.createDataFrame(data, schema)


def test_concentration_seasonality_and_score(spark):
    e = _exports(spark, [(2024, 1, "A", "P", 30), (2024, 1, "A", "Q", 30), (2024, 1, "B", "P", 20),
                         (2024, 1, "B", "Q", 10), (2024, 1, "C", "Q", 10)])
    d = metrics.hhi_destination(e).collect()[0]
    p = metrics.hhi_product(e).collect()[0]
    s = metrics.seasonality(e).collect()[0]
    assert (d.hhi_destination, d.n_countries, p.hhi_product, s.cv) == (0.46, 3, 0.5, None)
    v = metrics.vulnerability_index(metrics.hhi_destination(e), metrics.hhi_product(e), metrics.seasonality(e)).collect()[0]
    assert (v.seasonality, v.score, v.risk_level) == (0.0, 0.38, "MEDIUM")


def test_null_destination_is_one_group(spark):
    e = _exports(spark, [(2024, 1, None, "P", 50), (2024, 2, None, "P", 50)])
    d = metrics.hhi_destination(e).collect()[0]
    assert (d.hhi_destination, d.n_countries) == (1.0, 1)
    assert metrics.seasonality(e).collect()[0].cv == 0.0


def test_risk_levels_use_unrounded_score(spark):
    dest = spark.createDataFrame([(1, 0.9, 3), (2, 0.3, 3), (3, 0.1, 3)], "year int, hhi_destination double, n_countries bigint")
    prod = spark.createDataFrame([(1, 0.8), (2, 0.5), (3, 0.1)], "year int, hhi_product double")
    seas = spark.createDataFrame([(1, 2.5)], "year int, cv double")
    rows = {r.year: r for r in metrics.vulnerability_index(dest, prod, seas).collect()}
    assert rows[1].seasonality == 2.5 and rows[1].score == pytest.approx(0.89) and rows[1].risk_level == "HIGH"
    assert rows[2].score == pytest.approx(0.3) and rows[2].risk_level == "LOW"
    assert rows[3].risk_level == "LOW"


# ---- opportunity ----------------------------------------------------------------------------


def _markets(spark, rows):
    return spark.createDataFrame(rows, schemas.MARKETS)


def test_opportunity_scores_and_statuses(spark):
    m = _markets(spark, [("China", 2.8, 0.12, 0.3), ("Chile", 2.8, 0.12, 0.3), ("Peru", 1.0, 0.0, 0.0),
                         ("Japão", 1.0, 0.0, 0.0), ("Nowhere", 1.0, 0.0, 0.0)])
    presence = spark.createDataFrame(
        [("China", 280e6), ("Chile", 0.0), ("Peru", 40e6), ("Japão", 200e6)], "country string, value_usd double"
    )
    out = {r.market: r for r in metrics.opportunity_score(metrics.match_markets(m, presence)).collect()}
    assert (out["China"].score, out["China"].status) == (0.95, "DEVELOPING")
    assert (out["Chile"].score, out["Chile"].status) == (1.056, "UNEXPLORED")
    assert out["Peru"].status == "UNDEREXPLORED"
    assert out["Japão"].status == "MATURE"
    assert out["Nowhere"].matched_country is None and out["Nowhere"].status == "UNEXPLORED"


def test_match_ignores_case_but_not_accents(spark):
    m = _markets(spark, [("Índia", 1.0, 0.0, 0.0), ("Nova", 1.0, 0.0, 0.0)])
    presence = spark.createDataFrame(
        [("ÍNDIA", 1.0), ("India", 2.0), ("Nova Zelândia", 3.0), ("Nova Caledônia", 4.0), (None, 5.0)],
        "country string, value_usd double",
    )
    got = sorted((r.pais, r.matched_country) for r in metrics.match_markets(m, presence).collect())
    assert got == [("Nova", "Nova Caledônia"), ("Nova", "Nova Zelândia"), ("Índia", "ÍNDIA")]


def test_market_potential_gap(spark):
    o = spark.createDataFrame([("A", None, 2.0, 0.5)], "market string, matched_country string, size_bn double, presence_bn double")
    r = metrics.market_potential(o).collect()[0]
    assert (r.potential_bn, r.gap_bn) == (pytest.approx(0.16), pytest.approx(-0.34))


# ---- prices ---------------------------------------------------------------------------------


def test_year_over_year_uses_twelve_rows(spark):
    rows = [(f"{2023 + (i // 12)}-{i % 12 + 1:02d}", "Granito bruto", 1.0, 100.0 + i, 100.0 + i) for i in range(13)]
    prices = spark.createDataFrame(rows, "period string, product string, volume_m2 double, value_usd double, price_m2 double")
    out = sorted(metrics.price_appreciation(prices).collect(), key=lambda r: r.period)
    assert all(r.yoy_abs is None and r.yoy_pct is None for r in out[:12])
    assert (out[12].yoy_abs, out[12].yoy_pct, out[12].category) == (12.0, 12.0, "RAW")


def test_zero_base_gives_null_percent(spark):
    rows = [(f"2023-{i + 1:02d}", "Placa", 1.0, 1.0, 0.0 if i == 0 else 5.0) for i in range(12)] + [("2024-01", "Placa", 1.0, 1.0, 5.0)]
    prices = spark.createDataFrame(rows, "period string, product string, volume_m2 double, value_usd double, price_m2 double")
    last = max(metrics.price_appreciation(prices).collect(), key=lambda r: r.period)
    assert (last.yoy_abs, last.yoy_pct, last.category) == (5.0, None, "PROCESSED")


def test_upgrading_ratio(spark):
    rows = [("2024-01", "Granito polido", p, "PROCESSED") for p in (118.0, 145.0, 135.0, 98.0)] + [
        ("2024-01", "Granito bruto", 42.0, "RAW"), ("2024-02", "Granito polido", 10.0, "PROCESSED")]
    a = spark.createDataFrame(rows, "period string, product string, price_m2 double, category string")
    out = {r.period: r for r in metrics.upgrading_ratio(a).collect()}
    assert out["2024-01"].ratio == 2.95 and out["2024-02"].ratio is None


# ---- reports --------------------------------------------------------------------------------


def test_compare_years_zero_base_and_totals(spark):
    e = _exports(spark, [(2023, 1, "A", "P", 10), (2024, 2, "B", "P", 50), (2024, 1, None, "P", 5)])
    rows = {(r.dim, r.dim_value): r for r in reports.compare_years(e).collect()}
    assert rows[("country", "B")].change_pct == 5000.0
    assert rows[("country", "A")].change_pct == -100.0
    assert ("country", None) in rows and rows[("country", None)].value_target == 5.0
    assert rows[("month", "2")].value_target == 50.0
    only_target = reports.compare_years(e, ("country",), 2020, 2024)
    t = reports.comparison_totals(only_target).collect()[0]
    assert (t.total_base, t.total_target, t.change_pct) == (0.0, 55.0, 0.0)


def test_laggards_flag_falling_and_rank(spark):
    e = _exports(spark, [(2023, 1, "A", "P", 10), (2024, 1, "A", "P", 5), (2023, 1, "B", "P", 10),
                         (2024, 1, "B", "P", 20)])
    lag = reports.comparison_laggards(reports.compare_years(e, ("country",)), dims=("country",)).collect()
    assert [(r.dim_value, r.falling, r.rank) for r in sorted(lag, key=lambda r: r.rank)] == [("A", True, 1), ("B", False, 2)]


def test_empty_selections(spark):
    e = _exports(spark, [(2024, 1, "A", "P", 1), (2024, 1, "B", "Q", 2)])
    assert reports.slice_exports(e, years=[], countries=[], products=[]).count() == 2
    a = spark.createDataFrame([("2024-01", "P", "RAW")], "period string, product string, category string")
    assert reports.slice_price_metrics(a, products=[], categories=None).count() == 0
    o = spark.createDataFrame([("UNEXPLORED",)], "status string")
    k = reports.opportunity_kpis(o, statuses=[]).collect()[0]
    assert (k.n_markets, k.n_unexplored, k.n_underexplored) == (0, 0, 0)


def test_names_with_quotes_are_plain_values(spark):
    e = _exports(spark, [(2024, 1, "Côte d'Ivoire", "P", 1), (2024, 1, "B", "P", 2)])
    assert reports.slice_exports(e, years=[2024], countries=["Côte d'Ivoire"]).count() == 1


def test_default_slice_and_dimension_values(spark):
    rows = [(y, 1, c, "P", 1) for y in (2020, 2021, 2022, 2023) for c in ("F", "E", "D", "C", "B", "A", None)]
    e = _exports(spark, rows)
    s = reports.slice_exports(e)
    assert sorted({r.year for r in s.collect()}) == [2021, 2022, 2023]
    assert sorted({r.country for r in s.collect()}) == ["A", "B", "C", "D", "E"]
    dv = {r.value: r for r in reports.dimension_values(e, "country").collect()}
    assert dv[None].position == 7 and dv[None].default_selected is False
    assert dv["A"].position == 1 and dv["E"].default_selected and not dv["F"].default_selected
    years = {r.value: r.default_selected for r in reports.dimension_values(e, "year").collect()}
    assert years == {"2020": False, "2021": True, "2022": True, "2023": True}


def test_product_mix_shares_sum_to_one_and_heatmap_fills_zero(spark):
    e = _exports(spark, [(2024, 1, "A", "P", 1), (2024, 3, "A", "Q", 3), (2024, 1, "B", None, 4)])
    shares = [r.share for r in reports.product_mix(e).collect()]
    assert sum(shares) == pytest.approx(1.0)
    heat = {r.country: r for r in reports.top_country_heatmap(e).collect()}
    assert heat["A"].m01 == 1.0 and heat["A"].m02 == 0.0 and heat["A"].m03 == 3.0


def test_latest_index_delta_single_and_two_years(spark):
    v1 = spark.createDataFrame([(2024, 0.4, "MEDIUM")], "year int, score double, risk_level string")
    r = reports.latest_index_delta(v1).collect()[0]
    assert (r.previous_score, r.delta) == (0.0, 0.4)
    v2 = spark.createDataFrame([(2023, 0.5, "MEDIUM"), (2024, 0.4, "MEDIUM")], "year int, score double, risk_level string")
    r = reports.latest_index_delta(v2).collect()[0]
    assert (r.year, r.previous_score, r.delta) == (2024, 0.5, pytest.approx(-0.1))


def test_cumulative_appreciation_zero_first_price(spark):
    s = spark.createDataFrame([("2024-01", 0.0), ("2024-02", 5.0)], "period string, price_m2 double")
    r = reports.cumulative_appreciation(s).collect()[0]
    assert (r.first_period, r.last_period, r.change_pct) == ("2024-01", "2024-02", 0.0)
    assert reports.cumulative_appreciation(s.limit(0)).count() == 0


def test_executive_summary_text(spark):
    annual = spark.createDataFrame([(2024, 100.0, 3)], "year int, total_usd double, n_countries bigint")
    vul = spark.createDataFrame([(2024, 0.38, "MEDIUM")], "year int, score double, risk_level string")
    rk = spark.createDataFrame([(2024, "China", 31.45, 1), (2024, None, 12.0, 2), (2024, "Índia", 1.04, 3),
                                (2024, "Peru", 0.5, 4)], "year int, country string, pct_total double, rank bigint")
    r = reports.executive_summary(annual, vul, rk).collect()[0]
    assert r.top3 == "China (31.5%), None (12.0%), Índia (1.0%)"
    empty = reports.executive_summary(annual.limit(0), vul.limit(0), rk.limit(0)).collect()[0]
    assert empty.year is None and empty.top3 is None


def test_annual_totals_count_codes_not_names(spark):
    e = _exports(spark, [(2023, 1, "A", "P", 10), (2024, 1, "A", "P", 20), (2024, 2, "B", "Q", 30), (None, 1, "A", "P", 1)])
    out = {r.year: r for r in marts.annual_totals(e).collect()}
    r = out[2024]
    assert (r.total_usd, r.total_local, r.total_tonnes, r.n_countries, r.n_products) == (50.0, 250.0, 0.002, 1, 1)
    assert (out[2023].total_usd, out[None].total_usd) == (10.0, 1.0)
    assert marts.annual_totals(e.limit(0)).count() == 0


def test_destinations_rank_within_a_year_with_ties_by_name(spark):
    e = _exports(spark, [(2024, 1, "B", "P", 25), (2024, 1, "A", "P", 25), (2024, 2, None, "P", 25), (2024, 3, "C", "P", 25),
                         (2023, 1, "Z", "P", 0)])
    got = sorted((r.year, r.rank, r.country, r.pct_total) for r in marts.rank_destinations(e).collect())
    assert got == [(2023, 1, "Z", None), (2024, 1, "A", 25.0), (2024, 2, "B", 25.0), (2024, 3, "C", 25.0), (2024, 4, None, 25.0)]


def test_production_groups_names_exactly(spark):
    rows = [(1, 2023, "Granito", 10, 100, 4), (2, 2023, "Granito", 10, 100, 8), (1, 2023, "granito", 5, None, None), (1, 2023, None, 1, 2, 3)]
    raw = spark.createDataFrame([(*r, "anm", TS) for r in rows], schemas.PRODUCTION_BRONZE)
    out = {r.substance: (r.year, r.tonnes, r.value_local, r.avg_price) for r in cleaning.production_by_substance(raw).collect()}
    assert out == {"Granito": (2023, 20.0, 200.0, 6.0), "granito": (2023, 5.0, None, None), None: (2023, 1.0, 2.0, 3.0)}


def test_latest_presence_sums_the_last_year(spark):
    e = _exports(spark, [(2023, 1, "A", "P", 9), (2024, 1, "A", "P", 1), (2024, 2, "A", "P", 2), (2024, 1, None, "P", 4)])
    assert {r.country: r.value_usd for r in metrics.latest_presence(e).collect()} == {"A": 3.0, None: 4.0}
    assert metrics.latest_presence(e.limit(0)).count() == 0


def test_overview_figures_of_a_slice(spark):
    e = _exports(spark, [(2024, 2, "A", "P", 1), (2024, 2, "A", None, 2), (2023, 12, "B", "P", 3)])
    k = reports.overview_kpis(e).collect()[0]
    assert (k.total_usd, k.n_countries, k.n_products, k.n_states, k.n_rows) == (6.0, 2, 1, 1, 3)
    assert reports.overview_kpis(e.limit(0)).count() == 0
    undated = e.withColumn("month", F.lit(None).cast("int"))
    trend = {r.period: r.value_usd for r in reports.monthly_trend(e.unionByName(undated)).collect()}
    assert trend == {"2024-02": 3.0, "2023-12": 3.0}


def test_leading_countries_and_states_break_ties_by_name(spark):
    e = _exports(spark, [(2024, 1, "C", "P", 5), (2024, 1, "B", "Q", 5), (2024, 1, "A", "R", 5), (2024, 1, None, "R", 99)])
    top = sorted((r.rank, r.country, r.value_usd) for r in reports.top_countries(e, 2).collect())
    assert top == [(1, "A", 5.0), (2, "B", 5.0)]
    states = e.withColumn("state", F.when(F.col("product") == "P", "ES").when(F.col("product") == "Q", "BA"))
    got = sorted((r.rank, r.state, r.value_usd) for r in reports.state_breakdown(states).collect())
    assert got == [(1, "BA", 5.0), (2, "ES", 5.0)]


def test_destination_concentration_of_the_latest_scored_year(spark):
    ranking = spark.createDataFrame(
        [(2024, "A", "X", 6.0, 60.0, 1), (2024, "B", "Y", 3.0, 30.0, 2), (2024, "C", "X", 1.0, 10.0, 3), (2025, "A", "X", 1.0, 100.0, 1)],
        "year int, country string, continent string, value_usd double, pct_total double, rank bigint",
    )
    scored = spark.createDataFrame([(2023,), (2024,)], "year int")
    for n, expected in ((2, {"A": (6.0, 6 / 9), "B": (3.0, 3 / 9)}), (3, {"A": (7.0, 0.6), "B": (3.0, 0.3), "C": (7.0, 0.1)})):
        out = reports.destination_concentration(ranking, scored, n).collect()
        assert {r.country: (r.continent_usd, r.group_share) for r in out} == expected


def test_comparison_leaders_put_unnamed_values_last(spark):
    e = _exports(spark, [(2023, 1, "A", "P", 1), (2024, 1, "A", "P", 5), (2024, 1, "B", "P", 5), (2024, 1, None, "P", 5), (2024, 1, "C", "P", 7)])
    compared = reports.compare_years(e, ("country",))
    got = sorted((r.rank, r.dim_value, r.value_base) for r in reports.comparison_leaders(compared, 4, ("country",)).collect())
    assert got == [(1, "C", 0.0), (2, "A", 1.0), (3, "B", 0.0), (4, None, 0.0)]


def test_price_page_figures(spark):
    volumes = spark.createDataFrame(
        [("2024-01", "RAW", 1.0), ("2024-01", "RAW", None), ("2024-01", "PROCESSED", None)], "period string, category string, volume_m2 double")
    assert {r.category: r.volume_m2 for r in reports.volume_by_category(volumes).collect()} == {"RAW": 1.0, "PROCESSED": 0.0}
    changes = spark.createDataFrame(
        [("2024-01", 10.0), ("2024-02", None), ("2024-03", 20.0), ("2023-01", None)], "period string, yoy_pct double")
    assert {r.year: r.mean_yoy_pct for r in reports.annual_mean_yoy(changes).collect()} == {"2024": 15.0, "2023": None}
    ratios = spark.createDataFrame([("2024-01", 2.0), ("2024-02", None)], "period string, ratio double")
    assert [tuple(r) for r in reports.latest_upgrading_ratio(ratios).collect()] == [("2024-02", None)]
    assert reports.latest_upgrading_ratio(ratios.limit(0)).count() == 0


def test_recent_prices_need_volume(spark):
    prices = spark.createDataFrame(
        [("2024-02", "B", 1.0, 5.0), ("2024-02", "A", 1.0, 4.0), ("2024-02", None, 1.0, 3.0), ("2024-03", "C", 0.0, 9.0),
         ("2024-04", "C", None, 9.0), ("2024-01", "A", 1.0, 1.0)],
        "period string, product string, volume_m2 double, price_m2 double",
    )
    got = sorted(tuple(r) for r in reports.recent_prices(prices, 3).collect())
    assert got == [(1, "2024-02", "A", 4.0), (2, "2024-02", "B", 5.0), (3, "2024-02", None, 3.0)]


def test_audits_of_batches_names_and_rates(spark):
    quotes = fx(spark, [(dt.datetime(2024, 1, 2), 4.0), (dt.datetime(2024, 2, 1), 8.0), (dt.datetime(2024, 3, 1), float("nan"))])
    landed = trade(spark, [trade_row(), trade_row(month=3, country="CHINA"), trade_row(month=3, batch=2), trade_row(country="Peru", code_c="589"),
                           trade_row(country=None)])
    inventory = quality.batch_inventory({"trade": landed, "fx": quotes}).collect()
    assert {(r.source_table, r.batch_id): r.row_count for r in inventory} == {("trade", 1): 4, ("trade", 2): 1, ("fx", 1): 3}
    assert {(r.first_ingested, r.last_ingested) for r in inventory} == {(TS, TS)}
    silver = cleaning.normalize_trade(landed)
    assert [tuple(r) for r in quality.destination_name_variants(silver).collect()] == [("160", 2, ["CHINA", "China"], 3)]
    missing = quality.fx_fallback_months(silver, cleaning.monthly_fx(quotes)).collect()
    assert [tuple(r) for r in missing] == [("2024-03", 6.0, 2)]


def test_rounding_helpers(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,)], "x double")
    got = df.select(round_half_away("x", 2).alias("a"), round_half_even("x", 0).alias("b")).collect()
    assert [r.a for r in got] == [1.0, 2.5, -2.5, 0.13]
    assert [r.b for r in got] == [1.0, 2.0, -2.0, 0.0]
