"""Stones followed through sources that name products differently."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lapis.operators.names import unaccented, whole_parts
from lapis.operators.sector import stone_supply_chain
from lapis.plans import analysis_jobs, transform_jobs


def test_a_stone_stands_on_its_own():
    rng = random.Random(6)
    for _ in range(300):
        name = "".join(rng.choice("ab1 ,-") for _ in range(rng.randrange(12)))
        for stone in ("a", "ab", "a b", "1-a", "b1"):
            expected = [m.start() for m in re.finditer(rf"(?<![ab1])(?={re.escape(stone)}(?![ab1]))", name)]
            assert [a for a, part in whole_parts(name, 3) if part == stone] == expected, (name, stone)
    assert unaccented(" Mármore  ") == unaccented("MÁRMORE") == "marmore"


def test_first_then_longest(spark):
    production = spark.createDataFrame([(2024, "Quartzo", 5.0), (2024, "QUARTZITO", 7.0), (2024, "quartzito ", None), (2024, "Quartzito azul", 1.0), (2024, " ", 2.0), (2023, None, 3.0)], "year int, substance string, tonnes double")
    sold = [(2024, "Chapa de quartzito azul", 10.0), (2024, "Quartzíto, quartzo", 20.0), (2024, "subquartzo", 40.0), (2024, None, 80.0), (2022, "quartzo 2cm", 160.0)]
    trade = spark.createDataFrame([(y, p, v * 1000, v) for y, p, v in sold], "year int, product string, weight_kg double, value_usd double")
    prices = spark.createDataFrame([("2024-03", "QUARTZO", 1.0, None), ("n/d", "quartzo", 2.0, 3.0)], "period string, product string, volume_m2 double, value_usd double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in stone_supply_chain(production, trade, prices).collect()}
    assert got == {
        (2024, "quartzo"): (5.0, None, None, 1.0, None), (2024, "quartzito"): (7.0, 20.0, 20.0, None, None), (2024, "quartzito azul"): (1.0, 10.0, 10.0, None, None),
        (2024, None): (2.0, 120.0, 120.0, None, None), (2023, None): (3.0, None, None, None, None), (2022, "quartzo"): (None, 160.0, 160.0, None, None), (None, "quartzo"): (None, None, None, 2.0, 3.0),
    }


def test_exports_add_up(spark, sf_odd):
    got = analysis_jobs.stone_supply_chain(spark, sf_odd).agg(F.sum("exported_usd"), F.count("stone")).first()
    assert got[0] == pytest.approx(transform_jobs.build_trade_silver(spark, sf_odd).agg(F.sum("value_usd")).first()[0])
    assert got[1] > 0
