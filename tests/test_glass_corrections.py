"""Corrections of the stored glass use equal a full rebuild."""

from __future__ import annotations

from datetime import date

import pytest

from tablewright.plans import glass_corrections as corrections
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(corrections.glass_lookup_correction(spark, data_dir), data_dir, corrections.GLASS_LOOKUP_CORRECTION)


def test_corrected_table_equals_a_rebuild(spark, tmp_path):
    day = date(2025, 1, 6)
    # Made-up sales, glasses and stock.
    daily = spark.createDataFrame(
        [("b1", "Mule", day, 3), ("b1", "Sour", day, 2), ("b1", "Fizz", day, 4), ("b2", "Mule", day, 5), ("b2", "Sour", day, 1)],
        "bar string, drink string, date date, sales long")
    glass = lambda **served: spark.createDataFrame(list(served.items()), "DrinkName string, GlassName string")
    stock = lambda **counts: spark.createDataFrame([(*key.split("_"), n) for key, n in counts.items()], "bar string, GlassName string, Stock long")
    root, rows = str(tmp_path), lambda df: sorted(tuple(row) for row in df.select(*corrections.KEY, "maxStock", "glassCount").collect())
    first_stock = stock(b1_mug=10, b1_coupe=5, b2_mug=7)
    corrections.store_glass_use(daily, glass(Mule="mug", Sour="mug"), first_stock, root)

    steps = [
        (glass(Mule="mug", Sour="coupe", Fizz="mug"), first_stock),  # one drink moves, another comes in
        (glass(Mule="mug", Sour="coupe", Fizz="mug"), stock(b1_mug=11, b2_mug=7, b2_coupe=2)),  # stock changes, comes and goes
        (glass(Fizz="coupe"), stock(b1_mug=11, b2_mug=7, b2_coupe=2)),  # nothing is left
    ]
    for drink_glass, counts in steps:
        changes = corrections.correct_glass_use(daily, drink_glass, counts, root)
        rebuilt = rows(corrections.count_use(daily, corrections.served_glasses(drink_glass, counts)))
        assert changes.count() > 0 and rows(corrections.read_glass_use(spark, root)) == rebuilt
        assert corrections.correct_glass_use(daily, drink_glass, counts, root).count() == 0
        assert rows(corrections.read_glass_use(spark, root)) == rebuilt


def test_only_drinks_with_another_glass_are_counted_again(spark, tmp_path):
    day = date(2025, 1, 6)
    served = spark.createDataFrame([("b", "Mule", "mug", 3), ("b", "Sour", "mug", 3)], "bar string, drink string, GlassName string, Stock long")
    moved = spark.createDataFrame([("b", "Mule", "mug", 3), ("b", "Sour", "coupe", 3)], served.schema)
    usage = spark.createDataFrame([(day, "b", "mug", 3, 7)], "date date, BarName string, GlassName string, maxStock long, glassCount long")
    # The sales of the drink that stays are wrong here on purpose: they must not be looked at.
    daily = spark.createDataFrame([("b", "Mule", day, 1000), ("b", "Sour", day, 2)], "bar string, drink string, date date, sales long")
    found = sorted(tuple(row)[2:] for row in corrections.changed_use(daily, usage, served, moved).collect())
    assert found == [("coupe", 3, 0, 2), ("mug", 3, 7, 5)]
