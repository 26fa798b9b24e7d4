"""Glass reports against their reference SQL, and on rows made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewright.plans import bars, glasses, glasses_sql
from tablewright.plans.bars import glass_usage_vs_stock
from tests.compare import assert_same

CASES = [
    ("peak_glasses_in_use", glasses.peak_glasses_in_use, glasses_sql.PEAK_GLASSES_IN_USE),
    ("inventory_glass_typos", glasses.inventory_glass_typos, glasses_sql.INVENTORY_GLASS_TYPOS),
    ("drink_name_typos", glasses.drink_name_typos, glasses_sql.DRINK_NAME_TYPOS),
    ("unstocked_glass_sales", glasses.unstocked_glass_sales, glasses_sql.UNSTOCKED_GLASS_SALES),
]


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_glasses_stay_in_use_over_midnight(spark):
    at = lambda text: datetime.fromisoformat(f"2024-05-{text}")
    rows = [("b", "g", 1, at("01 23:30:00"), 1), ("b", "g", 1, at("01 23:50:00"), 1), ("b", "g", 1, at("02 00:30:00"), 1), ("c", "g", 5, at("01 10:00:00"), 3)]
    sales = spark.createDataFrame(rows, "BarName string, GlassName string, stock long, sale_time timestamp_ntz, n long")
    got = {row.BarName: tuple(row)[2:] for row in glasses.build_peak_in_use(sales).collect()}
    # Two glasses from 23:50 to 00:30, when one comes back as another goes out, and so until 00:50.
    assert got == {"b": (1, 2, at("01 23:50:00"), 3600), "c": (5, 3, at("01 10:00:00"), 0)}


def test_forecast_beats_last_week_and_ignores_what_it_may_not_know(spark, sf_mid):
    usage = glass_usage_vs_stock(spark, sf_mid).toPandas()
    last, first = usage["date"].max(), usage["date"].min()
    seen = glasses.glass_demand_forecast(spark, sf_mid).toPandas()
    assert len(seen) == 14 * len(usage[["BarName", "GlassName"]].drop_duplicates()) and (seen["expected"] >= 0).all()
    counts = usage.set_index(["date", "BarName", "GlassName"])["glassCount"]
    known = seen[seen["date"] <= last]
    keys = list(zip(known["date"], known["BarName"], known["GlassName"]))
    assert [counts.get(key, 0) for key in keys] == known["actual"].tolist() and seen[seen["date"] > last]["actual"].isna().all()
    week_before = [counts.get((day - timedelta(7), *rest), 0) for day, *rest in keys]
    assert ((known["expected"] - known["actual"]) ** 2).mean() <= ((known["actual"] - week_before) ** 2).mean()

    later = usage.assign(glassCount=usage["glassCount"].where(usage["date"] < last - timedelta(6), 99))
    changed = glasses.build_demand_forecast(spark.createDataFrame(later), first, last).toPandas()
    columns = ["date", "BarName", "GlassName"]
    both = known.merge(changed, on=columns)
    assert len(both) == len(known) and (both["expected_x"] - both["expected_y"]).abs().max() < 1e-9


def test_forecast_with_hardly_any_history(spark):
    usage = spark.createDataFrame([(date(2024, 1, 3), "b", "g", 4)], "date date, BarName string, GlassName string, glassCount long")
    rows = glasses.build_demand_forecast(usage, date(2024, 1, 3), date(2024, 1, 3)).collect()
    assert len(rows) == 14 and {row.expected for row in rows if row.actual is not None} == {0.0}
    assert all(row.expected > 0 for row in rows if row.actual is None)


def test_forecast_does_at_least_as_well_as_repeating_last_week(spark):
    first, last = date(2024, 1, 1), date(2024, 3, 31)
    draw = random.Random(5)
    # Made-up use: the same every week, growing steadily, noisy, and weekly with noise.
    shapes = {
        "weekly": lambda day: [3, 9, 4, 4, 12, 30, 25][day % 7],
        "growing": lambda day: 5 + 2 * day,
        "noisy": lambda day: draw.randint(0, 40),
        "both": lambda day: 10 * (day % 7) + draw.randint(0, 20),
    }
    length = (last - first).days + 1
    use = {name: [shape(day) for day in range(length)] for name, shape in shapes.items()}
    rows = [(first + timedelta(day), "b", name, count) for name, counts in use.items() for day, count in enumerate(counts)]
    found = glasses.build_demand_forecast(spark.createDataFrame(rows, "date date, BarName string, GlassName string, glassCount long"), first, last).toPandas()
    for name, counts in use.items():
        known = found[(found["GlassName"] == name) & (found["date"] <= last)].sort_values("date")
        repeated = sum((counts[-7 + i] - counts[-14 + i]) ** 2 for i in range(7)) / 7
        assert ((known["expected"] - known["actual"]) ** 2).mean() <= repeated, name
    assert found[found["GlassName"] == "growing"].sort_values("date")["expected"].tolist() == [5 + 2 * day for day in range(length - 7, length + 7)]


def test_forecasts_spread_by_the_number_of_days(spark, monkeypatch):
    monkeypatch.setattr(glasses, "DAYS_PER_TASK", 100)
    rows = [(date(2024, 1, 3), f"b{n}", "g", 4) for n in range(200)]
    usage = spark.createDataFrame(rows, "date date, BarName string, GlassName string, glassCount long")
    found = glasses.build_demand_forecast(usage, date(2024, 1, 3), date(2024, 1, 3))
    held = found.groupBy(F.spark_partition_id().alias("task")).count().toPandas()["count"]
    assert held.sum() == 200 * 14 and len(held) > 20 and held.max() < 400


def test_feed_lines_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(bars, "LINES_PER_TASK", 50)
    at = datetime(2024, 5, 1, 10)
    rows = [("b", i, "2024-05-01 10:00:00", "Mule", 1.0, at) for i in range(2_000)]
    feed = spark.createDataFrame(rows, "bar string, row_index long, datetime string, drink string, price double, received_at timestamp_ntz")
    assert bars.tasks_for(feed) == 40
    held = bars.feed_lines(feed).groupBy(F.spark_partition_id().alias("task")).count().toPandas()["count"]
    assert held.sum() == 2_000 and held.max() < 100


def test_days_of_glass_use_spread_over_tasks(spark, capsys):
    rows = [("b", "g", 1, datetime(2024, 5, 1, 10), 1)]
    sales = spark.createDataFrame(rows, "BarName string, GlassName string, stock long, sale_time timestamp_ntz, n long")
    glasses.build_peak_in_use(sales, tasks=37).explain()
    plan = capsys.readouterr().out
    assert plan.count(", 37), REPARTITION_BY_NUM") == 1 and plan.count("hashpartitioning") == 2
