"""Weekly deliveries are appended, and change nothing that is stored."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewright.plans import bar_deliveries as deliveries
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(deliveries.bar_weekly_load(spark, data_dir), data_dir, deliveries.BAR_WEEKLY_LOAD) > 20


def test_ids_stay_through_stops_and_repeats(spark, tmp_path, monkeypatch):
    # Made-up lines: (bar, row, drink, arrival), the last of them sent again a week later.
    lines = [("b2", 0, "Sour", "2025-01-07"), ("b2", 1, "Mule", "2025-01-12"), ("b1", 0, "Fizz", "2025-01-14"), ("b2", 2, "Ale", "2025-01-15"), ("b2", 1, "Mule", "2025-01-16")]
    rows = [(bar, row, "2025-01-05 10:00:00" if row != 2 else "?", drink, 1.0, day) for bar, row, drink, day in lines]
    feed = spark.createDataFrame(rows, "bar string, row_index long, datetime string, drink string, price double, received_at string")
    feed, root = feed.withColumn("received_at", F.col("received_at").cast("timestamp_ntz")), str(tmp_path)
    found = lambda: sorted(tuple(row) for row in deliveries.read_dimensions(spark, root).collect())
    weeks = date(2025, 1, 6), date(2025, 1, 13)

    deliveries.load_delivery(feed, weeks[0], root)
    first = [("bar", 1, "b2", weeks[0], 2), ("drink", 0, "Mule", weeks[0], 1), ("drink", 1, "Sour", weeks[0], 1)]
    assert found() == first

    # The next delivery stops after its names are stored.
    append = deliveries.append_table

    def stop_at_sales(df, path, *rest, **named):
        if path.endswith("sales"):
            raise RuntimeError("stopped")
        append(df, path, *rest, **named)

    monkeypatch.setattr(deliveries, "append_table", stop_at_sales)
    with pytest.raises(RuntimeError, match="stopped"):
        deliveries.load_deliveries(feed, root)
    monkeypatch.undo()
    for _ in range(2):
        deliveries.load_deliveries(feed, root)
        assert found() == sorted([*first, ("bar", 2, "b1", weeks[1], 1), ("drink", 2, "Ale", weeks[1], 0), ("drink", 3, "Fizz", weeks[1], 1)])
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
