"""Date layouts inferred from whole feeds, on feeds made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablewright.plans.feed_layouts import check_feed_layouts, infer_layouts

SCHEMA = "bar string, row_index long, datetime string, drink string, price double, received_at timestamp_ntz"


def feed_of(spark, **times):
    arrival = datetime(2025, 6, 1)
    rows = [(bar, i, text, "d", 1.0, arrival) for bar, texts in times.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_layout_of_each_bar(spark, tmp_path):
    days = [datetime(2025, 1, 3, 10) + timedelta(days=i) for i in range(60)]
    feed = feed_of(
        spark,
        day_first=[f"{day:%d/%m/%Y %H:%M:%S}" for day in days],
        # All days are at most 12, so only the order tells.
        short=[f"{day:%d/%m/%Y %H:%M:%S}" for day in days if day.day <= 12],
        iso=[f"{day:%Y-%m-%dT%H:%M:%S}" for day in days] + ["", "31/31/2025 00:00:00", f"{days[0]:%m/%d/%Y %H:%M:%S}"],
        same=["02/02/2025 10:00:00"],
        unread=["yesterday"],
    )
    found = {row.bar: tuple(row)[1:] for row in infer_layouts(feed, str(tmp_path / "matches")).collect()}
    short = sum(day.day <= 12 for day in days)
    assert found == {
        "day_first": ("dd/MM/yyyy HH:mm:ss", 60, 60, sum(day.day <= 12 and day.day != day.month for day in days)),
        "short": ("dd/MM/yyyy HH:mm:ss", short, short, sum(day.day <= 12 and day.day != day.month for day in days)),
        "iso": ("yyyy-MM-ddTHH:mm:ss", 61, 60, 0),
        "same": ("MM/dd/yyyy HH:mm:ss", 1, 1, 0),
    }


def test_first_readable_copy_counts(spark, tmp_path):
    feed = feed_of(spark, bar=["2025-01-06 10:00:00", "2025-01-06 11:00:00"])
    later = feed.withColumn("datetime", F.lit("01/06/2025 10:00:00")).withColumn("received_at", F.lit("2025-07-01").cast("timestamp_ntz"))
    earlier = feed.withColumn("datetime", F.lit("?")).withColumn("received_at", F.lit("2025-05-01").cast("timestamp_ntz"))
    row = infer_layouts(feed.union(later).union(earlier), str(tmp_path / "matches")).first()
    assert tuple(row) == ("bar", "yyyy-MM-dd HH:mm:ss", 2, 2, 0)


def test_stored_feeds_have_no_day_first_till(spark, sf_small):
    found = check_feed_layouts(spark, sf_small).collect()
    assert found and all(row.misread == 0 and row.matching > 0.9 * row.lines for row in found)
