"""Trip and account reports that answer from sketches or compare places, against
exact results."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tablewright.operators import frequent
from tablewright.operators.spans import daily_spine, merged_over_spans
from tablewright.plans import credit, trends, trip_places, trips
from tests.compare import assert_same


def test_spans_merge_every_day_once(spark):
    start = date(2024, 1, 1)
    counts = {start + timedelta(i): i * i + 1 for i in range(40) if i % 5}
    daily = daily_spine(spark.createDataFrame(list(counts.items()), "day date, n long"), "day")
    spans = [1, 2, 7, 13, 32, 100]
    rows = merged_over_spans(daily, "day", "n", spans, lambda a, b: a + b).collect()
    assert len(rows) == 39
    for row in rows:
        for days in spans:
            inside = [counts.get(row.day - timedelta(back)) for back in range(days)]
            assert row[f"n_{days}"] == (sum(filter(None, inside)) or None)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_active_accounts_are_near_the_exact_number(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pulls = credit.parse_reports(credit.read_reports(spark, data_dir)).filter("account_id is not null and pulled_at is not null")
    seen = {}
    for row in pulls.select("account_id", F.to_date("pulled_at").alias("day")).distinct().collect():
        seen.setdefault(row.day, set()).add(row.account_id)
    rows = trends.rolling_active_accounts(spark, data_dir).collect()
    assert len(rows) == 3 * ((max(seen) - min(seen)).days + 1)
    for row in rows:
        exact = len(set().union(*[seen.get(row.date - timedelta(back), set()) for back in range(row.days)]))
        assert abs(row.accounts - exact) <= (max(1, 0.05 * exact) if exact else 0)


def test_duration_quartiles_are_near_their_ranks(spark, sf_mid):
    clean = trips.clean_trips(trips.read_trips(spark, sf_mid)).filter("pickup_datetime is not null")
    durations = {}
    for row in clean.select(F.to_date("pickup_datetime").alias("day"), "vendor_id", "trip_duration").collect():
        durations.setdefault((row.day, row.vendor_id), []).append(row.trip_duration)
    rows = trends.trip_duration_trend(spark, sf_mid).collect()
    assert len(rows) > 300
    for row in rows[::7]:
        values = sorted(sum((durations.get((row.date - timedelta(back), row.vendor_id), []) for back in range(28)), []))
        assert row.trips == len(values) and row.q25 <= row.median <= row.q75
        for q, found in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            ranks = [i for i, value in enumerate(values, 1) if value == found]
            assert min(abs(rank + 0.0 - -(-q * len(values) // 1)) for rank in ranks) <= max(1, 0.02 * len(values))


def test_frequent_values_from_table_and_csv(spark, sf_mid, tmp_path):
    rows = spark.read.parquet(f"{sf_mid}/trips.parquet").toPandas()
    found = {(row.column_name, row.value): row["count"] for row in trips.trip_frequent_values(spark, sf_mid).collect()}
    for name in rows.columns:
        own = {value: n for (column, value), n in found.items() if column == name}
        exact = Counter(rows[name].dropna().tolist())
        written = {repr(float(v)) if rows[name].dtype == float and name.endswith("tude") else str(int(v)) if not isinstance(v, str) else v: n for v, n in exact.items()}
        assert {value for value, n in written.items() if n >= 0.002 * len(rows)} <= set(own)
        assert all(written[value] == n and n >= 0.0018 * len(rows) for value, n in own.items())
    trips_table = trips.read_trips(spark, sf_mid).select(*trips.TRIP_COLUMNS)
    trips_table.write.option("header", True).csv(str(tmp_path / "export"))
    assert {(row.column_name, row.value): row["count"] for row in trips.csv_frequent_values(spark, str(tmp_path / "export")).collect()} == found


def test_frequent_values_in_bounded_memory(spark, monkeypatch):
    monkeypatch.setattr(frequent, "VALUES_TRACKED", 3_000)
    n = 60_000  # far more distinct values than are tracked
    df = spark.range(n, numPartitions=6).select(
        F.when(F.col("id") % 50 == 0, F.lit(-0.0)).when(F.col("id") % 50 == 1, F.lit(1e-7)).when(F.col("id") % 50 == 2, F.lit(float("nan"))).otherwise(F.col("id") + 0.5).alias("x"))
    found = {row.value: row["count"] for row in frequent.frequent_values(df, 0.01).collect()}
    assert set(found) == {"0.0", "0.0000001"} and all(abs(count - n / 50) <= 0.001 * n for count in found.values())
    assert frequent.frequent_values(df.limit(0), 0.01).count() == 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", [(trip_places.taxi_stands, trip_places.TAXI_STANDS), (trip_places.shareable_trips, trip_places.SHAREABLE_TRIPS)])
def test_places_match_reference_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(query(spark, data_dir), data_dir, sql) > 0


def test_long_chain_of_cells_is_one_stand():
    chain = [(i, i % 2) for i in range(3_000)]
    first = trip_places.connected_cells([*chain, (5, 9)])
    assert {first[cell] for cell in chain} == {(0, 0)} and first[5, 9] == (5, 9)


def test_shared_rides_across_date_line_midnight_and_busy_cells(spark, monkeypatch):
    monkeypatch.setattr(trip_places, "CELL_TRIPS", 10)
    draw, midnight = random.Random(2), datetime(2024, 5, 2)
    # Made-up trips: one busy stand, with dropoffs around the date line and a pole.
    rows = []
    for i in range(300):
        lat2, lon2 = draw.choice([(10.0, draw.choice([-179.997, 179.997])), (89.999, draw.uniform(-180, 180)), (40.7, -73.9), (95.0, 0.0)])
        rows.append((i, midnight + timedelta(seconds=draw.randint(-600, 600)), draw.randint(1, 5), 40.7 + draw.uniform(0, 0.02), -74.0 + draw.uniform(0, 0.02), lat2, lon2))
    clean = spark.createDataFrame(rows, "id long, pickup_datetime timestamp_ntz, passenger_count long, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
    got = Counter(map(tuple, trip_places.shareable_pairs(clean).collect()))
    places = clean.filter("dropoff_latitude <= 90")
    a, b = places.alias("a"), places.alias("b")
    km = [trips.haversine_km(*[F.col(f"{side}.{end}_{axis}") for side in "ab" for axis in ("latitude", "longitude")]) for end in ("pickup", "dropoff")]
    apart = F.abs(F.timestamp_diff("SECOND", F.col("a.pickup_datetime"), F.col("b.pickup_datetime")))
    want = a.join(b, (F.col("a.id") < F.col("b.id")) & (apart <= 300) & (km[0] <= 1) & (km[1] <= 1) & (F.col("a.passenger_count") + F.col("b.passenger_count") <= 6))
    assert got == Counter(map(tuple, want.select("a.id", "b.id", apart).collect())) and len(got) > 100
