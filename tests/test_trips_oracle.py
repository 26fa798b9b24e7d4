"""Trip reports against their reference SQL, on the stored tables and on the
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from tablewright.plans import trips, trips_sql
from tests.compare import assert_same


def clean_table(spark, data_dir):
    return trips.clean_trips(trips.read_trips(spark, data_dir)).select(*trips.CLEAN_COLUMNS)


CASES = [
    ("clean_trips", clean_table, trips_sql.CLEAN_TRIPS),
    ("trips_dedup", trips.trips_dedup, trips_sql.TRIPS_DEDUP),
    ("trip_duplicate_rows", trips.trip_duplicate_rows, trips_sql.TRIP_DUPLICATE_ROWS),
    ("trip_duplicate_keys", trips.trip_duplicate_keys, trips_sql.TRIP_DUPLICATE_KEYS),
    ("trip_filter_funnel", trips.trip_filter_funnel, trips_sql.TRIP_FILTER_FUNNEL),
    ("trip_duration_summary", trips.trip_duration_summary, trips_sql.TRIP_DURATION_SUMMARY),
    ("longest_trip", trips.longest_trip, trips_sql.LONGEST_TRIP),
    ("trip_duration_mismatches", trips.trip_duration_mismatches, trips_sql.TRIP_DURATION_MISMATCHES),
    ("vendor_counts", trips.vendor_counts, trips_sql.VENDOR_COUNTS),
    ("trip_band_samples", trips.trip_band_samples, trips_sql.TRIP_BAND_SAMPLES),
    ("trips_profile", trips.trips_profile, trips_sql.TRIPS_PROFILE),
    ("trip_weekday_histogram", trips.trip_weekday_histogram, trips_sql.TRIP_WEEKDAY_HISTOGRAM),
    ("trip_hour_histogram", trips.trip_hour_histogram, trips_sql.TRIP_HOUR_HISTOGRAM),
    ("pickup_density_grid", trips.pickup_density_grid, trips_sql.PICKUP_DENSITY_GRID),
    ("dropoff_density_grid", trips.dropoff_density_grid, trips_sql.DROPOFF_DENSITY_GRID),
    ("trip_head_rows", trips.trip_head_rows, trips_sql.TRIP_HEAD_ROWS),
    ("trip_weekday_hour_counts", trips.trip_weekday_hour_counts, trips_sql.TRIP_WEEKDAY_HOUR_COUNTS),
    ("daily_trip_counts", trips.daily_trip_counts, trips_sql.DAILY_TRIP_COUNTS),
    ("trip_speed_outliers", trips.trip_speed_outliers, trips_sql.TRIP_SPEED_OUTLIERS),
    ("trip_cell_flows", trips.trip_cell_flows, trips_sql.TRIP_CELL_FLOWS),
    ("vendor_hourly_speed", trips.vendor_hourly_speed, trips_sql.VENDOR_HOURLY_SPEED),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_approx_duration_quantiles_are_data_values_near_their_rank(spark, sf_mid):
    durations = [r.trip_duration for r in clean_table(spark, sf_mid).collect()]
    got = trips.approx_trip_duration_quantiles(spark, sf_mid).collect()
    assert sorted(r.quantile for r in got) == list(trips.DURATION_QUANTILES)
    n = len(durations)
    ordered = sorted(durations)
    for r in got:
        target = -(-round(r.quantile * n * 1_000_000) // 1_000_000)
        assert any(abs(i + 1 - target) <= 0.01 * n for i, v in enumerate(ordered) if v == r.trip_duration)
