"""Taxi trips: drop incomplete and repeated trips, correct and filter values,
derive calendar fields, and profile the result.

Input: ``trips`` as exported by the dispatch system, times as text.

Input order -- which copy of a repeated trip is "last", which trips come
"first" -- is the source file path, then the row's index inside that file,
both recorded at the scan. Deduplication keeps the last row per pickup time
and place with a per-key ``row_number``, which Spark trims inside each map
task before the shuffle; every later rule is a filter or projection fused
into the same stage.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.timestamps import format_duration, parse_wall_clock, seconds_between, weekday_monday0
from tablewright.functions.values import encode_flag, strip_prefix
from tablewright.operators.cleaning import complete_row, hour_band, within_box
from tablewright.operators.frequent import frequent_values
from tablewright.operators.profiling import (
    approx_quantiles,
    column_profile,
    equal_width_histogram,
    grid_bin,
    grid_counts,
    numeric_summary,
    step_counts,
)
from tablewright.operators.ranking import dedup_keep_last, first_rows, least_hashes_per_group, running_offsets
from tablewright.session import new_work_dir
from tablewright.sources.files import read_csv
from tablewright.sources.schemas import TRIPS
from tablewright.sources.tables import INPUT_FILE, INPUT_ROW, read_table
from tablewright.sources.warehouse import read_back, replace_table, table_location

TRIP_COLUMNS = tuple(f.name for f in TRIPS.fields)
TRIP_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ss",)

# Cleaning limits: at most six passengers, under two days, pickups in the city box.
MAX_PASSENGERS = 6
MAX_DURATION_SECONDS = 172800
CITY_BOX = {"lat_min": 40.49, "lat_max": 40.92, "lon_min": -74.27, "lon_max": -73.68}

# The map viewport of the density charts and band samples, and its grid size.
VIEWPORT = {"lon_min": -74.025, "lon_max": -73.92, "lat_min": 40.7, "lat_max": 40.82}
GRID_CELLS = 199

# Four-hour bands, sampled to at most this many trips each.
BAND_HOURS = 4
BAND_SAMPLE_SIZE = 10000

# Key of the repeated-trip removal, and of the wider duplicate report.
DEDUP_KEY = ("pickup_datetime", "pickup_longitude", "pickup_latitude")
DUPLICATE_KEY = ("pickup_datetime", "dropoff_datetime", "pickup_longitude", "pickup_latitude")

DURATION_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

CLEAN_COLUMNS = (
    "id", "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    "store_and_fwd_flag", "trip_duration", "weekday", "hour_of_day",
)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with their input position (``input_file``, ``input_row``)."""
    return read_table(spark, data_dir, "trips", with_position=True)


def complete_trips(raw: DataFrame) -> DataFrame:
    """Trips with no null column and no NaN coordinate."""
    return raw.filter(complete_row(raw, TRIP_COLUMNS))


def dedup_trips(raw: DataFrame) -> DataFrame:
    """Complete trips, the last in input order per pickup time and place."""
    return dedup_keep_last(complete_trips(raw), DEDUP_KEY, [INPUT_FILE, INPUT_ROW])


def _passengers() -> Column:
    pc = F.col("passenger_count")
    return F.when(pc == 0, F.lit(1).cast("long")).otherwise(pc)


def rule_checks() -> list[tuple[str, Column]]:
    """The cleaning rules after deduplication, in order, as (name, condition)."""
    return [
        ("passengers", _passengers() <= MAX_PASSENGERS),
        ("duration", F.col("trip_duration") < MAX_DURATION_SECONDS),
        ("latitude", F.col("pickup_latitude").between(CITY_BOX["lat_min"], CITY_BOX["lat_max"])),
        ("longitude", F.col("pickup_longitude").between(CITY_BOX["lon_min"], CITY_BOX["lon_max"])),
    ]


def apply_rules(deduped: DataFrame) -> DataFrame:
    """Correct passengers, filter, parse times and derive and encode columns.

    Keeps the input position columns so callers can order by input.
    """
    cond = F.lit(True)
    for _, check in rule_checks():
        cond = cond & check
    kept = deduped.withColumn("passenger_count", _passengers()).filter(cond)
    pickup = parse_wall_clock("pickup_datetime", TRIP_TIME_PATTERNS)
    dropoff = parse_wall_clock("dropoff_datetime", TRIP_TIME_PATTERNS)
    typed = kept.select(
        strip_prefix("id", "id").try_cast("long").alias("id"),
        "vendor_id",
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        "passenger_count",
        "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
        encode_flag("store_and_fwd_flag").alias("store_and_fwd_flag"),
        "trip_duration",
        INPUT_FILE, INPUT_ROW,
    )
    return typed.withColumn("weekday", weekday_monday0("pickup_datetime").cast("int")).withColumn(
        "hour_of_day", F.hour("pickup_datetime").cast("int")
    )


def clean_trips(raw: DataFrame) -> DataFrame:
    """The clean trip table (with input position columns)."""
    return apply_rules(dedup_trips(raw))


def funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning rule: (step, rule, rows), seven rows."""
    before = step_counts(raw, [("input", F.lit(True)), ("drop nulls", complete_row(raw, TRIP_COLUMNS))])
    after = step_counts(dedup_trips(raw), [("dedup", F.lit(True))] + rule_checks(), start=2)
    return before.unionByName(after)


def duration_mismatches(clean: DataFrame) -> DataFrame:
    """Clean trips whose stored duration differs from the pickup-to-dropoff
    seconds taken modulo one day (the day part is ignored)."""
    computed = seconds_between("pickup_datetime", "dropoff_datetime", wrap_days=True)
    return clean.select("id", "trip_duration", computed.cast("long").alias("computed_seconds")).filter(
        F.col("trip_duration") != F.col("computed_seconds")
    )


def band_samples(clean: DataFrame, seed: str = "0", per_band: int = BAND_SAMPLE_SIZE) -> DataFrame:
    """Up to ``per_band`` trips per four-hour band (hours on a band edge belong
    to none), chosen by the smallest MD5 of ``seed:id``, then clipped to the
    viewport."""
    banded = clean.withColumn("band", hour_band("hour_of_day", BAND_HOURS, closed="neither")).filter(
        F.col("band").isNotNull()
    )
    key = F.md5(F.concat(F.lit(seed), F.lit(":"), F.col("id").cast("string")))
    places = banded.select("band", "id", "pickup_longitude", "pickup_latitude", key.alias("_key"))
    picked = least_hashes_per_group(places, "band", "_key", "id", per_band)
    return picked.filter(within_box("pickup_longitude", "pickup_latitude", VIEWPORT)).select(
        "band", "id", "pickup_longitude", "pickup_latitude"
    )


def density_grid(clean: DataFrame, lon_col: str, lat_col: str) -> DataFrame:
    return grid_counts(
        clean, lon_col, lat_col,
        (VIEWPORT["lon_min"], VIEWPORT["lon_max"]), (VIEWPORT["lat_min"], VIEWPORT["lat_max"]), GRID_CELLS,
    ).select(F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "count")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_trips(read_trips(spark, data_dir))


# -- queries -----------------------------------------------------------------


def trips_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete raw trips, one per pickup time and place (the last in input order)."""
    return dedup_trips(read_trips(spark, data_dir)).select(*TRIP_COLUMNS)


def trip_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete trips occurring more than once, identical in every column."""
    complete = complete_trips(read_trips(spark, data_dir))
    return (
        complete.groupBy(*TRIP_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("id", "copies")
    )


def trip_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup time, dropoff time and pickup place shared by two or more complete trips."""
    complete = complete_trips(read_trips(spark, data_dir))
    return (
        complete.groupBy(*DUPLICATE_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))
        .filter(F.col("rows") > 1)
    )


def trip_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each successive cleaning rule."""
    return funnel(read_trips(spark, data_dir))


def trip_duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of deduplicated durations."""
    return numeric_summary(dedup_trips(read_trips(spark, data_dir)), "trip_duration")


def longest_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest deduplicated trip, in seconds and as days and clock time."""
    top = dedup_trips(read_trips(spark, data_dir)).agg(F.max("trip_duration").alias("seconds"))
    return top.select("seconds", format_duration("seconds").alias("text"))


def trip_duration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose stored duration disagrees with their timestamps."""
    return duration_mismatches(_clean(spark, data_dir))


def vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per vendor."""
    return _clean(spark, data_dir).groupBy("vendor_id").agg(F.count(F.lit(1)).alias("trips"))


def trip_band_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled pickups per four-hour band, clipped to the map viewport."""
    return band_samples(_clean(spark, data_dir))


def trips_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows, nulls and distinct values of every raw trip column."""
    return column_profile(read_trips(spark, data_dir).select(*TRIP_COLUMNS))


def trip_weekday_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips in seven equal-width bins of pickup weekday."""
    return equal_width_histogram(_clean(spark, data_dir), "weekday", 7)


def trip_hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips in 24 equal-width bins of pickup hour."""
    return equal_width_histogram(_clean(spark, data_dir), "hour_of_day", 24)


def pickup_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pickups per cell of the 199 x 199 city-centre grid."""
    return density_grid(_clean(spark, data_dir), "pickup_longitude", "pickup_latitude")


def dropoff_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dropoffs per cell of the same grid."""
    return density_grid(_clean(spark, data_dir), "dropoff_longitude", "dropoff_latitude")


def trip_head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean trips in input order."""
    top = first_rows(_clean(spark, data_dir), [F.col(INPUT_FILE), F.col(INPUT_ROW)], n)
    return top.select("position", "id")


def trip_weekday_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per pickup weekday and hour."""
    return _clean(spark, data_dir).groupBy("weekday", "hour_of_day").agg(F.count(F.lit(1)).alias("trips"))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips and mean duration per pickup date and vendor."""
    clean = _clean(spark, data_dir)
    return clean.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration").alias("mean_duration")
    )


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of clean trip duration."""
    return approx_quantiles(_clean(spark, data_dir), "trip_duration", DURATION_QUANTILES)


# -- the whole job -----------------------------------------------------------


def trip_cleaning_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read raw trips, clean them and write the clean table, with the rows
    left after each rule (``funnel``) and the duration audit
    (``duration_mismatches``) written beside it. Returns the clean table.

    The deduplicated trips are staged once; the clean table and the funnel
    steps after deduplication are both read from the staged table, so the
    deduplication shuffle runs once. The funnel is counted by aggregations,
    not accumulators, so task retries after a lost executor cannot inflate it.
    """
    root = output or new_work_dir(spark, "trip_cleaning")
    raw = read_trips(spark, data_dir)
    staged = table_location(root, "_staging/deduplicated")
    replace_table(dedup_trips(raw), staged)
    deduped = read_back(spark, staged)

    clean_path = table_location(root, "clean_trips")
    replace_table(apply_rules(deduped), clean_path)
    before = step_counts(raw, [("input", F.lit(True)), ("drop nulls", complete_row(raw, TRIP_COLUMNS))])
    after = step_counts(deduped, [("dedup", F.lit(True))] + rule_checks(), start=2)
    replace_table(before.unionByName(after), table_location(root, "funnel"))
    clean = read_back(spark, clean_path)
    replace_table(duration_mismatches(clean), table_location(root, "duration_mismatches"))
    return clean.select(*CLEAN_COLUMNS)


# -- frequent values ---------------------------------------------------------

# Share of all rows from which a value counts as frequent. It lies between the
# 0.18 % that may be listed and the 0.2 % that must be, so small errors don't matter.
FREQUENT_SHARE = 0.0019


def trip_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that fill a noticeable share of a raw trip column, to find
    placeholders such as coordinate 0."""
    return frequent_values(read_table(spark, data_dir, "trips"), FREQUENT_SHARE)


def csv_frequent_values(spark: SparkSession, path: str) -> DataFrame:
    """The same for a headed CSV export of trips."""
    return frequent_values(read_csv(spark, path, TRIPS), FREQUENT_SHARE)


# -- speed audit -------------------------------------------------------------

# Mean Earth radius in kilometres, and the fastest plausible city trip.
EARTH_RADIUS_KM = 6371.0
MAX_SPEED_KMH = 120.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres between two points in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def speed_outliers(clean: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH) -> DataFrame:
    """Clean trips whose straight-line distance over stored duration exceeds
    ``max_speed_kmh``; trips of zero seconds are left to the duration audit."""
    distance = haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                            F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    timed = clean.filter(F.col("trip_duration") > 0).select(
        "id", distance.alias("distance_km"), "trip_duration",
        (distance / (F.col("trip_duration") / F.lit(3600.0))).alias("speed_kmh"),
    )
    return timed.filter(F.col("speed_kmh") > max_speed_kmh)


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose implied speed is impossible for a city taxi."""
    return speed_outliers(_clean(spark, data_dir))


def cell_flows(clean: DataFrame) -> DataFrame:
    """Trips counted from pickup cell to dropoff cell of the city grid; trips
    with either end outside the grid are left out."""
    cells = (VIEWPORT["lon_min"], VIEWPORT["lon_max"]), (VIEWPORT["lat_min"], VIEWPORT["lat_max"])
    flows = clean.select(
        grid_bin(F.col("pickup_longitude"), *cells[0], GRID_CELLS).alias("from_x"),
        grid_bin(F.col("pickup_latitude"), *cells[1], GRID_CELLS).alias("from_y"),
        grid_bin(F.col("dropoff_longitude"), *cells[0], GRID_CELLS).alias("to_x"),
        grid_bin(F.col("dropoff_latitude"), *cells[1], GRID_CELLS).alias("to_y"),
    ).dropna()
    return flows.groupBy("from_x", "from_y", "to_x", "to_y").agg(F.count(F.lit(1)).alias("trips"))


def trip_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips between pickup and dropoff cells of the city grid."""
    return cell_flows(_clean(spark, data_dir))


def hourly_speeds(clean: DataFrame) -> DataFrame:
    """Trips and exact median speed per vendor and pickup hour.

    Speed is the straight-line distance over the stored duration. Trips without
    an hour, with no positive duration or with a dropoff off the globe are left
    out. Medians are found by position among the counted speeds, so no task
    holds all speeds of a vendor and hour.
    """
    distance = haversine_km(F.col("pickup_latitude"), F.col("pickup_longitude"),
                            F.col("dropoff_latitude"), F.col("dropoff_longitude"))
    on_globe = F.col("dropoff_latitude").between(-90, 90) & F.col("dropoff_longitude").between(-180, 180)
    group = ["vendor_id", "hour_of_day"]
    speeds = clean.filter(on_globe & (F.col("trip_duration") > 0) & F.col("hour_of_day").isNotNull()).select(
        *group, (distance / (F.col("trip_duration") / F.lit(3600.0))).alias("speed"))
    counts = speeds.groupBy(*group, "speed").agg(F.count(F.lit(1)).alias("n"))
    placed = running_offsets(counts.withColumn("order", F.struct(*group, "speed")), "order", "n", "before")
    totals = placed.groupBy(*group).agg(F.sum("n").alias("trips"), F.min("before").alias("start"))
    low = F.col("start") + F.floor((F.col("trips") - 1) / 2)
    high = F.col("start") + F.floor(F.col("trips") / 2)
    # The run of equal speeds that holds a middle position, or the two that do.
    middle = (F.col("before") <= high) & (F.col("before") + F.col("n") > low)
    return placed.join(totals, group).filter(middle).groupBy(*group, "trips").agg(F.avg("speed").alias("median_speed_kmh"))


def vendor_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median speed of clean trips per vendor and hour, to spot traffic patterns
    and faulty meters."""
    return hourly_speeds(_clean(spark, data_dir))
