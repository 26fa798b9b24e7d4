"""Reference SQL (DuckDB dialect) for the trip reports.

Each constant states what the matching query in ``trips`` returns, over a
view ``trips``. Input order is the scan order of the view
(``row_number() OVER ()``), which for one Parquet file is file order.
"""

_TRIP_TYPES = (
    ("id", "string"), ("vendor_id", "bigint"), ("pickup_datetime", "string"), ("dropoff_datetime", "string"),
    ("passenger_count", "bigint"), ("pickup_longitude", "double"), ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"), ("dropoff_latitude", "double"), ("store_and_fwd_flag", "string"),
    ("trip_duration", "bigint"),
)

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if t == "double" else "") for c, t in _TRIP_TYPES
)

_CLEAN = r"""
raw AS (SELECT *, row_number() OVER () AS pos FROM trips),
complete AS (SELECT * FROM raw WHERE """ + _COMPLETE + r"""),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pickup_datetime, pickup_longitude, pickup_latitude ORDER BY pos DESC) AS rn
    FROM complete) WHERE rn = 1
),
kept AS (
  SELECT * REPLACE (CASE WHEN passenger_count = 0 THEN 1 ELSE passenger_count END AS passenger_count) FROM dedup
  WHERE (CASE WHEN passenger_count = 0 THEN 1 ELSE passenger_count END) <= 6
    AND trip_duration < 172800
    AND pickup_latitude BETWEEN 40.49 AND 40.92
    AND pickup_longitude BETWEEN -74.27 AND -73.68
),
typed AS (
  SELECT TRY_CAST(CASE WHEN starts_with(id, 'id') THEN substr(id, 3) ELSE id END AS BIGINT) AS id,
         vendor_id,
         CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
         CASE WHEN regexp_full_match(dropoff_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime,
         passenger_count, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
         CAST(CASE store_and_fwd_flag WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS INTEGER) AS store_and_fwd_flag,
         trip_duration, pos
  FROM kept
),
clean AS (
  SELECT *, CAST(isodow(pickup_datetime) - 1 AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day
  FROM typed
)"""

_WITH = "WITH " + _CLEAN + "\n"

CLEAN_TRIPS = _WITH + """
SELECT id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude, pickup_latitude,
       dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration, weekday, hour_of_day
FROM clean"""

TRIPS_DEDUP = _WITH + "SELECT * EXCLUDE (pos) FROM dedup"

TRIP_DUPLICATE_ROWS = _WITH + """
SELECT id, count(*) AS copies FROM complete GROUP BY ALL EXCLUDE (pos) HAVING count(*) > 1""".replace(
    "GROUP BY ALL EXCLUDE (pos)", "GROUP BY " + ", ".join(c for c, _ in _TRIP_TYPES)
)

TRIP_DUPLICATE_KEYS = _WITH + """
SELECT pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids
FROM complete GROUP BY ALL HAVING count(*) > 1"""

TRIP_FILTER_FUNNEL = _WITH + """,
d AS (SELECT * REPLACE (CASE WHEN passenger_count = 0 THEN 1 ELSE passenger_count END AS passenger_count) FROM dedup),
p AS (SELECT * FROM d WHERE passenger_count <= 6),
du AS (SELECT * FROM p WHERE trip_duration < 172800),
la AS (SELECT * FROM du WHERE pickup_latitude BETWEEN 40.49 AND 40.92),
lo AS (SELECT * FROM la WHERE pickup_longitude BETWEEN -74.27 AND -73.68)
SELECT 0 AS step, 'input' AS rule, (SELECT count(*) FROM raw) AS rows
UNION ALL SELECT 1, 'drop nulls', (SELECT count(*) FROM complete)
UNION ALL SELECT 2, 'dedup', (SELECT count(*) FROM dedup)
UNION ALL SELECT 3, 'passengers', (SELECT count(*) FROM p)
UNION ALL SELECT 4, 'duration', (SELECT count(*) FROM du)
UNION ALL SELECT 5, 'latitude', (SELECT count(*) FROM la)
UNION ALL SELECT 6, 'longitude', (SELECT count(*) FROM lo)""".replace(
    "SELECT 0 AS step", "SELECT CAST(0 AS INTEGER) AS step"
)

TRIP_DURATION_SUMMARY = _WITH + """
SELECT 'count' AS statistic, CAST(count(trip_duration) AS DOUBLE) AS value FROM dedup
UNION ALL SELECT 'mean', avg(trip_duration) FROM dedup
UNION ALL SELECT 'std', stddev_samp(trip_duration) FROM dedup
UNION ALL SELECT 'min', CAST(min(trip_duration) AS DOUBLE) FROM dedup
UNION ALL SELECT '25%', quantile_cont(trip_duration, 0.25) FROM dedup
UNION ALL SELECT '50%', quantile_cont(trip_duration, 0.5) FROM dedup
UNION ALL SELECT '75%', quantile_cont(trip_duration, 0.75) FROM dedup
UNION ALL SELECT 'max', CAST(max(trip_duration) AS DOUBLE) FROM dedup"""

LONGEST_TRIP = _WITH + """,
m AS (SELECT max(trip_duration) AS seconds FROM dedup),
parts AS (SELECT seconds, CAST(floor(seconds / 86400) AS BIGINT) AS d, seconds - 86400 * floor(seconds / 86400) AS r FROM m)
SELECT seconds,
       CASE WHEN d = 0 THEN '' WHEN abs(d) = 1 THEN CAST(d AS VARCHAR) || ' day, ' ELSE CAST(d AS VARCHAR) || ' days, ' END
       || printf('%d:%02d:%02d', CAST(floor(r / 3600) AS BIGINT), CAST(floor((r % 3600) / 60) AS BIGINT), CAST(r % 60 AS BIGINT)) AS text
FROM parts"""

TRIP_DURATION_MISMATCHES = _WITH + """
SELECT id, trip_duration, computed_seconds FROM (
  SELECT id, trip_duration,
         CAST(((date_diff('second', pickup_datetime, dropoff_datetime) % 86400) + 86400) % 86400 AS BIGINT) AS computed_seconds
  FROM clean)
WHERE trip_duration <> computed_seconds"""

VENDOR_COUNTS = _WITH + "SELECT vendor_id, count(*) AS trips FROM clean GROUP BY ALL"

TRIP_BAND_SAMPLES = _WITH + """
SELECT band, id, pickup_longitude, pickup_latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY band ORDER BY md5('0:' || CAST(id AS VARCHAR)), id) AS rk FROM (
    SELECT CAST(floor(hour_of_day / 4) AS INTEGER) AS band, id, pickup_longitude, pickup_latitude
    FROM clean WHERE hour_of_day % 4 <> 0))
WHERE rk <= 10000 AND pickup_longitude BETWEEN -74.025 AND -73.92 AND pickup_latitude BETWEEN 40.7 AND 40.82"""

TRIPS_PROFILE = "WITH " + _CLEAN + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"count(*) AS rows, "
    + (f"CAST(count_if({c} IS NULL OR isnan({c})) AS BIGINT) AS nulls, "
       f"count(DISTINCT CASE WHEN NOT isnan({c}) THEN {c} END) AS distinct_values FROM raw"
       if t == "double" else
       f"CAST(count_if({c} IS NULL) AS BIGINT) AS nulls, count(DISTINCT {c}) AS distinct_values FROM raw")
    for i, (c, t) in enumerate(_TRIP_TYPES)
)


def _histogram(col: str, bins: int) -> str:
    return _WITH + f""",
v AS (SELECT CAST({col} AS DOUBLE) AS v FROM clean WHERE {col} IS NOT NULL),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM v),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi, n FROM b0),
spine AS (SELECT unnest(range(0, CASE WHEN n > 0 THEN {bins} ELSE 0 END)) AS i FROM b)
SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / {bins}.0) AS bin_lo,
       CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}.0) END AS bin_hi,
       (SELECT count(*) FROM v WHERE v >= lo + i * ((hi - lo) / {bins}.0)
          AND (v < lo + (i + 1) * ((hi - lo) / {bins}.0) OR (i = {bins - 1} AND v <= hi))) AS count
FROM spine, b"""


TRIP_WEEKDAY_HISTOGRAM = _histogram("weekday", 7)
TRIP_HOUR_HISTOGRAM = _histogram("hour_of_day", 24)


def _grid(lon: str, lat: str) -> str:
    x0, x1, y0, y1 = "CAST(-74.025 AS DOUBLE)", "CAST(-73.92 AS DOUBLE)", "CAST(40.7 AS DOUBLE)", "CAST(40.82 AS DOUBLE)"
    return _WITH + f"""
SELECT CAST(least(floor(({lon} - {x0}) / (({x1} - {x0}) / 199)), 198) AS INTEGER) AS x_bin,
       CAST(least(floor(({lat} - {y0}) / (({y1} - {y0}) / 199)), 198) AS INTEGER) AS y_bin,
       count(*) AS count
FROM clean
WHERE {lon} BETWEEN {x0} AND {x1} AND {lat} BETWEEN {y0} AND {y1}
GROUP BY ALL"""


PICKUP_DENSITY_GRID = _grid("pickup_longitude", "pickup_latitude")
DROPOFF_DENSITY_GRID = _grid("dropoff_longitude", "dropoff_latitude")

TRIP_HEAD_ROWS = _WITH + """
SELECT CAST(row_number() OVER (ORDER BY pos) AS INTEGER) AS position, id FROM (SELECT id, pos FROM clean ORDER BY pos LIMIT 5)"""

TRIP_WEEKDAY_HOUR_COUNTS = _WITH + "SELECT weekday, hour_of_day, count(*) AS trips FROM clean GROUP BY ALL"

DAILY_TRIP_COUNTS = _WITH + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, vendor_id, count(*) AS trips, avg(trip_duration) AS mean_duration
FROM clean GROUP BY ALL"""

TRIP_SPEED_OUTLIERS = _WITH + """,
timed AS (
  SELECT id, trip_duration,
         2 * 6371.0 * asin(sqrt(pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
           * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2))) AS distance_km
  FROM clean WHERE trip_duration > 0
)
SELECT id, distance_km, trip_duration, distance_km / (trip_duration / 3600.0) AS speed_kmh
FROM timed WHERE distance_km / (trip_duration / 3600.0) > 120.0"""


VENDOR_HOURLY_SPEED = _WITH + """
SELECT vendor_id, hour_of_day, count(*) AS trips, median(distance_km / (trip_duration / 3600.0)) AS median_speed_kmh
FROM (
  SELECT vendor_id, hour_of_day, trip_duration,
         2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
           + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
           * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2)))) AS distance_km
  FROM clean
  WHERE trip_duration > 0 AND hour_of_day IS NOT NULL
    AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180)
GROUP BY vendor_id, hour_of_day"""


def _cell(col: str, lo: str, hi: str) -> str:
    lo, hi = f"CAST({lo} AS DOUBLE)", f"CAST({hi} AS DOUBLE)"
    return (f"CASE WHEN {col} BETWEEN {lo} AND {hi} "
            f"THEN CAST(least(floor(({col} - {lo}) / (({hi} - {lo}) / 199)), 198) AS INTEGER) END")


TRIP_CELL_FLOWS = _WITH + """
SELECT from_x, from_y, to_x, to_y, count(*) AS trips FROM (
  SELECT """ + _cell("pickup_longitude", "-74.025", "-73.92") + """ AS from_x,
         """ + _cell("pickup_latitude", "40.7", "40.82") + """ AS from_y,
         """ + _cell("dropoff_longitude", "-74.025", "-73.92") + """ AS to_x,
         """ + _cell("dropoff_latitude", "40.7", "40.82") + """ AS to_y
  FROM clean)
WHERE from_x IS NOT NULL AND from_y IS NOT NULL AND to_x IS NOT NULL AND to_y IS NOT NULL
GROUP BY ALL"""
