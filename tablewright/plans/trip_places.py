"""Where taxi trips crowd together, and which of them could share a cab."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.trips import EARTH_RADIUS_KM, MAX_PASSENGERS, clean_trips, haversine_km, read_trips
from tablewright.plans.trips_sql import _CLEAN
from tablewright.session import new_work_dir
from tablewright.sources.warehouse import stored

# -- taxi stands -----------------------------------------------------------------

# Thousandths of a degree are the cells; a crowded one holds so many pickups, and
# so large a share of all. At most 2,000 cells can hold a 2,000th of all pickups.
CROWD = 10
CROWD_SHARE = 2_000

TAXI_STANDS = "WITH RECURSIVE " + _CLEAN + """,
cells AS (
  SELECT CAST(floor(round(pickup_longitude * 1000000) / 1000) AS BIGINT) AS x, CAST(floor(round(pickup_latitude * 1000000) / 1000) AS BIGINT) AS y,
         count(*) AS n, sum(pickup_longitude) AS lon, sum(pickup_latitude) AS lat
  FROM clean GROUP BY ALL
),
crowded AS (SELECT * FROM cells WHERE n >= 10 AND n * 2000 >= (SELECT sum(n) FROM cells)),
reach AS (
  SELECT x, y, x AS to_x, y AS to_y FROM crowded
  UNION
  SELECT r.x, r.y, c.x, c.y FROM reach r JOIN crowded c ON abs(c.x - r.to_x) <= 1 AND abs(c.y - r.to_y) <= 1
),
member AS (SELECT to_x AS x, to_y AS y, min((reach.x, reach.y)) AS stand FROM reach GROUP BY ALL)
SELECT row_number() OVER (ORDER BY sum(n) DESC, stand) AS stand, count(*) AS cells, CAST(sum(n) AS BIGINT) AS trips,
       sum(lon) / sum(n) AS longitude, sum(lat) / sum(n) AS latitude
FROM crowded JOIN member USING (x, y) GROUP BY member.stand"""


def connected_cells(cells: Iterable[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """For each cell the first cell of its group, where cells that touch at a
    side or corner belong together."""
    left, first_of = set(cells), {}
    for start in sorted(left):
        if start in first_of:
            continue
        first_of[start], edge = start, [start]
        while edge:
            x, y = edge.pop()
            for near in ((x + dx, y + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)):
                if near in left and near not in first_of:
                    first_of[near] = start
                    edge.append(near)
    return first_of


def build_taxi_stands(cells: DataFrame) -> DataFrame:
    """Stands from pickups per cell (x, y, n, lon, lat), the last two being sums
    of coordinates. Numbered by falling trips, ties by their first cell."""
    spark = cells.sparkSession
    total = cells.agg(F.sum("n")).first()[0] or 0
    crowded = cells.filter((F.col("n") >= CROWD) & (F.col("n") * CROWD_SHARE >= total))
    # At most CROWD_SHARE cells, however many trips there are.
    stands: dict[tuple[int, int], list] = {}
    rows = {(row.x, row.y): row for row in crowded.collect()}
    for cell, first in connected_cells(rows).items():
        stands.setdefault(first, []).append(rows[cell])
    found = [(first, len(own), *[sum(row[name] for row in own) for name in ("n", "lon", "lat")]) for first, own in stands.items()]
    found.sort(key=lambda stand: (-stand[2], stand[0]))
    numbered = [(i, cells_, n, lon / n, lat / n) for i, (_, cells_, n, lon, lat) in enumerate(found, 1)]
    return spark.createDataFrame(numbered, "stand long, cells long, trips long, longitude double, latitude double")


def taxi_stands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected places where pickups crowd together, anywhere in the service area."""

    def cell(coordinate: str) -> Column:
        return F.floor(F.round(F.col(coordinate) * 1_000_000) / 1_000).cast("long")

    clean = clean_trips(read_trips(spark, data_dir))
    cells = clean.groupBy(cell("pickup_longitude").alias("x"), cell("pickup_latitude").alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pickup_longitude").alias("lon"), F.sum("pickup_latitude").alias("lat"))
    return build_taxi_stands(stored(cells, new_work_dir(spark, "pickup_cells")))


# -- shared rides ----------------------------------------------------------------

SHARE_MINUTES = 5
SHARE_KM = 1.0
# Cells are so many times as wide as the distance, or time, that pairs may lie apart.
CELL_WIDTHS = 3
# Trips of one cell that a task compares with others.
CELL_TRIPS = 20_000

SHAREABLE_TRIPS = "WITH " + _CLEAN + """,
places AS (
  SELECT id, pickup_datetime AS t, passenger_count AS p, radians(pickup_latitude) AS a1, radians(pickup_longitude) AS o1,
         radians(dropoff_latitude) AS a2, radians(dropoff_longitude) AS o2
  FROM clean WHERE pickup_datetime IS NOT NULL AND dropoff_latitude BETWEEN -90 AND 90 AND dropoff_longitude BETWEEN -180 AND 180
)
SELECT a.id AS id_a, b.id AS id_b, abs(date_diff('second', a.t, b.t)) AS seconds_apart
FROM places a JOIN places b ON a.id < b.id AND b.t BETWEEN a.t - INTERVAL 5 MINUTE AND a.t + INTERVAL 5 MINUTE
WHERE a.p + b.p <= 6
  AND 12742 * asin(sqrt(sin((b.a1 - a.a1) / 2) ** 2 + cos(a.a1) * cos(b.a1) * sin((b.o1 - a.o1) / 2) ** 2)) <= 1
  AND 12742 * asin(least(1, sqrt(sin((b.a2 - a.a2) / 2) ** 2 + cos(a.a2) * cos(b.a2) * sin((b.o2 - a.o2) / 2) ** 2))) <= 1"""


def shareable_pairs(clean: DataFrame, minutes: int = SHARE_MINUTES, km: float = SHARE_KM) -> DataFrame:
    """Pairs of trips close in pickup time, pickup place and dropoff place whose
    passengers fit one cab.

    Trips are put into cells of time and of both places, the latter by two of
    the three coordinates that a point has inside the globe, in which close
    points are close everywhere on Earth. The later trip of a pair is also put
    into the neighbouring cells that it is near enough to, so each pair meets in
    exactly one cell. The trips of a busy cell are spread over several tasks.
    """
    on_globe = F.col("dropoff_latitude").between(-90, 90) & F.col("dropoff_longitude").between(-180, 180)
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("pickup_datetime"))
    trips = clean.filter(F.col("pickup_datetime").isNotNull() & F.col("id").isNotNull() & on_globe).select(
        "id", seconds.alias("at"), F.col("passenger_count").alias("people"), F.col("pickup_latitude").alias("lat1"),
        F.col("pickup_longitude").alias("lon1"), F.col("dropoff_latitude").alias("lat2"), F.col("dropoff_longitude").alias("lon2"))
    axes = {"slot": (F.col("at").cast("double"), minutes * 60.0)}
    for end in ("1", "2"):
        lat, lon = F.radians(f"lat{end}"), F.radians(f"lon{end}")
        axes[f"x{end}"] = (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, km)
        axes[f"z{end}"] = (F.sin(lat) * EARTH_RADIUS_KM, km)
    cell = list(axes)

    def at(value: Column, reach: float) -> Column:
        return F.floor(value / (reach * CELL_WIDTHS)).cast("long")

    # A little more than the reach, for rounding.
    own = trips.select("*", *[at(value, reach).alias(name) for name, (value, reach) in axes.items()])
    near = trips
    for name, (value, reach) in axes.items():
        last = value if name == "slot" else value + reach * 1.001
        near = near.withColumn(name, F.explode(F.sequence(at(value - reach * 1.001, reach), at(last, reach))))
    parts = own.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / F.lit(CELL_TRIPS)).cast("int").alias("parts"))
    earlier = own.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).drop("parts")
    later = near.join(parts, cell).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    a, b = earlier.alias("a"), later.alias("b")
    apart = F.col("b.at") - F.col("a.at")
    in_order = ((apart > 0) & (apart <= minutes * 60)) | ((apart == 0) & (F.col("a.id") < F.col("b.id")))
    close = [haversine_km(*[F.col(f"{trip}.{name}{end}") for trip in "ab" for name in ("lat", "lon")]) <= km for end in ("1", "2")]
    fits = F.col("a.people") + F.col("b.people") <= MAX_PASSENGERS
    same_cell = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*cell, "part")]
    condition = in_order & fits & close[0] & close[1]
    for part in same_cell:
        condition = condition & part
    return a.join(b, condition).filter("a.id <> b.id").select(
        F.least("a.id", "b.id").alias("id_a"), F.greatest("a.id", "b.id").alias("id_b"), apart.cast("long").alias("seconds_apart"))


def shareable_trips(spark: SparkSession, data_dir: str, minutes: int = SHARE_MINUTES, km: float = SHARE_KM) -> DataFrame:
    """Pairs of trips that one cab could have served together."""
    clean = stored(clean_trips(read_trips(spark, data_dir)), new_work_dir(spark, "clean_trips"))
    return shareable_pairs(clean, minutes, km)
