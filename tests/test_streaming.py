"""Incremental jobs give the batch result whatever the batching, after a
stop and restart, and when a file is delivered twice."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.plans import bars, credit, trips
from tablewright.sources.schemas import BAR_TRANSACTIONS, CREDIT_REPORTS, TRIPS
from tablewright.sources.tables import with_input_position
from tablewright.streaming import common
from tablewright.streaming import reports as report_stream
from tablewright.streaming import sales as sales_stream
from tablewright.streaming import trips as trip_stream
from tablewright.streaming.common import merge_batch, read_merged
from tests.compare import rows_of


def slices(source: str, parts: int):
    """``source`` as ``parts`` consecutive slices."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def same_rows(a, b) -> None:
    cols = list(a.columns)
    got, want = rows_of(a.toPandas(), cols), rows_of(b.select(*cols).toPandas(), cols)
    assert got == want, (sum(got.values()), sum(want.values()))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tw-stream-")


def test_latest_report_upsert_survives_restart_and_repeats(spark, sf_mid, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(sf_mid, "credit_reports.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half // 2), os.path.join(landing, "reports-000.parquet"))
    pq.write_table(table.slice(half // 2, half - half // 2), os.path.join(landing, "reports-001.parquet"))
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")

    def run():
        q = report_stream.start_latest_report_upsert(spark, landing, out, ck, glob="reports-*.parquet",
                                                     files_per_batch=1)
        q.awaitTermination()

    run()
    pq.write_table(table.slice(half, table.num_rows - half), os.path.join(landing, "reports-002.parquet"))
    # The first file lands again under a new name.
    pq.write_table(table.slice(0, half // 2), os.path.join(landing, "reports-003.parquet"))
    run()
    batch = credit.latest_reports(credit.parse_reports(spark.read.schema(CREDIT_REPORTS).parquet(
        os.path.join(sf_mid, "credit_reports.parquet"))))
    same_rows(report_stream.read_latest_reports(spark, out), batch.select(*report_stream.LATEST_COLUMNS))


def largest(df):
    return df.groupBy("key").agg(F.max("value").alias("value"))


def merged(spark, folder, rows, batch_id):
    merge_batch(spark.createDataFrame(rows, "key long, value long"), batch_id, folder, ["key"], largest, buckets=3)
    found = read_merged(spark, folder).collect()
    assert len(found) == len({row.key for row in found})
    return {row.key: row.value for row in found}


def test_merged_table_has_one_row_per_key_and_survives_a_replay(spark, scratch):
    table = f"{scratch}/table"
    assert merged(spark, table, [(key, 1) for key in range(20)], 0) == dict.fromkeys(range(20), 1)
    expected = dict.fromkeys(range(20), 1) | {3: 5, 20: 2}
    again = [(3, 5), (3, 4), (20, 2), (4, 0)]
    assert merged(spark, table, again, 1) == expected
    # A batch that stops half-way may leave a part without its rows; its replay brings them back.
    part = read_merged(spark, table).filter("key = 3").first().bucket
    spark.createDataFrame([], "key long, value long").write.mode("overwrite").parquet(f"{table}/buckets=3/bucket={part}")
    assert merged(spark, table, again, 1) == expected
    assert merged(spark, table, [], 2) == expected


def test_a_small_batch_rewrites_a_small_part_of_a_large_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "BUCKET_ROWS", 20)
    table = f"{scratch}/table"

    def files():
        return {path: path.stat().st_mtime_ns for path in Path(table).rglob("*.parquet")}

    expected = dict.fromkeys(range(50), 1)
    assert merged(spark, table, list(expected.items()), 0) == expected
    more = dict.fromkeys(range(40, 700), 2)
    expected |= more
    assert merged(spark, table, list(more.items()), 1) == expected
    # The table has grown. A replay of the batch that made it grow changes nothing.
    assert merged(spark, table, list(more.items()), 1) == expected
    before = files()
    assert len(before) > 50
    assert merged(spark, table, [(5, 9)], 2) == expected | {5: 9}
    after = files()
    assert len(after.items() - before.items()) == 1 and len(before.items() - after.items()) == 1


def test_sales_load_and_usage_match_batch(spark, sf_mid, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    parts = slices(os.path.join(sf_mid, "bar_transactions.parquet"), 4)
    paths = [os.path.join(landing, f"feed-{i:03d}.parquet") for i in range(len(parts))]
    root, ck = os.path.join(scratch, "tables"), os.path.join(scratch, "ck")
    inventory, lookups = bars.read_inventory(spark, sf_mid), bars.read_lookups(spark, sf_mid)
    # Two files land, the job runs and stops; two more land and it resumes.
    for phase in ((0, 1), (2, 3)):
        for i in phase:
            pq.write_table(parts[i], paths[i])
        q = sales_stream.start_sales_load(spark, landing, root, ck, glob="feed-*.parquet", files_per_batch=1,
                                          usage_from=(lookups, inventory))
        q.awaitTermination()
    feed = spark.read.schema(BAR_TRANSACTIONS).parquet(*paths)
    expected_sales = bars.parsed_lines(feed).select(
        "bar", "row_index", F.col("sale_time").alias("datetime"), "drink", "price")
    same_rows(sales_stream.read_sales(spark, root), expected_sales)
    same_rows(sales_stream.read_usage(spark, root, inventory), bars.build_glass_usage(feed, lookups, inventory))


def test_trip_stream_cleaning_matches_batch(spark, sf_mid, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table = pq.read_table(os.path.join(sf_mid, "trips.parquet"))
    size = -(-table.num_rows // 3)
    out, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    # Files land out of path order: the last slice first.
    for i in (2, 0, 1):
        pq.write_table(table.slice(i * size, size), os.path.join(landing, f"trips-{i:03d}.parquet"))
        q = trip_stream.start_trip_stream_cleaning(spark, landing, out, ck, glob="trips-*.parquet")
        q.awaitTermination()
    raw = with_input_position(spark.read.schema(TRIPS).parquet(os.path.join(landing, "trips-*.parquet")))
    same_rows(trip_stream.read_clean_trips(spark, out), trips.clean_trips(raw).select(*trips.CLEAN_COLUMNS))


STREAM_CASES = [
    ("latest_report_upsert", report_stream.latest_report_upsert, "credit", "LATEST_REPORT_PER_ACCOUNT"),
    ("sales_incremental_load", sales_stream.sales_incremental_load, "bars", "SALES_INCREMENTAL_LOAD"),
    ("glass_usage_streaming", sales_stream.glass_usage_streaming, "bars", "GLASS_USAGE_VS_STOCK"),
    ("trip_stream_cleaning", trip_stream.trip_stream_cleaning, "trips", "CLEAN_TRIPS"),
]


@pytest.mark.parametrize("name,query,module,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_on_odd_rows_match_reference_sql(spark, odd_dir, name, query, module, sql):
    from tablewright.plans import bars_sql, credit_sql, trips_sql
    from tests.compare import assert_same

    statements = {"credit": credit_sql, "bars": bars_sql, "trips": trips_sql}[module]
    assert_same(query(spark, odd_dir), odd_dir, getattr(statements, sql))


@pytest.mark.parametrize("name,query,module,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_streams_read_tables_stored_as_folders(spark, sf_small, scratch, name, query, module, sql):
    for table in ("credit_reports", "bar_transactions", "bar_inventory", "drink_lookup", "trips"):
        os.makedirs(os.path.join(scratch, f"{table}.parquet"))
        for i, part in enumerate(slices(os.path.join(sf_small, f"{table}.parquet"), 2)):
            pq.write_table(part, os.path.join(scratch, f"{table}.parquet", f"part-{i:05d}.parquet"))
    got, want = query(spark, scratch), query(spark, sf_small)
    assert want.count() > 0
    same_rows(got, want)


def test_line_sent_again_with_another_date_is_not_loaded_twice(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "tables")
    # Made-up feed lines: the same line twice, a day apart, at a bar whose name looks like a number.
    for day in ("06", "07"):
        line = spark.createDataFrame([("007", 5, f"2025-01-{day} 10:00:00", "Harbor Mule", 9.5)], "bar string, row_index long, datetime string, drink string, price double")
        line.withColumn("received_at", F.lit(f"2025-01-{day} 10:05:00").cast("timestamp_ntz")).write.mode("append").parquet(landing)
        sales_stream.start_sales_load(spark, landing, root, os.path.join(scratch, "ck")).awaitTermination()
    assert [(r.bar, r.row_index, str(r.datetime)) for r in sales_stream.read_sales(spark, root).collect()] == [("007", 5, "2025-01-06 10:00:00")]


def test_lines_take_their_values_from_the_first_readable_copy(spark, scratch):
    # Made-up copies that disagree: (row, time, price, arrival minute).
    copies = [
        (0, "2025-01-06 10:00:00", None, 1), (0, "2025-01-06 10:00:00", 9.5, 2),  # the first price stays unknown
        (1, None, 4.0, 1), (1, "2025-01-06 11:00:00", 5.0, 3), (1, "2025-01-06 12:00:00", 6.0, 4),  # the second copy counts
        (2, "not a time", 7.0, 1), (2, None, 8.0, 2),  # no copy can be read
        (3, "2025-01-06 13:00:00", 3.0, 2), (3, "", 2.0, 1),
    ]
    rows = [("made-up bar", row, time, "Harbor Mule", price, f"2025-01-06 15:0{minute}:00") for row, time, price, minute in copies]
    feed = spark.createDataFrame(rows, "bar string, row_index long, datetime string, drink string, price double, received_at string")
    feed = feed.withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    found = {row.row_index: row for row in bars.feed_lines(feed).collect()}
    expected = {0: ("10", None, 9.5), 1: ("11", 5.0, 5.0), 2: (None, 7.0, 7.0), 3: ("13", 3.0, 3.0)}
    assert {i: (row.sale_time and f"{row.sale_time.hour}", row.price, row.known_price) for i, row in found.items()} == expected
    assert {row.received_at.minute for row in found.values()} == {1}

    # The same from a stream, each arrival minute in a batch of its own.
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "tables")
    for minute in (1, 2, 3, 4):
        feed.filter(F.minute("received_at") == minute).coalesce(1).write.mode("append").parquet(landing)
        sales_stream.start_sales_load(spark, landing, root, os.path.join(scratch, "ck")).awaitTermination()
    loaded = {row.row_index: (f"{row.datetime.hour}", row.price) for row in sales_stream.read_sales(spark, root).collect()}
    assert loaded == {i: want[:2] for i, want in expected.items() if want[0]}


def test_a_batch_opens_only_the_blocks_it_touches(spark, scratch):
    lines = spark.range(10).select(
        F.lit("bar").alias("bar"), F.col("id").alias("row_index"), F.lit("2025-01-06").cast("timestamp_ntz").alias("datetime"),
        F.lit("drink").alias("drink"), F.lit(1.0).alias("price"), F.lit(0).cast("long").alias("load_batch"), F.col("id").alias("line_block"))
    table = os.path.join(scratch, "sales")
    assert sales_stream.sales_in_blocks_of(lines, table) is None
    lines.write.partitionBy("line_block").parquet(table)
    near = sales_stream.sales_in_blocks_of(lines.filter("line_block in (3, 7)").union(lines.limit(1).withColumn("line_block", F.lit(99))), table)
    assert sorted(row.line_block for row in near.collect()) in ([3, 7], [0, 3, 7])
    assert {path.split("line_block=")[1].split("/")[0] for path in near.inputFiles()} <= {"0", "3", "7"}
    assert sales_stream.sales_in_blocks_of(lines.limit(0), table) is None
