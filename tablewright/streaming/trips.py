"""Trip cleaning kept current as export files arrive.

Raw trips stream in with their input position (file path, row in file).
Incomplete rows are dropped, and every micro-batch is merged into a table with
one row per pickup time and place: the one with the greatest input position, so
a later row replaces an earlier one even across batches and whatever order the
files land in. Reading applies the remaining cleaning rules, which gives the
same table as the batch cleaning job over all files so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.trips import CLEAN_COLUMNS, DEDUP_KEY, TRIP_COLUMNS, apply_rules, complete_trips
from tablewright.sources.schemas import TRIPS
from tablewright.sources.tables import INPUT_FILE, INPUT_ROW, with_input_position
from tablewright.streaming.common import job_folder, merge_batch, read_merged, run_to_end, start, stream_files, table_files

_PAYLOAD = [c for c in TRIP_COLUMNS if c not in DEDUP_KEY]


def last_per_pickup(trips: DataFrame) -> DataFrame:
    """Per pickup time and place, the complete row latest in input order."""
    values = [INPUT_FILE, INPUT_ROW, *_PAYLOAD]
    last = complete_trips(trips).groupBy(*DEDUP_KEY).agg(F.max(F.struct(*values)).alias("last"))
    return last.select(*DEDUP_KEY, *[F.col("last")[c].alias(c) for c in values])


def start_trip_stream_cleaning(
    spark: SparkSession,
    source_folder: str,
    table_dir: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    raw = with_input_position(stream_files(spark, source_folder, TRIPS, glob, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, DEDUP_KEY, last_per_pickup)

    return start(raw, handle, checkpoint, available_now=available_now)


def read_clean_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean trip table as of the batches written so far."""
    table = read_merged(spark, table_dir)
    if table is None:
        empty = spark.createDataFrame([], TRIPS)
        return apply_rules(empty.select("*", F.lit("").alias(INPUT_FILE), F.lit(0).cast("long").alias(INPUT_ROW))
                           ).select(*CLEAN_COLUMNS)
    return apply_rules(table.select(*TRIP_COLUMNS, INPUT_FILE, INPUT_ROW)).select(*CLEAN_COLUMNS)


def trip_stream_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream over the trip table's files (resuming from its
    saved progress) and return the clean table."""
    folder = job_folder(spark, "trip_stream_cleaning", data_dir)
    query = start_trip_stream_cleaning(spark, table_files(data_dir, "trips"), f"{folder}/table", f"{folder}/checkpoint")
    run_to_end(query)
    return read_clean_trips(spark, f"{folder}/table")
