"""Shared pieces of the incremental jobs.

Every stream reads Parquet files from a landing folder with a declared
schema, keeps its progress in a checkpoint folder, and writes each
micro-batch so that a replay changes nothing (Spark replays the last
uncommitted batch on restart). Logs of new rows get one folder per batch,
which a replay overwrites. Tables with one row per key are merged bucket by
bucket, from rows that were completely written elsewhere before.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright.session import work_dir_for
from tablewright.sources.warehouse import read_back, read_if_present, replace_table, stored

# Buckets of a new keyed table. A batch rewrites the buckets that its keys fall
# into, so their number grows with the table.
KEY_BUCKETS = 32
# Mean rows of a bucket beyond which the table gets at least twice as many.
BUCKET_ROWS = 200_000


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``folder`` (or of a pattern such as
    ``table_files`` gives) whose names match ``glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_files(data_dir: str, name: str) -> str:
    """Where to stream table ``name`` from, be it one file or a folder of part
    files. It is a pattern because a stream takes any plain path for a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of that batch."""
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def _bucket_count(spark: SparkSession, table_dir: str) -> int | None:
    """How many buckets the table has. Each growth adds a row to this record."""
    known = read_if_present(spark, f"{table_dir.rstrip('/')}_merge/sizes", "buckets int")
    return known and known.agg(F.max("buckets")).first()[0]


def _bucket_folder(table_dir: str, buckets: int) -> str:
    return f"{table_dir.rstrip('/')}/buckets={buckets}"


def read_merged(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table that ``merge_batch`` keeps at ``table_dir``, or None while it is empty."""
    buckets = _bucket_count(spark, table_dir)
    return buckets and read_if_present(spark, _bucket_folder(table_dir, buckets), schema)


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    keys: Sequence[str],
    pick: Callable[[DataFrame], DataFrame],
    buckets: int = KEY_BUCKETS,
) -> None:
    """Merge one micro-batch into the table at ``table_dir``, which holds one
    row per ``keys``, rewriting only the buckets that the batch touches.

    ``pick`` reduces rows to the one to keep per key and returns the columns it
    was given. The merged rows are written to a folder of their own first and
    then replace the old ones. If that is interrupted, the replayed batch
    replaces them again from there.

    The table starts with ``buckets`` buckets. When those touched are too full,
    the whole table moves to a folder with more of them, which readers use once
    it is complete.
    """
    spark, work = batch.sparkSession, f"{table_dir.rstrip('/')}_merge"
    before = _bucket_count(spark, table_dir)
    ready = read_if_present(spark, f"{work}/ready", "batch_id long, buckets int")
    done = ready and ready.filter(F.col("batch_id") == batch_id).first()
    if done:
        buckets = done.buckets
    else:
        buckets = before or buckets

        def in_buckets(rows: DataFrame) -> DataFrame:
            return rows.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))

        fresh = stored(in_buckets(pick(batch)), f"{work}/batch")
        touched = [row.bucket for row in fresh.select("bucket").distinct().collect()]  # at most ``buckets``
        current = read_merged(spark, table_dir, fresh.schema)
        old = None if current is None else current.filter(F.col("bucket").isin(touched))
        merged = stored(in_buckets(pick((fresh if old is None else fresh.unionByName(old)).drop("bucket"))), f"{work}/merged")
        fullness = merged.count() / (BUCKET_ROWS * max(1, len(touched)))
        if fullness > 1:
            buckets *= 2 ** math.ceil(math.log2(2 * fullness))
            whole = fresh if current is None else fresh.unionByName(current)
            replace_table(in_buckets(pick(whole.drop("bucket"))), f"{work}/merged")
        replace_table(spark.createDataFrame([(batch_id, buckets)], "batch_id long, buckets int"), f"{work}/ready")
    merged = read_back(spark, f"{work}/merged").repartition("bucket")
    folder = _bucket_folder(table_dir, buckets)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder)
    if buckets != before:
        spark.createDataFrame([(buckets,)], "buckets int").write.mode("append").parquet(f"{work}/sizes")
        if before:  # nobody reads the smaller table from now on
            replace_table(merged.limit(0), _bucket_folder(table_dir, before))


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called once per micro-batch.

    ``available_now`` processes everything already in the landing folder
    (in as many batches as the source's batch size allows) and stops;
    otherwise the query keeps polling every ``processing_time``.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and raise its failure, if any."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A work folder for one incremental job over one source folder."""
    return work_dir_for(spark, f"streams/{job}", source)
