"""Incremental sales loading and the daily glass-use table on top of it.

Feed lines stream in as their files land. For each micro-batch:

1. copies of a line inside the batch give one line, as in the batch job (the
   first to arrive whose sale time can be read);
2. lines whose time does not parse go to the quarantine table;
3. the sales table is searched for lines already loaded -- only the folders
   of the line blocks this batch touches are opened, where all copies of a line
   meet whatever their sale time -- and only lines never loaded before are
   appended, tagged with the batch id;
4. optionally, the daily glass counts of exactly those new lines are written
   as this batch's slice of the usage increments.

Rows tagged with the current batch id count as "not yet loaded" when the
batch is replayed, so a replay after a crash reproduces the same increments
and appends nothing twice. No watermark is used: a line arriving days late
is still loaded and counted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.bars import (
    build_drink_glass,
    build_stock_by_name,
    corrected_inventory,
    feed_lines,
    read_inventory,
    read_lookups,
)
from tablewright.sources.schemas import BAR_TRANSACTIONS
from tablewright.sources.warehouse import read_if_present, stored
from tablewright.streaming.common import job_folder, run_to_end, start, stream_files, table_files, write_batch

SALES_COLUMNS = ("bar", "row_index", "datetime", "drink", "price")
USAGE_COLUMNS = ("date", "BarName", "GlassName", "maxStock", "glassCount")

# The sales table is partitioned by blocks of so many consecutive feed lines.
LINES_PER_BLOCK = 100_000
# Rows per file when a batch's rows of one block are written.
ROWS_PER_FILE = 1_000_000

SALES_SCHEMA = "bar string, row_index bigint, datetime timestamp_ntz, drink string, price double, load_batch bigint, line_block bigint"


def _append_by_block(out: DataFrame, path: str) -> None:
    """Append a batch, with one writer per ``ROWS_PER_FILE`` rows of a block."""
    writers = out.groupBy("line_block").agg(F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_FILE)).alias("_writers"))
    spread = out.join(writers, "line_block").withColumn("_writer", F.pmod(F.xxhash64("bar", "row_index"), "_writers"))
    spread.repartition("line_block", "_writer").drop("_writers", "_writer").write.mode("append").partitionBy("line_block").parquet(path)


def sales_in_blocks_of(lines: DataFrame, sales_dir: str) -> DataFrame | None:
    """The loaded sales in the line blocks that ``lines`` fall into, or None if
    there are none. Other blocks' files are not even listed."""
    # One value per LINES_PER_BLOCK lines of a feed.
    blocks = [str(row.line_block) for row in lines.select("line_block").distinct().collect()]
    pattern = f"{sales_dir}/line_block={{{','.join(blocks)}}}"
    return read_if_present(lines.sparkSession, pattern, SALES_SCHEMA, base=sales_dir) if blocks else None


def stocked_glass_by_drink(lookups: DataFrame, inventory: DataFrame, drinks: DataFrame) -> DataFrame:
    """``(drink, GlassName)`` for the given drink names whose catalog glass a bar stocks."""
    glasses = corrected_inventory(inventory).select(F.col("glass_type").alias("GlassName")).distinct()
    dg = build_drink_glass(drinks.select("drink"), lookups)
    return dg.join(glasses, dg["glass"] == glasses["GlassName"]).select(F.col("DrinkName").alias("drink"), "GlassName")


class SalesLoader:
    """The per-batch handler of the incremental sales load."""

    def __init__(
        self,
        sales_dir: str,
        quarantine_dir: str,
        usage_dir: str | None = None,
        drink_glass: DataFrame | None = None,
        stock: DataFrame | None = None,
    ):
        self.sales_dir = sales_dir
        self.quarantine_dir = quarantine_dir
        self.usage_dir = usage_dir
        self.drink_glass = drink_glass
        self.stock = stock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = feed_lines(batch).withColumn("line_block", F.floor(F.col("row_index") / LINES_PER_BLOCK)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(lines.filter(F.col("sale_time").isNull()).select("bar", "row_index", "datetime", "drink"),
                        self.quarantine_dir, batch_id)
            parsed = lines.filter(F.col("sale_time").isNotNull())
            nearby = sales_in_blocks_of(parsed, self.sales_dir)
            if nearby is None:
                new = parsed
                to_append = parsed
            else:
                earlier = nearby.filter(F.col("load_batch") != batch_id).select("bar", "row_index")
                this_try = nearby.filter(F.col("load_batch") == batch_id).select("bar", "row_index")
                new = parsed.join(earlier, ["bar", "row_index"], "left_anti")
                to_append = new.join(this_try, ["bar", "row_index"], "left_anti")
            if self.usage_dir is not None:
                write_batch(self._usage_increments(new), self.usage_dir, batch_id)
            out = to_append.select(
                "bar", "row_index", F.col("sale_time").alias("datetime"), "drink", "price",
                F.lit(batch_id).cast("long").alias("load_batch"), "line_block",
            )
            _append_by_block(out, self.sales_dir)
        finally:
            lines.unpersist()

    def _usage_increments(self, new: DataFrame) -> DataFrame:
        daily = new.groupBy("bar", "drink", F.to_date("sale_time").alias("date")).agg(F.count(F.lit(1)).alias("_n"))
        joined = daily.join(self.drink_glass, "drink").join(self.stock, ["bar", "GlassName"])
        return joined.groupBy("date", F.col("bar").alias("BarName"), "GlassName").agg(
            F.sum("_n").cast("long").alias("glassCount")
        )


def start_sales_load(
    spark: SparkSession,
    source_folder: str,
    table_root: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    usage_from: tuple[DataFrame, DataFrame] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental load of feed files landing in ``source_folder``.

    ``usage_from`` is ``(lookups, inventory)``; when given, the daily glass
    use increments are kept as well.
    """
    feed = stream_files(spark, source_folder, BAR_TRANSACTIONS, glob, files_per_batch)
    loader = SalesLoader(f"{table_root}/sales", f"{table_root}/quarantine")
    if usage_from is not None:
        lookups, inventory = usage_from
        loader.usage_dir = f"{table_root}/usage_increments"
        drinks = lookups.filter(F.col("search_kind") == "s").select(F.col("search_term").alias("drink")).distinct()
        # Stored once, so that batches don't derive them again.
        loader.drink_glass = stored(stocked_glass_by_drink(lookups, inventory, drinks), f"{table_root}/_lookups/drink_glass")
        loader.stock = stored(build_stock_by_name(inventory), f"{table_root}/_lookups/stock")
    return start(feed, loader, checkpoint)


def read_sales(spark: SparkSession, table_root: str) -> DataFrame:
    sales = read_if_present(spark, f"{table_root}/sales", SALES_SCHEMA)
    if sales is None:
        return spark.createDataFrame([], "bar string, row_index bigint, datetime timestamp_ntz, drink string, price double")
    return sales.select(*SALES_COLUMNS)


def read_usage(spark: SparkSession, table_root: str, inventory: DataFrame) -> DataFrame:
    """The daily glass use table: increments summed per day, bar and glass,
    next to the bar's stock."""
    inc = read_if_present(spark, f"{table_root}/usage_increments")
    if inc is None:
        return spark.createDataFrame(
            [], "date date, BarName string, GlassName string, maxStock bigint, glassCount bigint")
    totals = inc.groupBy("date", "BarName", "GlassName").agg(F.sum("glassCount").cast("long").alias("glassCount"))
    stock = build_stock_by_name(inventory).select(F.col("bar").alias("BarName"), "GlassName",
                                                  F.col("Stock").cast("long").alias("maxStock"))
    return totals.join(stock, ["BarName", "GlassName"]).select(*USAGE_COLUMNS)


def sales_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed table's files into the sales table incrementally
    (resuming from saved progress) and return the sales table."""
    folder = job_folder(spark, "sales_incremental_load", data_dir)
    query = start_sales_load(spark, table_files(data_dir, "bar_transactions"), f"{folder}/tables", f"{folder}/checkpoint")
    run_to_end(query)
    return read_sales(spark, f"{folder}/tables")


def glass_usage_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily glass use against stock current as feed lines stream in, and
    return the table."""
    folder = job_folder(spark, "glass_usage_streaming", data_dir)
    inventory, lookups = read_inventory(spark, data_dir), read_lookups(spark, data_dir)
    query = start_sales_load(
        spark, table_files(data_dir, "bar_transactions"), f"{folder}/tables", f"{folder}/checkpoint",
        usage_from=(lookups, inventory),
    )
    run_to_end(query)
    return read_usage(spark, f"{folder}/tables", inventory)
