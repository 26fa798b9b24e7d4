"""Latest report per account, kept current while report files arrive.

The stream parses each new report and merges every micro-batch into a table
with one row per account: the report with the greatest pull time, then the
smallest file path. The rule gives the same row in whatever order and however
often reports arrive, so replays, restarts and files seen twice leave the table
unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.credit import parse_reports
from tablewright.sources.schemas import CREDIT_REPORTS
from tablewright.streaming.common import job_folder, merge_batch, read_merged, run_to_end, start, stream_files, table_files

LATEST_COLUMNS = ("account_id", "file_path", "pulled_at", "score", "active_bank_accounts", "outstanding_balance")
_LONG_MAX = (1 << 63) - 1


def _newest_first(pulled_at: Column) -> Column:
    """An ascending sort key putting the latest pull time first and unknown times last."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), pulled_at)
    return F.coalesce(-micros, F.lit(_LONG_MAX))


def best_per_account(reports: DataFrame) -> DataFrame:
    """Per account key, the best report. Reports without a key are left out."""
    values = [c for c in LATEST_COLUMNS if c != "account_id"]
    best = F.min(F.struct(_newest_first(F.col("pulled_at")).alias("_order"), *values)).alias("best")
    keyed = reports.filter(F.col("account_id").isNotNull()).groupBy("account_id").agg(best)
    return keyed.select("account_id", *[F.col("best")[c].alias(c) for c in values])


def start_latest_report_upsert(
    spark: SparkSession,
    source_folder: str,
    table_dir: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over report files landing in ``source_folder``."""
    reports = stream_files(spark, source_folder, CREDIT_REPORTS, glob, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, ["account_id"], best_per_account)

    return start(parse_reports(reports), handle, checkpoint, available_now=available_now)


def read_latest_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current latest-report table: one row per account key."""
    table = read_merged(spark, table_dir)
    if table is None:
        return spark.createDataFrame(
            [], "account_id bigint, file_path string, pulled_at timestamp_ntz, score bigint, "
                "active_bank_accounts bigint, outstanding_balance bigint")
    return table.select(*LATEST_COLUMNS)


def latest_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert stream over the report table's files (resuming from its
    saved progress) and return the latest-report table."""
    folder = job_folder(spark, "latest_report_upsert", data_dir)
    query = start_latest_report_upsert(
        spark, table_files(data_dir, "credit_reports"), f"{folder}/table", f"{folder}/checkpoint"
    )
    run_to_end(query)
    return read_latest_reports(spark, f"{folder}/table")
