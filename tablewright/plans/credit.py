"""Credit accounts and reports: flatten the documents, keep each account's
latest report, and build the account reports on top.

Inputs: ``accounts`` (one exported account document per row) and
``credit_reports`` (one report file per row, the body as raw JSON text).

Report bodies are parsed once with a narrow declared schema, so the parser
skips the large sections no report needs. The account key is the report's
``account-id`` when it is a whole number (text or JSON number, white space
allowed); the latest report per account is picked with a per-key
``row_number`` that Spark trims inside each map task before shuffling.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.nested import (
    array_length,
    first_element_field,
    flatten_struct,
    promote_field,
    unwrap_singleton,
)
from tablewright.functions.timestamps import parse_wall_clock
from tablewright.functions.values import is_whole_number, range_label, whole_number
from tablewright.operators.profiling import approx_quantiles, fixed_width_bins, value_counts
from tablewright.operators.ranking import latest_per_key, rank_chunks, with_previous
from tablewright.session import new_work_dir
from tablewright.sources.files import bodies_from_files, read_json_documents
from tablewright.sources.schemas import ACCOUNTS, REPORT_BODY
from tablewright.sources.tables import read_table
from tablewright.sources.warehouse import read_back, replace_table, stored, table_location, write_csv_report

# Layouts of the report pull time; the trailing Z is dropped, not converted.
REPORT_TIME_PATTERNS = ("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "yyyy-MM-dd HH:mm:ss")

# Width of a score range and size of a rank chunk.
SCORE_RANGE_WIDTH = 50
SCORE_CHUNK_SIZE = 50

# Quantiles reported for score dashboards.
SCORE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

NARROW_REPORT_COLUMNS = (
    "file_path",
    "account_id",
    "pulled_at",
    "score",
    "score_blocks",
    "active_bank_accounts",
    "outstanding_balance",
)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_reports")


def _as_long(text: Column) -> Column:
    return F.trim(text).try_cast("long")


def parse_reports(reports: DataFrame) -> DataFrame:
    """One row per report file with the fields every report query uses.

    ``score`` is the Score of the only Delphi block (null for zero or several
    blocks), ``first_score`` that of the first block, ``score_blocks`` the
    number of blocks (0 when absent), ``raw_account_id`` the key as text.
    """
    # The parsed struct is spread into columns by a generator: filters on
    # the parsed fields (such as "has an account key") then stay above the
    # parse instead of being pushed into the scan as a second parse.
    parsed = reports.select("file_path", F.inline(F.array(F.from_json("body", REPORT_BODY))))
    raw_id = F.col("`account-id`")
    blocks = F.col("report")["ScoreBlock"]["Delphi"]
    bank = F.col("report")["Summary"]["Payment_Profiles"]["CPA"]["Bank"]
    return parsed.select(
        "file_path",
        whole_number(raw_id).alias("account_id"),
        parse_wall_clock(F.col("`pulled-timestamp`"), REPORT_TIME_PATTERNS).alias("pulled_at"),
        _as_long(unwrap_singleton(blocks)["Score"]).alias("score"),
        array_length(blocks).cast("int").alias("score_blocks"),
        _as_long(bank["Total_number_of_Bank_Active_accounts_"]).alias("active_bank_accounts"),
        _as_long(bank["Total_outstanding_balance_on_Bank_active_accounts"]).alias("outstanding_balance"),
        _as_long(first_element_field(blocks, "Score")).alias("first_score"),
        raw_id.alias("raw_account_id"),
    )


def latest_reports(parsed: DataFrame) -> DataFrame:
    """Each account's report with the greatest pull time; ties go to the
    smallest file path. Reports without an account key are dropped."""
    keyed = parsed.filter(F.col("account_id").isNotNull())
    return latest_per_key(
        keyed, ["account_id"], [F.col("pulled_at").desc_nulls_last(), F.col("file_path").asc()]
    )


def account_users(accounts: DataFrame) -> DataFrame:
    """``accountId, uuid, user_id, employment_status, bank_name`` per account."""
    user = F.col("account")["user"]
    return accounts.select(
        "accountId",
        "uuid",
        user["id"].alias("user_id"),
        user["employmentStatus"].alias("employment_status"),
        user["bankName"].alias("bank_name"),
    )


def enrich_accounts(accounts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accounts with a user id joined to that account's latest report."""
    users = account_users(accounts).filter(F.col("user_id").isNotNull())
    latest = latest_reports(parsed)
    return users.join(latest, users["user_id"] == latest["account_id"], "inner")


def flatten_accounts(accounts: DataFrame) -> DataFrame:
    """Replace ``account`` by ``account.user`` and flatten nested structs into
    ``account_<path>`` columns; arrays stay whole."""
    return flatten_struct(promote_field(accounts, "account", "user"), sep="_", columns=["account"])


def mean_score(parsed: DataFrame) -> DataFrame:
    """One row with the mean score of all reports."""
    return parsed.agg(F.avg("score").alias("average_credit_score"))


def score_ranges(latest: DataFrame) -> DataFrame:
    """Scores per 50-point range, numbered by ``bin``, with edges 0, 50, ... kept
    below the top score M, so ``ceil(M / 50) - 1`` ranges and the top range left out."""
    bins = fixed_width_bins(
        latest.filter(F.col("score").isNotNull()), "score", SCORE_RANGE_WIDTH,
        lambda top: F.ceil(top / F.lit(SCORE_RANGE_WIDTH)) - 1, count_col="account_count",
    )
    lo = F.col("bin") * SCORE_RANGE_WIDTH
    return bins.select("bin", range_label(lo, lo + SCORE_RANGE_WIDTH).alias("score_range"), "account_count")


def bank_data(accounts: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accounts joined to their latest report: status, bank and bank totals."""
    return enrich_accounts(accounts, parsed).select(
        F.col("accountId").alias("user_uuid"),
        "employment_status",
        "bank_name",
        F.col("active_bank_accounts").alias("no_active_bank_accounts"),
        F.col("outstanding_balance").alias("total_outstanding_balance"),
    )


# -- queries -----------------------------------------------------------------


def accounts_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the flat account table (one row per account document) and return it."""
    path = output or new_work_dir(spark, "credit/accounts_flat")
    replace_table(flatten_accounts(read_accounts(spark, data_dir)), path)
    return read_back(spark, path)


def reports_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the narrow report table (one row per report file) and return it.

    Later reports can run on this table instead of parsing the bodies again."""
    path = output or new_work_dir(spark, "credit/reports_narrow")
    replace_table(parse_reports(read_reports(spark, data_dir)).select(*NARROW_REPORT_COLUMNS), path)
    return read_back(spark, path)


def latest_report_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account key's most recent report, as the narrow report row."""
    latest = latest_reports(parse_reports(read_reports(spark, data_dir)))
    return latest.select(
        "account_id", "file_path", "pulled_at", "score", "active_bank_accounts", "outstanding_balance"
    )


def average_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score over every report file (not only the latest per account)."""
    return mean_score(parse_reports(read_reports(spark, data_dir)))


def employment_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per employment status as written; null statuses give no row."""
    users = account_users(read_accounts(spark, data_dir))
    return value_counts(users, "employment_status", "account_count")


def bank_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per bank name as written; null names give no row."""
    users = account_users(read_accounts(spark, data_dir))
    return value_counts(users, "bank_name", "account_count")


def score_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scores per 50-point range."""
    return score_ranges(latest_reports(parse_reports(read_reports(spark, data_dir)))).drop("bin")


def all_reports_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every report per 50-point range from 0 up to the top score."""
    parsed = parse_reports(read_reports(spark, data_dir)).filter(F.col("score").isNotNull())
    bins = fixed_width_bins(parsed, "score", SCORE_RANGE_WIDTH, lambda top: F.floor(top / F.lit(SCORE_RANGE_WIDTH)) + 1)
    lo = F.col("bin") * SCORE_RANGE_WIDTH
    return bins.select(
        lo.cast("long").alias("range_start"), range_label(lo, lo + SCORE_RANGE_WIDTH).alias("score_range"), "count"
    )


def score_rank_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-block scores sorted ascending, cut into chunks of 50 positions."""
    parsed = parse_reports(read_reports(spark, data_dir)).select(F.col("first_score").alias("score"))
    chunks = rank_chunks(parsed, "score", SCORE_CHUNK_SIZE)
    return chunks.select(
        F.col("chunk").cast("long").alias("chunk"),
        F.col("min_score").cast("long").alias("min_score"),
        F.col("max_score").cast("long").alias("max_score"),
        F.col("rows").alias("reports"),
    )


def score_block_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files without exactly one score block."""
    parsed = parse_reports(read_reports(spark, data_dir))
    return parsed.filter(F.col("score_blocks") != 1).select("file_path", "account_id", "score_blocks")


def report_bad_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files whose account id is missing or not a whole number."""
    parsed = parse_reports(read_reports(spark, data_dir))
    return parsed.filter(~is_whole_number("raw_account_id")).select("file_path", "raw_account_id")


def report_account_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports whose account key matches no account's user id."""
    parsed = parse_reports(read_reports(spark, data_dir)).filter(F.col("account_id").isNotNull())
    users = account_users(read_accounts(spark, data_dir)).filter(F.col("user_id").isNotNull())
    keys = users.select(F.col("user_id").alias("account_id")).distinct()
    return parsed.join(keys, "account_id", "left_anti").select("file_path", "account_id")


def accounts_without_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with no user id, or whose user id no report carries."""
    users = account_users(read_accounts(spark, data_dir))
    keys = (
        parse_reports(read_reports(spark, data_dir))
        .filter(F.col("account_id").isNotNull())
        .select(F.col("account_id").alias("_key"))
        .distinct()
    )
    lonely = users.join(keys, users["user_id"] == keys["_key"], "left_anti")
    return lonely.select("accountId", "uuid", F.col("user_id").isNotNull().alias("has_user_id"))


def enriched_bank_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts joined to their latest report: status, bank and bank totals."""
    return bank_data(read_accounts(spark, data_dir), parse_reports(read_reports(spark, data_dir)))


def credit_score_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latest score per employment status over the joined accounts."""
    joined = enrich_accounts(read_accounts(spark, data_dir), parse_reports(read_reports(spark, data_dir)))
    return joined.groupBy("employment_status").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count("score").alias("scored"),
        F.avg("score").alias("average_score"),
    )


def outstanding_balance_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding balance and active accounts per bank over the joined accounts."""
    joined = enrich_accounts(read_accounts(spark, data_dir), parse_reports(read_reports(spark, data_dir)))
    return joined.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("outstanding_balance").cast("long").alias("total_outstanding_balance"),
        F.sum("active_bank_accounts").cast("long").alias("total_active_bank_accounts"),
    )


def reports_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files per account key."""
    parsed = parse_reports(read_reports(spark, data_dir)).filter(F.col("account_id").isNotNull())
    return parsed.groupBy("account_id").agg(F.count(F.lit(1)).alias("reports"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score percentiles over every report, for dashboards."""
    parsed = parse_reports(read_reports(spark, data_dir))
    return approx_quantiles(parsed, "score", SCORE_QUANTILES, accuracy=10000)


def score_changes(parsed: DataFrame) -> DataFrame:
    """For each scored report after an account's first, the previous scored
    report's score and the change, in pull-time order (ties by file path).

    The previous report is found by ``with_previous``, which pairs rows by
    global position rather than with a window per account, so a very active
    account is spread over many tasks.
    """
    scored = parsed.filter(
        F.col("account_id").isNotNull() & F.col("pulled_at").isNotNull() & F.col("score").isNotNull()
    ).select("account_id", "file_path", "pulled_at", "score")
    paired = with_previous(scored, ["account_id"], ["pulled_at", "file_path"], ["score", "pulled_at"])
    return paired.filter(F.col("previous_score").isNotNull()).select(
        "account_id", "file_path", "pulled_at", "score", "previous_score",
        (F.col("score") - F.col("previous_score")).alias("score_change"),
        "previous_pulled_at",
    )


def report_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score change between consecutive scored reports of each account."""
    return score_changes(parse_reports(read_reports(spark, data_dir)))


# Days a latest report may lag the newest pull before the account needs a refresh.
REFRESH_AFTER_DAYS = 180


def report_gaps(latest: DataFrame, days: int = REFRESH_AFTER_DAYS) -> DataFrame:
    """Accounts whose latest report was pulled more than ``days`` calendar
    days before the newest pull of any report; undated reports are left out."""
    dated = latest.filter(F.col("pulled_at").isNotNull())
    newest = dated.agg(F.max(F.to_date("pulled_at"))).scalar()
    behind = F.datediff(newest, F.to_date("pulled_at"))
    return dated.select("account_id", "file_path", "pulled_at", behind.alias("days_behind")).filter(
        F.col("days_behind") > days)


def account_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose latest report is too old and should be pulled again."""
    return report_gaps(latest_reports(parse_reports(read_reports(spark, data_dir))))


def bank_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per bank and 50-point band of their latest score, over the
    accounts joined to their latest report; unscored accounts are left out."""
    joined = enrich_accounts(read_accounts(spark, data_dir), parse_reports(read_reports(spark, data_dir)))
    band = F.floor(F.col("score") / SCORE_RANGE_WIDTH) * SCORE_RANGE_WIDTH
    return (
        joined.filter(F.col("score").isNotNull())
        .groupBy("bank_name", band.cast("long").alias("band_start"))
        .agg(F.count(F.lit(1)).alias("accounts"))
        .select("bank_name", "band_start", range_label(F.col("band_start"), F.col("band_start") + SCORE_RANGE_WIDTH)
                .alias("score_range"), "accounts")
    )


# -- the whole job -----------------------------------------------------------

# The CSV reports and their headers.
REPORT_HEADERS = {
    "average_credit_score": ["Average Credit Score"],
    "employment_status_counts": ["Employment Status", "Count"],
    "score_range_counts": ["Score Range", "Count"],
    "enriched_bank_data": [
        "user-uuid", "employment_status", "bank_name", "no. active bank accounts", "total outstanding balance",
    ],
}
JOB_COLUMNS = (
    "report", "average_credit_score", "employment_status", "score_range", "account_count",
    "user_uuid", "bank_name", "no_active_bank_accounts", "total_outstanding_balance",
)


def accounts_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Account documents from JSON files, one document each. A document without
    a ``uuid`` gets its file's name."""
    docs = read_json_documents(spark, path, ACCOUNTS)
    name = F.regexp_extract("source_file", r"([^/]+)\.json$", 1)
    return docs.withColumn("uuid", F.coalesce("uuid", name)).drop("source_file")


def write_credit_reports(accounts: DataFrame, reports: DataFrame, output: str) -> DataFrame:
    """Write the four credit reports as CSV folders below ``output``.

    Returns their rows together: ``report`` names the report, and columns that a
    report lacks are null. Report bodies are parsed once into a stored table
    that all reports read. Statuses are written by falling count, score ranges
    by rising score. A rerun replaces the files.
    """
    parsed = stored(parse_reports(reports).select(*NARROW_REPORT_COLUMNS), table_location(output, "_staging/reports"))
    users = account_users(accounts)
    tables = {
        "average_credit_score": mean_score(parsed),
        "employment_status_counts": value_counts(users, "employment_status", "account_count").orderBy(
            F.col("account_count").desc(), "employment_status"),
        "score_range_counts": score_ranges(latest_reports(parsed)).orderBy("bin").drop("bin"),
        "enriched_bank_data": stored(bank_data(accounts, parsed), table_location(output, "_staging/bank_data")),
    }
    rows = None
    for name, table in tables.items():
        write_csv_report(table, table_location(output, name), REPORT_HEADERS[name])
        named = table.withColumn("report", F.lit(name))
        rows = named if rows is None else rows.unionByName(named, allowMissingColumns=True)
    return rows.select(*JOB_COLUMNS)


def credit_reporting_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The four credit reports from the stored tables."""
    return write_credit_reports(
        read_accounts(spark, data_dir), read_reports(spark, data_dir), output or new_work_dir(spark, "credit/reports"))


def credit_reporting_job_from_files(spark: SparkSession, accounts_path: str, reports_path: str, output: str) -> DataFrame:
    """The four credit reports from folders of JSON documents; both paths may hold
    wildcards, such as ``reports/*/*/*``. Naming folders is faster than naming
    files. Each file is opened once, as opening many small ones takes longest."""
    accounts = stored(accounts_from_files(spark, accounts_path), table_location(output, "_staging/accounts"))
    return write_credit_reports(accounts, bodies_from_files(spark, reports_path), output)


def month_end_standing(parsed: DataFrame) -> DataFrame:
    """Accounts, scores and balances as known at the end of each calendar month.

    An account counts with its latest report until a later month brings another.
    So each account's last report of a month adds what it changes against the
    account's report before, and the changes are summed up month by month; no
    account is repeated for months without a report. Reports without an account
    or a pull time are left out.
    """
    dated = parsed.filter(F.col("account_id").isNotNull() & F.col("pulled_at").isNotNull())
    monthly = latest_per_key(
        dated.select("account_id", "file_path", "pulled_at", "score", "outstanding_balance",
                     F.trunc(F.to_date("pulled_at"), "month").alias("month")),
        ["account_id", "month"], [F.col("pulled_at").desc(), F.col("file_path").asc()],
    )
    standing = with_previous(monthly, ["account_id"], ["month"], ["month", "score", "outstanding_balance"])

    def change(value: str) -> Column:
        return F.sum(F.coalesce(value, F.lit(0)) - F.coalesce(f"previous_{value}", F.lit(0)))

    def count_change(value: str) -> Column:
        return F.sum(F.col(value).isNotNull().cast("long") - F.col(f"previous_{value}").isNotNull().cast("long"))

    changes = standing.groupBy("month").agg(
        count_change("month").alias("accounts"), count_change("score").alias("scored"), change("score").alias("scores"),
        count_change("outstanding_balance").alias("balances"), change("outstanding_balance").alias("balance"),
    )
    span = changes.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter(F.col("first").isNotNull())
    months = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    # One row per calendar month, so a single window holds them all.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(changes, "month", "left").select("month", *[F.sum(c).over(so_far).alias(c) for c in changes.columns[1:]])
    return totals.select(
        "month", "accounts", "scored",
        F.when(F.col("scored") > 0, F.col("scores") / F.col("scored")).alias("average_score"),
        F.when(F.col("balances") > 0, F.col("balance")).alias("outstanding_balance"),
    )


def monthly_credit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit standing of all accounts at each month's end."""
    return month_end_standing(parse_reports(read_reports(spark, data_dir)))
