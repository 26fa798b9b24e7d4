"""Credit reports against their reference SQL, on the stored tables and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.plans import credit, credit_sql
from tests.compare import assert_same

CASES = [
    ("accounts_ingest", credit.accounts_ingest, credit_sql.ACCOUNTS_INGEST),
    ("reports_ingest", credit.reports_ingest, credit_sql.REPORTS_INGEST),
    ("latest_report_per_account", credit.latest_report_per_account, credit_sql.LATEST_REPORT_PER_ACCOUNT),
    ("average_credit_score", credit.average_credit_score, credit_sql.AVERAGE_CREDIT_SCORE),
    ("employment_status_counts", credit.employment_status_counts, credit_sql.EMPLOYMENT_STATUS_COUNTS),
    ("bank_name_counts", credit.bank_name_counts, credit_sql.BANK_NAME_COUNTS),
    ("score_range_counts", credit.score_range_counts, credit_sql.SCORE_RANGE_COUNTS),
    ("all_reports_score_ranges", credit.all_reports_score_ranges, credit_sql.ALL_REPORTS_SCORE_RANGES),
    ("score_rank_chunks", credit.score_rank_chunks, credit_sql.SCORE_RANK_CHUNKS),
    ("score_block_anomalies", credit.score_block_anomalies, credit_sql.SCORE_BLOCK_ANOMALIES),
    ("report_bad_account_ids", credit.report_bad_account_ids, credit_sql.REPORT_BAD_ACCOUNT_IDS),
    ("report_account_orphans", credit.report_account_orphans, credit_sql.REPORT_ACCOUNT_ORPHANS),
    ("accounts_without_reports", credit.accounts_without_reports, credit_sql.ACCOUNTS_WITHOUT_REPORTS),
    ("enriched_bank_data", credit.enriched_bank_data, credit_sql.ENRICHED_BANK_DATA),
    ("credit_score_by_employment", credit.credit_score_by_employment, credit_sql.CREDIT_SCORE_BY_EMPLOYMENT),
    ("outstanding_balance_by_bank", credit.outstanding_balance_by_bank, credit_sql.OUTSTANDING_BALANCE_BY_BANK),
    ("reports_per_account", credit.reports_per_account, credit_sql.REPORTS_PER_ACCOUNT),
    ("report_score_changes", credit.report_score_changes, credit_sql.REPORT_SCORE_CHANGES),
    ("account_report_gaps", credit.account_report_gaps, credit_sql.ACCOUNT_REPORT_GAPS),
    ("bank_score_bands", credit.bank_score_bands, credit_sql.BANK_SCORE_BANDS),
    ("credit_reporting_job", credit.credit_reporting_job, credit_sql.CREDIT_REPORTING_JOB),
    ("monthly_credit_snapshot", credit.monthly_credit_snapshot, credit_sql.MONTHLY_CREDIT_SNAPSHOT),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def _rank_ok(values, value, quantile) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    target = -(-round(quantile * n * 1_000_000) // 1_000_000)
    return any(abs(i + 1 - target) <= 0.01 * n for i, v in enumerate(ordered) if v == value)


def test_approx_score_quantiles_are_data_values_near_their_rank(spark, sf_mid):
    scores = [r.score for r in credit.reports_ingest(spark, sf_mid).collect() if r.score is not None]
    got = credit.approx_score_quantiles(spark, sf_mid).collect()
    assert sorted(r.quantile for r in got) == list(credit.SCORE_QUANTILES)
    assert all(_rank_ok(scores, r.score, r.quantile) for r in got)


def test_every_report_row_survives_the_parse(spark):
    # Made-up report rows: a normal body, a null body and a malformed one.
    df = spark.createDataFrame([("a", '{"account-id": "5"}'), ("b", None), ("c", "{not json")],
                               "file_path string, body string")
    got = [tuple(r) for r in credit.parse_reports(df).select("file_path", "account_id", "score_blocks").collect()]
    assert sorted(got) == [("a", 5, 0), ("b", None, 0), ("c", None, 0)]


def test_score_changes_with_one_very_active_account(spark):
    # Made-up narrow report rows: account 1 holds most of them.
    rows = [(1, f"r{i:04d}", f"2019-01-01 00:{i // 60:02d}:{i % 60:02d}", i % 7 * 100) for i in range(900)]
    rows += [(2, "s1", "2019-01-01 00:00:00", 500), (2, "s2", "2019-01-01 00:00:00", 450), (3, "t1", None, 1)]
    df = spark.createDataFrame(rows, "account_id long, file_path string, t string, score long").select(
        "account_id", "file_path", F.col("t").cast("timestamp_ntz").alias("pulled_at"), "score").repartition(7)
    got = {(r.account_id, r.file_path): (r.previous_score, r.score_change) for r in credit.score_changes(df).collect()}
    want = {(1, f"r{i:04d}"): ((i - 1) % 7 * 100, i % 7 * 100 - (i - 1) % 7 * 100) for i in range(1, 900)}
    want[(2, "s2")] = (500, -50)
    assert got == want
