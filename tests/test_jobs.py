"""The whole bar and trip jobs: tables written, checks applied, reruns identical."""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from tablewright.plans import bars, credit, trips
from tablewright.sources.warehouse import CSV_TEXT
from tests.compare import rows_of


def same_rows(a, b) -> bool:
    cols = list(a.columns)
    return rows_of(a.toPandas(), cols) == rows_of(b.select(*cols).toPandas(), cols)


def test_bar_job_writes_checked_star_and_report(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="tw-bars-")
    report = bars.bar_restock_job(spark, sf_mid, warehouse=root)
    assert same_rows(report, bars.glass_usage_vs_stock(spark, sf_mid))
    written = set(os.listdir(root))
    assert {"glasses_dim", "bar_dim", "drinks_dim", "stock", "_violations", "_quarantine", "glass_usage_vs_stock"} <= written
    violations = spark.read.parquet(os.path.join(root, "_violations"))
    failing = {r.table for r in violations.select("table").distinct().collect()}
    # Sales of drinks missing from the drink dimension break its foreign key,
    # so the sales table is reported and left empty.
    assert "sales" in failing and spark.read.parquet(os.path.join(root, "sales")).count() == 0
    lost = violations.filter("table = 'sales' and problem = 'missing parent'").first()
    assert {"DrinkID", "DrinkName", "reason"} <= set(json.loads(lost.detail))
    assert same_rows(spark.read.parquet(os.path.join(root, "glasses_dim")), bars.glasses_dim(spark, sf_mid))
    quarantined = spark.read.parquet(os.path.join(root, "_quarantine", "feed_lines"))
    assert same_rows(quarantined, bars.unparseable_feed_lines(spark, sf_mid))
    first = rows_of(report.toPandas(), list(report.columns))
    # Made up: a sales table that an earlier run left behind.
    spark.range(3).write.mode("overwrite").parquet(os.path.join(root, "sales"))
    again = bars.bar_restock_job(spark, sf_mid, warehouse=root)
    assert rows_of(again.toPandas(), list(again.columns)) == first
    assert spark.read.parquet(os.path.join(root, "sales")).count() == 0


def test_trip_job_writes_clean_table_funnel_and_audit(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="tw-trips-")
    clean = trips.trip_cleaning_job(spark, sf_mid, output=root)
    assert same_rows(clean, trips.clean_trips(trips.read_trips(spark, sf_mid)).select(*trips.CLEAN_COLUMNS))
    funnel = spark.read.parquet(os.path.join(root, "funnel"))
    assert same_rows(funnel, trips.trip_filter_funnel(spark, sf_mid))
    audit = spark.read.parquet(os.path.join(root, "duration_mismatches"))
    assert same_rows(audit, trips.trip_duration_mismatches(spark, sf_mid))


def test_bar_job_dimensions_match_the_reports_on_odd_rows(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="tw-bars-odd-")
    report = bars.bar_restock_job(spark, odd_dir, warehouse=root)
    assert same_rows(report, bars.glass_usage_vs_stock(spark, odd_dir))
    for name, query in (("drinks_dim", bars.drinks_dim), ("bar_dim", bars.bar_dim), ("glasses_dim", bars.glasses_dim)):
        path = os.path.join(root, name)
        if os.path.exists(path):
            assert same_rows(spark.read.parquet(path), query(spark, odd_dir)), name


def test_credit_job_reads_json_files_and_writes_four_csv_reports(spark):
    # Made-up account documents and reports; one bank name is hard to write as CSV.
    root = tempfile.mkdtemp(prefix="tw-credit-")
    bank = ' The "Old", Bank\nof \\ Leeds '
    people = [(1, "EMPLOYED", bank), (2, "EMPLOYED", None), (3, "RETIRED", "")]
    os.makedirs(f"{root}/accounts")
    os.makedirs(f"{root}/reports/2019/05/01")
    for number, status, name in people:
        with open(f"{root}/accounts/doc{number}.json", "w") as file:
            json.dump({"accountId": number, "account": {"user": {"id": number, "employmentStatus": status, "bankName": name}}}, file, indent=1)
        with open(f"{root}/reports/2019/05/01/r{number}.json", "w") as file:
            json.dump({"account-id": str(number), "pulled-timestamp": "2019-05-01T10:00:00.000Z",
                       "report": {"ScoreBlock": {"Delphi": [{"Score": str(number * 60)}]}}}, file, indent=1)
    for _ in range(2):  # a rerun replaces the files
        rows = credit.credit_reporting_job_from_files(spark, f"{root}/accounts", f"{root}/reports/*/*/*/*.json", f"{root}/out").collect()
        assert len(rows) == 1 + 2 + 3 + 3

        def read(name):
            return spark.read.options(header=True, multiLine=True, **CSV_TEXT).csv(f"{root}/out/{name}")

        assert [tuple(r) for r in read("average_credit_score").collect()] == [("120.0",)]
        assert [tuple(r) for r in read("employment_status_counts").collect()] == [("EMPLOYED", "2"), ("RETIRED", "1")]
        assert [tuple(r) for r in read("score_range_counts").collect()] == [("0 - 50", "0"), ("50 - 100", "1"), ("100 - 150", "1")]
        written = read("enriched_bank_data")
        assert written.columns == credit.REPORT_HEADERS["enriched_bank_data"]
        assert {r[0]: r[2] for r in written.collect()} == {"1": bank, "2": None, "3": None}
        lines = [r.value for r in spark.read.text(f"{root}/out/enriched_bank_data").collect()]
        assert '3,RETIRED,"",,' in lines and "2,EMPLOYED,,," in lines  # empty text is not null
    assert {r.uuid for r in credit.accounts_from_files(spark, f"{root}/accounts").collect()} == {"doc1", "doc2", "doc3"}


def test_credit_job_opens_account_files_once(spark, tmp_path):
    # Made-up account and report; the report is compressed.
    (tmp_path / "accounts").mkdir()
    (tmp_path / "reports").mkdir()
    account = tmp_path / "accounts" / "a.json"
    account.write_text('{"accountId": 5, "account": {"user": {"id": 5, "employmentStatus": "RETIRED"}}}')
    with gzip.open(tmp_path / "reports" / "r.json.gz", "wt") as file:
        file.write('{"account-id": "5", "report": {"ScoreBlock": {"Delphi": [{"Score": "70"}]}}}')
    rows = credit.credit_reporting_job_from_files(spark, f"{tmp_path}/accounts", f"{tmp_path}/reports", f"{tmp_path}/out")
    account.unlink()
    found = {row.report: row for row in rows.collect()}
    assert found["average_credit_score"].average_credit_score == 70 and found["enriched_bank_data"].user_uuid == 5
    assert found["employment_status_counts"].account_count == 1
