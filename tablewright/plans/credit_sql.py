"""Reference SQL (DuckDB dialect) for the credit reports.

Each constant states what the matching query in ``credit`` returns, over
views named after the input tables. The tests run both and compare results.
"""

# Narrow parse of every report body.
_PARSED = r"""
raw AS (
  SELECT file_path,
         json_extract_string(body, '$."account-id"') AS raw_account_id,
         json_extract_string(body, '$."pulled-timestamp"') AS pulled,
         coalesce(json_array_length(json_extract(body, '$.report.ScoreBlock.Delphi')), 0) AS score_blocks,
         json_extract_string(body, '$.report.ScoreBlock.Delphi[0].Score') AS first_score_text,
         json_extract_string(body, '$.report.Summary.Payment_Profiles.CPA.Bank.Total_number_of_Bank_Active_accounts_') AS active_text,
         json_extract_string(body, '$.report.Summary.Payment_Profiles.CPA.Bank.Total_outstanding_balance_on_Bank_active_accounts') AS balance_text
  FROM credit_reports
),
parsed AS (
  SELECT file_path, raw_account_id,
         CASE WHEN regexp_full_match(raw_account_id, '\s*\d+\s*')
              THEN TRY_CAST(regexp_extract(raw_account_id, '\d+') AS BIGINT) END AS account_id,
         CASE
           WHEN regexp_full_match(pulled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z') THEN try_strptime(pulled, '%Y-%m-%dT%H:%M:%S.%gZ')
           WHEN regexp_full_match(pulled, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(pulled, '%Y-%m-%d %H:%M:%S')
         END AS pulled_at,
         CASE WHEN score_blocks = 1 THEN TRY_CAST(trim(first_score_text) AS BIGINT) END AS score,
         CAST(score_blocks AS INTEGER) AS score_blocks,
         TRY_CAST(trim(active_text) AS BIGINT) AS active_bank_accounts,
         TRY_CAST(trim(balance_text) AS BIGINT) AS outstanding_balance,
         TRY_CAST(trim(first_score_text) AS BIGINT) AS first_score
  FROM raw
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY pulled_at DESC NULLS LAST, file_path) AS rn
    FROM parsed WHERE account_id IS NOT NULL) WHERE rn = 1
),
users AS (
  SELECT accountId, uuid, account.user.id AS user_id, account.user.employmentStatus AS employment_status,
         account.user.bankName AS bank_name
  FROM accounts
),
enriched AS (
  SELECT u.*, l.* FROM users u JOIN latest l ON u.user_id = l.account_id
)"""

_WITH = "WITH " + _PARSED + "\n"

REPORTS_INGEST = _WITH + """
SELECT file_path, account_id, pulled_at, score, score_blocks, active_bank_accounts, outstanding_balance FROM parsed"""

LATEST_REPORT_PER_ACCOUNT = _WITH + """
SELECT account_id, file_path, pulled_at, score, active_bank_accounts, outstanding_balance FROM latest"""

AVERAGE_CREDIT_SCORE = _WITH + "SELECT avg(score) AS average_credit_score FROM parsed"

EMPLOYMENT_STATUS_COUNTS = _WITH + """
SELECT employment_status, count(*) AS account_count FROM users WHERE employment_status IS NOT NULL GROUP BY ALL"""

BANK_NAME_COUNTS = _WITH + """
SELECT bank_name, count(*) AS account_count FROM users WHERE bank_name IS NOT NULL GROUP BY ALL"""

SCORE_RANGE_COUNTS = _WITH + """,
scored AS (SELECT score FROM latest WHERE score IS NOT NULL),
spine AS (SELECT unnest(range(0, CAST(greatest(ceil((SELECT max(score) FROM scored) / 50) - 1, 0) AS BIGINT))) AS bin)
SELECT CAST(bin * 50 AS VARCHAR) || ' - ' || CAST(bin * 50 + 50 AS VARCHAR) AS score_range,
       (SELECT count(*) FROM scored WHERE score >= bin * 50 AND score < bin * 50 + 50) AS account_count
FROM spine"""

ALL_REPORTS_SCORE_RANGES = _WITH + """,
scored AS (SELECT score FROM parsed WHERE score IS NOT NULL),
spine AS (SELECT unnest(range(0, CAST(greatest(floor((SELECT max(score) FROM scored) / 50) + 1, 0) AS BIGINT))) AS bin)
SELECT CAST(bin * 50 AS BIGINT) AS range_start,
       CAST(bin * 50 AS VARCHAR) || ' - ' || CAST(bin * 50 + 50 AS VARCHAR) AS score_range,
       (SELECT count(*) FROM scored WHERE score >= bin * 50 AND score < bin * 50 + 50) AS count
FROM spine"""

SCORE_RANK_CHUNKS = _WITH + """
SELECT CAST(floor((pos - 1) / 50) AS BIGINT) AS chunk, min(first_score) AS min_score, max(first_score) AS max_score,
       count(*) AS reports
FROM (SELECT first_score, row_number() OVER (ORDER BY first_score) AS pos FROM parsed WHERE first_score IS NOT NULL)
GROUP BY ALL"""

SCORE_BLOCK_ANOMALIES = _WITH + """
SELECT file_path, account_id, score_blocks FROM parsed WHERE score_blocks <> 1"""

REPORT_BAD_ACCOUNT_IDS = _WITH + r"""
SELECT file_path, raw_account_id FROM parsed
WHERE raw_account_id IS NULL OR NOT regexp_full_match(raw_account_id, '\s*\d+\s*')"""

REPORT_ACCOUNT_ORPHANS = _WITH + """
SELECT file_path, account_id FROM parsed
WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)"""

ACCOUNTS_WITHOUT_REPORTS = _WITH + """
SELECT accountId, uuid, user_id IS NOT NULL AS has_user_id FROM users
WHERE user_id IS NULL OR user_id NOT IN (SELECT account_id FROM parsed WHERE account_id IS NOT NULL)"""

ENRICHED_BANK_DATA = _WITH + """
SELECT accountId AS user_uuid, employment_status, bank_name, active_bank_accounts AS no_active_bank_accounts,
       outstanding_balance AS total_outstanding_balance
FROM enriched"""

CREDIT_SCORE_BY_EMPLOYMENT = _WITH + """
SELECT employment_status, count(*) AS accounts, count(score) AS scored, avg(score) AS average_score
FROM enriched GROUP BY ALL"""

OUTSTANDING_BALANCE_BY_BANK = _WITH + """
SELECT bank_name, count(*) AS accounts, CAST(sum(outstanding_balance) AS BIGINT) AS total_outstanding_balance,
       CAST(sum(active_bank_accounts) AS BIGINT) AS total_active_bank_accounts
FROM enriched GROUP BY ALL"""

REPORTS_PER_ACCOUNT = _WITH + """
SELECT account_id, count(*) AS reports FROM parsed WHERE account_id IS NOT NULL GROUP BY ALL"""

ACCOUNTS_INGEST = """
SELECT uuid, marketId, schemaVersion, accountId, createdTimestamp, updatedTimestamp, deletedTimestamp,
       account.user.id AS account_id,
       account.user.employmentStatus AS account_employmentStatus,
       account.user.bankName AS account_bankName,
       account.user.residentialStatus AS account_residentialStatus,
       account.user.dateOfBirth AS account_dateOfBirth,
       account.user.name.firstName AS account_name_firstName,
       account.user.name.lastName AS account_name_lastName,
       account.user.name.format AS account_name_format,
       account.user.salary.amount AS account_salary_amount,
       account.user.salary.type AS account_salary_type,
       account.user.salary.currency AS account_salary_currency,
       account.user.idDocuments AS account_idDocuments,
       account.user.addressHistory AS account_addressHistory
FROM accounts"""


REPORT_SCORE_CHANGES = _WITH + """,
ordered AS (
  SELECT account_id, file_path, pulled_at, score,
         lag(score) OVER w AS previous_score, lag(pulled_at) OVER w AS previous_pulled_at
  FROM parsed
  WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL AND score IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY pulled_at, file_path)
)
SELECT account_id, file_path, pulled_at, score, previous_score, score - previous_score AS score_change,
       previous_pulled_at
FROM ordered WHERE previous_score IS NOT NULL"""


ACCOUNT_REPORT_GAPS = _WITH + """,
dated AS (SELECT * FROM latest WHERE pulled_at IS NOT NULL),
newest AS (SELECT max(CAST(pulled_at AS DATE)) AS d FROM dated)
SELECT account_id, file_path, pulled_at,
       CAST(date_diff('day', CAST(pulled_at AS DATE), (SELECT d FROM newest)) AS INTEGER) AS days_behind
FROM dated
WHERE date_diff('day', CAST(pulled_at AS DATE), (SELECT d FROM newest)) > 180"""


BANK_SCORE_BANDS = _WITH + """
SELECT bank_name, CAST(floor(score / 50) * 50 AS BIGINT) AS band_start,
       CAST(CAST(floor(score / 50) * 50 AS BIGINT) AS VARCHAR) || ' - ' || CAST(CAST(floor(score / 50) * 50 + 50 AS BIGINT) AS VARCHAR) AS score_range,
       count(*) AS accounts
FROM enriched WHERE score IS NOT NULL GROUP BY ALL"""

CREDIT_REPORTING_JOB = f"""
SELECT report, average_credit_score, employment_status, score_range, account_count,
       user_uuid, bank_name, no_active_bank_accounts, total_outstanding_balance
FROM (
  SELECT 'average_credit_score' AS report, * FROM ({AVERAGE_CREDIT_SCORE})
  UNION ALL BY NAME SELECT 'employment_status_counts' AS report, * FROM ({EMPLOYMENT_STATUS_COUNTS})
  UNION ALL BY NAME SELECT 'score_range_counts' AS report, * FROM ({SCORE_RANGE_COUNTS})
  UNION ALL BY NAME SELECT 'enriched_bank_data' AS report, * FROM ({ENRICHED_BANK_DATA}))"""

MONTHLY_CREDIT_SNAPSHOT = _WITH + """,
dated AS (SELECT * FROM parsed WHERE account_id IS NOT NULL AND pulled_at IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(pulled_at)), max(pulled_at), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM dated
),
known AS (
  SELECT m.month, d.*, row_number() OVER (PARTITION BY m.month, account_id ORDER BY pulled_at DESC, file_path) AS rn
  FROM months m JOIN dated d ON d.pulled_at < m.month + INTERVAL 1 MONTH
)
SELECT month, count(*) AS accounts, count(score) AS scored, avg(score) AS average_score,
       CAST(sum(outstanding_balance) AS BIGINT) AS outstanding_balance
FROM known WHERE rn = 1 GROUP BY month"""
