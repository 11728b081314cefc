"""Named data-quality, referential and load-log jobs over the operational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.timestamps import coerce_utc
from bankmart.operators import integrity, quality
from bankmart.plans.common import read, staged
from bankmart.specs import DEFAULT_SPECS, LOANS_COLUMNS

RULE_THRESHOLD_PCT = 30.0


def check_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing values of the uniqueness tests on user id, e-mail and loan id."""
    s = staged(spark, source_dir)
    parts = []
    for model, column in (("stg_users", "user_id"), ("stg_users", "email"),
                          ("stg_loans", "loan_id")):
        fails = quality.unique_failures(s[model], column)
        parts.append(fails.select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                                  F.col(column).cast("string").alias("value"), "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing rows of the four not-null tests."""
    s = staged(spark, source_dir)
    parts = []
    for model, column, key in (("stg_users", "user_id", "user_id"),
                               ("stg_users", "email", "user_id"),
                               ("stg_loans", "loan_id", "loan_id"),
                               ("stg_loans", "valor_emprestimo", "loan_id")):
        fails = quality.not_null_failures(s[model], column)
        parts.append(fails.select(F.lit(model).alias("model"), F.lit(column).alias("column"),
                                  F.col(key).cast("long").alias("record_id")))
    return reduce(DataFrame.unionByName, parts)


def check_loan_amount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose amount lies outside 0 to 1,000,000 (both bounds accepted)."""
    loans = staged(spark, source_dir)["stg_loans"]
    return (loans.where(quality.outside_range(F.col("valor_emprestimo")))
            .select("loan_id", "valor_emprestimo"))


def check_positive_loan_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans whose amount is zero or negative."""
    loans = staged(spark, source_dir)["stg_loans"]
    return (loans.where(quality.not_positive(F.col("valor_emprestimo")))
            .select("loan_id", "valor_emprestimo"))


def check_loan_status_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans violating the declared status rule (report-only; NULL passes)."""
    loans = read(spark, source_dir, "loans")
    rule = next(s for s in DEFAULT_SPECS if s.name == "loans").business_rules[0]
    return quality.rule_violations(loans, rule).select(F.col("id").alias("loan_id"), "status")


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine declared tests over staged users and loans, one row per test."""
    s = staged(spark, source_dir)
    return quality.run_suite(s["stg_users"], s["stg_loans"])


def quarantine_invalid_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split loans into a clean table and a quarantine with reasons; returns the quarantine.

    The reasons are computed once and the flagged rows are persisted as an
    intermediate table, so both outputs come from one scan of the loans.
    """
    from bankmart.plans.marts import mart_warehouse
    wh = mart_warehouse(spark)
    loans = read(spark, source_dir, "loans")
    flagged_path = f"{wh.root}/quality/loans_flagged"
    quality.quarantine_reasons(loans).write.mode("overwrite").parquet(flagged_path)
    flagged = spark.read.parquet(flagged_path)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantine = (flagged.where(F.size("reasons") > 0)
                  .select(F.col("id").alias("loan_id"), "reasons"))
    clean.write.mode("overwrite").parquet(f"{wh.root}/quality/loans_clean")
    quarantine.write.mode("overwrite").parquet(f"{wh.root}/quality/loans_quarantine")
    return spark.read.parquet(f"{wh.root}/quality/loans_quarantine")


def orphan_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of loans, investments and card transactions whose customer is missing."""
    users = read(spark, source_dir, "users")
    children = {name: read(spark, source_dir, name)
                for name in ("loans", "investments", "card_transactions")}
    return integrity.orphan_summary(users, children)


def loans_before_signup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans requested strictly before their borrower signed up."""
    return integrity.loans_before_signup(read(spark, source_dir, "loans"),
                                         read(spark, source_dir, "users"))


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts sharing one e-mail address, case and surrounding spaces ignored."""
    return integrity.duplicate_emails(read(spark, source_dir, "users"))


def card_redelivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card transaction ids delivered more than once."""
    return integrity.redelivered_ids(read(spark, source_dir, "card_transactions"))


def users_without_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no loan, no investment and no card transaction."""
    children = [read(spark, source_dir, n) for n in ("loans", "investments", "card_transactions")]
    return integrity.users_without_activity(read(spark, source_dir, "users"), children)


def required_columns_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each delivered table against its required column names."""
    tables = {spec.name: (read(spark, source_dir, spec.name), spec.required_columns)
              for spec in DEFAULT_SPECS}
    tables["loan_extract"] = (read(spark, source_dir, "loan_extract"), LOANS_COLUMNS)
    return quality.required_columns_report(spark, tables)


def _mark_columns(spark: SparkSession, source_dir: str):
    for spec in DEFAULT_SPECS:
        yield spec.name, spec.timestamp_column, read(spark, source_dir, spec.name)
    yield "loan_extract", "created_at", read(spark, source_dir, "loan_extract")


def null_timestamp_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, load-mark values that are NULL after coercion, with a warning flag."""
    parts = []
    for table, column, df in _mark_columns(spark, source_dir):
        coerced = coerce_utc(column, df.schema[column].dataType)
        parts.append(df.agg(F.count_if(coerced.isNull()).cast("long").alias("null_count"))
                     .select(F.lit(table).alias("table"), F.lit(column).alias("column"),
                             "null_count", (F.col("null_count") > 0).alias("warn")))
    return reduce(DataFrame.unionByName, parts)


def high_water_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greatest coerced mark value per source table (NULL when there is none)."""
    parts = []
    for spec in DEFAULT_SPECS:
        df = read(spark, source_dir, spec.name)
        column = spec.timestamp_column
        mark = F.max(coerce_utc(column, df.schema[column].dataType))
        parts.append(df.agg(mark.alias("mark")).select(
            F.lit(spec.name).alias("table"), F.lit(column).alias("mark_column"), "mark"))
    return reduce(DataFrame.unionByName, parts)


def latest_rowcount_per_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent recorded load row count of each table in the load log."""
    return quality.latest_rowcounts(read(spark, source_dir, "ingestion_metrics"))


def rowcount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load runs whose row count changed by 30% or more against the previous run."""
    return quality.rowcount_anomalies(read(spark, source_dir, "ingestion_metrics"),
                                      RULE_THRESHOLD_PCT)


def fail_on_quality_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of failed data tests and the exit status a scheduler's test step ends with."""
    return quality.quality_status(run_quality_suite(spark, source_dir))


def missed_load_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in the load log: days on which a table's daily load left no record."""
    return quality.missed_load_days(read(spark, source_dir, "ingestion_metrics"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

MISSED_LOAD_DAYS_SQL = """
WITH days AS (SELECT DISTINCT "table", CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
              FROM ingestion_metrics),
due AS (SELECT "table", CAST(UNNEST(generate_series(MIN(day), (SELECT MAX(day) FROM days),
                                                    INTERVAL 1 DAY)) AS DATE) AS day
        FROM days GROUP BY "table"),
missed AS (SELECT "table", day, day - CAST(ROW_NUMBER() OVER (PARTITION BY "table" ORDER BY day)
                                           AS INTEGER) AS gap
           FROM due ANTI JOIN days USING ("table", day))
SELECT "table", MIN(day) AS first_missed_day, MAX(day) AS last_missed_day, COUNT(*) AS missed_days
FROM missed GROUP BY "table", gap
"""

CHECK_UNIQUE_VALUES_SQL = """
SELECT 'stg_users' AS model, 'user_id' AS "column", CAST(id AS VARCHAR) AS value,
       COUNT(*) AS occurrences FROM users WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_users', 'email', email, COUNT(*) FROM users WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'stg_loans', 'loan_id', CAST(id AS VARCHAR), COUNT(*) FROM loans WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
"""

CHECK_NOT_NULL_SQL = """
SELECT 'stg_users' AS model, 'user_id' AS "column", id AS record_id FROM users WHERE id IS NULL
UNION ALL SELECT 'stg_users', 'email', id FROM users WHERE email IS NULL
UNION ALL SELECT 'stg_loans', 'loan_id', id FROM loans WHERE id IS NULL
UNION ALL SELECT 'stg_loans', 'valor_emprestimo', id FROM loans WHERE amount IS NULL
"""

CHECK_LOAN_AMOUNT_RANGE_SQL = """
SELECT id AS loan_id, amount AS valor_emprestimo FROM loans WHERE amount < 0 OR amount > 1000000
"""

CHECK_POSITIVE_LOAN_AMOUNTS_SQL = """
SELECT id AS loan_id, amount AS valor_emprestimo FROM loans WHERE amount <= 0
"""

CHECK_LOAN_STATUS_RULE_SQL = """
SELECT id AS loan_id, status FROM loans
WHERE status IS NOT NULL AND status NOT IN ('active', 'paid', 'defaulted')
"""

RUN_QUALITY_SUITE_SQL = """
WITH r AS (
  SELECT 'stg_users' AS model, 'unique' AS test, 'user_id' AS "column",
         (SELECT COUNT(*) FROM (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id
                                HAVING COUNT(*) > 1)) AS failures
  UNION ALL SELECT 'stg_users', 'not_null', 'user_id', (SELECT COUNT(*) FROM users WHERE id IS NULL)
  UNION ALL SELECT 'stg_users', 'not_null', 'email', (SELECT COUNT(*) FROM users WHERE email IS NULL)
  UNION ALL SELECT 'stg_users', 'unique', 'email',
         (SELECT COUNT(*) FROM (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email
                                HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_loans', 'unique', 'loan_id',
         (SELECT COUNT(*) FROM (SELECT id FROM loans WHERE id IS NOT NULL GROUP BY id
                                HAVING COUNT(*) > 1))
  UNION ALL SELECT 'stg_loans', 'not_null', 'loan_id', (SELECT COUNT(*) FROM loans WHERE id IS NULL)
  UNION ALL SELECT 'stg_loans', 'not_null', 'valor_emprestimo',
         (SELECT COUNT(*) FROM loans WHERE amount IS NULL)
  UNION ALL SELECT 'stg_loans', 'accepted_range', 'valor_emprestimo',
         (SELECT COUNT(*) FROM loans WHERE amount < 0 OR amount > 1000000)
  UNION ALL SELECT 'stg_loans', 'positive_amounts', 'valor_emprestimo',
         (SELECT COUNT(*) FROM loans WHERE amount <= 0))
SELECT model, test, "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""

QUARANTINE_INVALID_LOANS_SQL = """
WITH r AS (
  SELECT id,
         list_filter([CASE WHEN amount IS NULL THEN 'amount_null' END,
                      CASE WHEN amount < 0 OR amount > 1000000 THEN 'amount_out_of_range' END,
                      CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
                      CASE WHEN status IS NOT NULL AND status NOT IN ('active', 'paid', 'defaulted')
                           THEN 'status_not_allowed' END], lambda x: x IS NOT NULL) AS reasons
  FROM loans)
SELECT id AS loan_id, reasons FROM r WHERE len(reasons) > 0
"""

ORPHAN_RECORDS_SQL = """
SELECT t AS "table",
       CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows,
       CAST(COUNT(*) FILTER (WHERE user_id IS NOT NULL AND NOT known) AS BIGINT) AS orphan_rows,
       CAST(COUNT(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND NOT known) AS BIGINT)
         AS orphan_users
FROM (
  SELECT c.t, c.user_id, c.user_id IN (SELECT id FROM users) AS known
  FROM (SELECT 'loans' AS t, user_id FROM loans
        UNION ALL SELECT 'investments', user_id FROM investments
        UNION ALL SELECT 'card_transactions', user_id FROM card_transactions) c)
GROUP BY t
"""

LOANS_BEFORE_SIGNUP_SQL = """
SELECT l.id AS loan_id, l.user_id, l.created_at AS requested_at, u.created_at AS signed_up_at
FROM loans l JOIN users u ON u.id = l.user_id
WHERE l.created_at IS NOT NULL AND u.created_at IS NOT NULL AND l.created_at < u.created_at
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = r"""
WITH k AS (SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM users)
SELECT email_key, COUNT(*) AS n_users, list_sort(list(id)) AS user_ids
FROM k WHERE email_key IS NOT NULL AND email_key <> ''
GROUP BY email_key HAVING COUNT(*) >= 2
"""

CARD_REDELIVERY_COUNTS_SQL = """
SELECT id, COUNT(*) AS copies,
       COUNT(DISTINCT (user_id, amount, category, transaction_date)) = 1 AS identical
FROM card_transactions GROUP BY id HAVING COUNT(*) >= 2
"""

USERS_WITHOUT_ACTIVITY_SQL = """
SELECT id AS user_id, name AS nome_completo FROM users u
WHERE NOT EXISTS (SELECT 1 FROM loans l WHERE l.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM investments i WHERE i.user_id = u.id)
  AND NOT EXISTS (SELECT 1 FROM card_transactions c WHERE c.user_id = u.id)
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'users' AS "table", 'created_at' AS mark_column, MAX(created_at) AS mark FROM users
UNION ALL SELECT 'loans', 'created_at', MAX(created_at) FROM loans
UNION ALL SELECT 'investments', 'date_invested', CAST(MAX(date_invested) AS TIMESTAMP) FROM investments
UNION ALL SELECT 'card_transactions', 'transaction_date', MAX(transaction_date) FROM card_transactions
"""

LATEST_ROWCOUNT_PER_TABLE_SQL = """
SELECT "table", MAX("timestamp") AS last_timestamp,
       arg_max(rows_extracted, ("timestamp", COALESCE(rows_extracted, -1))) AS rows_extracted
FROM ingestion_metrics GROUP BY "table"
"""

ROWCOUNT_ANOMALIES_SQL = """
WITH o AS (
  SELECT "table", "timestamp", rows_extracted AS current_count,
         LAG(rows_extracted) OVER (PARTITION BY "table"
                                   ORDER BY "timestamp", rows_extracted NULLS FIRST) AS last_count,
         ROW_NUMBER() OVER (PARTITION BY "table"
                            ORDER BY "timestamp", rows_extracted NULLS FIRST) AS pos
  FROM ingestion_metrics)
SELECT "table", "timestamp", last_count, current_count,
       abs(current_count - last_count)::DOUBLE / last_count::DOUBLE * 100.0 AS change_pct
FROM o
WHERE pos > 1 AND last_count IS NOT NULL AND last_count <> 0 AND current_count IS NOT NULL
  AND abs(current_count - last_count)::DOUBLE / last_count::DOUBLE * 100.0 >= 30
"""

NULL_TIMESTAMP_COUNTS_SQL = r"""
WITH x AS (
  SELECT regexp_full_match(created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?') AS ok,
         TRY_CAST(regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' ||
                  COALESCE(NULLIF(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)', 1), ''), '00:00:00')
                  AS TIMESTAMP) AS parsed
  FROM loan_extract),
c AS (
  SELECT 'users' AS "table", 'created_at' AS "column", COUNT(*) FILTER (WHERE created_at IS NULL) AS n FROM users
  UNION ALL SELECT 'loans', 'created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM loans
  UNION ALL SELECT 'investments', 'date_invested', COUNT(*) FILTER (WHERE date_invested IS NULL) FROM investments
  UNION ALL SELECT 'card_transactions', 'transaction_date', COUNT(*) FILTER (WHERE transaction_date IS NULL) FROM card_transactions
  UNION ALL SELECT 'loan_extract', 'created_at', COUNT(*) FILTER (WHERE NOT COALESCE(ok, FALSE) OR parsed IS NULL) FROM x)
SELECT "table", "column", CAST(n AS BIGINT) AS null_count, n > 0 AS warn FROM c
"""
