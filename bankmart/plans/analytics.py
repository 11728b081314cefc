"""Named portfolio, customer and loan-extract analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankmart.operators import customers, extracts, marts, portfolio, report
from bankmart.plans.common import read, staged


def loan_portfolio_by_month_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan origination volume per request month and status."""
    return portfolio.loan_portfolio_by_month_status(read(spark, source_dir, "loans"))


def default_rate_by_rate_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of defaulted loans per one-point interest-rate band."""
    return portfolio.default_rate_by_rate_band(read(spark, source_dir, "loans"))


def loan_vintage_default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default counts and amount-weighted default share per origination quarter."""
    return portfolio.loan_vintage_default_rates(read(spark, source_dir, "loans"))


def investment_mix_by_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invested amount per customer and product, one column per product code."""
    return portfolio.investment_mix_by_user(read(spark, source_dir, "investments"))


def investment_flows_by_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Money placed per product and calendar month."""
    return portfolio.investment_flows_by_type_month(read(spark, source_dir, "investments"))


def investment_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's cumulative invested amount after every day they placed money."""
    return portfolio.investment_running_totals(read(spark, source_dir, "investments"))


def debt_concentration_top_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of total active debt held by the top one percent of debtors."""
    s = staged(spark, source_dir)
    debt = (s["stg_users"].select("user_id")
            .join(marts.active_debt_totals(s["stg_loans"]), "user_id")
            .withColumnRenamed("total_divida", "debt"))
    return portfolio.debt_concentration(debt, 0.01)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide profile row per customer."""
    return customers.customer_360(*[read(spark, source_dir, n) for n in
                                    ("users", "loans", "investments", "card_transactions")])


def signup_cohort_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card activity of each sign-up month cohort in the months after sign-up."""
    return customers.signup_cohort_activity(read(spark, source_dir, "users"),
                                            read(spark, source_dir, "card_transactions"))


def segment_category_spend_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each customer segment splits its card spend across categories."""
    s = staged(spark, source_dir)
    kpis = marts.kpi_performance_geral(s["stg_users"], s["stg_investments"], s["stg_loans"],
                                       s["stg_cards"])
    return customers.segment_category_spend_share(report.customer_segments(kpis),
                                                  read(spark, source_dir, "card_transactions"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that are probably one person, linked transitively."""
    return customers.identity_clusters(read(spark, source_dir, "users"))


def coerce_extract_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered request-time text of the loan extracts, parsed to UTC timestamps."""
    return extracts.coerced_times(read(spark, source_dir, "loan_extract"))


def incremental_loan_delta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract rows passing the strict high-water-mark filter against the loaded loans."""
    return extracts.incremental_delta(read(spark, source_dir, "loans"),
                                      read(spark, source_dir, "loan_extract"))


def batch_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys delivered more than once within one loan extract."""
    return extracts.duplicate_keys(read(spark, source_dir, "loan_extract"),
                                   read(spark, source_dir, "loans"))


def extract_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract: new keys, updates, re-sends, keyless rows and unreadable times."""
    return extracts.change_summary(read(spark, source_dir, "loan_extract"),
                                   read(spark, source_dir, "loans"))


def loan_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes delivered for loans already loaded."""
    return extracts.status_transitions(read(spark, source_dir, "loan_extract"),
                                       read(spark, source_dir, "loans"))


def loan_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of loan statuses, written as a table."""
    from bankmart.plans.marts import mart_warehouse
    path = f"{mart_warehouse(spark).root}/history/loan_status"
    history = extracts.status_history(read(spark, source_dir, "loans"),
                                      read(spark, source_dir, "loan_extract"))
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

LOAN_PORTFOLIO_BY_MONTH_STATUS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, status, COUNT(*) AS n_loans,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_amount,
       AVG(interest_rate::DOUBLE) AS avg_rate
FROM loans WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

DEFAULT_RATE_BY_RATE_BAND_SQL = """
SELECT CAST(floor(interest_rate) AS INTEGER) AS band, COUNT(*) AS n_loans,
       COUNT(*) FILTER (WHERE status = 'defaulted') AS n_defaulted,
       (COUNT(*) FILTER (WHERE status = 'defaulted'))::DOUBLE / COUNT(*) AS default_rate
FROM loans
WHERE interest_rate IS NOT NULL AND status IN ('active', 'paid', 'defaulted')
GROUP BY 1
"""

LOAN_VINTAGE_DEFAULT_RATES_SQL = """
SELECT CAST(date_trunc('quarter', created_at) AS DATE) AS quarter, COUNT(*) AS n_loans,
       COUNT(*) FILTER (WHERE status = 'defaulted') AS n_defaulted,
       COUNT(*) FILTER (WHERE status = 'paid') AS n_paid,
       COUNT(*) FILTER (WHERE status = 'active') AS n_active,
       (COUNT(*) FILTER (WHERE status = 'defaulted'))::DOUBLE / COUNT(*) AS default_rate,
       CASE WHEN SUM(amount) <> 0 THEN
         COALESCE(SUM(amount) FILTER (WHERE status = 'defaulted'), 0)::DOUBLE / SUM(amount)::DOUBLE
       END AS defaulted_amount_share
FROM loans WHERE created_at IS NOT NULL GROUP BY 1
"""

_TYPE_KEY = "upper(regexp_replace(type, '^\\s+|\\s+$', '', 'g'))"

INVESTMENT_MIX_BY_USER_SQL = f"""
WITH r AS (SELECT user_id, {_TYPE_KEY} AS k, amount FROM investments
           WHERE user_id IS NOT NULL AND amount IS NOT NULL)
SELECT user_id,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'LCI'), 0) AS DECIMAL(20,2)) AS lci,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'LCA'), 0) AS DECIMAL(20,2)) AS lca,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'DEBENTURE'), 0) AS DECIMAL(20,2)) AS debenture,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'ACOES'), 0) AS DECIMAL(20,2)) AS acoes,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'POUPANCA'), 0) AS DECIMAL(20,2)) AS poupanca,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'FII'), 0) AS DECIMAL(20,2)) AS fii,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'PREVIDENCIA'), 0) AS DECIMAL(20,2)) AS previdencia,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k = 'CRA'), 0) AS DECIMAL(20,2)) AS cra,
  CAST(COALESCE(SUM(amount) FILTER (WHERE k IS NULL OR k NOT IN
       ('LCI', 'LCA', 'DEBENTURE', 'ACOES', 'POUPANCA', 'FII', 'PREVIDENCIA', 'CRA')), 0)
       AS DECIMAL(20,2)) AS other
FROM r GROUP BY user_id
"""

INVESTMENT_FLOWS_BY_TYPE_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', date_invested) AS DATE) AS month, {_TYPE_KEY} AS type_key,
       COUNT(*) AS n_placements, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(DISTINCT user_id) AS n_users
FROM investments WHERE date_invested IS NOT NULL GROUP BY 1, 2
"""

INVESTMENT_RUNNING_TOTALS_SQL = """
WITH d AS (SELECT user_id, date_invested, SUM(COALESCE(amount, 0)) AS a FROM investments
           WHERE user_id IS NOT NULL AND date_invested IS NOT NULL GROUP BY 1, 2)
SELECT user_id, date_invested, CAST(a AS DECIMAL(20,2)) AS day_amount,
       CAST(SUM(a) OVER (PARTITION BY user_id ORDER BY date_invested) AS DECIMAL(20,2))
         AS cumulative_amount
FROM d
"""

DEBT_CONCENTRATION_TOP_SHARE_SQL = """
WITH d AS (SELECT l.user_id, SUM(l.amount) AS debt FROM loans l JOIN users u ON u.id = l.user_id
           WHERE l.status = 'active' GROUP BY l.user_id HAVING SUM(l.amount) > 0),
n AS (SELECT COUNT(*) AS n, CAST(ceil(COUNT(*) / 100.0) AS BIGINT) AS top_n, SUM(debt) AS total
      FROM d),
r AS (SELECT debt, ROW_NUMBER() OVER (ORDER BY debt DESC, user_id) AS rk FROM d)
SELECT n.n AS n_debtors, n.top_n,
       CAST((SELECT SUM(debt) FROM r WHERE rk <= n.top_n) AS DECIMAL(20,2)) AS top_debt,
       CAST(n.total AS DECIMAL(20,2)) AS total_debt,
       (SELECT SUM(debt) FROM r WHERE rk <= n.top_n)::DOUBLE / n.total::DOUBLE AS top_share
FROM n
"""

CUSTOMER_360_SQL = """
WITH l AS (SELECT user_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'active') AS a,
                  COUNT(*) FILTER (WHERE status = 'defaulted') AS d FROM loans GROUP BY user_id),
i AS (SELECT user_id, COUNT(*) AS n, SUM(amount) AS s FROM investments GROUP BY user_id),
c AS (SELECT user_id, COUNT(*) AS n, SUM(amount) AS s, MAX(transaction_date) AS last
      FROM (SELECT DISTINCT * FROM card_transactions) GROUP BY user_id)
SELECT u.id AS user_id, COALESCE(l.n, 0) AS n_loans, COALESCE(l.a, 0) AS n_active_loans,
       COALESCE(l.d, 0) AS n_defaulted_loans, COALESCE(i.n, 0) AS n_investments,
       COALESCE(c.n, 0) AS n_card_transactions,
       CAST(COALESCE(c.s, 0) AS DECIMAL(20,2)) AS card_spend, c.last AS last_purchase,
       CAST(COALESCE(i.s, 0) AS DECIMAL(20,2)) AS invested
FROM users u LEFT JOIN l ON l.user_id = u.id LEFT JOIN i ON i.user_id = u.id
LEFT JOIN c ON c.user_id = u.id
"""

SIGNUP_COHORT_ACTIVITY_SQL = """
WITH u AS (SELECT id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM users
           WHERE created_at IS NOT NULL),
s AS (SELECT cohort, COUNT(*) AS size FROM u GROUP BY cohort),
a AS (SELECT DISTINCT u.cohort, u.id,
             CAST((year(c.transaction_date) - year(u.cohort)) * 12
                  + month(c.transaction_date) - month(u.cohort) AS INTEGER) AS since
      FROM card_transactions c JOIN u ON u.id = c.user_id
      WHERE c.transaction_date IS NOT NULL)
SELECT a.cohort AS cohort_month, a.since AS months_since, COUNT(*) AS active_users,
       s.size AS cohort_size
FROM a JOIN s USING (cohort) WHERE a.since >= 0 GROUP BY 1, 2, 4
"""

# Every loan_extract column plus ``parsed_at``: created_at read as UTC when it has one of
# the accepted forms (date; date, space or T, time with optional fraction and zone).
PARSED_EXTRACT_SQL = r"""
SELECT *,
       CASE WHEN regexp_full_match(created_at, '(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?') THEN
         TRY_CAST(p.d || ' ' || CASE WHEN p.c = '' THEN '00:00:00' ELSE p.c END AS TIMESTAMP)
         - (CASE WHEN p.z IN ('', 'Z') THEN 0
                 ELSE (CASE WHEN substr(p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(p.z, 2, 2) AS INTEGER) * 60 + CAST(substr(p.z, 5, 2) AS INTEGER))
            END) * INTERVAL 1 MINUTE
       END AS parsed_at
FROM (SELECT *,
             regexp_extract(created_at, '^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?$',
                            ['d', 'c', 'z']) AS p
      FROM loan_extract)
"""

COERCE_EXTRACT_TIMESTAMPS_SQL = f"""
SELECT id, extract_seq, created_at AS created_at_text, parsed_at AS created_at
FROM ({PARSED_EXTRACT_SQL})
"""

INCREMENTAL_LOAN_DELTA_SQL = f"""
SELECT id, user_id, amount, status, interest_rate, parsed_at AS created_at, extract_seq
FROM ({PARSED_EXTRACT_SQL})
WHERE (SELECT MAX(created_at) FROM loans) IS NULL
   OR parsed_at > (SELECT MAX(created_at) FROM loans)
"""

BATCH_DUPLICATE_KEYS_SQL = """
SELECT extract_seq, id, COUNT(*) AS copies,
       COUNT(DISTINCT (user_id, amount, status, interest_rate, created_at, source_system)) = 1
         AS identical,
       id IN (SELECT id FROM loans) AS in_target
FROM loan_extract WHERE id IS NOT NULL GROUP BY extract_seq, id HAVING COUNT(*) >= 2
"""

LOAN_STATUS_TRANSITIONS_SQL = """
SELECT l.status AS from_status, e.status AS to_status, COUNT(*) AS n_rows,
       COUNT(DISTINCT e.id) AS n_loans
FROM loan_extract e JOIN loans l ON l.id = e.id
WHERE l.status IS DISTINCT FROM e.status
GROUP BY 1, 2
"""

LOAN_STATUS_HISTORY_SQL = """
WITH s AS (
  SELECT id AS loan_id, status, 0 AS seq FROM loans
  UNION ALL
  SELECT id, MAX(status), extract_seq FROM loan_extract
  WHERE id IS NOT NULL AND id IN (SELECT id FROM loans) GROUP BY id, extract_seq),
f AS (SELECT *, LAG(status) OVER (PARTITION BY loan_id ORDER BY seq) AS prev,
             ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY seq) AS rn FROM s),
v AS (SELECT * FROM f WHERE rn = 1 OR status IS DISTINCT FROM prev)
SELECT loan_id, status, CAST(seq AS INTEGER) AS valid_from_seq,
       CAST(LEAD(seq) OVER (PARTITION BY loan_id ORDER BY seq) AS INTEGER) AS valid_to_seq
FROM v
"""

EXTRACT_CHANGE_SUMMARY_SQL = f"""
WITH e AS (SELECT id, extract_seq, parsed_at AS created_at FROM ({PARSED_EXTRACT_SQL})),
f AS (SELECT id, MIN(extract_seq) AS first_seq FROM loan_extract WHERE id IS NOT NULL GROUP BY id),
k AS (SELECT e.*, e.id IN (SELECT id FROM loans) AS known, f.first_seq
      FROM e LEFT JOIN f USING (id))
SELECT extract_seq, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE id IS NULL) AS null_keys,
       COUNT(*) FILTER (WHERE created_at IS NULL) AS bad_times,
       COUNT(*) FILTER (WHERE id IS NOT NULL AND known) AS known_keys,
       COUNT(*) FILTER (WHERE id IS NOT NULL AND NOT known AND first_seq < extract_seq)
         AS resent_rows,
       COUNT(DISTINCT id) FILTER (WHERE id IS NOT NULL AND NOT known AND first_seq = extract_seq)
         AS new_keys,
       COUNT(*) FILTER (WHERE created_at > (SELECT MAX(created_at) FROM loans)) AS passing_rows
FROM k GROUP BY extract_seq
"""
