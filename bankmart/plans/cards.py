"""Named card-transaction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankmart.operators import cards
from bankmart.plans.common import read


def _cards(spark: SparkSession, source_dir: str) -> DataFrame:
    return read(spark, source_dir, "card_transactions")


def dedup_card_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse re-delivered card transactions to one row per id and write the table."""
    from bankmart.plans.marts import mart_warehouse
    path = f"{mart_warehouse(spark).root}/clean/card_transactions"
    cards.dedup_by_id(_cards(spark, source_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def category_normalization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered merchant-category spelling with its comparison key."""
    return cards.category_normalization(_cards(spark, source_dir))


def monthly_card_spend_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend and transaction counts per calendar month and normalized category."""
    return cards.monthly_spend_by_category(_cards(spark, source_dir))


def monthly_spend_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card spend per customer per calendar month."""
    return cards.monthly_spend_per_user(_cards(spark, source_dir))


def rolling_30d_spend_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spend per customer with a trailing thirty-day total."""
    return cards.rolling_spend(_cards(spark, source_dir), 30)


def top_categories_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's three categories with the highest spend."""
    return cards.top_categories_per_user(_cards(spark, source_dir), 3)


def card_spend_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase sessions separated by more than thirty minutes without a purchase."""
    return cards.sessions(_cards(spark, source_dir), 30)


def card_burst_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases completing five or more purchases of one customer within ten minutes."""
    return cards.burst_alerts(_cards(spark, source_dir), 5, 10)


def late_card_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that arrived after a later purchase had already arrived."""
    return cards.late_arrivals(_cards(spark, source_dir))


def card_amount_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases more than three standard deviations above the customer's mean."""
    return cards.amount_outliers(_cards(spark, source_dir), 10, 3.0)


def top_card_users_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the most transactions and their share of all."""
    return cards.top_users_share(_cards(spark, source_dir), 10)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

def category_key_sql(column: str) -> str:
    """DuckDB expression of the category comparison key."""
    return f"lower(strip_accents(regexp_replace({column}, '^\\s+|\\s+$', '', 'g')))"


DEDUP_CARD_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM card_transactions"

CATEGORY_NORMALIZATION_SQL = f"""
SELECT category AS raw_category, {category_key_sql('category')} AS category_key,
       COUNT(*) AS n_rows
FROM card_transactions GROUP BY category
"""

MONTHLY_CARD_SPEND_BY_CATEGORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_transactions WHERE transaction_date IS NOT NULL)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       {category_key_sql('category')} AS category_key,
       COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_amount,
       COUNT(DISTINCT user_id) AS n_users
FROM d GROUP BY 1, 2
"""

MONTHLY_SPEND_PER_USER_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_transactions
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL)
SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM d GROUP BY 1, 2
"""

ROLLING_30D_SPEND_PER_USER_SQL = """
WITH p AS (SELECT DISTINCT * FROM card_transactions
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
d AS (SELECT user_id, CAST(transaction_date AS DATE) AS day, SUM(COALESCE(amount, 0)) AS a,
             COUNT(*) AS n
      FROM p GROUP BY 1, 2)
SELECT user_id, day, CAST(a AS DECIMAL(20,2)) AS day_amount,
       CAST(SUM(a) OVER w AS DECIMAL(20,2)) AS amount_30d, CAST(SUM(n) OVER w AS BIGINT) AS n_30d
FROM d
WINDOW w AS (PARTITION BY user_id ORDER BY day
             RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
"""

TOP_CATEGORIES_PER_USER_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM card_transactions
           WHERE user_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT user_id, {category_key_sql('category')} AS category_key, SUM(amount) AS spend
      FROM p GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY spend DESC, category_key) AS rk
      FROM s)
SELECT user_id, CAST(rk AS INTEGER) AS rank, category_key, CAST(spend AS DECIMAL(20,2)) AS spend
FROM r WHERE rk <= 3
"""

CARD_SPEND_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT id, user_id, amount, transaction_date AS ts FROM card_transactions
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT *, CASE WHEN LAG(ts) OVER w IS NULL
                       OR epoch_us(ts) - epoch_us(LAG(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY ts, id)),
g AS (SELECT *, SUM(s) OVER (PARTITION BY user_id ORDER BY ts, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS n_transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM g GROUP BY user_id, sid
"""

CARD_BURST_ALERTS_SQL = """
WITH p AS (SELECT DISTINCT id, user_id, transaction_date AS ts FROM card_transactions
           WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts)
                               RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS n
      FROM p)
SELECT id, user_id, ts AS transaction_date, CAST(n AS BIGINT) AS n_in_window FROM c WHERE n >= 5
"""

LATE_CARD_ARRIVALS_SQL = """
WITH p AS (SELECT DISTINCT id, transaction_date FROM card_transactions
           WHERE transaction_date IS NOT NULL),
m AS (SELECT *, MAX(transaction_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING
                                                        AND 1 PRECEDING) AS prior_max FROM p)
SELECT id, transaction_date, prior_max,
       CAST((epoch_us(prior_max) - epoch_us(transaction_date)) // 1000000 AS BIGINT) AS lag_seconds
FROM m WHERE transaction_date < prior_max
"""

CARD_AMOUNT_OUTLIERS_SQL = """
WITH p AS (SELECT DISTINCT id, user_id, amount FROM card_transactions
           WHERE user_id IS NOT NULL AND amount IS NOT NULL),
s AS (SELECT user_id, AVG(amount::DOUBLE) AS user_mean, STDDEV_POP(amount::DOUBLE) AS user_std
      FROM p GROUP BY user_id HAVING COUNT(*) >= 10)
SELECT p.id, p.user_id, p.amount, s.user_mean, s.user_std
FROM p JOIN s USING (user_id) WHERE p.amount::DOUBLE > s.user_mean + 3 * s.user_std
"""

TOP_CARD_USERS_SHARE_SQL = """
WITH d AS (SELECT DISTINCT id, user_id FROM card_transactions),
u AS (SELECT user_id, COUNT(*) AS n FROM d WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id,
       n AS n_transactions, n::DOUBLE / (SELECT COUNT(*) FROM d) AS share
FROM u ORDER BY n DESC, user_id LIMIT 10
"""
