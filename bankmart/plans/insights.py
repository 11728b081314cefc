"""Further analyses of the card and customer data, beyond the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.rules import zero_if_null
from bankmart.operators import marts, report
from bankmart.operators.cards import dedup_by_id, with_category_key
from bankmart.operators.history import position_at_request
from bankmart.plans.cards import category_key_sql
from bankmart.plans.common import read, staged


def borrower_position_at_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each borrower had borrowed, invested and spent before requesting each loan.

    Nothing dated at or after a request plays a part, so the columns can train a risk model.
    """
    return position_at_request(*(read(spark, source_dir, name)
                                 for name in ("loans", "investments", "card_transactions")))


def card_spend_by_hour_of_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card spend, transactions and users per category key and hour of day (UTC).

    Over distinct card ids with a known time; NULL categories form their own group.
    Fraud rules tuned next to the velocity alerts need this daily rhythm.
    """
    cards = read(spark, source_dir, "card_transactions")
    rows = dedup_by_id(with_category_key(cards)).where(F.col("transaction_date").isNotNull())
    return (rows.groupBy("category_key", F.hour("transaction_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 zero_if_null(F.sum("amount")).alias("spend"),
                 F.count_distinct("user_id").alias("n_users")))


def net_balance_deciles(kpis: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Decile bands of net balance over all customers and the customers in each.

    The nine cut points come from one quantile sketch pass; the customers are then
    counted per band in a second, map-side combined pass.
    """
    balance = F.col("total_investido") - F.col("total_divida_ativa")
    cuts = kpis.select(F.percentile_approx(balance, [i / 10 for i in range(1, 10)],
                                           accuracy).alias("c")).first()["c"] or []
    band = F.lit(1)
    for cut in cuts:
        band = band + F.when(balance > F.lit(cut), 1).otherwise(0)
    counted = kpis.groupBy(band.cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.min(balance).cast("decimal(21,2)").alias("min_balance"),
        F.max(balance).cast("decimal(21,2)").alias("max_balance"))
    return counted.select("decile", "n_customers", "min_balance", "max_balance")


def customer_net_balance_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net-balance deciles of all customers, to set the segment threshold from data."""
    s = staged(spark, source_dir)
    kpis = marts.kpi_performance_geral(s["stg_users"], s["stg_investments"], s["stg_loans"],
                                       s["stg_cards"])
    return net_balance_deciles(report.customer_segments(kpis).select(
        "user_id", "total_investido",
        (F.col("total_investido") - F.col("saldo_liquido")).alias("total_divida_ativa")))


CARD_SPEND_BY_HOUR_OF_DAY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM card_transactions WHERE transaction_date IS NOT NULL)
SELECT {category_key_sql('category')} AS category_key,
       CAST(hour(transaction_date) AS INTEGER) AS hour,
       COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS spend,
       COUNT(DISTINCT user_id) AS n_users
FROM d GROUP BY 1, 2
"""

BORROWER_POSITION_AT_REQUEST_SQL = """
WITH requests AS (SELECT * FROM loans WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT r.id, COUNT(*) AS n, SUM(o.amount) AS total FROM requests r JOIN requests o
      ON o.user_id = r.user_id AND o.created_at < r.created_at GROUP BY r.id),
i AS (SELECT r.id, SUM(o.amount) AS total FROM requests r JOIN investments o
      ON o.user_id = r.user_id AND o.date_invested < CAST(r.created_at AS DATE) GROUP BY r.id),
c AS (SELECT r.id, COUNT(*) AS n, SUM(o.amount) AS total FROM requests r
      JOIN (SELECT DISTINCT * FROM card_transactions) o
      ON o.user_id = r.user_id AND o.transaction_date < r.created_at GROUP BY r.id)
SELECT x.id AS loan_id, CASE WHEN r.id IS NOT NULL THEN COALESCE(l.n, 0) END AS prior_loans,
  CAST(CASE WHEN r.id IS NOT NULL THEN COALESCE(l.total, 0) END AS DECIMAL(20,2)) AS prior_borrowed,
  CAST(CASE WHEN r.id IS NOT NULL THEN COALESCE(i.total, 0) END AS DECIMAL(20,2)) AS invested_before,
  CASE WHEN r.id IS NOT NULL THEN COALESCE(c.n, 0) END AS purchases_before,
  CAST(CASE WHEN r.id IS NOT NULL THEN COALESCE(c.total, 0) END AS DECIMAL(20,2)) AS card_spend_before
FROM loans x LEFT JOIN requests r ON r.id = x.id LEFT JOIN l ON l.id = x.id
LEFT JOIN i ON i.id = x.id LEFT JOIN c ON c.id = x.id
"""
