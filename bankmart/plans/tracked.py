"""Loans loaded by their time of last change, and what follows from such a load.

A source that records when a row was last updated lets the incremental load pick up changes
of old loans, which a load by request time misses.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.rules import net_balance
from bankmart.operators import marts, staging
from bankmart.operators.integrity import row_differences
from bankmart.plans.common import read, staged
from bankmart.plans.loads import apply_landed, land_batch, load_batch, refresh
from bankmart.session import materialize, new_work_folder
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import Warehouse
from bankmart.specs import DEFAULT_SPECS, LOANS_COLUMNS, TableSpec

TRACKED_LOANS = TableSpec("loans", "id", ("created_at", "updated_at"), True, "updated_at",
                          required_columns=(*LOANS_COLUMNS, "updated_at"))


def _load(spark: SparkSession, wh: Warehouse, source_dir: str, table: str) -> None:
    load_batch(wh, read(spark, source_dir, table), TRACKED_LOANS, time.monotonic())


def loan_updates_by_updated_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw loans after a first load and one incremental load by ``updated_at``.

    The second evening's rows pass if they changed after the newest change that raw knows.
    """
    wh = Warehouse(spark, new_work_folder(spark, "tracked-loans"))
    _load(spark, wh, source_dir, "tracked_loans")
    _load(spark, wh, source_dir, "tracked_loans_next")
    return wh.read_raw("loans")


def reconcile_loans_with_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans on which raw and source disagree after the incremental load, and in which columns."""
    raw = loan_updates_by_updated_at(spark, source_dir)
    return row_differences(raw, read(spark, source_dir, "tracked_loans_next"), "id").withColumnRenamed(
        "id", "loan_id")


def incremental_kpi_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose active debt a loan load changed, after updating the stored KPI mart.

    Only loans that the load touched are read again: their old principal is taken off the
    borrower's debt and the new one added, so the mart equals one rebuilt in full.
    """
    wh = Warehouse(spark, new_work_folder(spark, "kpi-refresh"))
    _load(spark, wh, source_dir, "tracked_loans")
    models = staged(spark, source_dir)
    wh.write_mart(marts.kpi_performance_geral(models["stg_users"], models["stg_investments"],
                                              staging.stg_loans(wh.read_raw("loans")), models["stg_cards"]),
                  "kpi_performance_geral")

    landing = land_batch(wh, read(spark, source_dir, "tracked_loans_next"), TRACKED_LOANS, time.monotonic())
    landed = wh.read_landing("loans")
    replaced = materialize(wh.read_raw("loans").join(landed.select("id"), "id", "left_semi"), "replaced-loans")
    apply_landed(wh, landing)
    refreshed = materialize(
        marts.apply_debt_changes(wh.read_mart("kpi_performance_geral"),
                                 staging.stg_loans(replaced), staging.stg_loans(landed)), "kpi-refreshed")
    wh.write_mart(refreshed.drop("debt_before"), "kpi_performance_geral")
    after = F.col("total_divida_ativa")
    return refreshed.where(F.col("debt_before") != after).select(
        "user_id", "debt_before", after.alias("debt_after"),
        net_balance(F.col("total_investido"), after).alias("saldo_liquido"))


def next_day_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credit mart after the daily chain of two evenings, the second one loading only what changed.

    Each evening, and the reader of the mart, opens the warehouse anew and finds its tables by name.
    """
    folder = new_work_folder(spark, "next-day")
    specs = [TRACKED_LOANS if spec.name == "loans" else spec for spec in DEFAULT_SPECS]
    for evening, loans in (("first", "tracked_loans"), ("second", "tracked_loans_next")):
        wh = Warehouse(spark, folder, f"{evening}_{folder[-12:]}")
        refresh(spark, ParquetSource(source_dir, {"loans": loans}), wh, specs)
    return Warehouse(spark, folder).read_mart("fact_credito")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

LOAN_UPDATES_BY_UPDATED_AT_SQL = """
WITH passed AS (
  SELECT * FROM tracked_loans_next
  WHERE updated_at > (SELECT MAX(updated_at) FROM tracked_loans)
     OR (SELECT MAX(updated_at) FROM tracked_loans) IS NULL)
SELECT * FROM passed
UNION ALL SELECT * FROM tracked_loans WHERE id NOT IN (SELECT id FROM passed)
"""

RECONCILE_LOANS_WITH_SOURCE_SQL = f"""
WITH raw AS ({LOAN_UPDATES_BY_UPDATED_AT_SQL}), compared AS (
  SELECT COALESCE(r.id, s.id) AS loan_id, r.id AS raw_id, s.id AS source_id, list_filter([
    CASE WHEN r.user_id IS DISTINCT FROM s.user_id THEN 'user_id' END,
    CASE WHEN r.amount IS DISTINCT FROM s.amount THEN 'amount' END,
    CASE WHEN r.status IS DISTINCT FROM s.status THEN 'status' END,
    CASE WHEN r.interest_rate IS DISTINCT FROM s.interest_rate THEN 'interest_rate' END,
    CASE WHEN r.created_at IS DISTINCT FROM s.created_at THEN 'created_at' END,
    CASE WHEN r.updated_at IS DISTINCT FROM s.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) AS changed
  FROM raw r FULL JOIN tracked_loans_next s ON r.id = s.id)
SELECT loan_id,
  CASE WHEN raw_id IS NULL THEN 'missing' WHEN source_id IS NULL THEN 'deleted' ELSE 'stale' END AS difference,
  CASE WHEN raw_id IS NULL OR source_id IS NULL THEN [] ELSE changed END AS changed_columns
FROM compared WHERE raw_id IS NULL OR source_id IS NULL OR len(changed) > 0
"""

INCREMENTAL_KPI_REFRESH_SQL = f"""
WITH raw AS ({LOAN_UPDATES_BY_UPDATED_AT_SQL}),
old_debt AS (SELECT user_id, SUM(amount) AS debt FROM tracked_loans WHERE status = 'active' GROUP BY user_id),
new_debt AS (SELECT user_id, SUM(amount) AS debt FROM raw WHERE status = 'active' GROUP BY user_id),
invested AS (SELECT user_id, SUM(amount) AS total FROM investments GROUP BY user_id)
SELECT u.id AS user_id, CAST(COALESCE(o.debt, 0) AS DECIMAL(20,2)) AS debt_before,
  CAST(COALESCE(n.debt, 0) AS DECIMAL(20,2)) AS debt_after,
  CAST(COALESCE(i.total, 0) - COALESCE(n.debt, 0) AS DECIMAL(21,2)) AS saldo_liquido
FROM users u LEFT JOIN old_debt o ON o.user_id = u.id LEFT JOIN new_debt n ON n.user_id = u.id
LEFT JOIN invested i ON i.user_id = u.id
WHERE COALESCE(o.debt, 0) <> COALESCE(n.debt, 0)
"""

NEXT_DAY_REFRESH_SQL = f"""
SELECT l.id AS loan_id, l.user_id, u.name AS nome_completo, l.amount AS valor_emprestimo,
       l.interest_rate AS taxa_juros, l.status, COALESCE(l.status = 'defaulted', FALSE) AS is_inadimplente,
       l.created_at AS data_solicitacao
FROM ({LOAN_UPDATES_BY_UPDATED_AT_SQL}) l LEFT JOIN users u ON l.user_id = u.id
"""
