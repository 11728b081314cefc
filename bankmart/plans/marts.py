"""Named jobs for the marts, customer segments and the customer report.

Each job takes ``(spark, source_dir)``: the folder holding the operational tables.
Jobs that must persist their result write it under the shared warehouse folder
(see :func:`mart_warehouse`) and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.text import mask_name
from bankmart.operators import marts, report
from bankmart.plans.common import staged
from bankmart.session import ensure_checkpoint_dir, env_flag, materialize
from bankmart.sources.warehouse import Warehouse


def mart_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse the stand-alone mart jobs rebuild in place."""
    return Warehouse(spark, f"{ensure_checkpoint_dir(spark)}/bankmart/warehouse")


def _kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    s = staged(spark, source_dir)
    return marts.kpi_performance_geral(s["stg_users"], s["stg_investments"], s["stg_loans"],
                                       s["stg_cards"])


def dim_clientes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: the staged user columns, rebuilt as a mart table."""
    wh = mart_warehouse(spark)
    wh.write_mart(marts.dim_clientes(staged(spark, source_dir)["stg_users"]), "dim_clientes")
    return wh.read_mart("dim_clientes")


def fact_credito(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit fact: every loan with its borrower's name and a default flag."""
    s = staged(spark, source_dir)
    wh = mart_warehouse(spark)
    wh.write_mart(marts.fact_credito(s["stg_loans"], s["stg_users"]), "fact_credito")
    return wh.read_mart("fact_credito")


def kpi_performance_geral(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer KPIs: invested total, active debt and card spend."""
    wh = mart_warehouse(spark)
    wh.write_mart(_kpis(spark, source_dir), "kpi_performance_geral")
    return wh.read_mart("kpi_performance_geral")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net balance and segment of every customer."""
    return report.customer_segments(_kpis(spark, source_dir))


def top_customers_by_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five customers with the highest net balance, names in clear."""
    return report.top_customers(_kpis(spark, source_dir), 5)


def masked_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display masking of every customer's name."""
    users = staged(spark, source_dir)["stg_users"]
    return users.select("user_id", mask_name(F.col("nome_completo")).alias("nome_mascarado"))


def customer_report(spark: SparkSession, source_dir: str, allow_pii: str | None = None,
                    n: int = 5) -> DataFrame:
    """Top-five report as JSON records, written as JSON lines in rank order.

    Names are masked unless ``allow_pii`` (default: the ``ALLOW_PII`` setting) is
    exactly ``'true'``.
    """
    setting = env_flag("ALLOW_PII") if allow_pii is None else allow_pii
    records = materialize(report.customer_report(_kpis(spark, source_dir), n, setting), "report")
    folder = f"{mart_warehouse(spark).root}/export/customer_report"
    report.write_json_lines(records, folder, order_by="rank")
    return records


def export_customer_balances(spark: SparkSession, source_dir: str,
                             allow_pii: str | None = None) -> DataFrame:
    """Every customer's masked name, net balance and segment as JSON lines."""
    setting = env_flag("ALLOW_PII") if allow_pii is None else allow_pii
    records = materialize(report.customer_balances_export(_kpis(spark, source_dir), setting), "balances")
    folder = f"{mart_warehouse(spark).root}/export/customer_balances"
    report.write_json_lines(records, folder)
    return records


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

KPI_PERFORMANCE_GERAL_SQL = """
WITH inv AS (SELECT user_id, SUM(amount) AS s FROM investments GROUP BY user_id),
debt AS (SELECT user_id, SUM(amount) AS s FROM loans WHERE status = 'active' GROUP BY user_id),
card AS (SELECT user_id, SUM(amount) AS s FROM card_transactions GROUP BY user_id)
SELECT u.id AS user_id, u.name AS nome_completo,
       CAST(COALESCE(inv.s, 0) AS DECIMAL(20,2)) AS total_investido,
       CAST(COALESCE(debt.s, 0) AS DECIMAL(20,2)) AS total_divida_ativa,
       CAST(COALESCE(card.s, 0) AS DECIMAL(20,2)) AS gastos_totais_cartao
FROM users u
LEFT JOIN inv ON u.id = inv.user_id
LEFT JOIN debt ON u.id = debt.user_id
LEFT JOIN card ON u.id = card.user_id
"""

DIM_CLIENTES_SQL = """
SELECT id AS user_id, name AS nome_completo, email, created_at AS data_cadastro FROM users
"""

FACT_CREDITO_SQL = """
SELECT l.id AS loan_id, l.user_id, u.name AS nome_completo, l.amount AS valor_emprestimo,
       l.interest_rate AS taxa_juros, l.status,
       COALESCE(l.status = 'defaulted', FALSE) AS is_inadimplente,
       l.created_at AS data_solicitacao
FROM loans l LEFT JOIN users u ON l.user_id = u.id
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH k AS ({KPI_PERFORMANCE_GERAL_SQL})
SELECT user_id, total_investido,
       CAST(total_investido - total_divida_ativa AS DECIMAL(21,2)) AS saldo_liquido,
       CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END AS segmento_cliente
FROM k
"""

TOP_CUSTOMERS_BY_BALANCE_SQL = f"""
WITH k AS ({KPI_PERFORMANCE_GERAL_SQL}),
s AS (SELECT user_id, nome_completo,
             CAST(total_investido - total_divida_ativa AS DECIMAL(21,2)) AS saldo_liquido,
             CASE WHEN total_investido > 50000 THEN 'Alta Renda' ELSE 'Varejo' END
               AS segmento_cliente
      FROM k)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY saldo_liquido DESC, user_id) AS INTEGER) AS rank,
       user_id, nome_completo, saldo_liquido, segmento_cliente
FROM s ORDER BY saldo_liquido DESC, user_id LIMIT 5
"""

# Tokens are separated by runs of space, tab, line feed, vertical tab, form feed, CR.
MASKED_CUSTOMER_NAMES_SQL = r"""
WITH t AS (
  SELECT id, name,
         list_filter(regexp_split_to_array(name, '[ \t\n\v\f\r]+'), lambda x: x <> '') AS tok
  FROM users)
SELECT id AS user_id,
       CASE WHEN name IS NULL THEN ''
            WHEN len(tok) = 0 THEN name
            WHEN len(tok) = 1 THEN tok[1]
            ELSE tok[1] || ' ' || substring(tok[2], 1, 1) || '.' END AS nome_mascarado
FROM t
"""
