"""The three marts: customer dimension, credit fact and per-customer KPIs.

Each mart takes staging-model DataFrames. Totals are aggregated per user *before*
joining (map-side partial aggregation, one row per user per side), so the joins
never multiply rows and the shuffle carries totals rather than transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.rules import default_flag, zero_if_null


def dim_clientes(stg_users: DataFrame) -> DataFrame:
    """One row per staged user, values unchanged."""
    return stg_users.select("user_id", "nome_completo", "email", "data_cadastro")


def fact_credito(stg_loans: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Every loan with its borrower's name (NULL when unknown) and a default flag."""
    names = stg_users.select("user_id", "nome_completo")
    return (stg_loans.join(names, "user_id", "left")
            .select("loan_id", "user_id", "nome_completo", "valor_emprestimo", "taxa_juros",
                    "status", default_flag(F.col("status")).alias("is_inadimplente"),
                    "data_solicitacao"))


def invested_totals(stg_investments: DataFrame) -> DataFrame:
    return (stg_investments.groupBy("user_id")
            .agg(F.sum("valor_investido").alias("total_investido")))


def active_debt_totals(stg_loans: DataFrame) -> DataFrame:
    """Principal of loans whose status is exactly 'active', per user."""
    return (stg_loans.where(F.col("status") == "active").groupBy("user_id")
            .agg(F.sum("valor_emprestimo").alias("total_divida")))


def card_spend_totals(stg_cards: DataFrame) -> DataFrame:
    """Card spend per user over every delivered row, refunds negative."""
    return (stg_cards.groupBy("user_id")
            .agg(F.sum("valor_transacao").alias("gastos_cartao")))


def kpi_performance_geral(stg_users: DataFrame, stg_investments: DataFrame,
                          stg_loans: DataFrame, stg_cards: DataFrame) -> DataFrame:
    """Invested total, active debt and card spend per user; 0 when there is none."""
    users = stg_users.select("user_id", "nome_completo")
    joined = (users
              .join(invested_totals(stg_investments), "user_id", "left")
              .join(active_debt_totals(stg_loans), "user_id", "left")
              .join(card_spend_totals(stg_cards), "user_id", "left"))
    return joined.select(
        "user_id", "nome_completo",
        zero_if_null(F.col("total_investido")).alias("total_investido"),
        zero_if_null(F.col("total_divida")).alias("total_divida_ativa"),
        zero_if_null(F.col("gastos_cartao")).alias("gastos_totais_cartao"),
    )


def apply_debt_changes(kpis: DataFrame, replaced: DataFrame, loans: DataFrame) -> DataFrame:
    """The KPI mart after ``replaced`` staged loans gave way to ``loans``.

    Adds ``debt_before``, the active debt that the mart held until now.
    """
    amount = F.col("valor_emprestimo")
    changes = (replaced.withColumn("valor_emprestimo", -amount).unionByName(loans)
               .where(F.col("status") == "active").groupBy("user_id").agg(F.sum(amount).alias("change")))
    debt = F.col("total_divida_ativa")
    return kpis.join(changes, "user_id", "left").select(
        *[(debt + zero_if_null(F.col("change"))).cast("decimal(20,2)").alias(c)
          if c == "total_divida_ativa" else F.col(c) for c in kpis.columns],
        debt.alias("debt_before"))
