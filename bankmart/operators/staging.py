"""Staging models: the raw tables under their analytical column names.

They only select and rename; no cast, trim or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STG_USERS = {"id": "user_id", "name": "nome_completo", "email": "email",
             "created_at": "data_cadastro"}
STG_LOANS = {"id": "loan_id", "user_id": "user_id", "amount": "valor_emprestimo",
             "status": "status", "interest_rate": "taxa_juros", "created_at": "data_solicitacao"}
STG_INVESTMENTS = {"id": "investment_id", "user_id": "user_id", "type": "tipo_investimento",
                   "amount": "valor_investido", "date_invested": "data_investimento"}
STG_CARDS = {"id": "transaction_id", "user_id": "user_id", "amount": "valor_transacao",
             "category": "categoria", "transaction_date": "data_transacao"}

STAGING_MODELS = {
    "stg_users": ("users", STG_USERS),
    "stg_loans": ("loans", STG_LOANS),
    "stg_investments": ("investments", STG_INVESTMENTS),
    "stg_cards": ("card_transactions", STG_CARDS),
}


def rename(df: DataFrame, mapping: dict) -> DataFrame:
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def stg_users(users: DataFrame) -> DataFrame:
    return rename(users, STG_USERS)


def stg_loans(loans: DataFrame) -> DataFrame:
    return rename(loans, STG_LOANS)


def stg_investments(investments: DataFrame) -> DataFrame:
    return rename(investments, STG_INVESTMENTS)


def stg_cards(cards: DataFrame) -> DataFrame:
    return rename(cards, STG_CARDS)
