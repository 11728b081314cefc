"""A small bank with one customer per typical case, and helpers to write small inputs.

All names, addresses and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

SEED_TS = dt.datetime(2024, 1, 1)

# 1 only owes, 2 is wealthy and has a single name, 3 has settled all, 4 does nothing.
USERS = [(1, "Beatriz Nogueira Lima", "bia@example.org", SEED_TS),
         (2, "Tomé", "tome@example.org", SEED_TS),
         (3, "Iara Prado", "iara@example.org", SEED_TS),
         (4, "Davi Rocha", "davi@example.org", None)]
LOANS = [(1, 1, D("800.00"), "active", D("1.90"), SEED_TS),
         (2, 1, D("200.50"), "active", None, SEED_TS),
         (3, 2, D("9999.99"), "paid", D("4.25"), SEED_TS),
         (4, 3, D("0.01"), "defaulted", D("7.00"), SEED_TS),
         (5, None, D("50.00"), "active", D("2.00"), SEED_TS)]
INVESTMENTS = [(1, 2, "LCI", D("250000.00"), dt.date(2023, 5, 2)),
               (2, 2, "FII", D("0.01"), dt.date(2023, 5, 2)),
               (3, 3, "CRA", None, dt.date(2022, 11, 30))]
CARDS = [(1, 1, D("30.25"), "Mercado", SEED_TS),
         (2, 1, D("-10.25"), "Mercado", SEED_TS),
         (3, 3, D("7.00"), None, SEED_TS),
         (4, 99, D("5.00"), "Lazer", SEED_TS)]

SCHEMAS = {
    "users": "id bigint, name string, email string, created_at timestamp_ntz",
    "loans": ("id bigint, user_id bigint, amount decimal(10,2), status string, "
              "interest_rate decimal(5,2), created_at timestamp_ntz"),
    "investments": ("id bigint, user_id bigint, type string, amount decimal(10,2), "
                    "date_invested date"),
    "card_transactions": ("id bigint, user_id bigint, amount decimal(10,2), category string, "
                          "transaction_date timestamp_ntz"),
    "loan_extract": ("id bigint, user_id bigint, amount decimal(10,2), status string, "
                     "interest_rate decimal(5,2), created_at string, extract_seq int, "
                     "source_system string"),
    "ingestion_metrics": ("`table` string, rows_extracted bigint, extraction_time_sec double, "
                          "load_time_sec double, `timestamp` timestamp"),
}

SEED = {"users": USERS, "loans": LOANS, "investments": INVESTMENTS, "card_transactions": CARDS}


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write ``{name: rows}`` as ``<folder>/<name>.parquet`` tables."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def write_seed(spark, folder: str, **overrides) -> str:
    tables = dict(SEED)
    tables.update(overrides)
    return write_tables(spark, folder, tables)
