"""Looking at delivered tables before they are loaded."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.timestamps import parse_declared, parse_utc_text
from bankmart.operators.profile import profile
from bankmart.plans.common import read

log = logging.getLogger("bankmart.intake")

DELIVERED = ("users", "loans", "investments", "card_transactions", "loan_extract")


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs, distinct values and value range of every column of the delivered tables."""
    return profile({name: read(spark, source_dir, name) for name in DELIVERED})


def extract_times_by_declared_format(spark: SparkSession, source_dir: str,
                                     form: str = "dd/MM/yyyy HH:mm") -> DataFrame:
    """Request times of the loan extracts, with day-first text read instead of lost.

    Warns if some times remain NULL.
    """
    text = F.col("created_at")
    times = read(spark, source_dir, "loan_extract").select(
        "id", "extract_seq", text.alias("created_at_text"),
        parse_utc_text(text).alias("iso"), parse_declared(text, form).alias("declared"))
    read_times = times.select(
        "id", "extract_seq", "created_at_text", F.coalesce("iso", "declared").alias("created_at"),
        F.when(F.col("iso").isNotNull(), "iso").when(F.col("declared").isNotNull(), "day_first").alias("format"))
    unread = read_times.where(F.col("created_at").isNull()).count()
    if unread:
        log.warning("table loan_extract: column created_at holds %s NULL timestamps", unread)
    return read_times


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

def _profile_sql(table: str, column: str, text: str = "CAST({} AS VARCHAR)") -> str:
    return (f"SELECT '{table}' AS \"table\", '{column}' AS \"column\", COUNT(*) AS n_rows, "
            f"COUNT(*) - COUNT({column}) AS n_nulls, COUNT(DISTINCT {column}) AS n_distinct, "
            f"{text.format(f'MIN({column})')} AS min_value, {text.format(f'MAX({column})')} AS max_value FROM {table}")


_MICROS = "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"

PROFILE_SOURCE_TABLES_SQL = " UNION ALL ".join([
    *[_profile_sql("users", c) for c in ("id", "name", "email")], _profile_sql("users", "created_at", _MICROS),
    *[_profile_sql("loans", c) for c in ("id", "user_id", "amount", "status", "interest_rate")],
    _profile_sql("loans", "created_at", _MICROS),
    *[_profile_sql("investments", c) for c in ("id", "user_id", "type", "amount", "date_invested")],
    *[_profile_sql("card_transactions", c) for c in ("id", "user_id", "amount", "category")],
    _profile_sql("card_transactions", "transaction_date", _MICROS),
    *[_profile_sql("loan_extract", c) for c in ("id", "user_id", "amount", "status", "interest_rate", "created_at",
                                                "extract_seq", "source_system")]])
