"""Shared plumbing for the named jobs: reading sources and building staging views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankmart.operators import staging
from bankmart.sources.tables import ParquetSource


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one operational table from a folder of ``<name>.parquet`` tables."""
    return ParquetSource(source_dir).read(spark, name)


def staged(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four staging models over the source tables, keyed by model name."""
    return {
        "stg_users": staging.stg_users(read(spark, source_dir, "users")),
        "stg_loans": staging.stg_loans(read(spark, source_dir, "loans")),
        "stg_investments": staging.stg_investments(read(spark, source_dir, "investments")),
        "stg_cards": staging.stg_cards(read(spark, source_dir, "card_transactions")),
    }
