"""Data-quality checks.

Row-level checks return the violating rows; a check passes when there are none.
The nine declared tests run as one aggregation per table plus one grouped count per
uniqueness test, so the whole suite reads each table once or twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.functions.rules import pct_change
from bankmart.specs import LOAN_STATUSES

LOAN_AMOUNT_MIN = 0
LOAN_AMOUNT_MAX = 1000000


class MissingColumnsError(ValueError):
    """A delivered table lacks required columns."""


def missing_columns(columns, required) -> list[str]:
    """Required names absent from ``columns``, in required order, case-sensitive."""
    present = set(columns)
    return [c for c in required if c not in present]


def validate_required_columns(df: DataFrame, required, table: str) -> None:
    """Raise one error naming every missing required column of ``table``."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise MissingColumnsError(f"table {table}: missing required columns {missing}")


def required_columns_report(spark: SparkSession, tables: dict) -> DataFrame:
    """One row per table: the missing required columns and whether it passed.

    ``tables`` maps a table name to ``(DataFrame, required names)``.
    """
    rows = []
    for name, (df, required) in tables.items():
        missing = missing_columns(df.columns, required)
        rows.append((name, missing, not missing))
    schema = T.StructType([T.StructField("table", T.StringType(), False),
                           T.StructField("missing", T.ArrayType(T.StringType(), False), False),
                           T.StructField("passed", T.BooleanType(), False)])
    return spark.createDataFrame(rows, schema)


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def not_null_failures(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def outside_range(value, lo=LOAN_AMOUNT_MIN, hi=LOAN_AMOUNT_MAX):
    """True when a non-NULL value lies outside [lo, hi]; NULL passes."""
    return (value < F.lit(lo)) | (value > F.lit(hi))


def not_positive(value):
    """True when a non-NULL value is at or below 0; NULL passes."""
    return value <= F.lit(0)


def status_not_allowed(status, allowed=LOAN_STATUSES):
    """True when a non-NULL status is not exactly one of ``allowed`` (a CHECK constraint)."""
    return ~status.isin(*allowed)


def rule_violations(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is false; NULL passes, as in a CHECK constraint."""
    return df.where(~F.coalesce(F.expr(predicate), F.lit(True)))


def run_suite(stg_users: DataFrame, stg_loans: DataFrame) -> DataFrame:
    """The nine declared tests: ``(model, test, column, failures, passed)``."""
    user_counts = stg_users.agg(
        F.count_if(F.col("user_id").isNull()).alias("user_id_nulls"),
        F.count_if(F.col("email").isNull()).alias("email_nulls"))
    amount = F.col("valor_emprestimo")
    loan_counts = stg_loans.agg(
        F.count_if(F.col("loan_id").isNull()).alias("loan_id_nulls"),
        F.count_if(amount.isNull()).alias("amount_nulls"),
        F.count_if(outside_range(amount)).alias("amount_range"),
        F.count_if(not_positive(amount)).alias("amount_not_positive"))

    def dup_count(df, column, model):
        return (unique_failures(df, column).agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit(model).alias("model"), F.lit("unique").alias("test"),
                        F.lit(column).alias("column"), "failures"))

    def stacked(counts, model, items):
        expr = F.stack(F.lit(len(items)),
                       *[x for test, col, field in items
                         for x in (F.lit(test), F.lit(col), F.col(field))])
        return counts.select(F.lit(model).alias("model"), expr.alias("test", "column", "failures"))

    parts = [
        dup_count(stg_users, "user_id", "stg_users"),
        dup_count(stg_users, "email", "stg_users"),
        dup_count(stg_loans, "loan_id", "stg_loans"),
        stacked(user_counts, "stg_users", [("not_null", "user_id", "user_id_nulls"),
                                           ("not_null", "email", "email_nulls")]),
        stacked(loan_counts, "stg_loans", [("not_null", "loan_id", "loan_id_nulls"),
                                           ("not_null", "valor_emprestimo", "amount_nulls"),
                                           ("accepted_range", "valor_emprestimo", "amount_range"),
                                           ("positive_amounts", "valor_emprestimo",
                                            "amount_not_positive")]),
    ]
    result = reduce(DataFrame.unionByName, parts)
    return result.select("model", "test", "column", F.col("failures").cast("long"),
                         (F.col("failures") == 0).alias("passed"))


def quarantine_reasons(loans: DataFrame) -> DataFrame:
    """``loans`` plus ``reasons``: the failed rule names, in rule order."""
    amount = F.col("amount")
    checks = [
        ("amount_null", amount.isNull()),
        ("amount_out_of_range", F.coalesce(outside_range(amount), F.lit(False))),
        ("amount_not_positive", F.coalesce(not_positive(amount), F.lit(False))),
        ("status_not_allowed", F.coalesce(status_not_allowed(F.col("status")), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return loans.withColumn("reasons", reasons)


def rowcount_changes(metrics: DataFrame) -> DataFrame:
    """Each load run with the previous run of the same table (by time).

    Equal timestamps are ordered by row count ascending, NULL first. The log holds
    one row per table per run, so each per-table window is small.
    """
    order = Window.partitionBy("table").orderBy(
        F.col("timestamp").asc(), F.col("rows_extracted").asc_nulls_first())
    return metrics.select(
        "table", "timestamp",
        F.lag("rows_extracted").over(order).alias("last_count"),
        F.col("rows_extracted").alias("current_count"),
        F.row_number().over(order).alias("_pos"))


def rowcount_anomalies(metrics: DataFrame, threshold_pct: float = 30.0) -> DataFrame:
    """Runs whose count changed by ``threshold_pct`` percent or more."""
    changes = rowcount_changes(metrics).where(F.col("_pos") > 1)
    changes = changes.withColumn("change_pct", pct_change(F.col("current_count"),
                                                          F.col("last_count")))
    return (changes.where(F.col("last_count").isNotNull() & (F.col("last_count") != 0)
                          & F.col("current_count").isNotNull()
                          & (F.col("change_pct") >= F.lit(float(threshold_pct))))
            .select("table", "timestamp", "last_count", "current_count", "change_pct"))


def latest_rowcounts(metrics: DataFrame) -> DataFrame:
    """Newest load count per table; ties on the newest time take the greatest count."""
    newest = F.max(F.struct(F.col("timestamp"), F.col("rows_extracted")))
    return (metrics.groupBy("table").agg(newest.alias("_n"))
            .select("table", F.col("_n.timestamp").alias("last_timestamp"),
                    F.col("_n.rows_extracted").alias("rows_extracted")))


def quality_status(results: DataFrame) -> DataFrame:
    """One row summing up test results: tests, failed tests, and the exit status."""
    failed = F.count_if(~F.col("passed"))
    return results.agg(F.count(F.lit(1)).alias("tests"), failed.alias("failed_tests"),
                       F.when(failed == 0, 0).otherwise(1).alias("exit_status"))


def missed_load_days(metrics: DataFrame) -> DataFrame:
    """Runs of days without a load record, per table.

    A table is due every day (UTC) from its first logged day to the newest day in the
    whole log; any record of a day counts, whatever its row count.
    """
    days = metrics.select("table", F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))
                          .alias("day")).distinct()
    newest = days.agg(F.max("day")).first()[0]
    # One day after the newest ends every table's last gap.
    end = days.select("table").distinct().withColumn("day", F.date_add(F.lit(newest).cast("date"), 1))
    following = F.lead("day").over(Window.partitionBy("table").orderBy("day"))
    gaps = days.unionByName(end).withColumn("next_day", following)
    missed = F.datediff("next_day", "day") - 1
    return gaps.where(missed > 0).select(
        "table", F.date_add("day", 1).alias("first_missed_day"),
        F.date_sub("next_day", 1).alias("last_missed_day"), missed.cast("long").alias("missed_days"))
