"""Referential and duplicate checks across the operational tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.text import email_key


def orphan_summary(users: DataFrame, children: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows with NULL user_id, orphan rows and distinct orphan users.

    Each child is first reduced to one row per distinct user_id with its row count
    (partial aggregation), so the anti-join against users moves one row per user,
    not one per transaction.
    """
    known = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    parts = []
    for name, df in children.items():
        per_user = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        flagged = per_user.join(known, "user_id", "left")
        orphan = F.col("user_id").isNotNull() & F.col("_known").isNull()
        parts.append(flagged.agg(
            F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0))
            .cast("long").alias("null_user_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_users"),
        ).select(F.lit(name).alias("table"), "null_user_rows", "orphan_rows", "orphan_users"))
    return reduce(DataFrame.unionByName, parts)


def loans_before_signup(loans: DataFrame, users: DataFrame) -> DataFrame:
    """Loans requested strictly before their borrower signed up."""
    signup = users.select(F.col("id").alias("user_id"), F.col("created_at").alias("signed_up_at"))
    return (loans.where(F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
            .join(signup.where(F.col("signed_up_at").isNotNull()), "user_id")
            .where(F.col("created_at") < F.col("signed_up_at"))
            .select(F.col("id").alias("loan_id"), "user_id",
                    F.col("created_at").alias("requested_at"), "signed_up_at"))


def duplicate_emails(users: DataFrame) -> DataFrame:
    """Accounts sharing an e-mail once case and surrounding spaces are ignored."""
    keyed = users.select("id", email_key(F.col("email")).alias("email_key"))
    return (keyed.where(F.col("email_key").isNotNull()).groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.array_sort(F.collect_list("id")).alias("user_ids"))
            .where(F.col("n_users") >= 2))


def redelivered_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys delivered more than once, with the copy count and whether all copies match.

    Copies are compared on every column, NULL equal to NULL (the smallest and
    largest row struct of the key are equal exactly when all rows are).
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select(key, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def users_without_activity(users: DataFrame, children) -> DataFrame:
    """Users whose id appears as user_id in none of the child tables."""
    active = reduce(DataFrame.unionByName,
                    [c.select("user_id").where(F.col("user_id").isNotNull()) for c in children])
    return (users.select(F.col("id").alias("user_id"), F.col("name").alias("nome_completo"))
            .join(active.distinct(), "user_id", "left_anti"))


def row_differences(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Keys on which two tables disagree: ``key, difference, changed_columns``.

    ``difference`` is ``missing`` (only the source has the key), ``deleted`` (only the target has
    it) or ``stale`` (some columns differ; NULL equals NULL). Both hold a key once at most.
    """
    columns = [c for c in source.columns if c != key]
    ours = target.select(F.col(key).alias("our_key"), F.struct(*columns).alias("ours"))
    theirs = source.select(F.col(key).alias("their_key"), F.struct(*columns).alias("theirs"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("ours")[c].eqNullSafe(F.col("theirs")[c]), F.lit(c)) for c in columns]))
    difference = (F.when(F.col("our_key").isNull(), "missing").when(F.col("their_key").isNull(), "deleted")
                  .when(F.size(changed) > 0, "stale"))
    return (ours.join(theirs, F.col("our_key") == F.col("their_key"), "full_outer")
            .select(F.coalesce("our_key", "their_key").alias(key), difference.alias("difference"),
                    F.when(difference == "stale", changed).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))
            .where(F.col("difference").isNotNull()))
