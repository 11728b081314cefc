"""Customer-level analytics: profiles, cohorts, segment spend and identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.rules import month_start, zero_if_null
from bankmart.functions.text import email_key, long_name_key
from bankmart.operators.cards import dedup_by_id, with_category_key
from bankmart.operators.components import connected_components


def customer_360(users: DataFrame, loans: DataFrame, investments: DataFrame,
                 cards: DataFrame) -> DataFrame:
    """One profile row per user with activity counts across loans, investments, cards.

    Each child table is aggregated to one row per user first; the joins then all
    run on ``user_id`` with the same partitioning, so the user side is shuffled once.
    """
    loan_stats = loans.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(F.col("status") == "active").alias("n_active_loans"),
        F.count_if(F.col("status") == "defaulted").alias("n_defaulted_loans"))
    inv_stats = investments.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_investments"), F.sum("amount").alias("invested"))
    card_stats = dedup_by_id(cards).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_card_transactions"), F.sum("amount").alias("card_spend"),
        F.max("transaction_date").alias("last_purchase"))
    joined = (users.select(F.col("id").alias("user_id"))
              .join(loan_stats, "user_id", "left")
              .join(inv_stats, "user_id", "left")
              .join(card_stats, "user_id", "left"))
    zero = F.lit(0).cast("long")
    return joined.select(
        "user_id",
        F.coalesce("n_loans", zero).alias("n_loans"),
        F.coalesce("n_active_loans", zero).alias("n_active_loans"),
        F.coalesce("n_defaulted_loans", zero).alias("n_defaulted_loans"),
        F.coalesce("n_investments", zero).alias("n_investments"),
        F.coalesce("n_card_transactions", zero).alias("n_card_transactions"),
        zero_if_null(F.col("card_spend")).alias("card_spend"),
        "last_purchase",
        zero_if_null(F.col("invested")).alias("invested"))


def signup_cohort_activity(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Active users of each sign-up month cohort by months since sign-up.

    Card rows are reduced to distinct (user, month) pairs before the join.
    """
    cohorts = (users.where(F.col("created_at").isNotNull())
               .select(F.col("id").alias("user_id"),
                       month_start(F.col("created_at")).alias("cohort_month")))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (cards.where(F.col("transaction_date").isNotNull() & F.col("user_id").isNotNull())
              .select("user_id", month_start(F.col("transaction_date")).alias("month"))
              .distinct())
    joined = active.join(cohorts, "user_id")
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (joined.withColumn("months_since", since).where(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since",
                                                     "active_users", "cohort_size")


def segment_category_spend_share(segments: DataFrame, cards: DataFrame) -> DataFrame:
    """Each segment's card spend split across category keys.

    ``segments`` has ``user_id, segmento_cliente``. Card spend is first summed per
    (user, category spelling), then joined to the segments (known users only).
    """
    rows = dedup_by_id(cards).where(F.col("amount").isNotNull() & F.col("user_id").isNotNull())
    per_user = rows.groupBy("user_id", "category").agg(F.sum("amount").alias("_spend"))
    per_user = with_category_key(per_user, spellings_from=cards)
    joined = per_user.join(segments.select("user_id", "segmento_cliente"), "user_id")
    spend = (joined.groupBy("segmento_cliente", "category_key")
             .agg(F.sum("_spend").cast("decimal(20,2)").alias("spend")))
    # One row per (segment, category) is left, so the segment total is a small window.
    total = F.sum("spend").over(Window.partitionBy("segmento_cliente"))
    return spend.select("segmento_cliente", "category_key", "spend",
                        F.when(total != 0, F.col("spend").cast("double") / total.cast("double"))
                        .alias("share"))


def identity_links(users: DataFrame) -> DataFrame:
    """Edges ``(user_id, link_key)`` between accounts and shared identity keys."""
    keyed = users.select(F.col("id").alias("user_id"), email_key(F.col("email")).alias("_e"),
                         long_name_key(F.col("name")).alias("_n"))
    edges = (keyed.where(F.col("_e").isNotNull())
             .select("user_id", F.concat(F.lit("e:"), F.col("_e")).alias("link_key"))
             .unionByName(keyed.where(F.col("_n").isNotNull())
                          .select("user_id", F.concat(F.lit("n:"), F.col("_n")).alias("link_key"))))
    # Only keys shared by two or more accounts can link anything.
    shared = (edges.groupBy("link_key").agg(F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") >= 2).select("link_key"))
    return edges.join(shared, "link_key").select("user_id", "link_key").distinct()


def identity_clusters(users: DataFrame) -> DataFrame:
    """Accounts linked through a shared e-mail key or long identical name, transitively."""
    links = identity_links(users)
    first = links.groupBy("link_key").agg(F.min("user_id").alias("b"))
    edges = links.withColumnRenamed("user_id", "a").join(first, "link_key")
    labels = connected_components(edges).select(
        F.col("node").alias("user_id"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select("user_id", F.col("label").alias("cluster_id"), "cluster_size"))
