"""Approximate summaries and reproducible sampling of the large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.functions.rules import month_start
from bankmart.operators.cards import dedup_by_id, with_category_key

_UNIT_BITS = 53


def distinct_users_by_month(cards: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct card users per calendar month.

    Sketches are merged map-side, so the shuffle carries one small sketch per
    month and partition; re-delivered rows cannot change a distinct count.
    """
    rows = cards.where(F.col("transaction_date").isNotNull() & F.col("user_id").isNotNull())
    return (rows.groupBy(month_start(F.col("transaction_date")).alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def amount_quantiles(loans: DataFrame, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of loan amount per stored status (Greenwald-Khanna sketches)."""
    rows = loans.where(F.col("amount").isNotNull())
    agg = rows.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("status", "n_loans",
                      *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def heavy_users(cards: DataFrame, min_share: float = 0.01, rsd: float = 0.01,
                candidate_margin: float = 0.10, report_margin: float = 0.05) -> DataFrame:
    """Users holding at least ``min_share`` of all distinct card transactions.

    One pass counts delivered rows per user (map-side combined) and estimates the
    number of distinct transactions with a HyperLogLog sketch (relative error
    ``rsd``, about 1%). A user can only reach the share if its delivered rows
    reach it, so only users with at least ``(1 - candidate_margin) * min_share`` of
    the estimate become candidates - at most ``rows / (that share * estimate)`` of
    them, a bound known before they are broadcast - and their distinct
    transactions are counted exactly. Users at ``(1 - report_margin) * min_share``
    of the estimate or more are reported: with these margins every user at the
    share is reported and none far below it, for estimate errors up to 5%.
    """
    totals = cards.agg(F.count(F.lit(1)).alias("rows"),
                       F.approx_count_distinct("id", rsd).alias("ids")).first()
    total_rows, est_ids = int(totals["rows"]), int(totals["ids"])
    if est_ids == 0:
        return cards.sparkSession.createDataFrame([], "user_id bigint, approx_share double")
    floor = (1 - candidate_margin) * min_share
    per_user = (cards.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("_rows")))
    candidates = per_user.where(F.col("_rows") >= F.lit(floor * est_ids)).select("user_id")
    bound = int(total_rows / (floor * est_ids)) + 1
    if candidates.count() > bound:
        raise RuntimeError("candidate heavy users exceed their proven bound")
    exact = (cards.join(F.broadcast(candidates), "user_id", "left_semi")
             .groupBy("user_id").agg(F.count_distinct("id").alias("_ids")))
    share = F.col("_ids") / F.lit(float(est_ids))
    return (exact.where(share >= F.lit((1 - report_margin) * min_share))
            .select("user_id", share.alias("approx_share")))


def unit_hash(seed: int, key: Column) -> Column:
    """A reproducible uniform value in [0, 1) per key (the same for every copy of a row)."""
    bits = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << _UNIT_BITS))
    return bits.cast("double") / F.lit(float(1 << _UNIT_BITS))


def stratified_sample(cards: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each distinct card id is chosen independently with probability ``fraction``.

    The choice is a hash of (seed, id), so it does not depend on partitioning,
    every copy of a re-delivered row gets the same choice, and rows are sampled
    before deduplication - only the sample is shuffled. Strata are category keys;
    every stratum is sampled at the same rate.
    """
    chosen = cards.where(unit_hash(seed, F.col("id")) < F.lit(fraction))
    sample = dedup_by_id(with_category_key(chosen, spellings_from=cards))
    return sample.select("id", "category_key", "user_id", "amount", "transaction_date")
