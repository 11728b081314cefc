"""Card-transaction analytics.

Card transactions are the largest table, one account can hold a large share of
them, and the processor re-delivers rows. The operators therefore:

* deduplicate by id with a hash aggregate (map-side combine) where the result is
  defined over distinct ids;
* never window over a whole user: per-user sequences are split into
  ``(user_id, day)`` partitions, and the few facts that cross midnight are carried
  by small per-``(user, day)`` summaries (one row per active user-day), so a heavy
  account spreads over as many tasks as it has active days;
* aggregate before joining; broadcast the category-spelling table only after
  counting it, and leave per-user statistics to adaptive execution, which
  broadcasts them when their measured size allows and otherwise splits skewed
  partitions of the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.rules import month_start, zero_if_null
from bankmart.functions.text import category_key
from bankmart.functions.timestamps import epoch_micros
from bankmart.session import ensure_checkpoint_dir, materialize

MICROS_PER_MINUTE = 60 * 1_000_000

#: Purchases that one task puts in order, about; more purchases are dealt to more tasks.
PURCHASES_PER_TASK = 1_000_000


def dedup_by_id(cards: DataFrame, *columns: str) -> DataFrame:
    """One row per card id with the columns named (all by default).

    Re-delivered rows are exact copies, so whole rows are compared: that is a hash aggregate,
    and filters on the result reach the scan.
    """
    return (cards.select("id", *columns) if columns else cards).distinct()


#: Distinct spellings up to which the spelling-to-key table is broadcast.
MAX_BROADCAST_SPELLINGS = 1_000_000


def with_category_key(df: DataFrame, column: str = "category", out: str = "category_key",
                      spellings_from: DataFrame | None = None) -> DataFrame:
    """Add the comparison key of a category column.

    The key is computed once per distinct spelling and joined back, so the Python
    key function runs on a handful of values, not every row. The spellings are
    counted first (one narrow scan of the column); up to
    ``MAX_BROADCAST_SPELLINGS`` they are broadcast, so the large side is never
    shuffled, and beyond that the join falls back to a shuffle join. Apply it
    before deduplicating, or name the raw table in ``spellings_from``, so the
    spellings come from a narrow scan.
    """
    source = df if spellings_from is None else spellings_from
    spellings = source.select(column).where(F.col(column).isNotNull()).distinct()
    keyed = spellings.withColumn(out, category_key(F.col(column)))
    if spellings.count() <= MAX_BROADCAST_SPELLINGS:
        keyed = F.broadcast(keyed)
    return df.join(keyed, column, "left")


def category_normalization(cards: DataFrame) -> DataFrame:
    """Every delivered category spelling with its key and delivered row count."""
    counts = cards.groupBy(F.col("category").alias("raw_category")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("raw_category", category_key(F.col("raw_category")).alias("category_key"),
                         "n_rows")


def monthly_spend_by_category(cards: DataFrame) -> DataFrame:
    """Spend, transactions and users per calendar month and category key."""
    rows = dedup_by_id(with_category_key(cards), "user_id", "amount", "transaction_date", "category_key")
    rows = rows.where(F.col("transaction_date").isNotNull())
    return (rows.groupBy(month_start(F.col("transaction_date")).alias("month"), "category_key")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 zero_if_null(F.sum("amount")).alias("total_amount"),
                 F.count_distinct("user_id").alias("n_users")))


def monthly_spend_per_user(cards: DataFrame) -> DataFrame:
    """Card spend per user and calendar month over distinct transactions."""
    rows = dedup_by_id(cards, "user_id", "amount", "transaction_date").where(
        F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    return (rows.groupBy("user_id", month_start(F.col("transaction_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 zero_if_null(F.sum("amount")).alias("total_amount")))


def rolling_spend(cards: DataFrame, days: int = 30) -> DataFrame:
    """Daily spend per user with a trailing ``days``-day total and transaction count.

    Rows are first reduced to one per (user, day); the trailing window then runs
    over at most one row per calendar day of each user.
    """
    rows = dedup_by_id(cards, "user_id", "amount", "transaction_date").where(
        F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
    daily = (rows.groupBy("user_id", F.to_date("transaction_date").alias("day"))
             .agg(zero_if_null(F.sum(F.coalesce(F.col("amount"), F.lit(0)))).alias("day_amount"),
                  F.count(F.lit(1)).alias("n_day")))
    span = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
            .rangeBetween(-(days - 1), 0))
    return daily.select(
        "user_id", "day", "day_amount",
        F.sum("day_amount").over(span).cast("decimal(20,2)").alias(f"amount_{days}d"),
        F.sum("n_day").over(span).cast("long").alias(f"n_{days}d"))


def top_categories_per_user(cards: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` categories with the highest spend (ties by key)."""
    rows = dedup_by_id(with_category_key(cards), "user_id", "amount", "category", "category_key").where(
        F.col("user_id").isNotNull() & F.col("category").isNotNull() & F.col("amount").isNotNull())
    spend = rows.groupBy("user_id", "category_key").agg(F.sum("amount").alias("spend"))
    order = Window.partitionBy("user_id").orderBy(F.desc("spend"), F.asc("category_key"))
    ranked = spend.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "user_id", "rank", "category_key", F.col("spend").cast("decimal(20,2)").alias("spend"))


def _purchases(cards: DataFrame) -> DataFrame:
    """Distinct purchases with a known user and time."""
    return (dedup_by_id(cards, "user_id", "amount", "transaction_date")
            .where(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull())
            .select("id", "user_id", "amount", F.col("transaction_date").alias("ts")))


def _gap_exceeds(earlier: Column, later: Column, micros: int) -> Column:
    return F.timestamp_diff("MICROSECOND", earlier, later) > F.lit(micros)


def sessions(cards: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per-user purchase sessions split by more than ``gap_minutes`` without a purchase.

    Purchases are windowed per (user, day) and reduced to day *fragments*: runs
    within one day with no gap above the limit (this grouping reuses the window's
    partitioning, so it adds no shuffle). Every fragment but a day's first starts a
    session; whether a day's first fragment continues the previous active day is
    settled on a per-(user, day) summary windowed over each user's days, which has
    at most one row per active day however heavy the account. The number of tasks
    follows the number of purchases, so the memory of one task does not grow with it.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    tasks = max(cards.sparkSession.sparkContext.defaultParallelism, cards.count() // PURCHASES_PER_TASK)
    rows = _purchases(cards).withColumn("day", F.to_date("ts")).repartition(tasks, "user_id", "day")
    in_day = Window.partitionBy("user_id", "day").orderBy("ts", "id")
    prev = F.lag("ts").over(in_day)
    starts = prev.isNull() | _gap_exceeds(prev, F.col("ts"), gap)
    running = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_frag", F.max(F.when(starts, F.col("ts"))).over(running))
    frags = rows.groupBy("user_id", "day", "_frag").agg(
        F.max("ts").alias("_frag_end"), F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_amount"))

    # Fragments feed both the day summary and the final grouping; checkpointing them
    # to the shared folder keeps the purchases from being deduplicated twice.
    ensure_checkpoint_dir(frags.sparkSession)
    frags = frags.checkpoint(eager=True)
    days = frags.groupBy("user_id", "day").agg(
        F.min("_frag").alias("_first"), F.max("_frag_end").alias("_last"),
        F.max("_frag").alias("_last_frag"), F.count(F.lit(1)).alias("_n_frags"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    prev_last = F.lag("_last").over(by_day)
    days = days.withColumn("_day_starts", prev_last.isNull()
                           | _gap_exceeds(prev_last, F.col("_first"), gap))
    latest_start = F.greatest(F.when(F.col("_n_frags") > 1, F.col("_last_frag")),
                              F.when(F.col("_day_starts"), F.col("_first")))
    days = days.withColumn("_carry", F.max(latest_start).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)))

    frags = frags.repartition(tasks, "user_id", "day").join(
        days.select("user_id", "day", "_first", "_day_starts", "_carry"), ["user_id", "day"])
    continues = (F.col("_frag") == F.col("_first")) & ~F.col("_day_starts")
    frags = frags.withColumn("session_start",
                             F.when(continues, F.col("_carry")).otherwise(F.col("_frag")))
    return (frags.groupBy("user_id", "session_start")
            .agg(F.max("_frag_end").alias("session_end"),
                 F.sum("_n").alias("n_transactions"),
                 zero_if_null(F.sum("_amount")).alias("total_amount"))
            .select("user_id", "session_start", "session_end", "n_transactions", "total_amount"))


def burst_counts(purchases: DataFrame, window_minutes: int = 10) -> DataFrame:
    """For each purchase, same-user purchases in ``[time - window, time]`` (inclusive).

    ``purchases`` has ``id, user_id, ts``. Windows run per (user, day); purchases
    in the last ``window_minutes`` of a day are also copied into the next day as
    context rows, so windows that start before midnight stay exact.
    """
    span = window_minutes * MICROS_PER_MINUTE
    day = F.to_date("ts")
    next_midnight = F.date_add(day, 1).cast("timestamp_ntz")
    in_tail = F.timestamp_diff("MICROSECOND", F.col("ts"), next_midnight) <= F.lit(span)
    own = F.struct(day.alias("day"), F.lit(False).alias("_context"))
    carried = F.struct(F.date_add(day, 1).alias("day"), F.lit(True).alias("_context"))
    copies = F.when(in_tail, F.array(own, carried)).otherwise(F.array(own))
    rows = (purchases.select("id", "user_id", "ts", F.explode(copies).alias("_c"))
            .select("id", "user_id", "ts", "_c.day", "_c._context")
            .withColumn("_us", epoch_micros(F.col("ts"))))
    frame = Window.partitionBy("user_id", "day").orderBy("_us").rangeBetween(-span, 0)
    counted = rows.withColumn("n_in_window", F.count(F.lit(1)).over(frame))
    return counted.where(~F.col("_context")).select("id", "user_id", "ts", "n_in_window")


def burst_alerts(cards: DataFrame, min_count: int = 5, window_minutes: int = 10) -> DataFrame:
    """Purchases completing ``min_count`` or more purchases of a user within the window."""
    counts = burst_counts(_purchases(cards), window_minutes)
    return (counts.where(F.col("n_in_window") >= min_count)
            .select("id", "user_id", F.col("ts").alias("transaction_date"),
                    F.col("n_in_window").cast("long")))


def prior_max_by_id(rows: DataFrame, value: str) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among rows with a smaller id.

    Rows are written in ranges of ids of about equal size, however sparse the ids are. A running
    maximum runs inside each range, and the maxima of the ranges before (one row
    per range) supply the rest, so no single task sees every row. Rows without an id
    precede no other row.
    """
    ranges = materialize(rows.repartitionByRange("id").withColumn("_range", F.spark_partition_id()), "id-ranges")
    known = F.when(F.col("id").isNotNull(), F.col(value))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    maxima = ranges.groupBy("_range").agg(F.max(known).alias("_max")).select(
        "_range", F.max("_max").over(before).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (ranges.withColumn("_inside", F.max(known).over(inside)).join(maxima, "_range")
            .withColumn("prior_max", F.greatest("_inside", "_before"))
            .drop("_range", "_inside", "_before"))


def late_arrivals(cards: DataFrame) -> DataFrame:
    """Transactions whose time is earlier than a purchase that arrived before them.

    Re-delivered copies share their id and time, so they change neither a range's
    greatest time nor whether a row is late (a copy counted among a row's
    predecessors can only raise the maximum to the row's own time, which is not
    later than it). The running maximum therefore runs on the delivered rows, and
    only the late rows - usually a small share - are deduplicated.
    """
    rows = cards.where(F.col("transaction_date").isNotNull()).select("id", "transaction_date")
    rows = prior_max_by_id(rows, "transaction_date")
    late = rows.where(F.col("transaction_date") < F.col("prior_max")).dropDuplicates(["id"])
    return late.select("id", "transaction_date", "prior_max",
                       F.timestamp_diff("SECOND", F.col("transaction_date"), F.col("prior_max"))
                       .cast("long").alias("lag_seconds"))


def amount_outliers(cards: DataFrame, min_transactions: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Purchases more than ``sigmas`` population standard deviations above the user mean."""
    rows = dedup_by_id(cards, "user_id", "amount").where(
        F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    value = F.col("amount").cast("double")
    stats = (rows.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("user_mean"),
                  F.stddev_pop(value).alias("user_std"))
             .where(F.col("_n") >= min_transactions).drop("_n"))
    joined = rows.join(stats, "user_id")
    return (joined.where(value > F.col("user_mean") + F.lit(sigmas) * F.col("user_std"))
            .select("id", "user_id", "amount", "user_mean", "user_std"))


def top_users_share(cards: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the most distinct transactions and their share of all."""
    ids = dedup_by_id(cards, "user_id")
    total = ids.select(F.count(F.lit(1))).scalar()
    per_user = (ids.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_transactions")))
    top = per_user.orderBy(F.desc("n_transactions"), F.asc("user_id")).limit(n)
    order = Window.orderBy(F.desc("n_transactions"), F.asc("user_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id",
                      "n_transactions",
                      (F.col("n_transactions") / total.cast("double")).alias("share"))
