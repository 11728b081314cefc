"""Streaming card jobs: continuous deduplicating load, velocity alerts with a lateness
cut-off, and hourly category spend closed by an event-time watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.text import category_key
from bankmart.functions.timestamps import epoch_micros
from bankmart.operators.cards import burst_counts, prior_max_by_id
from bankmart.session import new_work_folder
from bankmart.sources.tables import ParquetSource
from bankmart.streaming.common import read_batches, run_available, write_batch

ID_BLOCK = 1 << 20


# ----------------------------------------------------------------- ingest with dedup
def upsert_new_ids(raw_path: str, block_size: int = ID_BLOCK):
    """A micro-batch function that appends only card ids the raw table lacks.

    Raw is partitioned by id block; the anti-join reads only the blocks the batch
    touches (dynamic partition pruning), and a replayed batch finds its rows
    already present, so restarts neither lose nor double a row.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.dropDuplicates(["id"])
                .withColumn("id_block", F.floor(F.col("id") / F.lit(block_size))))
        existing = read_batches(spark, raw_path)
        if existing is not None:
            touched = rows.select("id_block").distinct()
            held = existing.join(touched, "id_block", "left_semi").select("id_block", "id")
            rows = rows.join(held, ["id_block", "id"], "left_anti")
        rows.write.mode("append").partitionBy("id_block").parquet(raw_path)
    return apply


def stream_card_ingest_dedup(spark: SparkSession, source_dir: str,
                             max_files_per_trigger: int | None = None,
                             work_folder: str | None = None) -> DataFrame:
    """Continuously load card transactions into raw, one row per transaction id.

    Raw table and progress live in ``work_folder``; called again with the same folder, the
    load resumes where it stopped. Without one, a new folder is used.
    """
    work = work_folder or new_work_folder(spark, "stream-cards")
    raw = f"{work}/raw/card_transactions"
    stream = ParquetSource(source_dir).read_stream(spark, "card_transactions",
                                                   max_files_per_trigger)
    run_available(stream, f"{work}/checkpoints/ingest", upsert_new_ids(raw))
    loaded = read_batches(spark, raw)
    return spark.createDataFrame([], stream.schema) if loaded is None else loaded.drop("id_block")


# -------------------------------------------------------------------- burst alerts
def on_time_purchases(rows: DataFrame, earlier_max=None, late_days: int = 1) -> DataFrame:
    """Flag rows whose time is more than ``late_days`` before any earlier-arrived time.

    ``rows`` are distinct by id; ``earlier_max`` is the greatest time of all rows
    that arrived before them (a scalar or ``None``).
    """
    flagged = prior_max_by_id(rows, "transaction_date")
    if earlier_max is not None:
        flagged = flagged.withColumn("prior_max", F.greatest(
            F.col("prior_max"), F.lit(earlier_max).cast("timestamp_ntz")))
    cutoff = F.timestamp_add("DAY", F.lit(-late_days), F.col("prior_max"))
    return flagged.withColumn("_too_late", F.coalesce(F.col("transaction_date") < cutoff,
                                                      F.lit(False)))


def burst_alerts_on_time(cards: DataFrame, min_count: int = 5, window_minutes: int = 10,
                         late_days: int = 1) -> DataFrame:
    """Batch form of the streaming velocity check: too-late purchases are ignored."""
    rows = cards.select("id", "user_id", "transaction_date").dropDuplicates(["id"])
    kept = (on_time_purchases(rows, None, late_days)
            .where(~F.col("_too_late") & F.col("user_id").isNotNull()
                   & F.col("transaction_date").isNotNull())
            .select("id", "user_id", F.col("transaction_date").alias("ts")))
    counts = burst_counts(kept, window_minutes)
    return (counts.where(F.col("n_in_window") >= min_count)
            .select("id", "user_id", F.col("ts").alias("transaction_date"),
                    F.col("n_in_window").cast("long")))


def burst_state_update(work: str, min_count: int = 5, window_minutes: int = 10,
                       late_days: int = 1, block_size: int = ID_BLOCK):
    """Micro-batch function keeping exact velocity alerts over an arriving card stream.

    State lives in per-batch folders under ``work``: first arrivals (partitioned by
    id block), accepted purchases (partitioned by month), the greatest time seen, and
    alert updates. A late purchase can raise the count of purchases up to
    ``window_minutes`` after it, so for every (user, day) that receives purchases
    the counts are recomputed from that user's accepted purchases of the day and
    the tail of the day before. Each batch reads only the id blocks and months it
    touches, so its cost follows the batch rather than the history.
    """
    arrived_path, accepted_path = f"{work}/arrived", f"{work}/accepted"
    maxes_path, alerts_path = f"{work}/maxes", f"{work}/alerts"

    def alerts_of(accepted: DataFrame, batch_id: int) -> DataFrame:
        new = accepted.where(F.col("batch") == batch_id)
        reach = F.timestamp_add("MINUTE", F.lit(window_minutes), F.col("ts"))
        touched = (new.select("user_id", "day")
                   .unionByName(new.select("user_id", F.to_date(reach).alias("day")))
                   .distinct())
        with_context = touched.unionByName(
            touched.select("user_id", F.date_sub("day", 1).alias("day"))).distinct()
        months = [r[0] for r in
                  with_context.select(F.trunc("day", "month")).distinct().collect()]
        pool = accepted.where(F.col("month").isin(months)).join(with_context, ["user_id", "day"], "left_semi")
        counts = burst_counts(pool.select("id", "user_id", "ts"), window_minutes)
        return (counts.withColumn("day", F.to_date("ts"))
                .join(touched, ["user_id", "day"], "left_semi")
                .where(F.col("n_in_window") >= min_count)
                .select("id", "user_id", F.col("ts").alias("transaction_date"),
                        F.col("n_in_window").cast("long")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = (batch.select("id", "user_id", "transaction_date").dropDuplicates(["id"])
                .withColumn("id_block", F.floor(F.col("id") / F.lit(block_size))))
        arrived = read_batches(spark, arrived_path, before=batch_id)
        if arrived is not None:
            touched_blocks = rows.select("id_block").distinct()
            held = arrived.join(touched_blocks, "id_block", "left_semi").select("id")
            rows = rows.join(held, "id", "left_anti")
        rows = rows.cache()
        maxes = read_batches(spark, maxes_path, before=batch_id)
        earlier = None if maxes is None else maxes.agg(F.max("m")).first()[0]
        flagged = on_time_purchases(rows.drop("id_block"), earlier, late_days)
        new = (flagged.where(~F.col("_too_late") & F.col("user_id").isNotNull()
                             & F.col("transaction_date").isNotNull())
               .select("id", "user_id", F.col("transaction_date").alias("ts"),
                       F.to_date("transaction_date").alias("day"),
                       F.trunc(F.to_date("transaction_date"), "month").alias("month")))
        write_batch(new, accepted_path, batch_id, partition_by="month")
        accepted = read_batches(spark, accepted_path)
        if accepted is not None:
            write_batch(alerts_of(accepted.where(F.col("batch") <= batch_id), batch_id), alerts_path, batch_id)
        write_batch(rows.agg(F.max("transaction_date").alias("m")), maxes_path, batch_id)
        write_batch(rows.select("id", "id_block"), arrived_path, batch_id, partition_by="id_block")
        rows.unpersist()
    return apply


def final_alerts(spark: SparkSession, work: str) -> DataFrame:
    """The latest (largest) count of every alerted purchase."""
    alerts = read_batches(spark, f"{work}/alerts")
    if alerts is None:
        return spark.createDataFrame(
            [], "id bigint, user_id bigint, transaction_date timestamp_ntz, n_in_window bigint")
    latest = F.max(F.struct("n_in_window", "user_id", "transaction_date"))
    return (alerts.groupBy("id").agg(latest.alias("_a"))
            .select("id", "_a.user_id", "_a.transaction_date", "_a.n_in_window"))


def stream_card_burst_alerts(spark: SparkSession, source_dir: str,
                             max_files_per_trigger: int | None = None,
                             work_folder: str | None = None) -> DataFrame:
    """Velocity alerts on the card stream, ignoring purchases more than a day late.

    Called again with the same ``work_folder``, the job resumes where it stopped.
    """
    work = work_folder or new_work_folder(spark, "stream-bursts")
    stream = ParquetSource(source_dir).read_stream(spark, "card_transactions",
                                                   max_files_per_trigger)
    run_available(stream, f"{work}/checkpoints/bursts", burst_state_update(f"{work}/state"))
    return final_alerts(spark, f"{work}/state")


# ------------------------------------------------------- hourly spend with watermark
def hourly_category_spend(stream: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Hourly spend per category key, windows closed by an event-time watermark.

    The watermark trails the greatest event time seen in earlier micro-batches by
    ``lateness``. A window is emitted, with its final totals, once the watermark
    passes its end, and purchases arriving for a window already emitted are
    dropped. (As always with Spark watermarks, a late purchase whose window is
    still open may be counted.)
    """
    events = (stream.where(F.col("transaction_date").isNotNull())
              .withColumn("event_time", F.timestamp_micros(epoch_micros(F.col("transaction_date"))))
              .withColumn("category_key", category_key(F.col("category"))))
    return (events.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"), "category_key")
            .agg(F.count(F.lit(1)).alias("n_transactions"),
                 F.sum("amount").cast("decimal(20,2)").alias("spend"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "category_key", "n_transactions", "spend"))


def stream_category_spend_watermark(spark: SparkSession, source_dir: str,
                                    max_files_per_trigger: int | None = None,
                                    work_folder: str | None = None) -> DataFrame:
    """Hourly card spend per category from the card stream, late purchases dropped.

    Called again with the same ``work_folder``, the job resumes where it stopped.
    """
    work = work_folder or new_work_folder(spark, "stream-hourly")
    stream = ParquetSource(source_dir).read_stream(spark, "card_transactions",
                                                   max_files_per_trigger)
    sink = f"{work}/hourly_category_spend"
    run_available(hourly_category_spend(stream), f"{work}/checkpoints/hourly", sink=sink)
    return spark.read.parquet(sink)


# Reference SQL (DuckDB, tables as views under their names) for the velocity stream.
STREAM_CARD_BURST_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT id, user_id, transaction_date FROM card_transactions),
m AS (SELECT *, MAX(transaction_date) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING
                                                        AND 1 PRECEDING) AS pm FROM d),
k AS (SELECT id, user_id, transaction_date AS ts FROM m
      WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
        AND NOT COALESCE(transaction_date < pm - INTERVAL 1 DAY, FALSE)),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY user_id ORDER BY epoch_us(ts)
                               RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW) AS n FROM k)
SELECT id, user_id, ts AS transaction_date, CAST(n AS BIGINT) AS n_in_window FROM c WHERE n >= 5
"""
