"""Streaming load jobs: the loan-extract load, per-customer KPIs and row-count alerts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.rules import zero_if_null
from bankmart.operators.quality import rowcount_anomalies
from bankmart.plans.loads import apply_extract, apply_extracts, ingest, last_extract, loans_with_extract
from bankmart.session import new_work_folder
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import Warehouse
from bankmart.specs import spec_for
from bankmart.streaming.common import read_batches, run_available, write_batch

log = logging.getLogger("bankmart.streaming")


# ------------------------------------------------------------------ extract loads
def _waiting(wh: Warehouse, buffer: str) -> DataFrame | None:
    """Buffered rows of the extracts that raw does not have yet."""
    buffered, done = read_batches(wh.spark, buffer), last_extract(wh)
    if buffered is None:
        return None
    buffered = buffered.drop("batch")
    return buffered if done is None else buffered.where(F.col("extract_seq") > done)


def extract_buffer_update(wh: Warehouse, buffer: str):
    """Micro-batch function: buffer arriving extract rows and apply every complete extract.

    Extracts arrive in delivery order, so an extract is complete once a row of a later one has
    arrived. Raw remembers the last extract applied, so a restart (or a replayed micro-batch) never
    applies one twice. The buffer is partitioned by extract, and only waiting ones are read.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, buffer, batch_id, partition_by="extract_seq")
        waiting = _waiting(wh, buffer)
        newest = waiting.agg(F.max("extract_seq")).first()[0] if waiting is not None else None
        if newest is not None:
            apply_extracts(batch.sparkSession, wh, waiting, until_seq=newest - 1)
    return apply


def _loans_warehouse(spark: SparkSession, source: ParquetSource, work: str) -> Warehouse:
    """The warehouse of a stream's work folder, holding at least the first load of loans."""
    wh = Warehouse(spark, f"{work}/warehouse")
    if not wh.raw_exists("loans"):
        ingest(spark, source, wh, (spec_for("loans"),))
    return wh


def stream_loan_extract_upsert(spark: SparkSession, source_dir: str,
                               max_files_per_trigger: int | None = None,
                               work_folder: str | None = None, input_ended: bool = False) -> DataFrame:
    """The loan-extract load run continuously over the delivered extracts.

    Called again with the same ``work_folder``, the load resumes where it stopped. More rows of the
    newest extract may still arrive, so it stays buffered; the result shows the loans as they are
    with what has arrived of it. With ``input_ended`` it is applied for good.
    """
    work = work_folder or new_work_folder(spark, "stream-extracts")
    source = ParquetSource(source_dir)
    wh, buffer = _loans_warehouse(spark, source, work), f"{work}/buffer"
    stream = source.read_stream(spark, "loan_extract", max_files_per_trigger)
    run_available(stream, f"{work}/checkpoints/extracts", extract_buffer_update(wh, buffer))
    waiting = _waiting(wh, buffer)
    if waiting is None:
        return wh.read_raw("loans")
    if input_ended:
        apply_extracts(spark, wh, waiting)
        return wh.read_raw("loans")
    return loans_with_extract(wh, waiting)


class TooManyRecordsError(ValueError):
    """More records of an extract arrived than its sender declared."""


def apply_complete_extracts(wh: Warehouse, feed: DataFrame, declared: dict[int, int]) -> list[int]:
    """Apply every extract of which all declared records have arrived, up to the first incomplete one.

    ``feed`` holds all records that arrived so far, ``declared`` the number of records of each
    extract. Returns the declared extracts still held back. Undeclared ones are left alone.
    """
    wh.finish("raw", "loans")
    arrived = dict(feed.groupBy("extract_seq").count().collect())
    for seq, count in sorted(declared.items()):
        if arrived.get(seq, 0) > count:
            raise TooManyRecordsError(f"extract {seq}: {arrived[seq]} records arrived, {count} were declared")
    done = last_extract(wh)
    left = [seq for seq in sorted(declared) if done is None or seq > done]
    while left and arrived.get(left[0], 0) == declared[left[0]]:
        seq = left.pop(0)
        apply_extract(wh, feed.where(F.col("extract_seq") == seq), seq)
    return left


def stream_complete_loan_extracts(spark: SparkSession, source_dir: str,
                                  max_files_per_trigger: int | None = None,
                                  work_folder: str | None = None) -> DataFrame:
    """Raw loans after a continuous load that applies each extract once it is known to be complete.

    Records arrive one by one and in any order; the sender's manifest tells how many there are of
    each extract. An incomplete extract holds back all later ones; a warning names them. Called again
    with the same ``work_folder``, the load resumes.
    """
    work = work_folder or new_work_folder(spark, "stream-complete-extracts")
    source = ParquetSource(source_dir)
    wh, buffer = _loans_warehouse(spark, source, work), f"{work}/buffer"
    manifest = source.read(spark, "loan_feed_manifest").groupBy("extract_seq").agg(F.sum("n_records"))
    declared = dict(manifest.collect())
    stream = source.read_stream(spark, "loan_feed", max_files_per_trigger)

    def arrived() -> DataFrame:
        feed = read_batches(spark, buffer)
        return source.read(spark, "loan_feed").limit(0) if feed is None else feed.drop("batch")

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, buffer, batch_id, partition_by="extract_seq")
        apply_complete_extracts(wh, arrived(), declared)

    run_available(stream, f"{work}/checkpoints/feed", apply)
    if held := apply_complete_extracts(wh, arrived(), declared):
        log.warning("table loans: extracts %s are held back, the first of them is incomplete", held)
    return wh.read_raw("loans")


# ------------------------------------------------------------------ customer KPIs
def activity_stream(loans: DataFrame, investments: DataFrame, cards: DataFrame) -> DataFrame:
    """One stream of ``(user_id, invested, debt, spend)`` amounts from three sources."""
    money = "decimal(10,2)"
    none = F.lit(None).cast(money)
    return (loans.where(F.col("status") == "active")
            .select("user_id", none.alias("invested"), F.col("amount").alias("debt"),
                    none.alias("spend"))
            .unionByName(investments.select("user_id", F.col("amount").alias("invested"),
                                            none.alias("debt"), none.alias("spend")))
            .unionByName(cards.select("user_id", none.alias("invested"), none.alias("debt"),
                                      F.col("amount").alias("spend")))
            .where(F.col("user_id").isNotNull()))


def running_totals(activity: DataFrame) -> DataFrame:
    """Per-user running sums, kept in the streaming state store (one row per user)."""
    return activity.groupBy("user_id").agg(F.sum("invested").alias("invested"),
                                           F.sum("debt").alias("debt"),
                                           F.sum("spend").alias("spend"))


def totals_log(path: str):
    """Micro-batch function appending the updated users' running totals.

    Each micro-batch writes only the users it changed into its own folder (a
    replayed batch overwrites that folder), so the cost per batch follows the
    batch, not the number of customers.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return apply


def latest_totals(spark: SparkSession, path: str) -> DataFrame | None:
    """Each user's totals from the newest micro-batch that updated them."""
    log = read_batches(spark, path)
    if log is None:
        return None
    newest = F.max_by(F.struct("invested", "debt", "spend"), F.col("batch"))
    return (log.groupBy("user_id").agg(newest.alias("_t"))
            .select("user_id", "_t.invested", "_t.debt", "_t.spend"))


def stream_user_kpis(spark: SparkSession, source_dir: str,
                     max_files_per_trigger: int | None = None,
                     work_folder: str | None = None) -> DataFrame:
    """Per-customer KPIs kept current while loans, investments and cards stream in.

    Called again with the same ``work_folder``, the job resumes where it stopped.
    """
    work = work_folder or new_work_folder(spark, "stream-kpis")
    source = ParquetSource(source_dir)
    activity = activity_stream(*[source.read_stream(spark, n, max_files_per_trigger)
                                 for n in ("loans", "investments", "card_transactions")])
    totals_path = f"{work}/user_totals"
    run_available(running_totals(activity), f"{work}/checkpoints/kpis", totals_log(totals_path),
                  output_mode="update")
    users = source.read(spark, "users").select(F.col("id").alias("user_id"),
                                               F.col("name").alias("nome_completo"))
    totals = latest_totals(spark, totals_path)
    if totals is not None:
        users = users.join(totals, "user_id", "left")
    else:
        users = users.select("*", *[F.lit(None).alias(c) for c in ("invested", "debt", "spend")])
    return users.select("user_id", "nome_completo",
                        zero_if_null(F.col("invested")).alias("total_investido"),
                        zero_if_null(F.col("debt")).alias("total_divida_ativa"),
                        zero_if_null(F.col("spend")).alias("gastos_totais_cartao"))


# ---------------------------------------------------------------- row-count alerts
def rowcount_alert_update(wh: Warehouse, log_path: str, threshold_pct: float = 30.0):
    """Micro-batch function: add arriving metrics rows to the log and refresh alerts.

    A late-arriving row can change which run is "previous" for its neighbours, so
    the alerts are recomputed from the full log (one row per table per run: small
    at any data size) and written as the alert table's new content.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_path, batch_id)
        log = read_batches(batch.sparkSession, log_path).drop("batch")
        wh.write_mart(rowcount_anomalies(log, threshold_pct), "rowcount_alerts")
    return apply


def stream_rowcount_alerts(spark: SparkSession, source_dir: str,
                           max_files_per_trigger: int | None = None,
                           work_folder: str | None = None) -> DataFrame:
    """Row-count anomaly alerts raised as load-metrics rows arrive.

    Called again with the same ``work_folder``, the job resumes where it stopped.
    """
    work = work_folder or new_work_folder(spark, "stream-rowcounts")
    wh = Warehouse(spark, f"{work}/warehouse")
    stream = ParquetSource(source_dir).read_stream(spark, "ingestion_metrics",
                                                   max_files_per_trigger)
    run_available(stream, f"{work}/checkpoints/rowcounts",
                  rowcount_alert_update(wh, f"{work}/log"))
    return wh.read_mart("rowcount_alerts")
