import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from bankmart.plans import cards as card_jobs
from bankmart.plans import checks, loads, marts
from bankmart.streaming import cards as stream_cards
from bankmart.streaming import loads as stream_loads
from tests.oracle import rows_of


def split_table(spark, source, target, name, key, pieces):
    """Copy ``name`` into ``target`` as several files in ``key`` order, oldest first,
    so a file stream reads it in that order, one file per micro-batch."""
    df = spark.read.parquet(f"{source}/{name}.parquet")
    folder = f"{target}/{name}.parquet"
    ordered = df.repartitionByRange(pieces, key).sortWithinPartitions(key)
    ordered.write.mode("overwrite").parquet(folder)
    files = sorted((f for f in os.listdir(folder) if f.endswith(".parquet")))
    now = time.time() - 1000
    for i, f in enumerate(files):
        os.utime(f"{folder}/{f}", (now + i, now + i))
    return len(files)


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("split"))
    source = f"{data_root}/odd"
    for name, key in (("card_transactions", "id"), ("loans", "id"), ("investments", "id"),
                      ("users", "id"), ("ingestion_metrics", "timestamp")):
        split_table(spark, source, target, name, key, 4)
    extract = spark.read.parquet(f"{source}/loan_extract.parquet")
    folder = f"{target}/loan_extract.parquet"
    for i, seq in enumerate(range(1, 31, 6)):
        part = extract.where((F.col("extract_seq") >= seq) & (F.col("extract_seq") < seq + 6))
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)
    return target


def test_stream_ingest_equals_dedup(spark, data_root, split_dir):
    got = stream_cards.stream_card_ingest_dedup(spark, split_dir, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(card_jobs.dedup_card_transactions(spark, f"{data_root}/odd"))


def test_stream_ingest_single_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = stream_cards.stream_card_ingest_dedup(spark, folder)
    assert rows_of(got) == rows_of(card_jobs.dedup_card_transactions(spark, folder))


@pytest.mark.parametrize("job", [stream_cards.stream_card_ingest_dedup, stream_cards.stream_card_burst_alerts])
def test_card_streams_resume(spark, split_dir, tmp_path, job):
    """Half of the files, then a restart over all of them, gives the result of one run."""
    folder, source = tmp_path / "card_transactions.parquet", f"{split_dir}/card_transactions.parquet"
    folder.mkdir()
    files = sorted(f for f in os.listdir(source) if f.endswith(".parquet"))
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy2(f"{source}/{f}", folder / f)
        got = job(spark, str(tmp_path), 1, work_folder=str(tmp_path / "work"))
    assert rows_of(got) == rows_of(job(spark, split_dir, 1))


def test_bursts_without_accepted_purchases(spark, tmp_path):
    """A first batch whose only purchase has no user raises no alert and no error."""
    spark.sql("SELECT 1L id, CAST(NULL AS BIGINT) user_id, 'x' category, CAST(1 AS DECIMAL(10,2)) amount, "
              "TIMESTAMP_NTZ '2024-01-01 00:00:00' transaction_date").write.parquet(
                  str(tmp_path / "card_transactions.parquet"))
    assert stream_cards.stream_card_burst_alerts(spark, str(tmp_path)).count() == 0


def test_stream_bursts_match_batch(spark, data_root, split_dir):
    source = f"{data_root}/odd"
    want = rows_of(stream_cards.burst_alerts_on_time(
        spark.read.parquet(f"{source}/card_transactions.parquet")))
    got = rows_of(stream_cards.stream_card_burst_alerts(spark, split_dir, max_files_per_trigger=1))
    assert got == want
    single = rows_of(stream_cards.stream_card_burst_alerts(spark, source))
    assert single == want


def test_stream_kpis_equal_mart(spark, data_root, split_dir):
    got = stream_loads.stream_user_kpis(spark, split_dir, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(marts.kpi_performance_geral(spark, f"{data_root}/odd"))


def test_stream_rowcount_alerts(spark, data_root, split_dir):
    got = stream_loads.stream_rowcount_alerts(spark, split_dir, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(checks.rowcount_anomalies(spark, f"{data_root}/odd"))


def test_stream_extracts_equal_batch(spark, data_root, split_dir):
    got = stream_loads.stream_loan_extract_upsert(spark, split_dir, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(loads.apply_loan_extracts(spark, f"{data_root}/odd"))


def test_hourly_watermark_windows(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = stream_cards.stream_category_spend_watermark(spark, folder)
    assert out.columns == ["window_start", "window_end", "category_key", "n_transactions",
                           "spend"]
    assert out.count() > 0
    assert out.where("window_end <= window_start").count() == 0


def test_watermark_drops_late_purchases(spark, tmp_path):
    import datetime as dt
    from decimal import Decimal as D
    schema = ("id bigint, user_id bigint, amount decimal(10,2), category string, "
              "transaction_date timestamp_ntz")
    folder = tmp_path / "card_transactions.parquet"
    base = dt.datetime(2024, 3, 1, 10, 0)
    first = [(1, 1, D("10.00"), "Pet", base), (2, 1, D("5.00"), "Pet", base + dt.timedelta(days=3))]
    second = [(4, 1, D("1.00"), "Pet", base + dt.timedelta(days=3, minutes=30))]
    # third delivery: one purchase far behind the watermark, after its window closed
    third = [(3, 1, D("7.00"), "Pet", base + dt.timedelta(minutes=5)),
             (5, 1, D("2.00"), "Pet", base + dt.timedelta(days=3, minutes=40))]
    for i, rows in enumerate((first, second, third)):
        before = set(os.listdir(folder)) if folder.exists() else set()
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))
        for part in set(os.listdir(folder)) - before:
            if part.endswith(".parquet"):
                os.utime(folder / part, (time.time() - 100 + i, time.time() - 100 + i))
    out = stream_cards.stream_category_spend_watermark(spark, str(tmp_path),
                                                       max_files_per_trigger=1)
    closed = {r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start:
              (r.n_transactions, r.spend) for r in out.collect()}
    # the 10:00 window closed with only the first purchase: the late one was dropped
    assert list(closed.values()) == [(1, D("10.00"))]
