"""The stored warehouse: what loads touch, what a stopped load leaves, what a later session finds."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from bankmart.plans import loads, sharing
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import MAX_PIECES, Warehouse
from bankmart.streaming import loads as stream_loads
from tests.oracle import rows_of
from tests.seed import write_seed


def files_of(folder):
    return {f"{at}/{name}": os.stat(f"{at}/{name}").st_mtime_ns for at, _, names in os.walk(folder) for name in names
            if name.endswith(".parquet")}


def loans(spark, first, count, status="active", day=1):
    return spark.range(first, first + count).selectExpr(
        "id", "1L AS user_id", "CAST(5 AS DECIMAL(10,2)) AS amount", f"'{status}' AS status",
        "CAST(1 AS DECIMAL(5,2)) AS interest_rate", f"TIMESTAMP_NTZ '2024-01-{day:02} 00:00:00' AS created_at")


@pytest.fixture()
def wh(spark, tmp_path):
    """Raw loans 0 to 99 in ranges of ten."""
    wh = Warehouse(spark, str(tmp_path / "wh"), range_rows=10)
    loads.load_batch(wh, loans(spark, 0, 100), loads.EXTRACT_SPEC, 0)
    return wh


def test_an_upsert_rewrites_only_the_ranges_it_touches(spark, wh):
    folder = f"{wh.root}/raw/loans/a"
    before = files_of(folder)
    batch = loans(spark, 42, 1, "paid", 2).union(loans(spark, 200, 3, day=3))
    loads.load_batch(wh, batch, loads.EXTRACT_SPEC, 0)
    after = files_of(folder)
    assert {f for f in before if after.get(f) != before[f]} == {f for f in before if "key_range=4/" in f}
    assert {f.split("/")[-2] for f in after.keys() - before.keys()} == {"key_range=4", "key_range=20"}
    raw = {r.id: r.status for r in wh.read_raw("loans").collect()}
    assert len(raw) == 103 and raw[42] == "paid" and raw[41] == "active"


class Stopped(Exception):
    """Stands for a process that ends here."""


@pytest.mark.parametrize("replaces", [True, False])
@pytest.mark.parametrize("step", ["_write", "_point", "_register", "_log"])
def test_a_stopped_load_leaves_old_or_new_rows(spark, wh, monkeypatch, step, replaces):
    old = rows_of(wh.read_raw("loans"))
    spec = loads.TableSpec("loans", "id", merge_strategy="replace" if replaces else "merge")
    batch = loans(spark, 95, 10, "paid", 2)
    new = rows_of(batch if replaces else loans(spark, 0, 95).union(batch))
    landed = loads.land_batch(wh, batch, spec, 0)
    real, calls = getattr(Warehouse, step), []
    for stop_at in range(1, 4):
        with monkeypatch.context() as patch:
            def stopping(self, *args, _stop_at=stop_at):
                calls.append(step)
                if len(calls) == _stop_at:
                    raise Stopped
                return real(self, *args)
            calls.clear()
            wh.finish("raw", "loans")
            patch.setattr(Warehouse, step, stopping)
            try:
                loads.apply_landed(wh, landed)
            except Stopped:
                pass
        later = Warehouse(spark, wh.root, f"later_{step}_{replaces}_{stop_at}".lower())
        later.finish("raw", "loans")
        assert rows_of(later.read_raw("loans")) in (old, new)
        log = later.read_metrics()
        assert log.count() == log.distinct().count()
        if len(calls) < stop_at:
            break
    assert rows_of(later.read_raw("loans")) == new


def test_an_upsert_writes_each_changed_range_once(spark, wh, monkeypatch):
    real, written = Warehouse._write, []

    def counting(self, df, path, *args):
        if path.startswith("raw/"):
            written.append(df.count())
        return real(self, df, path, *args)
    monkeypatch.setattr(Warehouse, "_write", counting)
    loads.load_batch(wh, loans(spark, 42, 1, "paid", 2), loads.EXTRACT_SPEC, 0)
    assert written == [10, 1]  # the range's rows, and an empty row in the place of the old ones
    loads.load_batch(wh, loans(spark, 43, 1, "paid", 3), loads.EXTRACT_SPEC, 0)
    assert {r.id for r in wh.read_raw("loans").where("status = 'paid'").collect()} == {42, 43}
    assert wh.read_raw("loans").count() == 100


def test_new_keys_are_added_without_rewriting_their_range(spark, wh):
    loads.load_batch(wh, loans(spark, 200, 1), loads.EXTRACT_SPEC, 0, use_mark=False)
    before = files_of(f"{wh.root}/raw/loans/a")
    loads.load_batch(wh, loans(spark, 201, 1), loads.EXTRACT_SPEC, 0, use_mark=False)
    after = files_of(f"{wh.root}/raw/loans/a")
    assert before == {f: after.get(f) for f in before}
    assert len(after) == len(before) + 1
    assert {r.id for r in wh.read_raw("loans").collect()} == {*range(100), 200, 201}


def test_a_range_of_many_pieces_is_written_as_one(spark, wh):
    stored = []
    for key in range(200, 201 + MAX_PIECES):
        loads.load_batch(wh, loans(spark, key, 1), loads.EXTRACT_SPEC, 0, use_mark=False)
        stored.append(len(wh.stored("raw", "loans").pieces["20"]))
    assert stored == [*range(1, MAX_PIECES + 1), 1]
    loads.load_batch(wh, loans(spark, 203, 1, "paid"), loads.EXTRACT_SPEC, 0, use_mark=False)
    rows = wh.read_raw("loans").where("id >= 200").collect()
    assert sorted((r.id, r.status) for r in rows) == [
        (key, "paid" if key == 203 else "active") for key in range(200, 201 + MAX_PIECES)]


@pytest.fixture()
def raw_writes(monkeypatch):
    """How many rows each write into the raw layer had."""
    real, written = Warehouse._write, []

    def counting(self, df, path, *args):
        if path.startswith("raw/"):
            written.append(df.count())
        return real(self, df, path, *args)
    monkeypatch.setattr(Warehouse, "_write", counting)
    return written


@pytest.fixture()
def three_extracts(spark, tmp_path):
    """Five loans, and three made-up extracts with one new loan each."""
    return write_seed(spark, str(tmp_path / "src"), loan_extract=[
        (10 + seq, 1, None, "active", None, f"2024-0{seq + 1}-01", seq, "core") for seq in (1, 2, 3)])


def test_a_resumed_load_writes_only_the_new_loans(spark, three_extracts, raw_writes):
    got = loads.resume_loan_extracts(spark, three_extracts, stop_after=1)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5, 11, 12, 13]
    assert raw_writes == [5, 1, 1, 1]


def test_a_stream_of_extracts_writes_only_the_new_loans(spark, three_extracts, raw_writes):
    got = stream_loads.stream_loan_extract_upsert(spark, three_extracts, input_ended=True)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5, 11, 12, 13]
    assert raw_writes == [5, 1, 1, 1]


def test_complete_extracts_write_only_the_new_loans(spark, three_extracts, raw_writes):
    feed = spark.read.parquet(f"{three_extracts}/loan_extract.parquet").selectExpr(
        "id AS record_id", "* EXCEPT (source_system)")
    feed.write.parquet(f"{three_extracts}/loan_feed.parquet")
    feed.selectExpr("record_id AS extract_id", "extract_seq", "1L AS n_records").write.parquet(
        f"{three_extracts}/loan_feed_manifest.parquet")
    got = stream_loads.stream_complete_loan_extracts(spark, three_extracts)
    assert sorted(r.id for r in got.collect()) == [1, 2, 3, 4, 5, 11, 12, 13]
    assert raw_writes == [5, 1, 1, 1]


def test_a_later_session_finds_tables_by_name_and_goes_on(spark, tmp_path):
    folder = write_seed(spark, str(tmp_path / "src"))
    first = Warehouse(spark, str(tmp_path / "wh"), "first")
    loads.refresh(spark, ParquetSource(folder), first)
    later = Warehouse(spark, str(tmp_path / "wh"), "later")
    for name in ("raw.loans", "staging.stg_loans", "marts.fact_credito", "meta.load_metrics"):
        assert rows_of(spark.table(f"later_{name}").drop("key_range")) == rows_of(
            spark.table(f"first_{name}").drop("key_range"))
    loads.load_batch(later, loans(spark, 500, 2, day=31).selectExpr("* EXCEPT (created_at)",
                     "TIMESTAMP_NTZ '2030-01-01 00:00:00' AS created_at"), loads.EXTRACT_SPEC, 0)
    assert spark.table("later_staging.stg_loans").count() == 7
    assert later.read_metrics().where("`table` = 'loans'").count() == 2


def test_text_keys_and_unkeyed_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "o'wh"), range_rows=2)
    spec = loads.TableSpec("codes", "code")
    rows = [("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 1)]
    loads.load_batch(wh, spark.createDataFrame(rows, "code string, n int"), spec, 0)
    loads.load_batch(wh, spark.createDataFrame([("b", 2), (None, 2), ("e", 2)], "code string, n int"), spec, 0)
    assert rows_of(wh.read_raw("codes")) == rows_of(spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 1), ("d", 1), (None, 1), (None, 2), ("e", 2)], "code string, n int"))


def test_a_stream_stopped_inside_an_extract_loses_nothing(spark, tmp_path):
    """Each part of the made-up extracts arrives alone, with a restart after it."""
    extract = "id long, user_id long, amount decimal(10,2), status string, interest_rate decimal(5,2), " \
              "created_at string, extract_seq int, source_system string"
    parts = [[(i, 1, None, "active", None, f"2024-0{seq + 1}-{i % 9 + 1:02}", seq, "core")]
             for i, seq in ((101, 1), (102, 1), (103, 2), (104, 2), (105, 2), (106, 3), (107, 3))]
    source = write_seed(spark, str(tmp_path / "src"))
    folder = f"{source}/loan_extract.parquet"
    shutil.rmtree(folder, ignore_errors=True)
    for part in parts:
        spark.createDataFrame(part, extract).coalesce(1).write.mode("append").parquet(folder)
        got = stream_loads.stream_loan_extract_upsert(spark, source, work_folder=str(tmp_path / "work"))
    whole = rows_of(loads.apply_loan_extracts(spark, source))
    assert rows_of(got) == whole and len(whole) == 12
    ended = stream_loads.stream_loan_extract_upsert(spark, source, work_folder=str(tmp_path / "work"), input_ended=True)
    assert rows_of(ended) == whole


def test_extracts_wait_for_their_declared_records(spark, tmp_path):
    feed = loans(spark, 200, 6, day=31).selectExpr(
        "*", "CAST(2030 + id - 200 AS STRING) || '-01-01' AS at", "CASE WHEN id < 202 THEN 1 WHEN id < 204 THEN 3 ELSE 9 END "
        "AS extract_seq").selectExpr("* EXCEPT (created_at, at)", "at AS created_at")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loads.load_batch(wh, loans(spark, 0, 5), loads.EXTRACT_SPEC, 0)
    declared = {1: 2, 2: 0, 3: 2, 4: 1, 5: 0}
    assert stream_loads.apply_complete_extracts(wh, feed.where("id <> 203"), declared) == [3, 4, 5]
    assert wh.read_raw("loans").count() == 7
    assert stream_loads.apply_complete_extracts(wh, feed, declared) == [4, 5]
    assert wh.read_raw("loans").count() == 9
    assert wh.read_metrics().count() == 4
    with pytest.raises(stream_loads.TooManyRecordsError, match="extract 3"):
        stream_loads.apply_complete_extracts(wh, feed.union(feed), {3: 2})


def test_the_pseudonym_key_is_not_in_the_plan(spark):
    import hashlib
    import hmac
    secret = "made up for this test"
    df = spark.range(3).select(sharing.pseudonym(F.col("id"), secret).alias("p"))
    got = {r.p for r in df.collect()}
    assert got == {hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest() for i in range(3)}
    plan = df._jdf.queryExecution().toString()
    padded = secret.encode().ljust(64, b"\0")
    assert not any(bytes(b ^ pad for b in padded).hex()[:16] in plan.lower() for pad in (0x36, 0x5C))
