import datetime as dt
import re
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from bankmart.operators import loading
from bankmart.plans import checks, loads
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import Warehouse
from tests.oracle import rows_of
from tests.seed import SEED_TS, write_seed

PATTERN = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
                     r"(Z|[+-]\d{2}:\d{2})?)?\Z")


def parse(text):
    """Independent reading of the accepted request-time forms."""
    if text is None:
        return None
    m = PATTERN.match(text)
    if not m:
        return None
    day, clock, zone = m.groups()
    try:
        value = dt.datetime.fromisoformat(f"{day} {clock or '00:00:00'}")
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        value -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return value


def replay_extracts(folder, use_mark=True):
    """Brute-force replay of the extract loads over plain Python rows."""
    cols = ["id", "user_id", "amount", "status", "interest_rate", "created_at"]
    raw = [tuple(r[c] for c in cols) for r in pq.read_table(f"{folder}/loans.parquet").to_pylist()]
    extract = pq.read_table(f"{folder}/loan_extract.parquet").to_pylist()
    for seq in sorted({r["extract_seq"] for r in extract}):
        batch = [tuple(r[c] for c in cols[:-1]) + (parse(r["created_at"]),)
                 for r in extract if r["extract_seq"] == seq]
        if use_mark:
            marks = [r[5] for r in raw if r[5] is not None]
            if marks:
                mark = max(marks)
                batch = [b for b in batch if b[5] is not None and b[5] > mark]
        keys = [b[0] for b in batch if b[0] is not None]
        held = {r[0] for r in raw if r[0] is not None}
        if any(keys.count(k) > 1 and k in held for k in set(keys)):
            raise loading.DuplicateKeyError(seq)
        by_key = {b[0]: b for b in batch if b[0] is not None}
        raw = [r if r[0] is None else by_key.get(r[0], r) for r in raw] + [
            b for b in batch if b[0] is None or b[0] not in held]
    return sorted(raw, key=lambda r: tuple((v is None, repr(v)) for v in r))


def test_seed_first_load_and_rerun(spark, tmp_path):
    folder = write_seed(spark, str(tmp_path / "src"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    first = {r.table: r.rows_extracted for r in
             loads.ingest(spark, ParquetSource(folder), wh).collect()}
    assert first == {"users": 4, "loans": 5, "investments": 3, "card_transactions": 4}
    before = {t: rows_of(wh.read_raw(t)) for t in first}
    second = {r.table: r.rows_extracted for r in
              loads.ingest(spark, ParquetSource(folder), wh).collect()}
    assert second == {t: 0 for t in first}
    assert {t: rows_of(wh.read_raw(t)) for t in first} == before
    log = wh.read_metrics()
    assert sorted(r[0] for r in log.groupBy("table").count().select("count").collect()) == [2] * 4
    alerts = checks.quality.rowcount_anomalies(log)
    assert alerts.count() == 4
    inv = wh.read_raw("investments").schema["date_invested"].dataType.simpleString()
    assert inv == "timestamp_ntz"


def test_incremental_filter_is_strict(spark):
    rows = [(1, SEED_TS - dt.timedelta(days=1)), (2, SEED_TS), (3, SEED_TS + dt.timedelta(days=1)),
            (4, None)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz")
    assert [r.id for r in loading.incremental_filter(df, "ts", SEED_TS).collect()] == [3]
    assert loading.incremental_filter(df, "ts", None).count() == 4


def test_upsert_rules(spark):
    target = spark.createDataFrame([(1, "old"), (2, "old"), (None, "old")], "id long, v string")
    batch = spark.createDataFrame([(2, None), (3, "new"), (None, "new")], "id long, v string")
    got = sorted(map(tuple, loading.upsert(target, batch, "id").collect()),
                 key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    assert got == [(1, "old"), (2, None), (3, "new"), (None, "new"), (None, "old")]


def test_upsert_duplicate_keys_and_columns(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    twice_new = spark.createDataFrame([(5, "x", 0), (5, "y", 0)], "id long, v string, extra int")
    out = loading.upsert(target, twice_new, "id")
    assert out.columns == ["id", "v"] and out.count() == 3
    twice_held = spark.createDataFrame([(1, "x"), (1, "y")], "id long, v string")
    with pytest.raises(loading.DuplicateKeyError, match="table loans"):
        loading.upsert(target, twice_held, "id", "loans")
    lacking = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(loading.MissingTargetColumnsError):
        loading.upsert(target, lacking, "id")


def test_missing_required_column_stops_the_run(spark, tmp_path):
    folder = write_seed(spark, str(tmp_path / "src"))
    spark.createDataFrame([(1, D("1.00"))], "id long, amount decimal(10,2)").write.mode(
        "overwrite").parquet(f"{folder}/investments.parquet")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(loads.LoadError, match="investments"):
        loads.ingest(spark, ParquetSource(folder), wh)
    assert wh.raw_exists("users") and wh.raw_exists("loans")
    assert not wh.raw_exists("investments")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_apply_extracts_matches_replay(spark, data_root, which):
    folder = f"{data_root}/{which}"
    want = replay_extracts(folder, use_mark=True)
    assert rows_of(loads.apply_loan_extracts(spark, folder)) == want


def test_resume_matches_uninterrupted(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert rows_of(loads.resume_loan_extracts(spark, folder)) == replay_extracts(folder)


def test_merge_changes_matches_replay(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert rows_of(loads.merge_loan_changes(spark, folder)) == replay_extracts(folder, False)


def test_merge_changes_rejects_held_duplicates(spark, data_root):
    with pytest.raises(loading.DuplicateKeyError, match="table loans"):
        loads.merge_loan_changes(spark, f"{data_root}/odd")


def test_full_refresh_and_marts(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = rows_of(loads.full_refresh(spark, folder))
    assert got == rows_of(checks.run_quality_suite(spark, folder))
    counts = {r.name: r.row_count for r in loads.build_marts_job(spark, folder).collect()}
    n_users = spark.read.parquet(f"{folder}/users.parquet").count()
    n_loans = spark.read.parquet(f"{folder}/loans.parquet").count()
    assert counts["dim_clientes"] == counts["kpi_performance_geral"] == n_users
    assert counts["fact_credito"] == counts["stg_loans"] == n_loans


def test_first_load_keeps_every_row(spark, data_root):
    folder = f"{data_root}/odd"
    raw = loads.first_load_raw_table(spark, folder)
    assert rows_of(raw) == rows_of(spark.read.parquet(f"{folder}/card_transactions.parquet"))


def test_upsert_updates_every_matching_row(spark):
    target = spark.createDataFrame([(7, "a"), (7, "b"), (8, "c")], "id long, v string")
    batch = spark.createDataFrame([(7, "new")], "id long, v string")
    assert rows_of(loading.upsert(target, batch, "id")) == [(7, "new"), (7, "new"), (8, "c")]


@pytest.mark.parametrize("use_mark", [True, False])
def test_extracts_apply_once_across_daily_loads(spark, tmp_path, use_mark):
    extract = [(None, 1, D("5.00"), "active", None, "2024-02-01", 0, "core"),
               (9, 1, D("6.00"), "active", None, "2024-02-02", 1, "core")]
    folder = write_seed(spark, str(tmp_path / "src"), loan_extract=extract)
    source, wh = ParquetSource(folder), Warehouse(spark, str(tmp_path / "wh"))
    extracts = source.read(spark, "loan_extract")
    loads.ingest(spark, source, wh)
    loads.apply_extracts(spark, wh, extracts, use_mark)
    after = rows_of(wh.read_raw("loans"))
    assert len(after) == 7
    loads.ingest(spark, source, wh)
    loads.apply_extracts(spark, wh, extracts, use_mark)
    assert rows_of(wh.read_raw("loans")) == after


def test_rerun_warns_on_the_row_count_drop(spark, tmp_path, caplog):
    import logging
    folder = write_seed(spark, str(tmp_path / "src"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with caplog.at_level(logging.WARNING, logger="bankmart.loads"):
        loads.ingest(spark, ParquetSource(folder), wh)
        assert not [r for r in caplog.records if "row count changed" in r.getMessage()]
        loads.ingest(spark, ParquetSource(folder), wh)
    warned = [r.getMessage() for r in caplog.records if "row count changed" in r.getMessage()]
    assert len(warned) == 4 and all("100.0%" in m for m in warned)
