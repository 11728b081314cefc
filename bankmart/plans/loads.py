"""Load jobs: the spec-driven daily ingest, the loan-extract loads, the mart build,
the quality suite and the full refresh.

Per table, the ingest runs one lazy plan - read, validate, coerce, filter by the
raw table's high-water mark - that ends in the landing write. That write also counts
the rows, NULL times and newest mark. Raw is then created, replaced or upserted from
landing (see :mod:`bankmart.sources.warehouse`); an upsert rewrites only the key ranges
in which the batch changes rows, and adds new rows beside those of the others.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.functions.timestamps import coerce_columns
from bankmart.operators import loading, marts, quality, staging
from bankmart.sources.tables import ParquetSource
from bankmart.sources.warehouse import METRICS_SCHEMA, Warehouse, literal_rows
from bankmart.specs import DEFAULT_SPECS, LOANS_COLUMNS, TableSpec, spec_for

log = logging.getLogger("bankmart.loads")

EXTRACT_SPEC = TableSpec("loans", "id", ("created_at",), True, "created_at", "merge", 30.0,
                         LOANS_COLUMNS)


class LoadError(RuntimeError):
    """A table failed to load; earlier tables of the run stay loaded."""


@dataclass(frozen=True)
class Landed:
    """A batch in landing, and what the write that put it there counted."""

    spec: TableSpec
    rows: int
    newest: _dt.datetime | None
    lowest_key: int | None
    highest_key: int | None
    #: The mark that every landed row is newer than; unknown without the strict filter.
    mark: _dt.datetime | None
    filtered: bool
    started: float
    extraction_time: float


def _observed(batch: DataFrame, spec: TableSpec) -> list[Column]:
    """Counts taken while the batch is written: rows, NULL times, newest mark, lowest and highest key."""
    fields = {f.name: f.dataType for f in batch.schema}
    counts = [F.count(F.lit(1)).alias("rows")]
    counts += [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.date_columns if c in fields]
    if spec.timestamp_column in fields:
        counts.append(F.max(spec.timestamp_column).alias("newest"))
    if isinstance(fields.get(spec.primary_key), T.IntegralType):
        counts += [F.min(spec.primary_key).alias("lowest_key"), F.max(spec.primary_key).alias("highest_key")]
    return counts


def _range_size(landed: Landed, range_rows: int) -> int:
    """Numbers per key range, so that a range holds about ``range_rows`` rows; for other keys, ranges."""
    if landed.lowest_key is None:
        return max(1, landed.rows // range_rows)
    return max(1, (landed.highest_key - landed.lowest_key + 1) * range_rows // max(landed.rows, 1))


def land_batch(wh: Warehouse, batch: DataFrame, spec: TableSpec, started: float,
               use_mark: bool | None = None) -> Landed:
    """Validate, coerce and filter one batch of ``spec.name`` and write it to landing.

    The source is read once: the counts come from the write itself. A warning names every coerced
    column that holds NULL timestamps.
    """
    quality.validate_required_columns(batch, spec.required_columns, spec.name)
    wh.finish("raw", spec.name)
    batch = coerce_columns(batch, spec.date_columns, spec.date_formats)
    apply_mark = spec.uses_mark if use_mark is None else use_mark
    filtered, mark = False, None
    if (apply_mark and not spec.replaces and wh.raw_exists(spec.name)
            and spec.timestamp_column in batch.columns):
        filtered, mark = not spec.look_back, _mark(wh, spec)
        batch = loading.incremental_filter(batch, spec.timestamp_column, mark and mark - spec.look_back)
    seen = Observation()
    wh.replace("landing", spec.name, batch.observe(seen, *_observed(batch, spec)))
    counts = seen.get
    for column in spec.date_columns:
        if nulls := counts.get(f"null_{column}"):
            log.warning("table %s: column %s holds %s NULL timestamps", spec.name, column, nulls)
    return Landed(spec, counts.get("rows") or 0, counts.get("newest"), counts.get("lowest_key"),
                  counts.get("highest_key"), mark, filtered, started, time.monotonic() - started)


def apply_landed(wh: Warehouse, landed: Landed, extract: int | None = None) -> tuple:
    """Create, replace or upsert raw from landing and log the load; returns its metrics row.

    The new high-water mark is the batch's newest time on a first load or replace, and the later one
    of that and the old mark if the strict filter was applied. Otherwise the newest row may have been
    updated, so the mark is left to be computed. ``extract`` is recorded as the last one applied.
    """
    spec = landed.spec
    old = wh.stored("raw", spec.name)
    batch = wh.read_landing(spec.name)
    known = [m for m in (landed.mark, landed.newest) if m is not None]
    state = {"mark_column": spec.timestamp_column, "mark": max(known).isoformat() if known else None,
             "last_extract": old.last_extract if old and extract is None else extract}

    def metrics():
        now = _dt.datetime.now(_dt.timezone.utc)
        return (spec.name, landed.rows, landed.extraction_time, time.monotonic() - landed.started, now.isoformat())

    if old is None or spec.replaces:
        key = spec.primary_key if spec.primary_key in batch.columns else None
        size = _range_size(landed, wh.range_rows) if key else None
        wh.replace("raw", spec.name, batch, key=key, range_size=size, unlogged=(row := metrics()), **state)
    elif not old.key or old.key != spec.primary_key:
        raise LoadError(f"table {spec.name}: merge needs the primary key that raw was loaded with")
    elif not landed.rows:
        wh.note(spec.name, unlogged=(row := metrics()), last_extract=state["last_extract"])
    else:
        if not landed.filtered:
            state["mark_column"] = state["mark"] = None
        batch = loading.conform(batch, wh.read_raw(spec.name), spec.name)
        ranges, small = wh.touched_ranges(spec.name, batch), landed.rows <= loading.MAX_BROADCAST_ROWS
        held = loading.held_keys(wh.read_ranges(spec.name, ranges), batch, spec.primary_key, small)
        # The other ranges hold no key of the batch, so the upsert need not see their rows.
        rewritten = list({*wh.touched_ranges(spec.name, held), *wh.scattered_ranges(spec.name, ranges)})
        merged = loading.upsert(wh.read_ranges(spec.name, rewritten), batch, spec.primary_key, spec.name, small)
        wh.update_ranges(spec.name, merged, ranges, rewritten, small, unlogged=(row := metrics()), **state)
    return (*row[:-1], _dt.datetime.fromisoformat(row[-1]))


def _mark(wh: Warehouse, spec: TableSpec):
    """The raw table's high-water mark: recorded by the last load, else computed."""
    stored = wh.stored("raw", spec.name)
    if stored.mark_column == spec.timestamp_column:
        return _dt.datetime.fromisoformat(stored.mark) if stored.mark else None
    return loading.high_water_mark(wh.read_raw(spec.name), spec.timestamp_column)


def _check_rowcount(wh: Warehouse, spec: TableSpec, stamp: _dt.datetime) -> DataFrame:
    """Row-count anomaly of this run against the previous run of the same table."""
    metrics = wh.read_metrics().where(F.col("table") == spec.name)
    alerts = quality.rowcount_anomalies(metrics, spec.rowcount_warning_pct)
    current = alerts.where(F.col("timestamp") == F.lit(stamp)).collect()
    for a in current:
        log.warning("table %s: row count changed %.1f%% (%s -> %s)", spec.name, a["change_pct"],
                    a["last_count"], a["current_count"])
    return alerts


def load_batch(wh: Warehouse, batch: DataFrame, spec: TableSpec, started: float,
               extract: int | None = None, use_mark: bool | None = None) -> tuple:
    """Land one batch and apply it to raw; returns the load's metrics row."""
    return apply_landed(wh, land_batch(wh, batch, spec, started, use_mark), extract)


def ingest(spark: SparkSession, source, wh: Warehouse, specs=DEFAULT_SPECS) -> DataFrame:
    """Load each table of ``specs`` in order; returns this run's metrics rows.

    A table that fails stops the run with an error naming it; tables loaded before
    it stay loaded. An empty source loads zero rows and the run goes on.
    """
    if not specs:
        raise LoadError("no tables configured")
    rows = []
    for spec in specs:
        started = time.monotonic()
        try:
            loaded_before = wh.raw_exists(spec.name)
            rows.append(load_batch(wh, source.read(spark, spec.name), spec, started))
            if loaded_before:  # a first load has no earlier run to compare with
                _check_rowcount(wh, spec, rows[-1][-1])
        except Exception as exc:
            raise LoadError(f"table {spec.name}: load failed: {exc}") from exc
    return literal_rows(spark, rows, METRICS_SCHEMA)


def extract_sequence(extracts: DataFrame) -> list[int]:
    """The delivered extract numbers in ascending order (one per daily delivery)."""
    return [r[0] for r in extracts.select("extract_seq").distinct().orderBy("extract_seq").collect()]


def last_extract(wh: Warehouse) -> int | None:
    """The number of the last extract applied to raw loans."""
    stored = wh.stored("raw", "loans")
    return stored.last_extract if stored else None


def apply_extract(wh: Warehouse, batch: DataFrame, seq: int, use_mark: bool = True) -> None:
    """Apply one numbered extract to raw loans."""
    try:
        load_batch(wh, batch, EXTRACT_SPEC, time.monotonic(), seq, use_mark)
    except loading.DuplicateKeyError:
        raise
    except Exception as exc:
        raise LoadError(f"table loans: extract {seq} failed: {exc}") from exc


def apply_extracts(spark: SparkSession, wh: Warehouse, extracts: DataFrame,
                   use_mark: bool = True, until_seq: int | None = None,
                   land_next: bool = False) -> None:
    """Apply numbered extracts to raw loans, one load per extract, in ascending order.

    Raw remembers the last extract applied to it, so a restarted call goes on with the next one.
    ``until_seq`` stops after that extract; with ``land_next`` the following extract is landed but
    not applied (as when a run is interrupted mid-way).
    """
    wh.finish("raw", "loans")
    done = last_extract(wh)
    left = extracts if done is None else extracts.where(F.col("extract_seq") > done)
    for seq in extract_sequence(left):
        batch = extracts.where(F.col("extract_seq") == seq)
        if until_seq is not None and seq > until_seq:
            if land_next:
                land_batch(wh, batch, EXTRACT_SPEC, time.monotonic(), use_mark)
            return
        apply_extract(wh, batch, seq, use_mark)


def loans_with_extract(wh: Warehouse, extract: DataFrame) -> DataFrame:
    """Raw loans as they would be after one more extract; nothing is stored."""
    loans = wh.read_raw("loans")
    batch = coerce_columns(extract, EXTRACT_SPEC.date_columns)
    batch = loading.incremental_filter(batch, EXTRACT_SPEC.timestamp_column, _mark(wh, EXTRACT_SPEC))
    batch = loading.conform(batch, loans, "loans")
    return loading.upsert(loans, batch, "id", "loans", batch.count() <= loading.MAX_BROADCAST_ROWS)


def create_staging_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The four staging views over raw, stored in the catalog under their names."""
    for model, (table, mapping) in staging.STAGING_MODELS.items():
        columns = ", ".join(f"`{source}` AS `{name}`" for source, name in mapping.items())
        wh.create_view(model, f"SELECT {columns} FROM {{warehouse}}_raw.{table}")
    return {model: wh.read("staging", model) for model in staging.STAGING_MODELS}


def build_marts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create the four staging views over raw and rebuild the three marts from them.

    Returns ``(name, kind, row_count)`` for every view and mart.
    """
    for table, _ in staging.STAGING_MODELS.values():
        wh.finish("raw", table)
    views = create_staging_views(wh)
    wh.write_mart(marts.dim_clientes(views["stg_users"]), "dim_clientes")
    wh.write_mart(marts.fact_credito(views["stg_loans"], views["stg_users"]), "fact_credito")
    wh.write_mart(marts.kpi_performance_geral(views["stg_users"], views["stg_investments"],
                                              views["stg_loans"], views["stg_cards"]),
                  "kpi_performance_geral")
    built = {name: ("view", view) for name, view in views.items()}
    built |= {name: ("table", wh.read_mart(name)) for name in ("dim_clientes", "fact_credito", "kpi_performance_geral")}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"),
                                                            "row_count") for name, (kind, df) in built.items()])


def quality_suite(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The nine declared tests over the staged raw users and loans."""
    views = create_staging_views(wh)
    return quality.run_suite(views["stg_users"], views["stg_loans"])


def refresh(spark: SparkSession, source, wh: Warehouse, specs=DEFAULT_SPECS) -> DataFrame:
    """The daily chain: ingest, rebuild staging views and marts, then run the tests.

    The tests run after the marts are written; failures are reported, never gating.
    """
    ingest(spark, source, wh, specs)
    build_marts(spark, wh).collect()
    results = quality_suite(spark, wh)
    for r in results.where(~F.col("passed")).collect():
        log.warning("test %s.%s on %s failed %s times", r["model"], r["test"], r["column"],
                    r["failures"])
    return results


# ----------------------------------------------------------------------------------
# Named jobs over a folder of source tables; each runs in a fresh warehouse folder
# under the shared checkpoint folder.

def _fresh(spark: SparkSession, purpose: str) -> Warehouse:
    from bankmart.session import new_work_folder
    return Warehouse(spark, new_work_folder(spark, purpose))


def ingest_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load of the four tables into an empty raw layer; the run's metrics rows."""
    wh = _fresh(spark, "ingest")
    return ingest(spark, ParquetSource(source_dir), wh)


def first_load_raw_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of card transactions into a raw layer where it does not exist yet."""
    wh = _fresh(spark, "first-load")
    ingest(spark, ParquetSource(source_dir), wh, (spec_for("card_transactions"),))
    return wh.read_raw("card_transactions")


def rerun_unchanged_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second daily load with unchanged sources: lands nothing; its metrics rows."""
    wh = _fresh(spark, "rerun")
    source = ParquetSource(source_dir)
    ingest(spark, source, wh)
    return ingest(spark, source, wh)


def build_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the raw layer from the sources, then build staging views and marts."""
    wh = _fresh(spark, "marts")
    ingest(spark, ParquetSource(source_dir), wh)
    return build_marts(spark, wh)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest, build marts and run the nine tests from an empty raw layer."""
    wh = _fresh(spark, "refresh")
    return refresh(spark, ParquetSource(source_dir), wh)


def _extract_warehouse(spark: SparkSession, source_dir: str, purpose: str):
    wh = _fresh(spark, purpose)
    source = ParquetSource(source_dir)
    ingest(spark, source, wh, (spec_for("loans"),))
    return wh, source.read(spark, "loan_extract")


def apply_loan_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental load of the delivered loan extracts by high-water mark and upsert."""
    wh, extracts = _extract_warehouse(spark, source_dir, "extracts")
    apply_extracts(spark, wh, extracts, use_mark=True)
    return wh.read_raw("loans")


def resume_loan_extracts(spark: SparkSession, source_dir: str, stop_after: int = 12) -> DataFrame:
    """Interrupt the extract load after ``stop_after`` extracts (the next one landed but
    not applied), then restart it in a new warehouse handle; the final raw loans."""
    wh, extracts = _extract_warehouse(spark, source_dir, "extracts-resume")
    apply_extracts(spark, wh, extracts, use_mark=True, until_seq=stop_after, land_next=True)
    restarted = Warehouse(spark, wh.root)
    apply_extracts(spark, restarted, extracts, use_mark=True)
    return restarted.read_raw("loans")


def merge_loan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every loan extract as a keyed upsert with the incremental filter off."""
    wh, extracts = _extract_warehouse(spark, source_dir, "extracts-merge")
    apply_extracts(spark, wh, extracts, use_mark=False)
    return wh.read_raw("loans")


def replace_table(spark: SparkSession, wh: Warehouse, source, table: str) -> DataFrame:
    """Full-replace load of one table: raw becomes exactly a full extract."""
    spec = spec_for(table)
    replace_spec = TableSpec(spec.name, spec.primary_key, spec.date_columns, True,
                             spec.timestamp_column, "replace", spec.rowcount_warning_pct,
                             spec.required_columns)
    ingest(spark, source, wh, (replace_spec,))
    return wh.read_raw(table)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

FIRST_LOAD_RAW_TABLE_SQL = "SELECT * FROM card_transactions"

BUILD_MARTS_SQL = """
SELECT 'stg_users' AS name, 'view' AS kind, COUNT(*) AS row_count FROM users
UNION ALL SELECT 'stg_loans', 'view', COUNT(*) FROM loans
UNION ALL SELECT 'stg_investments', 'view', COUNT(*) FROM investments
UNION ALL SELECT 'stg_cards', 'view', COUNT(*) FROM card_transactions
UNION ALL SELECT 'dim_clientes', 'table', COUNT(*) FROM users
UNION ALL SELECT 'fact_credito', 'table', COUNT(*) FROM loans l LEFT JOIN users u ON u.id = l.user_id
UNION ALL SELECT 'kpi_performance_geral', 'table', COUNT(*) FROM users
"""
