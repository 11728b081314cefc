"""Load operators: high-water mark, incremental filter and keyed upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows up to which a batch is sent to every executor, so that the target need not be shuffled.
MAX_BROADCAST_ROWS = 1_000_000


class DuplicateKeyError(ValueError):
    """A batch holds a key twice that the target already holds."""


class MissingTargetColumnsError(ValueError):
    """A batch lacks columns the target table has."""


def high_water_mark(target: DataFrame, column: str):
    """Greatest non-NULL value of ``column`` in ``target`` (a Python value or ``None``)."""
    return target.agg(F.max(column).alias("m")).first()["m"]


def incremental_filter(batch: DataFrame, column: str, mark) -> DataFrame:
    """Rows strictly later than ``mark``; NULL times are dropped. No mark keeps all rows."""
    if mark is None:
        return batch
    return batch.where(F.col(column) > F.lit(mark))


def repeated_keys(batch: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys the batch holds more than once."""
    return (batch.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select(key))


def _sent(rows: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(rows) if small else rows


def conflicting_keys(target: DataFrame, batch: DataFrame, key: str, small: bool = False) -> list:
    """Up to five of the keys held twice by ``batch`` that ``target`` already holds."""
    repeated = repeated_keys(batch, key)
    if repeated.isEmpty():
        return []
    held = target.select(key).join(_sent(repeated, small), key, "left_semi").distinct()
    return [r[key] for r in held.limit(5).collect()]


def held_keys(target: DataFrame, batch: DataFrame, key: str, small: bool = False) -> DataFrame:
    """The key of every target row whose key ``batch`` holds."""
    return target.select(key).join(_sent(batch.select(key), small), key, "left_semi")


def conform(batch: DataFrame, target: DataFrame, table: str = "target") -> DataFrame:
    """The batch with exactly the target's columns and types (extra columns dropped)."""
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise MissingTargetColumnsError(f"table {table}: batch lacks columns {missing}")
    types = {f.name: f.dataType for f in target.schema.fields}
    return batch.select(*[F.col(c).cast(types[c]).alias(c) for c in target.columns])


def upsert(target: DataFrame, batch: DataFrame, key: str, table: str = "target",
           small: bool = False) -> DataFrame:
    """Type-1 upsert: target rows whose key the batch holds take the batch row's values
    (NULLs included); other target rows stay; unmatched batch rows are inserted.

    A key that the target holds in several rows updates all of them. NULL keys never
    match and are inserted, as is every copy of a new key. Extra batch columns are
    dropped; a missing target column, or a key held twice by the batch that the target
    holds, raises. A ``small`` batch is broadcast: the target's rows stay where they are.
    """
    missing = [c for c in target.columns if c not in batch.columns]
    if missing:
        raise MissingTargetColumnsError(f"table {table}: batch lacks columns {missing}")
    keys = conflicting_keys(target, batch, key, small)
    if keys:
        raise DuplicateKeyError(
            f"table {table}: batch holds keys more than once that the target holds: {keys}")
    batch = batch.select(*target.columns)
    new = batch.select(F.col(key).alias("_key"), F.struct(*target.columns).alias("_new"))
    matched = F.col("_key").isNotNull()
    updated = target.join(_sent(new, small), target[key] == new["_key"], "left").select(
        *[F.when(matched, F.col("_new")[c]).otherwise(target[c]).alias(c) for c in target.columns])
    held = held_keys(target, batch, key, small).distinct()
    inserted = batch.join(_sent(held, small), key, "left_anti").select(*target.columns)
    return updated.unionByName(inserted.hint("rebalance") if small else inserted)
