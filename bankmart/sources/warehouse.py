"""The layered warehouse of the load jobs: Parquet tables that the catalog knows by name.

Each layer is a database of the session's catalog: ``landing`` (the latest batch of every table),
``raw`` (all rows loaded so far), ``staging`` (views with analytical column names), ``marts`` and
``meta`` (the load-metrics log). All files lie under one root folder on shared storage. A small file
for every table there says where its rows are and what the next load must know, so a later session
finds all tables by name, with or without a lasting metastore.

A table is replaced by writing its new rows beside the present ones and then changing that small
file; two folders take turns. Raw tables are partitioned by ranges of their key, and each range lies in
one or more folders, its pieces: an upsert adds rows with new keys to a range as a further piece, and
writes a range anew only if it changes rows there or finds many pieces. A load that stops before the
small file is changed changes nothing; what one that stops later has left to do, emptying the folders
of before and logging, is done by the next.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import zlib
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankmart.sources.files import file_names, read_text, write_text

METRICS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("rows_extracted", T.LongType(), True),
    T.StructField("extraction_time_sec", T.DoubleType(), True),
    T.StructField("load_time_sec", T.DoubleType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

LAYERS = ("landing", "raw", "staging", "marts", "meta")
KEY_RANGE = "key_range"
RANGE_PIECE = "range_piece"
#: Pieces of a key range that the next upsert into it writes as one.
MAX_PIECES = 8
#: Spark's folder name for rows without a key.
NO_RANGE = "__HIVE_DEFAULT_PARTITION__"


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame built from literals in the JVM (no Python-side serialization)."""
    frames = [spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                      for v, f in zip(row, schema.fields)]) for row in rows]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


@dataclass(frozen=True)
class Stored:
    """Where a table's rows are and what its next load must know; for a view, its query."""

    folder: str = "a"
    columns: tuple = ()
    key: str | None = None
    range_size: int | None = None
    mark_column: str | None = None
    mark: str | None = None
    last_extract: int | None = None
    #: For every key range, the numbers of the pieces that hold its rows.
    pieces: dict[str, list[int]] | None = None
    #: Pieces, as key range and number, that still hold the rows of before.
    replaced: tuple = ()
    #: A metrics row that may not be in the log yet.
    unlogged: tuple | None = None
    query: str | None = None


class Warehouse:
    """Access to one warehouse root folder.

    ``name`` is the prefix of its databases (``<name>_raw`` and so on); without one it is derived
    from the folder. Raw key ranges are sized to hold about ``range_rows`` rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None, range_rows: int = 2_000_000):
        self.spark, self.root, self.range_rows = spark, root.rstrip("/"), range_rows
        self.name = name or f"warehouse_{zlib.crc32(self.root.encode()):08x}"
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name}_{layer} LOCATION '{self._quoted(layer)}'")
        known = [f.removesuffix(".json").split(".", 1) for f in file_names(spark, f"{self.root}/catalog")
                 if f.endswith(".json")]
        # Views come last, after the tables that they read.
        for layer, table in sorted(known, key=lambda entry: entry[0] == "staging"):
            if not spark.catalog.tableExists(self.full_name(layer, table)):
                self._register(layer, table, self.stored(layer, table))

    def _quoted(self, path: str) -> str:
        return f"{self.root}/{path}".replace("\\", "\\\\").replace("'", "\\'")

    # --------------------------------------------------------------- catalog
    def full_name(self, layer: str, table: str) -> str:
        """The name by which any session reads the table, as in ``spark.table(...)``."""
        return f"{self.name}_{layer}.{table}"

    def stored(self, layer: str, table: str) -> Stored | None:
        text = read_text(self.spark, f"{self.root}/catalog/{layer}.{table}.json")
        return Stored(**json.loads(text)) if text else None

    def _register(self, layer: str, table: str, stored: Stored) -> None:
        name = self.full_name(layer, table)
        if stored.query:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {stored.query.replace('{warehouse}', self.name)}")
            return
        columns = ", ".join(f"`{column}` {kind}" for column, kind in stored.columns)
        ranges = f"PARTITIONED BY ({KEY_RANGE}, {RANGE_PIECE})" if stored.key else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {ranges} "
                       f"LOCATION '{self._quoted(f'{layer}/{table}/{stored.folder}')}'")
        if stored.pieces:
            places = " ".join(
                f"PARTITION ({KEY_RANGE} = {'NULL' if keys == NO_RANGE else keys}, {RANGE_PIECE} = {piece}) LOCATION "
                f"'{self._quoted(f'{layer}/{table}/{stored.folder}/{RANGE_PIECE}={piece}/{KEY_RANGE}={keys}')}'"
                for keys, pieces in stored.pieces.items() for piece in pieces)
            self.spark.sql(f"ALTER TABLE {name} ADD {places}")

    def _point(self, layer: str, table: str, stored: Stored) -> None:
        write_text(self.spark, f"{self.root}/catalog/{layer}.{table}.json", json.dumps(asdict(stored)))

    def exists(self, layer: str, table: str) -> bool:
        return self.stored(layer, table) is not None

    def read(self, layer: str, table: str) -> DataFrame:
        """A stored table or view, read by name."""
        if not self.exists(layer, table):
            raise LookupError(f"{layer} table {table!r} does not exist in {self.root}")
        return self.spark.table(self.full_name(layer, table)).drop(KEY_RANGE, RANGE_PIECE)

    def create_view(self, table: str, query: str) -> None:
        """A staging view that lasts; ``{warehouse}`` in the query stands for the databases' prefix."""
        stored = Stored(query=query)
        self._register("staging", table, stored)
        self._point("staging", table, stored)

    # ---------------------------------------------------------------- writes
    def replace(self, layer: str, table: str, df: DataFrame, **state) -> None:
        """Make ``df`` the whole content of a table.

        ``state`` holds further fields of ``Stored``. With ``key`` and ``range_size`` the rows are
        partitioned by key range.
        """
        old = self.stored(layer, table)
        stored = Stored(folder="b" if old and old.folder == "a" else "a", **state)
        if stored.key:
            df = df.withColumn(KEY_RANGE, self.key_range(df, stored)).hint("rebalance", KEY_RANGE)
            df = df.withColumn(RANGE_PIECE, F.lit(0))
        stored = replace(stored, columns=[(f.name, f.dataType.simpleString()) for f in df.schema])
        path = f"{layer}/{table}/{stored.folder}"
        self._write(df, path, stored.key, "static")
        if stored.key:
            folders = file_names(self.spark, f"{self.root}/{path}/{RANGE_PIECE}=0")
            stored = replace(stored, pieces={f.split("=")[1]: [0] for f in folders if f.startswith(KEY_RANGE)})
        self._point(layer, table, stored)
        self._register(layer, table, stored)
        self.finish(layer, table, again=False)

    def _write(self, df: DataFrame, path: str, ranged: object, mode: str) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        (writer.partitionBy(RANGE_PIECE, KEY_RANGE) if ranged else writer).parquet(f"{self.root}/{path}")

    @staticmethod
    def key_range(df: DataFrame, stored: Stored) -> Column:
        """The range of each row's key: ``range_size`` numbers, or one of so many hash values."""
        if isinstance(df.schema[stored.key].dataType, T.IntegralType):
            return F.expr(f"`{stored.key}` DIV {stored.range_size}L")
        return F.pmod(F.xxhash64(stored.key), F.lit(stored.range_size))

    @staticmethod
    def _folder_name(key_range: int | None) -> str:
        return NO_RANGE if key_range is None else str(key_range)

    def touched_ranges(self, table: str, batch: DataFrame) -> list[int | None]:
        """The key ranges of a raw table that the keys of a batch fall into."""
        return [row[0] for row in batch.select(self.key_range(batch, self.stored("raw", table))).distinct().collect()]

    def scattered_ranges(self, table: str, ranges: list[int | None]) -> list[int | None]:
        """Those of some key ranges whose rows lie in as many pieces as are allowed."""
        pieces = self.stored("raw", table).pieces
        return [r for r in ranges if len(pieces.get(self._folder_name(r), ())) >= MAX_PIECES]

    def read_ranges(self, table: str, ranges: list[int | None]) -> DataFrame:
        """Rows of a raw table in some key ranges."""
        column = F.col(KEY_RANGE)
        touched = column.isin([r for r in ranges if r is not None])
        rows = self.spark.table(self.full_name("raw", table))
        return rows.where(touched | column.isNull() if None in ranges else touched).drop(KEY_RANGE, RANGE_PIECE)

    def update_ranges(self, table: str, df: DataFrame, ranges: list[int | None], rewritten: list[int | None],
                      grouped: bool = False, **state) -> None:
        """Store ``df`` in some key ranges of a raw table: in place of the rows of those in ``rewritten``,
        and besides the rows of the others.

        Each range must have rows in ``df``. With ``grouped`` its partitions hold few ranges each, as
        when read from the table, and are written as they are.
        """
        old = self.stored("raw", table)
        pieces, replaced, names = dict(old.pieces), [], {}
        for key_range in ranges:
            name = self._folder_name(key_range)
            held = old.pieces.get(name, [])
            unused = next(n for n in itertools.count() if n not in held)
            names.setdefault(unused, []).append(name)
            if key_range in rewritten:
                replaced += [(name, piece) for piece in held]
                held = []
            pieces[name] = [*held, unused]
        df = df.withColumn(KEY_RANGE, self.key_range(df, old))
        name = F.coalesce(F.col(KEY_RANGE).cast("string"), F.lit(NO_RANGE))
        df = df.withColumn(RANGE_PIECE, F.coalesce(*[F.when(name.isin(same), F.lit(n)) for n, same in names.items()]))
        self._write(df if grouped else df.hint("rebalance", KEY_RANGE), f"raw/{table}/{old.folder}", True, "dynamic")
        stored = replace(old, pieces=pieces, replaced=replaced, **state)
        self._point("raw", table, stored)
        self._register("raw", table, stored)
        self.finish("raw", table, again=False)

    def note(self, table: str, **state) -> None:
        """Change what is known of a raw table whose rows stay."""
        self._point("raw", table, replace(self.stored("raw", table), **state))
        self.finish("raw", table, again=False)

    def finish(self, layer: str, table: str, again: bool = True) -> None:
        """Empty the pieces that rewritten ranges had before and log the load, if that is left to do.

        All may be repeated: only unused pieces are emptied, and a load is logged once. The load
        itself calls this with ``again`` off, as nothing can be in the log yet. Otherwise the session
        also learns what other sessions have changed in the table.
        """
        stored = self.stored(layer, table)
        if stored and again:
            self._register(layer, table, stored)
        if not stored or not (stored.replaced or stored.unlogged):
            return
        if stored.replaced:
            self._write(self._blank(stored), f"{layer}/{table}/{stored.folder}", True, "dynamic")
        if stored.unlogged:
            self._log(tuple(stored.unlogged), again)
        self._point(layer, table, replace(stored, replaced=(), unlogged=None))

    def _blank(self, stored: Stored) -> DataFrame:
        """One empty row for each piece that holds the rows of before; it takes their place."""
        unused = [F.struct(F.lit(piece).alias(RANGE_PIECE),
                           F.lit(None if name == NO_RANGE else int(name)).cast("long").alias(KEY_RANGE))
                  for name, piece in stored.replaced]
        return self.spark.range(0, 1, 1, 1).select(F.lit(None).cast("int").alias("empty"), F.inline(F.array(*unused)))

    # --------------------------------------------------------------- metrics
    def _log(self, row: tuple, again: bool) -> None:
        row = (*row[:-1], _dt.datetime.fromisoformat(row[-1]))
        if not self.exists("meta", "load_metrics"):
            self.replace("meta", "load_metrics", literal_rows(self.spark, [row], METRICS_SCHEMA))
            return
        same_load = (F.col("table") == row[0]) & (F.col("timestamp") == F.lit(row[-1]))
        if not again or self.read_metrics().where(same_load).isEmpty():
            literal_rows(self.spark, [row], METRICS_SCHEMA).write.mode("append").parquet(
                f"{self.root}/meta/load_metrics/a")
            self.spark.catalog.refreshTable(self.full_name("meta", "load_metrics"))

    def read_metrics(self) -> DataFrame:
        """The load-metrics log: one row per table and run."""
        if not self.exists("meta", "load_metrics"):
            return self.spark.createDataFrame([], METRICS_SCHEMA)
        return self.read("meta", "load_metrics")

    # ---------------------------------------------------------------- layers
    def raw_exists(self, table: str) -> bool:
        return self.exists("raw", table)

    def read_raw(self, table: str) -> DataFrame:
        return self.read("raw", table)

    def read_landing(self, table: str) -> DataFrame:
        return self.read("landing", table)

    def write_mart(self, df: DataFrame, name: str) -> None:
        self.replace("marts", name, df)

    def read_mart(self, name: str) -> DataFrame:
        return self.read("marts", name)
