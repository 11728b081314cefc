"""Readers for the operational source tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParquetSource:
    """Source tables stored as ``<root>/<name>.parquet`` (a file or folder each).

    ``names`` gives the stored names of tables that the source calls differently.
    """

    root: str
    names: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.names.get(name, name)}.parquet"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))

    def stream_path(self, name: str) -> str:
        """A glob naming the table, which the file stream source accepts whether the
        table is a single file or a folder of part files."""
        return f"{self.root.rstrip('/')}/{self.names.get(name, name)}.[p]arquet"

    def read_stream(self, spark: SparkSession, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
        """The table as a file stream (schema taken from the Parquet footers)."""
        reader = spark.readStream.schema(self.read(spark, name).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.stream_path(name))


@dataclass(frozen=True)
class JdbcSource:
    """A relational database read over JDBC, split into parallel key ranges.

    Without ``partition_column`` the whole table is one task; with it, the key's
    bounds are fetched once (a pushed-down ``min``/``max``) and the read is split
    into ``num_partitions`` range queries that run on the executors.
    """

    url: str
    properties: dict = field(default_factory=dict)
    partition_column: str | None = "id"
    num_partitions: int = 64

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", name)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        if not self.partition_column or self.num_partitions <= 1:
            return reader.load()
        bounds_query = (f"(SELECT MIN({self.partition_column}) AS lo, "
                        f"MAX({self.partition_column}) AS hi FROM {name}) bounds")
        bounds = (spark.read.format("jdbc").option("url", self.url)
                  .option("dbtable", bounds_query).options(**self.properties).load())
        row = bounds.select(F.col(bounds.columns[0]).alias("lo"),
                            F.col(bounds.columns[1]).alias("hi")).first()
        if row is None or row["lo"] is None:
            return reader.load()
        return (reader.option("partitionColumn", self.partition_column)
                .option("lowerBound", str(int(row["lo"])))
                .option("upperBound", str(int(row["hi"]) + 1))
                .option("numPartitions", str(self.num_partitions))
                .load())
