"""Sources and sinks: operational-table readers and the layered warehouse."""

from bankmart.sources.tables import JdbcSource, ParquetSource
from bankmart.sources.warehouse import METRICS_SCHEMA, Warehouse

__all__ = ["JdbcSource", "ParquetSource", "Warehouse", "METRICS_SCHEMA"]
