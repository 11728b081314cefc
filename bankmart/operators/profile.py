"""Column profiles of whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _text(value: Column, kind: T.DataType) -> Column:
    """A value as text; timestamps always with six fractional digits."""
    text = value.cast("string")
    if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))
    return text


def profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values, smallest and largest value of every column.

    Each column is first reduced to its distinct values with their counts, so the scan reads one
    column and a very frequent value costs no task more than its share.
    """
    parts = []
    for table, df in tables.items():
        for field in df.schema.fields:
            values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            value, n = F.col("value"), F.col("n")
            parts.append(values.agg(
                F.coalesce(F.sum(n), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("n_nulls"),
                F.count(value).alias("n_distinct"),
                _text(F.min(value), field.dataType).alias("min_value"),
                _text(F.max(value), field.dataType).alias("max_value"),
            ).select(F.lit(table).alias("table"), F.lit(field.name).alias("column"), "*"))
    return reduce(DataFrame.unionByName, parts)
