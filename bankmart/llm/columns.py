"""Keep callers' columns apart from those that an operator works with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """The columns used, and all others in one struct ``others``, where their names can't clash."""
    others = [name for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("others"))


def brought_back(names: list[str], *used: str) -> list[Column]:
    """The columns ``names`` of a table whose unused ones were set aside."""
    return [F.col(name) if name in used else F.col("others")[name].alias(name) for name in names]
