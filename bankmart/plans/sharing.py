"""Marts for analysts who may not see personal data."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.operators import marts
from bankmart.plans.common import staged
from bankmart.session import new_work_folder
from bankmart.sources.warehouse import Warehouse


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text as lowercase hex; NULL stays NULL.

    The same secret gives the same pseudonym; without it, trying all values finds nothing. The key is
    read from a one-row table, since a literal would show in query plans and event logs.
    """
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have 64 bytes at most")
    key = key.ljust(64, b"\0")
    pads = [bytes(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
    keys = SparkSession.active().createDataFrame([pads], "inner binary, outer binary")
    inner, outer = (keys.select(name).scalar() for name in keys.columns)
    text = F.encode(value.cast("string"), "utf-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def share_marts(wh: Warehouse, models: dict[str, DataFrame], secret: str) -> None:
    """Write the credit and KPI marts with a pseudonym for each customer and without names."""
    credit = marts.fact_credito(models["stg_loans"], models["stg_users"])
    kpis = marts.kpi_performance_geral(models["stg_users"], models["stg_investments"],
                                       models["stg_loans"], models["stg_cards"])
    for name, mart in (("shared_credit", credit), ("shared_kpis", kpis)):
        others = [c for c in mart.columns if c not in ("user_id", "nome_completo")]
        wh.write_mart(mart.select(pseudonym(F.col("user_id"), secret).alias("customer_pseudonym"), *others), name)


def share_pseudonymized_marts(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Write both shared marts and return the KPI mart.

    Without a secret a random one is used once, so the marts join with each other but not with
    those of other runs.
    """
    wh = Warehouse(spark, new_work_folder(spark, "shared-marts"))
    share_marts(wh, staged(spark, source_dir), secret or secrets.token_hex(32))
    return wh.read_mart("shared_kpis")
