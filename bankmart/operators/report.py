"""Customer ranking and the JSON customer report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.rules import net_balance, segment
from bankmart.functions.text import mask_name


def customer_segments(kpis: DataFrame) -> DataFrame:
    """Net balance and segment for every row of the KPI mart."""
    return kpis.select(
        "user_id", "total_investido",
        net_balance(F.col("total_investido"), F.col("total_divida_ativa")).alias("saldo_liquido"),
        segment(F.col("total_investido")).alias("segmento_cliente"),
    )


def top_customers(kpis: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` customers with the highest net balance, ties by ascending user_id.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its best ``n``
    rows, so no full sort of the customers happens.
    """
    ranked = (kpis.select(
        "user_id", "nome_completo",
        net_balance(F.col("total_investido"), F.col("total_divida_ativa")).alias("saldo_liquido"),
        segment(F.col("total_investido")).alias("segmento_cliente"))
        .orderBy(F.desc("saldo_liquido"), F.asc("user_id")).limit(n))
    order = Window.orderBy(F.desc("saldo_liquido"), F.asc("user_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "user_id",
                         "nome_completo", "saldo_liquido", "segmento_cliente")


def pii_allowed(setting) -> bool:
    """Personal data is shown only when the setting is exactly the text 'true'."""
    return setting == "true"


def report_name(name, allow_pii: bool):
    """The clear name when allowed, the masked name otherwise."""
    return name if allow_pii else mask_name(name)


def report_record(name, saldo, categoria):
    """A compact JSON object ``{"nome":..,"saldo":..,"categoria":..}``.

    ``saldo`` is written as a number with two decimals; a NULL name is JSON null.
    """
    record = F.struct(name.alias("nome"), saldo.cast("decimal(21,2)").alias("saldo"),
                      categoria.alias("categoria"))
    return F.to_json(record, {"ignoreNullFields": "false"})


def customer_report(kpis: DataFrame, n: int = 5, allow_pii=None) -> DataFrame:
    """Top ``n`` customers as JSON records; names are masked on the executors."""
    allowed = pii_allowed(allow_pii)
    top = top_customers(kpis, n)
    return top.select(
        "rank", "user_id",
        report_record(report_name(F.col("nome_completo"), allowed), F.col("saldo_liquido"),
                      F.col("segmento_cliente")).alias("record"))


def customer_balances_export(kpis: DataFrame, allow_pii=None) -> DataFrame:
    """Every customer's JSON record, built as in the report."""
    allowed = pii_allowed(allow_pii)
    return kpis.select(
        "user_id",
        report_record(report_name(F.col("nome_completo"), allowed),
                      net_balance(F.col("total_investido"), F.col("total_divida_ativa")),
                      segment(F.col("total_investido"))).alias("record"))


def write_json_lines(records: DataFrame, folder: str, order_by: str | None = None) -> None:
    """Write the ``record`` column as JSON lines (one text line per row)."""
    out = records
    if order_by:
        out = out.repartition(1).sortWithinPartitions(order_by)
    out.select("record").write.mode("overwrite").text(folder)
