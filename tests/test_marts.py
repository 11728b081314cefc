import json
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bankmart.functions.text import mask_name
from bankmart.plans import marts as jobs
from tests.oracle import assert_same
from tests.seed import write_seed


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    return write_seed(spark, str(tmp_path_factory.mktemp("seed")))


def test_seed_kpis_and_ranking(spark, seed_dir):
    top = jobs.top_customers_by_balance(spark, seed_dir).orderBy("rank").collect()
    assert [(r.user_id, r.saldo_liquido, r.segmento_cliente) for r in top] == [
        (2, D("250000.01"), "Alta Renda"), (3, D("0.00"), "Varejo"), (4, D("0.00"), "Varejo"),
        (1, D("-1000.50"), "Varejo")]
    kpi = {r.user_id: r for r in jobs.kpi_performance_geral(spark, seed_dir).collect()}
    assert kpi[1].total_investido == D("0.00")
    assert kpi[1].total_divida_ativa == D("1000.50")
    assert kpi[1].gastos_totais_cartao == D("20.00")


def test_seed_report_records(spark, seed_dir):
    rows = jobs.customer_report(spark, seed_dir, allow_pii="false").orderBy("rank").collect()
    records = [json.loads(r.record) for r in rows]
    assert [r["nome"] for r in records] == ["Tomé", "Iara P.", "Davi R.", "Beatriz N."]
    assert rows[3].record == '{"nome":"Beatriz N.","saldo":-1000.50,"categoria":"Varejo"}'
    clear = jobs.customer_report(spark, seed_dir, allow_pii="true").orderBy("rank").collect()[1]
    assert json.loads(clear.record)["nome"] == "Iara Prado"
    masked = jobs.customer_report(spark, seed_dir, allow_pii="TRUE").orderBy("rank").collect()[1]
    assert json.loads(masked.record)["nome"] == "Iara P."


def test_fact_flags_and_orphans(spark, tmp_path):
    loans = [(1, 1, D("5000.00"), "defaulted", D("2.50"), None),
             (2, 99, D("1.00"), None, None, None),
             (3, None, D("1.00"), " defaulted", None, None)]
    folder = write_seed(spark, str(tmp_path), loans=loans)
    rows = {r.loan_id: r for r in jobs.fact_credito(spark, folder).collect()}
    assert rows[1].is_inadimplente is True and rows[1].nome_completo == "Beatriz Nogueira Lima"
    assert rows[2].is_inadimplente is False and rows[2].nome_completo is None
    assert rows[3].is_inadimplente is False


def test_kpi_counts_each_row_once(spark, tmp_path):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    users = [(1, "A B", "a@x", ts), (2, "C", "c@x", ts)]
    investments = [(1, 1, "LCI", D("10.00"), None), (2, 1, "LCA", D("5.00"), None),
                   (3, 2, "LCI", None, None)]
    loans = [(1, 1, D("100.00"), "active", None, ts), (2, 1, D("50.00"), "active", None, ts),
             (3, 1, D("70.00"), "Active", None, ts)]
    cards = [(1, 1, D("1.00"), "x", ts), (1, 1, D("1.00"), "x", ts), (2, 1, D("-0.50"), "y", ts),
             (3, 42, D("9.00"), "y", ts)]
    folder = write_seed(spark, str(tmp_path), users=users, investments=investments, loans=loans,
                        card_transactions=cards)
    kpi = {r.user_id: r for r in jobs.kpi_performance_geral(spark, folder).collect()}
    assert (kpi[1].total_investido, kpi[1].total_divida_ativa, kpi[1].gastos_totais_cartao) == (
        D("15.00"), D("150.00"), D("1.50"))
    assert (kpi[2].total_investido, kpi[2].total_divida_ativa, kpi[2].gastos_totais_cartao) == (
        D("0.00"), D("0.00"), D("0.00"))


@pytest.mark.parametrize("name,expected", [
    ("Ana Maria de Souza", "Ana M."), ("Cher", "Cher"), (" Cher ", "Cher"),
    ("  Ana \t Érica  ", "Ana É."), (None, ""), ("", ""), ("   ", "   "),
    ("Ana Érica", "Ana E."), ("a\u000bb", "a b."),
])
def test_mask_name(spark, name, expected):
    got = spark.createDataFrame([(name,)], "n string").select(mask_name(F.col("n"))).first()[0]
    assert got == expected


def test_segment_boundary(spark, tmp_path):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    users = [(1, "A", "a", ts), (2, "B", "b", ts)]
    investments = [(1, 1, "X", D("50000.00"), None), (2, 2, "X", D("50000.01"), None)]
    folder = write_seed(spark, str(tmp_path), users=users, investments=investments)
    seg = {r.user_id: r.segmento_cliente for r in jobs.customer_segments(spark, folder).collect()}
    assert seg == {1: "Varejo", 2: "Alta Renda"}


def test_top_ties_by_lowest_id(spark, tmp_path):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1)
    users = [(i, f"U{i}", None, ts) for i in range(6, 0, -1)]
    folder = write_seed(spark, str(tmp_path), users=users, investments=[], loans=[],
                        card_transactions=[])
    top = jobs.top_customers_by_balance(spark, folder).orderBy("rank").collect()
    assert [r.user_id for r in top] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("job,sql", [
    (jobs.kpi_performance_geral, jobs.KPI_PERFORMANCE_GERAL_SQL),
    (jobs.dim_clientes, jobs.DIM_CLIENTES_SQL),
    (jobs.fact_credito, jobs.FACT_CREDITO_SQL),
    (jobs.customer_segments, jobs.CUSTOMER_SEGMENTS_SQL),
    (jobs.top_customers_by_balance, jobs.TOP_CUSTOMERS_BY_BALANCE_SQL),
    (jobs.masked_customer_names, jobs.MASKED_CUSTOMER_NAMES_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)
