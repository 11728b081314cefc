"""The physical plans have the shape the design relies on at scale."""

import pytest
from pyspark.sql import functions as F

from bankmart.functions.timestamps import coerce_columns
from bankmart.operators import loading
from bankmart.plans import cards, checks, marts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_customers_is_a_top_k(spark, sf001):
    plan = plan_of(marts.top_customers_by_balance(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    # card spend plays no part in the ranking, so its scan is pruned away
    assert "transaction_date" not in plan and "card_transactions" not in plan


def test_marts_run_without_python(spark, sf001):
    for df in (marts.top_customers_by_balance(spark, sf001),
               checks.run_quality_suite(spark, sf001),
               cards.card_burst_alerts(spark, sf001)):
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(checks.check_loan_amount_range(spark, sf001))
    assert "PushedFilters: [Or(LessThan(amount,0.00),GreaterThan(amount,1000000.00))]" in plan
    assert "ReadSchema: struct<id:bigint,amount:decimal(10,2)>" in plan
    kpi = plan_of(marts.top_customers_by_balance(spark, sf001))
    assert "EqualTo(status,active)" in kpi


def test_velocity_plan_scans_cards_once(spark, sf001):
    assert plan_of(cards.card_burst_alerts(spark, sf001)).count("FileScan") == 1


def test_category_spellings_are_broadcast(spark, sf001):
    plan = plan_of(cards.monthly_card_spend_by_category(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "id long, v string")
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "id long, v string")
    once = loading.upsert(target, batch, "id")
    twice = loading.upsert(once, batch, "id")

    def key(r):
        return (r[0] is None, r[0] or 0, r[1])
    assert sorted(map(tuple, once.collect()), key=key) == sorted(map(tuple, twice.collect()),
                                                                  key=key)


@pytest.mark.parametrize("columns", [("missing",), ()])
def test_coercion_skips_absent_columns(spark, columns):
    df = spark.createDataFrame([(1,)], "id long")
    assert coerce_columns(df, columns).schema == df.schema


def test_coercion_rejects_numbers(spark):
    df = spark.createDataFrame([(1,)], "t long")
    with pytest.raises(TypeError):
        coerce_columns(df, ("t",))


def test_instants_become_utc_wall_clock(spark):
    import datetime as dt
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 10:00:00-03:00' AS t")
        got = coerce_columns(df, ("t",)).select(F.col("t").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == str(dt.datetime(2024, 1, 1, 13, 0))
