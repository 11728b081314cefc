from decimal import Decimal as D

from bankmart.operators.components import connected_components
from bankmart.operators.portfolio import debt_concentration


def components(spark, edges):
    table = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(table).collect()}


def test_long_chain_is_one_component(spark):
    found = components(spark, [(i, i + 1) for i in range(300)])
    assert found == {i: 0 for i in range(301)}


def test_odd_edges(spark):
    assert components(spark, []) == {}
    assert components(spark, [(5, 5), (None, 1), (3, 2), (2, 3), (3, 2), (9, 7)]) == {2: 2, 3: 2, 7: 7, 9: 7}


def test_star_with_many_neighbours(spark):
    found = components(spark, [(1000, i) for i in range(500)])
    assert set(found.values()) == {0} and len(found) == 501


def test_top_debt_with_all_debts_equal(spark):
    debt = spark.range(1000).selectExpr("id AS user_id", "CAST(10 AS decimal(20,2)) AS debt")
    row = debt_concentration(debt, 0.01).first()
    assert (row.top_n, row.top_debt, row.total_debt) == (10, D("100.00"), D("10000.00"))
