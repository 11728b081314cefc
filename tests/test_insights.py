from decimal import Decimal as D

import pytest

from bankmart.plans import checks, insights
from bankmart.plans import analytics
from bankmart.plans.marts import customer_segments
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (insights.card_spend_by_hour_of_day, insights.CARD_SPEND_BY_HOUR_OF_DAY_SQL),
    (checks.null_timestamp_counts, checks.NULL_TIMESTAMP_COUNTS_SQL),
    (analytics.extract_change_summary, analytics.EXTRACT_CHANGE_SUMMARY_SQL),
])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_deciles_cover_every_customer_in_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = sorted(insights.customer_net_balance_deciles(spark, folder).collect(),
                  key=lambda r: r.decile)
    balances = sorted(r.saldo_liquido for r in customer_segments(spark, folder).collect())
    assert sum(r.n_customers for r in rows) == len(balances)
    assert [r.decile for r in rows] == sorted({r.decile for r in rows})
    for lower, upper in zip(rows, rows[1:]):
        assert lower.max_balance <= upper.min_balance
    cumulative = 0
    for r in rows:
        cumulative += r.n_customers
        # customers at or below the band's cut are at least its quantile, within 1%
        assert cumulative / len(balances) >= r.decile / 10 - 0.01
    assert rows[0].min_balance == balances[0] and rows[-1].max_balance == balances[-1]
    assert isinstance(rows[0].min_balance, D)
