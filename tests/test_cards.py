import datetime as dt
from decimal import Decimal as D

import pytest

from bankmart.operators import cards as ops
from bankmart.plans import cards as jobs
from tests.oracle import assert_same, rows_of, sql_rows
from tests.seed import write_tables

T0 = dt.datetime(2024, 3, 1, 23, 40)


@pytest.mark.parametrize("job,sql", [
    (jobs.dedup_card_transactions, jobs.DEDUP_CARD_TRANSACTIONS_SQL),
    (jobs.category_normalization, jobs.CATEGORY_NORMALIZATION_SQL),
    (jobs.monthly_card_spend_by_category, jobs.MONTHLY_CARD_SPEND_BY_CATEGORY_SQL),
    (jobs.monthly_spend_per_user, jobs.MONTHLY_SPEND_PER_USER_SQL),
    (jobs.rolling_30d_spend_per_user, jobs.ROLLING_30D_SPEND_PER_USER_SQL),
    (jobs.top_categories_per_user, jobs.TOP_CATEGORIES_PER_USER_SQL),
    (jobs.card_spend_sessions, jobs.CARD_SPEND_SESSIONS_SQL),
    (jobs.card_burst_alerts, jobs.CARD_BURST_ALERTS_SQL),
    (jobs.late_card_arrivals, jobs.LATE_CARD_ARRIVALS_SQL),
    (jobs.card_amount_outliers, jobs.CARD_AMOUNT_OUTLIERS_SQL),
    (jobs.top_card_users_share, jobs.TOP_CARD_USERS_SHARE_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def _cards_folder(spark, tmp_path, rows):
    return write_tables(spark, str(tmp_path), {"card_transactions": rows})


def test_sessions_cross_midnight_and_exact_gap(spark, tmp_path):
    m = dt.timedelta(minutes=1)
    rows = [(1, 7, D("1.00"), "x", T0), (2, 7, D("2.00"), "x", T0 + 30 * m),   # exactly 30 min
            (3, 7, None, "x", T0 + 55 * m),                                     # next day, same run
            (3, 7, None, "x", T0 + 55 * m),                                     # re-delivery
            (4, 7, D("4.00"), "x", T0 + 86 * m),                                # > 30 min: new
            (5, 7, D("5.00"), "x", T0 + 86 * m),                                # same time
            (6, 8, D("6.00"), "x", T0), (7, None, D("1.00"), "x", T0)]
    folder = _cards_folder(spark, tmp_path, rows)
    got = sorted((r.user_id, r.session_start, r.n_transactions, r.total_amount)
                 for r in jobs.card_spend_sessions(spark, folder).collect())
    assert got == [(7, T0, 3, D("3.00")), (7, T0 + dt.timedelta(minutes=86), 2, D("9.00")),
                   (8, T0, 1, D("6.00"))]
    assert rows_of(jobs.card_spend_sessions(spark, folder)) == sql_rows(
        folder, jobs.CARD_SPEND_SESSIONS_SQL)


def test_more_purchases_are_put_in_order_by_more_tasks(spark, tmp_path, monkeypatch):
    rows = [(i, i % 9, D("1.00"), "x", T0 + dt.timedelta(hours=i)) for i in range(200)]
    frame, tasks = type(spark.range(1)), []
    real = frame.checkpoint

    def counting(self, eager=True):
        tasks.append(self.rdd.getNumPartitions())
        return real(self, eager)
    monkeypatch.setattr(frame, "checkpoint", counting)
    monkeypatch.setattr(ops, "PURCHASES_PER_TASK", 5, raising=False)
    got = jobs.card_spend_sessions(spark, _cards_folder(spark, tmp_path, rows))
    assert got.count() == 200 and tasks == [40]


def test_bursts_across_midnight(spark, tmp_path):
    base = dt.datetime(2024, 3, 1, 23, 55)
    s = dt.timedelta(seconds=60)
    rows = [(i, 9, D("1.00"), "x", base + i * s) for i in range(1, 7)]   # 23:56 .. 00:01
    rows.append((20, 9, D("1.00"), "x", base + 16 * s))                   # 00:11 -> window 00:01..
    folder = _cards_folder(spark, tmp_path, rows)
    got = {r.id: r.n_in_window for r in jobs.card_burst_alerts(spark, folder).collect()}
    assert got == {5: 5, 6: 6}
    assert rows_of(jobs.card_burst_alerts(spark, folder)) == sql_rows(
        folder, jobs.CARD_BURST_ALERTS_SQL)


def test_late_arrivals_over_id_ranges(spark, tmp_path):
    base = dt.datetime(2024, 1, 1)
    times = [5, 1, 7, 6, None, 2, 9, 8]
    rows = [(i + 1, 1, D("1.00"), "x", None if t is None else base + dt.timedelta(hours=t))
            for i, t in enumerate(times)]
    rows += [rows[1], rows[3], rows[6]]  # re-delivered copies change nothing
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, amount decimal(10,2), "
                                     "category string, transaction_date timestamp_ntz")
    for step in (1, 10**12):  # dense and sparse ids
        out = ops.late_arrivals(df.withColumn("id", df["id"] * step)).collect()
        assert len(out) == 4
        assert {r.id // step: r.lag_seconds for r in out} == {2: 4 * 3600, 4: 3600, 6: 5 * 3600, 8: 3600}


def test_category_key_rules(spark):
    from pyspark.sql import functions as F

    from bankmart.functions.text import category_key
    values = ["Farmácia", " Farmácia", "Farmácia", "farmacia", "Serviços", "Servicos",
              None, "\tSAÚDE "]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(category_key(F.col("c"))).collect()]
    assert got == ["farmacia"] * 4 + ["servicos"] * 2 + [None, "saude"]
