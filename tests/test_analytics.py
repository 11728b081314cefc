import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from bankmart.functions.timestamps import parse_utc_text
from bankmart.operators import portfolio as port_ops
from bankmart.plans import analytics as jobs
from tests.oracle import assert_same
from tests.seed import write_seed


@pytest.mark.parametrize("job,sql", [
    (jobs.loan_portfolio_by_month_status, jobs.LOAN_PORTFOLIO_BY_MONTH_STATUS_SQL),
    (jobs.default_rate_by_rate_band, jobs.DEFAULT_RATE_BY_RATE_BAND_SQL),
    (jobs.loan_vintage_default_rates, jobs.LOAN_VINTAGE_DEFAULT_RATES_SQL),
    (jobs.investment_mix_by_user, jobs.INVESTMENT_MIX_BY_USER_SQL),
    (jobs.investment_flows_by_type_month, jobs.INVESTMENT_FLOWS_BY_TYPE_MONTH_SQL),
    (jobs.investment_running_totals, jobs.INVESTMENT_RUNNING_TOTALS_SQL),
    (jobs.debt_concentration_top_share, jobs.DEBT_CONCENTRATION_TOP_SHARE_SQL),
    (jobs.customer_360, jobs.CUSTOMER_360_SQL),
    (jobs.signup_cohort_activity, jobs.SIGNUP_COHORT_ACTIVITY_SQL),
    (jobs.coerce_extract_timestamps, jobs.COERCE_EXTRACT_TIMESTAMPS_SQL),
    (jobs.incremental_loan_delta, jobs.INCREMENTAL_LOAN_DELTA_SQL),
    (jobs.batch_duplicate_keys, jobs.BATCH_DUPLICATE_KEYS_SQL),
    (jobs.loan_status_transitions, jobs.LOAN_STATUS_TRANSITIONS_SQL),
    (jobs.loan_status_history, jobs.LOAN_STATUS_HISTORY_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("text,expected", [
    ("2023-01-01", dt.datetime(2023, 1, 1)),
    ("2023-01-01T10:00:00-03:00", dt.datetime(2023, 1, 1, 13)),
    ("2024-07-03 10:11:12.123456", dt.datetime(2024, 7, 3, 10, 11, 12, 123456)),
    ("2024-07-03T10:11:12Z", dt.datetime(2024, 7, 3, 10, 11, 12)),
    ("2024-07-03 00:30:00+01:00", dt.datetime(2024, 7, 2, 23, 30)),
    ("2024-02-30 10:00:00", None), ("n/a", None), ("", None), (None, None),
    ("03/07/2024 10:11", None), ("2024-07-03T10:11", None), ("2024-07-03 10:11:12 ", None),
    ("20230101", None), ("2024-07-03 10:11:12.1234567", None),
])
def test_parse_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_utc_text(F.col("t"))).first()[0]
    assert got == expected


def test_parse_independent_of_session_zone(spark):
    df = spark.createDataFrame([("2023-01-01T10:00:00-03:00",), ("2023-06-01 08:00:00",)], "t string")
    before = [r[0] for r in df.select(parse_utc_text(F.col("t"))).collect()]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = [r[0] for r in df.select(parse_utc_text(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_identity_clusters_transitive(spark, tmp_path):
    ts = dt.datetime(2024, 1, 1)
    # made-up accounts: 1-2 share an e-mail in other case, 2-3 share a long name in
    # another Unicode form, 4 has a short shared name only, 5 is alone
    users = [(1, "Ana B", " A@X.com", ts), (2, "Maria da Silva Souza", "a@x.com", ts),
             (3, "maria  da silva\tSOUZA", "m@y", ts), (4, "Ana B", "z@z", ts),
             (5, "Jósé de Lima", "", ts), (6, "Jósé de Lima", None, ts),
             (7, "Pedro", None, ts)]
    folder = write_seed(spark, str(tmp_path), users=users)
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 5: (5, 2), 6: (5, 2)}


def test_identity_clusters_brute_force(spark, data_root):
    import unicodedata
    folder = f"{data_root}/sf0.01"
    users = spark.read.parquet(f"{folder}/users.parquet").collect()
    parent = {u.id: u.id for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for u in users:
        keys = []
        if u.email is not None and u.email.strip(" \t\n\r\f\v").lower():
            keys.append("e:" + u.email.strip(" \t\n\r\f\v").lower())
        if u.name is not None:
            toks = unicodedata.normalize("NFC", u.name).split()
            if len(toks) >= 3:
                keys.append("n:" + " ".join(toks).lower())
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(u.id)
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = u.id
    groups = {}
    for u in users:
        groups.setdefault(find(u.id), []).append(u.id)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) > 1 for i in g}
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert got == want


def test_debt_concentration_ties(spark):
    debt = spark.createDataFrame([(i, D("10.00")) for i in range(1, 251)] + [(999, D("0.00"))],
                                 "user_id bigint, debt decimal(20,2)")
    row = port_ops.debt_concentration(debt, 0.01).first()
    assert (row.n_debtors, row.top_n, row.top_debt) == (250, 3, D("30.00"))
    assert row.top_share == pytest.approx(30 / 2500)


def test_segment_spend_share_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = {(r.segmento_cliente, r.category_key): (r.spend, r.share)
           for r in jobs.segment_category_spend_share(spark, folder).collect()}
    import unicodedata

    from bankmart.plans.marts import customer_segments
    seg = {r.user_id: r.segmento_cliente for r in customer_segments(spark, folder).collect()}
    seen, spend = set(), {}
    for r in spark.read.parquet(f"{folder}/card_transactions.parquet").collect():
        if r.id in seen:
            continue
        seen.add(r.id)
        if r.amount is None or r.user_id not in seg:
            continue
        key = None
        if r.category is not None:
            key = "".join(c for c in unicodedata.normalize("NFD", r.category.strip())
                          if not unicodedata.category(c).startswith("M")).lower()
        spend[(seg[r.user_id], key)] = spend.get((seg[r.user_id], key), D(0)) + r.amount
    assert set(got) == set(spend)
    for k, v in spend.items():
        assert got[k][0] == v
    for segment in {k[0] for k in got}:
        total = sum(share for (s, _), (_, share) in got.items() if s == segment)
        assert total == pytest.approx(1.0)
