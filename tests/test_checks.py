import datetime as dt
from decimal import Decimal as D

import pytest

from bankmart.operators import quality
from bankmart.plans import checks as jobs
from tests.oracle import assert_same
from tests.seed import write_seed, write_tables

TS = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("job,sql", [
    (jobs.missed_load_days, jobs.MISSED_LOAD_DAYS_SQL),
    (jobs.check_unique_values, jobs.CHECK_UNIQUE_VALUES_SQL),
    (jobs.check_not_null, jobs.CHECK_NOT_NULL_SQL),
    (jobs.check_loan_amount_range, jobs.CHECK_LOAN_AMOUNT_RANGE_SQL),
    (jobs.check_positive_loan_amounts, jobs.CHECK_POSITIVE_LOAN_AMOUNTS_SQL),
    (jobs.check_loan_status_rule, jobs.CHECK_LOAN_STATUS_RULE_SQL),
    (jobs.run_quality_suite, jobs.RUN_QUALITY_SUITE_SQL),
    (jobs.quarantine_invalid_loans, jobs.QUARANTINE_INVALID_LOANS_SQL),
    (jobs.orphan_records, jobs.ORPHAN_RECORDS_SQL),
    (jobs.loans_before_signup, jobs.LOANS_BEFORE_SIGNUP_SQL),
    (jobs.duplicate_customer_emails, jobs.DUPLICATE_CUSTOMER_EMAILS_SQL),
    (jobs.card_redelivery_counts, jobs.CARD_REDELIVERY_COUNTS_SQL),
    (jobs.users_without_activity, jobs.USERS_WITHOUT_ACTIVITY_SQL),
    (jobs.high_water_marks, jobs.HIGH_WATER_MARKS_SQL),
    (jobs.latest_rowcount_per_table, jobs.LATEST_ROWCOUNT_PER_TABLE_SQL),
    (jobs.rowcount_anomalies, jobs.ROWCOUNT_ANOMALIES_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_amount_boundaries(spark, tmp_path):
    loans = [(i, 1, amt, st, None, TS) for i, (amt, st) in enumerate([
        (D("-1"), "paid"), (D("0"), "Active"), (D("1000000.00"), "late"), (D("1000000.01"), None),
        (None, "paid")], start=1)]
    folder = write_seed(spark, str(tmp_path), loans=loans)
    assert {r.loan_id for r in jobs.check_loan_amount_range(spark, folder).collect()} == {1, 4}
    assert {r.loan_id for r in jobs.check_positive_loan_amounts(spark, folder).collect()} == {1, 2}
    assert {r.loan_id for r in jobs.check_loan_status_rule(spark, folder).collect()} == {2, 3}
    assert {r.record_id for r in jobs.check_not_null(spark, folder).collect()} == {5}
    reasons = {r.loan_id: r.reasons for r in jobs.quarantine_invalid_loans(spark, folder).collect()}
    assert reasons[1] == ["amount_out_of_range", "amount_not_positive"]
    assert reasons[2] == ["amount_not_positive", "status_not_allowed"]
    assert reasons[5] == ["amount_null"]
    suite = {(r.test, r.column): r.failures for r in jobs.run_quality_suite(spark, folder).collect()}
    assert suite[("accepted_range", "valor_emprestimo")] == 2
    assert suite[("positive_amounts", "valor_emprestimo")] == 2
    assert suite[("not_null", "valor_emprestimo")] == 1


def test_unique_and_not_null_emails(spark, tmp_path):
    users = [(i, "N", e, TS) for i, e in enumerate(["a", "a", "a", None, None, "A"], start=1)]
    folder = write_seed(spark, str(tmp_path), users=users)
    uniq = jobs.check_unique_values(spark, folder).where("column = 'email'").collect()
    assert [(r.value, r.occurrences) for r in uniq] == [("a", 3)]
    nulls = jobs.check_not_null(spark, folder).where("column = 'email'").count()
    assert nulls == 2


def test_rowcount_anomaly_series(spark, tmp_path):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    counts = [100, 130, 129, 0, 50, 35]
    rows = [("loans", c, 1.0, 2.0, base + dt.timedelta(days=i)) for i, c in enumerate(counts)]
    # delivered out of time order; a zero previous count never alerts
    rows = rows[3:] + rows[:3]
    folder = write_tables(spark, str(tmp_path), {"ingestion_metrics": rows})
    alerts = jobs.rowcount_anomalies(spark, folder).orderBy("timestamp").collect()
    assert [r.current_count for r in alerts] == [130, 0, 35]
    assert alerts[0].change_pct == pytest.approx(30.0)


def test_pct_change_order(spark):
    from pyspark.sql import functions as F

    from bankmart.functions.rules import pct_change
    got = spark.range(1).select(pct_change(F.lit(129), F.lit(100))).first()[0]
    assert got == abs(129 - 100) / 100 * 100.0
    assert got < 30


def test_required_columns(spark, tmp_path):
    folder = write_seed(spark, str(tmp_path))
    spark.createDataFrame([(1, TS)], "id bigint, created_at timestamp_ntz").write.mode(
        "overwrite").parquet(f"{folder}/users.parquet")
    extract = [(1, 1, D("1"), "paid", D("1"), "2024-01-01", 1, "core")]
    write_tables(spark, folder, {"loan_extract": extract})
    rows = {r.table: r for r in jobs.required_columns_check(spark, folder).collect()}
    assert rows["users"].missing == ["name", "email"] and rows["users"].passed is False
    assert rows["loan_extract"].passed is True
    with pytest.raises(quality.MissingColumnsError, match="name.*email"):
        quality.validate_required_columns(spark.read.parquet(f"{folder}/users.parquet"),
                                          ("id", "name", "email", "created_at"), "users")


def test_quality_status_counts_failures(spark, tmp_path):
    row = jobs.fail_on_quality_tests(spark, write_seed(spark, str(tmp_path))).first()
    assert tuple(row) == (9, 0, 0)
    bad = write_seed(spark, str(tmp_path), loans=[(1, 1, D("-5.00"), "late", None, TS)])
    row = jobs.fail_on_quality_tests(spark, bad).first()
    assert row.tests == 9 and row.failed_tests > 0 and row.exit_status == 1
