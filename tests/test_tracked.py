import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from bankmart.functions.timestamps import coerce_columns
from bankmart.plans import analytics, insights, intake, marts, sharing, tracked
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (tracked.loan_updates_by_updated_at, tracked.LOAN_UPDATES_BY_UPDATED_AT_SQL),
    (tracked.reconcile_loans_with_source, tracked.RECONCILE_LOANS_WITH_SOURCE_SQL),
    (tracked.incremental_kpi_refresh, tracked.INCREMENTAL_KPI_REFRESH_SQL),
    (tracked.next_day_refresh, tracked.NEXT_DAY_REFRESH_SQL),
    (insights.borrower_position_at_request, insights.BORROWER_POSITION_AT_REQUEST_SQL),
    (intake.profile_source_tables, intake.PROFILE_SOURCE_TABLES_SQL),
])
def test_against_reference_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_same(job(spark, folder), folder, sql)


def test_declared_format_is_read_besides_the_usual_forms(spark):
    texts = ["03/07/2024 10:11", "2024-07-03 10:11:12", "31/02/2024 10:00", "03/07/2024 24:00", " 03/07/2024 10:11",
             "03/07/2024 10:11\n", "3/7/2024 10:11", "", None]
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, at string")
    found = coerce_columns(rows, ["at"], [("at", "dd/MM/yyyy HH:mm")]).orderBy("i").collect()
    assert [row["at"] for row in found] == [
        dt.datetime(2024, 7, 3, 10, 11), dt.datetime(2024, 7, 3, 10, 11, 12)] + [None] * 7


def test_extract_times_agree_with_the_usual_forms(spark, sf001):
    times = intake.extract_times_by_declared_format(spark, sf001)
    iso = times.where(F.col("format") == "iso").count()
    usual = analytics.coerce_extract_timestamps(spark, sf001)
    assert iso == usual.where(F.col("created_at").isNotNull()).count()
    assert times.count() == usual.count()
    assert times.where((F.col("format") == "day_first") & F.col("created_at").isNull()).count() == 0


def test_shared_marts_hide_customers_behind_keyed_pseudonyms(spark, sf0001):
    secret = "made up for this test"
    shared = {row[0]: row[1:] for row in sharing.share_pseudonymized_marts(spark, sf0001, secret).collect()}
    known = marts.kpi_performance_geral(spark, sf0001).collect()
    assert shared == {hmac.new(secret.encode(), str(row.user_id).encode(), hashlib.sha256).hexdigest():
                      tuple(row)[2:] for row in known}
