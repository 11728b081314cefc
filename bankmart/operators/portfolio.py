"""Loan and investment portfolio analytics."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.rules import month_start, zero_if_null
from bankmart.session import materialize

#: Product codes that get their own column in the investment mix, in column order.
INVESTMENT_PRODUCTS = ("LCI", "LCA", "DEBENTURE", "ACOES", "POUPANCA", "FII", "PREVIDENCIA", "CRA")


def type_key(col):
    """Product code trimmed of surrounding white space and upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def loan_portfolio_by_month_status(loans: DataFrame) -> DataFrame:
    """Loan count, volume and mean rate per request month and stored status."""
    return (loans.where(F.col("created_at").isNotNull())
            .groupBy(month_start(F.col("created_at")).alias("month"), "status")
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 zero_if_null(F.sum("amount")).alias("total_amount"),
                 F.avg(F.col("interest_rate").cast("double")).alias("avg_rate")))


def default_rate_by_rate_band(loans: DataFrame) -> DataFrame:
    """Share of defaulted loans per whole-percent interest band (valid statuses only)."""
    rows = loans.where(F.col("interest_rate").isNotNull()
                       & F.col("status").isin("active", "paid", "defaulted"))
    return (rows.groupBy(F.floor("interest_rate").cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n_loans"),
                 F.count_if(F.col("status") == "defaulted").alias("n_defaulted"))
            .withColumn("default_rate", F.col("n_defaulted") / F.col("n_loans").cast("double")))


def loan_vintage_default_rates(loans: DataFrame) -> DataFrame:
    """Default counts and amount-weighted default share per origination quarter."""
    rows = loans.where(F.col("created_at").isNotNull())
    status = F.col("status")
    grouped = rows.groupBy(F.trunc(F.to_date("created_at"), "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.count_if(status == "defaulted").alias("n_defaulted"),
        F.count_if(status == "paid").alias("n_paid"),
        F.count_if(status == "active").alias("n_active"),
        F.sum(F.when(status == "defaulted", F.col("amount"))).alias("_def_amount"),
        F.sum("amount").alias("_amount"))
    share = F.when(F.col("_amount") != 0, F.coalesce(F.col("_def_amount"), F.lit(0)).cast("double")
                   / F.col("_amount").cast("double"))
    return grouped.select("quarter", "n_loans", "n_defaulted", "n_paid", "n_active",
                          (F.col("n_defaulted") / F.col("n_loans").cast("double"))
                          .alias("default_rate"),
                          share.alias("defaulted_amount_share"))


def investment_mix_by_user(investments: DataFrame, products=INVESTMENT_PRODUCTS) -> DataFrame:
    """Invested amount per user and product code, one column per product plus 'other'."""
    rows = investments.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    key = type_key(F.col("type"))
    sums = [zero_if_null(F.sum(F.when(key == p, F.col("amount")))).alias(p.lower())
            for p in products]
    other = ~F.coalesce(key.isin(*products), F.lit(False))
    sums.append(zero_if_null(F.sum(F.when(other, F.col("amount")))).alias("other"))
    return rows.groupBy("user_id").agg(*sums)


def investment_flows_by_type_month(investments: DataFrame) -> DataFrame:
    """Money placed per product code and calendar month."""
    rows = investments.where(F.col("date_invested").isNotNull())
    return (rows.groupBy(month_start(F.col("date_invested")).alias("month"),
                         type_key(F.col("type")).alias("type_key"))
            .agg(F.count(F.lit(1)).alias("n_placements"),
                 zero_if_null(F.sum("amount")).alias("total_amount"),
                 F.count_distinct("user_id").alias("n_users")))


def investment_running_totals(investments: DataFrame) -> DataFrame:
    """Each user's cumulative invested amount at the end of every day they placed money."""
    rows = investments.where(F.col("user_id").isNotNull() & F.col("date_invested").isNotNull())
    daily = (rows.groupBy("user_id", "date_invested")
             .agg(zero_if_null(F.sum(F.coalesce(F.col("amount"), F.lit(0)))).alias("day_amount")))
    upto = (Window.partitionBy("user_id").orderBy("date_invested")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("user_id", "date_invested", "day_amount",
                        F.sum("day_amount").over(upto).cast("decimal(20,2)")
                        .alias("cumulative_amount"))


def nth_largest(values: DataFrame, column: str, n: int):
    """The ``n``-th largest value of a column and the sum and number of those above it.

    Each pass counts the values above some fifty quantiles and continues between two of
    them, so a few passes find the value and nothing is sorted or ranked.
    """
    low = high = None
    while True:
        inside = values
        if low is not None:
            inside = inside.where(F.col(column) > F.lit(low))
        if high is not None:
            inside = inside.where(F.col(column) < F.lit(high))
        cuts = inside.agg(F.percentile_approx(column, [i / 50 for i in range(51)], 10000)).first()[0]
        cuts = sorted(set(cuts))
        counted = values.agg(*[agg for i, cut in enumerate(cuts) for agg in (
            F.count_if(F.col(column) > F.lit(cut)).alias(f"above_{i}"),
            F.count_if(F.col(column) >= F.lit(cut)).alias(f"from_{i}"))]).first()
        for i, cut in enumerate(cuts):
            if counted[f"above_{i}"] < n <= counted[f"from_{i}"]:
                above = values.where(F.col(column) > F.lit(cut)).agg(F.sum(column)).first()[0]
                return cut, above or 0, counted[f"above_{i}"]
            if counted[f"above_{i}"] >= n:
                low = cut
            elif high is None or cut < high:
                high = cut


def debt_concentration(active_debt: DataFrame, top_fraction: float = 0.01) -> DataFrame:
    """Share of total active debt held by the top ``top_fraction`` of debtors.

    ``active_debt`` has ``user_id, debt``. The top debtors hold all debts above the last
    one's, and that debt as often as places are left; equal debts need no order.
    """
    spark = active_debt.sparkSession
    debtors = materialize(active_debt.where(F.col("debt") > 0).select("debt"), "debts")
    totals = debtors.agg(F.count(F.lit(1)).alias("n"), F.sum("debt").alias("total")).first()
    n, total = int(totals["n"]), totals["total"]
    schema = ("n_debtors bigint, top_n bigint, top_debt decimal(20,2), total_debt decimal(20,2), "
              "top_share double")
    if n == 0:
        return spark.createDataFrame([(0, 0, None, None, None)], schema)
    frac = Fraction(top_fraction).limit_denominator(1_000_000)
    top_n = -(-n * frac.numerator // frac.denominator)
    last, above, n_above = nth_largest(debtors, "debt", top_n)
    top_debt = above + last * (top_n - n_above)
    return spark.createDataFrame([(n, top_n, top_debt, total, float(top_debt) / float(total))], schema)
