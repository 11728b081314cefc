"""What was known about a borrower at the moment of a loan request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.timestamps import epoch_micros

MEASURES = {"prior_loans": "bigint", "prior_borrowed": "decimal(20,2)", "invested_before": "decimal(20,2)",
            "purchases_before": "bigint", "card_spend_before": "decimal(20,2)"}


def position_at_request(loans: DataFrame, investments: DataFrame, cards: DataFrame) -> DataFrame:
    """Per loan, the borrower's loans, investments and purchases dated strictly earlier.

    Investments carry a date only and count from the next day on; a purchase delivered more than
    once counts once. Loans without borrower or request time get NULLs.

    Earlier days are added up from one total per borrower and day, and only the day of the
    request is looked at row by row, so a borrower with very many purchases is spread over tasks.
    """
    def events(rows: DataFrame, moment, **values) -> DataFrame:
        return rows.select(
            "user_id", moment.alias("moment"), values.pop("loan_id", F.lit(None).cast("bigint")).alias("loan_id"),
            *[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in MEASURES.items()])

    one, amount = F.lit(1), F.col("amount")
    end_of_day = F.timestamp_add("MICROSECOND", F.lit(86_399_999_999), F.col("date_invested").cast("timestamp_ntz"))
    purchases = cards.select("id", "user_id", "amount", "transaction_date").distinct()
    happened = (events(loans, F.col("created_at"), loan_id=F.col("id"), prior_loans=one, prior_borrowed=amount)
                .unionByName(events(investments, end_of_day, invested_before=amount))
                .unionByName(events(purchases, F.col("transaction_date"), purchases_before=one,
                                    card_spend_before=amount))
                .where(F.col("user_id").isNotNull() & F.col("moment").isNotNull())
                .withColumns({"day": F.to_date("moment"), "micros": epoch_micros(F.col("moment"))}))

    days = happened.groupBy("user_id", "day").agg(*[F.sum(name).alias(name) for name in MEASURES])
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "day", *[F.sum(name).over(earlier_days).alias(f"{name}_days") for name in MEASURES])
    same_day = (Window.partitionBy("user_id", "day").orderBy("micros")
                .rangeBetween(Window.unboundedPreceding, -1))
    today = happened.select("user_id", "day", "loan_id", *[F.sum(name).over(same_day).alias(name) for name in MEASURES])
    known = (today.where(F.col("loan_id").isNotNull()).join(before, ["user_id", "day"])
             .select("loan_id", *[(F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_days", F.lit(0))).cast(kind).alias(name)
                                  for name, kind in MEASURES.items()]))
    unknown = loans.where(F.col("user_id").isNull() | F.col("created_at").isNull()).select(
        F.col("id").alias("loan_id"), *[F.lit(None).cast(kind).alias(name) for name, kind in MEASURES.items()])
    return known.unionByName(unknown)
