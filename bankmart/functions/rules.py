"""Business rules as column expressions: balances, segments, flags and changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Invested total above which a customer is 'Alta Renda' (high income).
HIGH_INCOME_THRESHOLD = 50000
HIGH_INCOME = "Alta Renda"
RETAIL = "Varejo"


def zero_if_null(total: Column, type_name: str = "decimal(20,2)") -> Column:
    """A missing or all-NULL total becomes 0 of the same decimal type."""
    return F.coalesce(total.cast(type_name), F.lit(0).cast(type_name))


def net_balance(invested: Column, active_debt: Column) -> Column:
    """Invested total minus active debt (card spend plays no part)."""
    return invested - active_debt


def segment(invested: Column, threshold=HIGH_INCOME_THRESHOLD) -> Column:
    """'Alta Renda' when the invested total is strictly above the threshold."""
    return F.when(invested > F.lit(threshold), F.lit(HIGH_INCOME)).otherwise(F.lit(RETAIL))


def default_flag(status: Column) -> Column:
    """True exactly when status is 'defaulted'; NULL status gives false."""
    return status.eqNullSafe(F.lit("defaulted"))


def pct_change(current: Column, last: Column) -> Column:
    """abs(current - last) / last * 100.0 as a double, in that order; NULL when last is 0."""
    return F.try_divide(F.abs(current - last).cast("double"), last.cast("double")) * F.lit(100.0)


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")
