"""Column expressions used across the operators."""

from bankmart.functions.rules import (HIGH_INCOME, HIGH_INCOME_THRESHOLD, RETAIL, default_flag,
                                      month_start, net_balance, pct_change, segment, zero_if_null)
from bankmart.functions.text import category_key, email_key, long_name_key, mask_name
from bankmart.functions.timestamps import (coerce_columns, coerce_utc, epoch_micros,
                                           instant_to_utc, parse_utc_text)

__all__ = [
    "HIGH_INCOME", "HIGH_INCOME_THRESHOLD", "RETAIL", "default_flag", "month_start",
    "net_balance", "pct_change", "segment", "zero_if_null", "category_key", "email_key",
    "long_name_key", "mask_name", "coerce_columns", "coerce_utc", "epoch_micros",
    "instant_to_utc", "parse_utc_text",
]
