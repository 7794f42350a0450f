"""Column expressions: code decoding, time helpers and exact rounding."""

from farebox.functions.codes import (
    PAYMENT_TYPE_LABELS,
    RATE_TYPE_LABELS,
    VENDOR_LABELS,
    decode,
)
from farebox.functions.rounding import (
    exact_amount,
    exact_sum,
    round_div,
    round_div_sql,
    rounded_mean,
    rounded_pct,
    rounded_sum,
)
from farebox.functions.time import (
    duration_minutes,
    instant,
    lagged_month,
    lagged_month_start,
    month_bounds,
    month_of,
    next_month,
    ntz,
    year_month,
)

__all__ = [
    "PAYMENT_TYPE_LABELS", "RATE_TYPE_LABELS", "VENDOR_LABELS", "decode",
    "exact_amount", "exact_sum", "round_div", "round_div_sql", "rounded_mean", "rounded_pct",
    "rounded_sum",
    "duration_minutes", "instant", "lagged_month", "lagged_month_start", "month_bounds",
    "month_of", "next_month", "ntz", "year_month",
]
