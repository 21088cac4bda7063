"""Column expressions shared by the analyses: money, exact rounding and calendar months."""

from orderlens.functions.dates import month_start
from orderlens.functions.money import (
    MONEY,
    RESULT_MONEY,
    line_revenue,
    r2,
    round_ratio,
    safe_fraction,
    strict_line_value,
)

__all__ = [
    "MONEY",
    "RESULT_MONEY",
    "line_revenue",
    "month_start",
    "r2",
    "round_ratio",
    "safe_fraction",
    "strict_line_value",
]
