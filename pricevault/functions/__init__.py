"""Column expressions shared by the operators. All are built-in Spark expressions (JVM side, codegen)."""

from pricevault.functions.calendar import hour_start, hours_between, seconds_between, utc_date
from pricevault.functions.prices import is_valid_price, rejection_reason

__all__ = [
    "hour_start",
    "hours_between",
    "seconds_between",
    "utc_date",
    "is_valid_price",
    "rejection_reason",
]
