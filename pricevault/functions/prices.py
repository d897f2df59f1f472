"""Price validity rules.

A usable price is present, finite and above zero. NaN compares above every number in Spark, so the
test spells out each case rather than relying on ``> 0`` alone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rejection reasons, in the order they are tested.
REASONS = ["null", "nan", "infinite", "zero", "negative"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_price_filter(price) -> Column:
    """The condition of :func:`is_valid_price` for filters, which Spark can push into the scan."""
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p) & (p > F.lit(0.0)) & (p < F.lit(float("inf")))


def is_valid_price(price) -> Column:
    """True when the price is non-null, not NaN, not infinite and > 0; never null."""
    return F.coalesce(valid_price_filter(price), F.lit(False))


def rejection_reason(price) -> Column:
    """Why a price is unusable ('null', 'nan', 'infinite', 'zero', 'negative'); null when it is usable."""
    p = _col(price)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(F.isnan(p), F.lit("nan"))
        .when(F.abs(p) == F.lit(float("inf")), F.lit("infinite"))
        .when(p == F.lit(0.0), F.lit("zero"))
        .when(p < F.lit(0.0), F.lit("negative"))
    )
