"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Timestamps are instants; the reports group them by UTC day and hour. Computing from the epoch
microseconds keeps results the same whatever ``spark.sql.session.timeZone`` the caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def time_bucket(ts, seconds: int = 60) -> Column:
    """Whole ``seconds``-wide intervals since the epoch: a monotone bucket for splitting a key's rows."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(seconds * 1_000_000))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, as double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def hours_between(start, end) -> Column:
    """``end - start`` in hours, as double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_HOUR))


def midnight_utc(d) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(_MICROS_PER_DAY))
