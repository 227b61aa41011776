"""Epoch-number and timestamp helpers.

Rating and tag times arrive as epoch numbers. Most are seconds, but some
writers emit milliseconds; any value above ``MILLIS_THRESHOLD`` is read as
milliseconds. All calendar fields are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch values above this are milliseconds (year 5138 in seconds, 1973 in milliseconds).
MILLIS_THRESHOLD = 100_000_000_000
# Timestamps count microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c) -> Column:
    """Epoch seconds (floored) from a seconds-or-milliseconds epoch number."""
    c = _col(c)
    return F.when(c > MILLIS_THRESHOLD, F.floor(c / 1000)).otherwise(c).cast("bigint")


def epoch_to_timestamp(c) -> Column:
    """The instant of a seconds-or-milliseconds epoch number; null if a timestamp cannot hold it."""
    c = _col(c)
    return (F.when(c > MAX_MILLIS, F.lit(None)).when(c > MILLIS_THRESHOLD, F.timestamp_millis(c))
            .when(c >= -(MAX_MILLIS // 1000), F.timestamp_seconds(c)))


def utc_date_of_epoch(c) -> Column:
    """UTC calendar date of a seconds-or-milliseconds epoch number (independent of session zone); null beyond the range of dates."""
    return F.date_from_unix_date(F.floor(epoch_seconds(c) / 86400).try_cast("int"))


def yearmonth_of_epoch(c) -> Column:
    """Integer ``yyyyMM`` of the UTC month holding the epoch number."""
    d = utc_date_of_epoch(c)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def iso_utc(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSS+0000`` text of a timestamp; the session zone must be UTC."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSS'+0000'")


def epoch_seconds_of_timestamp(c) -> Column:
    """Floored epoch seconds of a timestamp."""
    return F.floor(F.unix_micros(_col(c)) / 1_000_000).cast("bigint")


def epoch_millis_of_timestamp(c) -> Column:
    """Floored epoch milliseconds of a timestamp."""
    return F.floor(F.unix_micros(_col(c)) / 1000).cast("bigint")
