"""Calendar helpers that give UTC results whatever the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import _col

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range of
# usable rating times. Anything outside is treated as unusable.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799
SECONDS_PER_DAY = 86400


def usable_epoch(secs: Column | str) -> Column:
    """True when epoch seconds fall within years 1 to 9999 (null is false)."""
    return F.coalesce(_col(secs).between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.lit(False))


def epoch_to_timestamp(secs: Column | str) -> Column:
    """Epoch seconds to a timestamp; null when null or out of range."""
    return F.when(usable_epoch(secs), F.timestamp_seconds(_col(secs)))


def epoch_utc_date(secs: Column | str) -> Column:
    """UTC calendar date of epoch seconds; null when unusable."""
    day = F.floor(_col(secs) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(usable_epoch(secs), F.date_from_unix_date(day))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    day = F.floor(F.unix_seconds(_col(ts)) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def utc_month(ts: Column | str) -> Column:
    """UTC calendar month of a timestamp."""
    return F.month(utc_date(ts))


def year_label(secs: Column | str, unknown: str = "Unknown") -> Column:
    """UTC year of epoch seconds as four digits, or ``unknown``."""
    year = F.lpad(F.year(epoch_utc_date(secs)).cast("string"), 4, "0")
    return F.coalesce(year, F.lit(unknown))


def day_gap(end: Column | str, start: Column | str, absolute: bool = False) -> Column:
    """Whole UTC calendar days from ``start`` to ``end`` (23:59 to 00:01 is one)."""
    d = F.datediff(utc_date(end), utc_date(start))
    return F.abs(d) if absolute else d


def utc_year_range(ts: Column | str, year: int) -> Column:
    """``ts`` within one UTC calendar year, written as a half-open range of
    constant timestamps so both bounds reach the Parquet scan as pushed
    filters (``year(ts) = y`` would push only ``IsNotNull``)."""
    lo = calendar.timegm((year, 1, 1, 0, 0, 0))
    hi = calendar.timegm((year + 1, 1, 1, 0, 0, 0))
    return ((_col(ts) >= F.timestamp_seconds(F.lit(lo)))
            & (_col(ts) < F.timestamp_seconds(F.lit(hi))))
