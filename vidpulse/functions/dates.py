"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_DATE_KEY = r"^[0-9]{8}$"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def parse_date_key(key: Column) -> Column:
    """A ``yyyyMMdd`` text as a date; NULL unless it is exactly eight digits
    naming a real calendar date (so '', '2024-11-03' and '20241131' are NULL)."""
    text = key.cast("string")
    return F.when(text.rlike(_DATE_KEY), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))


def ts_lit(value: datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    from vidpulse.session import as_utc

    return F.lit(as_utc(value))


def date_lit(value: date) -> Column:
    return F.lit(value)
