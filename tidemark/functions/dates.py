"""Date and time expressions that do not depend on the session time zone.

Event times are epoch microseconds in UTC and load times are instants, so
every calendar date or hour here is computed arithmetically in UTC rather
than through ``to_date`` or ``date_trunc``, which follow the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1)


def shard_of(day: dt.date) -> str:
    """The ``yyyyMMdd`` suffix of a date's export shard."""
    return day.strftime("%Y%m%d")


def date_literal(day: dt.date) -> Column:
    return F.lit(day)


def ts_literal(moment: dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    micros = (moment - _EPOCH) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def parse_yyyymmdd(col: Column | str) -> Column:
    """``yyyyMMdd`` string to date; NULL for NULL or anything that is not a real date.

    ``try_to_date`` is lenient about width, so the string must also be exactly
    eight digits.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_start(micros: Column | str) -> Column:
    """Epoch microseconds truncated to the UTC hour, as a timestamp."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.timestamp_micros(c - F.pmod(c, F.lit(MICROS_PER_HOUR)))
