"""Time arithmetic on ``timestamp_ntz`` columns that ignores the session time zone.

Trade and price times are UTC wall-clock values without a zone.  Spark's
``date_trunc``, ``timestamp_diff``, ``unix_micros`` and ``date_format`` go
through the session zone, which shifts values around daylight-saving changes.
These helpers only use field extraction, date arithmetic and casts, which
read the wall clock as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return ntz(EPOCH)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (bigint)."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(EPOCH.date())).cast("bigint")
    whole = days * 86_400 + F.hour(c).cast("bigint") * 3_600 + F.minute(c).cast("bigint") * 60
    fraction = (F.extract(F.lit("SECOND"), c) * MICROS_PER_SECOND).cast("bigint")
    return whole * MICROS_PER_SECOND + fraction


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint, signed)."""
    return epoch_micros(end) - epoch_micros(start)


def hour_start(ts: Column | str) -> Column:
    """The clock hour containing ``ts``, as ``timestamp_ntz``."""
    c = _col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def day_of(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def iso_date(c: Column | str) -> Column:
    """A date or wall-clock timestamp written ``yyyy-MM-dd``."""
    return F.to_date(_col(c)).cast("string")


def iso_timestamp(c: Column | str) -> Column:
    """A wall-clock timestamp written ``yyyy-MM-dd HH:mm:ss`` (fraction dropped)."""
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def seconds_from_micros(micros: Column) -> Column:
    """Microseconds as exact seconds, ``decimal(18,6)``."""
    return (micros.cast("decimal(18,0)") * F.lit(0.000001).cast("decimal(7,6)")).cast(
        "decimal(18,6)"
    )


def ntz(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text.

    Built from text: a Python datetime literal would pass through a zoned
    timestamp and move with the session time zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_ltz(value: dt.datetime | str) -> Column:
    """A zoned ``timestamp`` literal for an instant given as UTC wall clock.

    Built as an epoch offset so that the session time zone does not move it.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    micros = int((value - EPOCH).total_seconds()) * MICROS_PER_SECOND + value.microsecond
    return F.timestamp_micros(F.lit(micros))
