"""Column expressions for wall-clock meter times.

Meter times carry no time zone. They are kept as ``TIMESTAMP_NTZ`` and all
arithmetic goes through day-time intervals (``ntz - ntz`` and
``ntz + interval``), which never consult the session time zone. Functions such
as ``timestampdiff`` or ``date_trunc`` do consult it and shift times that fall
into a daylight-saving gap, so they are not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_SECOND_INTERVAL = DayTimeIntervalType(DayTimeIntervalType.SECOND, DayTimeIntervalType.SECOND)


def _interval_micros(interval: Column) -> Column:
    seconds = interval.cast(_SECOND_INTERVAL).cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time (bigint)."""
    return _interval_micros(ts - F.expr(_EPOCH))


def micros_to_ntz(micros: Column) -> Column:
    """Wall-clock time ``micros`` microseconds after 1970-01-01 00:00."""
    days = F.floor(micros / MICROS_PER_DAY)
    rest = micros - days * MICROS_PER_DAY
    secs = (rest.cast("decimal(20,0)") / MICROS_PER_SECOND).cast("decimal(18,6)")
    return F.expr(_EPOCH) + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), secs)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fractions kept (double)."""
    return _interval_micros(end - start) / float(MICROS_PER_SECOND)


def nearest_hour_micros(us: Column) -> Column:
    """Epoch microseconds rounded to the nearest whole hour, halves to even."""
    rem = F.pmod(us, F.lit(MICROS_PER_HOUR))
    base = us - rem
    half = MICROS_PER_HOUR // 2
    odd = F.pmod(F.floor(base / MICROS_PER_HOUR), F.lit(2)) == 1
    up = (rem > half) | ((rem == half) & odd)
    return base + F.when(up, F.lit(MICROS_PER_HOUR)).otherwise(F.lit(0))


def floor_hour_micros(us: Column) -> Column:
    """Epoch microseconds floored to the hour."""
    return us - F.pmod(us, F.lit(MICROS_PER_HOUR))


def nearest_hour(ts: Column) -> Column:
    """Round a wall-clock time to the nearest whole hour, exact halves to even.

    Hours are counted from 1970-01-01 00:00, so 00:30 gives 00:00 and 01:30
    gives 02:00. Integer arithmetic keeps sub-second parts exact.
    """
    return micros_to_ntz(nearest_hour_micros(epoch_micros(ts)))
