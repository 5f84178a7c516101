"""Time expressions that do not depend on the session time zone.

Bucketing is done on epoch microseconds, so an hour or a day is always a
UTC hour or day, whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickcast.config import resolve_as_of

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000}


def ts_from_micros(micros: int) -> Column:
    """A timestamp literal at ``micros`` since the epoch (UTC)."""
    return F.timestamp_micros(F.lit(int(micros)))


def as_of_col(spark, as_of=None) -> Column:
    """The reporting instant as a timestamp column (a literal, or the clock)."""
    micros = resolve_as_of(spark, as_of)
    return F.current_timestamp() if micros is None else ts_from_micros(micros)


def shifted(spark, as_of=None, *, days: float = 0, hours: float = 0,
            minutes: float = 0, seconds: float = 0) -> Column:
    """``as_of`` plus the given offset (negative values reach back)."""
    offset = int(round(((days * 24 + hours) * 60 + minutes) * 60e6 + seconds * 1e6))
    micros = resolve_as_of(spark, as_of)
    if micros is None:
        return F.timestamp_micros(F.unix_micros(F.current_timestamp()) + F.lit(offset))
    return ts_from_micros(micros + offset)


def floor_time(col, unit: str) -> Column:
    """Truncate a timestamp down to a whole UTC ``second/minute/hour/day``."""
    step = MICROS[unit]
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def round_to_minute(col) -> Column:
    """Round a timestamp to the nearest UTC minute, ties to the even minute."""
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    minutes = F.bround(us.cast("decimal(20,0)") / F.lit(60_000_000), 0)
    return F.timestamp_micros((minutes * F.lit(60_000_000)).cast("bigint"))


def micros_between(a, b) -> Column:
    """Exact signed difference ``a - b`` in microseconds."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.unix_micros(a) - F.unix_micros(b)


def iso_text(col) -> Column:
    """ISO-8601 text without zone, like ``2030-07-06T01:00:00`` (UTC)."""
    c = F.col(col) if isinstance(col, str) else col
    # Counted from the epoch, so that clock changes of the session's zone play no part.
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        zero, zero, zero, seconds)
    return F.translate(F.substring(utc.cast("string"), 1, 19), " ", "T")
