"""Defaults shared by every job.

All relative time windows are measured back from a reporting instant
``as_of``.  Jobs take it as an argument; when it is omitted they read the
session setting ``spark.tickcast.asOf`` and fall back to
``DEFAULT_AS_OF``.  The value ``"now"`` means the wall clock.
"""

from __future__ import annotations

from datetime import datetime, timezone

AS_OF_CONF = "spark.tickcast.asOf"

# Reporting instant the bundled queries are specified against (UTC).
DEFAULT_AS_OF = "2030-07-06 00:00:00"

# Column limits of the stored tables.
SYMBOL_MAX_LENGTH = 16
PRICE_TYPE = "decimal(38,8)"
PERCENT_TYPE = "decimal(9,4)"
# Prices are narrowed to this type before arithmetic so that differences and
# ratios of tiny prices keep all eight decimals (exact below 10^10).
PRICE_ARITH_TYPE = "decimal(18,8)"

# Forecasting defaults.
HOURLY_DAYS = 30
HOURLY_PERIODS = 24
# Longest forecast that a request gets, over eleven years of hours.
MAX_PERIODS = 100_000
MINUTE_HOURS = 6
BATCH_MINUTE_HOURS = 1
BATCH_MINUTE_PERIODS = 60
MIN_POINTS = 10
REQUIRED_HOURLY_POINTS = 24
REQUIRED_MINUTE_POINTS = 10
TRAINING_DAYS_REPORTED = 30

# Band-join tolerances in seconds.
ACCURACY_TOLERANCE_S = 1800
TRACKER_TOLERANCE_S = 300


def resolve_as_of(spark, as_of=None) -> int | None:
    """Return the reporting instant as epoch microseconds (UTC).

    ``None`` in the result means "use the wall clock" (``current_timestamp``).
    Accepts a ``datetime`` (naive values are UTC), a ``'YYYY-MM-DD HH:MM:SS'``
    string or ``"now"``.
    """
    if as_of is None and spark is not None:
        as_of = spark.conf.get(AS_OF_CONF, None)
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        if as_of.strip().lower() == "now":
            return None
        as_of = datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    delta = as_of - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_datetime(spark, as_of=None, shift_hours: float = 0.0) -> datetime:
    """The reporting instant (plus a shift) as a UTC datetime; "now" reads the clock once."""
    from datetime import timedelta

    micros = resolve_as_of(spark, as_of)
    base = (datetime.now(timezone.utc) if micros is None
            else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros))
    return base + timedelta(hours=shift_hours)
