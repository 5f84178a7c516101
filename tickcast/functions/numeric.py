"""Exact decimal arithmetic on prices.

Stored prices are ``decimal(38,8)``.  Spark keeps at most 38 digits, so
subtracting or dividing two ``(38,8)`` values silently drops scale and a
move from 0.00001231 to 0.00001234 would come out as 0%.  Narrowing to
``(18,8)`` first keeps every decimal for prices below 10^10; larger prices,
whose last decimals do not matter to a ratio, are divided as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickcast.config import PRICE_ARITH_TYPE


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def narrow(col) -> Column:
    """Price narrowed for exact ratios; null (never an error) from 10^10 up."""
    return _c(col).try_cast(PRICE_ARITH_TYPE)


def exact_diff(a, b) -> Column:
    """``a - b`` of two prices with all eight decimals kept; null where one reaches 10^29."""
    return _c(a).try_cast("decimal(37,8)") - _c(b).try_cast("decimal(37,8)")


def difference(a, b) -> Column:
    """``a - b`` of two prices as a double, from exact decimals below 10^29."""
    return F.coalesce(exact_diff(a, b).cast("double"),
                      _c(a).cast("double") - _c(b).cast("double"))


def _percent(exact, wide, base) -> tuple[Column, Column]:
    """Shares of ``base`` in percent: of a decimal, null from 10^10 up, and of a double."""
    return (F.try_divide(narrow(exact) * F.lit(100), narrow(base)),
            F.try_divide(wide * 100, _c(base).cast("double")))


def error_percent(predicted, actual) -> Column:
    """``|predicted - actual| / actual * 100`` as a double.

    Null when ``actual`` is zero or either side is null.
    """
    exact, wide = _percent(F.abs(exact_diff(predicted, actual)),
                           F.abs(difference(predicted, actual)), actual)
    return F.coalesce(exact.cast("double"), wide)


def change_percent(new, base, places: int = 2) -> Column:
    """``(new - base) / base * 100``, rounded half away from zero, as decimal(38, places).

    Null when ``base`` is zero or either side is null.
    """
    kind = f"decimal(38,{places})"
    exact, wide = _percent(exact_diff(new, base), difference(new, base), base)
    return F.coalesce(F.round(exact, places).cast(kind), F.round(wide, places).try_cast(kind))


def round_half_away(col, places: int = 2) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    Goes through a decimal so that the decision is made on the decimal
    expansion of the double, the way SQL engines round exact numerics.
    """
    return F.round(_c(col).cast("decimal(38,18)"), places).cast("double")


def to_price(col) -> Column:
    """A double rounded to the stored price type; NaN and infinities become null."""
    c = _c(col)
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.round(c, 8).try_cast("decimal(38,8)"))
