"""Label rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sentiment(predicted, price) -> Column:
    """BULLISH above the price, BEARISH below, NEUTRAL when equal or missing."""
    p, c = _c(predicted), _c(price)
    return (F.when(p > c, "BULLISH").when(p < c, "BEARISH").otherwise("NEUTRAL"))


def signal(change_percent) -> Column:
    """Five-level signal on an (already rounded) change in percent; first match wins."""
    x = _c(change_percent)
    return (F.when(x > 2, "Strong Bull").when(x > 0, "Bullish")
            .when(x < -2, "Strong Bear").when(x < 0, "Bearish").otherwise("Neutral"))


def accuracy_rating(mean_error) -> Column:
    """Rating of an unrounded mean percentage error; missing rates as Poor."""
    x = _c(mean_error)
    return (F.when(x < 1, "Excellent").when(x < 3, "Good").when(x < 5, "Fair")
            .otherwise("Poor"))
