"""Autoregressive forecasts: the next change of a series from its last changes.

A second view beside the trend-plus-seasonality model: it knows nothing of the
calendar, and follows what the price did most recently.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAGS = 24
# Penalty on the coefficients, as a share of the changes' own variance.
RIDGE = 0.05
# The coefficients' absolute sum stays below 1, so that forecasts level off.
MOST_WEIGHT = 0.95
HOUR_US = 3_600_000_000


def forecast_changes(changes: np.ndarray, steps: int, lags: int = LAGS) -> np.ndarray:
    """The next ``steps`` changes, each a weighted sum of the ``lags`` before it."""
    lags = min(lags, len(changes) // 3)
    if lags < 1 or not changes.any():
        return np.zeros(steps)
    windows = np.lib.stride_tricks.sliding_window_view(changes, lags + 1)
    past, following = windows[:, :-1], windows[:, -1]
    products = past.T @ past
    penalty = RIDGE * np.trace(products) / lags
    weights = np.linalg.solve(products + penalty * np.eye(lags), past.T @ following)
    weights *= min(1.0, MOST_WEIGHT / max(np.abs(weights).sum(), 1e-300))
    known = list(changes[-lags:])
    for _ in range(steps):
        known.append(float(weights @ known[-lags:]))
    return np.array(known[lags:])


def forecast_series(hours: np.ndarray, y: np.ndarray, steps: int) -> np.ndarray:
    """Forecast an hourly series; missing hours lie on a line between their neighbours."""
    order = np.argsort(hours)
    hours, y = hours[order], y[order]
    scale = np.abs(y).max() or 1.0
    if not np.isfinite(scale):
        raise ValueError("non-finite series")
    whole = np.interp(np.arange(hours[0], hours[-1] + 1), hours, y / scale)
    return (whole[-1] + np.cumsum(forecast_changes(np.diff(whole), steps))) * scale


def predict(series: DataFrame, steps: int, key: str = "symbol") -> DataFrame:
    """``key, ds, yhat`` for the ``steps`` hours after each key's last one.

    Each key's group holds one lookback of hourly means. A key whose forecast fails
    gets no rows.
    """
    from tickcast.session import ship_package
    ship_package(series.sparkSession)

    def one(group: pd.DataFrame) -> pd.DataFrame:
        hours = group["hour"].to_numpy("int64")
        try:
            yhat = forecast_series(hours, group["y"].to_numpy("float64"), steps)
        except (ValueError, np.linalg.LinAlgError):
            yhat = np.empty(0)
        return pd.DataFrame({"key": group["key"].iloc[0], "yhat": yhat,
                             "hour": hours.max() + 1 + np.arange(len(yhat))})

    rows = series.select(F.col(key).alias("key"), "y",
                         F.floor(F.unix_micros("ds") / HOUR_US).alias("hour"))
    return (rows.groupBy("key").applyInPandas(one, "key string, yhat double, hour long")
            .select(F.col("key").alias(key), F.timestamp_micros(F.col("hour") * HOUR_US).alias("ds"),
                    "yhat"))
