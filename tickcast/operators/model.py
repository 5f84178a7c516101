"""The forecast model as Spark jobs over all keys at once.

Spark computes the bucketed series, the future grid, the point forecast and
the 80% band as column expressions, and exposes the Fourier seasonality
terms and the trend changepoints as DataFrames for reports.  Only the per-key penalised
least-squares solve runs in Python, as one grouped ``applyInPandas`` that
receives just ``(key, ds, y)`` and the forecast length of bucketed rows - each group holds at
most one lookback of buckets (720 hourly points by default) however many raw
ticks a key has - and builds the same design columns in NumPy.  A key whose
fit fails reports ``failed`` and does not affect any other key.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast import config
from tickcast.operators import model_kernel

SEASONALITIES = model_kernel.SEASONALITIES
N_FEATURES = 2 * sum(order for _, order in SEASONALITIES)
MAX_CHANGEPOINTS = model_kernel.MAX_CHANGEPOINTS
CHANGEPOINT_RANGE = model_kernel.CHANGEPOINT_RANGE
INTERVAL_WIDTH = 0.8
# Two-sided normal quantile of the interval width.
Z_80 = 1.2815515655446004

MICROS_PER_DAY = model_kernel.MICROS_PER_DAY

# Columns of a series that set its own priors.
PRIORS = ("cp_prior", "seasonality_prior")

MODEL_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("first_us", T.LongType()),
    T.StructField("span_us", T.LongType()),
    T.StructField("cp_t", T.ArrayType(T.DoubleType())),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("sigma_band", T.DoubleType()),
    T.StructField("lam", T.DoubleType()),
    T.StructField("drift", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])


def seasonal_terms(ds: str | Column = "ds") -> Column:
    """The 30 Fourier terms of a timestamp as ``array<double>``.

    ``t`` is days since 1970-01-01 UTC; for each component and k = 1..order
    the terms are ``sin(2 pi k t / period)`` then ``cos(2 pi k t / period)``.
    """
    ds = F.col(ds) if isinstance(ds, str) else ds
    t = F.unix_micros(ds).cast("double") / F.lit(float(MICROS_PER_DAY))
    terms = []
    for period, order in SEASONALITIES:
        for k in range(1, order + 1):
            arg = t * F.lit(2.0 * math.pi * k / period)
            terms += [F.sin(arg), F.cos(arg)]
    return F.array(*terms)


def seasonal_features(series: DataFrame, key: str = "symbol") -> DataFrame:
    """``key, ds, features`` for every series row."""
    return series.select(key, "ds", seasonal_terms("ds").alias("features"))


def trend_changepoints(series: DataFrame, key: str = "symbol") -> DataFrame:
    """Potential trend changepoints per key: ``key, j, cp_ds, cp_t``.

    With n points in ds order, m = floor(0.8 n) and S = min(25, m - 1), the
    j-th changepoint (j = 1..S) sits at row index round(j (m - 1) / S), halves
    to even; ``cp_t`` is its position on the series scaled to [0, 1].

    One windowed pass, no self-join: since (m - 1) / S >= 1, the only j that
    can round to row index i are floor(i S / (m - 1)) and the next integer,
    so each row checks those two.  Each key's window holds only its bucketed
    series, and a filter on the key passes straight through to the scan.
    """
    w = Window.partitionBy(key)
    ordered = w.orderBy("ds")
    rows = series.select(
        key, "ds", (F.row_number().over(ordered) - 1).alias("i"),
        F.count(F.lit(1)).over(w).alias("n"), F.min("ds").over(w).alias("first_ds"),
        F.max("ds").over(w).alias("last_ds"))
    m = F.floor(F.col("n") * F.lit(CHANGEPOINT_RANGE))
    rows = rows.withColumn("m", m).withColumn("S", F.least(F.lit(MAX_CHANGEPOINTS), m - 1))
    rows = rows.where(F.col("S") >= 1)

    def index_of(j):
        return F.bround((j * (F.col("m") - 1)).cast("decimal(20,0)")
                        / F.col("S").cast("decimal(20,0)"), 0).cast("bigint")

    base = F.floor((F.col("i") * F.col("S")).cast("decimal(20,0)")
                   / (F.col("m") - 1).cast("decimal(20,0)")).cast("bigint")
    def hit(j):
        return (j >= 1) & (j <= F.col("S")) & (index_of(j) == F.col("i"))

    j = F.when(hit(base), base).when(hit(base + 1), base + 1)
    span = (F.unix_micros("last_ds") - F.unix_micros("first_ds")).cast("double")
    return (rows.withColumn("j", j).where(F.col("j").isNotNull())
            .select(key, F.col("j").cast("int").alias("j"), F.col("ds").alias("cp_ds"),
                    ((F.unix_micros("ds") - F.unix_micros("first_ds")).cast("double") / span)
                    .alias("cp_t")))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    row = {"key": str(pdf["key"].iloc[0]), "n_points": len(pdf), "message": None}
    priors = {name: float(pdf[name].iloc[0]) for name in PRIORS if name in pdf}
    try:
        out = model_kernel.fit_series(pdf["ds_us"].to_numpy(dtype="int64"),
                                      pdf["y"].to_numpy(dtype=float),
                                      int(pdf["periods"].iloc[0]), **priors)
        row.update(out, status="ok")
    except Exception as exc:  # one key's failure must not fail the job
        row.update(status="failed", message=f"{type(exc).__name__}: {exc}",
                   first_us=None, span_us=None, cp_t=None, y_scale=None, m=None, k=None,
                   delta=None, beta=None, sigma=None, sigma_band=None, lam=None, drift=None,
                   converged=False)
    return pd.DataFrame([row], columns=MODEL_SCHEMA.fieldNames())


def fit_models(series: DataFrame, key: str = "symbol") -> DataFrame:
    """One model row per key (``status`` ``ok`` or ``failed``), renamed back to ``key``.

    ``converged`` is false where the solver stopped before its solution settled.
    ``periods``, if ``series`` has it, is the number of steps to forecast, and
    ``cp_prior`` and ``seasonality_prior`` replace the model's own priors.

    Only ``(key, ds, y)`` and ``periods`` cross to Python: the solver builds the same
    changepoints and Fourier columns as ``trend_changepoints`` and
    ``seasonal_terms`` from the bucket times, and returns the changepoint
    positions with the coefficients, so prediction stays in Spark.
    """
    from tickcast.session import ship_package
    ship_package(series.sparkSession)
    periods = F.col("periods") if "periods" in series.columns else F.lit(config.HOURLY_PERIODS)
    rows = series.select(F.col(key).cast("string").alias("key"),
                         F.unix_micros("ds").alias("ds_us"), "y", periods.alias("periods"),
                         *[name for name in PRIORS if name in series.columns])
    fitted = rows.groupBy("key").applyInPandas(_fit_group, MODEL_SCHEMA)
    return fitted.withColumnRenamed("key", key)


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(models: DataFrame, grid: DataFrame, key: str = "symbol",
            z: float = Z_80) -> DataFrame:
    """Point forecast and 80% band on the grid: ``key, ds, yhat, yhat_lower, yhat_upper``.

    The band is ``yhat +- z * sqrt(sigma^2 + drift h + 2 lam^2 S h^3 / 3)``
    in scaled units, ``h`` being the scaled time past the end of the history:
    fitted noise, the error growth measured on the held-out tail, and the
    variance of future slope changes arriving at the historical changepoint
    rate ``S`` with Laplace size ``lam``.  It never narrows as the step grows
    and scales with the prices.
    """
    ok = models.where(F.col("status") == "ok").select(
        F.col(key).cast(grid.schema[key].dataType).alias(key), "first_us", "span_us", "cp_t",
        "y_scale", "m", "k", "delta", "beta", "sigma_band", "lam", "drift")
    j = grid.join(ok, key)
    t = (F.unix_micros("ds") - F.col("first_us")).cast("double") / F.col("span_us").cast("double")
    j = j.withColumn("_t", t)
    hinge = F.transform("cp_t", lambda c: F.greatest(F.col("_t") - c, F.lit(0.0)))
    trend = F.col("m") + F.col("k") * F.col("_t") + _dot(F.col("delta"), hinge)
    seas = _dot(F.col("beta"), seasonal_terms("ds"))
    yhat = (trend + seas) * F.col("y_scale")
    h = F.greatest(F.col("_t") - F.lit(1.0), F.lit(0.0))
    var = (F.col("sigma_band") ** 2 + F.col("drift") * h
           + F.lit(2.0 / 3.0) * F.col("lam") ** 2 * F.size("cp_t") * h ** 3)
    sd = F.col("y_scale") * F.sqrt(var)
    return (j.select(key, "ds", yhat.alias("yhat"), sd.alias("_sd"))
            .select(key, "ds", "yhat", (F.col("yhat") - F.lit(z) * F.col("_sd")).alias("yhat_lower"),
                    (F.col("yhat") + F.lit(z) * F.col("_sd")).alias("yhat_upper")))
