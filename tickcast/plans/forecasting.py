"""Forecasting jobs: batch over all tracked symbols, single-symbol requests,
priority refreshes and a hold-out backtest.

Every job is one Spark plan over all keys: series are bucketed aggregations,
the plan and grid are joins and explodes, the fit is one grouped
``applyInPandas`` and prediction is column arithmetic.  Jobs that write
stamp their rows with the run's reporting instant and append them to the
forecast log, whose latest-wins view is the forecast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast import config
from tickcast.config import as_of_datetime
from tickcast.functions.aggs import exact_mean, mean_of_sums
from tickcast.functions.numeric import to_price
from tickcast.functions.timecols import as_of_col, floor_time, iso_text, round_to_minute
from tickcast.operators import model as M
from tickcast.operators import series as S
from tickcast.session import materialize, new_run_dir
from tickcast.sources.store import ForecastTable, new_batch_id
from tickcast.sources.tables import Tables, table_path

FORECAST_COLUMNS = ["symbol", "forecast_time", "predicted_price", "lower_bound", "upper_bound"]
STEP_MICROS = {"hour": 3_600_000_000, "minute": 60_000_000}


def fit_and_predict(series: DataFrame, grid: DataFrame, key: str = "symbol"):
    """Models and predictions for the keys of ``series`` on ``grid``."""
    models = M.fit_models(series, key)
    return models, M.predict(models, grid, key)


def stored_series(spark, ticks, markets, as_of, work: str):
    """The batch forecast's hourly and minute series, each computed once and written to ``work``."""
    minute = S.minute_series_fallback(ticks, markets, spark, as_of,
                                      hours=config.BATCH_MINUTE_HOURS)
    return (materialize(S.hourly_series(ticks, markets, spark, as_of), f"{work}/hourly"),
            materialize(minute, f"{work}/minute"))


def batch_models(ticks, markets, spark=None, as_of=None, work: str | None = None):
    """``(plan, series, models, predictions)`` of the batch forecast.

    With ``work``, ticks are read once per series; without it nothing is written.
    """
    stored = stored_series(spark, ticks, markets, as_of, work) if work else ()
    plan, series = S.planned_series(ticks, markets, spark, as_of, *stored)
    models, preds = fit_and_predict(series, S.future_grid(series))
    return plan, series, models, preds


def rounded_forecasts(preds: DataFrame) -> DataFrame:
    """Predictions as forecast-table rows, prices rounded to 8 places."""
    return preds.select("symbol", F.col("ds").alias("forecast_time"),
                        to_price("yhat").alias("predicted_price"),
                        to_price("yhat_lower").alias("lower_bound"),
                        to_price("yhat_upper").alias("upper_bound"))


def batch_report(markets: DataFrame, plan: DataFrame, models: DataFrame) -> DataFrame:
    """Per tracked symbol: ``success`` with its point count, ``failed`` or ``insufficient``.

    ``processed_symbols`` (the success count, the same on every row) comes
    from a one-row aggregate joined back on a constant key.
    """
    st = models.select("symbol", F.col("status").alias("fit_status"))
    rows = (S.tracked_symbols(markets).join(plan, "symbol", "left")
            .join(st, "symbol", "left"))
    status = (F.when(F.col("plan").isNull() | (F.col("plan") == "insufficient"), "insufficient")
              .when(F.col("fit_status") == "ok", "success").otherwise("failed"))
    report = rows.select("symbol", status.alias("status"), "plan", "periods")
    report = report.select(
        "symbol", "status",
        F.when(F.col("status") == "success", F.col("periods")).otherwise(0).cast("int")
        .alias("forecast_points"),
        F.when(F.col("plan").isin("hour", "minute"), F.col("plan")).alias("granularity"),
        F.lit(1).alias("_one"))
    processed = (report.agg(F.count_if(F.col("status") == "success").cast("int")
                            .alias("processed_symbols")).withColumn("_one", F.lit(1)))
    return report.join(F.broadcast(processed), "_one").drop("_one")


def open_forecast_table(spark, tables_dir, store_dir) -> ForecastTable:
    return ForecastTable(spark, [table_path(tables_dir, "coin_forecasts")],
                         f"{store_dir}/coin_forecasts_log")


def log_rows(rows: DataFrame, created_at, run_key) -> DataFrame:
    return rows.select(*FORECAST_COLUMNS, created_at.alias("created_at"),
                       F.xxhash64(run_key, created_at).alias("run_id"))


def written_rows(table: ForecastTable, batch: str) -> DataFrame:
    return (table.log_batches().where(F.col("batch") == batch).select(*FORECAST_COLUMNS))


def forecast_batch(spark, ticks, markets, table: ForecastTable, as_of=None,
                   work: str | None = None):
    """Forecast every tracked symbol by its plan and upsert the results.

    Returns ``(written_rows, report)``.  The fitted models are written once to
    ``work`` so the report and the predictions share one fit.
    """
    work = work or new_run_dir(spark, "batch")
    plan, series = S.planned_series(ticks, markets, spark, as_of,
                                    *stored_series(spark, ticks, markets, as_of, work))
    models = materialize(M.fit_models(series), f"{work}/models")
    preds = M.predict(models, S.future_grid(series))
    created = as_of_col(spark, as_of)
    batch = table.append(log_rows(rounded_forecasts(preds).where(
        F.col("predicted_price").isNotNull()), created, F.col("symbol")))
    return written_rows(table, batch), batch_report(markets, plan, models)


# Single-symbol requests ---------------------------------------------------------------

def normalise_requests(requests: DataFrame, markets: DataFrame) -> DataFrame:
    """Defaults applied and the window of each request resolved.

    ``mode`` is ``minute`` only for the exact value ``minute``; ``supported``
    is an exact match of a tracked symbol.
    """
    tracked = (S.tracked_symbols(markets).select(F.col("symbol").alias("_tracked")).distinct())
    mode = F.when(F.col("granularity") == "minute", "minute").otherwise("hour")
    days = F.coalesce("days", F.lit(config.HOURLY_DAYS))
    hours = F.when(F.col("hours").isNull() | (F.col("hours") == 0),
                   F.lit(config.MINUTE_HOURS)).otherwise(F.col("hours"))
    # A lookback of over a century reads all history; its exact length would overflow.
    span = F.when(mode == "minute", hours.cast("bigint")).otherwise(days.cast("bigint") * 24)
    lookback_us = F.least(span, F.lit(876_000)) * 3_600_000_000
    now_us = F.unix_micros("requested_at")
    return (requests.join(tracked, requests["symbol"] == tracked["_tracked"], "left")
            .select("request_id", "symbol", "requested_at", mode.alias("mode"),
                    days.cast("int").alias("days"),
                    F.coalesce("periods", F.lit(config.HOURLY_PERIODS)).cast("int").alias("periods"),
                    F.col("_tracked").isNotNull().alias("supported"),
                    F.timestamp_micros(now_us - lookback_us).alias("start"),
                    F.col("requested_at").alias("end")))


_DAY_US = 86_400_000_000


def _with_day(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn("day", F.floor(F.unix_micros(col) / F.lit(_DAY_US)))


def _covering_days(reqs: DataFrame, lo: str, hi: str) -> DataFrame:
    return reqs.select("*", F.explode(F.sequence(
        F.floor(F.unix_micros(lo) / F.lit(_DAY_US)),
        F.floor(F.unix_micros(hi) / F.lit(_DAY_US)))).alias("day"))


def _edge_ticks(recent: DataFrame, reqs: DataFrame, unit: str) -> DataFrame:
    """Raw ticks inside ``[start, end]`` that fall in the two edge buckets of a request."""
    edges = reqs.select("request_id", "symbol", "start", "end", F.explode(F.array_distinct(
        F.array(floor_time("start", unit), floor_time("end", unit)))).alias("edge"))
    return (recent.withColumn("edge", floor_time("event_time", unit))
            .join(edges, ["symbol", "edge"])
            .where((F.col("event_time") >= F.col("start")) & (F.col("event_time") <= F.col("end"))))


def request_buckets(reqs: DataFrame, ticks: DataFrame):
    """Exact per-request bucket sums over each request's ``[start, end]``.

    Returns ``(hourly, minute)``: ``request_id, ds, s, n`` for hourly requests
    and ``request_id, fmin, rmin, s, n`` for minute requests.  Ticks of the
    requested symbols are rolled
    up once to ``(symbol, hour)`` and, only on the days minute requests cover,
    to ``(symbol, floored minute, nearest minute)``.  A request takes the
    rolled-up buckets strictly inside its window and raw ticks only for the two
    edge buckets it cuts, so a 30-day hourly request joins about 720 rows, not
    its raw ticks.  Joins are keyed by symbol plus day (or edge bucket),
    spreading a hot symbol over many tasks.
    """
    first, last = reqs.agg(F.min("start"), F.max("end")).first()
    if first is None:
        return None, None
    recent = (ticks.where(F.col("event_time").between(F.lit(first), F.lit(last)))
              .join(reqs.select("symbol").distinct(), "symbol", "left_semi"))

    hr = (reqs.where(F.col("mode") == "hour")
          .select("request_id", "symbol", "start", "end",
                  floor_time("start", "hour").alias("lo"), floor_time("end", "hour").alias("hi")))
    hours = (recent.groupBy("symbol", floor_time("event_time", "hour").alias("ds"))
             .agg(F.try_sum("price").alias("s"), F.count("price").alias("n")))
    h_inside = (_with_day(hours, "ds").join(_covering_days(hr, "lo", "hi"), ["symbol", "day"])
                .where((F.col("ds") > F.col("lo")) & (F.col("ds") < F.col("hi")))
                .select("request_id", "ds", "s", "n"))
    h_edges = (_edge_ticks(recent, hr, "hour")
               .groupBy("request_id", F.col("edge").alias("ds"))
               .agg(F.try_sum("price").alias("s"), F.count("price").alias("n")))
    hourly = h_inside.unionByName(h_edges)

    mr = (reqs.where(F.col("mode") == "minute")
          .select("request_id", "symbol", "start", "end", floor_time("start", "minute").alias("lo"),
                  floor_time("end", "minute").alias("hi")))
    m_days = _covering_days(mr, "lo", "hi")
    # Minute windows are short: roll up only the (symbol, day) slices they cover.
    slices = m_days.select("symbol", "day").distinct()
    minutes = (_with_day(recent, "event_time").join(slices, ["symbol", "day"], "left_semi")
               .groupBy("symbol", floor_time("event_time", "minute").alias("fmin"),
                        round_to_minute("event_time").alias("rmin"))
               .agg(F.try_sum("price").alias("s"), F.count("price").alias("n")))
    m_inside = (_with_day(minutes, "fmin").join(m_days, ["symbol", "day"])
                .where((F.col("fmin") > F.col("lo")) & (F.col("fmin") < F.col("hi")))
                .select("request_id", "fmin", "rmin", "s", "n"))
    m_edges = (_edge_ticks(recent, mr, "minute")
               .groupBy("request_id", F.col("edge").alias("fmin"),
                        round_to_minute("event_time").alias("rmin"))
               .agg(F.try_sum("price").alias("s"), F.count("price").alias("n")))
    return hourly, m_inside.unionByName(m_edges)


def request_series(reqs: DataFrame, ticks: DataFrame) -> DataFrame:
    """``request_id, ds, y`` of every supported request, in its own mode."""
    hourly, minute = request_buckets(reqs.where(F.col("supported")), ticks)
    if hourly is None:
        return None
    h = hourly.groupBy("request_id", "ds").agg(mean_of_sums("s", "n").alias("y"))
    m = S.fallback_from_buckets(minute, key="request_id").drop("bucketing")
    return h.unionByName(m)


def forecast_requests(spark, requests, ticks, markets, work: str | None = None):
    """Documents for every request and the forecast rows of the successful ones.

    Returns ``(documents, forecasts)``; ``forecasts`` has ``request_id,
    symbol, ds, yhat, yhat_lower, yhat_upper, requested_at``.  With ``work``,
    the normalised requests, series, models and predictions are each written
    there once and read back, so every output shares one fit.
    """
    keep = (lambda df, name: materialize(df, f"{work}/{name}")) if work else (lambda df, name: df)
    reqs = keep(normalise_requests(requests, markets), "requests")
    series = request_series(reqs, ticks)
    series = keep(series, "series") if series is not None else None
    counts = (series.groupBy("request_id").agg(F.count(F.lit(1)).alias("available"))
              if series is not None else None)
    r = reqs if counts is None else reqs.join(counts, "request_id", "left")
    available = F.coalesce(F.col("available"), F.lit(0)) if counts is not None else F.lit(0)
    r = r.withColumn("available_points",
                     F.when(F.col("supported"), available.cast("bigint")))
    r = r.withColumn("required_points", F.when(
        F.col("supported"), F.when(F.col("mode") == "minute", config.REQUIRED_MINUTE_POINTS)
        .otherwise(config.REQUIRED_HOURLY_POINTS)).cast("int"))
    eligible = F.col("supported") & (F.col("available_points") >= config.MIN_POINTS)
    r = r.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
    preds = None
    statuses = None
    if series is not None:
        # Requests for more steps than a forecast can hold are not fitted, and so fail.
        fit_keys = (r.where(F.col("eligible") & (F.col("periods") <= config.MAX_PERIODS))
                    .select("request_id", "mode", "periods"))
        s = series.join(fit_keys.drop("mode").dropDuplicates(["request_id"]), "request_id")
        last = s.groupBy("request_id").agg(F.max("ds").alias("last_ds")).join(fit_keys, "request_id")
        unit = F.when(F.col("mode") == "minute", F.lit(STEP_MICROS["minute"])).otherwise(
            F.lit(STEP_MICROS["hour"]))
        grid = (last.where(F.col("periods") > 0)
                .select("request_id", "last_ds", unit.alias("unit"),
                        F.explode(F.sequence(F.lit(1), F.col("periods"))).alias("step"))
                .select("request_id", F.timestamp_micros(
                    F.unix_micros("last_ds") + F.col("step") * F.col("unit")).alias("ds")))
        models = keep(M.fit_models(s, "request_id"), "models")
        preds = keep(M.predict(models, grid, "request_id"), "predictions")
        statuses = models.select(F.col("request_id").cast("bigint").alias("request_id"),
                                 F.col("status").alias("fit_status"))
    if statuses is not None:
        r = r.join(statuses, "request_id", "left")
    else:
        r = r.withColumn("fit_status", F.lit(None).cast("string"))
    status = (F.when(~F.col("supported"), "unsupported")
              .when(~F.col("eligible"), "insufficient")
              .when(F.col("fit_status") == "ok", "ok").otherwise("failed"))
    r = r.withColumn("status", status)
    if preds is not None:
        steps = (preds.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct(
            F.col("ds"), iso_text("ds").alias("time"), F.col("yhat").alias("predicted_price"),
            F.col("yhat_lower").alias("lower_bound"),
            F.col("yhat_upper").alias("upper_bound")))).alias("steps")))
        r = r.join(steps, "request_id", "left")
    else:
        r = r.withColumn("steps", F.lit(None).cast(
            "array<struct<ds:timestamp,time:string,predicted_price:double,"
            "lower_bound:double,upper_bound:double>>"))
    doc = F.transform(F.coalesce("steps", F.array()), lambda x: F.struct(
        x["time"].alias("time"), x["predicted_price"].alias("predicted_price"),
        x["lower_bound"].alias("lower_bound"), x["upper_bound"].alias("upper_bound")))
    docs = r.select("request_id", "symbol", "status", "required_points", "available_points",
                    F.col("periods").alias("forecast_periods"),
                    F.col("mode").alias("period_unit"), F.col("days").alias("training_days"),
                    F.when(F.col("status") == "ok", doc).alias("forecast"))
    forecasts = None
    if preds is not None:
        forecasts = preds.join(reqs.select("request_id", "symbol", "requested_at"), "request_id")
    return docs, forecasts


def forecast_symbol_job(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """Serve every stored forecast request; successful forecasts are upserted."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or new_run_dir(spark, "requests")
    run = f"{store_dir}/runs/{new_batch_id()}"
    docs, forecasts = forecast_requests(spark, t.forecast_requests, t.coin_ticks, t.markets,
                                        work=f"{run}/work")
    docs.write.mode("errorifexists").parquet(f"{run}/documents")
    if forecasts is not None:
        table = open_forecast_table(spark, tables_dir, store_dir)
        rows = forecasts.select("symbol", F.col("ds").alias("forecast_time"),
                                to_price("yhat").alias("predicted_price"),
                                to_price("yhat_lower").alias("lower_bound"),
                                to_price("yhat_upper").alias("upper_bound"),
                                F.col("requested_at").alias("created_at"),
                                F.col("request_id").alias("run_id"))
        table.append(rows.where(F.col("predicted_price").isNotNull()))
    return spark.read.parquet(f"{run}/documents")


# Jobs ---------------------------------------------------------------------------------

def seasonal_features_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.seasonal_features(S.hourly_series(t.coin_ticks, t.markets, spark, as_of))


def trend_changepoints_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    _, series = S.planned_series(t.coin_ticks, t.markets, spark, as_of)
    return M.trend_changepoints(series)


def model_fit_job(spark, tables_dir, as_of=None) -> DataFrame:
    """One fitted model per planned symbol, with its status and coefficients."""
    t = Tables(spark, tables_dir)
    _, _, models, _ = batch_models(t.coin_ticks, t.markets, spark, as_of,
                                   new_run_dir(spark, "forecast"))
    return models


def model_predict_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    _, _, _, preds = batch_models(t.coin_ticks, t.markets, spark, as_of,
                                  new_run_dir(spark, "forecast"))
    return preds.select("symbol", "ds", "yhat")


def forecast_intervals_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    _, _, _, preds = batch_models(t.coin_ticks, t.markets, spark, as_of,
                                  new_run_dir(spark, "forecast"))
    return preds


def forecast_batch_report_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    plan, _, models, _ = batch_models(t.coin_ticks, t.markets, spark, as_of,
                                      new_run_dir(spark, "forecast"))
    return batch_report(t.markets, plan, models)


def forecast_batch_job(spark, tables_dir, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Run the batch forecast and upsert it; returns the rows written."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or new_run_dir(spark, "batch")
    run = f"{store_dir}/runs/{new_batch_id()}"
    table = open_forecast_table(spark, tables_dir, store_dir)
    written, report = forecast_batch(spark, t.coin_ticks, t.markets, table, as_of, run)
    report.write.mode("errorifexists").parquet(f"{run}/report")
    return written


def priority_forecast(spark, ticks, markets, as_of=None):
    """Single-symbol hourly forecasts (30 days, 24 steps) of tracked priority symbols.

    Symbols with fewer than 10 hourly points are skipped.
    """
    prio = markets.where(F.col("priority") & F.col("tracked"))
    series = S.hourly_series(ticks, prio, spark, as_of)
    counts = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    keep = counts.where(F.col("n") >= config.MIN_POINTS).select("symbol")
    series = (series.join(keep, "symbol", "left_semi")
              .withColumn("plan", F.lit("hour"))
              .withColumn("periods", F.lit(config.HOURLY_PERIODS)))
    _, preds = fit_and_predict(series, S.future_grid(series))
    return preds


def priority_forecast_job(spark, tables_dir, as_of=None, store_dir: str | None = None) -> DataFrame:
    """Refresh priority symbols and upsert; returns the rows written."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or new_run_dir(spark, "priority")
    table = open_forecast_table(spark, tables_dir, store_dir)
    rows = rounded_forecasts(priority_forecast(spark, t.coin_ticks, t.markets, as_of))
    batch = table.append(log_rows(rows.where(F.col("predicted_price").isNotNull()),
                                   as_of_col(spark, as_of), F.col("symbol")))
    return written_rows(table, batch)


def forecast_backtest(spark, ticks, markets, as_of=None, holdout_hours: float = 24) -> DataFrame:
    """Hold out the last ``holdout_hours``, forecast them and score against hourly means.

    Per forecast symbol: steps with an actual, mean absolute % error (zero
    actuals skipped) and the % of actuals inside the band.
    """
    cutoff_at = as_of_datetime(spark, as_of, shift_hours=-holdout_hours)
    cutoff = as_of_col(spark, cutoff_at)
    tracked = S.tracked_symbols(markets)
    series = S.hourly_series(ticks, markets, spark, cutoff_at, exclusive_end=True)
    counts = series.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    series = (series.join(counts.where(F.col("n") >= config.REQUIRED_HOURLY_POINTS), "symbol",
                          "left_semi")
              .withColumn("plan", F.lit("hour")).withColumn("periods", F.lit(config.HOURLY_PERIODS)))
    _, preds = fit_and_predict(series, S.future_grid(series))
    actual = (ticks.where(F.col("event_time") >= cutoff).join(tracked, "symbol", "left_semi")
              .groupBy("symbol", floor_time("event_time", "hour").alias("ds"))
              .agg(exact_mean("price").alias("actual")))
    j = preds.join(actual, ["symbol", "ds"], "left")
    has = F.col("actual").isNotNull()
    ape = F.when(has & (F.col("actual") != 0),
                 F.abs(F.col("yhat") - F.col("actual")) / F.abs(F.col("actual")) * 100)
    inside = F.when(has, F.when((F.col("yhat_lower") <= F.col("actual"))
                                & (F.col("actual") <= F.col("yhat_upper")), 100.0).otherwise(0.0))
    return (j.groupBy("symbol")
            .agg(F.count_if(has).alias("points"), F.avg(ape).alias("mape"),
                 F.avg(inside).alias("coverage_percent")))


def forecast_backtest_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_backtest(spark, t.coin_ticks, t.markets, as_of)
