-- Forecast keys per symbol, by the runs that wrote them and by age.
WITH writes AS (
  SELECT symbol, ds AS forecast_time, created_at, granularity FROM forecast_runs WHERE isfinite(yhat)
  UNION ALL SELECT symbol, forecast_time, created_at, NULL FROM coin_forecasts),
keys AS (
  SELECT symbol, forecast_time, max(created_at) AS written_at,
         count(*) FILTER (granularity = 'hour') > 0 AS hourly, count(*) FILTER (granularity = 'minute') > 0 AS minutely
  FROM writes GROUP BY ALL)
SELECT symbol, count(forecast_time) AS forecast_keys, count(*) FILTER (hourly) AS hour_keys,
       count(*) FILTER (minutely) AS minute_keys,
       count(forecast_time) FILTER (written_at IS NULL OR written_at < TIMESTAMPTZ '2030-07-05 00:00:00+00') AS stale_keys,
       max(written_at) AS last_written_at
FROM keys FULL JOIN (SELECT DISTINCT symbol FROM markets WHERE tracked) USING (symbol) GROUP BY symbol
