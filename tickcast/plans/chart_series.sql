-- Default chart: hourly mean actual price per symbol over the 24 hours before the reporting instant.
WITH v AS (
  SELECT symbol, event_time AS time, price AS actual_price FROM coin_ticks
  UNION ALL
  SELECT symbol, forecast_time, NULL FROM coin_forecasts)
SELECT date_trunc('hour', time) AS bucket, symbol, CAST(avg(actual_price) AS DOUBLE) AS actual_price
FROM v WHERE time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 24 HOUR AND time < TIMESTAMPTZ '2030-07-06 00:00:00+00' GROUP BY 1, 2
