-- Hourly mean actual and predicted price per symbol and data type over the last seven days.
WITH v AS (
  SELECT symbol, event_time AS time, price AS actual_price, CAST(NULL AS DECIMAL(38,8)) AS predicted_price, 'actual' AS data_type FROM coin_ticks
  UNION ALL
  SELECT symbol, forecast_time, NULL, predicted_price, 'forecast' FROM coin_forecasts)
SELECT date_trunc('hour', time) AS hour, symbol, data_type, CAST(avg(actual_price) AS DOUBLE) AS actual_price,
       CAST(avg(predicted_price) AS DOUBLE) AS predicted_price
FROM v WHERE time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 7 DAY AND time < TIMESTAMPTZ '2030-07-06 00:00:00+00' GROUP BY 1, 2, 3
