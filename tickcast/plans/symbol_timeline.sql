-- One symbol's actuals and forecasts from seven days before the reporting instant onward.
SELECT symbol, time, actual_price, predicted_price, lower_bound, upper_bound, data_type FROM (
  SELECT symbol, event_time AS time, price AS actual_price, CAST(NULL AS DECIMAL(38,8)) AS predicted_price,
         CAST(NULL AS DECIMAL(38,8)) AS lower_bound, CAST(NULL AS DECIMAL(38,8)) AS upper_bound, 'actual' AS data_type
  FROM coin_ticks
  UNION ALL
  SELECT symbol, forecast_time, NULL, predicted_price, lower_bound, upper_bound, 'forecast' FROM coin_forecasts)
WHERE symbol = 'ZORQUSDT' AND time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 7 DAY
ORDER BY time
