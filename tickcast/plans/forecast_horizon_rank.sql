-- Fresh future forecasts numbered in time order per symbol.
SELECT symbol, forecast_time, predicted_price, lower_bound, upper_bound,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY forecast_time) AS INTEGER) AS forecast_rank
FROM coin_forecasts
WHERE created_at >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 2 HOUR AND forecast_time > TIMESTAMPTZ '2030-07-06 00:00:00+00'
