-- The 100 most recently written forecasts of the last day.
SELECT symbol, forecast_time, predicted_price, created_at FROM coin_forecasts
WHERE created_at >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 24 HOUR
ORDER BY created_at DESC, symbol, forecast_time LIMIT 100
