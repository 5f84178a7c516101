-- Forecast rows written since two hours before the reporting instant.
SELECT forecast_time, symbol, predicted_price, lower_bound, upper_bound FROM coin_forecasts
WHERE created_at >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 2 HOUR
