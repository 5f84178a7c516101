-- Earliest forecast per symbol at or after the reporting instant.
SELECT DISTINCT ON (symbol) symbol, forecast_time, predicted_price, lower_bound, upper_bound FROM coin_forecasts WHERE forecast_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' ORDER BY symbol, forecast_time
