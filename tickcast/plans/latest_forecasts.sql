-- The default symbol's 24 forecasts with the furthest forecast times.
SELECT id, symbol, forecast_time, predicted_price, lower_bound, upper_bound, created_at
FROM coin_forecasts WHERE symbol = 'ZORQUSDT' ORDER BY forecast_time DESC LIMIT 24
