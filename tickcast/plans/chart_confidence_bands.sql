-- Hourly mean forecast and band per symbol for the next 24 hours.
SELECT date_trunc('hour', forecast_time) AS hour, symbol, avg(predicted_price) AS predicted_price,
       avg(lower_bound) AS lower_bound, avg(upper_bound) AS upper_bound
FROM coin_forecasts WHERE forecast_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' AND forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' + INTERVAL 24 HOUR
GROUP BY 1, 2
