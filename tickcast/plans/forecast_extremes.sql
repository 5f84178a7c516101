-- Best and worst matured forecast per symbol by percentage error against ticks within 1800 s.
WITH pairs AS (
  SELECT f.symbol, f.forecast_time, t.event_time, f.predicted_price, t.price AS actual_price
  FROM coin_forecasts f JOIN coin_ticks t
    ON f.symbol = t.symbol AND abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)) < 1800000000
  WHERE f.forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR),
e AS (SELECT symbol, forecast_time, event_time,
             CAST(abs(predicted_price - actual_price) AS DOUBLE) / NULLIF(CAST(actual_price AS DOUBLE), 0) * 100 AS pe
      FROM pairs),
k AS (SELECT * FROM e WHERE pe IS NOT NULL),
b AS (SELECT DISTINCT ON (symbol) symbol, forecast_time, event_time, pe FROM k ORDER BY symbol, pe, forecast_time, event_time),
w AS (SELECT DISTINCT ON (symbol) symbol, forecast_time, event_time, pe FROM k ORDER BY symbol, pe DESC, forecast_time, event_time)
SELECT b.symbol, b.forecast_time AS best_forecast_time, b.event_time AS best_event_time, b.pe AS best_error_percent,
       w.forecast_time AS worst_forecast_time, w.event_time AS worst_event_time, w.pe AS worst_error_percent
FROM b JOIN w ON b.symbol = w.symbol
