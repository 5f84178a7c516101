-- Signals of matured forecasts, by the last price before they were written, and the moves that followed.
WITH due AS (
    SELECT * FROM coin_forecasts
    WHERE forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR AND created_at < forecast_time),
started AS (
    SELECT d.id, d.symbol, d.created_at, d.forecast_time, d.predicted_price, t.price AS start
    FROM due d ASOF JOIN coin_ticks t ON d.symbol = t.symbol AND d.created_at >= t.event_time),
ended AS (
    SELECT s.id, arg_min(t.price, (abs(epoch_us(t.event_time) - epoch_us(s.forecast_time)), epoch_us(t.event_time))) AS fin
    FROM started s JOIN coin_ticks t ON s.symbol = t.symbol AND t.event_time > s.created_at
     AND abs(epoch_us(t.event_time) - epoch_us(s.forecast_time)) < 1800000000
    GROUP BY s.id),
moves AS (
    SELECT symbol, start, fin, CAST(predicted_price - start AS DOUBLE) * 100 / CAST(start AS DOUBLE) AS predicted,
           CAST(fin - start AS DOUBLE) * 100 / CAST(start AS DOUBLE) AS actual,
           CAST((predicted_price - start) * 100000000 AS HUGEINT) AS moved, CAST(start * 100000000 AS HUGEINT) AS base
    FROM started JOIN ended USING (id) WHERE start <> 0),
hundredths AS (SELECT *, sign(moved) * ((20000 * abs(moved) + base) // (2 * base)) AS change FROM moves)
SELECT symbol, CASE WHEN change > 200 THEN 'Strong Bull' WHEN change > 0 THEN 'Bullish' WHEN change < -200 THEN 'Strong Bear'
                    WHEN change < 0 THEN 'Bearish' ELSE 'Neutral' END AS signal,
       count(*) AS forecasts, count(*) FILTER (fin > start) AS rose, count(*) FILTER (fin < start) AS fell,
       avg(predicted) AS avg_predicted_percent, avg(actual) AS avg_actual_percent
FROM hundredths GROUP BY ALL
