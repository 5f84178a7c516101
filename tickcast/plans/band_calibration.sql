-- Coming forecasts, their bands scaled by the least factor that holds four in five matured prices.
WITH banded AS (SELECT * FROM coin_forecasts WHERE lower_bound <= predicted_price AND predicted_price <= upper_bound),
matured AS (
    SELECT f.id, f.symbol, f.predicted_price AS p, f.lower_bound AS lo, f.upper_bound AS hi,
           arg_min(t.price, (abs(epoch_us(t.event_time) - epoch_us(f.forecast_time)), epoch_us(t.event_time))) AS actual
    FROM banded f JOIN coin_ticks t ON f.symbol = t.symbol
     AND abs(epoch_us(t.event_time) - epoch_us(f.forecast_time)) < 1800000000
    WHERE f.forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR
    GROUP BY ALL),
reaches AS (
    SELECT symbol, CASE WHEN actual = p THEN 0 WHEN actual > p AND hi > p THEN CAST(actual - p AS DOUBLE) / CAST(hi - p AS DOUBLE)
                        WHEN actual < p AND lo < p THEN CAST(p - actual AS DOUBLE) / CAST(p - lo AS DOUBLE)
                        ELSE 'infinity'::DOUBLE END AS reach
    FROM matured),
factors AS (
    SELECT symbol, count(*) AS judged, list_sort(list(reach))[(4 * count(*) + 4) // 5] AS least FROM reaches GROUP BY symbol),
usable AS (SELECT symbol, judged, CASE WHEN least < 'infinity'::DOUBLE THEN least END AS factor FROM factors)
SELECT id, symbol, forecast_time, predicted_price,
       CAST(predicted_price AS DOUBLE) - coalesce(factor, 1) * CAST(predicted_price - lower_bound AS DOUBLE) AS lower_bound,
       CAST(predicted_price AS DOUBLE) + coalesce(factor, 1) * CAST(upper_bound - predicted_price AS DOUBLE) AS upper_bound,
       factor, coalesce(judged, 0) AS judged
FROM banded LEFT JOIN usable USING (symbol) WHERE forecast_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00'
