-- Fourier terms (daily order 4, weekly order 3, one-day order 8) of each 30-day hourly series point.
WITH s AS (SELECT symbol, date_trunc('hour', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2)
SELECT symbol, ds, [sin(2 * pi() * 1 * t / 1), cos(2 * pi() * 1 * t / 1), sin(2 * pi() * 2 * t / 1), cos(2 * pi() * 2 * t / 1), sin(2 * pi() * 3 * t / 1), cos(2 * pi() * 3 * t / 1), sin(2 * pi() * 4 * t / 1), cos(2 * pi() * 4 * t / 1), sin(2 * pi() * 1 * t / 7), cos(2 * pi() * 1 * t / 7), sin(2 * pi() * 2 * t / 7), cos(2 * pi() * 2 * t / 7), sin(2 * pi() * 3 * t / 7), cos(2 * pi() * 3 * t / 7), sin(2 * pi() * 1 * t / 1), cos(2 * pi() * 1 * t / 1), sin(2 * pi() * 2 * t / 1), cos(2 * pi() * 2 * t / 1), sin(2 * pi() * 3 * t / 1), cos(2 * pi() * 3 * t / 1), sin(2 * pi() * 4 * t / 1), cos(2 * pi() * 4 * t / 1), sin(2 * pi() * 5 * t / 1), cos(2 * pi() * 5 * t / 1), sin(2 * pi() * 6 * t / 1), cos(2 * pi() * 6 * t / 1), sin(2 * pi() * 7 * t / 1), cos(2 * pi() * 7 * t / 1), sin(2 * pi() * 8 * t / 1), cos(2 * pi() * 8 * t / 1)] AS features
FROM (SELECT symbol, ds, epoch_us(ds) / 86400000000.0 AS t FROM s)
