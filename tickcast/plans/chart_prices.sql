-- Hourly mean price per symbol over the 24 hours before the reporting instant.
SELECT date_trunc('hour', event_time) AS hour, symbol, avg(price) AS price FROM coin_ticks
WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 24 HOUR AND event_time < TIMESTAMPTZ '2030-07-06 00:00:00+00'
GROUP BY 1, 2
