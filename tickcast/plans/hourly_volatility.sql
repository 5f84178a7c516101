-- Hourly price statistics per symbol over the last seven days.
SELECT symbol, date_trunc('hour', event_time) AS hour, count(*) AS tick_count,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       stddev_samp(price) AS price_volatility,
       CAST(max(price) - min(price) AS DOUBLE) / NULLIF(avg(price), 0) * 100 AS hourly_volatility_percent
FROM coin_ticks WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 7 DAY
GROUP BY symbol, date_trunc('hour', event_time)
ORDER BY symbol, hour DESC
