-- Last time each distinct price of the last hour was seen.
SELECT symbol, max(event_time) AS latest_time, price AS latest_price
FROM coin_ticks WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY symbol, price
