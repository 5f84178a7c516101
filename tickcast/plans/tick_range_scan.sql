-- Every symbol's (time, price) history over the last 30 days.
SELECT symbol, event_time, price FROM coin_ticks WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY
ORDER BY symbol, event_time
