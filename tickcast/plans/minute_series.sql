-- Mean price per floored UTC minute of tracked symbols over the last six hours.
SELECT symbol, date_trunc('minute', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y
FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 6 HOUR GROUP BY 1, 2
