-- Mean price per UTC hour of tracked symbols over the last 30 days.
SELECT symbol, date_trunc('hour', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2
