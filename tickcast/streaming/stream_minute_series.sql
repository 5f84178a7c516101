-- Minute bars of tracked symbols over the whole tick table.
SELECT symbol, date_trunc('minute', event_time) AS ds, count(*) AS tick_count, CAST(avg(price) AS DOUBLE) AS y,
       min(price) AS min_price, max(price) AS max_price
FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)
GROUP BY 1, 2
