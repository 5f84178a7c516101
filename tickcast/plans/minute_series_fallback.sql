-- Minute series over six hours; symbols with under 10 floored minutes use the nearest minute instead.
WITH w AS (SELECT symbol, event_time, price FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 6 HOUR),
fl AS (SELECT symbol, date_trunc('minute', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM w GROUP BY 1, 2),
cnt AS (SELECT symbol, count(*) AS n FROM fl GROUP BY 1),
nr AS (SELECT symbol, to_timestamp(round_even(epoch_us(event_time) / 60000000.0, 0) * 60) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM w GROUP BY 1, 2),
fb AS (SELECT fl.symbol, fl.ds, fl.y, 'floor' AS bucketing FROM fl JOIN cnt USING (symbol) WHERE n >= 10
       UNION ALL
       SELECT nr.symbol, nr.ds, nr.y, 'nearest' FROM nr JOIN cnt USING (symbol) WHERE n < 10)
SELECT * FROM fb
