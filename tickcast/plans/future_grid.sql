-- Forecast steps after each planned symbol's last series bucket.
WITH w AS (SELECT symbol, event_time, price FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR),
fl AS (SELECT symbol, date_trunc('minute', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM w GROUP BY 1, 2),
cnt AS (SELECT symbol, count(*) AS n FROM fl GROUP BY 1),
nr AS (SELECT symbol, to_timestamp(round_even(epoch_us(event_time) / 60000000.0, 0) * 60) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM w GROUP BY 1, 2),
fb AS (SELECT fl.symbol, fl.ds, fl.y, 'floor' AS bucketing FROM fl JOIN cnt USING (symbol) WHERE n >= 10
       UNION ALL
       SELECT nr.symbol, nr.ds, nr.y, 'nearest' FROM nr JOIN cnt USING (symbol) WHERE n < 10),
h AS (SELECT symbol, date_trunc('hour', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2), hc AS (SELECT symbol, count(*) AS n FROM h GROUP BY 1), mc AS (SELECT symbol, count(*) AS n FROM fb GROUP BY 1),
plan AS (SELECT m.symbol, CAST(coalesce(hc.n, 0) AS BIGINT) AS hourly_points, CAST(coalesce(mc.n, 0) AS BIGINT) AS minute_points,
       CASE WHEN coalesce(hc.n, 0) >= 24 THEN 'hour' WHEN coalesce(mc.n, 0) >= 10 THEN 'minute' ELSE 'insufficient' END AS plan,
       CAST(CASE WHEN coalesce(hc.n, 0) >= 24 THEN 24 WHEN coalesce(mc.n, 0) >= 10 THEN 60 END AS INTEGER) AS periods
FROM markets m LEFT JOIN hc ON m.symbol = hc.symbol LEFT JOIN mc ON m.symbol = mc.symbol WHERE m.tracked),
last AS (SELECT p.symbol, p.plan, p.periods, max(s.ds) AS last_ds FROM plan p
         JOIN (SELECT symbol, ds, 'hour' AS plan FROM h UNION ALL SELECT symbol, ds, 'minute' FROM fb) s
           ON p.symbol = s.symbol AND p.plan = s.plan GROUP BY 1, 2, 3)
SELECT symbol, CAST(step AS INTEGER) AS step,
       last_ds + CASE WHEN plan = 'hour' THEN step * INTERVAL 1 HOUR ELSE step * INTERVAL 1 MINUTE END AS ds
FROM (SELECT symbol, plan, last_ds, unnest(range(1, periods + 1)) AS step FROM last)
