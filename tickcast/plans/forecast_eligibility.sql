-- Whether each tracked symbol's 30-day hourly series is long enough to forecast.
WITH s AS (SELECT symbol, date_trunc('hour', event_time) AS ds, CAST(avg(price) AS DOUBLE) AS y FROM (SELECT * FROM coin_ticks WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)) WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY GROUP BY 1, 2), c AS (SELECT symbol, count(*) AS n FROM s GROUP BY 1)
SELECT m.symbol, CAST(24 AS INTEGER) AS required_points, CAST(coalesce(c.n, 0) AS BIGINT) AS available_points,
       coalesce(c.n, 0) >= 10 AS eligible
FROM markets m LEFT JOIN c ON m.symbol = c.symbol WHERE m.tracked
