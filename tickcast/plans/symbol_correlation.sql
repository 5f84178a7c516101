-- Correlation of hourly returns per pair of tracked symbols.
WITH hours AS (
  SELECT symbol, epoch_us(event_time) // 3600000000 AS h, CAST(sum(price) AS DOUBLE) / count(*) AS y FROM coin_ticks SEMI JOIN (FROM markets WHERE tracked) USING (symbol)
  WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 DAY GROUP BY ALL),
returns AS (SELECT b.symbol, b.h, b.y / a.y - 1 AS r FROM hours a JOIN hours b ON a.symbol = b.symbol AND a.h + 1 = b.h WHERE a.y <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
       CASE WHEN max(a.r) - min(a.r) > 1e-9 AND max(b.r) - min(b.r) > 1e-9 THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.h = b.h AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2
