-- Ticks summed up per symbol and minute; those nearer to the next minute also apart.
WITH ticks AS (
  SELECT symbol, price, epoch_us(event_time) // 60000000 AS minute, epoch_us(event_time) % 60000000 AS past FROM coin_ticks),
told AS (SELECT *, past > 30000000 OR (past = 30000000 AND minute % 2 = 1) AS later FROM ticks)
SELECT symbol, to_timestamp(minute * 60) AS ds, count(*) AS tick_count, sum(price) AS price_sum, min(price) AS min_price,
       max(price) AS max_price, count(*) FILTER (later) AS next_count, coalesce(sum(price) FILTER (later), 0) AS next_sum
FROM told GROUP BY symbol, minute
