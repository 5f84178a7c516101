-- Breaches of each forecast's band by the ticks that it is nearest to.
WITH judged AS (
  SELECT DISTINCT ON (t.symbol, t.event_time) t.symbol, f.forecast_time, t.event_time, t.price, lower_bound, upper_bound
  FROM coin_ticks t JOIN coin_forecasts f
    ON f.symbol = t.symbol AND abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)) < 1800000000
  ORDER BY t.symbol, t.event_time, abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)), f.forecast_time)
SELECT symbol, forecast_time, min(event_time) AS first_breach_at, max(event_time) AS last_breach_at,
       count(*) FILTER (price > upper_bound) AS above_count, count(*) FILTER (price < lower_bound) AS below_count,
       min(price) AS lowest_price, max(price) AS highest_price
FROM judged WHERE price > upper_bound OR price < lower_bound GROUP BY ALL
