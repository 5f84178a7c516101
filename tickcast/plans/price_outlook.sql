-- Each distinct price of the last hour against the next 24 fresh forecasts, with the exact change in percent.
WITH prices AS (
  SELECT symbol, max(event_time) AS latest_time, price AS latest_price
  FROM coin_ticks WHERE event_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR GROUP BY symbol, price),
ranked AS (
  SELECT symbol, forecast_time, predicted_price, lower_bound, upper_bound,
         row_number() OVER (PARTITION BY symbol ORDER BY forecast_time) AS forecast_rank
  FROM coin_forecasts WHERE created_at >= TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 2 HOUR AND forecast_time > TIMESTAMPTZ '2030-07-06 00:00:00+00')
SELECT p.symbol, p.latest_time, p.latest_price, r.forecast_time, r.predicted_price, r.lower_bound, r.upper_bound,
       CASE WHEN CAST(p.latest_price * 100000000 AS HUGEINT) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((r.predicted_price - p.latest_price) * 100000000 AS HUGEINT)) * ((2 * abs(CAST((r.predicted_price - p.latest_price) * 100000000 AS HUGEINT)) * 10000 + CAST(p.latest_price * 100000000 AS HUGEINT)) // (2 * CAST(p.latest_price * 100000000 AS HUGEINT))) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS predicted_change_percent
FROM prices p JOIN ranked r ON p.symbol = r.symbol AND r.forecast_rank <= 24
ORDER BY p.symbol, r.forecast_time
