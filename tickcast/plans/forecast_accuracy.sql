-- Per-symbol error summary of matured forecast-tick pairs.
WITH pairs AS (SELECT f.symbol, f.forecast_time, t.event_time, f.predicted_price, f.lower_bound, f.upper_bound, t.price AS actual_price
  FROM coin_forecasts f JOIN coin_ticks t
    ON f.symbol = t.symbol AND abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)) < 1800000000
  WHERE f.forecast_time < TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 1 HOUR), e AS (SELECT symbol, forecast_time, event_time, CAST(abs(predicted_price - actual_price) AS DOUBLE) AS absolute_error,
         CAST(abs(predicted_price - actual_price) AS DOUBLE) / NULLIF(CAST(actual_price AS DOUBLE), 0) * 100 AS percentage_error,
         coalesce(actual_price BETWEEN lower_bound AND upper_bound, false) AS within_bounds FROM pairs)
SELECT symbol, count(*) AS total_forecasts, round(avg(percentage_error), 2) AS avg_error_percent,
       round(stddev_samp(percentage_error), 2) AS error_std_dev,
       round(avg(CASE WHEN within_bounds THEN 100.0 ELSE 0.0 END), 2) AS accuracy_within_bounds_percent
FROM e GROUP BY symbol ORDER BY avg_error_percent NULLS LAST, symbol
