-- Rated error of forecasts due between two hours and thirty minutes ago, against ticks within 300 s.
WITH pairs AS (
  SELECT f.symbol, f.forecast_time, t.event_time, f.predicted_price, f.lower_bound, f.upper_bound, t.price AS actual_price
  FROM coin_forecasts f JOIN coin_ticks t
    ON f.symbol = t.symbol AND abs(epoch_us(f.forecast_time) - epoch_us(t.event_time)) < 300000000
  WHERE f.forecast_time BETWEEN TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 2 HOUR AND TIMESTAMPTZ '2030-07-06 00:00:00+00' - INTERVAL 30 MINUTE),
e AS (SELECT symbol, forecast_time, event_time, CAST(abs(predicted_price - actual_price) AS DOUBLE) AS absolute_error,
         CAST(abs(predicted_price - actual_price) AS DOUBLE) / NULLIF(CAST(actual_price AS DOUBLE), 0) * 100 AS percentage_error,
         coalesce(actual_price BETWEEN lower_bound AND upper_bound, false) AS within_bounds FROM pairs)
SELECT symbol, count(*) AS predictions_tested, round(avg(percentage_error), 2) AS avg_error_percent,
       round(min(percentage_error), 2) AS best_accuracy, round(max(percentage_error), 2) AS worst_accuracy,
       CASE WHEN avg(percentage_error) < 1 THEN 'Excellent' WHEN avg(percentage_error) < 3 THEN 'Good'
            WHEN avg(percentage_error) < 5 THEN 'Fair' ELSE 'Poor' END AS accuracy_rating
FROM e GROUP BY symbol ORDER BY avg_error_percent NULLS LAST, symbol
