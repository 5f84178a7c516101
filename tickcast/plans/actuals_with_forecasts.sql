-- Ticks and forecasts stacked into one timeline.
SELECT symbol, event_time AS time, price AS actual_price,
       CAST(NULL AS DECIMAL(38,8)) AS predicted_price, CAST(NULL AS DECIMAL(38,8)) AS lower_bound,
       CAST(NULL AS DECIMAL(38,8)) AS upper_bound, 'actual' AS data_type, ingest_ts AS "timestamp"
FROM coin_ticks
UNION ALL
SELECT symbol, forecast_time, NULL, predicted_price, lower_bound, upper_bound, 'forecast', created_at
FROM coin_forecasts
