-- Model output rows conformed to the forecast table's types, with a validity flag.
WITH d AS (SELECT DISTINCT * FROM forecast_runs)
SELECT run_id, symbol, ds AS forecast_time,
       CASE WHEN isfinite(yhat) THEN CAST(round(yhat, 8) AS DECIMAL(38,8)) END AS predicted_price,
       CASE WHEN isfinite(yhat_lower) THEN CAST(round(yhat_lower, 8) AS DECIMAL(38,8)) END AS lower_bound,
       CASE WHEN isfinite(yhat_upper) THEN CAST(round(yhat_upper, 8) AS DECIMAL(38,8)) END AS upper_bound,
       created_at,
       coalesce(isfinite(yhat) AND symbol IS NOT NULL AND length(symbol) BETWEEN 1 AND 16, false) AS valid
FROM d
