-- Each symbol's newest tick, its next forecast and the direction between them.
WITH newest AS (
    SELECT symbol, max(event_time) AS event_time, arg_max(struct_pack(p := price, pct := price_change_percent), event_time) AS tick
    FROM coin_ticks GROUP BY symbol),
coming AS (
    SELECT symbol, arg_min(struct_pack(p := predicted_price, lo := lower_bound, hi := upper_bound), forecast_time) AS due
    FROM coin_forecasts WHERE forecast_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' GROUP BY symbol)
SELECT symbol, event_time, tick.p AS current_price, tick.pct AS current_change_percent,
       due.p AS next_hour_forecast, due.lo AS forecast_lower, due.hi AS forecast_upper,
       CASE WHEN due.p > tick.p THEN 'BULLISH' WHEN due.p < tick.p THEN 'BEARISH' ELSE 'NEUTRAL' END AS forecast_sentiment
FROM newest LEFT JOIN coming USING (symbol) ORDER BY symbol
