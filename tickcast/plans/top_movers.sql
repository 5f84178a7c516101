-- Signal of every symbol with a next forecast, by its exact predicted change.
WITH newest AS (
    SELECT symbol, max(event_time) AS event_time, arg_max(struct_pack(p := price, pct := price_change_percent), event_time) AS tick
    FROM coin_ticks GROUP BY symbol),
coming AS (
    SELECT symbol, arg_min(struct_pack(p := predicted_price, lo := lower_bound, hi := upper_bound), forecast_time) AS due
    FROM coin_forecasts WHERE forecast_time >= TIMESTAMPTZ '2030-07-06 00:00:00+00' GROUP BY symbol),
units AS (
    SELECT *, CAST(tick.p * 100000000 AS HUGEINT) AS base, CAST((due.p - tick.p) * 100000000 AS HUGEINT) AS moved
    FROM newest INNER JOIN coming USING (symbol)),
changes AS (
    SELECT *, CASE WHEN base <> 0 THEN CAST(CAST(sign(moved) * ((20000 * abs(moved) + base) // (2 * base)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(38,2)) END AS change
    FROM units)
SELECT symbol, tick.p AS current_price, due.p AS predicted_price, tick.pct AS current_24h_change,
       change AS predicted_change_percent,
       CASE WHEN coalesce(change, 0) = 0 THEN 'Neutral'
            WHEN abs(change) > 2 THEN if(change > 0, 'Strong Bull', 'Strong Bear')
            ELSE if(change > 0, 'Bullish', 'Bearish') END AS signal
FROM changes ORDER BY change DESC NULLS LAST, symbol
