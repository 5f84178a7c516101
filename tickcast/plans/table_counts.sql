-- Stored tick and forecast counts and distinct forecast symbols.
SELECT (SELECT count(*) FROM coin_ticks) AS tick_count, (SELECT count(*) FROM coin_forecasts) AS forecast_count,
       (SELECT count(DISTINCT symbol) FROM coin_forecasts) AS forecast_symbols
