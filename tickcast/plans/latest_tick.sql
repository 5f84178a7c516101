-- Newest stored tick per symbol.
SELECT DISTINCT ON (symbol) symbol, event_time, price, price_change_percent FROM coin_ticks ORDER BY symbol, event_time DESC
