-- Newest tick per symbol over the whole stream.
SELECT DISTINCT ON (symbol) symbol, event_time, price, price_change_percent FROM coin_ticks
ORDER BY symbol, event_time DESC
