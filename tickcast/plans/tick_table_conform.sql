-- Stored ticks breaking a column rule or sharing their key.
SELECT symbol, event_time, reason FROM (
  SELECT symbol, event_time, CASE
    WHEN symbol IS NULL THEN 'symbol is null' WHEN length(symbol) = 0 THEN 'symbol is empty'
    WHEN length(symbol) > 16 THEN 'symbol longer than 16 characters'
    WHEN event_time IS NULL THEN 'event_time is null' WHEN price IS NULL THEN 'price is null'
    WHEN count(*) OVER (PARTITION BY symbol, event_time) > 1 THEN 'duplicate (symbol, event_time)' END AS reason
  FROM coin_ticks) WHERE reason IS NOT NULL
