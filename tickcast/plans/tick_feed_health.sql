-- Newest tick, storage delays and longest silence per tracked symbol.
WITH gaps AS (
  SELECT symbol, lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS since,
         epoch_us(event_time) - epoch_us(since) AS gap FROM coin_ticks),
longest AS (
  SELECT DISTINCT ON (symbol) symbol, gap / 1e6 AS longest_gap_seconds, since AS gap_started_at
  FROM gaps WHERE since IS NOT NULL ORDER BY symbol, gap DESC, since),
ticks AS (
  SELECT symbol, count(*) AS tick_count, max(event_time) AS last_tick_at,
         quantile_disc((epoch_us(ingest_ts) - epoch_us(event_time)) / 1e6, [0.5, 0.95]) AS delays
  FROM coin_ticks GROUP BY symbol)
SELECT symbol, coalesce(tick_count, 0), last_tick_at,
       (epoch_us(TIMESTAMPTZ '2030-07-06 00:00:00+00') - epoch_us(last_tick_at)) / 1e6 AS age_seconds,
       delays[1] AS median_delay_seconds, delays[2] AS p95_delay_seconds, longest_gap_seconds, gap_started_at
FROM markets LEFT JOIN ticks USING (symbol) LEFT JOIN longest USING (symbol) WHERE tracked
