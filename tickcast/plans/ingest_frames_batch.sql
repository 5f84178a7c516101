-- New keys carried by the frames, each from its earliest arrival, that are not stored yet.
WITH f AS (SELECT DISTINCT frame_id, received_at, payload FROM ticker_frames),
a AS (SELECT frame_id, received_at, CAST(payload AS JSON) AS j FROM f WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'ARRAY'),
e AS (SELECT frame_id, received_at, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS p FROM a),
o AS (SELECT frame_id, received_at, CAST(p AS INTEGER) AS position, json_extract(j, '$[' || p || ']') AS el FROM e),
r AS (SELECT frame_id, received_at, position, el,
             CASE WHEN json_type(el, '$.s') = 'VARCHAR' THEN json_extract_string(el, '$.s') END AS symbol
      FROM o WHERE json_type(el) = 'OBJECT'),
allowed AS (SELECT r.* FROM r WHERE symbol IN (SELECT symbol FROM markets WHERE tracked)),
typed AS (SELECT frame_id, received_at, position, symbol,
      json_extract_string(el, '$.E') AS e_raw,
      CASE WHEN regexp_full_match(json_extract_string(el, '$.E'), '-?[0-9]{1,18}')
           THEN make_timestamp(CAST(json_extract_string(el, '$.E') AS BIGINT) * 1000) END AS event_time,
      json_extract_string(el, '$.c') AS c_raw, TRY_CAST(json_extract_string(el, '$.c') AS DECIMAL(38,8)) AS price,
      json_extract_string(el, '$.p') AS p_raw, TRY_CAST(json_extract_string(el, '$.p') AS DECIMAL(38,8)) AS price_change,
      json_extract_string(el, '$.P') AS pp_raw, TRY_CAST(json_extract_string(el, '$.P') AS DECIMAL(9,4)) AS price_change_percent,
      json_extract_string(el, '$.h') AS h_raw, TRY_CAST(json_extract_string(el, '$.h') AS DECIMAL(38,8)) AS high,
      json_extract_string(el, '$.l') AS l_raw, TRY_CAST(json_extract_string(el, '$.l') AS DECIMAL(38,8)) AS low,
      json_extract_string(el, '$.v') AS v_raw, TRY_CAST(json_extract_string(el, '$.v') AS DECIMAL(38,8)) AS volume
    FROM allowed),
valid AS (SELECT * FROM typed WHERE event_time IS NOT NULL AND price IS NOT NULL AND price_change IS NOT NULL
          AND price_change_percent IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL),
firsts AS (SELECT DISTINCT ON (symbol, event_time) * FROM valid ORDER BY symbol, event_time, received_at, frame_id, position)
SELECT symbol, event_time, price, price_change, price_change_percent, high, low, volume FROM firsts
WHERE NOT EXISTS (SELECT 1 FROM coin_ticks t WHERE t.symbol = firsts.symbol AND t.event_time = firsts.event_time)
