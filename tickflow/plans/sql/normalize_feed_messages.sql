-- One tick record per ticker entry of every JSON-object message.
WITH obj AS (SELECT message_id, received_ts, payload FROM feed_messages WHERE try(json_type(payload)) = 'OBJECT'),
ev AS (
  SELECT message_id, received_ts, payload, unnest(generate_series(0, json_array_length(payload, '$.events')::BIGINT - 1)) AS event_pos
  FROM obj WHERE json_type(payload, '$.events') = 'ARRAY'
),
tk AS (
  SELECT *, unnest(generate_series(0, json_array_length(payload, '$.events[' || event_pos || '].tickers')::BIGINT - 1)) AS ticker_pos
  FROM ev WHERE json_type(payload, '$.events[' || event_pos || '].tickers') = 'ARRAY'
),
x AS (SELECT *, '$.events[' || event_pos || '].tickers[' || ticker_pos || ']' AS p FROM tk),
norm AS (
  SELECT message_id, event_pos::INT AS event_pos, ticker_pos::INT AS ticker_pos,
         COALESCE(NULLIF(json_extract_string(payload, p || '.event_time'), ''), NULLIF(json_extract_string(payload, '$.timestamp'), ''),
                  strftime(received_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ')) AS event_ts,
         received_ts AT TIME ZONE 'UTC' AS ingest_ts,
         json_extract_string(payload, p || '.product_id') AS product_id,
         COALESCE(json_extract_string(payload, '$.channel'), '') AS channel,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.price') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.price') AS DOUBLE) END AS price,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.best_bid') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.best_bid') AS DOUBLE) END AS best_bid,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.best_ask') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.best_ask') AS DOUBLE) END AS best_ask,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.best_bid_quantity') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.best_bid_quantity') AS DOUBLE) END AS best_bid_quantity,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.best_ask_quantity') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.best_ask_quantity') AS DOUBLE) END AS best_ask_quantity,
         CASE WHEN isnan(TRY_CAST(json_extract_string(payload, '' || p || '.volume_24_h') AS DOUBLE)) THEN NULL ELSE TRY_CAST(json_extract_string(payload, '' || p || '.volume_24_h') AS DOUBLE) END AS volume_24h,
         CASE WHEN TRY_CAST(json_extract_string(payload, '$.sequence_num') AS DECIMAL(38,6)) = FLOOR(TRY_CAST(json_extract_string(payload, '$.sequence_num') AS DECIMAL(38,6)))
              THEN TRY_CAST(TRY_CAST(json_extract_string(payload, '$.sequence_num') AS DECIMAL(38,6)) AS BIGINT) END AS source_sequence
  FROM x
  WHERE json_extract_string(payload, p || '.product_id') IS NOT NULL AND json_extract_string(payload, p || '.product_id') <> ''
)
SELECT * FROM norm
