-- Tick records with UTC instants and non-finite numbers as null.
SELECT (CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS event_ts, (CAST(ingest_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS ingest_ts, product_id, channel,
       CASE WHEN isfinite(price) THEN price::DOUBLE END AS price, CASE WHEN isfinite(best_bid) THEN best_bid::DOUBLE END AS best_bid, CASE WHEN isfinite(best_ask) THEN best_ask::DOUBLE END AS best_ask,
       CASE WHEN isfinite(best_bid_quantity) THEN best_bid_quantity::DOUBLE END AS best_bid_quantity, CASE WHEN isfinite(best_ask_quantity) THEN best_ask_quantity::DOUBLE END AS best_ask_quantity,
       CASE WHEN isfinite(volume_24h) THEN volume_24h::DOUBLE END AS volume_24h, source_sequence, tick_pos, raw_message
FROM ticks
