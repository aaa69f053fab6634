-- One-second bars holding ticks: last non-null price and quotes, tick count, mid and spread.
WITH t AS (
  SELECT product_id, epoch_us((CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC')) // 1000000 AS bar,
         [epoch_us((CAST(event_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC')), epoch_us((CAST(ingest_ts AS TIMESTAMPTZ) AT TIME ZONE 'UTC')), COALESCE(source_sequence, -9223372036854775807), tick_pos] AS k,
         CASE WHEN isfinite(price) THEN price::DOUBLE END AS price, CASE WHEN isfinite(best_bid) THEN best_bid::DOUBLE END AS bid, CASE WHEN isfinite(best_ask) THEN best_ask::DOUBLE END AS ask
  FROM ticks
), bars AS (
  SELECT product_id, bar,
         arg_max(price, k) FILTER (WHERE price IS NOT NULL) AS last_price,
         arg_max(bid, k) FILTER (WHERE bid IS NOT NULL) AS last_bid,
         arg_max(ask, k) FILTER (WHERE ask IS NOT NULL) AS last_ask,
         COUNT(price)::BIGINT AS tick_count
  FROM t GROUP BY product_id, bar
), m AS (SELECT *, COALESCE((last_bid + last_ask) / 2, last_bid, last_ask, last_price) AS midprice FROM bars)
SELECT product_id, to_timestamp(bar) AT TIME ZONE 'UTC' AS window_start, last_price, last_bid, last_ask, tick_count, midprice,
       CASE WHEN midprice <> 0 THEN (last_ask - last_bid) / midprice * 10000.0 END AS spread_bps
FROM m
