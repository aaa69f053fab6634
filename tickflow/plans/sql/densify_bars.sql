-- Gap-free one-second grid per product with prices carried forward, mid, spread and log return.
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
), span AS (SELECT product_id, MIN(bar) AS lo, MAX(bar) AS hi FROM bars GROUP BY product_id),
grid AS (SELECT product_id, unnest(generate_series(lo, hi)) AS bar FROM span),
d AS (
  SELECT g.product_id, g.bar,
         last_value(b.last_price IGNORE NULLS) OVER w AS price,
         last_value(b.last_bid IGNORE NULLS) OVER w AS best_bid,
         last_value(b.last_ask IGNORE NULLS) OVER w AS best_ask,
         COALESCE(b.tick_count, 0)::BIGINT AS tick_count
  FROM grid g LEFT JOIN bars b ON b.product_id = g.product_id AND b.bar = g.bar
  WINDOW w AS (PARTITION BY g.product_id ORDER BY g.bar ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), dm AS (SELECT *, COALESCE((best_bid + best_ask) / 2, best_bid, best_ask, price) AS midprice FROM d),
dr AS (
  SELECT *, CASE WHEN midprice > 0 AND lag(midprice) OVER (PARTITION BY product_id ORDER BY bar) > 0
                 THEN ln(midprice / lag(midprice) OVER (PARTITION BY product_id ORDER BY bar)) END AS return_1s
  FROM dm
)
SELECT product_id, to_timestamp(bar) AT TIME ZONE 'UTC' AS window_end_ts, price, best_bid, best_ask, tick_count, midprice,
       CASE WHEN midprice <> 0 THEN (best_ask - best_bid) / midprice * 10000.0 END AS spread_bps, return_1s
FROM dr
