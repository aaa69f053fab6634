"""Explicit schemas of every input and output table.

Readers always pass one of these, so no job depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Archived tick records, times as ISO text.
TICK = _s(
    ("event_ts", StringType()),
    ("ingest_ts", StringType()),
    ("product_id", StringType()),
    ("channel", StringType()),
    ("price", DoubleType()),
    ("best_bid", DoubleType()),
    ("best_ask", DoubleType()),
    ("best_bid_quantity", DoubleType()),
    ("best_ask_quantity", DoubleType()),
    ("volume_24h", DoubleType()),
    ("source_sequence", LongType()),
    ("tick_pos", IntegerType()),
    ("raw_message", StringType()),
)

# Tick records of several capture sessions: numbered, without the raw message.
OVERNIGHT_TICK = StructType([StructField("tick_id", LongType(), True), *TICK.fields[:-1]])

TICK_NUMERIC = [
    "price",
    "best_bid",
    "best_ask",
    "best_bid_quantity",
    "best_ask_quantity",
    "volume_24h",
]

# Landed feed envelopes.
FEED_MESSAGE = _s(
    ("message_id", LongType()),
    ("connection_id", LongType()),
    ("received_ts", TimestampType()),
    ("payload", StringType()),
)

# One ticker entry inside a feed envelope; every leaf read as text and parsed leniently.
TICKER = _s(
    ("product_id", StringType()),
    ("event_time", StringType()),
    ("price", StringType()),
    ("best_bid", StringType()),
    ("best_ask", StringType()),
    ("best_bid_quantity", StringType()),
    ("best_ask_quantity", StringType()),
    ("volume_24_h", StringType()),
)

ENVELOPE = _s(
    ("type", StringType()),
    ("channel", StringType()),
    ("timestamp", StringType()),
    ("sequence_num", StringType()),
    ("events", ArrayType(_s(("tickers", ArrayType(TICKER))))),
)

# Stored bar feature table as it lands (times as text, counts as doubles).
BAR_FEATURES_STORED = _s(
    ("window_end_ts", StringType()),
    ("product_id", StringType()),
    ("midprice", DoubleType()),
    ("return_1s", DoubleType()),
    ("spread_bps", DoubleType()),
    ("tick_count_5s", DoubleType()),
    ("tick_count_15s", DoubleType()),
    ("tick_count_60s", DoubleType()),
    ("realized_vol_15s", DoubleType()),
    ("realized_vol_60s", DoubleType()),
    ("price_range_15s", DoubleType()),
    ("price_range_60s", DoubleType()),
    ("ewma_abs_return", DoubleType()),
    ("sigma_future_60s", DoubleType()),
    ("label", LongType()),
    ("source", StringType()),
)

# Feature table as the featurizer produces it.
FEATURES = _s(
    ("window_end_ts", TimestampType()),
    ("product_id", StringType()),
    ("midprice", DoubleType()),
    ("return_1s", DoubleType()),
    ("spread_bps", DoubleType()),
    ("tick_count_5s", LongType()),
    ("tick_count_15s", LongType()),
    ("tick_count_60s", LongType()),
    ("realized_vol_15s", DoubleType()),
    ("realized_vol_60s", DoubleType()),
    ("price_range_15s", DoubleType()),
    ("price_range_60s", DoubleType()),
    ("ewma_abs_return", DoubleType()),
    ("sigma_future_60s", DoubleType()),
    ("label", IntegerType()),
    ("source", StringType()),
)

FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# The ten model inputs, in model order.
MODEL_FEATURES = [
    "return_1s",
    "spread_bps",
    "tick_count_5s",
    "tick_count_15s",
    "tick_count_60s",
    "realized_vol_15s",
    "realized_vol_60s",
    "price_range_15s",
    "price_range_60s",
    "ewma_abs_return",
]

SPIKE_PREDICTIONS_STORED = _s(
    ("window_end_ts", StringType()),
    ("product_id", StringType()),
    ("label", LongType()),
    ("baseline_score", DoubleType()),
    ("logistic_probability", DoubleType()),
    ("predicted_label", LongType()),
)

MODEL_RUNS = _s(
    ("run_uuid", StringType()),
    ("experiment_id", LongType()),
    ("run_name", StringType()),
    ("status", StringType()),
    ("start_time", LongType()),
    ("end_time", LongType()),
    ("lifecycle_stage", StringType()),
)

RUN_PARAMS = _s(("run_uuid", StringType()), ("key", StringType()), ("value", StringType()))

EXPERIMENTS = _s(
    ("experiment_id", LongType()),
    ("name", StringType()),
    ("lifecycle_stage", StringType()),
    ("creation_time", LongType()),
)

REQUEST_LOG = _s(
    ("ts", TimestampType()),
    ("instance", StringType()),
    ("endpoint", StringType()),
    ("method", StringType()),
    ("status", IntegerType()),
    ("duration_s", DoubleType()),
    ("inference_s", DoubleType()),
    ("source", StringType()),
    ("rows_scored", LongType()),
    ("error", StringType()),
)

GAUGE_SAMPLES = _s(
    ("ts", TimestampType()),
    ("instance", StringType()),
    ("model_loaded", IntegerType()),
    ("replay_rows", LongType()),
    ("replay_cursor", LongType()),
)

CONSUMER_OFFSETS = _s(
    ("ts", TimestampType()),
    ("consumer", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("end_offset", LongType()),
    ("position", LongType()),
)

SCRAPE_LINES = _s(("scrape_ts", TimestampType()), ("instance", StringType()), ("line", StringType()))

TABLES = {
    "ticks": TICK,
    "overnight_ticks": OVERNIGHT_TICK,
    "feed_messages": FEED_MESSAGE,
    "bar_features": BAR_FEATURES_STORED,
    "spike_predictions": SPIKE_PREDICTIONS_STORED,
    "model_runs": MODEL_RUNS,
    "run_params": RUN_PARAMS,
    "experiments": EXPERIMENTS,
    "request_log": REQUEST_LOG,
    "gauge_samples": GAUGE_SAMPLES,
    "consumer_offsets": CONSUMER_OFFSETS,
    "scrape_lines": SCRAPE_LINES,
}
