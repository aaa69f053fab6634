"""Streaming queries over tick and feature streams.

Each builder returns a streaming DataFrame or starts a checkpointed query;
callers choose the trigger (``run_to_end`` drains what is available).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import not_nan, parse_utc
from tickflow.operators.features import FeatureConfig
from tickflow.operators.modeling import LogisticModel, model_frame
from tickflow.operators.ticks import coerce_ticks, tick_midprice
from tickflow.streaming import run_to_end, shuffle_partitions, with_event_time
from tickflow.streaming.features import LiveFeatures


# ------------------------------------------------------------------ bars


def stream_bars(ticks: DataFrame, bar_seconds: int = 1, delay: str = "10 minutes") -> DataFrame:
    """Tumbling event-time bars per product, emitted once the watermark passes.

    Per bar: last non-null, non-NaN price, bid and ask (each on its own, in
    tick order event_ts, ingest_ts, source_sequence), count of such prices and
    of tick rows. Use append output mode.
    """
    t = with_event_time(ticks)
    key = F.struct("event_ts", "ingest_ts", "source_sequence")

    def last(c: str):
        v = not_nan(c)
        return F.max_by(v, F.when(v.isNotNull(), key))

    return (
        t.withWatermark("event_ts", delay)
        .groupBy("product_id", F.window("event_ts", f"{bar_seconds} seconds").alias("w"))
        .agg(
            last("price").alias("last_price"),
            last("best_bid").alias("last_bid"),
            last("best_ask").alias("last_ask"),
            F.count(not_nan("price")).alias("tick_count"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select("product_id", F.col("w.start").alias("window_start"), "last_price", "last_bid", "last_ask", "tick_count", "rows")
    )


def run_stream_bars(ticks: DataFrame, out: str, checkpoint: str, bar_seconds: int = 1, delay: str = "10 minutes", partitions: int | None = None):
    """Append closed bars to Parquet at ``out`` (exactly once, resumable).

    Open bars are kept in ``partitions`` parts, by default as many as the session's shuffles
    have. Each part is saved after every micro-batch, however few bars it holds, so there
    should be few more than cores unless micro-batches are large.
    """
    bars = stream_bars(ticks, bar_seconds, delay)
    with shuffle_partitions(ticks.sparkSession, partitions):
        return run_to_end(bars.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# ------------------------------------------------------------- product status


def product_status(ticks: DataFrame) -> DataFrame:
    """Running per-product count of usable ticks (live mid rule) and the latest
    mid and quotes, by arrival time, then event time, then feed sequence."""
    usable = tick_midprice(ticks)
    order = F.struct("ingest_ts", "event_ts", "source_sequence")
    return usable.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("usable_ticks"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.max_by(F.struct("midprice", "best_bid", "best_ask"), order).alias("s"),
    ).select(
        "product_id",
        "usable_ticks",
        "last_ingest_ts",
        F.col("s.midprice").alias("last_midprice"),
        F.col("s.best_bid").alias("last_best_bid"),
        F.col("s.best_ask").alias("last_best_ask"),
    )


def run_product_status(ticks: DataFrame, out: str, checkpoint: str):
    """Keep the status table at ``out`` current after every micro-batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return run_to_end(product_status(ticks).writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


# ------------------------------------------------------------------ alerts


def spike_alerts(features: DataFrame, model: LogisticModel) -> DataFrame:
    """Scored feature rows whose probability reaches the model threshold, with
    mid rounded to 2 places and spread and probability to 4."""
    stored = features.withColumn("window_end_ts", parse_utc("window_end_ts", "window_end_ts"))
    rows = model_frame(stored.withColumn("midprice_raw", F.col("midprice")), keep=("midprice_raw",))
    p = model.probability()
    scored = rows.withColumn("probability", p).where(F.col("probability") >= F.lit(model.threshold))
    return scored.select(
        "window_end_ts",
        "product_id",
        F.round("midprice_raw", 2).alias("midprice"),
        F.round("spread_bps", 4).alias("spread_bps"),
        F.round("probability", 4).alias("probability"),
        F.lit(float(model.threshold)).alias("threshold"),
    )


def run_spike_alerts(features: DataFrame, model: LogisticModel, out: str, checkpoint: str):
    """Append alerts to Parquet at ``out``; a restart never repeats an alert."""
    alerts = spike_alerts(features, model)
    return run_to_end(alerts.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


# ------------------------------------------------------- feature table


def run_feature_refresh(ticks: DataFrame, folder: str, cfg: FeatureConfig = FeatureConfig(), finish: bool = False) -> LiveFeatures:
    """Keep the feature table at ``folder`` current over a stream of tick records."""
    table = LiveFeatures(ticks.sparkSession, folder, cfg)
    return table.follow(ticks, f"{folder}/checkpoint", lambda batch, batch_id: coerce_ticks(batch), finish)
