"""Jobs that build bars and features from the archived tick table.

Each job takes a SparkSession and the folder holding the tables and returns a
DataFrame; jobs that store a table write it under the session's shared
checkpoint folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import not_nan
from tickflow.operators import bars as B
from tickflow.operators.features import FeatureConfig, build_features, dense_bars_with_returns, volatility_targets
from tickflow.operators.labels import approx_spike_thresholds, spike_label
from tickflow.operators.ticks import coerce_ticks
from tickflow.sources.schemas import TICK
from tickflow.sources.store import read_feature_store, replace_date, write_feature_store
from tickflow.sources.tables import bar_features, read_table, scratch_dir, stored
from tickflow.sources.ticks import read_tick_table


def ticks(spark: SparkSession, root: str) -> DataFrame:
    """Typed ticks of the archived tick table."""
    return coerce_ticks(read_tick_table(spark, root))


def replay_ticks_to_features(spark: SparkSession, root: str, cfg: FeatureConfig = FeatureConfig(), store: str | None = None) -> DataFrame:
    """Build the 16-column one-second bar feature table from archived ticks and store it.

    The store is Parquet partitioned by bar date and overwritten date by date.
    Returns the stored table as read back.
    """
    feats = build_features(ticks(spark, root), cfg, source="replay")
    path = store or scratch_dir(spark, "feature-store")
    write_feature_store(feats, path)
    return read_feature_store(spark, path)


def feature_store_roundtrip(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the features of several nights date by date, correct the latest date, and read all back.

    Features are built over all dates together, so windows and label thresholds run across
    midnight. The correction keeps the bars with trades in the last minute, marked as live.
    """
    overnight = coerce_ticks(read_table(spark, root, "overnight_ticks"))
    feats = stored(build_features(overnight, order=("event_ts", "ingest_ts", "tick_id")), "overnight")
    path = store or scratch_dir(spark, "feature-store")
    dates = sorted(row[0] for row in feats.select(F.to_date("window_end_ts")).distinct().collect())
    for date in dates:
        replace_date(feats, path, date)
    if dates:
        replace_date(feats.filter("tick_count_60s > 0").withColumn("source", F.lit("live")), path, dates[-1])
    else:
        write_feature_store(feats, path)
    return read_feature_store(spark, path, with_date=True).withColumnRenamed("date", "event_date")


def features_from_tick_files(spark: SparkSession, paths, cfg: FeatureConfig = FeatureConfig(), source: str = "replay") -> DataFrame:
    """Feature table from NDJSON capture files (several files are one input)."""
    from tickflow.sources.ticks import scan_ticks

    return build_features(coerce_ticks(scan_ticks(spark, paths)), cfg, source=source)


def resample_bars(spark: SparkSession, root: str, bar_seconds: int = 1) -> DataFrame:
    """One row per product and bar holding at least one tick: last price and
    quotes, tick count, bar mid and spread."""
    bars = B.resample_bars(ticks(spark, root), bar_seconds)
    bars = B.with_mid_and_spread(bars)
    return bars.select(
        "product_id",
        B.bar_start("bar", bar_seconds).alias("window_start"),
        "last_price",
        "last_bid",
        "last_ask",
        "tick_count",
        "midprice",
        "spread_bps",
    )


def densify_bars(spark: SparkSession, root: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Each product's gap-free bar grid with prices carried forward, mid, spread and log return."""
    d = dense_bars_with_returns(ticks(spark, root), cfg)
    return d.select(
        "product_id",
        "window_end_ts",
        "price",
        "best_bid",
        "best_ask",
        "tick_count",
        "midprice",
        "spread_bps",
        "return_1s",
    )


def forward_volatility_target(spark: SparkSession, root: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The volatility target as specified (next 60 bar returns) beside the coded trailing one."""
    return volatility_targets(ticks(spark, root), cfg)


def spike_labels(spark: SparkSession, root: str, q: float = 0.75) -> DataFrame:
    """Relabel the stored features with per-product quantile thresholds."""
    feats = bar_features(spark, root)
    out = spike_label(feats, q)
    return out.select(
        "product_id",
        "window_end_ts",
        "source",
        not_nan("sigma_future_60s").alias("sigma_future_60s"),
        "tau",
        "label",
    )


def approx_spike_labels(spark: SparkSession, root: str, q: float = 0.75) -> DataFrame:
    """Per-product thresholds from a bounded-memory approximate quantile."""
    return approx_spike_thresholds(bar_features(spark, root), q)


def empty_ticks(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TICK)


__all__ = [
    "replay_ticks_to_features",
    "resample_bars",
    "densify_bars",
    "forward_volatility_target",
    "spike_labels",
    "approx_spike_labels",
    "F",
]
