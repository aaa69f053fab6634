"""Spike labels: a per-product volatility threshold and a 0/1 label per bar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import finite
from tickflow.operators.quantiles import approx_quantile_rank, quantile_columns
from tickflow.sources.tables import stored


def spike_thresholds(features: DataFrame, q: float = 0.75, target: str = "sigma_future_60s") -> DataFrame:
    """Per product: tau = interpolated q-quantile of the finite targets, or
    their median when that is not positive. Products without targets get no row."""
    vals = features.select("product_id", finite(target).alias("t"))
    qs = quantile_columns(vals, ["product_id"], "t", {"tau_q": q, "tau_median": 0.5})
    return qs.select(
        "product_id",
        F.when(F.col("tau_q") > 0, F.col("tau_q")).otherwise(F.col("tau_median")).alias("tau"),
    )


def spike_label(features: DataFrame, q: float = 0.75, target: str = "sigma_future_60s", thresholds: DataFrame | None = None) -> DataFrame:
    """Label each row 1 when its finite target is at or above its product's tau.

    ``thresholds`` may hold a frozen (product_id, tau) table, so a label can be
    fixed on a training period instead of seeing the whole history. A null
    target or a product without tau gives 0. Adds ``tau`` and ``label``.
    """
    taus = thresholds if thresholds is not None else spike_thresholds(features, q, target)
    taus = stored(taus, "thresholds")  # with a known size, so that a small table is broadcast and the features stay in place
    out = features.join(taus.select("product_id", "tau"), "product_id", "left")
    return out.withColumn(
        "label", F.when(finite(target) >= F.col("tau"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def approx_spike_thresholds(features: DataFrame, q: float = 0.75, target: str = "sigma_future_60s", accuracy: int = 10000) -> DataFrame:
    """Per product: exact target count, an approximate q-quantile tau (rank error
    at most 1/accuracy) from a bounded-memory sketch, and the rows at or above it."""
    vals = features.select("product_id", finite(target).alias("t")).where(F.col("t").isNotNull())
    taus = approx_quantile_rank(vals, ["product_id"], "t", q, accuracy).withColumnRenamed("value", "tau")
    taus = stored(taus, "thresholds")
    pos = vals.join(taus.select("product_id", "tau"), "product_id").groupBy("product_id").agg(
        F.count_if(F.col("t") >= F.col("tau")).alias("positives")
    )
    return taus.join(pos, "product_id", "left").select(
        "product_id",
        F.col("n").alias("targets"),
        "tau",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
    )
