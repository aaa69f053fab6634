"""Tick-level operators: typing archived ticks and the live mid-price rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import finite, parse_utc
from tickflow.sources.schemas import TICK_NUMERIC


def coerce_ticks(raw: DataFrame) -> DataFrame:
    """Type archived tick records.

    ``event_ts`` and ``ingest_ts`` become UTC instants (microseconds); text
    that does not parse fails the job. The six numeric columns become null
    where NaN or infinite. Every other column passes unchanged, one row per
    input row.
    """
    out = raw.withColumn("event_ts", parse_utc("event_ts", "event_ts")).withColumn(
        "ingest_ts", parse_utc("ingest_ts", "ingest_ts")
    )
    for c in TICK_NUMERIC:
        if c in raw.columns:
            out = out.withColumn(c, finite(c))
    return out


def tick_midprice(ticks: DataFrame) -> DataFrame:
    """Live mid-price rule on raw (uncoerced) ticks.

    A quote side counts only when non-null and non-zero. The mid is the quote
    mean when both sides count, else the trade price; rows left without a mid
    are dropped (a NaN trade price stays NaN). In the spread a missing side
    counts as the mid; the spread is 0 when the mid is not positive.
    """
    bid = F.when(F.col("best_bid").isNotNull() & (F.col("best_bid") != 0), F.col("best_bid"))
    ask = F.when(F.col("best_ask").isNotNull() & (F.col("best_ask") != 0), F.col("best_ask"))
    mid = F.when(bid.isNotNull() & ask.isNotNull(), (bid + ask) / 2).otherwise(F.col("price"))
    spread = F.when(
        mid > 0,
        (F.coalesce(ask, mid) - F.coalesce(bid, mid)) / mid * 10000.0,
    ).otherwise(F.lit(0.0))
    return (
        ticks.select(
            parse_utc("event_ts", "event_ts").alias("event_ts"),
            parse_utc("ingest_ts", "ingest_ts").alias("ingest_ts"),
            "product_id",
            "price",
            bid.alias("best_bid"),
            ask.alias("best_ask"),
            mid.alias("midprice"),
            *[c for c in ["source_sequence"] if c in ticks.columns],
        )
        .where(F.col("midprice").isNotNull())
        .withColumn("spread_bps", spread)
    )
