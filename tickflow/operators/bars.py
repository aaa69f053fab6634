"""Bars: resampling ticks into time bars and building each product's dense grid.

Scale design
------------
A product's series can be very long and one product can hold a large share of
all ticks, so nothing here partitions by product alone. Bars are grouped into
fixed *chunks* of ``chunk_bars`` consecutive bars; window work runs per
``(product_id, chunk)``. A chunk also receives copies of the ``back`` bars
before it and the ``ahead`` bars after it (its margins), so trailing and
leading windows near chunk edges see the same rows they would see in one
unbroken series. Forward-filled prices cross chunk edges through a small
per-chunk table of last known values.

Data movement: one shuffle of ticks (partially aggregated into bars), one
shuffle of the sparse bars into their chunks, and small per-chunk tables. The
grid itself is generated inside the partitions that already hold its chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import bar_index, bar_start


@dataclass(frozen=True)
class GridSpec:
    """How bars are laid out and chunked.

    bar_seconds: bar length. chunk_bars: bars per window partition.
    back/ahead: margin bars copied into a chunk from its neighbours.
    partitions: shuffle partitions for the chunked stage (None: session default).
    """

    bar_seconds: int = 1
    chunk_bars: int = 3600
    back: int = 400
    ahead: int = 1
    partitions: int | None = None


# Ticks are ordered by exchange time, then arrival time, then feed sequence.
TICK_ORDER = ("event_ts", "ingest_ts", "source_sequence", "tick_pos")
QUOTES = {"last_price": "price", "last_bid": "best_bid", "last_ask": "best_ask"}


def partial_bars(ticks: DataFrame, bar_seconds: int = 1, order: Sequence[str] = TICK_ORDER, counts: Sequence[Column] = ()) -> DataFrame:
    """Bars of some of the ticks, which :func:`merged_bars` can combine with those of others.

    ``last_price``, ``last_bid`` and ``last_ask`` hold the last non-null value with its
    place in ``order``. ``counts`` are further counts of ticks.
    """
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("value")))).alias(name) for name, c in QUOTES.items()]
    counts = [F.count("price").alias("tick_count"), F.count(F.lit(1)).alias("rows"), *counts]
    return ticks.withColumn("bar", bar_index("event_ts", bar_seconds)).groupBy("product_id", "bar").agg(*last, *counts)


def combined_bars(parts: DataFrame) -> DataFrame:
    """Partial bars of all ticks that several tables of partial bars stand for."""
    counts = [c for c in parts.columns if c not in ("product_id", "bar", *QUOTES)]
    return parts.groupBy("product_id", "bar").agg(*[F.max(c).alias(c) for c in QUOTES], *[F.sum(c).alias(c) for c in counts])


def merged_bars(parts: DataFrame) -> DataFrame:
    """Bars as :func:`resample_bars` gives them, from any number of partial bars."""
    return combined_bars(parts).withColumns({c: F.col(c)["value"] for c in QUOTES})


def resample_bars(ticks: DataFrame, bar_seconds: int = 1, order: Sequence[str] = TICK_ORDER) -> DataFrame:
    """Left-closed, left-labelled bars holding at least one tick row.

    ``ticks`` must be coerced (UTC instants, NaN as null). Per bar: the last
    non-null price, bid and ask, each chosen on its own in tick order
    (event_ts, ingest_ts, source_sequence, or another ``order``); ``tick_count``
    counts non-null prices; ``rows`` counts tick rows. Repeated rows count again.
    """
    if "tick_pos" not in ticks.columns:
        ticks = ticks.withColumn("tick_pos", F.lit(0))
    if "source_sequence" not in ticks.columns:
        ticks = ticks.withColumn("source_sequence", F.lit(None).cast("bigint"))
    last = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(*order))).alias(name) for name, c in QUOTES.items()]
    counts = [F.count("price").alias("tick_count"), F.count(F.lit(1)).alias("rows")]
    return ticks.withColumn("bar", bar_index("event_ts", bar_seconds)).groupBy("product_id", "bar").agg(*last, *counts)


def bar_mid(bid, ask, price):
    """Mean of whichever quote sides are present; the trade price if neither."""
    return F.coalesce((bid + ask) / 2, bid, ask, price)


def bar_spread_bps(bid, ask, mid):
    """(ask - bid) / mid * 1e4; null when a side or the mid is missing or mid is 0."""
    return F.try_divide(ask - bid, mid) * 10000.0


def with_mid_and_spread(bars: DataFrame, bid="last_bid", ask="last_ask", price="last_price") -> DataFrame:
    mid = bar_mid(F.col(bid), F.col(ask), F.col(price))
    return bars.withColumn("midprice", mid).withColumn(
        "spread_bps", bar_spread_bps(F.col(bid), F.col(ask), F.col("midprice"))
    )


def chunked_dense_bars(sparse: DataFrame, spec: GridSpec) -> DataFrame:
    """Every bar from each product's first to last, laid out by chunk with margins.

    ``sparse`` is the output of :func:`resample_bars`. The result has one row
    per (product_id, chunk, bar) where ``bar`` lies in the chunk or its
    margins; ``home`` marks the row's own chunk. Prices, bids and asks are the
    bar's last values carried forward without limit (leading bars stay null);
    empty bars have ``tick_count`` 0. Rows of one chunk share a partition.
    """
    C, back, ahead = spec.chunk_bars, spec.back, spec.ahead
    if back > C or ahead > C:
        raise ValueError("margins must not exceed the chunk length")
    n_parts = spec.partitions or int(sparse.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    sparse = sparse.withColumn("chunk", F.floor(F.col("bar") / C).cast("bigint"))

    # Per chunk: last known value overall, and last known value before the
    # next chunk's back margin starts (what that chunk must carry in).
    cut = (F.col("chunk") + 1) * C - back
    summary = sparse.groupBy("product_id", "chunk").agg(
        F.min("bar").alias("lo_bar"),
        F.max("bar").alias("hi_bar"),
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("bar"))).alias(f"{c}_last")
            for c in ("last_price", "last_bid", "last_ask")
        ],
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull() & (F.col("bar") < cut), F.col("bar"))).alias(
                f"{c}_cut"
            )
            for c in ("last_price", "last_bid", "last_ask")
        ],
    )
    span = summary.groupBy("product_id").agg(F.min("lo_bar").alias("lo"), F.max("hi_bar").alias("hi"))
    chunks = span.select(
        "product_id",
        "lo",
        "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / C), F.floor(F.col("hi") / C))).alias("chunk"),
    ).withColumn("chunk", F.col("chunk").cast("bigint"))
    chunks = chunks.join(summary.drop("lo_bar", "hi_bar"), ["product_id", "chunk"], "left")
    by_chunk = Window.partitionBy("product_id").orderBy("chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -2)
    for c in ("last_price", "last_bid", "last_ask"):
        # Carry into chunk k = last value before its margin start k*C - back:
        # the previous chunk's value before that cut, else any earlier chunk's last.
        chunks = chunks.withColumn(
            f"{c}_carry",
            F.coalesce(F.lag(f"{c}_cut", 1).over(by_chunk), F.last(f"{c}_last", True).over(earlier)),
        )
    chunks = chunks.select("product_id", "chunk", "lo", "hi", *[f"{c}_carry" for c in ("last_price", "last_bid", "last_ask")])

    # A chunk starts from a row with the values carried into it, which also knows its last bar.
    carried = [F.col(f"{c}_carry").alias(c) for c in ("last_price", "last_bid", "last_ask")]
    starts = chunks.select(
        "product_id",
        "chunk",
        F.greatest(F.col("lo"), F.col("chunk") * C - back).alias("bar"),
        *carried,
        F.lit(0).cast("bigint").alias("tick_count"),
        F.least(F.col("hi"), F.col("chunk") * C + C - 1 + ahead).alias("end"),
    )

    # Copy each sparse bar into its own chunk and into the neighbours whose margins hold it.
    # Bars without a product have no values.
    home = F.col("chunk")
    targets = F.array_compact(
        F.array(
            home,
            F.when(F.col("bar") >= (home + 1) * C - back, home + 1),
            F.when(F.col("bar") < home * C + ahead, home - 1),
        )
    )
    copies = (
        sparse.where("product_id IS NOT NULL")
        .select("product_id", "bar", "last_price", "last_bid", "last_ask", "tick_count", F.explode(targets).alias("tchunk"))
        .withColumnRenamed("tchunk", "chunk")
        .withColumn("end", F.lit(None).cast("bigint"))
    )

    # Each row stands for the bars up to the next row, generated where the chunk lives. A join
    # with the grid would shuffle all of its bars.
    rows = starts.unionByName(copies).repartition(n_parts, "product_id", "chunk")
    in_order = Window.partitionBy("product_id", "chunk").orderBy("bar", F.col("end").isNull())
    w = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(
        "product_id",
        "chunk",
        F.col("bar").alias("from"),
        *[F.last(c, True).over(w).alias(c) for c in ("last_price", "last_bid", "last_ask")],
        "tick_count",
        F.when(F.max("end").over(w).isNotNull(), F.coalesce(F.lead("bar").over(in_order), F.max("end").over(w) + 1)).alias("next"),
    )
    dense = rows.where("next > from").select("*", F.explode(F.sequence(F.col("from"), F.col("next") - 1)).alias("bar"))
    out = dense.select(
        "product_id",
        "chunk",
        "bar",
        ((F.col("bar") >= F.col("chunk") * C) & (F.col("bar") < (F.col("chunk") + 1) * C)).alias("home"),
        F.col("last_price").alias("price"),
        F.col("last_bid").alias("best_bid"),
        F.col("last_ask").alias("best_ask"),
        F.when(F.col("bar") == F.col("from"), F.coalesce("tick_count", F.lit(0))).otherwise(0).cast("bigint").alias("tick_count"),
    )
    return with_mid_and_spread(out, "best_bid", "best_ask", "price").withColumn(
        "window_end_ts", bar_start("bar", spec.bar_seconds)
    )


def chunk_window(order: str = "bar") -> Window:
    return Window.partitionBy("product_id", "chunk").orderBy(order)
