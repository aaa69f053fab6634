"""Live tick features: the dashboard's once-a-second features over raw ticks.

The live featurizer keeps the last 360 ticks per product (with their arrival
time) and, every second, computes features from that buffer. Here the same
features are computed for a whole history at once: one *clock row* per
product and whole second of arrival time, from its first to its last tick,
evaluated against the ticks that had arrived by then.

Formulas (per clock time ``now``; the buffer is the last 360 ticks up to now):
mid, bid, ask = the latest tick's (a missing side counts as the mid);
return = ln(mid / previous emitted mid), the first one against the
second-newest tick; spread = (ask - bid) / mid * 1e4; tick_count_n = buffer
ticks arrived in [now - n s, now]; realized_vol_n = population std of the
log-differences of those ticks' non-zero mids (0 below 2); price_range_n =
max - min of those mids (absolute, 0 when none); EWMA of |return| seeded with
0. No row while fewer than 2 ticks have arrived or when either mid is not
positive.

Scale: rows are computed per (product, hour of arrival); every hour also gets
the preceding ``margin`` seconds of ticks and clock rows, and a small
per-hour table carries the newest tick across hours with no ticks. The ticks of
an hour lie in arrays, of which each clock row's windows are slices.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.ticks import tick_midprice
from tickflow.sources.tables import stored

ALPHA = 2.0 / (15 + 1)
BUFFER = 360
MICROS = 1_000_000
WINDOWS = (5, 15, 60)


LIVE_FEATURES = (
    "product_id string, ts timestamp, midprice double, spread_bps double, return_1s double, tick_count_5s long, tick_count_15s long, "
    "tick_count_60s long, realized_vol_15s double, realized_vol_60s double, price_range_15s double, price_range_60s double, ewma_abs_return double"
)


def _per_window(function: np.ufunc, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``function`` over ``values[low:high]`` for each pair; 0 where that is empty."""
    result = np.zeros(len(low))
    full = high > low
    if full.any():
        ends = np.column_stack([low[full], high[full]]).ravel()
        result[full] = function.reduceat(np.append(values, 0.0), ends)[::2]
    return result


def _population_std(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Population std of ``values[low:high]`` for each pair, from distances to its own mean; 0 where that is empty."""
    size = high - low
    mean = _per_window(np.add, values, low, high) / np.maximum(size, 1)
    end = np.cumsum(size)
    each = values[np.arange(size.sum()) + np.repeat(low - (end - size), size)] - np.repeat(mean, size)
    return np.sqrt(_per_window(np.add, each**2, end - size, end) / np.maximum(size, 1))


@np.errstate(all="ignore")
def _chunk_features(chunk: pa.Table, ticks: pa.Table) -> pa.Table:
    """The rows of one chunk from its ticks and those of its margin. Numbers may be NaN, which isn't null."""
    c = chunk.to_pylist()[0]
    t, mid, bid, ask = [ticks[name].fill_null(0).to_numpy() for name in ("t", "midprice", "best_bid", "best_ask")]
    order = np.lexsort((ask, bid, mid, ticks["sequence"].fill_null(-1), ticks["event"].fill_null(-1), t))
    carry = [c["carry"]] if c["carry"] else []
    t, mid, bid, ask = [np.concatenate([[r[name] or 0 for r in carry], v[order]]).astype(v.dtype) for name, v in (("t", t), ("midprice", mid), ("best_bid", bid), ("best_ask", ask))]
    seconds = np.arange(c["from_s"], c["to_s"] + 1)
    end = np.searchsorted(t, seconds * MICROS, "right")
    positive = lambda x: ~(x <= 0)  # NaN passes, as it is greater than any number in Spark
    ready = (end > 0) & (seconds * MICROS >= c["t2"]) & positive(mid[end - 1])
    seconds, end = seconds[ready], end[ready]
    now, latest = mid[end - 1], end - 1
    second = [mid[latest[0] - 1] if latest[0] > 0 else 0.0] if len(end) else []
    before = np.concatenate([second, now[:-1]])
    sent = positive(before)
    seconds, end, latest, now, before = [x[sent] for x in (seconds, end, latest, now, before)]

    bid, ask = [np.where(side[latest] != 0, side[latest], now) for side in (bid, ask)]
    change = np.log(now / before)
    row = {"midprice": now, "spread_bps": (ask - bid) / now * 10000.0, "return_1s": change}
    known = mid != 0
    place = np.concatenate([[0], np.cumsum(known)])  # of each tick among those with a mid
    mids = mid[known]
    ratio = mids[1:] / mids[:-1]
    undefined = np.pad(np.cumsum(np.append(0, ratio <= 0)), (0, 1), "edge")
    changes = np.log(ratio)
    lacks = {"return_1s": now / before <= 0}
    for n in WINDOWS:
        start = np.maximum(np.searchsorted(t, (seconds - n) * MICROS, "left"), end - BUFFER)
        row[f"tick_count_{n}s"] = end - start
        if n > 5:
            low, high = place[start], place[end]
            last = np.maximum(high - 1, low)
            row[f"realized_vol_{n}s"] = _population_std(changes, low, last)
            lacks[f"realized_vol_{n}s"] = undefined[last] > undefined[low]
            row[f"price_range_{n}s"] = _per_window(np.maximum, mids, low, high) - _per_window(np.minimum, mids, low, high)
    sizes = np.where(lacks["return_1s"], 0.0, np.abs(change)).tolist()
    row["ewma_abs_return"] = np.array(list(accumulate(sizes, lambda old, new: ALPHA * new + (1 - ALPHA) * old, initial=0.0))[1:], float)

    home = seconds >= c["home_s"]
    columns = {name: pa.array(values[home], mask=lacks[name][home] if name in lacks else None) for name, values in row.items()}
    columns["product_id"] = pa.array([c["product_id"]] * int(home.sum()), pa.string())
    columns["ts"] = pa.array(seconds[home] * MICROS).cast(pa.timestamp("us", "UTC"))
    return pa.table({field.split()[0]: columns[field.split()[0]] for field in LIVE_FEATURES.split(", ")})


def live_tick_features(raw_ticks: DataFrame, chunk_s: int = 3600, margin_s: int = 480) -> DataFrame:
    """Per product and second of arrival time, the live dashboard features."""
    t = tick_midprice(raw_ticks).select(
        "product_id",
        F.unix_micros("ingest_ts").alias("t"),
        F.unix_micros("event_ts").alias("event"),
        (F.col("source_sequence") if "source_sequence" in raw_ticks.columns else F.lit(None).cast("bigint")).alias("sequence"),
        "midprice",
        "best_bid",
        "best_ask",
    )
    sec = F.ceil(F.col("t") / F.lit(MICROS)).cast("bigint")
    t = stored(t.withColumn("chunk", F.floor(sec / chunk_s).cast("bigint")), "live-ticks")

    # Per product: arrival span and the second tick's time (rows need 2 ticks).
    first = t.groupBy("product_id").agg(F.min("t").alias("t1"), F.max("t").alias("tn"))
    second = t.join(first, "product_id").groupBy("product_id", "t1", "tn").agg(
        F.when(F.count_if(F.col("t") == F.col("t1")) >= 2, F.col("t1")).otherwise(F.min(F.when(F.col("t") > F.col("t1"), F.col("t")))).alias("t2")
    )
    tick_s = F.struct("t", "midprice", "best_bid", "best_ask")

    # Newest tick before each chunk's extended start, carried across chunks.
    cut = (F.col("chunk") + 1) * chunk_s - margin_s
    per_chunk = t.groupBy("product_id", "chunk").agg(
        F.max_by(tick_s, F.col("t")).alias("last"),
        F.max_by(tick_s, F.when(F.ceil(F.col("t") / F.lit(MICROS)) < cut, F.col("t"))).alias("last_cut"),
    )
    chunks = second.select(
        "product_id",
        "t2",
        F.ceil(F.col("t1") / F.lit(MICROS)).cast("bigint").alias("s1"),
        F.ceil(F.col("tn") / F.lit(MICROS)).cast("bigint").alias("sn"),
    ).select("*", F.explode(F.sequence(F.floor(F.col("s1") / chunk_s), F.floor(F.col("sn") / chunk_s))).alias("chunk"))
    chunks = chunks.withColumn("chunk", F.col("chunk").cast("bigint")).join(per_chunk, ["product_id", "chunk"], "left")
    bc = Window.partitionBy("product_id").orderBy("chunk")
    chunks = chunks.withColumn(
        "carry",
        F.coalesce(F.lag("last_cut", 1).over(bc), F.last("last", True).over(bc.rowsBetween(Window.unboundedPreceding, -2))),
    ).drop("last", "last_cut")

    # Clock seconds of each chunk and its back margin.
    chunks = chunks.where("t2 IS NOT NULL").select(
        "product_id",
        "chunk",
        "t2",
        "carry",
        F.greatest(F.col("s1"), F.col("chunk") * chunk_s - margin_s).alias("from_s"),
        F.least(F.col("sn"), (F.col("chunk") + 1) * chunk_s - 1).alias("to_s"),
        (F.col("chunk") * chunk_s).alias("home_s"),
    )
    chunks = stored(chunks, "live-chunks")
    # Ticks in their chunk and copied into the next chunk's margin, as far as that chunk is there.
    targets = F.array_compact(F.array(F.col("chunk"), F.when(sec >= (F.col("chunk") + 1) * chunk_s - margin_s, F.col("chunk") + 1)))
    ticks = t.select("product_id", "t", "event", "sequence", "midprice", "best_bid", "best_ask", F.explode(targets).alias("chunk"))
    ticks = ticks.join(F.broadcast(chunks.select("product_id", "chunk")), ["product_id", "chunk"], "left_semi")
    by = ["product_id", "chunk"]
    return chunks.groupBy(*by).cogroup(ticks.groupBy(*by)).applyInArrow(lambda chunk, ticks: _chunk_features(chunk, ticks), LIVE_FEATURES)


def score_live(features: DataFrame, model) -> DataFrame:
    """Score live feature rows with the logistic model, as the dashboard shows them."""
    p = model.probability()
    return features.select(
        "ts",
        "product_id",
        F.round("midprice", 2).alias("midprice"),
        F.round("spread_bps", 4).alias("spread_bps"),
        "return_1s",
        "realized_vol_15s",
        "realized_vol_60s",
        "ewma_abs_return",
        "tick_count_60s",
        F.round(p, 4).alias("logistic_prob"),
        (p >= F.lit(float(model.threshold))).alias("predicted_spike"),
        F.lit(float(model.threshold)).alias("threshold"),
    )
