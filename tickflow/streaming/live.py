"""The dashboard's live features as a stream: a row for each product and second.

Keyed state holds the last minute of a product's ticks. A row is sent once all ticks up to
its second have arrived; a timer sends a product's last row when others have moved on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickflow.operators.ticks import tick_midprice
from tickflow.streaming import run_to_end

LIVE_ROW = (
    "ts timestamp, product_id string, midprice double, return_1s double, spread_bps double, tick_count_5s long, "
    "tick_count_15s long, tick_count_60s long, realized_vol_15s double, realized_vol_60s double, price_range_15s double, "
    "price_range_60s double, ewma_abs_return double"
)
# The kept ticks, the last second that has a row, and that row's mid price and average return.
STATE = "ticks binary, second long, midprice double, average double"
SECOND = 1_000_000
NEW_SHARE = 2 / (15 + 1)
NONE = np.iinfo(np.int64).min
TICK = np.dtype([("ingest", "i8"), ("event", "i8"), ("sequence", "i8"), ("mid", "f8"), ("spread", "f8")])


def _per_window(function: np.ufunc, values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """``function`` over ``values[low:high]`` for each pair; 0 where that is empty."""
    result = np.zeros(len(low))
    full = high > low
    if full.any():
        ends = np.column_stack([low[full], high[full]]).ravel()
        result[full] = function.reduceat(np.append(values, 0.0), ends)[::2]
    return result


def live_rows(ticks: np.ndarray, seconds: np.ndarray, midprice: float | None, average: float) -> dict[str, np.ndarray]:
    """The features at each of ``seconds``, from all ticks of the minute before them.

    ``midprice`` and ``average`` are those of the row before; without one, the first
    return is against the second-newest tick.
    """
    end = np.searchsorted(ticks["ingest"], seconds * SECOND, "right")
    mids = ticks["mid"][end - 1]
    before = np.append(ticks["mid"][end[0] - 2] if midprice is None else midprice, mids[:-1])
    row = {"midprice": mids, "return_1s": np.log(mids / before), "spread_bps": ticks["spread"][end - 1]}
    changes = np.diff(np.log(ticks["mid"]))
    for n in (5, 15, 60):
        start = np.searchsorted(ticks["ingest"], (seconds - n) * SECOND, "left")
        row[f"tick_count_{n}s"] = end - start
        if n > 5:
            number = np.maximum(end - start - 1, 1)
            mean = _per_window(np.add, changes, start, end - 1) / number
            row[f"realized_vol_{n}s"] = np.sqrt(np.maximum(_per_window(np.add, changes**2, start, end - 1) / number - mean**2, 0.0))
            row[f"price_range_{n}s"] = _per_window(np.maximum, ticks["mid"], start, end) - _per_window(np.minimum, ticks["mid"], start, end)
    sizes = np.abs(row["return_1s"]).tolist()
    row["ewma_abs_return"] = np.array(list(accumulate(sizes, lambda old, new: NEW_SHARE * new + (1 - NEW_SHARE) * old, initial=average))[1:])
    return row


def _advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    kept, second, midprice, average = state.get if state.exists else (b"", None, None, 0.0)
    ticks = np.frombuffer(kept, TICK)
    for batch in batches:
        more = np.zeros(len(batch), TICK)
        for name, column in (("ingest", "ingest"), ("event", "event"), ("sequence", "source_sequence"), ("mid", "midprice"), ("spread", "spread_bps")):
            more[name] = batch[column].fillna(NONE) if name == "sequence" else batch[column]
        ticks = np.concatenate([ticks, more])
    ticks = np.sort(ticks, order=TICK.names)
    last = -(-int(ticks["ingest"][-1]) // SECOND)
    if second is None and len(ticks) > 1:
        second = -(-int(ticks["ingest"][1]) // SECOND) - 1
    if second is not None:
        # A tick may still arrive at the instant of the newest one, but not before it.
        seconds = np.arange(second + 1, last + state.hasTimedOut)
        if len(seconds):
            row = live_rows(ticks, seconds, midprice, average)
            second, midprice, average = int(seconds[-1]), float(row["midprice"][-1]), float(row["ewma_abs_return"][-1])
            yield pd.DataFrame({"ts": pd.to_datetime(seconds, unit="s"), "product_id": key[0], **row})
        # The next row looks back a minute, and at least at the newest two ticks.
        start = min(int(np.searchsorted(ticks["ingest"], (second + 1 - 60) * SECOND, "left")), len(ticks) - 2)
        ticks = ticks[start:]
    state.update((ticks.tobytes(), second, midprice, average))
    if not state.hasTimedOut:
        state.setTimeoutTimestamp(max(last * 1000, state.getCurrentWatermarkMs() + 1))


def live_features(ticks: DataFrame) -> DataFrame:
    """Live features of a stream of tick records that come in order of arrival.

    One row for each product and whole second from its second usable tick to its last.
    Use append output mode.
    """
    usable = tick_midprice(ticks).filter((F.col("midprice") > 0) & ~F.isnan("midprice")).withWatermark("ingest_ts", "1 second")
    usable = usable.select("product_id", "ingest_ts", F.unix_micros("ingest_ts").alias("ingest"), F.unix_micros("event_ts").alias("event"), "source_sequence", "midprice", "spread_bps")
    return usable.groupBy("product_id").applyInPandasWithState(_advance, LIVE_ROW, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_live_features(ticks: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Append the live features to Parquet at ``out``, each row once."""
    return run_to_end(live_features(ticks).writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)
