"""The bar features written out as plain loops, for small inputs.

Every bar computes each of its columns from the list of earlier bars, by the formula
that defines the column.
"""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd

from tickflow.sources.schemas import FEATURE_COLUMNS

WARM_UP = 5
HORIZON = 60


def number(x) -> float | None:
    """A finite float, or None for anything else."""
    return float(x) if x is not None and not pd.isna(x) and math.isfinite(x) else None


def bars_of(ticks: list[dict]) -> list[dict]:
    """One bar a second from the first tick to the last, each with the latest known prices."""
    by_second: dict[int, list[dict]] = {}
    for tick in ticks:
        by_second.setdefault(tick["micros"] // 1_000_000, []).append(tick)
    known = {"price": None, "best_bid": None, "best_ask": None}
    bars = []
    for second in range(min(by_second), max(by_second) + 1):
        trades = 0
        for tick in by_second.get(second, []):
            known |= {name: tick[name] for name in known if tick[name] is not None}
            trades += tick["price"] is not None
        quotes = [q for q in (known["best_bid"], known["best_ask"]) if q is not None]
        bars.append(known | {"second": second, "trades": trades, "mid": sum(quotes) / len(quotes) if quotes else known["price"]})
    return bars


def deviation(values: list[float | None], least: int) -> float | None:
    present = [v for v in values if v is not None]
    return statistics.stdev(present) if len(present) >= least else None


def decayed_average(returns: list[float | None], span: int = 15) -> list[float | None]:
    """Average size of returns: a new one weighs 2 / (span + 1), the past fades with each bar since the last return."""
    new = 2 / (span + 1)
    averages, average, last, seen = [], None, 0, 0
    for i, r in enumerate(returns):
        if r is not None:
            past = (1 - new) ** (i - last)
            average = abs(r) if average is None else (past * average + new * abs(r)) / (past + new)
            last, seen = i, seen + 1
        averages.append(average if seen >= 3 else None)
    return averages


def product_features(product: str, ticks: list[dict], share: float = 0.75) -> list[dict]:
    bars = bars_of(ticks)
    mids = [b["mid"] for b in bars]
    returns = [None] + [math.log(b / a) if a and b and a > 0 and b > 0 else None for a, b in zip(mids, mids[1:])]
    averages = decayed_average(returns)
    rows = []
    for i, bar in enumerate(bars):
        mid, bid, ask = bar["mid"], bar["best_bid"], bar["best_ask"]
        row = {"window_end_ts": pd.Timestamp(bar["second"], unit="s", tz="UTC"), "product_id": product, "source": "replay", "midprice": mid, "return_1s": returns[i], "ewma_abs_return": averages[i]}
        row["spread_bps"] = (ask - bid) / mid * 10_000 if mid and bid is not None and ask is not None else None
        for width in (5, 15, 60):
            row[f"tick_count_{width}s"] = sum(b["trades"] for b in bars[max(0, i - width + 1) : i + 1])
        for width in (15, 60):
            recent = [m for m in mids[max(0, i - width + 1) : i + 1] if m is not None]
            row[f"realized_vol_{width}s"] = deviation(returns[max(0, i - width + 1) : i + 1], WARM_UP)
            row[f"price_range_{width}s"] = (max(recent) - min(recent)) / mid if len(recent) >= WARM_UP and mid else None
        # The target covers the returns up to the next bar's; the last bar has no next one.
        row["sigma_future_60s"] = deviation(returns[max(0, i + 2 - HORIZON) : i + 2], HORIZON // 3)
        rows.append(row)
    targets = [r["sigma_future_60s"] for r in rows if r["sigma_future_60s"] is not None]
    limit = np.quantile(targets, share) if targets else None
    if limit is not None and limit <= 0:
        limit = np.quantile(targets, 0.5)
    for row in rows:
        row["label"] = int(row["sigma_future_60s"] is not None and row["sigma_future_60s"] >= limit)
    return rows


def features(ticks: pd.DataFrame) -> pd.DataFrame:
    """All products' feature rows from stored ticks."""
    by_product: dict[str, list[dict]] = {}
    for t in ticks.to_dict("records"):
        if t["product_id"] is None or t["event_ts"] is None:
            continue
        event, arrival = (pd.Timestamp(t[c]).value // 1000 if t[c] is not None else -1 for c in ("event_ts", "ingest_ts"))
        order = (event, arrival, *(-1 if pd.isna(t[c]) else t[c] for c in ("source_sequence", "tick_pos")))
        by_product.setdefault(t["product_id"], []).append({"micros": event, "order": order} | {c: number(t[c]) for c in ("price", "best_bid", "best_ask")})
    rows = [row for product, own in sorted(by_product.items()) for row in product_features(product, sorted(own, key=lambda t: t["order"]))]
    return pd.DataFrame(rows, columns=FEATURE_COLUMNS)
