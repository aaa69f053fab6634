"""The rolling price scenario against a plain reading of each bar's window."""

from __future__ import annotations

import math
import statistics
from datetime import datetime, timedelta, timezone

import pytest

from tickflow.operators.outlook import rolling_price_scenario

WINDOW = 150


def _signal(returns):
    std = statistics.stdev(returns) if len(returns) > 1 else 0.0
    return statistics.fmean(returns) / max(std, 1e-8)


def test_scenario_at_every_bar(spark):
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    price = lambda i: None if i % 7 == 3 or 200 < i < 330 else 0.0 if i % 11 == 5 else 100 + math.sin(i) + i / 50
    prices = [price(i) for i in range(500)]
    rows = [("A", start + timedelta(seconds=i), "replay", p, 0.3, 1e-4) for i, p in enumerate(prices)]
    schema = "product_id string, window_end_ts timestamp, source string, midprice double, logistic_probability double, realized_vol_60s double"
    result = rolling_price_scenario(spark.createDataFrame(rows, schema), WINDOW)
    # The work at a bar must not grow with the window.
    assert "collect_list" not in result._jdf.queryExecution().toString()
    expected = {}
    for i in range(len(prices)):
        px = [p for p in prices[max(0, i - WINDOW + 1) : i + 1] if p]
        if len(px) >= 3:
            returns = [math.log(b / a) for a, b in zip(px, px[1:])]
            trend = math.tanh(1.75 * (0.65 * _signal(returns[-30:]) + 0.35 * _signal(returns[-120:])))
            expected[i] = px[-1], min(0.75, max(0.25, 0.5 + 0.22 * trend))
    got = {r.pos: (r.price, r.up_probability) for r in result.collect()}
    assert got.keys() == expected.keys()
    for i, values in expected.items():
        assert got[i] == pytest.approx(values, rel=1e-7), i
