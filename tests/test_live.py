"""Live per-second tick features against a direct replay of the tick buffer."""

from __future__ import annotations

import bisect
import math
from datetime import datetime, timedelta, timezone

import pytest

from tickflow.operators.live import ALPHA, BUFFER, live_tick_features, score_live
from tickflow.operators.modeling import LogisticModel

START = datetime(2026, 5, 4, 0, 40, 0, 250000, tzinfo=timezone.utc)


def _ticks():
    """Made-up ticks: a product spanning two hour boundaries with a long gap,
    a burst larger than the buffer and missing or zero quote sides; a product
    with one tick and one with two ticks in the same second."""
    rows = []
    offsets = [i * 7.3 for i in range(150)]
    offsets += [1500 + i * 0.05 for i in range(420)]
    offsets += [3000 + i * 11.1 for i in range(200)]
    for i, off in enumerate(offsets):
        px = 100.0 + 3 * math.sin(i / 9.0) + (i % 7) * 0.01
        bid, ask = px - 0.02, px + 0.03
        if i % 17 == 0:
            bid = 0.0
        if i % 29 == 0:
            bid, ask = None, None
        rows.append(("AAA", off, px, bid, ask))
    rows.append(("BBB", 10.0, 50.0, 49.9, 50.1))
    rows += [("CCC", 20.1, 20.0, 19.9, 20.1), ("CCC", 20.6, 20.5, 20.4, 20.6), ("CCC", 95.2, 21.0, 20.9, 21.1)]
    out = []
    for pid, off, px, bid, ask in rows:
        ts = (START + timedelta(seconds=off)).isoformat(timespec="microseconds")
        out.append((ts, ts, pid, "ticker", px, bid, ask, 1.0, 1.0, 1e6, 1, 0, "{}"))
    return out


SCHEMA = (
    "event_ts string, ingest_ts string, product_id string, channel string, price double, best_bid double, "
    "best_ask double, best_bid_quantity double, best_ask_quantity double, volume_24h double, "
    "source_sequence long, tick_pos int, raw_message string"
)


def _micros(ts: str) -> int:
    d = datetime.fromisoformat(ts)
    return int(d.timestamp()) * 1_000_000 + d.microsecond


def _replay(rows):
    """Every second of arrival time, recompute the features from the ticks seen so far."""
    out = {}
    by_product = {}
    for r in rows:
        bid = r[5] if r[5] else None
        ask = r[6] if r[6] else None
        mid = (bid + ask) / 2 if bid is not None and ask is not None else r[4]
        by_product.setdefault(r[2], []).append((_micros(r[1]), mid, bid, ask))
    for pid, ticks in by_product.items():
        ticks.sort()
        times = [t for t, *_ in ticks]
        s1, sn = -(-times[0] // 1_000_000), -(-times[-1] // 1_000_000)
        prev, ewma = None, 0.0
        for s in range(s1, sn + 1):
            now = s * 1_000_000
            n = bisect.bisect_right(times, now)
            if n < 2:
                continue
            _, mid, bid, ask = ticks[n - 1]
            if mid is None or mid <= 0:
                continue
            first = prev is None
            p = ticks[n - 2][1] if first else prev
            prev = mid
            if p is None or p <= 0:
                continue
            buf = ticks[max(0, n - BUFFER):n]
            ret = math.log(mid / p)
            ewma = ALPHA * abs(ret) + (1 - ALPHA) * ewma
            row = {
                "midprice": mid,
                "spread_bps": ((ask or mid) - (bid or mid)) / mid * 1e4,
                "return_1s": ret,
                "ewma_abs_return": ewma,
            }
            for w in (5, 15, 60):
                inside = [b for b in buf if b[0] >= now - w * 1_000_000]
                row[f"tick_count_{w}s"] = len(inside)
                if w == 5:
                    continue
                mids = [b[1] for b in inside if b[1]]
                diffs = [math.log(b / a) for a, b in zip(mids, mids[1:])]
                if diffs:
                    mean = sum(diffs) / len(diffs)
                    row[f"realized_vol_{w}s"] = math.sqrt(sum((d - mean) ** 2 for d in diffs) / len(diffs))
                else:
                    row[f"realized_vol_{w}s"] = 0.0
                row[f"price_range_{w}s"] = max(mids) - min(mids) if mids else 0.0
            out[(pid, now)] = row
    return out


def test_live_features_match_replay(spark):
    rows = _ticks()
    got = live_tick_features(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _replay(rows)
    seen = {}
    for r in got:
        d = r.asDict()
        key = (d["product_id"], int(d["ts"].replace(tzinfo=timezone.utc).timestamp()) * 1_000_000)
        seen[key] = d
    assert set(seen) == set(want)
    assert max(w["tick_count_60s"] for w in want.values()) == BUFFER
    for key, w in want.items():
        for col, v in w.items():
            assert seen[key][col] == pytest.approx(v, rel=1e-9, abs=1e-12), (key, col)


def test_ticks_are_not_gathered_for_every_second(spark):
    plan = live_tick_features(spark.createDataFrame(_ticks(), SCHEMA))._jdf.queryExecution().toString()
    assert "collect_list" not in plan


def test_newest_of_ticks_that_arrive_together_is_scored(spark):
    """The tick with the latest event counts, whatever the order of the rows."""
    model = LogisticModel(["return_1s"], [0.0], [1.0], [1.0], 0.0)
    at = lambda s: (START + timedelta(seconds=s)).isoformat(timespec="microseconds")
    tick = lambda event, arrival, price: (at(event), at(arrival), "AAA", "ticker", price, None, None, 1.0, 1.0, 1e6, 1, 0, "{}")
    rows = [tick(0, 1, 10.0), tick(3, 5, 30.0), tick(2, 5, 20.0), tick(1, 5, 40.0)]
    for given in (rows, rows[::-1]):
        got = score_live(live_tick_features(spark.createDataFrame(given, SCHEMA)), model).collect()
        assert max(got, key=lambda r: r.ts).midprice == 30.0
