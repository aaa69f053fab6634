"""The bar featurizer against a sequential pandas version and hand-built cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

import brute
from conftest import data_dir
from pyspark.sql import functions as F
from tickflow.operators import bars
from tickflow.operators.features import FeatureConfig, build_features
from tickflow.operators.ticks import coerce_ticks
from tickflow.sources.schemas import FEATURE_COLUMNS, TICK


def _ticks(spark, rows):
    """Tick rows from (event_ts, price, bid, ask) tuples of one product (made up for the test)."""
    full = [
        (ts, ts, pid, "ticker", price, bid, ask, 1.0, 1.2, 10.0, i + 1, 0, "")
        for i, (ts, pid, price, bid, ask) in enumerate(rows)
    ]
    return spark.createDataFrame(full, TICK)


def _features(spark, rows, cfg=FeatureConfig(chunk_bars=400)):
    return build_features(coerce_ticks(_ticks(spark, rows)), cfg).orderBy("product_id", "window_end_ts").toPandas()


def _compare(got: pd.DataFrame, exp: pd.DataFrame):
    got = got.copy()
    got["window_end_ts"] = pd.to_datetime(got["window_end_ts"]).dt.tz_localize("UTC")
    m = exp.merge(got, on=["product_id", "window_end_ts"], how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in FEATURE_COLUMNS[2:]:
        a, b = m[c + "_e"], m[c + "_g"]
        if c == "source":
            assert (a == b).all()
            continue
        a, b = a.astype(float), b.astype(float)
        assert (a.isna() == b.isna()).all(), c
        # pandas' rolling std leaves ~1e-12 residue where the exact value is 0.
        ok = (a - b).abs() <= np.maximum(1e-9 * np.maximum(a.abs(), b.abs()), 1e-11)
        assert ok[a.notna()].all(), (c, m.loc[~ok & a.notna(), ["product_id", "window_end_ts", c + "_e", c + "_g"]].head())


@pytest.mark.parametrize("root", ["sf0.001", "odd"])
def test_matches_sequential_featurizer(spark, root):
    folder = data_dir(root)
    from tickflow.plans.features import ticks

    got = build_features(ticks(spark, folder), FeatureConfig(chunk_bars=900)).toPandas()
    exp = brute.features(pd.read_parquet(f"{folder}/ticks.parquet"))
    _compare(got, exp)


def test_long_chunks_stay_finite(spark):
    from tickflow.operators.features import grid_spec

    spec = grid_spec(FeatureConfig(chunk_bars=10**6), ahead=1)
    assert spec.chunk_bars + spec.back + spec.ahead <= 4900


def test_chunking_does_not_change_results(spark):
    folder = data_dir("sf0.001")
    from tickflow.plans.features import ticks

    a = build_features(ticks(spark, folder), FeatureConfig(chunk_bars=400)).toPandas()
    b = build_features(ticks(spark, folder), FeatureConfig(chunk_bars=3600)).toPandas()
    b["window_end_ts"] = pd.to_datetime(b["window_end_ts"]).dt.tz_localize("UTC")
    # Running sums restart at chunk edges, so values may differ in the last digits only.
    _compare(a, b)


@pytest.mark.parametrize("chunk_bars", [70, 200, 3600])
def test_average_outlives_long_gaps_without_returns(spark, chunk_bars):
    """Quotes of zero, made up for the test, leave hundreds of bars without a return."""
    rng = np.random.default_rng(3)
    rows = []
    for s in range(900):
        quote = 0.0 if 130 <= s < 620 or s % 7 == 3 or s > 800 else float(100 + rng.normal())
        rows.append((f"2026-03-31T10:{s // 60:02d}:{s % 60:02d}Z", "X-USD", 1.0, quote, quote))
    ticks = _ticks(spark, rows)
    got = build_features(coerce_ticks(ticks), FeatureConfig(chunk_bars=chunk_bars)).toPandas()
    assert got["ewma_abs_return"].notna().sum() > 890
    _compare(got, brute.features(ticks.toPandas()))


def test_three_ticks(spark):
    rows = [
        ("2026-03-31T10:00:00Z", "BTC-USD", 100.0, 99.9, 100.1),
        ("2026-03-31T10:00:01Z", "BTC-USD", 100.5, 100.4, 100.6),
        ("2026-03-31T10:00:02Z", "BTC-USD", 100.1, 100.0, 100.2),
    ]
    f = _features(spark, rows)
    assert list(f.columns) == FEATURE_COLUMNS
    assert f["midprice"].tolist() == pytest.approx([100.0, 100.5, 100.1])
    assert math.isnan(f["return_1s"][0])
    assert f["return_1s"][1:].tolist() == pytest.approx([0.004987542, -0.003988041], rel=1e-6)
    assert f["spread_bps"].tolist() == pytest.approx([20.0, 19.900498, 19.980020], rel=1e-6)
    assert f["tick_count_5s"].tolist() == [1, 2, 3]
    assert f["label"].tolist() == [0, 0, 0]
    for c in ["realized_vol_15s", "price_range_15s", "ewma_abs_return", "sigma_future_60s"]:
        assert f[c].isna().all()


def test_gap_is_filled(spark):
    rows = [("2026-03-31T10:00:00Z", "X-USD", 10.0, 9.9, 10.1), ("2026-03-31T10:00:04Z", "X-USD", 11.0, 10.9, 11.1)]
    f = _features(spark, rows)
    assert len(f) == 5
    assert f["tick_count_5s"].tolist() == [1, 1, 1, 1, 2]
    assert f["return_1s"][1:4].tolist() == [0.0, 0.0, 0.0]
    assert f["midprice"][1:4].tolist() == [10.0, 10.0, 10.0]


def test_last_non_null_chosen_per_column(spark):
    rows = [
        ("2026-03-31T10:00:00.100Z", "X-USD", 10.0, 9.9, 10.1),
        ("2026-03-31T10:00:00.900Z", "X-USD", None, None, 10.3),
    ]
    f = _features(spark, rows)
    assert f["tick_count_5s"].tolist() == [1]
    assert f["midprice"][0] == pytest.approx((9.9 + 10.3) / 2)


def test_one_quote_side_is_the_mid(spark):
    f = _features(spark, [("2026-03-31T10:00:00Z", "X-USD", 10.5, 9.9, None)])
    assert f["midprice"][0] == pytest.approx(9.9)
    assert math.isnan(f["spread_bps"][0])


def test_constant_price_labels_from_bar_19(spark):
    rows = [(f"2026-03-31T10:00:{s:02d}Z", "X-USD", 10.0, 9.9, 10.1) for s in range(30)]
    f = _features(spark, rows)
    assert f["label"].tolist() == [0] * 19 + [1] * 11


def test_warm_up_positions(spark):
    rng = np.random.default_rng(7)
    price = 100 * np.exp(np.cumsum(rng.normal(0, 1e-3, 40)))
    rows = [(f"2026-03-31T10:00:{s:02d}Z", "X-USD", float(p), float(p) - 0.01, float(p) + 0.01) for s, p in enumerate(price)]
    f = _features(spark, rows)
    first = {c: int(f[c].first_valid_index()) for c in ["return_1s", "ewma_abs_return", "price_range_15s", "realized_vol_15s", "sigma_future_60s"]}
    assert first == {"return_1s": 1, "ewma_abs_return": 3, "price_range_15s": 4, "realized_vol_15s": 5, "sigma_future_60s": 19}


def test_empty_input_gives_sixteen_columns(spark):
    f = build_features(coerce_ticks(spark.createDataFrame([], TICK)))
    assert f.columns == FEATURE_COLUMNS
    assert f.count() == 0


def test_unparsable_event_time_fails(spark):
    bad = _ticks(spark, [("not a time", "X-USD", 1.0, 1.0, 1.0)])
    with pytest.raises(Exception, match="unparsable"):
        build_features(coerce_ticks(bad)).collect()


def test_generated_bars_are_not_shuffled(spark):
    sparse = spark.createDataFrame([("A-USD", 5, 1.0, 1.0, 1.0, 1), ("A-USD", 900, 2.0, 2.0, 2.0, 1)], "product_id string, bar long, last_price double, last_bid double, last_ask double, tick_count long")
    dense = bars.chunked_dense_bars(sparse, bars.GridSpec(chunk_bars=300, back=100))
    plan = dense.withColumn("before", F.lag("price").over(bars.chunk_window()))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate explode(sequence(")]
    assert dense.filter("home").count() == 896
