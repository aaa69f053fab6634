"""Capture files, the store by date, and models trained on several windows."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickflow.operators import modeling as M
from tickflow.plans import features as feature_jobs
from tickflow.plans import models
from tickflow.sources.schemas import BAR_FEATURES_STORED, FEATURE_COLUMNS, MODEL_FEATURES
from tickflow.sources.store import replace_date


def record(event: str, product: str, price, sequence=1, **more) -> str:
    return json.dumps({"event_ts": event, "ingest_ts": "2026-05-04T12:00:00Z", "product_id": product, "price": price, "source_sequence": sequence, **more})


def files_of(store, day: str) -> dict[str, float]:
    return {f.name: f.stat().st_mtime_ns for f in (store / f"date={day}").iterdir()}


def test_dates_are_stored_and_replaced_alone(spark, tmp_path):
    store = tmp_path / "store"
    back = feature_jobs.feature_store_roundtrip(spark, data_dir("sf0.001"), str(store))
    assert back.columns == ["event_date", *FEATURE_COLUMNS]
    days = sorted(str(r[0]) for r in back.select("event_date").distinct().collect())
    assert len(days) > 1 and back.filter(F.col("event_date") != F.to_date("window_end_ts")).count() == 0
    kept = {r.source: r for r in back.filter(F.col("event_date") == days[-1]).groupBy("source").agg(F.min("tick_count_60s").alias("low")).collect()}
    assert set(kept) == {"live"} and kept["live"].low > 0
    before = files_of(store, days[0])
    features = back.drop("event_date")
    replace_date(features.limit(0), str(store), date.fromisoformat(days[-1]))
    assert files_of(store, days[0]) == before
    left = spark.read.parquet(str(store))
    assert sorted(str(r[0]) for r in left.select("date").distinct().collect()) == days[:-1]


def stored_features(spark, folder: str, n: int = 600) -> None:
    """Bars of one product whose label follows the volatility, more loosely as time goes on."""
    rng, rows = np.random.default_rng(4), []
    for i in range(n):
        x = rng.normal(size=len(MODEL_FEATURES))
        values = dict(zip(MODEL_FEATURES, x.tolist())) | {"window_end_ts": (datetime(2026, 5, 4) + timedelta(seconds=i)).isoformat() + "Z", "product_id": "A", "midprice": 1.0, "sigma_future_60s": 0.1, "label": int(x[6] + rng.normal() * i / n > 0.3), "source": "replay"}
        rows.append(tuple(values[f.name] for f in BAR_FEATURES_STORED))
    spark.createDataFrame(rows, BAR_FEATURES_STORED).write.parquet(os.path.join(folder, "bar_features.parquet"))


def test_each_fold_equals_training_on_it_alone(spark, tmp_path):
    stored_features(spark, str(tmp_path))
    got = {(r.fold, r.model): r for r in models.rolling_window_cv(spark, str(tmp_path)).collect()}
    assert len(got) == 12
    frame = M.in_time_order(models.model_frame(spark, str(tmp_path)))
    for fold in (0, 5):
        block = F.floor(F.col("pos") / 60)
        part = frame.filter(block.between(fold, fold + 4)).withColumn("split", F.when(block < fold + 3, "train").when(block == fold + 3, "validation").otherwise("test"))
        for want in models.train_on_split(part, str(tmp_path / f"fold{fold}")).collect():
            r = got[fold, want.model]
            assert (r.rows_train, r.rows_validation, r.rows_test) == (180, 60, 60)
            assert [r.threshold, r.pr_auc, r.f1, r.positive_rate] == pytest.approx([want.threshold, want.pr_auc, want.f1, want.positive_rate], rel=1e-5)


def test_fold_without_a_label_has_no_metrics(spark, tmp_path):
    stored_features(spark, str(tmp_path / "all"), 100)
    rows = spark.read.parquet(str(tmp_path / "all" / "bar_features.parquet")).withColumn("label", F.when(F.col("window_end_ts") < "2026-05-04T00:00:50", 0).otherwise(F.col("label")).cast("long"))
    rows.write.parquet(str(tmp_path / "some" / "bar_features.parquet"))
    got = models.rolling_window_cv(spark, str(tmp_path / "some")).collect()
    assert [r.pr_auc is None for r in got if r.fold == 0] == [True, True] and got[0].rows_train == 30


def test_fit_that_has_not_converged_fails(spark, tmp_path):
    stored_features(spark, str(tmp_path), 200)
    with pytest.raises(RuntimeError, match="not converged"):
        M.fit_logistic(models.model_frame(spark, str(tmp_path)), max_iter=2)


def test_forecast_trains_on_a_target_ahead(spark, tmp_path):
    result = {r.model: r for r in models.train_forecast_from_ticks(spark, data_dir("sf0.01"), str(tmp_path)).collect()}
    features = feature_jobs.read_feature_store(spark, str(tmp_path / "features"))
    targets = feature_jobs.forward_volatility_target(spark, data_dir("sf0.01"))
    joined = features.join(targets, ["product_id", "window_end_ts"])
    assert joined.filter(~F.col("sigma_future_60s").eqNullSafe(F.col("sigma_forward_60s"))).count() == 0
    shares = joined.agg(F.expr("percentile(sigma_forward_60s, 0.75)").alias("tau")).first()
    assert joined.filter((F.col("sigma_forward_60s") >= shares.tau - 1e-12) != (F.col("label") == 1)).count() == 0
    usable = M.model_frame(features.filter("sigma_future_60s is not null")).count()
    assert sum(result["baseline"][f"rows_{p}"] for p in ("train", "validation", "test")) == usable
    assert models.load_bundle(spark, str(tmp_path / "model")).threshold == result["logistic"].threshold
