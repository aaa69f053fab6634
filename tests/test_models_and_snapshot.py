"""Model fits, variant scores, samples and the dashboard snapshot, on rows made by hand."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.operators.reports import finite_numbers, sample_features
from tickflow.plans import models, reports
from tickflow.sources.schemas import BAR_FEATURES_STORED, FEATURES, MODEL_FEATURES
from conftest import data_dir


def feature_rows(spark, n, sign=1):
    """Bars with random features, made up for the test; the label follows the first feature times ``sign``."""
    random = np.random.default_rng(5)
    rows = []
    for i in range(n):
        row = {f.name: float(random.normal()) if f.dataType.typeName() == "double" else int(random.integers(9)) for f in FEATURES.fields}
        row |= {"window_end_ts": datetime(2026, 5, 4) + timedelta(seconds=i), "product_id": "P", "source": "test"}
        row["label"] = int(sign * row[MODEL_FEATURES[0]] + random.normal() / 2 > 0)
        rows.append(tuple(row[f.name] for f in FEATURES.fields))
    return spark.createDataFrame(rows, FEATURES)


def test_changed_table_gives_a_new_model_at_the_minimum(spark, tmp_path):
    first = {}
    for sign in (1, -1):
        stored = feature_rows(spark, 400, sign).withColumn("window_end_ts", F.date_format("window_end_ts", "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        stored.select(*[F.col(f.name).cast(f.dataType) for f in BAR_FEATURES_STORED.fields]).write.mode("overwrite").parquet(str(tmp_path / "bar_features.parquet"))
        first[sign] = {r.term: r.coefficient for r in models.fit_logistic(spark, str(tmp_path)).collect()}
    assert first[1][MODEL_FEATURES[0]] > 1 and first[-1][MODEL_FEATURES[0]] < -1

    # The gradient of the penalised, class-weighted loss vanishes at the fitted point.
    train = models._split(spark, str(tmp_path)).where("split = 'train'").toPandas()
    x = train[MODEL_FEATURES].to_numpy(float)
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0), np.ones(len(x))])
    y = train["label"].to_numpy(int)
    weight = len(y) / (2 * np.bincount(y)[y])
    w = np.array([first[-1][t] for t in [*MODEL_FEATURES, "intercept"]])
    gradient = w + x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - y))
    assert np.abs(gradient).max() < 1e-3
    assert not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def test_baseline_variant_scores_by_hand(spark):
    rows = feature_rows(spark, 3).toPandas()
    rows["realized_vol_60s"] = [5.489e-05, 5.489e-05 + 3.343e-05, math.inf]
    rows = spark.createDataFrame(rows, FEATURES)
    got = sorted(r.score for r in models.score_variant_frame(rows, " Baseline ").collect())
    assert got == [0.5, 0.7311]  # sigmoid of 0 and 1; the row with infinity is left out
    with pytest.raises(ValueError):
        models.score_variant_frame(rows, "other")


def test_sample_is_repeatable_and_complete(spark):
    rows = feature_rows(spark, 50)
    pick = lambda df, seed: sorted(r.window_end_ts for r in sample_features(df, ["window_end_ts"], 20, seed).collect())
    assert pick(rows, 1) == pick(rows.repartition(7), 1) != pick(rows, 2)
    assert len(set(pick(rows, 1))) == 20


def test_snapshot_has_no_infinite_numbers(spark, tmp_path):
    odd = spark.createDataFrame([(1.5, "a"), (math.nan, "b"), (math.inf, "c")], "x double, y string")
    assert [r.x for r in finite_numbers(odd).collect()] == [1.5, None, None]
    reports.export_dashboard_snapshot(spark, data_dir("sf0.001"), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in Path(tmp_path / "out").glob("*.json"))
    point = json.loads(text)["chart_series"][0]
    assert {"sigma_future_60s", "predicted_spike", "logistic_probability"} <= set(point)
    assert '"NaN"' not in text and 'Infinity"' not in text
