"""What features add to a model, against models fitted one by one."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tickflow.operators import evaluation as E
from tickflow.operators import modeling as M
from tickflow.plans import models
from tickflow.sources.schemas import MODEL_FEATURES


def test_each_model_uses_only_its_features(spark):
    random = np.random.default_rng(5)
    x = random.normal(size=(600, len(MODEL_FEATURES)))
    x[:, 2] = 0.1  # a constant feature
    label = (x[:, 0] + 0.5 * x[:, 1] + random.normal(size=600) > 0.8).astype(int)
    parts = ["train"] * 360 + ["validation"] * 120 + ["test"] * 120
    schema = "split string, label int, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
    split = spark.createDataFrame([(p, int(y), *map(float, v)) for p, y, v in zip(parts, label, x)], schema)
    got = {r.feature: r for r in models.ablate_features(split).collect()}

    def alone(features):
        model = M.fit_logistic(split.filter("split = 'train'"), features)
        scores = split.filter("split = 'test'").select(F.lit("m").alias("model"), model.probability().alias("score"), "label")
        return E.average_precision(E.pr_curve(scores)).first().ap

    first, constant = got[MODEL_FEATURES[0]], got[MODEL_FEATURES[2]]
    assert first.pr_auc_without == pytest.approx(alone(MODEL_FEATURES[1:2] + MODEL_FEATURES[3:]), rel=1e-6)
    assert first.pr_auc_alone == pytest.approx(alone(MODEL_FEATURES[:1]), rel=1e-6)
    assert first.pr_auc_without < first.pr_auc_all
    assert constant.pr_auc_without == constant.pr_auc_all
    assert constant.pr_auc_alone == pytest.approx(label[480:].mean())


def test_subsets_are_fitted_on_rows_read_once(spark):
    random = np.random.default_rng(6)
    x = random.normal(size=(400, 3))
    label = (x[:, 0] - x[:, 1] + random.normal(size=400) > 0.5).astype(int)
    rows = spark.createDataFrame([(int(y), *map(float, v)) for y, v in zip(label, x)], "label int, a double, b double, c double").coalesce(1)
    subsets = {"all": "abc", "two": "ab", "one": "c"}
    fitted = M.fit_logistic_subsets(rows, subsets, list("abc"))
    for name, own in subsets.items():
        expected = M.fit_logistic(rows, list(own))
        weights = dict(zip("abc", fitted[name].weights))
        assert [weights.pop(f) for f in own] == pytest.approx(expected.weights, rel=1e-6)
        assert set(weights.values()) <= {0.0}
        assert fitted[name].intercept == pytest.approx(expected.intercept, rel=1e-6)


def test_forecast_from_ticks(spark):
    got = models.feature_ablation(spark, data_dir("sf0.01")).collect()
    assert [r.feature for r in got] == list(MODEL_FEATURES)
    assert len({r.pr_auc_all for r in got}) == 1
    assert all(0 < v <= 1 for r in got for v in r[1:])
