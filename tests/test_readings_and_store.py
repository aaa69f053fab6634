"""Null gauge readings, and replacing a stored feature table, on rows made by hand."""

from __future__ import annotations

from datetime import datetime

from tickflow.operators import ordering
from tickflow.operators.evaluation import evaluate_scores
from tickflow.operators.ordering import in_ranges, positions, running_totals
from tickflow.operators.service import replay_freshness
from tickflow.sources.schemas import FEATURES
from tickflow.sources.store import read_feature_store, write_feature_store
from pyspark.sql import functions as F


def test_null_latest_reading_gives_null_progress(spark):
    gauges = spark.createDataFrame([(datetime(2026, 5, 4, 0, 0, 10), "a", None, 20), (datetime(2026, 5, 4, 0, 0, 10), "b", 40, 20)], "ts timestamp, instance string, replay_rows long, replay_cursor long")
    got = {r.instance: (r.progress, r.backlog) for r in replay_freshness(gauges).collect()}
    assert got == {"a": (None, None), "b": (0.5, 20)}


def test_store_is_replaced_whole_or_by_date(spark, tmp_path):
    path = str(tmp_path / "store")

    def rows(*days):
        values = [tuple(datetime(2026, 5, d) if f.name == "window_end_ts" else "P" if f.name == "product_id" else None for f in FEATURES.fields) for d in days]
        return spark.createDataFrame(values, FEATURES)

    write_feature_store(rows(4, 5), path)
    write_feature_store(rows(5, 5), path, keep_other_dates=True)
    assert read_feature_store(spark, path).count() == 3
    write_feature_store(rows(6), path)
    assert read_feature_store(spark, path).count() == 1
    write_feature_store(rows(), path)
    assert read_feature_store(spark, path).count() == 0


def test_one_extreme_value_leaves_ranges_even(spark):
    values = spark.range(10_000).select(F.when(F.col("id") == 0, 1e12).otherwise(F.col("id").cast("double")).alias("x"))
    sizes = [r["count"] for r in in_ranges(values, ["x"], 40).groupBy("_range").count().collect()]
    assert len(sizes) > 240 and max(sizes) < 200


def test_more_rows_make_more_ranges(spark):
    ranges = [in_ranges(spark.range(n), ["id"], 100).select("_range").distinct().count() for n in (50, 1_000, 4_000)]
    assert ranges[0] == 1 and ranges[1] > 8 and ranges[2] > 35


def test_positions_and_totals_cross_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering.in_ranges, "__defaults__", (50,))
    rows = spark.range(1_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 37 % 500).alias("x"), F.col("id").alias("y"))
    plain = rows.toPandas().sort_values(["g", "x", "y"])
    want = {(r.g, r.x, r.y): (p, n, t) for r, p, n, t in zip(plain.itertuples(), plain.groupby("g").cumcount(), plain.groupby("g").x.transform("size"), plain.groupby("g").y.cumsum())}
    got = running_totals(positions(rows, ["x", "y"], ["g"]), ["g"], ["x", "y"], {"total": F.col("y")}).collect()
    assert {(r.g, r.x, r.y): (r.pos, r.pos_count, r.total) for r in got} == want


def test_model_without_scores_has_zero_rows(spark):
    scores = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.1)], "model string, label int, score double")
    got = {r.model: (r.rows, r.f1) for r in evaluate_scores(scores, {"a": 0.5, "b": 0.5}).collect()}
    assert got == {"a": (2, 1.0), "b": (0, 0.0)}
