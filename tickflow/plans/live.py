"""Live dashboard jobs over raw ticks: per-second features and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.live import live_tick_features as _live, score_live
from tickflow.plans.models import trained_logistic
from tickflow.sources.ticks import read_tick_table


def live_tick_features(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's sliding per-second features from the archived ticks."""
    return _live(read_tick_table(spark, root))


def live_tick_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Live per-second features scored with the logistic model trained on bars."""
    return score_live(_live(read_tick_table(spark, root)), trained_logistic(spark, root))
