"""Quality and drift jobs: train-period (reference) against test-period (current) features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import parse_utc
from tickflow.operators import drift as D
from tickflow.operators import evaluation as E
from tickflow.operators import modeling as M
from tickflow.plans import models as PM
from tickflow.sources.tables import read_table, spike_predictions


def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """The model frame split by time; the stored time text is kept for the
    categorical view of window_end_ts."""
    raw = read_table(spark, root, "bar_features")
    feats = raw.withColumn("window_end_text", F.col("window_end_ts")).withColumn(
        "window_end_ts", parse_utc("window_end_ts", "window_end_ts")
    )
    return M.time_split(M.model_frame(feats, keep=("window_end_text",)))


def datasets(spark: SparkSession, root: str) -> DataFrame:
    """Reference (train) and current (test) rows of the model frame."""
    return D.drift_datasets(split_rows(spark, root))


def dataset_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, missing cells and column kinds of both datasets."""
    return D.dataset_quality(datasets(spark, root))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and column profile statistics."""
    return D.column_profile(datasets(spark, root))


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlations of numeric columns within each dataset."""
    return D.feature_correlations(datasets(spark, root))


def wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    """Normed Wasserstein drift of every numeric column."""
    return D.wasserstein_drift(datasets(spark, root))


def jensen_shannon_drift(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon drift of every categorical column."""
    return D.jensen_shannon_drift(datasets(spark, root))


def _per_column(ds: DataFrame) -> DataFrame:
    return D.wasserstein_drift(ds).unionByName(D.jensen_shannon_drift(ds))


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    """Dataset-level drift: ranking, drifted share and verdict."""
    ds = datasets(spark, root)
    return D.dataset_drift(_per_column(ds))


def rolling_drift(spark: SparkSession, root: str) -> DataFrame:
    """When drift set in: every ten minutes after the training period against the training rows."""
    return D.rolling_drift(split_rows(spark, root))


def retrain_triggers(spark: SparkSession, root: str, reference_f1: float = PM.SHIPPED_LOGISTIC_F1) -> DataFrame:
    """Whether to retrain: label drift, volatility drift or an F1 drop."""
    ds = datasets(spark, root)
    js = D.jensen_shannon_drift(ds).where(F.col("column") == "label").select(F.col("score").alias("label_distance"))
    ws = D.wasserstein_drift(ds).where(F.col("column").isin("realized_vol_15s", "realized_vol_60s")).agg(
        F.max("score").alias("max_vol_drift")
    )
    f1 = E.evaluate_scores(E.long_scores(spike_predictions(spark, root)), PM.STORED_THRESHOLDS).where(
        F.col("model") == "logistic"
    ).select(((F.lit(reference_f1) - F.col("f1")) * 100.0).alias("f1_drop_pp"))
    d = js.crossJoin(ws).crossJoin(f1)
    reasons = D.retrain_triggers(F.col("label_distance"), F.col("max_vol_drift"), F.col("f1_drop_pp"))
    return d.select("label_distance", "max_vol_drift", "f1_drop_pp", reasons.alias("reasons")).withColumn(
        "retrain", F.size("reasons") > 0
    )


def drift_report(spark: SparkSession, root: str) -> DataFrame:
    """One report row per dataset column: profile of both datasets, the drift
    method, score and verdict, and the dataset-level verdict on every row."""
    ds = datasets(spark, root)
    prof = D.column_profile(ds)
    ref = prof.where(F.col("dataset") == "reference").select(
        "column", *[F.col(c).alias(f"reference_{c}") for c in ("count", "missing_share", "distinct", "most_common", "mean", "std")]
    )
    cur = prof.where(F.col("dataset") == "current").select(
        "column", *[F.col(c).alias(f"current_{c}") for c in ("count", "missing_share", "distinct", "most_common", "mean", "std")]
    )
    per = D.wasserstein_drift(ds).withColumn("method", F.lit("wasserstein")).unionByName(
        D.jensen_shannon_drift(ds).withColumn("method", F.lit("jensen_shannon"))
    )
    overall = D.dataset_drift(per.drop("method")).select("drifted_share", "dataset_drift")
    return per.join(ref, "column", "left").join(cur, "column", "left").crossJoin(overall)
