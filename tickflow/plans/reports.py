"""Report jobs over the stored feature table, stored predictions and run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import calibration, episodes, parity
from tickflow.operators import reports as R
from tickflow.sources.tables import bar_features, read_table, spike_predictions


def attached(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with their stored predictions attached."""
    return R.attach_predictions(bar_features(spark, root), spike_predictions(spark, root))


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Row count and spike-label rate per product."""
    return R.label_balance(bar_features(spark, root))


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows, label rate, first and last bar time of the feature table."""
    return R.dataset_overview(bar_features(spark, root))


def price_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last mid price per product and the percent change."""
    return R.price_summary(bar_features(spark, root))


def tau_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Pooled spike thresholds at 0.80-0.95 and the share of rows at or above each."""
    return R.tau_sweep(bar_features(spark, root))


def target_histogram(spark: SparkSession, root: str) -> DataFrame:
    """40-bin equal-width histogram of the volatility target."""
    return R.target_histogram(bar_features(spark, root))


def box_stats_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the EWMA absolute return per label."""
    return R.box_stats_by_label(bar_features(spark, root))


def target_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the 60-bar volatility with the stored target."""
    return R.target_persistence(bar_features(spark, root))


def feature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, label rate and pooled 0.90 target quantile."""
    return R.feature_summary(bar_features(spark, root))


def attach_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with predictions attached and the dashboard spike flag."""
    return attached(spark, root)


def prediction_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted label with a baseline fallback and whether it matches."""
    return R.prediction_outcomes(spike_predictions(spark, root))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The 120 newest stored predictions."""
    return R.recent_predictions(spike_predictions(spark, root))


def recent_volatility(spark: SparkSession, root: str) -> DataFrame:
    """The 120 newest feature rows with volatility and target."""
    return R.recent_volatility(bar_features(spark, root))


def feature_distribution(spark: SparkSession, root: str) -> DataFrame:
    """The 400 earliest complete rows for distribution plots."""
    return R.feature_distribution(attached(spark, root))


def recent_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Newest predicted spikes, six per product, twelve in all."""
    return R.recent_spikes(attached(spark, root)).drop("source")


def spike_radar(spark: SparkSession, root: str) -> DataFrame:
    """Recent spikes dealt round-robin over products."""
    return R.spike_radar(R.recent_spikes(attached(spark, root)))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    """Per product, the time-ordered chart series."""
    return R.chart_series(attached(spark, root))


def downsample_series(spark: SparkSession, root: str) -> DataFrame:
    """Each product's series thinned to about 400 points."""
    return R.downsample_series(bar_features(spark, root))


def sample_features(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Repeatable sample of complete feature rows."""
    cols = ["window_end_ts", "product_id", "realized_vol_60s", "ewma_abs_return", "spread_bps", "sigma_future_60s", "label", "source"]
    return R.sample_features(bar_features(spark, root), cols, n, seed)


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """The eight newest training runs."""
    return R.recent_runs(read_table(spark, root, "model_runs"), read_table(spark, root, "experiments"), read_table(spark, root, "run_params"))


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all, finished and failed runs."""
    return R.run_status_summary(read_table(spark, root, "model_runs"))


def export_dashboard_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Assemble the dashboard snapshot document and write it as JSON.

    One row whose columns are the snapshot sections: dataset overview, price
    summary, turbulence outlook and price scenario (maps keyed by product),
    recent volatility, feature distribution, recent spikes, chart series
    (thinned to about 400 points per product), recent predictions, run
    history and model metrics. Non-finite numbers are written as null.
    """
    from tickflow.operators import outlook as O
    from tickflow.plans.models import compare_models
    from tickflow.sources.tables import scratch_dir

    feats = bar_features(spark, root)
    preds = spike_predictions(spark, root)
    att = R.attach_predictions(feats, preds)

    def one_row(df: DataFrame, name: str) -> DataFrame:
        return R.finite_numbers(df).agg(F.collect_list(F.struct(*[F.col(c) for c in df.columns])).alias(name))

    def by_product(df: DataFrame, name: str) -> DataFrame:
        rest = [c for c in df.columns if c != "product_id"]
        return R.finite_numbers(df).agg(F.map_from_entries(F.collect_list(F.struct(F.col("product_id"), F.struct(*rest)))).alias(name))

    chart = ("sigma_future_60s", "predicted_spike", "logistic_probability")
    thin = R.downsample_series(att, extra=chart).drop("source")
    sections = [
        R.finite_numbers(R.dataset_overview(feats)).select(F.struct("*").alias("overview")),
        by_product(R.price_summary(feats), "price_summary"),
        by_product(O.turbulence_outlook(att), "probability_outlook"),
        by_product(O.price_scenario(att), "price_scenario"),
        one_row(R.recent_volatility(feats), "recent_volatility"),
        one_row(R.feature_distribution(att), "feature_distribution"),
        one_row(R.recent_spikes(att).drop("source"), "recent_spikes"),
        one_row(thin, "chart_series"),
        one_row(R.recent_predictions(preds, 120), "recent_predictions"),
        one_row(recent_runs(spark, root), "recent_runs"),
        run_status_summary(spark, root).select(F.struct("*").alias("run_summary")),
        one_row(compare_models(spark, root), "model_metrics"),
    ]
    doc = sections[0]
    for s in sections[1:]:
        doc = doc.crossJoin(s)
    path = out or scratch_dir(spark, "dashboard-snapshot")
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(doc.schema).json(path)


def spike_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Volatile periods and alarms as episodes: what was caught, how late, and what was false."""
    return episodes.spike_episodes(prediction_outcomes(spark, root))


def calibrate_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """True spike odds for each score of the classifier."""
    return calibration.calibrate_probabilities(spike_predictions(spark, root))


def replay_live_parity(spark: SparkSession, root: str) -> DataFrame:
    """Where features stored live part from those replayed for the same bars."""
    return parity.replay_live_parity(bar_features(spark, root))
