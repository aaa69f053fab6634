"""Jobs that clean, split, fit, score and evaluate spike classifiers over the
stored feature table and the stored predictions."""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import round_half_away, sigmoid
from tickflow.operators import evaluation as E
from tickflow.operators import modeling as M
from tickflow.operators.features import unlabeled_features, volatility_targets
from tickflow.operators.quantiles import quantile_columns
from tickflow.operators.ticks import coerce_ticks
from tickflow.sources.schemas import FEATURE_COLUMNS, MODEL_FEATURES
from tickflow.sources.store import read_feature_store, read_predictions_csv, write_feature_store, write_predictions_csv
from tickflow.sources.tables import bar_features, scratch_dir, spike_predictions, stored
from tickflow.sources.ticks import read_tick_table

# Parameters of the shipped z-score baseline: train mean and std of realized_vol_60s,
# and its best-F1 threshold in z units.
SHIPPED_BASELINE_MEAN = 5.489e-05
SHIPPED_BASELINE_STD = 3.343e-05
SHIPPED_BASELINE_Z_THRESHOLD = 0.6129
# Shipped logistic decision threshold and its test F1 at training time.
SHIPPED_LOGISTIC_THRESHOLD = 0.4507
SHIPPED_LOGISTIC_F1 = 0.8397

SPLIT_COLUMNS = ["window_end_ts", "product_id", "source", "realized_vol_60s", "sigma_future_60s", "label", "split"]


def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Stored features cleaned for modelling."""
    return M.model_frame(bar_features(spark, root))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return M.time_split(model_frame(spark, root))


def time_split(spark: SparkSession, root: str) -> DataFrame:
    """Chronological train / validation / test split by global row position."""
    return _split(spark, root).select(*SPLIT_COLUMNS)


def split_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Label counts per split and whether each split holds both classes."""
    return M.split_class_counts(_split(spark, root))


def _fit_baseline(split: DataFrame) -> DataFrame:
    """One row: train mean and std, and the best-F1 z threshold on validation."""
    stats = M.baseline_stats(split.where(F.col("split") == "train"))
    val = split.where(F.col("split") == "validation").crossJoin(F.broadcast(stats))
    scores = val.select(
        F.lit("baseline").alias("model"), ((F.col("realized_vol_60s") - F.col("mean")) / F.col("std")).alias("score"), "label"
    ).where(F.col("score").isNotNull())
    best = E.best_f1_threshold(E.pr_curve(scores, round_to=None), ["baseline"], {"baseline": 0.0})
    return stats.crossJoin(best.select("threshold"))


def fit_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Fit the z-score baseline on train and choose its threshold on validation."""
    return _fit_baseline(_split(spark, root)).select("mean", "std", "threshold")


def baseline_probability(spark: SparkSession, root: str, mean: float = SHIPPED_BASELINE_MEAN, std: float = SHIPPED_BASELINE_STD) -> DataFrame:
    """z-score and sigmoid probability of every model-frame row."""
    std = std if std else 1e-8
    z = M.baseline_z(None, mean, std)
    return model_frame(spark, root).select("window_end_ts", "product_id", z.alias("z"), M.baseline_probability(z).alias("probability"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Train means and population stds (1 when 0) of the ten model features."""
    return M.standardize_stats(_split(spark, root).where(F.col("split") == "train"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the train split."""
    return M.class_weights(_split(spark, root).where(F.col("split") == "train"))


def _fit_logistic(split: DataFrame) -> M.LogisticModel:
    """The model of a split frame's train rows, with the best-F1 threshold of its validation rows."""
    counts = M.require_both_classes(split)
    model = M.fit_logistic(split.where(F.col("split") == "train"))
    val = split.where(F.col("split") == "validation").select(
        F.lit("logistic").alias("model"), model.probability().alias("score"), "label"
    )
    best = E.best_f1_threshold(E.pr_curve(val, round_to=None), ["logistic"], {"logistic": 0.5}).first()
    model.threshold = float(best["threshold"])
    model.metadata = {f"rows_{part}": sum(counts[part]) for part in ("train", "validation", "test")}
    return model


def trained_logistic(spark: SparkSession, root: str) -> M.LogisticModel:
    """The logistic model fitted on the stored features as they are now."""
    split = _split(spark, root).persist()
    try:
        return _fit_logistic(split)
    finally:
        split.unpersist()


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the class-weighted L2 logistic model, one row per term."""
    m = trained_logistic(spark, root)
    rows = [(c, float(w)) for c, w in zip(m.features, m.weights)] + [("intercept", float(m.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def save_bundle(spark: SparkSession, model: M.LogisticModel, path: str) -> None:
    """Save the model, threshold and metadata as one JSON record under ``path``."""
    spark.createDataFrame([(json.dumps(model.to_dict()),)], "bundle string").coalesce(1).write.mode("overwrite").text(path)


def load_bundle(spark: SparkSession, path: str) -> M.LogisticModel:
    """Load a model bundle saved by :func:`save_bundle` (one small record)."""
    row = spark.read.text(path).first()
    return M.LogisticModel.from_dict(json.loads(row[0]))


def _scored_test(split: DataFrame, model: M.LogisticModel, mean: float, std: float) -> DataFrame:
    test = split.where(F.col("split") == "test")
    p = model.probability()
    return test.select(
        "window_end_ts",
        "product_id",
        "label",
        M.baseline_z(None, mean, std).alias("baseline_score"),
        p.alias("logistic_probability"),
        F.when(p >= F.lit(model.threshold), 1).otherwise(0).alias("predicted_label"),
    )


def test_predictions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score the test split with both models and write the predictions CSV."""
    path = out or scratch_dir(spark, "test-predictions")
    split = _split(spark, root).persist()
    try:
        base = _fit_baseline(split).first()
        write_predictions_csv(_scored_test(split, _fit_logistic(split), base["mean"], base["std"]), path)
    finally:
        split.unpersist()
    schema = "window_end_ts timestamp, product_id string, label int, baseline_score double, logistic_probability double, predicted_label int"
    return read_predictions_csv(spark, path, schema)


def train_spike_classifiers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train both models, pick thresholds on validation, report test metrics.

    Also writes the test predictions (CSV), the model bundle and a run record
    (run, parameters, metrics) under ``out``.
    """
    return train_on_split(_split(spark, root), out or scratch_dir(spark, "training"))


def train_on_split(split: DataFrame, out: str) -> DataFrame:
    """Both models' test metrics on a frame that :func:`time_split` has split; see above for ``out``."""
    spark, started = split.sparkSession, int(time.time() * 1000)
    split = split.persist()
    try:
        model = _fit_logistic(split)
        base = _fit_baseline(split).first()
        save_bundle(spark, model, f"{out}/model")
        preds = _scored_test(split, model, base["mean"], base["std"]).persist()
        try:
            write_predictions_csv(preds, f"{out}/predictions")
            metrics = E.evaluate_scores(E.long_scores(preds), {"baseline": float(base["threshold"]), "logistic": model.threshold}, round_to=None)
            sizes = [F.lit(n).cast("bigint").alias(name) for name, n in model.metadata.items()]
            metrics = metrics.select("model", "threshold", "pr_auc", "f1", "positive_rate", *sizes)
            result = spark.createDataFrame(metrics.collect(), metrics.schema)  # one row a model
        finally:
            preds.unpersist()
    finally:
        split.unpersist()
    _record_run(spark, out, started, model, base, result)
    return result


def train_forecast_from_ticks(spark: SparkSession, root: str, out: str | None = None, q: float = 0.75) -> DataFrame:
    """Train both models from ticks on the volatility of the next 60 bars, which no feature overlaps.

    The labelled features are stored under ``out`` beside what training writes there.
    """
    out = out or scratch_dir(spark, "forecast")
    return train_on_split(_forecast_split(spark, root, out, q), out)


def _forecast_split(spark: SparkSession, root: str, out: str, q: float = 0.75) -> DataFrame:
    """Split features with the volatility ahead as target; one threshold for all products labels a bar."""
    typed = coerce_ticks(read_tick_table(spark, root))
    targets = volatility_targets(typed).select("product_id", "window_end_ts", F.col("sigma_forward_60s").alias("sigma_future_60s"))
    features = stored(unlabeled_features(typed).drop("sigma_future_60s").join(targets, ["product_id", "window_end_ts"]), "forecast")
    tau = quantile_columns(features, [], "sigma_future_60s", {"tau": q}).select("tau")
    label = (F.col("sigma_future_60s") >= F.col("tau") - 1e-12).cast("int")
    labelled = features.crossJoin(F.broadcast(tau)).select("*", label.alias("label"), F.lit("replay").alias("source"))
    write_feature_store(labelled.select(*FEATURE_COLUMNS), f"{out}/features")
    usable = read_feature_store(spark, f"{out}/features").filter("sigma_future_60s is not null")
    return M.time_split(M.model_frame(usable))


def feature_ablation(spark: SparkSession, root: str) -> DataFrame:
    """What each feature adds to the forecast trained from ticks."""
    return ablate_features(_forecast_split(spark, root, scratch_dir(spark, "ablation")))


def ablate_features(split: DataFrame) -> DataFrame:
    """Average precision on the test rows of logistic models with all features, without each and on each alone.

    All models are fitted together; a feature that a model leaves out has weight zero. Fails if a part of the split lacks a label.
    """
    M.require_both_classes(split)
    fits = {"all": set(MODEL_FEATURES)}
    for f in MODEL_FEATURES:
        fits |= {f"without {f}": set(MODEL_FEATURES) - {f}, f"alone {f}": {f}}
    train = F.col("split") == "train"
    # Less its minimum, a constant feature is exactly zero and has no part in a model.
    low = split.where(train).agg(*[F.min(f).alias(f) for f in MODEL_FEATURES]).first()
    rows = split.select("split", "label", *[(F.col(f) - low[f]).alias(f) for f in MODEL_FEATURES])
    models = M.fit_logistic_subsets(rows.where(train), fits)

    pairs = F.array(*[F.struct(F.lit(name).alias("model"), model.probability().alias("score")) for name, model in models.items()])
    tested = rows.where("split = 'test'").repartition(split.sparkSession.sparkContext.defaultParallelism)
    scores = stored(tested.select("label", F.inline(pairs)), "scores")
    ap = {r.model: r.ap for r in E.average_precision(E.pr_curve(scores)).collect()}  # one row a fit
    result = [(f, ap["all"], ap[f"without {f}"], ap[f"alone {f}"]) for f in MODEL_FEATURES]
    return split.sparkSession.createDataFrame(result, "feature string, pr_auc_all double, pr_auc_without double, pr_auc_alone double")


def rolling_window_cv(spark: SparkSession, root: str, blocks: int = 10, train: int = 3) -> DataFrame:
    """Test metrics of both models, trained anew on a window that rolls through time.

    The rows in time order are cut into ``blocks`` equal blocks. Each fold trains on
    ``train`` of them, validates on the next one and tests on the one after. All folds are
    fitted together. A fold in which a part lacks a label has null metrics.
    """
    frame = M.in_time_order(model_frame(spark, root))
    block = F.floor((blocks * (F.col("pos") + 1) - 1) / F.col("pos_count")).cast("int")
    folds = F.sequence(F.greatest(F.col("_block") - train - 1, F.lit(0)), F.least(F.col("_block"), F.lit(blocks - train - 2)))
    rows = frame.withColumn("_block", block).filter(F.col("_block") - train - 1 <= blocks - train - 2).withColumn("fold", F.explode(folds))
    age = F.col("_block") - F.col("fold")
    rows = stored(rows.select("fold", "label", *MODEL_FEATURES, F.when(age < train, "train").when(age == train, "validation").otherwise("test").alias("split")), "folds")

    parts = ("train", "validation", "test")
    counts = rows.groupBy("fold").agg(*[F.count_if(F.col("split") == p).alias(f"rows_{p}") for p in parts], *[F.count_if((F.col("split") == p) & (F.col("label") == y)).alias(f"{p}_{y}") for p in parts for y in (0, 1)])
    counts = {r.fold: r for r in counts.collect()}  # one row a fold
    whole = [fold for fold, r in counts.items() if all(r[f"{p}_{y}"] for p in parts for y in (0, 1))]
    metrics = {}
    if whole:
        rows = rows.filter(F.col("fold").isin(whole))
        trained = rows.filter("split = 'train'")
        models = M.fit_logistic_groups(trained, "fold")
        stats = {r.fold: r for r in trained.groupBy("fold").agg(F.avg("realized_vol_60s").alias("mean"), F.stddev_samp("realized_vol_60s").alias("std")).collect()}
        score = {"baseline": F.lit(None), "logistic": F.lit(None)}
        for fold in whole:
            z = M.baseline_z(None, stats[fold].mean, stats[fold].std or 1e-8)
            score = {name: F.when(F.col("fold") == fold, s).otherwise(score[name]) for name, s in (("baseline", z), ("logistic", models[fold].probability()))}
        pairs = F.array(*[F.struct(F.concat(F.lit(f"{name} "), F.col("fold").cast("string")).alias("model"), s.cast("double").alias("score")) for name, s in score.items()])
        scores = stored(rows.filter("split <> 'train'").select("split", "label", F.inline(pairs)), "scores")
        names = {f"{name} {fold}": 0.0 for fold in whole for name in score}
        best = E.best_f1_threshold(E.pr_curve(scores.filter("split = 'validation'"), round_to=None), list(names), names)
        thresholds = {r.model: r.threshold for r in best.collect()}
        metrics = {r.model: r for r in E.evaluate_scores(scores.filter("split = 'test'"), thresholds, round_to=None).collect()}
    result = []
    for fold in range(blocks - train - 1):
        for name in ("baseline", "logistic"):
            m, sizes = metrics.get(f"{name} {fold}"), counts.get(fold)
            result.append((fold, name, *((m.threshold, m.pr_auc, m.f1, m.positive_rate) if m else (None,) * 4), *(sizes[f"rows_{p}"] if sizes else 0 for p in parts)))
    return spark.createDataFrame(result, "fold int, model string, threshold double, pr_auc double, f1 double, positive_rate double, rows_train long, rows_validation long, rows_test long")


def _record_run(spark: SparkSession, out: str, started: int, model: M.LogisticModel, base, result: DataFrame) -> None:
    run = uuid.uuid4().hex
    ended = int(time.time() * 1000)
    spark.createDataFrame(
        [(run, 0, "spike-classifiers", "FINISHED", started, ended, "active")],
        "run_uuid string, experiment_id bigint, run_name string, status string, start_time bigint, end_time bigint, lifecycle_stage string",
    ).write.mode("append").parquet(f"{out}/runs")
    params = {
        "model_type": "logistic_regression",
        "C": "1.0",
        "class_weight": "balanced",
        "feature_columns": json.dumps(MODEL_FEATURES),
        "baseline_mean": repr(base["mean"]),
        "baseline_std": repr(base["std"]),
    }
    spark.createDataFrame([(run, k, v) for k, v in params.items()], "run_uuid string, key string, value string").write.mode(
        "append"
    ).parquet(f"{out}/params")
    long = result.select(
        F.lit(run).alias("run_uuid"),
        F.inline(F.array(*[F.struct(F.concat(F.col("model"), F.lit("_" + m)).alias("key"), F.col(m).cast("double").alias("value")) for m in ("threshold", "pr_auc", "f1", "positive_rate")])),
    )
    long.write.mode("append").parquet(f"{out}/metrics")


def batch_score_features(spark: SparkSession, root: str, bundle: str | None = None, out: str | None = None) -> DataFrame:
    """Score the stored features with a saved model bundle and write predictions CSV."""
    if bundle is None:
        bundle = scratch_dir(spark, "model")
        save_bundle(spark, trained_logistic(spark, root), bundle)
    model = load_bundle(spark, bundle)
    frame = model_frame(spark, root)
    p = model.probability()
    preds = frame.select(
        "window_end_ts",
        "product_id",
        "label",
        p.alias("probability"),
        F.when(p >= F.lit(model.threshold), 1).otherwise(0).alias("predicted_label"),
    )
    path = out or scratch_dir(spark, "batch-predictions")
    write_predictions_csv(preds, path)
    schema = "window_end_ts timestamp, product_id string, label int, probability double, predicted_label int"
    return read_predictions_csv(spark, path, schema, rename=False)


def score_variant_frame(features: DataFrame, variant: str, model: M.LogisticModel | None = None,
                        mean: float = SHIPPED_BASELINE_MEAN, std: float = SHIPPED_BASELINE_STD) -> DataFrame:
    """Score rows with the named variant ('ml' or 'baseline'), keeping row keys.

    Rows need all ten features present and finite; the score is rounded to 4
    places, half away from zero. An unknown variant or no usable rows fails.
    """
    name = (variant or "").strip().lower()
    if name not in ("ml", "baseline"):
        raise ValueError(f"unknown model variant {variant!r}; use 'ml' or 'baseline'")
    rows = M.scoring_frame(features)
    if name == "ml":
        if model is None:
            raise ValueError("the 'ml' variant needs a model bundle")
        score = model.probability()
    else:
        z = (F.col("realized_vol_60s") - F.lit(mean)) / F.lit(std)
        score = sigmoid(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), z)))
    return rows.select("window_end_ts", "product_id", F.lit(name).alias("variant"), round_half_away(score, 4).alias("score"))


def _require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def score_variant(spark: SparkSession, root: str, variant: str = "baseline") -> DataFrame:
    """Score the stored features as the scoring service does."""
    model = trained_logistic(spark, root) if variant.strip().lower() == "ml" else None
    out = score_variant_frame(bar_features(spark, root), variant, model)
    return _require_rows(out, "the scored frame")


def replay_slice_frame(frame: DataFrame, minutes: int = 10) -> DataFrame:
    """Model-frame rows in the first ``minutes`` after the earliest bar (strict)."""
    t0 = frame.agg(F.min("window_end_ts").alias("t0"))
    return frame.crossJoin(F.broadcast(t0)).where(
        F.col("window_end_ts") < F.col("t0") + F.make_dt_interval(mins=F.lit(minutes))
    ).drop("t0")


def replay_slice(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """The replay slice the scoring service pages through."""
    s = replay_slice_frame(model_frame(spark, root), minutes)
    return _require_rows(s.select("window_end_ts", "product_id", "source", "realized_vol_60s", "label"), "the replay slice")


def replay_page(spark: SparkSession, root: str, start: int = 0, count: int = 600) -> DataFrame:
    """Score one page of the replay slice by position with the baseline variant."""
    if not 1 <= count <= 600:
        raise ValueError("count must be 1 to 600")
    s = replay_slice_frame(model_frame(spark, root))
    order = [F.col(c).asc_nulls_first() for c in M.SPLIT_ORDER]
    from tickflow.operators.ordering import positions

    d = positions(s, order)
    end = F.least(F.lit(start + count), F.col("pos_count"))
    page = d.where((F.col("pos") >= start) & (F.col("pos") < end))
    z = (F.col("realized_vol_60s") - F.lit(SHIPPED_BASELINE_MEAN)) / F.lit(SHIPPED_BASELINE_STD)
    score = round_half_away(sigmoid(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), z))), 4)
    out = page.select(
        "pos", "window_end_ts", "product_id", score.alias("score"), F.lit(start).cast("bigint").alias("start_index"), end.cast("bigint").alias("end_index")
    )
    return _require_rows(out, "the replay page")


def replay_smoke_summary(spark: SparkSession, root: str, batch: int = 120) -> DataFrame:
    """Page through the replay slice in batches with the baseline variant and
    summarise batches, rows scored, rows flagged and the last score."""
    import math

    s = _require_rows(replay_slice_frame(model_frame(spark, root)), "the replay slice")
    order = [F.col(c).asc_nulls_first() for c in M.SPLIT_ORDER]
    from tickflow.operators.ordering import positions

    d = positions(s, order)
    z = (F.col("realized_vol_60s") - F.lit(SHIPPED_BASELINE_MEAN)) / F.lit(SHIPPED_BASELINE_STD)
    score = round_half_away(sigmoid(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), z))), 4)
    threshold = 1.0 / (1.0 + math.exp(-SHIPPED_BASELINE_Z_THRESHOLD))
    d = d.withColumn("score", score)
    return d.agg(
        F.ceil(F.count(F.lit(1)) / F.lit(batch)).cast("bigint").alias("batches"),
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(F.col("score") >= F.lit(threshold)).alias("flagged"),
        F.max_by("score", "pos").alias("last_score"),
    )


# ------------------------------------------------------------- evaluation jobs

STORED_THRESHOLDS = {"baseline": SHIPPED_BASELINE_Z_THRESHOLD, "logistic": SHIPPED_LOGISTIC_THRESHOLD}


def _stored_scores(spark: SparkSession, root: str) -> DataFrame:
    return E.long_scores(spike_predictions(spark, root))


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each model at every distinct stored score."""
    return E.pr_curve(_stored_scores(spark, root)).select("model", "threshold", "tp", "fp", "precision", "recall")


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 threshold of each model over the stored predictions."""
    return E.best_f1_threshold(E.pr_curve(_stored_scores(spark, root)), ["baseline", "logistic"])


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    """Average precision (the reported PR-AUC) of each model."""
    return E.average_precision(E.pr_curve(_stored_scores(spark, root)), ["baseline", "logistic"])


def evaluate_scores(spark: SparkSession, root: str) -> DataFrame:
    """Test metrics of each model at its shipped threshold."""
    return E.evaluate_scores(_stored_scores(spark, root), STORED_THRESHOLDS)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Both models' metrics side by side with the logistic gain in points."""
    return E.compare_models(evaluate_scores(spark, root))
