"""Precision-recall curves, best-F1 thresholds, average precision and test metrics.

Scores are evaluated per model on a long table (model, score, label). The
curve's descending running sums use range-bucketed running totals, so a
model's scores never need to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.operators.ordering import running_totals

DEFAULT_THRESHOLDS = {"baseline": 0.0, "logistic": 0.5}


def long_scores(preds: DataFrame, models: dict[str, str] | None = None) -> DataFrame:
    """(model, score, label) rows from a wide predictions table; null scores dropped."""
    models = models or {"baseline": "baseline_score", "logistic": "logistic_probability"}
    parts = [
        preds.select(F.lit(m).alias("model"), F.col(c).cast("double").alias("score"), F.col("label").cast("int").alias("label"))
        for m, c in models.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("score").isNotNull() & ~F.isnan("score"))


def pr_curve(scores: DataFrame, round_to: int | None = 12) -> DataFrame:
    """Precision and recall per model at every distinct score used as threshold.

    Predicting positive at score >= t: tp, fp = label-1 and label-0 rows at or
    above t; precision = tp / (tp + fp); recall = tp / all label-1 rows of the
    model, or 1 when there are none. Scores are rounded to ``round_to`` places
    before comparison (None keeps them as they are).
    """
    t = F.round("score", round_to) if round_to is not None else F.col("score")
    per_score = scores.groupBy("model", t.alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )
    cum = running_totals(
        per_score,
        ["model"],
        [F.col("threshold").desc()],
        {"tp": F.col("pos"), "fp": F.col("neg")},
    )
    totals = scores.groupBy("model").agg(F.count_if(F.col("label") == 1).alias("positives"))
    return cum.join(totals, "model").select(
        "model",
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(F.col("tp") / F.col("positives")).alias("recall"),
        "pos",
        "positives",
    )


def f1_expr(p="precision", r="recall"):
    return 2 * F.col(p) * F.col(r) / (F.col(p) + F.col(r) + F.lit(1e-12))


def best_f1_threshold(curve: DataFrame, models: list[str] | None = None, defaults: dict[str, float] | None = None) -> DataFrame:
    """Per model, the threshold with the highest F1; the lowest threshold wins ties.

    Models in ``models`` without any curve row get their default threshold and
    null precision, recall and f1.
    """
    defaults = defaults or DEFAULT_THRESHOLDS
    scored = curve.withColumn("f1", f1_expr())
    # Highest f1 first, then the lowest threshold: one aggregation, no self-join.
    pick = scored.groupBy("model").agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b")
    ).select("model", "b.threshold", "b.precision", "b.recall", "b.f1")
    models = models or list(defaults)
    spark = curve.sparkSession
    names = spark.createDataFrame([(m, float(defaults.get(m, 0.5))) for m in models], "model string, default double")
    return names.join(pick, "model", "left").select(
        "model",
        F.coalesce("threshold", "default").alias("threshold"),
        "precision",
        "recall",
        "f1",
    )


def average_precision(curve: DataFrame, models: list[str] | None = None) -> DataFrame:
    """ap = sum over thresholds of (recall gained) * precision; 0 without positives.

    Recall rises by pos_k / positives at threshold k, so no ordering is needed.
    Models in ``models`` without scored rows get null.
    """
    ap = curve.groupBy("model").agg(
        F.when(F.max("positives") == 0, F.lit(0.0))
        .otherwise(F.sum(F.col("pos") * F.col("precision")) / F.max("positives"))
        .alias("ap")
    )
    if models:
        names = curve.sparkSession.createDataFrame([(m,) for m in models], "model string")
        ap = names.join(ap, "model", "left")
    return ap


def evaluate_scores(scores: DataFrame, thresholds: dict[str, float], round_to: int | None = 12) -> DataFrame:
    """Per model: threshold, rows scored, average precision, F1 at the threshold
    (0 when undefined) and the predicted positive rate."""
    spark = scores.sparkSession
    th = spark.createDataFrame([(m, float(t)) for m, t in thresholds.items()], "model string, threshold double")
    pred = F.col("score") >= F.col("threshold")
    conf = (
        scores.join(F.broadcast(th), "model")  # one row for each model
        .groupBy("model")
        .agg(
            F.count("score").alias("rows"),
            F.count_if(pred & (F.col("label") == 1)).alias("tp"),
            F.count_if(pred & (F.col("label") == 0)).alias("fp"),
            F.count_if(~pred & (F.col("label") == 1)).alias("fn"),
            F.count_if(pred).alias("pp"),
        )
    )
    ap = average_precision(pr_curve(scores, round_to), list(thresholds))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    conf = th.join(conf, "model", "left").fillna(0, ["rows", "tp", "fp", "fn", "pp"])
    return conf.join(ap, "model", "left").select(
        "model",
        "threshold",
        "rows",
        F.col("ap").alias("pr_auc"),
        F.when(denom == 0, F.lit(0.0)).otherwise(2 * F.col("tp") / denom).alias("f1"),
        F.try_divide(F.col("pp").cast("double"), F.col("rows").cast("double")).alias("positive_rate"),
    )


def compare_models(metrics: DataFrame, a: str = "baseline", b: str = "logistic") -> DataFrame:
    """One row per metric with both models' values and b's gain in percentage points."""
    long = metrics.select(
        "model",
        F.inline(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("pr_auc", "f1", "positive_rate")]
            )
        ),
    )
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("model") == a, F.col("value"))).alias(a),
        F.max(F.when(F.col("model") == b, F.col("value"))).alias(b),
    )
    return wide.withColumn("diff_pp", (F.col(b) - F.col(a)) * 100.0)
