"""Model frame, chronological split, the z-score baseline and the logistic model.

Fitting reduces the data to bounded parameter rows (means, scales, an 11x11
curvature matrix); those are the only values that reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import finite, sigmoid
from tickflow.operators.ordering import positions
from tickflow.sources.schemas import MODEL_FEATURES

SPLIT_ORDER = [
    "window_end_ts",
    "product_id",
    "source",
    *MODEL_FEATURES,
    "sigma_future_60s",
    "label",
]


def model_frame(features: DataFrame, require_label: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean features for modelling.

    The ten features and the target become doubles with NaN and infinities
    as null; rows missing any feature (or the label, when required) are
    dropped. A null target is kept. Repeated rows and keys stay. Columns in
    ``keep`` pass through unchanged.
    """
    cols = [F.col("window_end_ts"), F.col("product_id"), F.col("source"), *[F.col(c) for c in keep]]
    cols += [finite(c).alias(c) for c in MODEL_FEATURES]
    cols.append(finite("sigma_future_60s").alias("sigma_future_60s"))
    cols.append(F.col("label").cast("int").alias("label"))
    out = features.select(*cols)
    need = list(MODEL_FEATURES) + (["label"] if require_label else [])
    return out.dropna(subset=need)


def scoring_frame(features: DataFrame) -> DataFrame:
    """Rows whose ten features are all present and finite (no label needed)."""
    cond = None
    for c in MODEL_FEATURES:
        ok = finite(c).isNotNull()
        cond = ok if cond is None else cond & ok
    return features.where(cond)


def in_time_order(frame: DataFrame) -> DataFrame:
    """Add each row's position ``pos`` in time order, and the number of rows ``pos_count``.

    Rows are ordered by window_end_ts, product_id, source, then the remaining columns
    ascending with nulls first.
    """
    return positions(frame, [F.col(c).asc_nulls_first() for c in SPLIT_ORDER], name="pos")


def time_split(frame: DataFrame, train: float = 0.6, validation: float = 0.2) -> DataFrame:
    """Split by global row position in time order.

    Rows are ordered as by :func:`in_time_order`. Positions below floor(n*train) are
    'train', below floor(n*(train+validation)) 'validation', the rest 'test'.
    Adds ``pos`` and ``split``.
    """
    d = in_time_order(frame)
    n = F.col("pos_count")
    cut1 = F.floor(n * F.lit(train))
    cut2 = F.floor(n * F.lit(train + validation))
    return d.withColumn(
        "split", F.when(F.col("pos") < cut1, "train").when(F.col("pos") < cut2, "validation").otherwise("test")
    ).drop("pos_count")


def split_class_counts(split: DataFrame) -> DataFrame:
    """Rows, positives and negatives per split, and whether both classes are present."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ).withColumn("has_both", (F.col("positives") > 0) & (F.col("negatives") > 0))


def require_both_classes(split: DataFrame) -> dict[str, tuple[int, int]]:
    """Fail unless every split holds both labels; return the counts (3 small rows)."""
    rows = split_class_counts(split).collect()
    counts = {r["split"]: (r["positives"], r["negatives"]) for r in rows}
    for s in ("train", "validation", "test"):
        pos, neg = counts.get(s, (0, 0))
        if pos == 0 or neg == 0:
            raise ValueError(f"split {s!r} lacks a class: {pos} positives, {neg} negatives")
    return counts


# ---------------------------------------------------------------- baseline


@dataclass(frozen=True)
class Baseline:
    """z-score of realized_vol_60s against train statistics; threshold in z units."""

    mean: float
    std: float
    threshold: float = 0.0


def baseline_stats(train: DataFrame, col: str = "realized_vol_60s") -> DataFrame:
    """One row: mean and sample std (1e-8 when 0 or undefined) of ``col``."""
    std = F.stddev_samp(col)
    return train.agg(
        F.avg(col).alias("mean"),
        F.when(std.isNull() | (std == 0) | F.isnan(std), F.lit(1e-8)).otherwise(std).alias("std"),
    )


def baseline_z(frame: DataFrame, mean: Column | float, std: Column | float, col: str = "realized_vol_60s") -> Column:
    """(vol - mean) / std; a null result is 0."""
    m = mean if isinstance(mean, Column) else F.lit(float(mean))
    s = std if isinstance(std, Column) else F.lit(float(std))
    return F.coalesce((F.col(col) - m) / s, F.lit(0.0))


def baseline_probability(z: Column) -> Column:
    """Sigmoid of z clipped to -50..50; NaN counts as 0."""
    zz = F.nanvl(z, F.lit(0.0))
    return sigmoid(F.greatest(F.lit(-50.0), F.least(F.lit(50.0), zz)))


# ---------------------------------------------------------------- logistic


@dataclass
class LogisticModel:
    """Standardizing constants, coefficients and decision threshold."""

    features: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    intercept: float
    threshold: float = 0.5
    metadata: dict = field(default_factory=dict)

    def margin(self) -> Column:
        z = F.lit(float(self.intercept))
        for c, m, s, w in zip(self.features, self.means, self.scales, self.weights):
            z = z + F.lit(float(w)) * ((F.col(c) - F.lit(float(m))) / F.lit(float(s)))
        return z

    def probability(self) -> Column:
        return sigmoid(self.margin())

    def to_dict(self) -> dict:
        return {
            "features": self.features,
            "means": self.means,
            "scales": self.scales,
            "weights": self.weights,
            "intercept": self.intercept,
            "threshold": self.threshold,
            "metadata": self.metadata,
        }

    @staticmethod
    def from_dict(d: dict) -> "LogisticModel":
        return LogisticModel(
            list(d["features"]),
            [float(x) for x in d["means"]],
            [float(x) for x in d["scales"]],
            [float(x) for x in d["weights"]],
            float(d["intercept"]),
            float(d.get("threshold", 0.5)),
            dict(d.get("metadata") or {}),
        )


def standardize_stats(train: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row per feature: train mean and population std (1 when 0)."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    wide = train.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"m_{c}").alias("mean"),
                F.when((F.col(f"s_{c}") == 0) | F.col(f"s_{c}").isNull(), F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"),
            )
            for c in features
        ]
    )
    return wide.select(F.inline(rows))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 * rows of the class), one row per label present."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    total = train.agg(F.count(F.lit(1)).alias("n"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col("label").cast("int").alias("label"),
        "rows",
        (F.col("n") / (2.0 * F.col("rows"))).alias("weight"),
    )


def fit_logistic(train: DataFrame, features: list[str] = MODEL_FEATURES, C: float = 1.0, max_iter: int = 50, tol: float = 1e-8) -> LogisticModel:
    """The model of :func:`fit_logistic_groups` for all rows together."""
    return fit_logistic_groups(train.withColumn("_all", F.lit(0)), "_all", features, C, max_iter, tol)[0]


def fit_logistic_groups(
    train: DataFrame,
    group: str,
    features: list[str] = MODEL_FEATURES,
    C: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-8,
) -> dict[object, LogisticModel]:
    """Class-weighted L2 logistic regressions on standardized features, one for each ``group``.

    Minimizes 0.5 (|w|^2 + b^2) + C sum_i c_i log(1 + exp(-s_i (w.x_i + b))),
    with s_i = 2 y_i - 1, x standardized by the group's mean and population std, and
    c_i the balanced weight of the row's class. The intercept is penalized as well, so
    the fit is a Newton iteration over the exact objective. Each step is one pass over
    the rows of all groups, which sums the objective, its gradient and its curvature by
    group; a step that would raise the objective is halved. Fails if a group has not
    converged after ``max_iter`` passes. Groups are few.
    """
    k = len(features) + 1
    stats = [F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("scale")).alias(f"s{i}") for i, c in enumerate(features)]
    rows = train.groupBy(group).agg(*stats, F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("positives")).collect()
    models = {r[group]: LogisticModel(list(features), [r[f"s{i}"].mean for i in range(k - 1)], [r[f"s{i}"].scale or 1.0 for i in range(k - 1)], [], 0.0) for r in rows}
    weight = {r[group]: [r.n / (2.0 * n) if n else 0.0 for n in (r.n - r.positives, r.positives)] for r in rows}
    spark = train.sparkSession

    def per_group(name: str, values: dict[object, list[float]]) -> DataFrame:
        return F.broadcast(spark.createDataFrame([(g, v) for g, v in values.items()], f"`{group}` {train.schema[group].dataType.simpleString()}, {name} array<double>"))

    data = train.join(per_group("_m", {g: m.means for g, m in models.items()}), group).join(per_group("_s", {g: m.scales for g, m in models.items()}), group).join(per_group("_c", weight), group)
    z = [((F.col(c) - F.get("_m", F.lit(i))) / F.get("_s", F.lit(i))).alias(f"z{i}") for i, c in enumerate(features)]
    data = data.select(group, *z, F.lit(1.0).alias(f"z{k - 1}"), F.get("_c", (F.col("label") == 1).cast("int")).alias("c"), F.col("label").cast("double").alias("y")).persist()

    margin = F.lit(0.0)
    for i in range(k):
        margin = margin + F.get("_t", F.lit(i)) * F.col(f"z{i}")
    loss = F.sum(F.col("c") * (F.greatest(F.col("m"), F.lit(0.0)) - F.col("y") * F.col("m") + F.log1p(F.exp(-F.abs("m"))))).alias("loss")
    gradient = [F.sum(F.col("c") * (F.col("p") - F.col("y")) * F.col(f"z{i}")).alias(f"g{i}") for i in range(k)]
    curvature = [F.sum(F.col("v") * F.col(f"z{i}") * F.col(f"z{j}")).alias(f"h{i}_{j}") for i in range(k) for j in range(i, k)]

    def sums(trial: dict[object, np.ndarray]) -> Iterator[tuple[object, float, np.ndarray, np.ndarray]]:
        # The coefficients travel as a small table, so every pass runs the same generated code.
        scored = data.join(per_group("_t", {g: t.tolist() for g, t in trial.items()}), group).withColumn("m", margin).withColumn("p", sigmoid(F.col("m")))
        for r in scored.withColumn("v", F.col("c") * F.col("p") * (1 - F.col("p"))).groupBy(group).agg(loss, *gradient, *curvature).collect():
            yield r[group], r.loss, np.array([r[f"g{i}"] for i in range(k)]), _symmetric([r[f"h{i}_{j}"] for i in range(k) for j in range(i, k)], k)

    try:
        for g, theta in _minimize(models, k, sums, C, max_iter, tol).items():
            models[g].weights, models[g].intercept = theta[:-1].tolist(), float(theta[-1])
        return models
    finally:
        data.unpersist()


def fit_logistic_subsets(train: DataFrame, subsets: dict[str, Collection[str]], features: list[str] = MODEL_FEATURES, C: float = 1.0, max_iter: int = 50, tol: float = 1e-8) -> dict[str, LogisticModel]:
    """Models as of :func:`fit_logistic` on all rows of ``train``, one for each of the named ``subsets`` of ``features``.

    Every model has all features; those outside its subset have weight 0. A pass reads each
    row once for all models: tasks add up their own rows, and Spark adds up the tasks' sums.
    """
    k = len(features) + 1
    stats = {r.feature: r for r in standardize_stats(train, features).collect()}
    weight = {r.label: r.weight for r in class_weights(train).collect()}
    z = [((F.col(f) - F.lit(stats[f].mean)) / F.lit(stats[f].scale)).alias(f"z{i}") for i, f in enumerate(features)]
    c = F.when(F.col("label") == 1, F.lit(weight.get(1, 0.0))).otherwise(F.lit(weight.get(0, 0.0)))
    # The rows may come from a single file, so they are dealt anew over the tasks.
    data = train.select(*z, c.alias("c"), F.col("label").cast("double").alias("y")).repartition(train.sparkSession.sparkContext.defaultParallelism).persist()
    used = {name: np.array([f in own for f in features] + [True], float) for name, own in subsets.items()}
    upper = np.triu_indices(k)
    columns = [f"s{i}" for i in range(1 + k + len(upper[0]))]

    def sums(trial: dict[object, np.ndarray]) -> Iterator[tuple[object, float, np.ndarray, np.ndarray]]:
        def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(trial), len(columns)))
            for batch in batches:
                rows, c, y = np.column_stack([batch.iloc[:, : k - 1], np.ones(len(batch))]), batch["c"].to_numpy(), batch["y"].to_numpy()
                for i, theta in enumerate(trial.values()):
                    m = rows @ theta
                    p = np.exp(-np.logaddexp(0.0, -m))
                    curvature = (rows * (c * p * (1 - p))[:, None]).T @ rows
                    total[i] += np.concatenate([[c @ (np.logaddexp(0.0, m) - y * m)], (c * (p - y)) @ rows, curvature[upper]])
            yield pd.DataFrame(total, columns=columns).assign(fit=list(trial))

        parts = data.mapInPandas(of_task, ", ".join(f"{s} double" for s in columns) + ", fit string")
        for r in parts.groupBy("fit").agg(*[F.sum(s).alias(s) for s in columns]).collect():
            own, values = used[r.fit], np.array(r[1:])
            yield r.fit, values[0], values[1 : k + 1] * own, _symmetric(values[k + 1 :], k) * np.outer(own, own)

    try:
        fitted = _minimize(subsets, k, sums, C, max_iter, tol)
    finally:
        data.unpersist()
    means, scales = [stats[f].mean for f in features], [stats[f].scale for f in features]
    return {name: LogisticModel(list(features), means, scales, theta[:-1].tolist(), float(theta[-1])) for name, theta in fitted.items()}


def _symmetric(upper: Sequence[float], k: int) -> np.ndarray:
    """The symmetric matrix with the given upper triangle, row by row."""
    H = np.zeros((k, k))
    H[np.triu_indices(k)] = upper
    return H + np.triu(H, 1).T


def _minimize(fits: Iterable, k: int, sums: Callable, C: float, max_iter: int, tol: float) -> dict[object, np.ndarray]:
    """Coefficients of each fit by Newton steps; ``sums`` gives loss, gradient and curvature at trial coefficients."""
    accepted = {g: (np.zeros(k), math.inf) for g in fits}
    step = {g: np.zeros(k) for g in accepted}
    result = {}
    for _ in range(max_iter):
        trial = {g: accepted[g][0] - step[g] for g in step}
        for g, loss, gradient, curvature in sums(trial):
            theta = trial[g]
            objective = 0.5 * float(theta @ theta) + C * loss
            if objective > accepted[g][1] * (1 + 1e-12):
                step[g] = step[g] / 2
                continue
            accepted[g] = theta, objective
            step[g] = np.linalg.solve(np.eye(k) + C * curvature, theta + C * gradient)
            if float(np.abs(step[g]).max()) < tol * max(1.0, float(np.abs(theta).max())):
                result[g] = theta - step.pop(g)
        if not step:
            return result
    raise RuntimeError(f"the logistic fit has not converged after {max_iter} passes for {sorted(map(str, step))}")


def logistic_objective(train: DataFrame, model: LogisticModel, C: float = 1.0) -> float:
    """Value of the penalized objective for ``model`` on ``train`` (for checks)."""
    weights = {r["label"]: r["weight"] for r in class_weights(train).collect()}
    wcol = F.when(F.col("label") == 1, F.lit(float(weights.get(1, 0.0)))).otherwise(F.lit(float(weights.get(0, 0.0))))
    s = F.col("label") * 2 - 1
    loss = wcol * F.log1p(F.exp(-s * model.margin()))
    total = train.agg(F.sum(loss)).collect()[0][0] or 0.0
    return 0.5 * (sum(w * w for w in model.weights) + model.intercept**2) + C * total
