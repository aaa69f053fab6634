"""Summaries, rankings and series of the feature table, predictions and run history.

Top-k reports use ``orderBy().limit()`` (a distributed top-k) and number the
few kept rows afterwards; per-product top-k uses a ranking window filter,
which Spark limits per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import finite, not_nan, utc_text
from tickflow.operators.ordering import positions
from tickflow.operators.quantiles import exact_quantiles, quantile_columns
from tickflow.sources.tables import stored

SERIES_ORDER = ["window_end_ts", "source", "midprice", "logistic_probability"]


def _ranked(df: DataFrame, order: list, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def label_balance(features: DataFrame) -> DataFrame:
    """Row count and mean label per product."""
    return features.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("label_rate")
    )


def dataset_overview(features: DataFrame) -> DataFrame:
    """Rows, label rate, first and last bar time; 0, 0 and nulls when empty."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.avg(F.col("label").cast("double")), F.lit(0.0)).alias("label_rate"),
        F.min("window_end_ts").alias("first_ts"),
        F.max("window_end_ts").alias("last_ts"),
    )


def price_summary(features: DataFrame) -> DataFrame:
    """Per product: first and last mid price and the percent change between them.

    Among rows tied at the first time the smallest non-null mid is taken, at
    the last time the largest; a NaN mid counts as null.
    """
    mid = not_nan("midprice")
    d = features.select("product_id", "window_end_ts", mid.alias("mid"))
    agg = d.groupBy("product_id").agg(
        F.min("window_end_ts").alias("first_ts"),
        F.max("window_end_ts").alias("last_ts"),
        F.min_by("mid", F.struct(F.col("window_end_ts"), F.col("mid").isNull(), F.col("mid"))).alias("first_mid"),
        F.max_by("mid", F.struct(F.col("window_end_ts"), F.col("mid").isNotNull(), F.col("mid"))).alias("last_mid"),
    )
    delta = F.when(F.col("first_mid") != 0, (F.col("last_mid") - F.col("first_mid")) / F.col("first_mid") * 100.0)
    return agg.select("product_id", "first_ts", "first_mid", "last_ts", "last_mid", delta.alias("delta_pct"))


def tau_sweep(features: DataFrame, qs=(0.80, 0.85, 0.90, 0.95), target: str = "sigma_future_60s") -> DataFrame:
    """Pooled target quantiles and the share of all rows at or above each."""
    t = features.select(finite(target).alias("t"))
    taus = exact_quantiles(t, [], "t", qs).select("quantile", F.col("value").alias("tau"))
    counts = t.crossJoin(F.broadcast(taus)).groupBy("quantile", "tau").agg(
        F.count_if(F.col("t") >= F.col("tau")).alias("hits"), F.count(F.lit(1)).alias("rows")
    )
    return counts.select("quantile", "tau", (F.col("hits") / F.col("rows")).alias("share"))


def target_histogram(features: DataFrame, bins: int = 40, target: str = "sigma_future_60s") -> DataFrame:
    """Equal-width histogram of the finite target, empty bins included.

    The last bin also takes the maximum. With a single distinct value the
    range is widened by 0.5 on both sides. No rows without values.
    """
    v = features.select(finite(target).alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count("v").alias("n")).where(F.col("n") > 0)
    stats = stats.select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    stats = F.broadcast(stats)
    b = F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int")
    counts = v.crossJoin(stats).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def box_stats_by_label(features: DataFrame, col: str = "ewma_abs_return") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``col`` per label, all rows."""
    v = features.select(F.col("label").cast("int").alias("label"), finite(col).alias("v")).where(F.col("v").isNotNull())
    q = quantile_columns(v, ["label"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = stored(q.withColumn("iqr", F.col("q3") - F.col("q1")), "quartiles")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    fences = v.join(q.select("label", "q1", "q3", "iqr"), "label").groupBy("label").agg(
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"),
    )
    return q.join(fences, "label").select(
        "label", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    )


def pearson(a: str, b: str):
    """(pairs, correlation) aggregates over rows where both are present;
    correlation is null below 2 pairs or with a zero variance."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a))
    y = F.when(both, F.col(b))
    n = F.count_if(both)
    cov = F.covar_samp(x, y)
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    corr = F.when((n >= 2) & (sx > 0) & (sy > 0), F.try_divide(cov, sx * sy))
    return n, corr


def target_persistence(features: DataFrame, a: str = "realized_vol_60s", b: str = "sigma_future_60s") -> DataFrame:
    """Pearson correlation of the 60-bar volatility with the target over complete pairs."""
    d = features.select(finite(a).alias("a"), finite(b).alias("b"))
    n, corr = pearson("a", "b")
    return d.agg(n.alias("pairs"), corr.alias("correlation"))


def feature_summary(features: DataFrame, target: str = "sigma_future_60s") -> DataFrame:
    """Rows, label rate and the pooled 0.90 target quantile (zeros when empty)."""
    t = features.select(finite(target).alias("t"))
    tau = exact_quantiles(t, [], "t", [0.9]).select(F.col("value").alias("tau"))
    base = features.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("label_rate"))
    return base.crossJoin(tau.unionByName(features.sparkSession.createDataFrame([], "tau double")).agg(F.max("tau").alias("tau"))).select(
        "rows",
        F.coalesce("label_rate", F.lit(0.0)).alias("label_rate"),
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("tau")).alias("tau_proxy"),
    )


def attach_predictions(features: DataFrame, preds: DataFrame) -> DataFrame:
    """Left join of feature rows to predictions on (window_end_ts, product_id).

    is_scored marks matched rows; predicted_spike is the prediction's label,
    else the feature row's own label.
    """
    p = preds.select(
        "window_end_ts",
        "product_id",
        F.col("logistic_probability"),
        F.col("predicted_label").cast("int").alias("predicted_label"),
        F.lit(True).alias("_matched"),
    )
    j = features.join(p, ["window_end_ts", "product_id"], "left")
    return j.select(
        "window_end_ts",
        "product_id",
        "source",
        "midprice",
        "return_1s",
        "spread_bps",
        "realized_vol_60s",
        "ewma_abs_return",
        "sigma_future_60s",
        F.col("label").cast("int").alias("label"),
        "logistic_probability",
        "predicted_label",
        F.coalesce(F.col("predicted_label"), F.col("label").cast("int")).alias("predicted_spike"),
        F.coalesce(F.col("_matched"), F.lit(False)).alias("is_scored"),
    )


def prediction_outcomes(preds: DataFrame) -> DataFrame:
    """Predicted label with a baseline fallback (score > 0), and whether it is right."""
    predicted = F.coalesce(
        F.col("predicted_label").cast("int"), F.when(F.col("baseline_score") > 0, F.lit(1)).otherwise(F.lit(0))
    )
    return preds.select(
        "window_end_ts",
        "product_id",
        F.col("label").cast("int").alias("label"),
        predicted.alias("predicted"),
        (predicted == F.col("label")).alias("correct"),
    )


def recent_predictions(preds: DataFrame, n: int = 120) -> DataFrame:
    """The n newest predictions, ranked, with the table's latest time on every row."""
    order = [
        F.col("window_end_ts").desc(),
        F.col("product_id").asc_nulls_first(),
        F.col("label").asc_nulls_first(),
        F.col("baseline_score").asc_nulls_first(),
        F.col("logistic_probability").asc_nulls_first(),
        F.col("predicted_label").asc_nulls_first(),
    ]
    top = _ranked(preds, order, n)
    latest = preds.agg(F.max("window_end_ts").alias("latest_ts"))
    return top.crossJoin(F.broadcast(latest)).select(
        "rank",
        "window_end_ts",
        "product_id",
        F.col("label").cast("int").alias("label"),
        "baseline_score",
        "logistic_probability",
        F.col("predicted_label").cast("int").alias("predicted_label"),
        "latest_ts",
    )


def recent_volatility(features: DataFrame, n: int = 120) -> DataFrame:
    """The n newest feature rows across products with their volatility and target."""
    order = [
        F.col("window_end_ts").desc(),
        F.col("product_id").asc_nulls_first(),
        F.col("source").asc_nulls_first(),
        F.col("realized_vol_60s").asc_nulls_first(),
        F.col("sigma_future_60s").asc_nulls_first(),
    ]
    return _ranked(features, order, n).select("rank", "window_end_ts", "product_id", "realized_vol_60s", "sigma_future_60s")


def feature_distribution(attached: DataFrame, n: int = 400) -> DataFrame:
    """The n earliest rows with spread, 60-bar volatility and EWMA all present (not NaN)."""
    cols = ["spread_bps", "realized_vol_60s", "ewma_abs_return"]
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(c)
        cond = ok if cond is None else cond & ok
    order = [F.col(c).asc_nulls_first() for c in ["window_end_ts", "product_id", "source", *cols]]
    return _ranked(attached.where(cond), order, n).select("rank", "window_end_ts", "product_id", *cols)


def recent_spikes(attached: DataFrame, per_product: int = 6, n: int = 12) -> DataFrame:
    """Newest predicted spikes: at most ``per_product`` per product, then the ``n`` newest."""
    tail = [F.col("source").asc_nulls_first(), F.col("midprice").asc_nulls_first(), F.col("logistic_probability").asc_nulls_first()]
    spikes = attached.where(F.col("predicted_spike") == 1)
    w = Window.partitionBy("product_id").orderBy(F.col("window_end_ts").desc(), *tail)
    kept = spikes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_product).drop("_r")
    order = [F.col("window_end_ts").desc(), F.col("product_id").asc_nulls_first(), *tail]
    return _ranked(kept, order, n).select(
        "rank", "window_end_ts", "product_id", "midprice", "realized_vol_60s", "logistic_probability", "source"
    )


def spike_radar(spikes: DataFrame, n: int = 8) -> DataFrame:
    """Deal recent spikes round-robin over products in name order."""
    w = Window.partitionBy("product_id").orderBy("rank")
    aged = spikes.withColumn("age", F.row_number().over(w))
    order = [F.col("age"), F.col("product_id")]
    return _ranked(aged, order, n, "slot").select("slot", "product_id", "window_end_ts", "midprice", "logistic_probability")


def chart_series(attached: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Per product, the time-ordered list of chart points.

    Points are first gathered and sorted per (product, hour), then the sorted
    hour lists are joined in order, so no single sort holds a whole product.
    The output row itself holds the product's whole series.
    """
    point = F.struct(
        F.col("window_end_ts"),
        finite("realized_vol_60s").alias("realized_vol_60s"),
        finite("sigma_future_60s").alias("sigma_future_60s"),
        F.col("label").cast("int").alias("label"),
        F.col("predicted_spike").cast("int").alias("predicted_spike"),
        finite("logistic_probability").alias("logistic_probability"),
        finite("midprice").alias("midprice"),
    )
    key = F.struct(*[F.col(c) for c in SERIES_ORDER])
    d = attached.select(
        "product_id",
        F.floor(F.unix_seconds("window_end_ts") / chunk_seconds).alias("_chunk"),
        F.struct(key.alias("k"), point.alias("p")).alias("e"),
    )
    per_chunk = d.groupBy("product_id", "_chunk").agg(
        F.sort_array(F.collect_list("e")).alias("es"), F.count(F.lit(1)).alias("n")
    )
    out = per_chunk.groupBy("product_id").agg(
        F.sum("n").alias("points"),
        F.sort_array(F.collect_list(F.struct("_chunk", "es"))).alias("chunks"),
    )
    return out.select(
        "product_id",
        F.col("points").cast("bigint").alias("points"),
        F.transform(F.flatten(F.transform("chunks", lambda c: c["es"])), lambda e: e["p"]).alias("series"),
    )


def downsample_series(features: DataFrame, target: int = 400, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per product, rows whose position is divisible by max(1, floor(n / target)).

    ``extra`` names further columns to keep.
    """
    # Rows tied on time, source and mid are ordered by the remaining output columns.
    order = [F.col(c).asc_nulls_first() for c in ("window_end_ts", "source", "midprice", "realized_vol_60s", "label")]
    d = positions(features, order, partition=["product_id"])
    step = F.greatest(F.lit(1), F.floor(F.col("pos_count") / target))
    return d.where(F.pmod(F.col("pos"), step) == 0).select(
        "product_id", "pos", "window_end_ts", "source", "midprice", "realized_vol_60s", F.col("label").cast("bigint").alias("label"), *extra
    )


def finite_numbers(df: DataFrame) -> DataFrame:
    """``df`` with null for every NaN and infinity in its double columns."""
    return df.select(*[finite(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields])


def sample_features(features: DataFrame, columns: list[str], n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` complete rows without replacement.

    Candidates have every column present and every double finite. The rows with
    the smallest seeded hash of all their values are taken, so the same input and
    seed give the same rows, and each task keeps only its own ``n`` best.
    """
    cond = None
    for f in features.schema.fields:
        ok = F.col(f.name).isNotNull()
        if f.dataType.typeName() == "double":
            ok = ok & finite(f.name).isNotNull()
        cond = ok if cond is None else cond & ok
    cands = features.where(cond)
    allc = [F.col(c) for c in features.columns]
    return cands.orderBy(F.xxhash64(F.lit(seed), *allc), *allc).limit(n).select(*columns)


def recent_runs(runs: DataFrame, experiments: DataFrame, params: DataFrame, n: int = 8) -> DataFrame:
    """The n newest runs with experiment name, status, UTC start/end text and model type."""
    mt = params.where(F.col("key") == "model_type").groupBy("run_uuid").agg(F.min("value").alias("model_type"))
    ex = experiments.select("experiment_id", F.col("name").alias("experiment_name"))
    j = runs.join(ex, "experiment_id", "left").join(mt, "run_uuid", "left")
    fmt = "yyyy-MM-dd HH:mm:ss"
    top = j.orderBy(F.col("start_time").desc(), F.col("run_uuid").asc()).limit(n)
    return top.select(
        "run_uuid",
        F.coalesce("experiment_name", F.lit("Default")).alias("experiment_name"),
        "status",
        utc_text(F.timestamp_seconds(F.floor(F.col("start_time") / 1000)), fmt).alias("started_at"),
        utc_text(F.timestamp_seconds(F.floor(F.col("end_time") / 1000)), fmt).alias("ended_at"),
        F.coalesce("model_type", F.lit("—")).alias("model_type"),
    )


def run_status_summary(runs: DataFrame) -> DataFrame:
    """Total runs and those finished and failed (status compared exactly)."""
    return runs.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "FINISHED").alias("finished_runs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
    )
