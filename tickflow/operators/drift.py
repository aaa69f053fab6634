"""Data quality and drift between a reference and a current feature dataset.

Both datasets are stacked in one long table (dataset, column, value) so every
statistic is one grouped aggregation over all columns at once. Distribution
distances use per-value counts, never per-dataset sorts of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.ordering import in_ranges, positions, running_totals
from tickflow.operators.quantiles import quantile_columns
from tickflow.operators.reports import pearson
from tickflow.sources.schemas import MODEL_FEATURES

NUMERIC = [*MODEL_FEATURES, "sigma_future_60s"]
CATEGORICAL = ["window_end_ts", "product_id", "source", "label"]
DRIFT_THRESHOLD = 0.1


def drift_datasets(split: DataFrame, reference: str = "train", current: str = "test") -> DataFrame:
    """The reference and current rows of a split frame, tagged with ``dataset``.

    ``window_end_text`` (the time as stored) is used for the categorical view
    of window_end_ts when present.
    """
    d = split.where(F.col("split").isin(reference, current))
    return d.withColumn("dataset", F.when(F.col("split") == reference, "reference").otherwise("current"))


def _cat_text(c: str, df: DataFrame) -> Column:
    if c == "window_end_ts" and "window_end_text" in df.columns:
        return F.col("window_end_text")
    if c == "label":
        return F.col("label").cast("int").cast("string")
    return F.col(c).cast("string")


def numeric_long(ds: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in NUMERIC])
    return ds.select("dataset", F.inline(arr))


def categorical_long(ds: DataFrame) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column"), _cat_text(c, ds).alias("value")) for c in CATEGORICAL])
    return ds.select("dataset", F.inline(arr))


def _value_counts(long: DataFrame) -> DataFrame:
    return long.where(F.col("value").isNotNull()).groupBy("dataset", "column", "value").agg(F.count(F.lit(1)).alias("c"))


def _column_stats(ds: DataFrame) -> DataFrame:
    """Per dataset and column: rows, non-null count, distinct count, top count."""
    rows = ds.groupBy("dataset").agg(F.count(F.lit(1)).alias("rows"))
    num = _value_counts(numeric_long(ds))
    cat = _value_counts(categorical_long(ds))
    vc = num.select("dataset", "column", F.col("c")).unionByName(cat.select("dataset", "column", F.col("c")))
    per_col = vc.groupBy("dataset", "column").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"), F.max("c").alias("top")
    )
    cols = ds.sparkSession.createDataFrame([(c,) for c in NUMERIC + CATEGORICAL], "column string")
    grid = rows.crossJoin(F.broadcast(cols))
    return grid.join(per_col, ["dataset", "column"], "left").select(
        "dataset",
        "column",
        "rows",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct"),
        F.coalesce("top", F.lit(0)).cast("bigint").alias("top"),
    )


def dataset_quality(ds: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and column kinds per dataset."""
    st = _column_stats(ds)
    constant = F.col("distinct") <= 1
    near = ~constant & (F.col("top") >= 0.95 * F.col("rows"))
    return st.groupBy("dataset").agg(
        F.max("rows").alias("rows"),
        F.lit(len(NUMERIC) + len(CATEGORICAL)).cast("int").alias("columns"),
        F.sum(F.col("rows") - F.col("count")).cast("bigint").alias("missing_cells"),
        F.lit(len(NUMERIC)).cast("int").alias("numeric_columns"),
        F.lit(len(CATEGORICAL)).cast("int").alias("categorical_columns"),
        F.count_if(constant).cast("int").alias("constant_columns"),
        F.count_if(near).cast("int").alias("near_constant_columns"),
    )


def column_profile(ds: DataFrame) -> DataFrame:
    """Per dataset and column: counts, missing share, distinct values, most common
    value (categorical columns) and numeric summary statistics."""
    st = _column_stats(ds)
    cat = _value_counts(categorical_long(ds))
    top = cat.groupBy("dataset", "column").agg(
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).alias("most_common")
    )
    num = numeric_long(ds).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = num.groupBy("dataset", "column").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
    )
    qs = quantile_columns(num, ["dataset", "column"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return (
        st.join(top, ["dataset", "column"], "left")
        .join(moments, ["dataset", "column"], "left")
        .join(qs, ["dataset", "column"], "left")
        .select(
            "dataset",
            "column",
            "count",
            F.try_divide((F.col("rows") - F.col("count")).cast("double"), F.col("rows").cast("double")).alias("missing_share"),
            "distinct",
            "most_common",
            "min",
            "q1",
            "median",
            "q3",
            "max",
            "mean",
            "std",
        )
    )


def feature_correlations(ds: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, within each dataset."""
    pairs = [(a, b) for i, a in enumerate(NUMERIC) for b in NUMERIC[i + 1 :]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        n, corr = pearson(a, b)
        aggs += [n.alias(f"n{i}"), corr.alias(f"r{i}")]
    wide = ds.groupBy("dataset").agg(*aggs)
    arr = F.array(
        *[
            F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").cast("bigint").alias("pairs"), F.col(f"r{i}").alias("correlation"))
            for i, (a, b) in enumerate(pairs)
        ]
    )
    return wide.select("dataset", F.inline(arr))


def wasserstein_drift(ds: DataFrame, std_floor: float = 0.001) -> DataFrame:
    """Normed first Wasserstein distance per numeric column; drift at 0.1.

    Area between the two empirical distribution functions: over the sorted
    distinct values v_k, the sum of |F_ref(v_k) - F_cur(v_k)| (v_{k+1} - v_k),
    divided by max(population std of the reference values, ``std_floor``).
    Running shares come from running totals over stored ranges per column.
    """
    num = numeric_long(ds).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = num.groupBy("column", "value").agg(
        F.count_if(F.col("dataset") == "reference").alias("cr"), F.count_if(F.col("dataset") == "current").alias("cc")
    )
    sizes = num.groupBy("column").agg(
        F.count_if(F.col("dataset") == "reference").alias("nr"),
        F.count_if(F.col("dataset") == "current").alias("nc"),
        F.stddev_pop(F.when(F.col("dataset") == "reference", F.col("value"))).alias("sd"),
    )
    b = in_ranges(counts, ["column", "value"])
    totals = b.groupBy("column", "_range").agg(F.sum("cr").alias("tr"), F.sum("cc").alias("tc"), F.min("value").alias("first"))
    spec = Window.partitionBy("column").orderBy("_range")
    totals = totals.select(
        "column",
        "_range",
        F.coalesce(F.sum("tr").over(spec.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("or"),
        F.coalesce(F.sum("tc").over(spec.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("oc"),
        F.lead("first").over(spec).alias("next_first"),
    )
    w = Window.partitionBy("column", "_range").orderBy("value")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    d = b.join(totals, ["column", "_range"]).select(
        "column",
        "value",
        (F.col("or") + F.sum("cr").over(run)).alias("rr"),
        (F.col("oc") + F.sum("cc").over(run)).alias("rc"),
        F.coalesce(F.lead("value").over(w), F.col("next_first")).alias("next"),
    )
    d = d.join(sizes, "column")
    area = F.sum(F.when(F.col("next").isNotNull(), F.abs(F.col("rr") / F.col("nr") - F.col("rc") / F.col("nc")) * (F.col("next") - F.col("value"))))
    per = d.groupBy("column", "nr", "nc", "sd").agg(F.coalesce(area, F.lit(0.0)).alias("area"))
    score = F.when((F.col("nr") > 0) & (F.col("nc") > 0), F.col("area") / F.greatest(F.col("sd"), F.lit(std_floor)))
    cols = ds.sparkSession.createDataFrame([(c,) for c in NUMERIC], "column string")
    out = cols.join(per, "column", "left").select("column", score.alias("score"))
    return out.withColumn("drifted", F.coalesce(F.col("score") >= DRIFT_THRESHOLD, F.lit(False)))


def jensen_shannon_drift(ds: DataFrame) -> DataFrame:
    """Jensen-Shannon distance (natural log) per categorical column; drift at 0.1."""
    cat = categorical_long(ds).where(F.col("value").isNotNull())
    counts = cat.groupBy("column", "value").agg(
        F.count_if(F.col("dataset") == "reference").alias("cr"), F.count_if(F.col("dataset") == "current").alias("cc")
    )
    sizes = counts.groupBy("column").agg(F.sum("cr").alias("nr"), F.sum("cc").alias("nc"))
    d = counts.join(sizes, "column")
    p = F.col("cr") / F.col("nr")
    q = F.col("cc") / F.col("nc")
    m = (p + q) / 2

    def kl(x: Column) -> Column:
        return F.when(x > 0, x * F.log(x / m)).otherwise(F.lit(0.0))

    per = d.groupBy("column", "nr", "nc").agg((0.5 * F.sum(kl(p)) + 0.5 * F.sum(kl(q))).alias("js"))
    score = F.when((F.col("nr") > 0) & (F.col("nc") > 0), F.sqrt(F.greatest(F.col("js"), F.lit(0.0))))
    cols = ds.sparkSession.createDataFrame([(c,) for c in CATEGORICAL], "column string")
    out = cols.join(per, "column", "left").select("column", score.alias("score"))
    return out.withColumn("drifted", F.coalesce(F.col("score") >= DRIFT_THRESHOLD, F.lit(False)))


def rolling_drift(split: DataFrame, minutes: int = 10) -> DataFrame:
    """Drift of every time slice after the training period against all training rows.

    Slices start at whole multiples of ``minutes`` (UTC). One row per slice and column:
    ``rows`` of the slice, ``score`` and ``drifted`` as in :func:`wasserstein_drift` and
    :func:`jensen_shannon_drift`, and the slice's ``drifted_share``. A column without
    values on either side has no score and does not drift. Rows without a time are in no slice.

    The training rows are sorted once and looked up by each slice, never copied for it.
    """
    seconds = 60 * minutes
    start = F.timestamp_seconds(F.floor(F.unix_timestamp("window_end_ts") / seconds) * seconds)
    reference = F.col("split") == "train"
    rows = split.where(reference | F.col("window_end_ts").isNotNull()).withColumn("slice_start", F.when(~reference, start))
    slices = rows.where("slice_start is not null").groupBy("slice_start").agg(F.count("*").alias("rows"))
    names = [*NUMERIC, *(c for c in CATEGORICAL if c != "window_end_ts")]
    grid = slices.select("*", F.explode(F.array(*map(F.lit, names))).alias("column"))
    scores = _slice_distances(rows).unionByName(_slice_divergences(rows))
    out = grid.join(scores, ["slice_start", "column"], "left").withColumn("drifted", F.coalesce(F.col("score") >= DRIFT_THRESHOLD, F.lit(False)))
    share = F.count_if("drifted").over(Window.partitionBy("slice_start")) / F.lit(float(len(names)))
    return out.select("slice_start", "column", "rows", "score", "drifted", share.alias("drifted_share"))


def _slice_distances(rows: DataFrame, std_floor: float = 0.001) -> DataFrame:
    """Normed Wasserstein distance of each slice's numeric columns from the reference.

    The distance is the mean gap between the quantile functions. The i-th of a slice's n
    values y faces the reference's quantiles from (i-1)/n to i/n. Where these pass y, at
    the share of reference values up to y, the gap changes its sign, so three values of
    the reference's running total give the area.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in NUMERIC])
    values = rows.select("slice_start", F.inline(pairs)).where(F.col("value").isNotNull() & ~F.isnan("value"))
    known = F.col("slice_start").isNull()
    ranked = running_totals(values, ["column"], ["value", ~known], {"below": known.cast("long"), "total": F.when(known, F.col("value")).otherwise(0.0)})
    sizes = ranked.where(known).groupBy("column").agg(F.count("*").alias("nr"), F.sum("value").alias("sum"), F.stddev_pop("value").alias("sd"))
    placed = positions(ranked.where(~known), ["value"], ["column", "slice_start"], name="i").join(F.broadcast(sizes), "column")

    reached = ranked.where(known).select("column", (F.col("below") - 1).alias("k"), F.col("value").alias("x"), (F.col("total") - F.col("value")).alias("before"))
    for edge, place in (("a", "i"), ("b", "i + 1")):
        placed = placed.withColumns({edge: F.expr(f"({place}) / i_count"), "k": F.expr(f"({place}) * nr div i_count")})
        area = F.coalesce(F.col("before") / F.col("nr") + (F.col(edge) - F.col("k") / F.col("nr")) * F.col("x"), F.col("sum") / F.col("nr"))
        placed = placed.join(reached, ["column", "k"], "left").withColumn(f"area_{edge}", area).drop("k", "x", "before")
    turn = F.col("below") / F.col("nr")
    low, high, y = F.col("a"), F.col("b"), F.col("value")
    rise = F.col("area_b") - F.col("area_a")
    gap = (
        F.when(turn <= low, rise - y * (high - low))
        .when(turn >= high, y * (high - low) - rise)
        .otherwise(y * (2 * turn - low - high) + F.col("area_a") + F.col("area_b") - 2 * F.col("total") / F.col("nr"))
    )
    distance = F.greatest(F.sum(gap), F.lit(0.0)) / F.greatest(F.first("sd"), F.lit(std_floor))
    return placed.groupBy("slice_start", "column").agg(distance.alias("score"))


def _slice_divergences(rows: DataFrame) -> DataFrame:
    """Jensen-Shannon distance of each slice's categorical columns from the reference.

    Reference values that a slice lacks add their share times log 2, so only those that
    it holds are looked up.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _cat_text(c, rows).alias("value")) for c in CATEGORICAL if c != "window_end_ts"])
    counts = rows.select("slice_start", F.inline(pairs)).where("value is not null").groupBy("slice_start", "column", "value").agg(F.count("*").alias("n"))
    sizes = counts.groupBy("slice_start", "column").agg(F.sum("n").alias("size")).toDF("_slice", "_column", "size")
    same = F.col("slice_start").eqNullSafe(F.col("_slice")) & (F.col("column") == F.col("_column"))
    shares = counts.join(sizes, same).select("slice_start", "column", "value", (F.col("n") / F.col("size")).alias("share"))
    reference = shares.where("slice_start is null").select("column", "value", F.col("share").alias("p"))
    found = shares.where("slice_start is not null").withColumnRenamed("share", "q").join(reference, ["column", "value"], "left").fillna(0.0, ["p"])
    p, q = F.col("p"), F.col("q")
    part = F.when(p > 0, p * F.log(2 * p / (p + q))).otherwise(0.0) + q * F.log(2 * q / (p + q))
    total = (F.sum(part) + (1 - F.sum("p")) * F.log(F.lit(2.0))) / 2
    scores = found.groupBy("slice_start", "column").agg(F.sqrt(F.greatest(total, F.lit(0.0))).alias("score"))
    return scores.join(reference.select("column").distinct(), "column", "left_semi")


def dataset_drift(per_column: DataFrame, share: float = 0.5) -> DataFrame:
    """Columns ranked by drift score, the drifted share, and whether the dataset drifts."""
    total = len(NUMERIC) + len(CATEGORICAL)
    key = F.struct(F.col("score").isNull().alias("null_last"), (-F.col("score")).alias("neg"), F.col("column"))
    return per_column.agg(
        F.lit(total).cast("int").alias("columns"),
        F.count_if("drifted").cast("int").alias("drifted_columns"),
        (F.count_if("drifted") / F.lit(float(total))).alias("drifted_share"),
        (F.count_if("drifted") / F.lit(float(total)) >= share).alias("dataset_drift"),
        F.transform(F.sort_array(F.collect_list(F.struct(key.alias("k"), F.col("column").alias("c")))), lambda e: e["c"]).alias("ranking"),
    )


def retrain_triggers(label_distance: Column, max_vol_drift: Column, f1_drop_pp: Column) -> Column:
    """Reasons to retrain, in order: label drift > 0.25, volatility drift > 0.1, F1 drop > 3 points."""
    return F.array_compact(
        F.array(
            F.when(label_distance > 0.25, F.lit("label_drift")),
            F.when(max_vol_drift > 0.1, F.lit("volatility_drift")),
            F.when(f1_drop_pp > 3, F.lit("f1_drop")),
        )
    )
