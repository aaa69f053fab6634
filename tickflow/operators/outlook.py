"""Market outlook heuristics per product: volatility percentile, trend,
turbulence chances, directional probability and price-move scenarios.

Inputs are rows of ``attach_predictions``. A product's *series order* is
window_end_ts, source, midprice, logistic_probability (ascending, nulls
first). Per-product positions come from range-bucketed numbering, so no step
gathers a product's whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import clamp, finite
from tickflow.operators.ordering import positions
from tickflow.sources.tables import stored

SERIES_ORDER = ["window_end_ts", "source", "midprice", "logistic_probability"]


def _series_key() -> Column:
    return F.struct(*[F.col(c) for c in SERIES_ORDER])


def with_series_positions(rows: DataFrame) -> DataFrame:
    """Add pos (0-based in series order per product) and n (rows of the product)."""
    order = [F.col(c).asc_nulls_first() for c in SERIES_ORDER]
    d = positions(rows, order, partition=["product_id"])
    return d.withColumnRenamed("pos_count", "n")


def latest_rows(rows: DataFrame) -> DataFrame:
    """The last row of each product's series."""
    return rows.groupBy("product_id").agg(F.max_by(F.struct(*[F.col(c) for c in rows.columns]), _series_key()).alias("r")).select("r.*")


def volatility_percentile(rows: DataFrame) -> DataFrame:
    """Rank of the latest 60-bar volatility among the product's non-null values,
    ties averaged: (n_less + (n_equal + 1) / 2) / n."""
    latest = latest_rows(rows).select(
        "product_id", F.col("window_end_ts").alias("latest_ts"), F.col("realized_vol_60s").alias("latest_vol")
    )
    latest = stored(latest, "latest")
    v = F.col("realized_vol_60s")
    counts = rows.join(latest, "product_id").groupBy("product_id", "latest_ts", "latest_vol").agg(
        F.count(v).alias("n"),
        F.count_if(v < F.col("latest_vol")).alias("n_less"),
        F.count_if(v == F.col("latest_vol")).alias("n_equal"),
    )
    pct = (F.col("n_less") + (F.col("n_equal") + 1) / 2.0) / F.col("n")
    return counts.select(
        "product_id", "latest_ts", "latest_vol", F.when(F.col("latest_vol").isNotNull(), pct).alias("percentile")
    )


def volatility_trend(rows: DataFrame) -> DataFrame:
    """Recent (last 60 rows) against earlier (rows n-120..n-61, or the first half
    when n < 120) mean volatility, trend ratio and score, and the spike-label
    pressure of the last 600 rows."""
    d = with_series_positions(rows)
    age = F.col("n") - F.col("pos")  # 1 for the latest row
    prev_sel = F.when(F.col("n") >= 120, (age > 60) & (age <= 120)).otherwise(
        F.col("pos") < F.greatest(F.floor(F.col("n") / 2), F.lit(1))
    )
    v = F.col("realized_vol_60s")
    agg = d.groupBy("product_id").agg(
        F.avg(F.when(age <= 60, v)).alias("recent_mean"),
        F.avg(F.when(prev_sel, v)).alias("prev_mean"),
        F.avg(F.when(age <= 600, F.col("label").cast("double"))).alias("pressure"),
    )
    recent = F.coalesce("recent_mean", F.lit(0.0))
    prev = F.greatest(F.coalesce("prev_mean", F.lit(0.0)), F.lit(1e-9))
    ratio = (recent - prev) / prev
    return agg.select(
        "product_id",
        recent.alias("recent_mean"),
        prev.alias("prev_mean"),
        ratio.alias("trend_ratio"),
        clamp(0.5 + 0.35 * ratio).alias("trend_score"),
        "pressure",
    )


def turbulence_outlook(rows: DataFrame) -> DataFrame:
    """Chances of higher turbulence over the next minute, hour and day, and a class
    label from the hour value. Calmer chances are one minus each."""
    pct = volatility_percentile(rows).select("product_id", F.col("percentile").alias("v"))
    trend = volatility_trend(rows).select("product_id", "trend_ratio", "trend_score", "pressure")
    prob = latest_rows(rows).select("product_id", F.col("logistic_probability").alias("lp"))
    d = pct.join(trend, "product_id").join(prob, "product_id")
    v = F.col("v")
    p = clamp(F.coalesce(F.col("lp"), v))
    minute = clamp(0.85 * p + 0.15 * v)
    hour = clamp(0.55 * p + 0.25 * v + 0.20 * F.col("trend_score"))
    day = clamp(0.30 * p + 0.35 * v + 0.20 * F.col("pressure") + 0.15 * F.col("trend_score"))
    out = d.select(
        "product_id", v.alias("volatility_percentile"), "trend_ratio", minute.alias("minute_up"), hour.alias("hour_up"), day.alias("day_up")
    )
    return out.withColumn(
        "outlook",
        F.when(F.col("hour_up") >= 0.67, "Higher turbulence likely")
        .when(F.col("hour_up") <= 0.33, "Calmer conditions likely")
        .otherwise("Mixed, watch closely"),
    )


def _signal(mean: Column, std: Column, count: Column) -> Column:
    """mean / max(sample std, 1e-8), a std of fewer than 2 values being 0."""
    s = F.when(count >= 2, F.coalesce(std, F.lit(0.0))).otherwise(F.lit(0.0))
    return mean / F.greatest(s, F.lit(1e-8))


def up_probability(s30: Column, s120: Column) -> Column:
    return clamp(0.5 + 0.22 * F.tanh(1.75 * (0.65 * s30 + 0.35 * s120)), 0.25, 0.75)


def bias_label(up: Column) -> Column:
    return F.when(up >= 0.57, "UP BIAS").when(up <= 0.43, "DOWN BIAS").otherwise("MIXED")


def directional_probability(rows: DataFrame) -> DataFrame:
    """Heuristic up-move probability from short (30) and medium (120) return momentum."""
    r = rows.select(*rows.columns).withColumn("_r", finite("return_1s")).where(F.col("_r").isNotNull())
    d = with_series_positions(r)
    age = F.col("n") - F.col("pos")
    agg = d.groupBy("product_id").agg(
        F.max("n").alias("returns"),
        *[
            e
            for k in (30, 120)
            for e in (
                F.avg(F.when(age <= k, F.col("_r"))).alias(f"m{k}"),
                F.stddev_samp(F.when(age <= k, F.col("_r"))).alias(f"s{k}"),
                F.count_if(age <= k).alias(f"c{k}"),
            )
        ],
    )
    up = up_probability(_signal(F.col("m30"), F.col("s30"), F.col("c30")), _signal(F.col("m120"), F.col("s120"), F.col("c120")))
    products = rows.select("product_id").distinct()
    out = products.join(agg, "product_id", "left").select(
        "product_id",
        F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
        F.when(F.col("returns").isNull(), F.lit(0.5)).otherwise(up).alias("up_probability"),
    )
    return out.withColumn("bias", bias_label(F.col("up_probability")))


def projected_move(price: Column, vol: Column, horizon_s: int, p: Column) -> Column:
    """price * max(vol, 1e-6) * sqrt(h) * (0.7 + 0.9p), held between a floor and a
    cap fraction of the price (0.15%-4% up to an hour, 0.4%-12% beyond)."""
    floor, cap = (0.0015, 0.04) if horizon_s <= 3600 else (0.004, 0.12)
    raw = price * F.greatest(vol, F.lit(1e-6)) * F.lit(float(horizon_s) ** 0.5) * (0.7 + 0.9 * p)
    move = F.least(price * cap, F.greatest(price * floor, raw))
    return F.when(vol.isNull(), price * floor).otherwise(move)


def price_scenario(rows: DataFrame) -> DataFrame:
    """Next-hour and next-day price moves on each product's latest row, with bias."""
    latest = latest_rows(rows).select(
        "product_id", F.col("midprice").alias("price"), F.col("realized_vol_60s").alias("vol"), F.col("logistic_probability").alias("lp")
    )
    direction = directional_probability(rows).select("product_id", "up_probability", "bias")
    d = latest.join(direction, "product_id")
    p = clamp(F.coalesce(F.col("lp"), F.lit(0.5)))
    price, vol = F.col("price"), finite("vol")
    hour = projected_move(price, vol, 3600, p)
    day = projected_move(price, vol, 86400, p)
    return d.select(
        "product_id",
        "price",
        "up_probability",
        "bias",
        hour.alias("hour_move"),
        day.alias("day_move"),
        (price + hour).alias("hour_up_target"),
        (price - hour).alias("hour_down_target"),
        (price + day).alias("day_up_target"),
        (price - day).alias("day_down_target"),
    )


# ------------------------------------------------------------ per-bar versions


def _chunked_series(rows: DataFrame, back: int, chunk: int = 4096) -> DataFrame:
    """Series rows laid out per (product, chunk of positions) with ``back``
    rows of the previous chunk copied in; ``home`` marks each row's own chunk."""
    d = with_series_positions(rows)
    c = F.floor(F.col("pos") / chunk).cast("bigint")
    targets = F.array_compact(F.array(c, F.when(F.pmod(F.col("pos"), chunk) >= chunk - back, c + 1)))
    d = d.withColumn("_home", c).withColumn("chunk", F.explode(targets))
    return d.withColumn("home", F.col("chunk") == F.col("_home")).drop("_home")


def _arr_mean(a: Column) -> Column:
    return F.when(F.size(a) > 0, F.aggregate(a, F.lit(0.0), lambda s, x: s + x) / F.size(a)).otherwise(F.lit(0.0))


def rolling_outlook(rows: DataFrame, window: int = 300) -> DataFrame:
    """The turbulence outlook recomputed at every bar over its last ``window`` rows.

    As the live dashboard does: the percentile is (values below + 1) / n over
    the window's non-null volatilities; the earlier mean covers the values aged
    61-120 (or the recent mean when that is 0); pressure is the share of
    predicted spikes in the window.
    """
    d = _chunked_series(rows, window - 1)
    w = Window.partitionBy("product_id", "chunk").orderBy("pos").rowsBetween(-(window - 1), 0)
    d = d.select(
        "*",
        F.collect_list(finite("realized_vol_60s")).over(w).alias("_vols"),
        F.avg(F.when(F.col("predicted_spike") == 1, 1.0).otherwise(0.0)).over(w).alias("pressure"),
    ).where("home")
    vols = F.col("_vols")
    latest = F.element_at(vols, -1)
    n = F.size(vols)
    v = F.when(n > 0, (F.size(F.filter(vols, lambda x: x < latest)) + 1) / n)
    recent = _arr_mean(F.slice(vols, F.greatest(n - 59, F.lit(1)), 60))
    prev_arr = F.when(n > 60, F.slice(vols, F.greatest(n - 119, F.lit(1)), F.least(n - 60, F.lit(60)))).otherwise(F.array().cast("array<double>"))
    prev = F.greatest(F.when(_arr_mean(prev_arr) != 0, _arr_mean(prev_arr)).otherwise(recent), F.lit(1e-9))
    ratio = (recent - prev) / prev
    trend = clamp(0.5 + 0.35 * ratio)
    p = clamp(F.coalesce(F.col("logistic_probability"), v))
    out = d.where(n > 0).select(
        "product_id",
        "window_end_ts",
        "pos",
        v.alias("volatility_percentile"),
        ratio.alias("trend_ratio"),
        trend.alias("trend_score"),
        "pressure",
        clamp(0.85 * p + 0.15 * v).alias("minute_up"),
        clamp(0.55 * p + 0.25 * v + 0.20 * trend).alias("hour_up"),
        clamp(0.30 * p + 0.35 * v + 0.20 * F.col("pressure") + 0.15 * trend).alias("day_up"),
    )
    return out.withColumn(
        "outlook",
        F.when(F.col("hour_up") >= 0.67, "Higher turbulence likely")
        .when(F.col("hour_up") <= 0.33, "Calmer conditions likely")
        .otherwise("Mixed, watch closely"),
    )


def rolling_price_scenario(rows: DataFrame, window: int = 300) -> DataFrame:
    """The price scenario recomputed at every bar from the positive finite mid
    prices among its last ``window`` rows (at least 3 are needed); returns are
    rebuilt between consecutive such prices."""
    d = _chunked_series(rows, window - 1)
    by = Window.partitionBy("product_id", "chunk").orderBy("pos")
    run, before = by.rowsBetween(Window.unboundedPreceding, 0), by.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_px", F.when(finite("midprice") > 0, F.col("midprice")))
    d = d.select("*", (F.log("_px") - F.log(F.last("_px", True).over(before))).alias("_ret"), F.last("_px", True).over(run).alias("_price"))
    # Running totals up to each row; the returns in a frame are the difference of two of them.
    totals = F.struct(F.count("_px").over(run).alias("n"), F.coalesce(F.sum("_ret").over(run), F.lit(0.0)).alias("s1"), F.coalesce(F.sum(F.col("_ret") * F.col("_ret")).over(run), F.lit(0.0)).alias("s2"))
    d = d.withColumn("_t", totals)
    priced = F.col("_px").isNotNull()
    older = Window.partitionBy("product_id", "chunk", priced).orderBy("pos")
    later = Window.partitionBy("product_id", "chunk").orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, -1)
    d = d.select("*", *[F.when(priced, F.lag("_t", m).over(older)).alias(f"_back{m}") for m in (30, 120)], F.last(F.when(priced, F.col("_t")), True).over(later).alias("_next"))
    d = d.select(
        "*",
        *[F.last(f"_back{m}", True).over(run).alias(f"_from{m}") for m in (30, 120)],
        F.lag("_next", window).over(by).alias("_first"),  # of the window's first price, whose return reaches out of it
        (F.col("_t.n") - F.coalesce(F.lag("_t.n", window).over(by), F.lit(0))).alias("_n"),
    )
    d = d.where(F.col("home") & (F.col("_n") >= 3))

    def sig(m: int) -> Column:
        c = F.least(F.col("_n") - 1, F.lit(m))
        s1, s2 = [F.col(f"_t.{s}") - F.coalesce(F.when(F.col("_n") > m, F.col(f"_from{m}.{s}")).otherwise(F.col(f"_first.{s}")), F.lit(0.0)) for s in ("s1", "s2")]
        var = F.greatest(s2 - s1 * s1 / c, F.lit(0.0)) / (c - 1)
        return s1 / c / F.greatest(F.sqrt(var), F.lit(1e-8))

    up = up_probability(sig(30), sig(120))
    price = F.col("_price")
    vol = finite("realized_vol_60s")
    p = clamp(F.coalesce(F.col("logistic_probability"), F.lit(0.5)))
    hour = projected_move(price, F.coalesce(vol, F.lit(0.0)), 3600, p)
    day = projected_move(price, F.coalesce(vol, F.lit(0.0)), 86400, p)
    return d.select(
        "product_id",
        "window_end_ts",
        "pos",
        price.alias("price"),
        up.alias("up_probability"),
        bias_label(up).alias("bias"),
        hour.alias("hour_move"),
        day.alias("day_move"),
        (price + hour).alias("hour_up_target"),
        (price - hour).alias("hour_down_target"),
        (price + day).alias("day_up_target"),
        (price - day).alias("day_down_target"),
    )
