"""Rolling bar features, volatility targets and the full feature build.

Windows count bars, not seconds: the grid is dense, so bar ``t - k`` is the
k-th row before ``t``. All windows run per ``(product_id, chunk)`` (see
:mod:`tickflow.operators.bars`), so the feature stage needs no shuffle beyond
the one that laid out the chunks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators import bars as B
from tickflow.operators.labels import spike_label
from tickflow.sources.schemas import FEATURE_COLUMNS
from tickflow.sources.tables import stored


UNLABELED = [c for c in FEATURE_COLUMNS if c not in ("label", "source")]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature parameters: bar length, target horizon, EWMA span, label quantile."""

    bar_seconds: int = 1
    horizon: int = 60
    ewma_span: int = 15
    label_quantile: float = 0.75
    chunk_bars: int = 3600
    partitions: int | None = None

    @property
    def alpha(self) -> float:
        return 2.0 / (self.ewma_span + 1.0)

    @property
    def min_target(self) -> int:
        return max(10, self.horizon // 3)


def grid_spec(cfg: FeatureConfig, ahead: int) -> B.GridSpec:
    """Chunk layout for the feature windows.

    The EWMA's closed form scales values by (1-a)^-m for up to a whole
    partition of m rows, so a partition (chunk plus margins) is kept below
    the length where that factor would leave the double range.
    """
    back = max(cfg.horizon + 1, 61)
    longest = int(650.0 / -math.log(1.0 - cfg.alpha))
    chunk = min(max(cfg.chunk_bars, back, ahead), longest - back - ahead)
    return B.GridSpec(cfg.bar_seconds, chunk, back, ahead, cfg.partitions)


def _w(lo, hi) -> Window:
    return B.chunk_window().rowsBetween(lo, hi)


def log_return(dense: DataFrame) -> DataFrame:
    """return_1s = ln(mid / previous bar's mid); null unless both are positive."""
    prev = F.lag("midprice", 1).over(B.chunk_window())
    r = F.when((F.col("midprice") > 0) & (prev > 0), F.log(F.col("midprice") / prev))
    return dense.withColumn("return_1s", r)


def _lagged(c: str, n: int):
    """Value of running column ``c`` n rows back; 0 before the partition start."""
    return F.coalesce(F.lag(c, n).over(B.chunk_window()), F.lit(0))


def _next(c: str):
    """Value of running column ``c`` one row ahead; its own value on the last row."""
    return F.coalesce(F.lead(c, 1).over(B.chunk_window()), F.col(c))


def _window_std(s1: Column, s2: Column, k: Column) -> Column:
    """Sample std from a window's sum, sum of squares and count (k >= 2)."""
    var = (s2 - s1 * s1 / k) / (k - 1)
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def _carried_averages(alpha: float):
    """For each chunk of a product, the average that the chunks before it hand over.

    ``shift`` is what the handed-over average adds to the chunk's own value at its first
    return; it fades from there like everything older.
    """

    def run(chunks: pd.DataFrame) -> pd.DataFrame:
        average, last_bar, returns, rows = None, 0, 0, []
        for c in chunks.sort_values("chunk").itertuples():
            shift = 0.0
            if average is not None and pd.notna(c.first_bar):
                past = (1.0 - alpha) ** (c.first_bar - last_bar)
                shift = past / (past + alpha) * (average - c.first_return)
            rows.append((c.product_id, c.chunk, average, last_bar, returns, shift))
            if pd.notna(c.last_bar):
                average, last_bar, returns = c.last_average + c.last_share * shift, c.last_bar, returns + c.returns
        return pd.DataFrame(rows, columns=["product_id", "chunk", "past_average", "past_bar", "past_returns", "shift"]).astype({"past_average": float})

    return run


def with_ewma(df: DataFrame, alpha: float, next_start: Column, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``ewma_abs_return`` from each chunk's own average and the one handed to it.

    ``_own`` is the average over the chunk's rows alone and ``_share`` the part of its
    first value that is left in it. ``next_start`` is the first bar whose return the next
    chunk knows. One small row per chunk goes through the scan over a product's chunks.

    ``average``, ``return_bar`` and ``returns`` say what the average is after each bar, at
    which bar it last changed and how many returns are in it. ``earlier`` may give these
    for a bar before the first chunk, so that a history needn't start at its beginning.
    """
    seen = F.when(F.col("return_1s").isNotNull(), F.col("bar"))
    handed = F.when(F.col("bar") < next_start, seen)
    chunks = df.groupBy("product_id", "chunk").agg(
        F.min(seen).alias("first_bar"),
        F.min_by("abs_return", seen).alias("first_return"),
        F.max(handed).alias("last_bar"),
        F.max_by("_own", handed).alias("last_average"),
        F.max_by("_share", handed).alias("last_share"),
        F.count(handed).alias("returns"),
    )
    if earlier is not None:
        known = {"first_bar": F.lit(None).cast("long"), "first_return": F.lit(None).cast("double"), "last_bar": F.col("return_bar"), "last_average": F.col("average"), "last_share": F.lit(0.0)}
        chunks = chunks.unionByName(earlier.filter("returns > 0").withColumns(known).select(chunks.columns))
    carried = chunks.groupBy("product_id").applyInPandas(
        _carried_averages(alpha), "product_id string, chunk long, past_average double, past_bar long, past_returns long, shift double"
    )
    value = F.when(F.col("_n") > 0, F.col("_own") + F.col("_share") * F.col("shift")).otherwise(F.col("past_average"))
    joined = df.join(carried, ["product_id", "chunk"])
    joined = joined.withColumns({"average": value, "returns": F.col("_n") + F.col("past_returns"), "return_bar": F.coalesce("_last_return", "past_bar")})
    return joined.withColumn("ewma_abs_return", F.when(F.col("returns") >= 3, F.col("average")))


def rolling_features(dense: DataFrame, cfg: FeatureConfig, spec: B.GridSpec, earlier: DataFrame | None = None) -> DataFrame:
    """Add return_1s and the trailing-window features to chunked dense bars.

    Window sums, counts and standard deviations come from running totals
    (incremental per row) differenced with ``lag``/``lead``, so their cost does
    not grow with the window length. Only min/max use sliding frames.

    The EWMA of absolute returns follows y = (1-a) y + a |r| seeded with the
    first value; a null return leaves y unchanged but decays the past, so the
    next value weighs a against (1-a)^(gap+1). Each step is an affine map of y,
    and the composition of those maps is written with running sums: with m the
    count of values after the seed and E the summed log corrections of the gap
    steps, y_t = (1-a)^m_t e^E_t * sum_i b_i (1-a)^-m_i e^-E_i. The average that
    earlier chunks reached comes in through :func:`with_ewma`.
    """
    a = cfg.alpha
    f = 1.0 - a
    h = cfg.horizon
    run = B.chunk_window().rowsBetween(Window.unboundedPreceding, 0)
    before = B.chunk_window().rowsBetween(Window.unboundedPreceding, -1)

    df = log_return(dense).withColumn("abs_return", F.abs("return_1s"))
    r = F.col("return_1s")
    df = df.select(
        "*",
        F.sum(r).over(run).alias("_s1"),
        F.sum(r * r).over(run).alias("_s2"),
        F.count(r).over(run).alias("_n"),
        F.sum("tick_count").over(run).alias("_tc"),
        F.count("midprice").over(run).alias("_nm"),
        F.last(F.when(r.isNotNull(), F.col("bar")), True).over(before).alias("_prev_obs"),
        *[
            (F.max("midprice").over(B.chunk_window().rowsBetween(-(n - 1), 0))
             - F.min("midprice").over(B.chunk_window().rowsBetween(-(n - 1), 0))).alias(f"_rng{n}")
            for n in (15, 60)
        ],
    )
    for c in ("_s1", "_s2", "_n", "_tc"):
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)))

    # EWMA step parameters.
    x = F.col("abs_return")
    seed = x.isNotNull() & F.col("_prev_obs").isNull()
    gap = F.col("bar") - F.col("_prev_obs") - 1
    decay = F.pow(F.lit(f), gap + 1)
    step = x.isNotNull() & ~seed
    df = df.select(
        "*",
        F.when(step, 1).otherwise(0).alias("_step"),
        F.when(step & (gap > 0), F.log(decay / (decay + a)) - F.log(F.lit(f))).otherwise(F.lit(0.0)).alias("_corr"),
        F.when(seed, x).when(step & (gap > 0), a * x / (decay + a)).when(step, a * x).otherwise(F.lit(0.0)).alias("_b"),
    )
    df = df.select(
        "*",
        F.sum("_step").over(run).alias("_m"),
        F.sum("_corr").over(run).alias("_e"),
    )
    df = df.withColumn(
        "_p", F.sum(F.col("_b") * F.pow(F.lit(f), -F.col("_m")) * F.exp(-F.col("_e"))).over(run)
    )

    share = F.pow(F.lit(f), F.col("_m")) * F.exp(F.col("_e"))
    df = df.withColumns({"_share": share, "_own": share * F.col("_p")})

    cols = [F.col(c) for c in ("product_id", "chunk", "bar", "home", "window_end_ts", "price", "best_bid",
                               "best_ask", "tick_count", "midprice", "spread_bps", "return_1s")]
    for n in (5, 15, 60):
        cols.append((F.col("_tc") - _lagged("_tc", n)).cast("bigint").alias(f"tick_count_{n}s"))
    for n in (15, 60):
        k = F.col("_n") - _lagged("_n", n)
        vol = _window_std(F.col("_s1") - _lagged("_s1", n), F.col("_s2") - _lagged("_s2", n), k)
        cols.append(F.when(k >= 5, vol).alias(f"realized_vol_{n}s"))
        km = F.col("_nm") - _lagged("_nm", n)
        cols.append(F.when(km >= 5, F.try_divide(F.col(f"_rng{n}"), F.col("midprice"))).alias(f"price_range_{n}s"))
    # Trailing target: returns t-(h-2) .. t+1.
    k = _next("_n") - _lagged("_n", h - 1)
    tgt = _window_std(_next("_s1") - _lagged("_s1", h - 1), _next("_s2") - _lagged("_s2", h - 1), k)
    cols.append(F.when(k >= cfg.min_target, tgt).alias("sigma_future_60s"))
    # A chunk's first row has no return, as the row before it is missing there.
    last_return = F.coalesce(F.when(F.col("return_1s").isNotNull(), F.col("bar")), F.col("_prev_obs")).alias("_last_return")
    df = df.select(*cols, "abs_return", "_n", "_own", "_share", last_return)
    return with_ewma(df, a, (F.col("chunk") + 1) * spec.chunk_bars - spec.back + 1, earlier)


def unlabeled_features(ticks: DataFrame, cfg: FeatureConfig = FeatureConfig(), order: Sequence[str] = B.TICK_ORDER) -> DataFrame:
    """All feature columns but the label, one row per dense bar (home rows only)."""
    sparse = B.resample_bars(ticks, cfg.bar_seconds, order)
    spec = grid_spec(cfg, ahead=1)
    feats = rolling_features(B.chunked_dense_bars(sparse, spec), cfg, spec).where("home")
    return feats.select(*UNLABELED)


def build_features(
    ticks: DataFrame,
    cfg: FeatureConfig = FeatureConfig(),
    source: str = "replay",
    order: Sequence[str] = B.TICK_ORDER,
) -> DataFrame:
    """The 16-column feature table from coerced ticks.

    Resample, densify, forward fill, mid, log return, spread, rolling tick
    counts, realized volatility, price range, EWMA of absolute returns, the
    trailing volatility target, then a per-product quantile spike label.
    Empty input gives an empty frame with the 16 columns.
    """
    # The label thresholds read the targets before the rows are labelled.
    feats = stored(unlabeled_features(ticks, cfg, order), "features")
    labelled = spike_label(feats, cfg.label_quantile)
    return labelled.withColumn("source", F.lit(source)).select(*FEATURE_COLUMNS)


def dense_bars_with_returns(ticks: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The gap-free grid with prices carried forward, mid, spread and log return."""
    sparse = B.resample_bars(ticks, cfg.bar_seconds)
    spec = B.GridSpec(cfg.bar_seconds, cfg.chunk_bars, 1, 0, cfg.partitions)
    dense = B.chunked_dense_bars(sparse, spec)
    return log_return(dense).where("home")


def volatility_targets(ticks: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Forward target (returns t+1..t+h) beside the trailing one (t-(h-2)..t+1)."""
    h = cfg.horizon
    sparse = B.resample_bars(ticks, cfg.bar_seconds)
    spec = B.GridSpec(cfg.bar_seconds, max(cfg.chunk_bars, h + 1), h + 1, h, cfg.partitions)
    df = log_return(B.chunked_dense_bars(sparse, spec))
    fwd, trail = _w(1, h), _w(-(h - 2), 1)
    return (
        df.select(
            "product_id",
            "window_end_ts",
            "home",
            F.when(F.count("return_1s").over(fwd) >= cfg.min_target, F.stddev_samp("return_1s").over(fwd)).alias(
                "sigma_forward_60s"
            ),
            F.when(F.count("return_1s").over(trail) >= cfg.min_target, F.stddev_samp("return_1s").over(trail)).alias(
                "sigma_trailing_60s"
            ),
        )
        .where("home")
        .drop("home")
    )
