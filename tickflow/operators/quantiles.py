"""Exact quantiles without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a hot group (one product with a third of all bars) ends up in one
task. Here the wanted ranks are first bracketed by an approximate sketch
(bounded memory per group), and only the values inside the bracket are
ranked exactly:

1. sketch: per group, ``n`` and the approximate values at ``q - e`` and
   ``q + e`` (``e`` = 3 / accuracy, three times the sketch's rank error).
   The sketch answers rank ceil(p n), up to two ranks above floor(q (n-1)),
   so the bracket is sure to hold the wanted ranks once n > accuracy; smaller
   groups (at most ``accuracy`` values) use their whole range;
2. one pass classifies every value as below, inside or above the bracket and
   counts, with map-side combining, the rows below and each distinct value
   inside (about ``6n / accuracy`` of them);
3. a window per (group, quantile) over the bracket values finds the values at
   ranks ``floor(q(n-1))`` and the next one, which are interpolated linearly.

The result equals numpy/pandas ``quantile(q)`` with linear interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.sources.tables import stored

_ALL = "__all_rows"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    qs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``keys``.

    Null and NaN values are left out. Output: ``keys``, ``quantile``, ``n``
    (values in the group) and ``value``; groups without values give no rows.
    ``keys`` may be empty for one pooled result.
    """
    keys = list(keys)
    no_keys = not keys
    if no_keys:
        df = df.withColumn(_ALL, F.lit(0))
        keys = [_ALL]
    qs = [float(q) for q in qs]
    eps = 3.0 / accuracy
    probs = sorted({0.0, 1.0} | {min(1.0, max(0.0, p)) for q in qs for p in (q - eps, q + eps)})
    idx = {p: i + 1 for i, p in enumerate(probs)}

    vals = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    sketch = vals.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", probs, accuracy).alias("cuts"),
    )
    brackets = sketch.select(
        *keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("quantile"),
                        F.when(F.col("n") > accuracy, F.element_at("cuts", idx[min(1.0, max(0.0, q - eps))]))
                        .otherwise(F.element_at("cuts", idx[0.0]))
                        .alias("lo"),
                        F.when(F.col("n") > accuracy, F.element_at("cuts", idx[min(1.0, max(0.0, q + eps))]))
                        .otherwise(F.element_at("cuts", idx[1.0]))
                        .alias("hi"),
                    )
                    for q in qs
                ]
            )
        ).alias("b"),
    ).select(*keys, "n", "b.quantile", "b.lo", "b.hi")

    # Stored, the brackets have a known size; few groups are then broadcast and no value is shuffled to meet them.
    brackets = stored(brackets, "brackets")
    side = F.when(F.col("v") < F.col("lo"), -1).when(F.col("v") > F.col("hi"), 1).otherwise(0)
    counted = (
        vals.join(brackets, keys)
        .select(*keys, "n", "quantile", side.alias("side"), F.when(side == 0, F.col("v")).alias("bv"))
        .where(F.col("side") <= 0)
        .groupBy(*keys, "n", "quantile", "side", "bv")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # Rows below the bracket sort first, so the running count of a bracket
    # value is one past the rank of its last copy.
    order = Window.partitionBy(*keys, "quantile").orderBy("side", "bv").rowsBetween(Window.unboundedPreceding, 0)
    inside = counted.withColumn("end", F.sum("c").over(order)).where(F.col("side") == 0)
    pos = F.col("quantile") * (F.col("n") - 1)
    r_lo = F.floor(pos).cast("bigint")
    r_hi = F.least(r_lo + 1, F.col("n") - 1)
    frac = pos - r_lo
    first = F.col("end") - F.col("c")
    hit_lo = (r_lo >= first) & (r_lo < F.col("end"))
    hit_hi = (r_hi >= first) & (r_hi < F.col("end"))
    picked = inside.groupBy(*keys, "quantile", "n").agg(
        F.max(F.when(hit_lo, F.col("bv"))).alias("v_lo"),
        F.max(F.when(hit_hi, F.col("bv"))).alias("v_hi"),
        F.first(frac).alias("frac"),
    )
    out = picked.select(
        *keys,
        "quantile",
        "n",
        F.when(F.col("v_lo") == F.col("v_hi"), F.col("v_lo"))
        .otherwise(F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac"))
        .alias("value"),
    )
    if no_keys:
        out = out.drop(_ALL)
    return out


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str, named: dict[str, float], **kw) -> DataFrame:
    """One row per group with one column per named quantile, e.g. {"q1": .25}."""
    q = exact_quantiles(df, keys, value, sorted(set(named.values())), **kw)
    aggs = [F.max(F.when(F.col("quantile") == F.lit(float(p)), F.col("value"))).alias(name) for name, p in named.items()]
    if keys:
        return q.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
    return q.agg(F.max("n").alias("n"), *aggs)


def approx_quantile_rank(df: DataFrame, keys: Sequence[str], value: str, q: float, accuracy: int = 10000) -> DataFrame:
    """A value whose rank share is within 1/accuracy of ``q``, per group (bounded memory)."""
    return df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"), F.percentile_approx(value, float(q), accuracy).alias("value")
    )
