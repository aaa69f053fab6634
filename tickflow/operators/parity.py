"""Whether features that were stored live equal those replayed for the same bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import is_finite, not_nan
from tickflow.sources.schemas import MODEL_FEATURES

COMPARED = ["midprice", *MODEL_FEATURES, "sigma_future_60s", "label"]


def replay_live_parity(features: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """For each product with live rows and each compared column, how live and replayed values differ.

    Rows that are equal in all columns count once. Each live row meets every replayed row
    of its product and time; one without a product or time meets none. NaN counts as
    missing. Two values agree if both are missing, if they are equal, or if they lie
    within ``tolerance`` of the larger magnitude.
    """
    values = features.select("product_id", "window_end_ts", "source", *[not_nan(c).alias(c) for c in COMPARED], *[c for c in features.columns if c not in {"product_id", "window_end_ts", "source", *COMPARED}])
    rows = values.distinct()

    def side(source: str) -> DataFrame:
        return rows.where(F.col("source") == source).select("product_id", "window_end_ts", F.struct(*COMPARED).alias(source))

    pairs = side("live").join(side("replay"), ["product_id", "window_end_ts"], "left")
    paired = F.col("replay").isNotNull()
    sums = [F.count_if(~paired).alias("unmatched"), F.count_if(paired).alias("pairs")]
    for c in COMPARED:
        live, replay = F.col(f"live.{c}"), F.col(f"replay.{c}")
        gap = F.when(is_finite(live) & is_finite(replay), F.abs(live - replay))
        near = F.coalesce(gap <= tolerance * F.greatest(F.abs(live), F.abs(replay)), F.lit(False))
        differs = paired & ~live.eqNullSafe(replay) & ~near
        sums.append(F.struct(F.lit(c).alias("column"), F.count_if(differs).alias("differing"), F.max(gap).alias("max_diff"), F.min(F.when(differs, F.col("window_end_ts"))).alias("first_diff_ts")).alias(f"of_{c}"))
    found = pairs.groupBy("product_id").agg(*sums)
    found = found.select("product_id", "unmatched", "pairs", F.inline(F.array(*[f"of_{c}" for c in COMPARED])))
    return found.select("product_id", "column", "unmatched", "pairs", "differing", "max_diff", "first_diff_ts")
