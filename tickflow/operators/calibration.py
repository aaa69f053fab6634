"""Scores turned into true odds by the best non-decreasing fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import not_nan
from tickflow.operators.ordering import in_ranges
from tickflow.sources.tables import stored


def pooled(rows: pd.Series, spikes: pd.Series) -> np.ndarray:
    """For groups in score order, the index of the first group that each shares its value with.

    Neighbours are pooled while a share of spikes doesn't rise; the comparison is exact.
    """
    starts, sizes, hits = [], [], []
    for i, (size, hit) in enumerate(zip(rows.tolist(), spikes.tolist())):
        start = i
        while starts and hits[-1] * size >= hit * sizes[-1]:
            start, size, hit = starts.pop(), size + sizes.pop(), hit + hits.pop()
        starts.append(start)
        sizes.append(size)
        hits.append(hit)
    return np.repeat(np.array(starts, np.int64), np.diff([*starts, len(rows)]))


def _pool_range(scores: pd.DataFrame) -> pd.DataFrame:
    scores = scores.sort_values("_place", ignore_index=True)
    return scores.assign(_block=pooled(scores["rows"], scores["spikes"]))


def _pool_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(["_range", "_block"], ignore_index=True)
    total = blocks.groupby(pooled(blocks["rows"], blocks["spikes"]))[["rows", "spikes"]].transform("sum")
    return blocks[["_range", "_block"]].assign(calibrated=total["spikes"] / total["rows"])


def calibrate_probabilities(preds: DataFrame, score: str = "logistic_probability") -> DataFrame:
    """For each distinct score its rows, its spikes and the calibrated odds.

    The odds never fall as the score rises and have the least squared distance from the
    labels. Rows without a score are left out; a missing label counts as no spike.

    What is pooled inside a range of scores stays together in the whole fit. So ranges
    are pooled side by side, and one task then pools what they leave: blocks whose shares
    of spikes rise within each range, which are far fewer than the scores.
    """
    scores = preds.select(not_nan(score).alias(score), (F.col("label") == 1).alias("spike")).where(F.col(score).isNotNull())
    scores = scores.groupBy(score).agg(F.count(F.lit(1)).alias("rows"), F.count_if("spike").alias("spikes"))
    placed = in_ranges(scores, [score])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    local = stored(placed.groupBy("_range").applyInPandas(_pool_range, f"{fields}, _block long"), "calibration")
    blocks = local.groupBy("_range", "_block").agg(F.sum("rows").alias("rows"), F.sum("spikes").alias("spikes"))
    odds = blocks.groupBy().applyInPandas(_pool_blocks, "_range int, _block long, calibrated double")
    return local.join(odds, ["_range", "_block"]).select(score, "rows", "spikes", "calibrated")
