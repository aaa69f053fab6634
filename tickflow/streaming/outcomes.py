"""Spike forecasts for every bar of a tick stream, and what became of them.

A bar's forecast is published as soon as the bar is finished. The volatility of the minute
after it then says whether the forecast was right. Late ticks correct the judgement, while
a published forecast is never taken back.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import is_finite
from tickflow.operators.features import FeatureConfig
from tickflow.operators.lookups import join_counted
from tickflow.operators.modeling import LogisticModel
from tickflow.streaming.features import SMALL, STORED, LiveFeatures
from tickflow.streaming.state import read_if_there, replace_parts

FORECASTS = "product_id string, window_end_ts timestamp, probability double, forecast int"
JUDGED = "product_id string, window_end_ts timestamp, bar long, forecast int, truth int"


class ForecastOutcomes(LiveFeatures):
    """A live feature table whose bars are scored with ``model`` and judged a minute later.

    A minute counts as a spike if the standard deviation of its returns is at least
    ``spike_from``. Bars that lack one of the model's features are not scored.
    """

    def __init__(self, spark: SparkSession, folder: str, model: LogisticModel, spike_from: float, cfg: FeatureConfig = FeatureConfig()):
        super().__init__(spark, folder, cfg)
        self.model, self.spike_from = model, spike_from

    def update(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Take in one micro-batch: publish the forecasts of finished bars, then judge."""
        changed = super().update(ticks, batch_id)
        self._judge(changed)
        return changed

    def forecasts(self) -> DataFrame:
        """Every forecast as it was published, one for each scored bar."""
        return read_if_there(self.spark, f"{self.folder}/forecasts", f"{FORECASTS}, part string").drop("part")

    def outcomes(self, drained: bool = False) -> DataFrame:
        """For each product and minute, how many forecasts were right or wrong.

        ``unresolved`` forecasts have too few returns after them. Unless the stream is
        ``drained``, so do those whose next minute isn't over by the newest tick.
        """
        judged = read_if_there(self.spark, f"{self.folder}/judged", f"{JUDGED}, chunk long, product string").filter("forecast IS NOT NULL")
        truth = F.col("truth")
        if not drained:
            newest = read_if_there(self.spark, self.progress.folder, f"{self.progress.schema}, batch_id long").agg(F.max("last_bar")).first()[0]
            truth = F.when(F.col("bar") + self.cfg.horizon < F.lit(newest), truth)
        cases = {"hits": (1, 1), "false_alarms": (1, 0), "misses": (0, 1), "quiet": (0, 0)}
        counts = [F.count_if((F.col("forecast") == forecast) & (truth == real)).alias(name) for name, (forecast, real) in cases.items()]
        minute = F.date_trunc("minute", "window_end_ts").alias("minute")
        return judged.groupBy("product_id", minute).agg(F.count("*").alias("scored"), F.count_if(truth.isNull()).alias("unresolved"), *counts)

    def _scored(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``forecast``, null where a feature is missing or not finite."""
        known = reduce(and_, [is_finite(c) for c in self.model.features])
        rows = rows.withColumn("probability", F.when(known, self.model.probability()))
        return rows.withColumn("forecast", (F.col("probability") >= self.model.threshold).cast("int"))

    def _send(self, known: DataFrame, limit: int, batch_id: int, part: str) -> None:
        super()._send(known, limit, batch_id, part)
        sent = self._scored(read_if_there(self.spark, f"{self.folder}/feed/part={part}", STORED)).filter("forecast IS NOT NULL")
        sent.select("product_id", "window_end_ts", "probability", "forecast").write.mode("overwrite").parquet(f"{self.folder}/forecasts/part={part}")

    def _judge(self, changed: DataFrame) -> None:
        """Judge the bars of changed chunks, and of the chunk before, whose last minute reaches into them."""
        first = changed.agg(F.min("first_chunk")).first()[0]
        if first is None:
            return
        rows = join_counted(self._features().filter(F.col("chunk") >= first - 1), changed, "product_id", "uses", SMALL).filter("chunk >= first_chunk - 1")
        # The first bars of a chunk also serve the windows of the chunk before.
        early = F.col("bar") - F.col("chunk") * self.spec.chunk_bars < self.cfg.horizon
        rows = rows.withColumn("window", F.explode(F.when(early, F.array("chunk", F.col("chunk") - 1)).otherwise(F.array("chunk"))))
        after = Window.partitionBy("product_id", "window").orderBy("bar").rowsBetween(1, self.cfg.horizon)
        volatility = F.when(F.count("return_1s").over(after) >= self.cfg.min_target, F.stddev_samp("return_1s").over(after))
        rows = rows.withColumn("truth", (volatility >= self.spike_from).cast("int")).filter("window = chunk")
        judged = self._scored(rows).select("product_id", "window_end_ts", "bar", "forecast", "truth", "chunk", F.col("product_id").alias("product"))
        replace_parts(judged, f"{self.folder}/judged", ["chunk", "product"])
