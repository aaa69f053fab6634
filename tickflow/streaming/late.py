"""Bars from ticks that arrive late and out of order, with an exact rule for what is too late.

Spark moves its watermark once for each micro-batch, so which late rows it drops depends on
how a stream is cut. Here the watermark follows the newest event time of the ticks that
arrived before, tick by tick; the result depends on the order of arrival alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.functions import bar_index, bar_start
from tickflow.operators.bars import QUOTES, combined_bars, partial_bars
from tickflow.operators.ordering import in_ranges
from tickflow.operators.ticks import coerce_ticks
from tickflow.streaming import run_to_end
from tickflow.streaming.state import Snapshots, read_if_there

SECOND = 1_000_000
BARS = "product_id string, window_start timestamp, last_price double, last_bid double, last_ask double, tick_count long, rows long, late_rows long"


def with_latest(ticks: DataFrame, arrival: Sequence[str], earlier: int | None = None) -> DataFrame:
    """Add ``latest``: the highest ``event`` of all rows before, in order of ``arrival``.

    ``earlier`` is the highest of the rows before the table.
    """
    placed = in_ranges(ticks, arrival)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    ranges = placed.groupBy("_range").agg(F.max("event").alias("_high")).select("_range", F.greatest(F.max("_high").over(before), F.lit(earlier).cast("long")).alias("_before"))
    within = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest(F.max("event").over(within), F.col("_before"))
    return placed.join(F.broadcast(ranges), "_range").withColumn("latest", latest).drop("_range", "_place", "_before")


class BarsWithDelay:
    """One-second bars that stay open for ``delay_s`` seconds of event time."""

    def __init__(self, spark: SparkSession, folder: str, arrival: Sequence[str] = ("ingest_ts", "tick_id"), delay_s: int = 10):
        self.spark, self.folder, self.arrival, self.delay = spark, folder, arrival, delay_s * SECOND
        self.latest = Snapshots(spark, f"{folder}/latest", "event long")
        value = lambda kind: f"struct<event_ts: timestamp, {', '.join(f'{c}: {t}' for c, t in zip(arrival, ('timestamp', 'long')))}, value: {kind}>"
        self.open = Snapshots(spark, f"{folder}/open", f"product_id string, bar long, {', '.join(f'{c} {value("double")}' for c in QUOTES)}, tick_count long, rows long, late_rows long")

    def update(self, ticks: DataFrame, batch_id: int) -> None:
        """Take in the next ticks; batches come in order of arrival."""
        before = self.latest.before(batch_id).agg(F.max("event")).first()[0]
        ticks = with_latest(coerce_ticks(ticks).withColumn("event", F.unix_micros("event_ts")), self.arrival, before)
        end = (bar_index("event_ts", 1) + 1) * SECOND
        kept = ticks.filter(F.col("latest").isNull() | (end > F.col("latest") - self.delay))
        late = F.count_if(F.col("event") < F.col("latest")).alias("late_rows")
        bars = combined_bars(self.open.before(batch_id).unionByName(partial_bars(kept, 1, ("event_ts", *self.arrival), [late])))
        newest = self.latest.write(ticks.agg(F.greatest(F.max("event"), F.lit(before).cast("long")).alias("event")), batch_id).first()[0]
        closed = (F.col("bar") + 1) * SECOND <= F.lit(newest) - self.delay
        self._emit(bars.filter(closed), str(batch_id))
        self.open.write(bars.filter(~F.coalesce(closed, F.lit(False))), batch_id)

    def _emit(self, bars: DataFrame, part: str) -> None:
        values = [F.col(c)["value"].alias(c) for c in QUOTES]
        rows = bars.select("product_id", bar_start("bar", 1).alias("window_start"), *values, "tick_count", "rows", "late_rows")
        rows.write.mode("overwrite").parquet(f"{self.folder}/bars/part={part}")

    def follow(self, stream: DataFrame, finish: bool = False) -> BarsWithDelay:
        """Take in all that ``stream`` has. ``finish`` also emits the bars that are still open."""
        run_to_end(stream.writeStream.foreachBatch(self.update), f"{self.folder}/checkpoint")
        if finish:
            last = read_if_there(self.spark, self.latest.folder, "event long, batch_id long").agg(F.max("batch_id")).first()[0]
            if last is not None:
                self._emit(self.open.before(last + 1), f"{last}-end")
        return self

    def read(self) -> DataFrame:
        """All bars emitted so far."""
        return read_if_there(self.spark, f"{self.folder}/bars", f"{BARS}, part string").drop("part")
