"""A feature table kept up to date while ticks stream in.

The table ends equal to the batch featurizer over all ticks received, whatever the cut
into micro-batches. Bars are stored in chunks of about an hour. A batch computes again only
the chunks that its ticks reach, from the earliest of a product on; what happened before
comes from the last stored bar ahead of them. Late ticks thus correct the table, while the
feed of finished bars sends each bar once and never takes it back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import bars as B
from tickflow.operators.features import UNLABELED, FeatureConfig, grid_spec, rolling_features
from tickflow.operators.labels import spike_label
from tickflow.operators.lookups import join_counted
from tickflow.sources.schemas import FEATURE_COLUMNS, FEATURES
from tickflow.sources.tables import stored
from tickflow.streaming import run_to_end
from tickflow.streaming.state import Snapshots, read_if_there, replace_parts

STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEATURES.fields if f.name in UNLABELED)
CARRIED = "bar long, price double, best_bid double, best_ask double, average double, return_bar long, returns long"
PROGRESS = "product_id string, first_bar long, last_bar long, sent_to long"
SMALL = 100_000


class LiveFeatures:
    """The stored feature table, the feed of finished bars, and what is needed to go on.

    ``order`` names the columns that put ticks of one bar in order.
    """

    def __init__(self, spark: SparkSession, folder: str, cfg: FeatureConfig = FeatureConfig(), order: Sequence[str] = B.TICK_ORDER):
        self.spark, self.folder, self.cfg, self.order = spark, folder, cfg, order
        self.spec = grid_spec(cfg, ahead=1)
        self.progress = Snapshots(spark, f"{folder}/progress", PROGRESS)

    def update(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Take in the typed ``ticks`` of one micro-batch.

        Returns the products whose features changed, each with the first chunk that did.
        """
        chunk_of = lambda bar: F.floor(bar / F.lit(self.spec.chunk_bars)).cast("long")
        parts = B.partial_bars(ticks, self.cfg.bar_seconds, self.order)
        replace_parts(parts.withColumns({"chunk": chunk_of(F.col("bar")), "batch_id": F.lit(batch_id)}), f"{self.folder}/bars", ["chunk", "batch_id"])

        bars = self._bars(parts.schema).filter(F.col("batch_id") <= batch_id)
        new = bars.filter(F.col("batch_id") == batch_id).groupBy("product_id").agg(F.min("bar").alias("low"), F.max("bar").alias("high"))
        before = self.progress.before(batch_id)
        # A bar's target takes in the return after it, so the bar before a new one changes too.
        reached = new.join(before, "product_id", "left").select("product_id", chunk_of(F.least(F.col("low") - 1, F.col("last_bar"))).alias("first_chunk"), F.lit(1).alias("uses"))
        reached = Snapshots(self.spark, f"{self.folder}/reached", "product_id string, first_chunk long, uses int").write(reached, batch_id)
        self._compute(bars, reached)

        known = before.join(new, "product_id", "full").select("product_id", F.least("first_bar", "low").alias("first_bar"), F.greatest("last_bar", "high").alias("last_bar"), "sent_to", F.col("first_bar").alias("sent_from"))
        known = Snapshots(self.spark, f"{self.folder}/known", f"{PROGRESS}, sent_from long").write(known, batch_id)
        # A bar is finished when the bar after it is over as well, by the newest tick of any product.
        newest = known.agg(F.max("last_bar")).first()[0]
        if newest is not None:
            self._send(known, newest - 2, batch_id, str(batch_id))
        return reached

    def follow(self, stream: DataFrame, checkpoint: str, prepare: Callable[[DataFrame, int], DataFrame], finish: bool = False) -> LiveFeatures:
        """Take in everything that ``stream`` has; ``prepare`` makes typed ticks of a batch.

        ``finish`` also sends the last bars, when no more ticks are to come.
        """
        run_to_end(stream.writeStream.foreachBatch(lambda batch, batch_id: self.update(prepare(batch, batch_id), batch_id)), checkpoint)
        if finish:
            self.finish()
        return self

    def finish(self) -> None:
        """Send the bars that are still open after the last batch."""
        batch_id = read_if_there(self.spark, self.progress.folder, f"{PROGRESS}, batch_id long").agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            return
        known = stored(self.progress.before(batch_id + 1).withColumn("sent_from", F.col("first_bar")), "progress")
        newest = known.agg(F.max("last_bar")).first()[0]
        if newest is not None:
            self._send(known, newest, batch_id, f"{batch_id}-end")

    def read(self, source: str = "live") -> DataFrame:
        """The 16-column table. Labels depend on all targets so far, so they are set when it is read."""
        return spike_label(self._features(), self.cfg.label_quantile).withColumn("source", F.lit(source)).select(*FEATURE_COLUMNS)

    def feed(self) -> DataFrame:
        """Every bar that has been sent, as it was then."""
        return read_if_there(self.spark, f"{self.folder}/feed", f"{STORED}, part string").drop("part")

    def _bars(self, schema) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        return read_if_there(self.spark, f"{self.folder}/bars", f"{fields}, chunk long, batch_id long")

    def _features(self) -> DataFrame:
        return read_if_there(self.spark, f"{self.folder}/features", f"{STORED}, {CARRIED}, chunk long, product string")

    def _compute(self, bars: DataFrame, reached: DataFrame) -> None:
        """Write the chunks of each product from its ``first_chunk`` on.

        The bars before it that its windows reach are read as well, and the stored bar ahead
        of these stands for everything earlier.
        """
        first = reached.agg(F.min("first_chunk")).first()[0]
        if first is None:
            return
        start = F.col("first_chunk") * self.spec.chunk_bars - self.spec.back
        mine = join_counted(bars.filter(F.col("chunk") >= first - 1), reached, "product_id", "uses", SMALL).filter(F.col("bar") >= start)
        sparse = B.merged_bars(mine.select("product_id", "bar", *B.QUOTES, "tick_count", "rows"))
        past = join_counted(self._features().filter(F.col("chunk") >= first - 2), reached, "product_id", "uses", SMALL)
        anchor = past.filter(F.col("bar") == start - 1).select("product_id", "bar", F.col("price").alias("last_price"), F.col("best_bid").alias("last_bid"), F.col("best_ask").alias("last_ask"), F.lit(0).cast("long").alias("tick_count"), F.lit(0).cast("long").alias("rows"))
        # The first return in a chunk's windows is the one after ``start``.
        earlier = past.filter(F.col("bar") == start).select("product_id", (F.col("first_chunk") - 1).alias("chunk"), "average", "return_bar", "returns")
        # The grid reads the bars several times; stored, they are merged only once.
        dense = B.chunked_dense_bars(stored(sparse.unionByName(anchor), "bars"), self.spec)
        dense = join_counted(dense, reached, "product_id", "uses", SMALL).filter("chunk >= first_chunk").drop("first_chunk")
        features = rolling_features(dense, self.cfg, self.spec, earlier).filter("home")
        carried = [c.split()[0] for c in CARRIED.split(", ")]
        # Products come first, as Spark lists the folders below many others side by side, but those below few one after another.
        replace_parts(features.select(*UNLABELED, *carried, "chunk", F.col("product_id").alias("product")), f"{self.folder}/features", ["product", "chunk"])

    def _send(self, known: DataFrame, limit: int, batch_id: int, part: str) -> None:
        """Write the bars up to ``limit`` that haven't been sent to the feed, and how far it now is."""
        sent_to = F.greatest("sent_to", F.when(F.col("first_bar") <= limit, F.least("last_bar", F.lit(limit))))
        waiting = known.filter(~sent_to.eqNullSafe(F.col("sent_to")) | (F.col("first_bar") < F.col("sent_from")))
        waiting = waiting.select("product_id", "sent_to", "sent_from", "first_bar", F.lit(1).alias("uses"))
        low = waiting.agg(F.min(F.when(F.col("first_bar") < F.col("sent_from"), F.col("first_bar")).otherwise(F.coalesce("sent_to", "first_bar")))).first()[0]
        if low is None:
            self.progress.write(known.select("product_id", "first_bar", "last_bar", "sent_to"), batch_id)
            return
        rows = self._features().filter(F.col("chunk") >= low // self.spec.chunk_bars)
        rows = join_counted(rows, waiting.drop("first_bar"), "product_id", "uses", SMALL)
        unsent = F.col("sent_to").isNull() | (F.col("bar") > F.col("sent_to")) | (F.col("bar") < F.col("sent_from"))
        rows.filter(unsent & (F.col("bar") <= limit)).select(*UNLABELED).write.mode("overwrite").parquet(f"{self.folder}/feed/part={part}")
        self.progress.write(known.select("product_id", "first_bar", "last_bar", sent_to.alias("sent_to")), batch_id)
