"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the budget in proportion to its weight. A source that
would repeat its documents more often than allowed stops at that limit, and what it
cannot take is shared among the others, until nobody is above the limit. A source's
documents are then taken whole times, and a seeded choice of them once more.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.quality import SPACE
from tickflow.llm.storage import Workspace

LANE_ROWS = 1_000


def word_count(column: str):
    """Number of runs of characters other than ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``(source, weight)``: the weights in turn, over the sources by code point, null last.

    The list of sources is one that people write weights for, so one task can number it.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source").distinct().select("source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def capped_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources(source, source_size, weight)`` with each source's ``target``.

    Only the water level, one number, comes to the driver in each round. Its rounds
    end when no further source reaches its limit. If all do, the budget isn't used up.
    """
    limit, level = F.col("source_size") * max_epochs, 0.0
    while True:
        full = limit <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)).alias("used"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        raised = (budget - row.used) / row.weight if row.weight else math.inf
        if raised <= level or math.isinf(raised):
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level) if row.weight else limit)
        level = raised


def _copies(table: pa.Table) -> pa.Table:
    """Whole repetitions for all documents of a lane, and one more for some.

    From the largest document to the smallest, each is taken once more if that brings
    the words taken closer to those due; the small ones at the end even out the rest. The
    largest is taken if the others could not make up for it, and left if it alone is too
    much. Otherwise chance decides, as it would always or never be taken without.
    """
    table = table.take(pc.sort_indices(table, [("_size", "descending"), ("_order", "ascending")]))
    copies, due, total = [], 0.0, pc.sum(table["_size"]).as_py() or 0
    for size, source_size, target, order in zip(*(table[x].to_pylist() for x in ("_size", "source_size", "target", "_order"))):
        epochs = target / source_size if source_size else 0.0
        share = epochs - math.floor(epochs)
        due += size * share
        if copies:
            extra = due >= 0.5 * size
        else:
            missing, too_much = total * share - (total - size), size - total * share
            extra = missing > too_much if max(missing, too_much) > 0 else due >= size * (order % 1_000_003 + 1) / 1_000_003
        extra = extra and size > 0 and share > 0
        due -= size * extra
        copies.append(math.floor(epochs) + extra)
    return table.drop_columns(["_order", "_lane"]).append_column("copies", pa.array(copies, pa.int32()))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source", text_col: str = "text", share: float = 1.5, max_epochs: int = 2, seed: int = 0, size_col: str | None = None) -> DataFrame:
    """``docs`` with ``copies``, how often the mixture takes each, and the source's figures.

    ``share`` is the mixture's size as a part of all words, ``weights`` has a
    ``source`` and a ``weight`` (rotating weights if not given; a source without one
    gets nothing). A size is the number of words, or ``size_col``. Null is a source of
    its own; a document without words is never taken. Columns named ``size``,
    ``source_size``, ``target`` or ``copies`` are replaced, all others stay.
    """
    size = F.col(size_col) if size_col else word_count(text_col)
    sized = docs.withColumn("_size", size).drop("source_size", "target", "copies", "weight", "size")
    totals = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("_size").alias("source_size"), F.count("*").alias("n"))
    totals = Workspace(docs.sparkSession, "mixing").keep(totals)
    weights = rotating_weights(totals) if weights is None else weights
    weighted = totals.join(weights.toDF("_s", "weight"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").fillna({"weight": 0.0})
    plan = capped_targets(weighted, share * (totals.agg(F.sum("source_size")).first()[0] or 0), max_epochs)
    plan = plan.select(F.col("source").alias("_s"), "source_size", "target", F.ceil(F.col("n") / LANE_ROWS).cast("long").alias("_lanes"))

    planned = sized.join(plan, F.col(source_col).eqNullSafe(F.col("_s"))).drop("_s")
    order = F.xxhash64(F.lit(seed), *[c for c in docs.columns if c in ("doc_id", source_col, "_size")], "_size")
    planned = planned.withColumn("_order", order).withColumn("_lane", F.pmod("_order", "_lanes")).drop("_lanes")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in planned.drop("_order", "_lane").schema)
    return planned.groupBy(source_col, "_lane").applyInArrow(_copies, f"{schema}, copies int").withColumnRenamed("_size", "size")


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mixture itself: each document as many times as it is taken."""
    return mixed.filter("copies > 0").select(*columns, F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_")).drop("_")


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its size, its source's size and target, and the words the mixture takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sizes = Workspace(spark, "sizes").keep(docs.select("doc_id", "source", word_count("text").alias("words")))
    mixed = mix_sources(sizes, size_col="words")
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
