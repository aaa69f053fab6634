"""Row positions and running totals in a total order, without one-partition windows.

A window with no PARTITION BY (or partitioned by a hot key) runs in one task. Instead,
the rows are sorted over all and stored in ranges of about equal size, whose number grows
with the rows. A small table with one row for each range then says what comes before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.sources.tables import stored

ROWS_PER_RANGE = 1_000_000


def in_ranges(df: DataFrame, order: Sequence[str | Column], rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with ``_range``, numbered in ``order``, and ``_place``, the row's place in its range from 0.

    The result is stored, as the limits between ranges come from a sample that another run
    would draw differently. Rows that are equal in ``order`` share a range.
    """
    ranges = df.count() // rows_per_range + 1
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return stored(placed.select("*", F.spark_partition_id().alias("_range"), place.alias("_place")), "ranges")


def running_totals(df: DataFrame, partition: Sequence[str], order: Sequence[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Add running sums of ``sums`` in ``order`` within each ``partition`` group.

    Each running sum includes the current row; rows tied in ``order`` are summed in
    arbitrary order.
    """
    d = in_ranges(df.withColumns({f"_v_{k}": e for k, e in sums.items()}), [*partition, *order])
    keys = [*partition, "_range"]
    totals = d.groupBy(*keys).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in sums])
    before = Window.partitionBy(*partition).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    so_far = Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    d = d.join(offsets, keys).withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(so_far) for k in sums})
    return d.drop("_range", "_place", *[f"_{part}_{k}" for k in sums for part in "vo"])


def positions(df: DataFrame, order: Sequence[str | Column], partition: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """Add the 0-based position of every row in ``order`` within ``partition``.

    ``<name>_count`` is the number of rows of the partition. Rows tied on every sort
    column get consecutive positions in arbitrary order.
    """
    d = in_ranges(df, [*partition, *order])
    keys = [*partition, "_range"]
    counts = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"), F.min("_place").alias("_first"))
    group = Window.partitionBy(*partition)
    before = F.sum("_c").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*keys, (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_c").over(group).alias(f"{name}_count"))
    return d.join(offsets, keys).withColumn(name, F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift")
