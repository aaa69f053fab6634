"""Embedding whitening with a covariance over distinct vectors.

Corpora repeat texts, so their embeddings repeat too, and a covariance over all rows
would describe the copies. Equal vectors are therefore grouped first, and each distinct
vector counts once (or as often as it occurs, if that is wanted). Each is whitened once,
and the rows get their vector's result back. Vectors are whole numbers on a fixed grid,
so groups, sums and distances from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace
from tickflow.operators.lookups import join_counted

LARGEST = 1e12
MERGERS = 64


def grid_vector(column: str, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for each entry; null for a vector with a null or non-finite entry.

    Entries beyond 1e12 grid steps from 0 count as that far away.
    """
    entry = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    usable = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.when(F.forall(column, usable), F.transform(column, lambda c: F.floor(entry(c)).cast("long") + offset))


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _sums(dimensions: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Halves of each number, so that a batch's weighted sums stay within 64 bits.
            x, weight = _matrix(batch["x"], dimensions), batch["weight"].to_numpy()[:, None]
            high, low = ((x >> 20) * weight).sum(axis=0), ((x & 0xFFFFF) * weight).sum(axis=0)
            yield pa.record_batch({"dimension": pa.array(range(dimensions), pa.int32()), "high": pa.array(high), "low": pa.array(low)})

    return run


def _products(centred: Callable, dimensions: int) -> Callable:
    """Each task's sum of the outer products of its centred vectors, one row for each matrix row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            vectors = centred(batch)
            total += (vectors * batch["weight"].to_numpy()[:, None]).T @ vectors
        yield pa.record_batch({"dimension": pa.array(range(dimensions), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for dimension, products in zip(batch["dimension"].to_pylist(), batch["products"]):
            total[dimension] = total.get(dimension, 0.0) + products.values.to_numpy()
    yield pa.record_batch({"dimension": pa.array(list(total), pa.int32()), "products": pa.array(list(total.values()), pa.list_(pa.float64()))})


def covariance(vectors: DataFrame, centred: Callable, dimensions: int, n: int) -> np.ndarray:
    """Covariance matrix with divisor ``n``; ``centred`` turns a batch into centred vectors."""
    rows = "dimension int, products array<double>"
    parts = vectors.mapInArrow(_products(centred, dimensions), rows)
    merged = parts.repartition(min(dimensions, MERGERS), "dimension").mapInArrow(_merged, rows)
    return np.array([row.products for row in merged.orderBy("dimension").collect()]) / n  # one row for each dimension


class Whitening:
    """Mean and principal axes of grid vectors; maps vectors to uncorrelated unit variance."""

    def __init__(self, distinct: DataFrame, dimensions: int, components: int):
        sums = distinct.select("x", "weight").mapInArrow(_sums(dimensions), "dimension int, high long, low long")
        exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
        sums = {row.dimension: (int(row.high) << 20) + int(row.low) for row in sums.groupBy("dimension").agg(*exact).collect()}
        self.n, self.dimensions = distinct.agg(F.sum("weight")).first()[0], dimensions
        self.whole, self.rest = (np.array(part) for part in zip(*(divmod(sums[i], self.n) for i in range(dimensions))))
        matrix = covariance(distinct, self.centred, dimensions, self.n)
        values, axes = np.linalg.eigh(matrix)
        order = [i for i in np.argsort(-values)[:components] if values[i] > values[-1] * dimensions * np.finfo(float).eps]
        axes = axes[:, order] * np.sign(axes[np.abs(axes[:, order]).argmax(axis=0), order])
        self.scaled_axes = axes / np.sqrt(values[order])
        self.explained = [float(values[i] / np.trace(matrix)) for i in order]

    def centred(self, batch: pa.RecordBatch) -> np.ndarray:
        return (_matrix(batch["x"], self.dimensions) - self.whole) - self.rest / self.n

    def deviations(self, batch: pa.RecordBatch) -> pa.Array:
        """Sum of (n * x - sum of all x)^2, exact; null beyond 64 bits."""
        steps = _matrix(batch["x"], self.dimensions) - self.whole
        rough = ((steps.astype(float) * self.n - self.rest) ** 2).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = ((steps * self.n - self.rest) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=rough > 9.2e18)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = self.centred(batch) @ self.scaled_axes
            yield pa.record_batch({"vector": batch["vector"], "weight": batch["weight"], "uses": batch["uses"], "deviation": self.deviations(batch), "whitened": pa.array(list(whitened), pa.list_(pa.float64()))})


def whiten(rows: DataFrame, vector_col: str = "embedding", components: int = 16, weigh_copies: bool = False, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``rows`` with a usable vector, and its ``whitened`` values on the strongest ``components``.

    Further columns: ``n`` vectors were fitted, ``deviation`` is the exact squared distance
    from the mean, times n squared (null beyond 64 bits), ``explained`` the share of the
    variance on each component, and ``identity_error`` the largest entry by which the
    covariance of the whitened vectors misses the identity. Columns of these names are
    replaced.

    A vector that is null, empty or has a null or non-finite entry is left out, as is one
    whose length isn't the most common (the longest of those). Components without variance
    are left out; if all vectors are equal, ``whitened`` is empty. Repeated rows all stay.
    """
    spark = rows.sparkSession
    work = Workspace(spark, "whitening")
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    rows = rows.withColumn("_x", grid_vector(vector_col, scale, offset)).filter(F.size("_x") > 0).drop(*added)
    rows = rows.withColumn("_vector", F.unhex(F.md5(F.array_join("_x", " ").cast("binary"))))
    grouped = rows.groupBy(F.col("_vector").alias("vector"), F.col("_x").alias("x")).agg(F.count("*").alias("uses"))
    grouped = work.keep(grouped.withColumn("weight", F.col("uses") if weigh_copies else F.lit(1).cast("long")))
    lengths = grouped.groupBy(F.size("x").alias("length")).agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), F.desc("length")).first()
    kept = [c for c in rows.columns if c not in ("_x", "_vector")]
    if lengths is None:
        empty = [F.lit(None).cast(t).alias(c) for c, t in zip(added, ("long", "long", "array<double>", "array<double>", "double"))]
        return rows.select(*kept, *empty).limit(0)

    distinct = grouped.filter(F.size("x") == lengths.length)
    fit = Whitening(distinct, lengths.length, components)
    whitened = work.keep(distinct.mapInArrow(fit, "vector binary, weight long, uses long, deviation long, whitened array<double>"))
    found = len(fit.explained)
    error = 0.0
    if found:
        spread = covariance(whitened.select("whitened", "weight"), lambda batch: _matrix(batch["whitened"], found), found, fit.n)
        error = float(np.abs(spread - np.eye(found)).max())
    whitened = whitened.select(F.col("vector").alias("_vector"), "uses", F.lit(fit.n).cast("long").alias("_n"), F.col("deviation").alias("_deviation"), F.col("whitened").alias("_whitened"))
    joined = join_counted(rows.select(*kept, "_vector"), whitened.withColumnRenamed("uses", "_uses"), "_vector", "_uses")
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return joined.select(*kept, F.col("_n").alias("n"), F.col("_deviation").alias("deviation"), F.col("_whitened").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error"))


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The whitened ``embeddings``, one row for each vector and component."""
    whitened = whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    rows = whitened.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error")
