"""Tables that a streaming job keeps from one micro-batch to the next.

Spark repeats a micro-batch that was stopped halfway, with the same rows and number.
Whatever a batch writes therefore lies in a folder of its own number and is overwritten
when the batch is repeated, and a batch reads only what those before it wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickflow.streaming import MICROSECONDS


def read_if_there(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Snapshots:
    """A small table of which each micro-batch writes a new version."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def before(self, batch_id: int) -> DataFrame:
        """The version that the batch before ``batch_id`` left."""
        return read_if_there(self.spark, f"{self.folder}/batch_id={batch_id - 1}", self.schema)

    def write(self, table: DataFrame, batch_id: int) -> DataFrame:
        """Write this batch's version and read it back."""
        table.write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")
        return self.before(batch_id + 1)


def replace_parts(table: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``table`` in parts by the columns ``by``; only the parts that it has are replaced."""
    writer = table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("ignoreNullFields", "false").option("timestampFormat", MICROSECONDS)
    writer.partitionBy(*by).format(fmt).save(path)
