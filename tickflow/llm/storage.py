"""Tables that a job keeps between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.sources.tables import scratch_dir


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that one run of a job writes to.

    Writing a step's table and reading it back cuts the lineage, so a lost
    executor costs at most the step that was running. A job's result may still
    read these tables, so they stay until the cluster clears its checkpoints.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_dir(spark, purpose)
        self.tables = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads it back."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
