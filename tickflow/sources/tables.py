"""Readers for the stored tables, each with its explicit schema.

``root`` is the folder that holds one ``<name>.parquet`` per table (a file or a
folder of part files); readers never infer a schema.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import parse_utc
from tickflow.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def bar_features(spark: SparkSession, root: str) -> DataFrame:
    """Stored bar features with ``window_end_ts`` parsed as a UTC instant."""
    df = read_table(spark, root, "bar_features")
    return df.withColumn("window_end_ts", parse_utc("window_end_ts", "window_end_ts"))


def spike_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Stored test-period predictions with ``window_end_ts`` parsed as UTC."""
    df = read_table(spark, root, "spike_predictions")
    return df.withColumn("window_end_ts", parse_utc("window_end_ts", "window_end_ts"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    What reads it several times doesn't compute it again, a lost executor costs nothing
    that is already written, and no cached table is left behind.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for job output under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (the shared location a
    cluster names for reliable checkpoints). Only a local-mode session without
    that setting gets one of its own, as in tests.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        import tempfile

        base = tempfile.mkdtemp(prefix="tickflow-")
        spark.conf.set("spark.checkpoint.dir", base)
    spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
