"""Feature-store and prediction-file sinks.

The feature store is Parquet partitioned by bar date, so a refresh can replace
single dates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickflow.sources import schemas


def write_feature_store(features: DataFrame, path: str, keep_other_dates: bool = False) -> None:
    """Replace the store at ``path`` by ``features``.

    With ``keep_other_dates``, only the dates that ``features`` has are replaced.
    """
    (
        features.withColumn("date", F.to_date("window_end_ts"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_dates else "static")
        .partitionBy("date")
        .parquet(path)
    )


def replace_date(features: DataFrame, path: str, date: datetime.date) -> None:
    """Make the rows of ``features`` on ``date`` all that the store holds of that date, even if there are none.

    Files of other dates stay as they are.
    """
    features.filter(F.to_date("window_end_ts") == F.lit(date)).write.mode("overwrite").parquet(f"{path}/date={date}")


def read_feature_store(spark: SparkSession, path: str, with_date: bool = False) -> DataFrame:
    """Read the store back with the 16 feature columns, and before them the bar's ``date`` if wanted."""
    schema = StructType(schemas.FEATURES.fields + [StructField("date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*["date"] * with_date, *schemas.FEATURE_COLUMNS)


def write_predictions_csv(preds: DataFrame, path: str) -> None:
    """Write predictions as CSV with a header; times as ISO-8601 UTC text."""
    (
        preds.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_predictions_csv(spark: SparkSession, path: str, schema, rename: bool = True) -> DataFrame:
    """Read predictions CSV back. With ``rename``, a ``probability`` column is
    renamed ``logistic_probability`` when the file has none of that name."""
    df = (
        spark.read.option("header", True)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .schema(schema)
        .csv(path)
    )
    if rename and "probability" in df.columns and "logistic_probability" not in df.columns:
        df = df.withColumnRenamed("probability", "logistic_probability")
    return df
