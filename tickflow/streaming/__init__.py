"""Structured Streaming jobs: ingest, bars, per-product status, alerts and the
continuously refreshed feature store.

Every query writes through a checkpointed sink, so a stopped query resumes
where it left off: file sinks are exactly once, and the feature-store refresh
rewrites whole partitions per micro-batch, so a replayed batch rewrites the
same rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.functions import parse_utc
from tickflow.sources.schemas import TICK

# Without it, JSON keeps only milliseconds.
MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def tick_stream(spark: SparkSession, path: str, files_per_trigger: int = 1, fmt: str = "parquet") -> DataFrame:
    """Tick files arriving under ``path`` as a stream, read with the tick schema."""
    return spark.readStream.schema(TICK).option("maxFilesPerTrigger", files_per_trigger).format(fmt).load(path)


def topic_source(spark: SparkSession, schema, fmt: str = "kafka", **options) -> DataFrame:
    """Records of a message topic decoded from their JSON ``value``.

    With ``fmt="kafka"`` the options name the brokers and topic
    (``kafka.bootstrap.servers``, ``subscribe``); reading starts from the
    earliest offset, 500 records per trigger. With a file format, ``path`` is a
    folder that holds the topic's records as files, oldest first.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        defaults = {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}
    else:
        defaults = {"recursiveFileLookup": "true"}
        reader = reader.schema("key string, value string")
    for k, v in {**defaults, **options}.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.from_json(F.col("value").cast("string"), schema).alias("r")).select("r.*")


def topic_records(df: DataFrame, key: str = "product_id") -> DataFrame:
    """Rows as topic records: ``key`` and the whole row as one JSON ``value``."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": MICROSECONDS}).alias("value"))


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a query over everything available now, then stop; resumable from ``checkpoint``."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


@contextmanager
def shuffle_partitions(spark: SparkSession, number: int | None) -> Iterator[None]:
    """Queries started inside deal their rows, and the state they keep, into ``number`` partitions.

    A query keeps the number that its checkpoint began with. None leaves the session's number.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, number or before)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_event_time(ticks: DataFrame) -> DataFrame:
    """Parse the tick times of a stream (a text that does not parse fails the query)."""
    return ticks.withColumn("event_ts", parse_utc("event_ts", "event_ts")).withColumn(
        "ingest_ts", parse_utc("ingest_ts", "ingest_ts")
    )
