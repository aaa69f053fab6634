"""The live path from feed messages to features, in two streaming queries with a topic between them.

The first turns landed messages into tick records and archives them. The second reads
nothing but these records and keeps the feature table. Each has its own checkpoint, so
either can stop and go on. A topic may hold a record twice after a restart of the first;
every record says which batch it was published in and which of its equals it is, and the
second query leaves out what it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.operators.feed import MESSAGE_TIMES, ingest_messages, route_messages
from tickflow.operators.features import FeatureConfig
from tickflow.operators.ticks import coerce_ticks
from tickflow.sources.tables import stored
from tickflow.streaming import run_to_end, topic_records, topic_source
from tickflow.streaming.features import LiveFeatures
from tickflow.streaming.state import Snapshots, read_if_there, replace_parts

TICK_RECORD = (
    "message_id bigint, event_pos int, ticker_pos int, event_ts string, ingest_ts timestamp, product_id string, "
    "channel string, price double, best_bid double, best_ask double, best_bid_quantity double, "
    "best_ask_quantity double, volume_24h double, source_sequence bigint"
)
# What features need of a record. The time of arrival stays text, as ticks are typed later.
PRICE_RECORD = (
    "message_id bigint, event_pos int, ticker_pos int, event_ts string, ingest_ts string, product_id string, "
    "price double, best_bid double, best_ask double"
)
RECORD_KEY = "published_batch long, message_id long, event_pos int, ticker_pos int, copy int"
RECORD_ORDER = ("event_ts", "ingest_ts", "message_id", "event_pos", "ticker_pos")


def publish_ticks(spark: SparkSession, messages: DataFrame, folder: str) -> StreamingQuery:
    """Publish the ticks of all landed ``messages`` that are there, and archive them.

    Ticks go to ``folder/topic`` as JSON records keyed by product and to ``folder/archive``
    by event date and product. The connections' first message and last heartbeat are
    kept from batch to batch, so messages of a connection must arrive in the order in which
    they were received. A repeated batch replaces what it wrote before.
    """
    connections = Snapshots(spark, f"{folder}/connections", "connection_id long, first_ts timestamp, last_ts timestamp")

    def publish(batch: DataFrame, batch_id: int) -> None:
        routed = stored(route_messages(batch).drop("payload"), "messages")  # payloads are parsed only here
        times = routed.select(*MESSAGE_TIMES)
        before = connections.before(batch_id)
        known = before.select(F.lit(None).cast("long").alias("message_id"), "connection_id", F.expr("stack(2, first_ts, 'connected', last_ts, 'heartbeat') as (received_ts, route)"))
        ticks = ingest_messages(routed, times.unionByName(known.filter("received_ts is not null")))
        copies = Window.partitionBy("message_id", "event_pos", "ticker_pos").orderBy("event_ts")
        ticks = stored(ticks.withColumns({"published_batch": F.lit(batch_id), "copy": F.row_number().over(copies)}), "ticks")
        topic_records(ticks).write.mode("overwrite").json(f"{folder}/topic/batch_id={batch_id}")
        buckets = {"event_date": F.substring("event_ts", 1, 10), "archived_product_id": F.col("product_id"), "batch_id": F.lit(batch_id)}
        replace_parts(ticks.drop("published_batch", "copy").withColumns(buckets), f"{folder}/archive", list(buckets), "json")

        seen = times.groupBy("connection_id").agg(F.min("received_ts").alias("first_ts"), F.max(F.when(F.col("route") == "heartbeat", F.col("received_ts"))).alias("last_ts"))
        connections.write(before.union(seen).groupBy("connection_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")), batch_id)

    return run_to_end(messages.writeStream.foreachBatch(publish), f"{folder}/checkpoint-publisher")


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The tick records stored at ``path``."""
    records = read_if_there(spark, path, "key string, value string", "json")
    return records.select(F.from_json("value", f"{TICK_RECORD}, published_batch long, copy int").alias("tick")).select("tick.*")


def published_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every published tick once."""
    return read_topic(spark, f"{folder}/topic/*").drop("published_batch", "copy")


def unseen(spark: SparkSession, records: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """``records`` without those that this batch has twice or an earlier batch had.

    Only keys of the same published batches are looked up, however long the topic is.
    """
    keys = [field.split()[0] for field in RECORD_KEY.split(", ")]
    records = stored(records, "records")
    # Records come twice only after a restart. The keys alone show it, so the records mostly stay where they are.
    if records.count() > records.select(*keys).distinct().count():
        records = stored(records.dropDuplicates(keys), "records")
    batches = [row[0] for row in records.select("published_batch").distinct().collect()]  # as many as there are new files
    had = read_if_there(spark, folder, f"{RECORD_KEY}, batch_id long")
    had = had.filter(F.col("published_batch").isin(batches) & (F.col("batch_id") < batch_id))
    if not had.isEmpty():
        records = stored(records.join(had, keys, "left_anti"), "records")
    replace_parts(records.select(*keys, F.lit(batch_id).alias("batch_id")), folder, ["published_batch", "batch_id"])
    return records


def follow_ticks(spark: SparkSession, folder: str, cfg: FeatureConfig = FeatureConfig(), fmt: str = "json", finish: bool = False, **options) -> LiveFeatures:
    """Keep the feature table at ``folder/features`` over the tick records of a topic.

    Takes what is there, from the earliest record on. By default the topic is the one in
    ``folder``; ``fmt`` and ``options`` name another, as for :func:`topic_source`.
    ``finish`` also closes the last bars, when no more ticks are to come.
    """
    options = options or {"path": f"{folder}/topic", "maxFilesPerTrigger": 100}
    records = topic_source(spark, f"{PRICE_RECORD}, published_batch long, copy int", fmt, **options)

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        return coerce_ticks(unseen(spark, batch, f"{folder}/seen", batch_id))

    table = LiveFeatures(spark, f"{folder}/features", cfg, RECORD_ORDER)
    return table.follow(records, f"{folder}/checkpoint-features", prepare, finish)
