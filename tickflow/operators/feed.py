"""Feed messages: routing, flattening into ticks, heartbeat timeouts, stale periods.

Per-connection "last heartbeat before this message" lookups are as-of lookups
over time. They run per (connection, hour) window partition; a small
per-hour summary carries the last reference time across hour edges, so one
long connection never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions import not_nan, parse_utc, utc_text
from tickflow.sources.schemas import ENVELOPE
from tickflow.sources.tables import stored

ROUTES = ("malformed", "control", "heartbeat", "data")
MESSAGE_TIMES = ("message_id", "connection_id", "received_ts", "route")
TICK_NUMBERS = {
    "price": "price",
    "best_bid": "best_bid",
    "best_ask": "best_ask",
    "best_bid_quantity": "best_bid_quantity",
    "best_ask_quantity": "best_ask_quantity",
    "volume_24h": "volume_24_h",
}


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``env`` (the envelope read against the explicit nested schema) and
    ``is_object`` (the payload is a JSON object). Malformed payloads are set
    aside as nulls rather than failing the job."""
    is_obj = F.json_object_keys("payload").isNotNull()
    env = F.from_json("payload", ENVELOPE, {"mode": "PERMISSIVE"})
    return messages.withColumn("is_object", is_obj).withColumn("env", F.when(is_obj, env))


def route_expr() -> Column:
    t, ch = F.col("env.type"), F.col("env.channel")
    return (
        F.when(~F.col("is_object"), F.lit("malformed"))
        .when(t.isin("subscriptions", "error"), F.lit("control"))
        .when(ch == "heartbeats", F.lit("heartbeat"))
        .otherwise(F.lit("data"))
    )


def route_messages(messages: DataFrame) -> DataFrame:
    """Class every message as malformed, control, heartbeat or data."""
    return parse_envelopes(messages).withColumn("route", route_expr())


def _lenient_double(s: Column) -> Column:
    return not_nan(s.try_cast("double"))


def _integral(s: Column) -> Column:
    d = s.try_cast("decimal(38,6)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def normalize_messages(parsed: DataFrame) -> DataFrame:
    """One tick record per ticker entry of every JSON-object message.

    Entries without a non-empty product id are dropped. ``event_ts`` is the
    first non-empty of the ticker's event time, the envelope timestamp and the
    receive time as ISO text. Numbers are parsed leniently (empty, unparsable
    or NaN text gives null). Positions of the event and the ticker are kept.
    """
    d = parsed.where("is_object").select(
        "message_id", "received_ts", "env", F.posexplode(F.col("env.events")).alias("event_pos", "event")
    )
    d = d.select(
        "message_id", "received_ts", "env", "event_pos", F.posexplode(F.col("event.tickers")).alias("ticker_pos", "t")
    )
    d = d.where(F.col("t.product_id").isNotNull() & (F.col("t.product_id") != ""))
    received_text = utc_text("received_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    event_ts = F.coalesce(
        F.nullif(F.col("t.event_time"), F.lit("")), F.nullif(F.col("env.timestamp"), F.lit("")), received_text
    )
    return d.select(
        "message_id",
        F.col("event_pos").cast("int").alias("event_pos"),
        F.col("ticker_pos").cast("int").alias("ticker_pos"),
        event_ts.alias("event_ts"),
        F.col("received_ts").alias("ingest_ts"),
        F.col("t.product_id").alias("product_id"),
        F.coalesce(F.col("env.channel"), F.lit("")).alias("channel"),
        *[_lenient_double(F.col(f"t.{src}")).alias(dst) for dst, src in TICK_NUMBERS.items()],
        _integral(F.col("env.sequence_num")).alias("source_sequence"),
    )


def last_before(
    df: DataFrame,
    key: str,
    ts: str,
    value: Column,
    name: str,
    chunk_seconds: int = 3600,
    strict: bool = True,
) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among rows of the same ``key``
    with an earlier ``ts`` (or at the same ``ts`` when not ``strict``).

    Rows are windowed per (key, time chunk); each chunk's carry-in comes from a
    small table of per-chunk last values.
    """
    d = df.withColumn("_v", value).withColumn("_chunk", F.floor(F.unix_seconds(ts) / chunk_seconds))
    per_chunk = d.where(F.col("_v").isNotNull()).groupBy(key, "_chunk").agg(F.max_by("_v", F.col(ts)).alias("_last"))
    chunks = d.select(key, "_chunk").distinct().join(per_chunk, [key, "_chunk"], "fullouter")
    cw = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(key, "_chunk", F.last("_last", True).over(cw).alias("_carry"))
    d = d.join(carry, [key, "_chunk"], "left")
    micros = F.unix_micros(F.col(ts))
    frame = Window.partitionBy(key, "_chunk").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1 if strict else 0)
    return d.withColumn(name, F.coalesce(F.last("_v", True).over(frame), F.col("_carry"))).drop("_v", "_chunk", "_carry")


def heartbeat_reference(routed: DataFrame, timeout_s: int = 45) -> DataFrame:
    """Add ``ref_ts`` (the later of the connection's first receive time and its
    last heartbeat received strictly before the row) and ``timed_out``
    (a data row received more than ``timeout_s`` after ``ref_ts``)."""
    first = routed.groupBy("connection_id").agg(F.min("received_ts").alias("first_ts"))
    d = last_before(
        routed, "connection_id", "received_ts", F.when(F.col("route") == "heartbeat", F.col("received_ts")), "last_hb"
    )
    d = d.join(first, "connection_id").withColumn("ref_ts", F.greatest("first_ts", "last_hb"))
    late = (F.unix_micros("received_ts") - F.unix_micros("ref_ts")) > F.lit(timeout_s * 1_000_000)
    return d.withColumn("timed_out", (F.col("route") == "data") & late)


def message_times(messages: DataFrame) -> DataFrame:
    """``(message_id, connection_id, received_ts, route)``, all that checks of timing need."""
    return route_messages(messages).select(*MESSAGE_TIMES)


def ingest_messages(routed: DataFrame, times: DataFrame, timeout_s: int = 45) -> DataFrame:
    """Tick records from landed messages, skipping malformed, control, heartbeat
    and heartbeat-timed-out messages.

    ``routed`` comes from :func:`route_messages`. ``times`` are the :func:`message_times` of
    the messages, and of earlier ones of the same connections if there were any.
    """
    kept = heartbeat_reference(times, timeout_s).where((F.col("route") == "data") & ~F.col("timed_out"))
    kept = kept.select("message_id").distinct()  # redelivered messages are equal in all columns
    return normalize_messages(routed.join(kept, "message_id", "left_semi"))


def feed_gaps(messages: DataFrame, timeout_s: int = 45) -> DataFrame:
    """Stale periods per connection: silences longer than the timeout between
    consecutive messages, and data arriving more than the timeout after the
    last reference (the connection's first message or a heartbeat)."""
    routed = stored(message_times(messages).distinct(), "message-times")
    d = last_before(routed, "connection_id", "received_ts", F.col("received_ts"), "prev_ts")
    gap = (F.unix_micros("received_ts") - F.unix_micros("prev_ts")) / 1e6
    silence = d.where(gap > timeout_s).select(
        "connection_id", F.lit("silence").alias("kind"), F.col("prev_ts").alias("gap_start"), F.col("received_ts").alias("gap_end")
    ).distinct()
    first = routed.groupBy("connection_id").agg(F.min("received_ts").alias("first_ts"))
    h = last_before(routed, "connection_id", "received_ts", F.when(F.col("route") == "heartbeat", F.col("received_ts")), "last_hb")
    h = h.join(first, "connection_id").withColumn("ref", F.greatest("first_ts", "last_hb"))
    late = h.where(
        (F.col("route") == "data")
        & (F.col("received_ts") > F.col("ref"))
        & ((F.unix_micros("received_ts") - F.unix_micros("ref")) > F.lit(timeout_s * 1_000_000))
    )
    hb = late.groupBy("connection_id", "ref").agg(F.min("received_ts").alias("gap_end")).select(
        "connection_id", F.lit("heartbeat_timeout").alias("kind"), F.col("ref").alias("gap_start"), "gap_end"
    )
    out = silence.unionByName(hb)
    return out.withColumn("seconds", (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1e6)


def feed_audit(ticks: DataFrame, min_messages: int = 100) -> DataFrame:
    """Tick counts and event-time range per product plus a total row (product null)."""
    agg = ticks.rollup("product_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.grouping("product_id").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None)).otherwise(F.col("product_id")).alias("product_id"),
        "messages",
        "first_event_ts",
        "last_event_ts",
        (F.col("messages") >= min_messages).alias("met_minimum"),
    )


def collection_log(ticks: DataFrame) -> DataFrame:
    """What was collected per event date and product, and how much of it more than once.

    ``ticks`` are tick records as captured. ``repeated_ticks`` counts records that equal an
    earlier one in all columns. Equal records are grouped by a digest first, which
    also spreads the records of a hot product.
    """
    plain = [(F.col(c) + 0.0 if c in TICK_NUMBERS else F.col(c)).alias(c) for c in ticks.columns]  # -0.0 equals 0.0
    typed = ticks.select(
        F.to_date(F.substring("event_ts", 1, 10)).alias("event_date"),
        F.sha2(F.to_json(F.struct(*plain)), 256).alias("record"),
        "product_id",
        parse_utc("event_ts", "event_ts").alias("event_ts"),
        parse_utc("ingest_ts", "ingest_ts").alias("ingest_ts"),
        "source_sequence",
        "price",
    )
    priced = F.when(not_nan("price").isNotNull(), F.struct("event_ts", "ingest_ts", "source_sequence", "price"))
    span = [F.min("event_ts").alias("start_ts"), F.max("event_ts").alias("end_ts"), F.min(priced).alias("first"), F.max(priced).alias("last")]
    records = typed.groupBy("event_date", "product_id", "record").agg(F.count("*").alias("ticks"), *span)
    log = records.groupBy("event_date", "product_id").agg(
        F.sum("ticks").alias("ticks"),
        F.count("*").alias("records"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.min("first")["price"].alias("first_price"),
        F.max("last")["price"].alias("last_price"),
    )
    change = (F.try_divide(F.col("last_price"), F.col("first_price")) - 1) * 100
    repeated = (F.col("ticks") - F.col("records")).alias("repeated_ticks")
    return log.select("event_date", "product_id", "ticks", repeated, "start_ts", "end_ts", "first_price", "last_price", change.alias("change_pct"))


def capture_counts(captures: DataFrame) -> DataFrame:
    """Rows, priced rows and archive rows per product of a combined capture set."""
    return captures.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price").isNotNull() & ~F.isnan("price")).alias("priced_rows"),
        F.count_if(F.col("from_archive")).alias("from_archive"),
    )
