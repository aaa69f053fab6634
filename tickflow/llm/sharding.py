"""Resharding by minimum-cost flow.

When a corpus moves to a new number of shards, most of it can stay where it is. The
old shards' sizes and the new shards' capacities form a flow network in which only
bytes that change shards cost anything; its cheapest flow says how much goes from
where to where. Whole blocks of documents then carry it out, large blocks first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import Workspace

LANES = 16
FILE_ROWS = 10_000


def document_size(column: str | Column) -> Column:
    """Stored size of a text: its UTF-8 bytes and eight for its length."""
    return (F.coalesce(F.octet_length(column), F.lit(0)) + 8).cast("long")


def cheapest_flow(supply: list[int], capacity: list[int], cost: Callable[[int, int], int]) -> dict[tuple[int, int], int]:
    """How much each supplier sends to each receiver at the least total cost.

    Sends as much as possible along the cheapest path that is left, again and again;
    a path may take back what an earlier one sent. The capacities must hold all supply.
    """
    flow: dict[tuple[int, int], int] = {}
    supply, capacity = list(supply), list(capacity)
    while any(supply):
        # Cheapest way to each receiver, as (cost, path); paths alternate between suppliers and receivers.
        best: dict[int, tuple[int, list[tuple[int, int]]]] = {}
        at = {i: (0, []) for i, s in enumerate(supply) if s}
        while at:
            reached = {}
            for i, (paid, path) in at.items():
                for j in range(len(capacity)):
                    if j not in best or paid + cost(i, j) < best[j][0]:
                        best[j] = reached[j] = (paid + cost(i, j), [*path, (i, j)])
            at = {}
            for j, (paid, path) in reached.items():
                for (i, k), sent in flow.items():
                    if k == j and sent and (i not in at or paid - cost(i, j) < at[i][0]) and (i, j) not in path:
                        at[i] = (paid - cost(i, j), [*path, (i, j)])
        end = min((j for j in best if capacity[j]), key=lambda j: (best[j][0], j))
        path = best[end][1]
        amount = min([supply[path[0][0]], capacity[end], *(flow[step] for step in path[1::2])])
        for n, step in enumerate(path):
            flow[step] = flow.get(step, 0) + (-amount if n % 2 else amount)
        supply[path[0][0]] -= amount
        capacity[end] -= amount
    return {step: sent for step, sent in flow.items() if sent}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """The new shard of each block, given as (old shard, block, bytes), for shards of equal size."""
    supply = [0] * (1 + max((b[0] for b in blocks), default=0))
    for old, _, size in blocks:
        supply[old] += size
    even, more = divmod(sum(supply), shards)
    due = cheapest_flow(supply, [even + (j < more) for j in range(shards)], lambda i, j: int(i != j))
    placed = {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b)):
        shard = max((j for i, j in due if i == old), key=lambda j: (due[old, j], j == old, -j), default=old % shards)
        due[old, shard] = due.get((old, shard), 0) - size
        placed[old, block] = shard
    return [placed[old, block] for old, block, _ in blocks]


def reshard(docs: DataFrame, old_shard: Column, shards: int, old_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``old_shard``, its new ``shard`` and its place ``slot`` in that shard.

    New shards hold nearly equal numbers of bytes. ``old_shard`` counts from 0 to
    ``old_shards`` - 1. A block is the part of an old shard with sizes of one power of
    two and one hash value of 16, so the plan on the driver has at most
    ``old_shards`` * 64 * 16 blocks whatever the corpus size. Slots have no gaps. Null
    texts, null ids and repeated rows are rows like others. Columns named like one of
    the new ones are replaced.
    """
    work = Workspace(docs.sparkSession, "reshard")
    kept = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    docs = docs.select(F.struct(*kept).alias("row"), F.struct(id_col, text_col).alias("own"), old_shard.cast("int").alias("old_shard"))
    files = -(-docs.count() // (shards * FILE_ROWS)) + 4
    docs = docs.withColumns({"_size": document_size(F.col("own")[text_col]), "_mark": F.xxhash64(F.col("own")[id_col], F.col("own")[text_col])}).drop("own")
    docs = docs.withColumns({"_block": (F.floor(F.log2("_size")) * LANES + F.pmod("_mark", F.lit(LANES))).cast("int"), "_file": F.pmod(F.shiftrightunsigned("_mark", 8), F.lit(files)).cast("int")})
    counts = work.keep(docs.groupBy("old_shard", "_block", "_file").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows")))
    blocks = [tuple(r) for r in counts.groupBy("old_shard", "_block").agg(F.sum("bytes")).orderBy("old_shard", "_block").collect()]
    rows = [(old, block, shard) for (old, block, _), shard in zip(blocks, place_blocks(blocks, shards))]
    places = F.broadcast(docs.sparkSession.createDataFrame(rows, "old_shard int, _block int, shard int"))

    files = counts.join(places, ["old_shard", "_block"]).groupBy("shard", "_file").agg(F.sum("rows").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("_file")) - F.col("rows")
    files = files.select("shard", "_file", before.alias("_before"))
    docs = docs.join(places, ["old_shard", "_block"]).join(files, ["shard", "_file"])
    slot = F.col("_before") + F.row_number().over(Window.partitionBy("shard", "_file").orderBy("_mark")) - 1
    return docs.withColumn("slot", slot).select("row.*", "old_shard", "shard", "slot")


def rewrite_shards(resharded: DataFrame, folder: str) -> DataFrame:
    """Write the shards whose contents change to ``folder`` and return ``resharded`` as it is then stored.

    A shard that no document enters or leaves keeps its old files.
    """
    moves = resharded.select("old_shard", "shard").distinct().collect()  # at most one row per pair of shards
    touched = sorted({shard for move in moves if move.old_shard != move.shard for shard in move})
    resharded.filter(F.col("shard").isin(touched)).withColumn("_shard", F.col("shard")).write.partitionBy("_shard").parquet(folder)
    written = resharded.sparkSession.read.schema(resharded.schema).parquet(folder)
    written = written.select(*resharded.columns)
    if all(move.shard in touched for move in moves):
        return written
    return written.union(resharded.filter(~F.col("shard").isin(touched)))


def shard_report(spark: SparkSession, root: str, shards: int = 24, old_shards: int = 16) -> DataFrame:
    """Where each document is stored after moving from 16 shards by id hash to 24 shards of equal size."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    placed = reshard(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % old_shards, shards, old_shards)
    placed = rewrite_shards(placed, Workspace(spark, "shards").folder)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", document_size("text").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "old_shard")
