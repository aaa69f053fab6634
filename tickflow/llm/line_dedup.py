"""Reversible removal of lines that many documents share.

The exact state is a log of which document holds which line: adding a document
appends its lines with +1, deleting it appends them with -1, and sums over the log
are the reference counts. Beside it, each shard of the key space has a cuckoo filter
of the lines that are held often enough to be dropped. Looking up a corpus probes
the small filters first, so that only possible repeats reach the join with the exact
counts. Cuckoo filters support deletion, so a line leaves its filter as soon as
deleted documents bring its count below the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import mix
from tickflow.llm.storage import Workspace

SLOTS = 4
LINES = "key binary, shard int, doc_id long"
FILTER = "shard int, slots binary"


class CuckooFilter:
    """A set of 128-bit keys in 16-bit fingerprints; may report a key it lacks, never misses one it has."""

    def __init__(self, slots: np.ndarray | None = None):
        self.slots = np.zeros((2, SLOTS), np.uint16) if slots is None else slots

    @staticmethod
    def read(data: bytes | None) -> CuckooFilter:
        return CuckooFilter(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy() if data else None)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of each key, given as rows of two 64-bit halves."""
        mask = np.uint64(len(self.slots) - 1)
        prints = keys[:, 0] % np.uint64(65535) + np.uint64(1)
        first = keys[:, 1] & mask
        return prints.astype(np.uint16), first, first ^ (mix(prints) & mask)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self.places(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; false if the table is too full, which leaves it unusable."""
        mask = len(self.slots) - 1
        random = np.random.default_rng(len(keys))
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in buckets:
                if (free := np.flatnonzero(self.slots[bucket] == 0)).size:
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                for _ in range(500):
                    slot = random.integers(SLOTS)
                    mark, self.slots[bucket, slot] = int(self.slots[bucket, slot]), mark
                    bucket ^= int(mix(np.array([mark], np.uint64))[0]) & mask
                    if (free := np.flatnonzero(self.slots[bucket] == 0)).size:
                        self.slots[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self.places(keys))):
            for bucket in buckets:
                if (found := np.flatnonzero(self.slots[bucket] == mark)).size:
                    self.slots[bucket, found[0]] = 0
                    break

    @staticmethod
    def of(keys: np.ndarray) -> CuckooFilter:
        """A new filter for the keys, at most 80 % full."""
        size = 2
        while size * SLOTS * 0.8 < len(keys):
            size *= 2
        while not (made := CuckooFilter(np.zeros((size, SLOTS), np.uint16))).add(keys):
            size *= 2
        return made


def _halves(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)


SHARD_LINES = 200_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer ASCII white space and with A-Z lower-cased; null for a short line."""
    line = line.strip().lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def document_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, shards: int = 1 << 30) -> DataFrame:
    """``(key, shard, doc_id)`` for the distinct lines that each document holds.

    An index joins neighbouring ``shards`` until they fit its size.

    Rows with a null id or text hold no lines.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                own = {line_key(x, min_chars) for x in text.as_py().split(b"\n")} - {None}
                keys += own
                ids += [doc_id] * len(own)
            shard = [int.from_bytes(k[:4], "big") % shards for k in keys]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(shard, pa.int32()), pa.array(ids, pa.int64())], names=["key", "shard", "doc_id"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.filter("id is not null and text is not null").mapInArrow(run, LINES)


class LineIndex:
    """Reference counts and filters of the lines in a corpus that grows and shrinks.

    There are ``shards`` filters, each of which is held by one task at a time; there should
    be one for every ``SHARD_LINES`` lines that are expected.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 3, shards: int = 64):
        self.shards = shards
        self.work = Workspace(spark, "line-index")
        self.min_docs = min_docs
        self.changes = 0
        self.log = spark.createDataFrame([], f"{LINES}, change long")
        self.repeated = spark.createDataFrame([], "key binary, shard int, last_id long")
        self.filters = spark.createDataFrame([], FILTER)

    def add(self, lines: DataFrame) -> None:
        """Count the lines of new documents, as ``document_lines`` returns them."""
        self._change(self._sharded(lines).withColumn("change", F.lit(1).cast("long")))

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", F.col("shard") % self.shards)

    def delete(self, ids: DataFrame) -> None:
        """Take back all lines of the documents whose ids are in the only column of ``ids``."""
        gone = self.log.join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")
        gone = gone.groupBy("key", "shard", "doc_id").agg((-F.sum("change")).alias("change")).filter("change < 0")
        self._change(gone)

    def _change(self, change: DataFrame) -> None:
        """Log a change and count anew the lines in it; all other lines keep their counts."""
        change = self.work.keep(change)
        self.log = self.log.union(change)
        touched = change.select("key").distinct()
        log = self.log.join(touched, "key", "left_semi") if self.changes else change
        held = log.groupBy("key", "shard", "doc_id").agg(F.sum("change").alias("change")).filter("change > 0")
        counts = held.groupBy("key", "shard").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id"))
        repeated = counts.filter(F.col("n_docs") >= self.min_docs).drop("n_docs")
        if self.changes:
            repeated = repeated.union(self.repeated.join(touched, "key", "left_anti").select(repeated.columns))
        repeated = self.work.keep(repeated)
        self.changes += 1
        states = self.repeated.select("shard", "key", F.lit(True).alias("was"), F.lit(False).alias("is")).union(repeated.select("shard", "key", F.lit(False), F.lit(True)))
        states = states.groupBy("shard", "key").agg(F.max("was").alias("was"), F.max("is").alias("is"))
        self.filters = self.work.keep(states.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_updated, FILTER))
        self.repeated = repeated

    def repeats(self, lines: DataFrame) -> DataFrame:
        """``(key, last_id)`` for those of the given lines that enough documents hold."""
        asked = self._sharded(lines).select("shard", "key").distinct()
        possible = asked.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInArrow(_probed, "key binary")
        return self.repeated.select("key", "last_id").join(possible, "key", "left_semi")


def _updated(states: pa.Table, old: pa.Table) -> pa.Table:
    """A shard's filter after some keys entered or left; built anew from the exact keys if it gets too full."""
    keys = _halves(states["key"])
    was, now = (states[x].to_numpy().astype(bool) for x in ("was", "is"))
    slots = CuckooFilter.read(old["slots"][0].as_py() if len(old) else None)
    slots.remove(keys[was & ~now])
    if not slots.add(keys[now & ~was]):
        slots = CuckooFilter.of(keys[now])
    return pa.table({"shard": pa.array([(states if len(states) else old)["shard"][0].as_py()], pa.int32()), "slots": pa.array([slots.slots.tobytes()], pa.binary())})


def _probed(asked: pa.Table, filters: pa.Table) -> pa.Table:
    keys = _halves(asked["key"])
    found = CuckooFilter.read(filters["slots"][0].as_py() if len(filters) else None).holds(keys)
    return pa.table({"key": asked["key"].filter(pa.array(found))})


def drop_repeated_lines(docs: DataFrame, lines: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that enough documents share, plus ``n_lines`` and ``n_dropped``.

    ``lines`` are the documents' lines, which ``index`` has counted. Such a line
    stays only in the document with the largest id that holds it. A null text
    becomes one empty line; short lines and rows with a null id lose nothing. Rows
    that repeat an id count as one document. All other columns stay, except that a
    column named like one of the two new ones is replaced.
    """
    repeats = index.repeats(lines)
    drops = lines.join(repeats, "key").filter("doc_id < last_id").select("doc_id", "key").distinct()
    drops = drops.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("key").alias("_drops"))
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, keys in zip(batch[text_col].cast(pa.binary()), batch["_drops"].to_pylist()):
                own = (text.as_py() or b"").split(b"\n")
                gone = set(keys or ())
                kept = [x for x in own if line_key(x, min_chars) not in gone] if gone else own
                texts.append(b"\n".join(kept).decode())
                counts.append(len(own))
                dropped.append(len(own) - len(kept))
            columns = {n: batch[n] for n in names} | {text_col: pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_pydict(columns | {"n_lines": pa.array(counts, pa.int64()), "n_dropped": pa.array(dropped, pa.int64())})

    joined = docs.join(drops, F.col(id_col).cast("long") == F.col("_id"), "left").drop("_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(run, f"{schema}, n_lines long, n_dropped long")


def shared_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many lines it has, how many go as repeats, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    lines = Workspace(spark, "lines").keep(document_lines(docs))
    index = LineIndex(spark, shards=lines.count() // SHARD_LINES + 1)
    index.add(lines)
    kept = drop_repeated_lines(docs, lines, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
