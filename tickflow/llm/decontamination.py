"""Benchmark passages in training documents, found by spaced seeds.

A spaced seed hashes only some of the positions of a word window, so a passage is
still found when words at the ignored positions were changed. Hashes of all windows
of the benchmark meet those of all windows of the corpus. Around each hit, both texts
are compared word by word along the same alignment, and the best stretch counts each
equal word as +1 and each substituted word as -1.

The benchmark is a query set: it passes over the corpus in blocks of a fixed number
of items, so its tables fit every task whatever its size, and no text is shuffled. Each
pass of a larger benchmark is stored before the next block is read, so one block at a
time is in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.hashing import STEP, mix
from tickflow.llm.storage import Workspace

#: Positions that count within a window of eleven words; each mask ignores other ones.
MASKS = ((0, 1, 2, 5, 7, 8, 10), (0, 2, 3, 4, 7, 9, 10), (0, 1, 4, 5, 6, 8, 9))
SPAN = 11
#: Items of this many words up to the masks' span are looked up whole; any text may hold shorter ones by chance.
SHORTEST = 5
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", bytes(range(97, 123)) + b" " * 32)
HITS = "doc_id long, item_id long, n_matched int, n_substituted int, first_word int, last_word int"


def plain_words(text: bytes) -> np.ndarray:
    """Hashes of a text's words without ASCII punctuation and capitals."""
    words = text.translate(PLAIN).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, one hash for each window; a shorter text has one window, padded with zeros."""
    words = np.pad(words, (0, max(0, SPAN - len(words))))
    n = len(words) - SPAN + 1
    found = []
    for k, mask in enumerate(MASKS):
        total = np.full(n, k, np.uint64)
        for i in mask:
            total = (total + words[i : i + n]) * STEP
            total ^= total >> np.uint64(32)
        found.append(total)
    return found


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each window of ``length`` words, all of which count."""
    n = max(len(words) - length + 1, 0)
    total = np.full(n, 1000 + length, np.uint64)
    for i in range(length):
        total = (total + words[i : i + n]) * STEP
        total ^= total >> np.uint64(32)
    return total


def best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """Score and ends of the stretch with the most equal words less different ones."""
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -1))))
    gains = sums - np.minimum.accumulate(sums)
    last = int(gains.argmax())
    return int(gains[last]), int(sums[: last + 1][::-1].argmin() * -1 + last), last


class SeedIndex:
    """The seeds of some benchmark items, sorted, with a bitmap that most words of a corpus miss."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, plain_words(t.encode())) for i, t in items]
        short = [SHORTEST <= len(words) < SPAN for _, words in self.items]
        self.lengths = sorted({len(words) for (_, words), s in zip(self.items, short) if s})
        entries = [(np.full(len(h), k), np.arange(len(h)), h) for k, (_, words) in enumerate(self.items) if len(words) for h in ([runs(words, len(words))] if short[k] else seeds(words))]
        item, place, seed = (np.concatenate(x) if entries else np.zeros(0, np.uint64) for x in (zip(*entries) if entries else ((), (), ())))
        order = np.argsort(seed, kind="stable")
        self.item, self.place, self.seed = item[order], place[order], seed[order]
        self.bitmap = np.zeros(1 << 20, bool)
        self.bitmap[self.seed >> np.uint64(44)] = True

    def matches(self, text: bytes, least: int) -> list[tuple[int, int, int, int, int]]:
        """``(item_id, matched, substituted, first_word, last_word)`` of the best overlap with each item."""
        words = plain_words(text)
        if not len(words) or not len(self.seed):
            return []
        lines = set()
        for found in [*seeds(words), *(runs(words, length) for length in self.lengths)]:
            places = np.flatnonzero(self.bitmap[found >> np.uint64(44)])
            low, high = (np.searchsorted(self.seed, found[places], side) for side in ("left", "right"))
            for p, a, b in zip(places[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                lines.update((int(self.item[k]), p - int(self.place[k])) for k in range(a, b))
        best: dict[int, tuple[int, int, int, int, int]] = {}
        for item, shift in lines:
            item_id, own = self.items[item]
            start, end = max(0, shift), min(len(words), shift + len(own))
            same = words[start:end] == own[start - shift : end - shift]
            score, first, last = best_stretch(same)
            matched = int(same[first:last].sum())
            if score >= min(least, len(own)) and matched > best.get(item, (0, -1))[1]:
                best[item] = (item_id, matched, last - first - matched, start + first, start + last - 1)
        return list(best.values())


def _blocks(benchmark: DataFrame, items: int) -> Iterator[tuple[SeedIndex, bool]]:
    """The benchmark's blocks, each with whether it is the last."""
    block: list[tuple[int, str]] = []
    for row in benchmark.toLocalIterator():
        if len(block) == items:
            yield SeedIndex(block), False
            block = []
        block.append((row[0], row[1]))
    yield SeedIndex(block), True


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 9, block_items: int = 20_000) -> DataFrame:
    """One row for each document and benchmark item that share a passage.

    ``benchmark`` has an id and a text. A passage's score, equal words less
    substituted ones, must reach ``least``, or for a shorter item its whole length. An item
    of fewer than five words is found only in a text that has no more than it.
    ``first_word`` and ``last_word`` say where the passage lies in the document, in
    words without punctuation. Null and empty texts overlap with nothing, items with a
    null id or text are left out, repeated rows give repeated results, and of several
    overlaps with an item the one with the most equal words counts.
    """
    source = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).filter("text is not null")
    queries = benchmark.toDF("item_id", "item_text").dropna().distinct()
    work, found = None, None
    for index, last in _blocks(queries, block_items):
        part = source.mapInArrow(_search(index, least), HITS)
        if work or not last:
            work = work or Workspace(docs.sparkSession, "overlaps")
            part = work.keep(part)
        found = part if found is None else found.union(part)
    return found


def _search(index: SeedIndex, least: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in HITS.split(", ")]
        kinds = [pa.int64(), pa.int64(), *[pa.int32()] * 4]
        for batch in batches:
            rows = [(doc_id.as_py(), *hit) for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.binary())) for hit in index.matches(text.as_py(), least)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least: int = 9, block_items: int = 20_000) -> DataFrame:
    """The documents, with all columns, that share no passage with a benchmark item; null texts stay."""
    work = None
    for index, last in _blocks(benchmark.toDF("item_id", "item_text").dropna().distinct(), block_items):

        def run(batches: Iterable[pa.RecordBatch], index: SeedIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not index.matches(text.as_py() or b"", least) for text in batch[text_col].cast(pa.binary())]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
        if not last:
            work = work or Workspace(docs.sparkSession, "decontamination")
            docs = work.keep(docs)
    return docs


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Every overlap between a document and a benchmark item."""
    return benchmark_overlaps(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", "text"))
