"""Phrases whose words stand together more often than chance, by branch and bound.

A phrase's score compares how often it occurs with how often its two parts would meet
by chance, at the cut where that looks least surprising. No phrase that begins or ends
with a word of frequency f can score above ``1000 * n / f``, as it occurs no more often
than its other part. So growth starts from the rarest words, where the bound is highest,
and the frontier moves to more frequent ones until it passes below the last score wanted.

Each step of the frontier reads the corpus twice. The first pass counts pairs with a word
inside the frontier. Only phrases made of frequent pairs are then spelled out and counted.
The filters between the passes have a fixed size; where they let too much through, exact
counts of whole phrases still decide.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.hashing import STEP, mix, windows
from tickflow.llm.storage import Workspace

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
TO_FULL_STOP = bytes.maketrans(SEPARATORS, b"." * len(SEPARATORS))
LONGEST = 5
BLOCK_BYTES = 4_000_000
FILTER_BITS = 26
FIRST_SHARE = 4

Blocks = Iterator[tuple[str, list[bytes]]]


def word_blocks(batches: Iterator[pa.RecordBatch]) -> Blocks:
    """Words of many texts of one language at a time, with a full stop between pieces.

    A text longer than a block is cut between two pieces, which no phrase spans.
    """
    waiting: dict[str, list[bytes]] = defaultdict(list)
    held: Counter = Counter()

    def words(lang: str) -> list[bytes]:
        held[lang] = 0
        return b".".join(waiting.pop(lang)).replace(b".", b" . ").split()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            text, start = (text or b"").lower().translate(TO_FULL_STOP), 0
            while start < len(text):
                end = len(text)
                if end - start > BLOCK_BYTES:
                    end = text.rfind(b".", start, start + BLOCK_BYTES) + 1 or text.find(b".", start + BLOCK_BYTES) + 1 or end
                waiting[lang].append(text[start:end])
                held[lang] += end - start
                start = end
                if held[lang] >= BLOCK_BYTES:
                    yield lang, words(lang)
    for lang in list(waiting):
        yield lang, words(lang)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, phrase, f)`` for the single words of each block."""
    for lang, words in word_blocks(batches):
        counts = Counter(words)
        del counts[b"."]
        yield _counted(lang, list(counts), list(counts.values()))


def _counted(lang: str, phrases: list[bytes], counts) -> pa.RecordBatch:
    return pa.record_batch({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary()), "f": pa.array(counts, pa.int64())})


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """A 64-bit key for each word, different in each language."""
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    return mix(keys ^ np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))


class KeyFilter:
    """A bitmap of fixed size that holds every key put in, and a few others by chance."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one column of 64-bit keys."""
        slot = F.shiftrightunsigned(keys.columns[0], 64 - FILTER_BITS)
        cells = keys.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{keys.columns[0]}`, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toPandas()
        words = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        words[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
        self.bits = words.view(np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys >> np.uint64(64 - FILTER_BITS)
        return (self.bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _keys_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs, words = np.array(batch["lang"].to_pylist(), object), np.array(batch["phrase"].to_pylist(), object)
        for lang in dict.fromkeys(langs):
            yield pa.record_batch({"key": pa.array(word_keys(lang, list(words[langs == lang])).view(np.int64))})


def count_pairs(frequent, inside) -> Callable:
    """``(key, f)`` for pairs of frequent words of which one lies inside the frontier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_blocks(batches):
            keys = word_keys(lang, words)
            usable, near = frequent.value.holds(keys) & _spoken(words), inside.value.holds(keys)
            pairs = windows(keys, 2)[usable[:-1] & usable[1:] & (near[:-1] | near[1:])]
            pairs, counts = np.unique(pairs, return_counts=True)
            yield pa.record_batch({"key": pa.array(pairs.view(np.int64)), "f": pa.array(counts, pa.int64())})

    return run


def _spoken(words: list[bytes]) -> np.ndarray:
    return np.fromiter((word != b"." for word in words), bool, len(words))


def count_phrases(frequent, inside, pairs) -> Callable:
    """``(lang, phrase, f)`` for phrases that begin or end inside the frontier.

    All their words, and all their pairs that were counted, must be frequent.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in word_blocks(batches):
            keys = word_keys(lang, words)
            usable, near = frequent.value.holds(keys) & _spoken(words), inside.value.holds(keys)
            joined = usable[:-1] & usable[1:] & (pairs.value.holds(windows(keys, 2)) | ~(near[:-1] | near[1:]))
            phrases, counts = [], []
            whole = np.ones(len(keys), bool)
            for width in range(2, LONGEST + 1):
                whole = whole[:-1] & joined[width - 2 :]
                at = np.flatnonzero(whole & (near[: len(whole)] | near[width - 1 :]))
                total = np.zeros(len(at), np.uint64)
                for i in range(width):
                    total = mix(total * STEP + keys[at + i])
                _, first, count = np.unique(total, return_index=True, return_counts=True)
                phrases += [b" ".join(words[i : i + width]) for i in at[first].tolist()]
                counts += count.tolist()
            yield _counted(lang, phrases, counts)

    return run


def first_frontier(words: DataFrame, share: int = FIRST_SHARE) -> dict[str, int]:
    """For each language the frequency up to which its rarest words make up 1 / ``share`` of the text.

    Comes from sums by powers of two, so a language sends at most 64 rows to the driver.
    """
    sums = words.groupBy("lang", F.floor(F.log2("f")).alias("power")).agg(F.sum("f").alias("f")).collect()
    reach = {}
    for lang in {row.lang for row in sums}:
        mine = sorted((row.power, row.f) for row in sums if row.lang == lang)
        due = sum(f for _, f in mine) / share
        for power, f in mine:
            due -= f
            if due < 0 and lang in reach:
                break
            reach[lang] = 2 ** (power + 1) - 1
    return reach


def scored_phrases(counts: DataFrame, languages: DataFrame, absorb: int) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of the phrases with both ends inside the frontier.

    ``counts`` holds the words and phrases that are frequent enough. A phrase is left out
    if one more word on either side keeps ``absorb`` percent of its occurrences; a longer
    phrase around it can't occur more often than that.
    """
    counts = counts.withColumn("words", F.split("phrase", " ")).withColumn("width", F.size("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    longer = counts.filter("width > 2").select("lang", "f", F.explode(F.array(part(1, F.col("width") - 1), part(2, F.col("width") - 1))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = counts.filter("width > 1").join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < absorb * F.col("f"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "words", "width", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("width") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": part(1, F.col("cut")), "rest": part(F.col("cut") + 1, F.col("width") - F.col("cut"))})
    parts = counts.select("lang", "phrase", "f")
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"]).join(F.broadcast(languages), "lang")
    cuts = cuts.withColumn("score", F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    worst = cuts.groupBy("lang", "phrase", "a", "n", "reach").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("worst"),
        F.max(F.when(F.col("cut") == 1, F.col("l"))).alias("begins"),
        F.max(F.when(F.col("cut") == F.col("width") - 1, F.col("r"))).alias("ends"),
    )
    return worst.filter("begins <= reach and ends <= reach").select("lang", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def mine_collocations(docs: DataFrame, top: int = 2000, min_count: int = 100, absorb: int = 100, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Each language's ``top`` phrases of two to five words: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z are lower-cased. Phrases don't cross ``. , ; : ! ?`` or line ends. ``a`` is the
    phrase's frequency, at least ``min_count``; ``l`` and ``r`` are those of its parts at
    the cut with the lowest score (the first such cut), ``n`` is the number of words.
    Ties in score go by frequency, then by phrase in byte order. Null texts are empty, a
    null language is ``und``; repeated rows count again; other columns don't matter. No
    text gives no rows. Languages are few: each has one row on the driver.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "collocations")
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counted = "lang string, phrase binary, f long"

    def total(parts: DataFrame) -> DataFrame:
        return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))

    words = work.keep(total(docs.mapInArrow(count_words, counted)))
    size = {row.lang: row.n for row in words.groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    words = words.filter(F.col("f") >= min_count)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    settled = []
    reach = first_frontier(words)
    while reach:
        languages = spark.createDataFrame([(lang, size[lang], f) for lang, f in reach.items()], "lang string, n long, reach long")
        mine = words.join(F.broadcast(languages), "lang")
        frequent = spark.sparkContext.broadcast(KeyFilter(mine.select("lang", "phrase").mapInArrow(_keys_of_words, "key long")))
        inside = spark.sparkContext.broadcast(KeyFilter(mine.filter("f <= reach").select("lang", "phrase").mapInArrow(_keys_of_words, "key long")))
        texts = docs.join(F.broadcast(languages.select("lang")), "lang")
        pairs = texts.mapInArrow(count_pairs(frequent, inside), "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
        pairs = spark.sparkContext.broadcast(KeyFilter(pairs.filter(F.col("f") >= min_count).select("key")))
        phrases = total(texts.mapInArrow(count_phrases(frequent, inside, pairs), counted)).filter(F.col("f") >= min_count)
        counts = work.keep(mine.select("lang", "phrase", "f").union(phrases).withColumn("phrase", F.col("phrase").cast("string")))
        found = work.keep(scored_phrases(counts, languages, absorb).withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top))

        last = {row.lang: row.score for row in found.filter(F.col("rank") == top).select("lang", "score").collect()}
        most = {row.lang: row.f for row in mine.groupBy("lang").agg(F.max("f").alias("f")).collect()}
        wider = {}
        for lang, f in reach.items():
            needed = min(most[lang], 1000 * size[lang] // last[lang]) if lang in last and last[lang] else most[lang]
            if needed > f:
                wider[lang] = needed
        done = [lang for lang in reach if lang not in wider]
        settled.append(found.filter(F.col("lang").isin(done)))
        reach = wider
    columns = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    if not settled:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    result = settled[0]
    for more in settled[1:]:
        result = result.union(more)
    return result.select(columns)


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the ``documents`` table."""
    return mine_collocations(spark.read.parquet(f"{root}/documents.parquet"))
