"""A word-pair language model with deleted interpolation, trained and applied on whole corpora.

The probability of a word mixes its frequency after the previous word, its overall
frequency and a uniform share. The mixture weights depend on how often the previous
word was seen and are learned by expectation-maximisation on documents whose counts
were left out.

Counts of a corpus's word pairs are too large to send to every task, and sending every
token to the counts would move the corpus several times. So documents are encoded in
blocks of about a million words. A block asks for each of its distinct words and pairs
once; shards of the hash space add up what all blocks hold and send the totals back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import STEP, mix, word_hashes
from tickflow.llm.storage import Workspace

BLOCK_WORDS = 1_000_000
TRAIN, TUNE, UNSEEN = 0, 1, 2
END, START = np.uint64(1), np.uint64(2)
BLOCKS = "block string, fold int, n_tokens long, ids array<long>, lengths array<int>, words binary, tokens binary"
ASKED = "shard int, kind int, block string, fold int, keys binary, counts binary"
TOTALS = "block string, kind int, shard int, totals binary, without_tuning binary, n_distinct long"


def _grouped(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each value among them."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))[: len(values)]
    places = np.empty(len(values), np.uint32)
    places[order] = np.cumsum(new) - 1
    return ranked[new], places


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint32)


def _encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of one fold, with each word as its place in the block's vocabulary."""
    waiting: dict[int, list[tuple[int | None, np.ndarray]]] = {}
    made = 0

    def block(fold: int) -> pa.RecordBatch:
        nonlocal made
        made += 1
        docs = waiting.pop(fold)
        tokens = np.concatenate([x for _, x in docs])
        words, places = _grouped(tokens)
        row = {"block": f"{TaskContext.get().partitionId()}-{made}", "fold": fold, "n_tokens": len(tokens), "ids": [i for i, _ in docs], "lengths": [len(x) for _, x in docs], "words": words.tobytes(), "tokens": zstandard.compress(places, 1)}
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

    sizes = {TRAIN: 0, TUNE: 0, UNSEEN: 0}
    for batch in batches:
        for doc_id, fold, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).cast(pa.binary())):
            tokens = np.append(word_hashes(text.as_py()), END)
            waiting.setdefault(fold, []).append((doc_id, tokens))
            sizes[fold] += len(tokens)
            if sizes[fold] >= BLOCK_WORDS:
                sizes[fold] = 0
                yield block(fold)
    for fold in list(waiting):
        yield block(fold)


def _pairs(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct word pairs, the pair of each token, and where documents start."""
    hashes = words[tokens]
    before = np.concatenate(([START], hashes[:-1]))
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1])).astype(np.int64)
    before[starts] = START
    return *_grouped(mix(before * STEP + hashes)), starts


def _asked(shards: int):
    """For every shard, the block's distinct words and pairs that belong to it, with their counts.

    A shard holds one range of the hash space, so pairs need only the 40 bits after
    those that name the shard; the chance that two pairs of a shard are mixed up stays
    below one in a million however large the corpus is.
    """
    bits = shards.bit_length() - 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = np.frombuffer(row["words"], np.uint64), _unpacked(row["tokens"])
                pairs, places, _ = _pairs(words, tokens, np.array(row["lengths"]))
                for kind, keys, own in ((0, words, tokens), (1, pairs, places)):
                    counts = np.bincount(own, minlength=len(keys)).astype(np.uint32)
                    owners = keys >> np.uint64(63 - bits) >> np.uint64(1)
                    cuts = np.flatnonzero(owners[1:] != owners[:-1]) + 1
                    packed = keys.view(np.uint8).reshape(-1, 8) if kind == 0 else ((keys << np.uint64(bits)) >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :5]
                    parts = list(zip(owners[np.concatenate(([0], cuts))].tolist(), np.split(packed, cuts), np.split(counts, cuts)))
                    n = len(parts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k for k, _, _ in parts], pa.int32()), pa.array([kind] * n, pa.int32()), pa.array([row["block"]] * n), pa.array([row["fold"]] * n, pa.int32()), pa.array([p.tobytes() for _, p, _ in parts], pa.binary()), pa.array([c.tobytes() if row["fold"] != UNSEEN else b"" for _, _, c in parts], pa.binary())],
                        names=["shard", "kind", "block", "fold", "keys", "counts"],
                    )

    return run


def _totalled(table: pa.Table) -> pa.Table:
    """The training counts of one shard's keys, for each block in the order in which it asked."""
    kind, folds, blocks = table["kind"][0].as_py(), table["fold"].to_pylist(), table["block"]
    width = 5 if kind else 8
    keys = [np.frombuffer(k, np.uint8).reshape(-1, width) for k in table["keys"].to_pylist()]
    sizes = [len(k) for k in keys]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :width] = np.concatenate(keys)
    distinct, places = _grouped(wide.view(np.uint64).ravel())
    counts = [np.frombuffer(c, np.uint32) if fold != UNSEEN else np.zeros(n, np.uint32) for c, fold, n in zip(table["counts"].to_pylist(), folds, sizes)]
    tuning = np.repeat(np.array(folds) == TUNE, sizes)
    counts = np.concatenate(counts)
    totals = np.bincount(places, counts, len(distinct))
    trained = np.bincount(places, np.where(tuning, 0, counts), len(distinct))
    cuts = np.cumsum(sizes)[:-1]
    own = np.split(totals[places].astype(np.uint32), cuts)
    rest = np.split(trained[places].astype(np.uint32), cuts)
    return pa.table({
        "block": blocks, "kind": table["kind"], "shard": table["shard"],
        "totals": pa.array([zstandard.compress(x, 1) for x in own], pa.binary()),
        "without_tuning": pa.array([zstandard.compress(x, 1) if fold == TUNE else None for x, fold in zip(rest, folds)], pa.binary()),
        "n_distinct": pa.array([int((totals > 0).sum())] + [0] * (len(folds) - 1), pa.int64()),
    })


def _evidence(block: dict, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token: counts of the word before it, of the pair and of the word; and the documents' starts."""
    answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
    known = [np.concatenate([_unpacked(x) for k, x in zip(answers["kind"].to_pylist(), answers[column].to_pylist()) if k == kind]) for kind in (0, 1)]
    words, tokens = np.frombuffer(block["words"], np.uint64), _unpacked(block["tokens"])
    _, places, starts = _pairs(words, tokens, np.array(block["lengths"]))
    word = known[0][tokens].astype(float)
    before = np.concatenate(([0.0], word[:-1]))
    before[starts] = known[0][np.searchsorted(words, END)]  # as many documents start as end
    return before, known[1][places].astype(float), word, starts


def _frequencies(before: np.ndarray, pair: np.ndarray, word: np.ndarray, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the previous word's count, and the two frequencies relative to the uniform share."""
    return np.log2(before + 1).astype(int), pair / np.maximum(before, 1) * (n_words + 1), word / max(n_tokens, 1) * (n_words + 1)


def _tuning_evidence(n_tokens: int, n_words: int):
    """Counts of a tuning block's tokens by bucket and by both frequencies in steps of a quarter power of two."""

    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        before, pair, word, _ = _evidence(blocks.to_pylist()[0], answers, "without_tuning")
        bucket, *found = _frequencies(before, pair, word, n_tokens, n_words)
        steps = [np.where(x > 0, np.round(4 * np.log2(np.maximum(x, 1e-12))), -999).astype(int) for x in found]
        rows, n = np.unique(np.stack([bucket, *steps]), axis=1, return_counts=True)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("bucket", "pair", "word", "n"), (*rows, n))})

    return run


def learn_weights(evidence: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, uniform) for each bucket of the previous word's count.

    ``evidence`` has rows of (bucket, pair, word, n) with frequencies as quarter powers
    of two relative to the uniform share. Buckets without evidence use that of all.
    """
    weights = np.full((64, 3), 1 / 3)
    for bucket in range(-1, 64):
        rows = evidence if bucket < 0 else evidence[evidence[:, 0] == bucket]
        if not len(rows):
            continue
        shares = np.column_stack([np.where(rows[:, 1:3] == -999, 0.0, 2.0 ** (rows[:, 1:3] / 4)), np.ones(len(rows))])
        mixture = np.full(3, 1 / 3)
        for _ in range(rounds):
            parts = shares * mixture
            mixture = (parts / parts.sum(axis=1, keepdims=True) * rows[:, 3:4]).sum(axis=0) / rows[:, 3].sum()
        mixture = 0.999 * mixture + 0.001 / 3  # no event gets a probability of zero
        weights[slice(None) if bucket < 0 else bucket] = mixture
    weights[0] = [0, weights[0, 1] + weights[0, 0] / 2, weights[0, 2] + weights[0, 0] / 2]  # nothing follows an unseen word
    return weights


def _scored(weights: np.ndarray, n_tokens: int, n_words: int):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        block = blocks.to_pylist()[0]
        before, pair, word, starts = _evidence(block, answers, "totals")
        bucket, by_pair, by_word = _frequencies(before, pair, word, n_tokens, n_words)
        mixture = weights[bucket]
        score = np.log10((mixture[:, 0] * by_pair + mixture[:, 1] * by_word + mixture[:, 2]) / (n_words + 1))
        base = np.log10((word + 1) / (n_tokens + n_words + 1))
        sums = [np.add.reduceat(x, starts) for x in (word > 0, base, score)]
        return pa.table({
            "doc_id": pa.array(block["ids"], pa.int64()), "fold": pa.array([block["fold"]] * len(starts), pa.int32()), "n_tokens": pa.array(block["lengths"], pa.int64()),
            "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)), "base_score": pa.array(sums[1]), "score": pa.array(sums[2]),
        })

    return run


def score_documents(docs: DataFrame, fold: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document by a model trained on those whose ``fold`` is 0 or 1.

    Documents of fold 1 tune the mixture weights before they join the counts; fold 2 is
    never learned from. Returns one row per row of ``docs``: the id, ``fold``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, and base-10 log probabilities of the text: ``base_score`` by word
    counts plus one, ``score`` by the model. A null or empty text is an end alone.
    Null ids and repeated rows are scored like others. Without training documents every
    word is equally likely.
    """
    work = Workspace(docs.sparkSession, "language-model")
    source = docs.select(F.col(id_col).cast("long").alias("id"), fold.cast("int").alias("fold"), F.col(text_col).alias("text"))
    blocks = work.keep(source.mapInArrow(_encoded, BLOCKS))
    tokens = {r.fold: r.n for r in blocks.groupBy("fold").agg(F.sum("n_tokens").alias("n")).collect()}
    shards = 256
    while shards * 500_000 < sum(tokens.values()):
        shards *= 2
    asked = blocks.drop("ids").mapInArrow(_asked(shards), ASKED)
    totals = work.keep(asked.groupBy("shard", "kind").applyInArrow(_totalled, TOTALS))
    n_words = totals.filter("kind = 0").agg(F.sum("n_distinct")).first()[0] or 0
    trained = tokens.get(TRAIN, 0)

    tuning = blocks.filter(F.col("fold") == TUNE).groupBy("block").cogroup(totals.filter("without_tuning is not null").groupBy("block"))
    evidence = tuning.applyInArrow(_tuning_evidence(trained, n_words), "bucket long, pair long, word long, n long")
    evidence = evidence.groupBy("bucket", "pair", "word").agg(F.sum("n")).collect()  # at most 64 buckets of quarter steps, for any corpus
    weights = learn_weights(np.array(evidence, dtype=np.int64).reshape(-1, 4))

    trained += tokens.get(TUNE, 0)
    answers = totals.select("block", "kind", "shard", "totals")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_scored(weights, trained, n_words), "doc_id long, fold int, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(trained).cast("long"))


def perplexity_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one in seven is held out, and another seventh tunes the mixture."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7
    scored = score_documents(docs, F.when(part == 2, UNSEEN).when(part == 3, TUNE).otherwise(TRAIN))
    return scored.select("doc_id", (F.col("fold") == UNSEEN).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
