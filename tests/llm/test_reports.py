"""The reports and the corpus pipeline on whole small tables, against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import decontamination, language_model, line_dedup, mixing, quality, token_counts, toxicity

WORDS = [f"w{i}" for i in range(300)]
EXTRA = "weight string, kept string, target long, n_words long, _size string, `row` string, copies string"
SPACE = "[\x20\x09-\x0D]"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def some_texts() -> list[str | None]:
    rng = random.Random(8)
    lines = ["A line that quite a few documents share", "  another LINE, long enough to count\t", "short line"]
    texts = [None, "", " \n\t ", "one", "one", "spam spam " * 60, "é" * 30 + "\n" + "É" * 30]
    for i in range(150):
        parts = [prose(rng, rng.randrange(5, 90)) for _ in range(rng.randrange(1, 4))]
        parts += rng.sample(lines, rng.randrange(3))
        rng.shuffle(parts)
        texts.append("\n".join(parts))
    return texts + [prose(rng, 30_000)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with extra columns named like those of the jobs, labels and a benchmark."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = some_texts()
    rng = random.Random(9)
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["a", "a", "b", None]) if i else "tiny", len(t or ""), "x", "y", i, -i, "z", "r", "c") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(10, 100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[20].split()[:40])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows


def words(text: str | None) -> list[str]:
    return [w for w in re.split(f"{SPACE}+", text or "") if w]


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines_stay_in_the_last_document_only(spark, tables):
    folder, rows = tables
    key = lambda line: lowered(re.sub(f"^{SPACE}+|{SPACE}+$", "", line))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.shared_line_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
        assert got[doc_id] == (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


def test_base_scores_count_training_words(spark, tables):
    folder, rows = tables
    tokens = {doc_id: words(lowered(text or "")) + [None] for doc_id, text, *_ in rows}
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(t for doc_id, own in tokens.items() if not held_out[doc_id] for t in own)
    total = sum(counts.values())
    got = {r.doc_id: r for r in language_model.perplexity_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, own in tokens.items():
        r = got[doc_id]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[doc_id], len(own), sum(counts[t] > 0 for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_quality_counts_and_heuristics(spark, tables):
    folder, rows = tables
    got = {r.doc_id: r for r in quality.quality_report(spark, folder).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        own, r = words(text), got[doc_id]
        windows = Counter(zip(own, own[1:], own[2:]))
        repeated = {j for i, w in enumerate(zip(own, own[1:], own[2:])) if windows[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_every_source_comes_near_its_target(spark, tables):
    folder, rows = tables
    got = mixing.mixture_report(spark, folder).collect()
    source = {r[0]: r[3] for r in rows}
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len(words(rows[r.doc_id][1])) and r.taken <= 2 * r.size
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        targets[source[r.doc_id]] = r.target
    weights = dict(zip([*sorted(s for s in sizes if s), None], [3, 1, 2, 3]))
    want, left = {}, 1.5 * sum(sizes.values())
    while True:
        open_ = [s for s in sizes if s not in want]
        level = left / sum(weights[s] for s in open_) if open_ else 0
        full = [s for s in open_ if weights[s] * level >= 2 * sizes[s]]
        if not full:
            break
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    want |= {s: weights[s] * level for s in open_}
    for s in sizes:
        largest = max(r.size for r in got if source[r.doc_id] == s)
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= largest / 2
    again = {r.doc_id: r.taken for r in mixing.mixture_report(spark, folder).collect()}
    assert again == {r.doc_id: r.taken for r in got}


def test_largest_document_follows_where_the_rest_falls_short(spark):
    rows = [(i, "s", n) for i, n in enumerate([1000, 60, 50, 40])]
    for seed in range(5):
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words long"), size_col="words", share=1.9, seed=seed).collect()
        assert abs(sum(r.size * r.copies for r in mixed) - 1.9 * 1150) < 60


def test_short_benchmark_items_are_found_inside_texts(spark):
    rng = random.Random(3)
    item, other = "Which river flows through the old town?", prose(rng, 10)
    texts = [f"{prose(rng, 50)} {item} {prose(rng, 30)}", f"{prose(rng, 9)} which river flows through the new town", f"{other}", f"a {other} b", "yes no", f"yes no {prose(rng, 20)}", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (2, other), (3, "yes no")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == {(0, 1), (2, 2), (3, 2), (4, 3)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()) == [1, 5, 6, 7]


def test_disguised_words_read_plain():
    lexicon = {b"idiot": 2.0, b"stupid": 1.0}
    for text, hits in ((b"you 1d.i0t", 1), (b"1diot!", 1), (b"so $tupid and idi0t.", 2), (b"plain words only.", 0)):
        assert toxicity.text_features(text, lexicon)[-1] == pytest.approx(math.log1p(hits))


@pytest.mark.parametrize("labelled", [1, 2, 3, 5, 8])
def test_few_labels_give_scores(spark, labelled):
    docs = spark.createDataFrame([(i, f"text {i} " + "nasty" * (i % 2)) for i in range(12)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(labelled)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score_toxicity(docs, labels, trees=2).collect()]
    assert len(scores) == 12 and all(0 <= s <= 1 for s in scores)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_long_white_space_keeps_its_tokens():
    encoding, _ = token_counts.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for gap in (" " * 6000, "\n" * 5001, " \t" * 3000, " " * 5000 + "\n"):
        for text in (f"left{gap}right", f"left{gap}", f"{gap}right {gap}", f"a{gap} b"):
            assert token_counts.encode(encoding, text) == encoding.encode_ordinary(text)
    assert len(token_counts.encode(encoding, "a" + " " * 1_000_000 + "b")) > 1


def test_pipeline_keeps_columns_and_takes_its_decisions(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, by_id = docs, {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder)
        assert after.columns == docs.columns, name
        assert {tuple(r) for r in after.collect()} <= {by_id[i] for i in by_id}, name
        assert after.count() > 0 and (name == "mixing" or after.count() <= before.count())
        if name == "decontamination":
            assert 20 not in {r.doc_id for r in after.collect()}
        before = after
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "old_shard", "shard", "slot"]
    assert result.groupBy("shard").agg((F.max("slot") + 1 - F.count("*")).alias("gaps")).filter("gaps <> 0").count() == 0
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
