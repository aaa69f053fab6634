"""The text corpus jobs on small tables that the tests build, against plain Python versions."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickflow.llm import decontamination, language_model, line_dedup, mixing, near_duplicates, quality, quotations, sharding, token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, copies string"
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def table(spark, texts, source="s"):
    """Rows with ids in order and two extra columns named like the jobs' own."""
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), "x", "y") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t", "one", "one", prose(1, 60), prose(1, 60), "ß" * 5000 + " " + prose(2, 3000)]


def groups_by_brute_force(texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return sets, group


def test_near_duplicates_equal_brute_force(spark):
    base = prose(3, 120).split()
    copies = [" ".join(w if (i * 37 + k) % (29 + 7 * k) else "new" for i, w in enumerate(base)) for k in range(12)]
    texts = ODD + copies + [prose(s, 80) for s in range(10, 20)]
    sets, group = groups_by_brute_force(texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_pair_that_always_meets_a_third_document_is_linked(spark):
    # With these bands, both texts of the pair share all their common buckets with the first text, which has more company.
    texts = [f"{prose(1000, 200)} {own}" for own in (prose(1001, 33), f"{prose(1002, 10)} {prose(1003, 34)}", f"{prose(1002, 10)} {prose(1004, 34)}")]
    assert groups_by_brute_force(texts)[1] == [0, 1, 1]
    got = near_duplicates.near_duplicates(table(spark, texts), bands=8, rows=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 1}


def test_pairs_among_many_that_share_a_passage_are_linked(spark, monkeypatch):
    # All texts share two thirds of their words, so they meet in many buckets, but only pairs are near duplicates.
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    texts = [f"{prose(50, 200)} {prose(60 + k // 2, 60)} {prose(100 + k, 25)}" for k in range(40)]
    _, group = groups_by_brute_force(texts)
    assert group == [k - k % 2 for k in range(40)]
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert [got[k] for k in range(40)] == group


def test_lines_return_when_documents_are_deleted(spark):
    shared = "A line that three documents share"
    docs = table(spark, [f"{shared}\nfirst text of its own", f"  {shared.upper()}\nshort", shared, None, "", shared + "!"])
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex(spark)
    index.add(lines)
    kept = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, lines, index).collect()}
    assert [kept[i].text for i in range(6)] == ["first text of its own", "short", shared, "", "", shared + "!"]
    assert [kept[i].n_dropped for i in range(6)] == [1, 1, 0, 0, 0, 0] and kept[3].n_lines == 1
    index.delete(spark.createDataFrame([(2,)], "id long"))
    assert all(r.n_dropped == 0 for r in line_dedup.drop_repeated_lines(docs, lines, index).collect())
    index.add(lines.filter("doc_id = 2"))
    again = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(docs, lines, index).collect()}
    assert again == {i: kept[i].n_dropped for i in range(6)}


def test_changes_leave_the_counts_of_other_lines(spark):
    old, new = "A line that early documents share", "A line that late documents share"
    docs = table(spark, [old, old, old, new, new, new])
    lines = line_dedup.document_lines(docs)
    index = line_dedup.LineIndex(spark)
    index.add(lines.filter("doc_id < 4"))
    index.add(lines.filter("doc_id >= 4"))
    dropped = lambda: {r.doc_id for r in line_dedup.drop_repeated_lines(docs, lines, index).collect() if r.n_dropped}
    assert dropped() == {0, 1, 3, 4}
    index.delete(spark.createDataFrame([(5,)], "id long"))
    assert dropped() == {0, 1}


def test_cuckoo_filter_forgets_only_removed_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter.of(keys)
    held.remove(keys[:2500])
    assert held.holds(keys[2500:]).all() and held.holds(keys[:2500]).mean() < 0.01


def test_language_model_is_a_distribution_and_beats_word_counts(spark):
    sentence = "the cat sat on the mat and looked at the dog "
    docs = table(spark, [sentence * 3 + prose(i, 5) for i in range(40)] + [None, "", "unheard words"])
    fold = F.when(F.col("doc_id") % 7 == 2, 2).when(F.col("doc_id") % 7 == 3, 1).otherwise(0)
    rows = language_model.score_documents(docs, fold).collect()
    held = [r for r in rows if r.fold == 2 and r.n_tokens > 5]
    assert len(rows) == 43 and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.score < 0 and r.n_tokens >= 1 for r in rows)
    assert np.allclose(language_model.learn_weights(np.array([[3, 8, 4, 10], [5, -999, 4, 7]])).sum(axis=1), 1)


def test_toxic_documents_are_found_in_unlabelled_rows(spark):
    """Insults here are placed at random for the test."""
    texts = [prose(i, 40) + (" you worthless clown" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(table(spark, texts), labels, trees=5).collect()}
    assert np.mean([got[i].predicted == (i % 4 == 0) for i in range(300, 400)]) > 0.95
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.score for r in toxicity.score_toxicity(table(spark, texts), labels.filter("toxic = 0")).collect()} == {0.0}


def test_shards_are_even_and_most_bytes_stay(spark):
    docs = table(spark, ODD + [prose(i, 20 + i % 50) for i in range(600)])
    rows = sharding.reshard(docs, F.col("doc_id") % 4, 6, 4).collect()
    sizes = np.zeros(6)
    slots = {j: set() for j in range(6)}
    for r in rows:
        sizes[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].add(r.slot)
    assert len(rows) == 608 and sum(map(len, slots.values())) == 608 and all(s == set(range(len(s))) for s in slots.values())
    assert sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert sharding.reshard(table(spark, []), F.lit(0), 3, 1).count() == 0


def test_cheapest_flow_matches_brute_force():
    supply, capacity, price = [5, 3], [2, 4, 2], [[0, 3, 2], [2, 0, 5]]
    best = min(
        sum(price[i][j] * x for i, row in enumerate(rows) for j, x in enumerate(row))
        for rows in itertools.product(*[[r for r in itertools.product(range(6), repeat=3) if sum(r) == s] for s in supply])
        if all(rows[0][j] + rows[1][j] <= capacity[j] for j in range(3))
    )
    flow = sharding.cheapest_flow(supply, capacity, lambda i, j: price[i][j])
    assert sum(price[i][j] * x for (i, j), x in flow.items()) == best


def test_rewritten_shards_hold_the_same_rows(spark, tmp_path):
    moved = sharding.reshard(table(spark, [prose(i, 30) for i in range(50)]), F.col("doc_id") % 2, 3, 2)
    rewritten = sharding.rewrite_shards(moved, str(tmp_path / "shards"))
    assert sorted(map(str, rewritten.collect())) == sorted(map(str, moved.collect()))


def test_sharding_jobs_store_moved_documents_in_their_shard(spark, tmp_path):
    docs = table(spark, ODD + [prose(i, 30) for i in range(200)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for placed in (sharding.shard_report(spark, str(tmp_path)), corpus_pipeline.shard(spark, docs, str(tmp_path))):
        rows = placed.select("doc_id", "old_shard", "shard").collect()
        files = [f for f in placed.inputFiles() if "/_shard=" in f]
        assert files
        stored = {(r.doc_id, f"/_shard={r.shard}/" in r.file) for r in spark.read.parquet(*files).select("doc_id", "shard", F.input_file_name().alias("file")).collect()}
        assert sorted(r.doc_id for r in rows) == list(range(208)) and {(r.doc_id, True) for r in rows if r.old_shard != r.shard} <= stored


def test_passages_with_substituted_words_are_found(spark):
    item = prose(50, 30)
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    docs = table(spark, [f"{prose(51, 40)} {item.upper()}. {prose(52, 9)}", f"{prose(53, 70)} {changed}", prose(54, 90), None, "", item[:20]])
    bench = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert set(rows) == {0, 1} and rows[0].n_matched == 30 and rows[0].first_word == 40 and rows[1].n_substituted >= 2
    clean = decontamination.drop_contaminated(docs, bench)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4, 5] and clean.columns == docs.columns
    more = bench.union(spark.createDataFrame([(10, prose(54, 90)), (11, prose(55, 30))], bench.schema))
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, more, block_items=1).collect()} == {(0, 7), (1, 7), (2, 10)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, more, block_items=1).collect()) == [3, 4, 5]


def test_conversations_follow_quotations(spark):
    """Chat turns invented for the test."""
    rows = [(1, "Shall we meet?"), (2, "> shall  we MEET?\nYes, at noon."), (3, "> > Shall we meet?\n> Yes, at noon.\nFine."), (4, "Shall we meet?"), (5, None), (6, "> never written\nHello"), (7, ">> Shall we meet?\n> lost reply\nLate")]
    got = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: (1, 0, None, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, "Fine."), 4: (4, 0, None, "Shall we meet?"), 5: (5, 0, None, ""), 6: (6, 0, None, "Hello"), 7: (1, 1, 1, "Late")}


def test_quoted_passages_find_their_message_despite_common_lines(spark):
    """Chat turns invented for the test."""
    rows = [
        (1, "Hello all.\nWho has the key?"),
        (2, "Many thanks."),
        (3, "Hello all.\nMany thanks."),
        (4, "> Hello all.\n> Many thanks.\nWelcome."),  # each line was first written elsewhere
        (5, "> Hello all.\n> Who has\n> the key?\nI do."),  # wrapped anew
        (6, "> I do.\nMany thanks."),
        (7, "> > I do.\n> Many thanks.\nNo problem."),  # the thanks that answered "I do."
        (8, "> Who has the key?\nNot me."),  # a part of a message
        (9, "> Hello all.\nHello.\n> Many thanks.\nGladly."),
        (10, "> Hello.\n> > Many thanks.\n> Gladly.\nGood."),  # a message with a quotation inside
    ]
    got = {r.message_id: r.parent_id for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3, 5: 1, 6: 5, 7: 6, 8: 1, 9: 1, 10: 9}


def test_mixture_meets_capped_targets(spark):
    docs = table(spark, ODD[:5] + [prose(i, 10 + i % 30) for i in range(300)], "a").union(table(spark, [prose(i, 20) for i in range(40)], None)).union(table(spark, [prose(i, 25) for i in range(200)], "b"))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 545 and {r.copies for r in rows} <= {0, 1, 2}
    total = sum(r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 25
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1e-6 * total
    assert mixing.repeat_documents(mixing.mix_sources(docs), ["doc_id"]).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(table(spark, [])).count() == 0


def test_quality_rejects_symbols_and_repeats(spark):
    good = [prose(i, 80) for i in range(60)]
    docs = table(spark, good + [" ".join(w + "&&&" for w in prose(i, 80).split()) for i in range(60, 66)] + ["spam spam " * 50, None, "", "a b c a b c\nx\nx\n\n"])
    rows = {r.doc_id: r for r in quality.quality_verdicts(docs, spark.range(40).toDF("doc_id")).collect()}
    assert all(rows[i].kept for i in range(60)) and not any(rows[i].kept for i in range(60, 70))
    last = rows[69]
    assert (last.n_words, last.word_chars, last.n_dup_lines, last.n_repeat_words) == (8, 8, 1, 6) and rows[66].base_failed


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_tokens_add_up_and_edges_follow_the_rule(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["Zwölf Boxkämpfer\n\njagen 🦊 quer", None, "", prose(9, 500)]
    rows = token_counts.count_section_tokens(table(spark, texts), path).collect()
    encoding, _ = token_counts.load_encoding(path)
    for i, text in enumerate(texts):
        assert sum(r.n_tokens for r in rows if r.doc_id == i) == len(encoding.encode_ordinary(text or ""))
    # " world" crosses from the first section into the second; " again" starts between sections.
    assert token_counts.section_tokens("hello world again", [("a", 0, 6), ("b", 6, 11), ("c", 12, 17)], path).tolist() == [2, 0, 1]
