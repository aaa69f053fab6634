"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickflow.llm import collocations
from tickflow.llm.collocations import mine_collocations

SCHEMA = "doc_id long, lang string, text string, score string"


def plain(rows, top, min_count, absorb):
    found = []
    for lang in {r[1] or "und" for r in rows}:
        f = Counter()
        for _, own, text, _ in rows:
            if (own or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        inside = Counter()
        for p, c in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], c)
        ranked = []
        for p, a in often.items():
            if not inside[p] or 100 * inside[p] < absorb * a:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize("top, absorb", [(10, 100), (40, 100), (100_000, 100), (60, 70)])
def test_matches_plain_count(spark, monkeypatch, top, absorb):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 500)
    random.seed(top)
    words = [f"w{i}" for i in range(60)] + ["É", "a'b", "x\x1cy"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = []
    for i in range(400):
        text = " ".join(random.choices(words, weights, k=random.randrange(40)))
        if i % 3 == 0:
            text += random.choice([". ", "\t", "\n", ",,"]) + "Rare phrase of W0 w1" + random.choice(["", "!", " again"])
        rows.append((i, random.choice(["en", "en", "fr", None]), text, "x"))
    rows += [(1, "en", None, None), (1, "en", "", None), (2, "de", "too short", None)]
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA), top, 5, absorb).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, top, 5, absorb)


def test_no_text_gives_no_phrases(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_collocations(spark.createDataFrame([(1, None, None, None), (2, "en", "a b c", None)], SCHEMA)).collect() == []
