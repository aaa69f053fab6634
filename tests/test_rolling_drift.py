"""Drift of time slices against plain NumPy distances."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from conftest import data_dir

from tickflow.operators import drift
from tickflow.plans import drift as jobs

NAMES = [*drift.NUMERIC, "product_id", "source", "label"]


def distance(reference, current):
    """Area between the two distribution functions, over the reference's spread."""
    reference, current = np.sort(reference), np.sort(current)
    if not len(reference) or not len(current):
        return None
    points = np.unique(np.concatenate([reference, current]))
    shares = [np.searchsorted(x, points[:-1], "right") / len(x) for x in (reference, current)]
    return float(np.sum(np.abs(shares[0] - shares[1]) * np.diff(points)) / max(reference.std(), 0.001))


def divergence(reference, current):
    if not reference or not current:
        return None
    p, q = ({k: n / len(x) for k, n in Counter(x).items()} for x in (reference, current))
    mean = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in p | q}
    return float(np.sqrt(max(0, sum(n * np.log(n / mean[k]) for x in (p, q) for k, n in x.items()) / 2)))


def expected(rows):
    train = [r for r in rows if r["split"] == "train"]
    slices = {}
    for r in rows:
        if r["split"] != "train" and (t := r["window_end_ts"]):
            slices.setdefault(t.replace(minute=t.minute // 10 * 10, second=0, microsecond=0), []).append(r)
    found = {}
    for start, own in slices.items():
        for name in NAMES:
            values = [[r[name] for r in x if r[name] is not None] for x in (train, own)]
            found[start, name] = (len(own), (distance if name in drift.NUMERIC else divergence)(*values))
    return found


def compare(result, rows):
    want, got = expected(rows), {(r["slice_start"], r["column"]): r for r in result.collect()}
    assert got.keys() == want.keys()
    for key, (n, score) in want.items():
        assert got[key]["rows"] == n
        assert got[key]["score"] == (None if score is None else pytest.approx(score, rel=1e-6, abs=1e-7)), key
        assert got[key]["drifted"] == (got[key]["score"] is not None and got[key]["score"] >= 0.1)
        assert got[key]["drifted_share"] == pytest.approx(sum(got[key[0], c]["drifted"] for c in NAMES) / 14)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stored_features(spark, name):
    compare(jobs.rolling_drift(spark, data_dir(name)), [r.asDict() for r in jobs.split_rows(spark, data_dir(name)).collect()])


def test_ties_nulls_and_new_values(spark):
    start = datetime(2026, 5, 4, 23, 41)
    rows = []
    for i in range(40):
        value = None if i % 7 == 3 else float(i % 5)
        numbers = dict.fromkeys(drift.NUMERIC, value) | {"sigma_future_60s": None if i >= 20 else 1.0}
        rows.append({"split": "train" if i < 20 else "test", "window_end_ts": None if i == 39 else start + timedelta(minutes=i), "product_id": "new" if i > 30 else "old", "source": None, "label": i % 2, **numbers})
    schema = "split string, window_end_ts timestamp, product_id string, source string, label int, " + ", ".join(f"{c} double" for c in drift.NUMERIC)
    names = [x.split()[0] for x in schema.split(", ")]
    compare(drift.rolling_drift(spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)), rows)
    assert drift.rolling_drift(spark.createDataFrame([], schema)).count() == 0
