"""Calibrated odds, episodes, parity of live rows and incidents, on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from conftest import data_dir
from tickflow.operators import calibration
from tickflow.operators.episodes import spike_episodes
from tickflow.operators.parity import replay_live_parity
from tickflow.operators.service import incident_report
from tickflow.plans import reports
from tickflow.sources.schemas import MODEL_FEATURES
from tickflow.sources.tables import spike_predictions

START = datetime(2025, 1, 1)


def best_fit(points):
    """The non-decreasing fit by its definition: the highest of the lowest means to the right."""
    best = [0.0] * len(points)
    for a in range(len(points)):
        rows = spikes = 0
        means = []
        for _, n, k in points[a:]:
            rows, spikes = rows + n, spikes + k
            means.append(spikes / rows)
        low = float("inf")
        for b in reversed(range(len(means))):
            low = min(low, means[b])
            best[a + b] = max(best[a + b], low)
    return best


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibrated_odds_are_the_best_fit(spark, folder):
    found = sorted(map(tuple, reports.calibrate_probabilities(spark, data_dir(folder)).collect()))
    rows = [(r.logistic_probability, r.label) for r in spike_predictions(spark, data_dir(folder)).collect()]
    rows = [(p, label) for p, label in rows if p is not None and p == p]
    counts = {}
    for p, label in rows:
        n, k = counts.get(p, (0, 0))
        counts[p] = (n + 1, k + (label == 1))
    points = [(p, n, k) for p, (n, k) in sorted(counts.items())]
    assert [f[:3] for f in found] == points
    assert [f[3] for f in found] == pytest.approx(best_fit(points), abs=1e-12)


def test_calibration_does_not_depend_on_ranges(spark, monkeypatch):
    preds = spark.createDataFrame([((i * 37 % 200) / 200, int(i * i % 7 < 1 + i * 37 % 200 / 50)) for i in range(600)] + [(None, 1), (float("nan"), 1)], "logistic_probability double, label long")
    whole = sorted(map(tuple, calibration.calibrate_probabilities(preds).collect()))
    in_ranges = calibration.in_ranges
    monkeypatch.setattr(calibration, "in_ranges", lambda df, order: in_ranges(df, order, rows_per_range=15))
    assert sorted(map(tuple, calibration.calibrate_probabilities(preds).collect())) == whole
    assert len(whole) == 200
    assert calibration.calibrate_probabilities(preds.limit(0)).count() == 0


def test_episodes_meet_those_of_the_other_kind(spark):
    def rows(product, spikes, alarms):
        return [(product, START + timedelta(seconds=s), int(s in spikes), int(s in alarms)) for s in sorted(spikes | alarms)]

    data = rows("a", {0, 1, 2, 3, 4, 5, 9}, {2, 4, 5, 6, 20}) + rows(None, {1}, set())
    outcomes = spark.createDataFrame(data + data[:3] + [("a", None, 1, 1)], "product_id string, window_end_ts timestamp, label int, predicted int")
    found = {(r.product_id, r.kind, (r.start_ts - START).seconds): (r.seconds, r.overlaps, r.shared_seconds, r.delay_s) for r in spike_episodes(outcomes).collect()}
    assert found == {
        ("a", "spike", 0): (6, 2, 3, 2),
        ("a", "spike", 9): (1, 0, 0, None),
        ("a", "alarm", 2): (1, 1, 1, 0),
        ("a", "alarm", 4): (3, 1, 2, 0),
        ("a", "alarm", 20): (1, 0, 0, None),
        (None, "spike", 1): (1, 0, 0, None),
    }


def test_parity_counts_missing_and_differing_values(spark):
    inf, nan = float("inf"), float("nan")
    columns = ["midprice", *MODEL_FEATURES, "sigma_future_60s"]

    def row(source, second, price):
        return ("a", START + timedelta(seconds=second), source, 1, *[price if c == "midprice" else 1.0 for c in columns])

    data = [row("live", 0, 5.0), row("live", 0, 5.0), row("replay", 0, 5.0 + 1e-10), row("live", 1, nan), row("replay", 1, None), row("live", 2, inf), row("replay", 2, 3.0), row("live", 3, 2.0), row("live", 4, 7.0), row("replay", 4, 6.5)]
    schema = "product_id string, window_end_ts timestamp, source string, label long, " + ", ".join(f"{c} double" for c in columns)
    found = {r.column: r for r in replay_live_parity(spark.createDataFrame(data, schema)).collect()}
    assert len(found) == 13 and {(r.unmatched, r.pairs) for r in found.values()} == {(1, 4)}
    price = found["midprice"]
    assert (price.differing, price.max_diff, price.first_diff_ts) == (2, 0.5, START + timedelta(seconds=2))
    assert found["label"].differing == 0 and found["label"].first_diff_ts is None


def test_incidents_join_successive_hours_and_name_the_cause(spark):
    def health(hour, status, error=None):
        return (START + timedelta(hours=hour, minutes=30), "GET", "/health", status, error)

    log = [health(h, 200) for h in range(10) for _ in range(20)]
    log += [health(2, 503, " timeout : a"), health(3, 503, "timeout: b"), health(3, 500, "Crash"), health(7, 500)]
    log = spark.createDataFrame(log, "ts timestamp, method string, endpoint string, status int, error string")
    gauges = spark.createDataFrame([(START + timedelta(hours=2, minutes=5), 0), (START + timedelta(hours=4), 1), (START + timedelta(hours=3), None)], "ts timestamp, model_loaded int")
    first, second = incident_report(log, gauges).orderBy("start_ts").collect()
    assert (first.start_ts, first.end_ts) == (START + timedelta(hours=2), START + timedelta(hours=4))
    assert (first.requests, first.server_errors, first.failed_checks, first.top_error, first.unloaded_share) == (43, 3, 3, "timeout", 0.5)
    assert first.budget_spent == pytest.approx(3 / (0.01 * 83))
    assert (second.requests, second.top_error, second.unloaded_share) == (21, None, None)
