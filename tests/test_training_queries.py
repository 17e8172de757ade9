"""Training queries over the stored history against plain Python over the same invoices."""

import os
import threading

import pytest

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.plans import feed, training


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def points(spark, base):
    return [[r[f] for f in FEATURES] for r in training._training(spark, base).collect()]


def off(x, center):
    return sum((a - b) ** 2 for a, b in zip(x, center, strict=True))


def cost_of_one(points):
    mean = [sum(v) / len(points) for v in zip(*points, strict=True)]
    return mean, sum(off(p, mean) for p in points)


def test_baseline_cost(spark, base, points):
    mean, cost = cost_of_one(points)
    got = training.baseline_cost(spark, base).first()
    assert got["center"] == pytest.approx(mean) and got["cost"] == pytest.approx(cost)


def test_bisecting_fit(spark, base, points):
    rows = training.bisecting_fit_k(spark, base, 3).collect()
    assert sum(r["members"] for r in rows) == len(points)
    # The members' centres weigh up to the mean of all invoices.
    mean = [sum(r["members"] * r["center"][i] for r in rows) / len(points) for i in range(len(FEATURES))]
    assert mean == pytest.approx(cost_of_one(points)[0], rel=1e-6)
    nearest = sum(min(off(p, r["center"]) for r in rows) for p in points)
    assert nearest * (1 - 1e-9) <= rows[0]["cost"] <= cost_of_one(points)[1]


@pytest.mark.parametrize("sweep, train", [(training.kmeans_sweep, training.train_kmeans), (training.bisecting_sweep, training.train_bisecting)])
def test_sweep_and_training_job(spark, base, points, sweep, train):
    costs = {r["k"]: r["cost"] for r in sweep(spark, base).collect()}
    assert sorted(costs) == list(range(1, 21))
    assert costs[1] == pytest.approx(cost_of_one(points)[1]) and min(costs.values()) >= 0
    chosen = next((k for k in range(1, 20) if costs[k] and costs[k + 1] / costs[k] > DEFAULTS.elbow_ratio), 20)
    rows = train(spark, base).collect()
    assert {r["k"] for r in rows} == {chosen} and len(rows) == chosen
    assert sum(r["members"] for r in rows) == len(points)
    if sweep is training.kmeans_sweep:
        distances = sorted((min(off(p, r["center"]) for r in rows) for p in points), reverse=True)
        assert rows[0]["threshold"] == pytest.approx(distances[min(DEFAULTS.threshold_rank, len(distances)) - 1], abs=1e-9)


def test_feed_scored_with_a_fresh_model(spark, base):
    got = {(r["invoice_no"], r["first_ts"]): r for r in training.retrain_and_score_feed(spark, base).collect()}
    invoices = {(r["invoice_no"], r["first_ts"]): [r[f] for f in FEATURES] for r in feed.invoices(spark, base).collect()}
    assert set(got) == set(invoices)
    # What is flagged is farther off than anything that is not.
    flagged = [r["distance"] for r in got.values() if r["anomalous"]]
    rest = [r["distance"] for r in got.values() if not r["anomalous"]]
    assert min(flagged, default=float("inf")) > max(rest, default=0.0)


def test_both_models_are_trained_side_by_side(monkeypatch):
    both = threading.Barrier(2, timeout=20)
    monkeypatch.setattr(training, "train", lambda *args, **options: both.wait())
    monkeypatch.setattr(training, "load_trained", lambda spark, folder: folder)
    assert training.retrain(None, None, "out") == ("out/kmeans", "out/bisecting")
