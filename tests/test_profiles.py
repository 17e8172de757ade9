"""Cluster profiles and feature drift against plain Python over the same invoices."""

import os
from collections import defaultdict
from statistics import fmean, pstdev

import pytest

from tillwatch.config import FEATURES
from tillwatch.plans import feed, history


@pytest.fixture
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_cluster_summary(spark, base):
    centers = defaultdict(list)
    for r in history.tables.cluster_centers(spark, base).collect():
        if r["leaf_index"] is not None:
            centers[r["model_name"]].append((r["leaf_index"], r["center"]))
    flat = {r["model_name"] for r in history.tables.model_registry(spark, base).collect() if r["algorithm"] == "kmeans"}
    invoices = [[r[c] for c in FEATURES] for r in history.training_filter(spark, base).collect()]
    want = {}
    for name in flat:
        members = defaultdict(list)
        for p in invoices:
            distance, leaf = min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), i) for i, c in centers[name])
            members[leaf].append((p[4], distance))
        for leaf, own in members.items():
            distances = [d for _, d in own]
            want[name, leaf] = (len(own), fmean(n for n, _ in own), fmean(distances), max(distances))
    got = history.cluster_summary(spark, base).collect()
    assert {(r["model_name"], r["leaf_index"]) for r in got if r["model_name"] in flat} == set(want)
    for r in got:
        if r["model_name"] in flat:
            assert tuple(r)[2:] == pytest.approx(want[r["model_name"], r["leaf_index"]], rel=1e-9)
    totals = defaultdict(int)
    for r in got:
        totals[r["model_name"]] += r["members"]
    assert set(totals.values()) == {len(invoices)}


def test_feature_drift(spark, base):
    usable = lambda r: (
        not (r["invoice_no"] or "C").startswith("C") and r["invoice_hour"] >= 0 and r["number_items"] > 0
        and all((r[c] or 0) > 0 for c in FEATURES[:3])
    )
    old = history.training_filter(spark, base).collect()
    new = [r for r in feed.invoices(spark, base).collect() if usable(r)]
    got = {r["feature"]: tuple(r)[1:] for r in feed.feature_drift(spark, base).collect()}
    assert set(got) == set(FEATURES)
    for c in FEATURES:
        a, b = [r[c] for r in old], [r[c] for r in new]
        want = (fmean(a), pstdev(a), fmean(b), pstdev(b), (fmean(b) - fmean(a)) / pstdev(a))
        assert got[c] == pytest.approx(want, rel=1e-6, abs=1e-9)
