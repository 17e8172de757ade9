import itertools
import os

import pytest
from pyspark.sql import functions as F

from tillwatch.config import FEATURES
from tillwatch.operators import models as mdl
from tillwatch.plans import history
from tillwatch.sources import tables


def _tree():
    # A made-up tree: root 1 -> (2, leaf 3); 2 -> (leaf 4, leaf 5).
    nodes = [
        mdl.Node(1, None, None, (40.0, 10.0, 100.0, 13.0, 100.0)),
        mdl.Node(2, 1, None, (30.0, 10.0, 60.0, 13.0, 60.0)),
        mdl.Node(3, 1, 2, (250.0, 15.0, 800.0, 13.0, 110.0)),
        mdl.Node(4, 2, 0, (30.0, 10.0, 60.0, 13.0, 60.0)),
        mdl.Node(5, 2, 1, (50.0, 10.0, 150.0, 13.0, 150.0)),
    ]
    return mdl.StoredModel("t", "bisecting", 3, 1000.0, 2000, nodes)


def _points(spark):
    vals = [1.0, 30.0, 50.0, 120.0, 400.0]
    rows = [(f"i{n}", *combo) for n, combo in enumerate(itertools.product(vals, [10.0], vals, [13.0], vals))]
    return spark.createDataFrame(rows, "invoice_no string, " + ", ".join(f"{c} double" for c in FEATURES))


def _sq(p, c):
    return sum((a - b) * (a - b) for a, b in zip(p, c))


def test_tree_descent_matches_walk(spark):
    tree = _tree()
    a = tree.assignment()
    got = {r["invoice_no"]: (r["c"], r["d"]) for r in _points(spark).select("invoice_no", *FEATURES, a["cluster"].alias("c"), a["distance"].alias("d")).collect()}
    for r in _points(spark).collect():
        p = [r[c] for c in FEATURES]
        node = tree.root()
        while tree.children(node.node_id):
            left, right = tree.children(node.node_id)
            node = left if _sq(p, left.center) <= _sq(p, right.center) else right
        assert got[r["invoice_no"]] == (node.leaf_index, _sq(p, node.center))


def test_nearest_ties_to_smaller_leaf(spark):
    same = (1.0, 1.0, 1.0, 1.0, 1.0)
    twin = mdl.StoredModel("twin", "kmeans", 2, 5.0, 2000, [mdl.Node(0, None, 1, same), mdl.Node(1, None, 0, same)])
    a = twin.assignment()
    assert {r["c"] for r in _points(spark).select(a["cluster"].alias("c")).collect()} == {0}


def test_invalid_model_is_refused(spark):
    broken = _tree()
    broken.nodes = broken.nodes[:-1]
    assert broken.problems()
    with pytest.raises(ValueError):
        broken.assignment()


def test_save_and_load_round_trip(spark, tmp_path):
    tree = _tree()
    mdl.save_model(spark, tree, str(tmp_path / "m"))
    back = mdl.load_model(spark, str(tmp_path / "m"))
    assert back.algorithm == "bisecting" and back.threshold == 1000.0
    assert sorted(back.nodes, key=lambda n: n.node_id) == sorted(tree.nodes, key=lambda n: n.node_id)
    with pytest.raises(Exception):
        mdl.save_model(spark, tree, str(tmp_path / "m"))


def test_unknown_model_fails(spark, data_dir):
    with pytest.raises(KeyError):
        history.load_scoring_model(spark, os.path.join(data_dir, "sf0.001"), "no_such_model")


def test_stored_models_check(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    checks = {r["model_name"]: r["valid"] for r in history.validate_models(spark, base).collect()}
    models = mdl.load_models(tables.model_registry(spark, base), tables.cluster_centers(spark, base))
    assert checks == {n: not m.problems() for n, m in models.items()}


def test_approx_threshold_rank(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = [r["distance"] for r in history.kmeans_score(spark, base).collect()]
    row = history.approx_anomaly_threshold(spark, base).first()
    n, total = 2000, len(exact)
    assert row["invoices"] == total
    if total < n:
        assert row["threshold"] == min(exact)
    else:
        above = sum(d > row["threshold"] for d in exact)
        ties = sum(d == row["threshold"] for d in exact)
        assert ties >= 1 and above + 1 - 0.001 * total <= n <= above + ties + 0.001 * total
    assert row["flagged"] == sum(d > row["threshold"] for d in exact)


def test_approx_quantiles(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    train = history.training_filter(spark, base).collect()
    total = len(train)
    for r in history.approx_invoice_size_quantiles(spark, base).collect():
        vals = sorted(t[r["feature"]] for t in train)
        lo, hi = int((r["p"] - 0.001) * total), -(-int((r["p"] + 0.001) * total * 1000) // 1000)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert r["invoices"] == total
        assert ranks and any(max(lo, 1) - 1 <= k <= hi + 1 for k in ranks)


def test_approx_distinct_hourly(spark, data_dir):
    from tillwatch.plans import feed

    base = os.path.join(data_dir, "sf0.01")
    p = feed.purchases(spark, base)
    exact = {
        r["h"]: r["n"]
        for r in p.groupBy(F.date_trunc("hour", "event_ts").alias("h")).agg(F.count_distinct("invoice_no").alias("n")).collect()
    }
    got = {r["hour_start"]: r["invoice_numbers"] for r in feed.approx_distinct_invoices_hourly(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.1 * exact[h] for h in exact)
