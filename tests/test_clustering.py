import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tillwatch.config import FEATURES
from tillwatch.operators import features as feat
from tillwatch.operators import models
from tillwatch.plans import feed, training
from tillwatch.sources import tables


def _blobs(spark, seed=3):
    # Three made-up groups of invoices, far apart in number of items.
    rnd = random.Random(seed)
    rows = []
    for g, items in enumerate([50.0, 5000.0, 50000.0]):
        for i in range(60):
            rows.append((f"{g}-{i}", 2 + rnd.random(), 1.0, 5 + rnd.random(), float(rnd.randint(8, 18)), items + rnd.random() * 10, g))
    return spark.createDataFrame(rows, "invoice_no string, " + ", ".join(f"{c} double" for c in FEATURES) + ", planted int")


def _sq(p, c):
    return sum((a - b) * (a - b) for a, b in zip(p, c))


def _centres_are_means(points, centers):
    """Each centre is the mean of the invoices nearest to it."""
    members = {}
    for p in points:
        d = [_sq(p, c) for c in centers]
        members.setdefault(d.index(min(d)), []).append(p)
    assert len(members) == len(centers)
    for k, ps in members.items():
        mean = [sum(x) / len(ps) for x in zip(*ps, strict=True)]
        assert all(abs(a - b) <= 1e-6 * max(1.0, abs(b)) for a, b in zip(centers[k], mean, strict=True))


def test_fit_on_stored_history(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = training.kmeans_fit_k(spark, base, 3).orderBy("cluster").collect()
    points = [[r[c] for c in FEATURES] for r in training._training(spark, base).collect()]
    assert sum(r["members"] for r in out) == len(points)
    assert len({r["cost"] for r in out}) == 1
    _centres_are_means(points, [r["center"] for r in out])


def _purchase_lines(spark):
    """Made-up history: one invoice per planted point, as one line each."""
    lines = _blobs(spark).select(
        F.col("invoice_no"), F.lit("A").alias("stock_code"), F.lit("x").alias("description"),
        F.col("number_items").cast("int").alias("quantity"),
        F.format_string("11/2/2026 %d:00", F.col("invoice_hour").cast("int")).alias("invoice_date"),
        F.col("avg_unit_price").alias("unit_price"), F.lit("c").alias("customer_id"), F.lit("UK").alias("country"),
    )
    return lines.withColumn("line_no", F.monotonically_increasing_id())


@pytest.mark.parametrize("algorithm", ["kmeans", "bisecting"])
def test_training_job(spark, tmp_path, algorithm):
    out = str(tmp_path / "job")
    table, _ = training.train(spark, _purchase_lines(spark), algorithm, out, ks=range(1, 6), rank=10)
    rows = table.orderBy("cluster").collect()
    costs = {r["k"]: r["cost"] for r in spark.read.parquet(f"{out}/costs").collect()}
    assert sorted(costs) == [1, 2, 3, 4, 5]
    ratios = [k for k in range(1, 5) if costs[k + 1] / costs[k] > 0.7]
    assert {r["k"] for r in rows} == {min(ratios, default=5)} and len(rows) == rows[0]["k"]
    assert sum(r["members"] for r in rows) == 180

    # The stored model puts every invoice where the fit put it, at the same distance.
    model = training.load_trained(spark, out)
    assert (model.algorithm, model.k) == (algorithm, len(rows))
    assert len(model.nodes) == (2 * len(rows) - 1 if algorithm == "bisecting" else len(rows))
    points = feat.training_invoices(_purchase_lines(spark))
    scored = models.score(points, model).collect()
    for r in rows:
        mine = [[p[c] for c in FEATURES] for p in scored if p["cluster"] == r["cluster"]]
        assert len(mine) == r["members"]
        assert [sum(x) / len(mine) for x in zip(*mine, strict=True)] == pytest.approx(r["center"], rel=1e-6)
    tenth = sorted((p["distance"] for p in scored), reverse=True)[9]
    assert spark.read.parquet(f"{out}/threshold").first()[0] == pytest.approx(tenth, rel=1e-9)


def test_retrained_model_is_promoted_only_if_it_fits_better(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    old, new = sorted(training.retrain_and_promote(spark, base).collect(), key=lambda r: r["model_name"])
    assert (old["model_name"], new["model_name"]) == ("kmeans_main", "kmeans_new")
    usable = feat.training_filter(feed.invoices(spark, base))
    rows = [(r["last_updated"] + dt.timedelta(seconds=40), [r[f] for f in FEATURES]) for r in usable.collect()]
    off = lambda x, centers: min(sum((a - b) ** 2 for a, b in zip(x, c)) for c in centers)
    for r in (old, new):
        distances = [off(x, r["centers"]) for closed, x in rows if closed >= dt.datetime(2026, 11, 7)]
        assert r["invoices"] == len(distances)
        assert r["mean_distance"] == pytest.approx(sum(distances) / len(distances))
        assert r["flagged"] == sum(d > r["threshold"] for d in distances)
    assert new["in_use"] == (new["mean_distance"] < old["mean_distance"]) != old["in_use"]
    # Every new centre is the mean of the invoices nearest to it.
    known = [[r[f] for f in FEATURES] for r in feat.training_invoices(tables.training_lines(spark, base)).collect()]
    known += [x for closed, x in rows if closed < dt.datetime(2026, 11, 7)]
    for center in new["centers"]:
        own = [x for x in known if off(x, [center]) == off(x, new["centers"])]
        assert center == pytest.approx([sum(v) / len(own) for v in zip(*own)], rel=1e-6)


def test_model_in_use_is_the_last_one_promoted(spark, tmp_path):
    for name in ("first", "second"):
        model = models.StoredModel(name, "kmeans", 1, 1.0, 1, [models.Node(0, None, 0, (1.0,) * 5)])
        models.save_model(spark, model, str(tmp_path / name))
        training.promote(spark, str(tmp_path), str(tmp_path / name))
        assert training.model_in_use(spark, str(tmp_path)).name == name
    assert models.load_model(spark, str(tmp_path / "first")).name == "first"
