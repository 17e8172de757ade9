"""Training jobs and the queries about fitted models.

``train`` is the whole batch job: read the purchase history, build the
training invoices, sweep k, pick k by the elbow rule, save the model, its
cost curve and its threshold.  The training invoices are written once to
a table in the work folder and read back, so the twenty fits of a sweep
start from stored data rather than re-deriving it (and a lost executor
re-reads a file instead of replaying the whole lineage).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.operators import clustering as cl
from tillwatch.operators import features as feat
from tillwatch.operators import models as mdl
from tillwatch.operators import thresholds as thr
from tillwatch.operators.monitoring import close_ts, judged_invoices
from tillwatch.session import materialize, run_folder
from tillwatch.sources import tables
from tillwatch.streaming import job

#: Feed invoices that close from here on judge a retrained model; earlier ones train it.
CUT = dt.datetime(2026, 11, 7, tzinfo=dt.timezone.utc)
SWEEP = range(DEFAULTS.k_min, DEFAULTS.k_max + 1)


def _training(spark: SparkSession, base: str) -> DataFrame:
    return feat.training_invoices(tables.training_lines(spark, base))


def stored_points(spark: SparkSession, points: DataFrame, name: str = "training-invoices") -> DataFrame:
    """Write the points to the work folder and read them back, cached for repeated fits."""
    target = run_folder(spark, name)
    points.write.parquet(target)
    return spark.read.schema(points.schema).parquet(target).persist()


def baseline_cost(spark: SparkSession, base: str) -> DataFrame:
    """Closed-form one-cluster centre and cost of the training invoices."""
    return cl.baseline(_training(spark, base))


def fit_k(spark: SparkSession, base: str, k: int = 3, algorithm: str = "kmeans") -> DataFrame:
    """Fit one k; one row per centre with members and the total cost."""
    points = stored_points(spark, _training(spark, base))
    found = cl.fit(points, k, algorithm)
    out = cl.centre_table(points, found)
    points.unpersist()
    return out


def kmeans_fit_k(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """k-means with a given k on the training invoices."""
    return fit_k(spark, base, k, "kmeans")


def bisecting_fit_k(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Bisecting k-means with a given number of leaves on the training invoices."""
    return fit_k(spark, base, k, "bisecting")


def _sweep(spark: SparkSession, base: str, algorithm: str, ks=SWEEP) -> DataFrame:
    points = stored_points(spark, _training(spark, base))
    costs, _ = cl.sweep(points, algorithm, ks)
    points.unpersist()
    return spark.createDataFrame([(int(k), float(c)) for k, c in costs], "k int, cost double")


def kmeans_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Cost of k-means on the training invoices for k = 1..20."""
    return _sweep(spark, base, "kmeans")


def bisecting_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Cost of bisecting k-means on the training invoices for k = 1..20."""
    return _sweep(spark, base, "bisecting")


def elbow_selection(spark: SparkSession, base: str) -> DataFrame:
    """The elbow choice of k for every logged sweep."""
    return cl.elbow(tables.sweep_costs(spark, base))


def sweep_curve_checks(spark: SparkSession, base: str) -> DataFrame:
    """Missing fits, rising and zero costs in every logged sweep."""
    return cl.curve_checks(tables.sweep_costs(spark, base))


def train(spark: SparkSession, lines: DataFrame, algorithm: str, out: str, **options) -> tuple[DataFrame, mdl.StoredModel]:
    """``train_on`` the usable invoices of purchase lines."""
    return train_on(spark, feat.training_filter(feat.invoice_features(lines)), algorithm, out, **options)


def train_on(
    spark: SparkSession,
    invoices: DataFrame,
    algorithm: str,
    out: str,
    ks=SWEEP,
    rank: int = DEFAULTS.threshold_rank,
    ratio: float = DEFAULTS.elbow_ratio,
    overwrite: bool = False,
) -> tuple[DataFrame, mdl.StoredModel]:
    """The whole training job over invoices; returns the centre table and the model.

    Writes under ``out``: ``costs`` (algorithm, k, cost), ``model`` (the
    chosen centres, and for bisecting trees the Spark ML model as
    ``model/tree``) and ``threshold`` (one row).  Existing outputs are
    replaced only with ``overwrite``.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    points = stored_points(spark, invoices.select("invoice_no", *FEATURES))
    costs, fits = cl.sweep(points, algorithm, ks)
    curve = spark.createDataFrame(
        [(algorithm, int(k), float(c)) for k, c in costs], "algorithm string, k int, cost double"
    )
    curve.coalesce(1).write.mode(mode).parquet(f"{out}/costs")
    saved = spark.read.parquet(f"{out}/costs").withColumn("run_id", F.lit(0))
    k = cl.elbow(saved).first()["chosen_k"]
    chosen = fits[k]
    scored = cl.assign(points, chosen, [])
    threshold = thr.nth_largest(scored, rank).first()["threshold"]
    spark.createDataFrame([(float(threshold),)], "threshold double").coalesce(1).write.mode(mode).parquet(
        f"{out}/threshold"
    )
    if algorithm == "bisecting" and chosen.model is not None:
        writer = chosen.model.write()
        (writer.overwrite() if overwrite else writer).save(f"{out}/model/tree")
        chosen.nodes = cl.tree_nodes(spark, f"{out}/model/tree")
    stored = chosen.as_stored(f"{algorithm}_k{k}", threshold)
    stored.distance_rank = rank
    mdl.save_model(spark, stored, f"{out}/model", overwrite)
    table = cl.centre_table(points, chosen).select(
        F.lit(k).cast("int").alias("k"), "cluster", "center", "members", F.lit(float(threshold)).alias("threshold")
    )
    points.unpersist()
    return table, stored


def load_trained(spark: SparkSession, out: str) -> mdl.StoredModel:
    """Reload a trained model; a bisecting one is a tree and scores by descending it."""
    return mdl.load_model(spark, f"{out}/model")


def train_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Whole k-means training job; the chosen centres with members and threshold."""
    table, _ = train(spark, tables.training_lines(spark, base), "kmeans", run_folder(spark, "train-kmeans"))
    return table


def train_bisecting(spark: SparkSession, base: str) -> DataFrame:
    """Whole bisecting k-means training job; the chosen leaves with members and threshold."""
    table, _ = train(spark, tables.training_lines(spark, base), "bisecting", run_folder(spark, "train-bisecting"))
    return table


def model_roundtrip(spark: SparkSession, base: str, names=("kmeans_main", "bisect_main", "kmeans_single")) -> DataFrame:
    """Write stored models with their thresholds, read them back and score the training invoices."""
    models = mdl.load_models(tables.model_registry(spark, base), tables.cluster_centers(spark, base), list(names))
    folder = run_folder(spark, "models")
    reloaded = []
    for name in names:
        mdl.save_model(spark, models[name].check(), f"{folder}/{name}")
        reloaded.append(mdl.load_model(spark, f"{folder}/{name}"))
    scored = mdl.score_many(_training(spark, base), reloaded, ["invoice_no"])
    th = F.lit(None).cast("double")
    for m in reloaded:
        th = F.when(F.col("model_name") == m.name, F.lit(float(m.threshold))).otherwise(th)
    return scored.select(
        "model_name",
        "invoice_no",
        "cluster",
        "distance",
        th.alias("threshold"),
        (F.col("distance") > th).alias("anomalous"),
    )


def retrain_and_score_feed(spark: SparkSession, base: str) -> DataFrame:
    """Train a fresh k-means model on the history, save it, then score the feed's invoices."""
    from tillwatch.plans import feed

    out = run_folder(spark, "retrain")
    train(spark, tables.training_lines(spark, base), "kmeans", out)
    model = load_trained(spark, out)
    a = model.assignment()
    inv = feed.invoices(spark, base)
    return inv.select(
        "invoice_no",
        "first_ts",
        a["cluster"].alias("cluster"),
        a["distance"].alias("distance"),
        (a["distance"] > F.lit(float(model.threshold))).alias("anomalous"),
    )


def retrain(spark: SparkSession, lines: DataFrame, out: str) -> tuple[mdl.StoredModel, mdl.StoredModel]:
    """Train a k-means model and a bisecting tree on purchase lines, write both under ``out``, and read them back."""
    algorithms = ("kmeans", "bisecting")
    # A fit is many short jobs, which leave most of a cluster idle; so both trainings run side by side.
    with ThreadPoolExecutor(len(algorithms)) as pool:
        list(pool.map(lambda algorithm: train(spark, lines, algorithm, f"{out}/{algorithm}"), algorithms))
    kmeans, bisecting = (load_trained(spark, f"{out}/{algorithm}") for algorithm in algorithms)
    return kmeans, bisecting


def monitor(
    spark: SparkSession, messages: DataFrame, paths: job.Paths, models: tuple[mdl.StoredModel, mdl.StoredModel], **options
) -> DataFrame:
    """Take in what is new in the message stream and publish what follows; all invoices so far, judged by both models.

    Everything that a later call with the same ``paths`` needs to go on is
    in their checkpoints.  ``options`` go to ``start_assembly``.
    """
    once = {"availableNow": True}
    job.run_until_done([job.start_assembly(spark, messages, paths, trigger=once, **options)])
    job.run_until_done(job.start_publishing(spark, paths, *models, trigger=once))
    invoices = job.completed_invoices(spark, paths)
    kmeans, bisecting = (judged_invoices(invoices, model) for model in models)
    return kmeans.unionByName(bisecting)


def promote(spark: SparkSession, root: str, folder: str) -> None:
    """Put the model stored in ``folder`` in use for jobs that score with ``model_in_use(root)``; earlier ones are kept."""
    promoted = spark.createDataFrame([(folder,)], "folder string").withColumn("promoted_at", F.current_timestamp())
    promoted.write.mode("append").parquet(f"{root}/promotions")


def model_in_use(spark: SparkSession, root: str) -> mdl.StoredModel:
    """The model promoted last under ``root``."""
    last = spark.read.parquet(f"{root}/promotions").orderBy(F.desc("promoted_at")).first()
    return mdl.load_model(spark, last["folder"])


def compare_models(invoices: DataFrame, models: list[mdl.StoredModel]) -> list[tuple[int, float | None, int]]:
    """Per model: number of ``invoices``, their mean squared distance to the nearest leaf, and how many are anomalous."""
    found = {m.name: m.nearest_leaf()["distance"] for m in models}
    row = invoices.select(*[d.alias(name) for name, d in found.items()]).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(m.name).alias(f"mean_{m.name}") for m in models],
        *[F.count(F.when(F.col(m.name) > F.lit(float(m.threshold)), 1)).alias(f"over_{m.name}") for m in models],
    ).first()
    return [(row["n"], row[f"mean_{m.name}"], row[f"over_{m.name}"]) for m in models]


def retrain_and_promote(spark: SparkSession, base: str, cut: dt.datetime = CUT) -> DataFrame:
    """Train k-means on the history and the feed before ``cut``; it replaces the stored model if it fits the rest better."""
    from tillwatch.plans import feed

    root = run_folder(spark, "promote")
    registry, centers = tables.model_registry(spark, base), tables.cluster_centers(spark, base)
    old = mdl.load_models(registry, centers, [feed.MAIN_KMEANS])[feed.MAIN_KMEANS].check()
    mdl.save_model(spark, old, f"{root}/{old.name}")
    promote(spark, root, f"{root}/{old.name}")

    usable = feat.training_filter(feed.invoices(spark, base)).select("invoice_no", *FEATURES, close_ts().alias("close_ts"))
    usable = materialize(usable)
    known = _training(spark, base).select("invoice_no", *FEATURES)
    known = known.unionByName(usable.filter(F.col("close_ts") < F.lit(cut)).drop("close_ts"))
    train_on(spark, known, "kmeans", f"{root}/kmeans_new")
    new = load_trained(spark, f"{root}/kmeans_new")
    new.name = "kmeans_new"

    (n, old_mean, old_over), (_, new_mean, new_over) = compare_models(usable.filter(F.col("close_ts") >= F.lit(cut)), [old, new])
    better = n > 0 and new_mean < old_mean
    if better:
        promote(spark, root, f"{root}/kmeans_new/model")
    rows = [
        (m.name, [list(map(float, leaf.center)) for leaf in m.leaves()], float(m.threshold), n, mean, over, used)
        for m, mean, over, used in ((old, old_mean, old_over, not better), (new, new_mean, new_over, better))
    ]
    return spark.createDataFrame(
        rows, "model_name string, centers array<array<double>>, threshold double, invoices bigint, mean_distance double, "
        "flagged bigint, in_use boolean",
    )
