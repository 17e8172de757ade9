"""Named queries over the purchase history and the stored models.

Every function takes a session and the folder holding the tables, reads
what it needs with explicit schemas and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.functions.hour import invoice_hour, invoice_hour_offset
from tillwatch.operators import features as feat
from tillwatch.operators import models as mdl
from tillwatch.operators import thresholds as thr
from tillwatch.session import run_folder, setting, written
from tillwatch.sources import tables

MAIN_KMEANS = "kmeans_main"
MAIN_BISECTING = "bisect_main"


def _training(spark: SparkSession, base: str) -> DataFrame:
    return feat.training_invoices(tables.training_lines(spark, base))


def _models(spark: SparkSession, base: str, names=None) -> dict[str, mdl.StoredModel]:
    return mdl.load_models(tables.model_registry(spark, base), tables.cluster_centers(spark, base), names)


def read_training_csv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The historical purchase lines, typed, in file order, with each line's hour.

    The typed table is written (parquet) under the work folder, or ``out``,
    and read back, so later steps start from the stored purchase table.
    """
    typed = feat.with_hour(tables.training_lines(spark, base))
    target = out or run_folder(spark, "purchases")
    typed.write.mode("errorifexists").parquet(target)
    return spark.read.schema(typed.schema).parquet(target)


def validate_training_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that cannot contribute a usable value, each with its first failing reason.

    They are written to a quarantine table; the accepted lines go unchanged
    to a table of their own beside it.
    """
    lines = tables.training_lines(spark, base)
    folder = run_folder(spark, "validated-lines")
    rejected = written(feat.validate_lines(lines), "quarantine", f"{folder}/quarantine")
    written(lines.join(rejected.select("line_no"), "line_no", "left_anti").select(lines.columns), "accepted", f"{folder}/accepted")
    return rejected


def invoice_hour_query(spark: SparkSession, base: str) -> DataFrame:
    """Hour of each purchase line by the real-hour rule."""
    lines = tables.training_lines(spark, base)
    return lines.select("line_no", invoice_hour(F.col("invoice_date")).alias("invoice_hour"))


def invoice_hour_offset_query(spark: SparkSession, base: str) -> DataFrame:
    """Hour of each purchase line by the fixed-offset rule."""
    lines = tables.training_lines(spark, base)
    return lines.select("line_no", invoice_hour_offset(F.col("invoice_date")).alias("invoice_hour"))


def invoice_features(spark: SparkSession, base: str) -> DataFrame:
    """One feature row per exact invoice number, line count included."""
    return feat.invoice_features(tables.training_lines(spark, base))


def training_filter(spark: SparkSession, base: str) -> DataFrame:
    """The invoices fit for training, with their five features."""
    return _training(spark, base)


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Training invoices as arrays of five unscaled features."""
    return feat.feature_vectors(_training(spark, base))


def invoice_preview(spark: SparkSession, base: str) -> DataFrame:
    """The five smallest invoice numbers with their features."""
    return feat.invoice_preview(tables.training_lines(spark, base))


def invoice_line_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose lines disagree on customer or date."""
    return feat.invoice_line_conflicts(tables.training_lines(spark, base))


def duplicate_training_lines(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lines repeated in the history: first line number and copies."""
    return feat.duplicate_lines(tables.training_lines(spark, base))


def hour_rule_differences(spark: SparkSession, base: str) -> DataFrame:
    """Invoices whose hour changes between the real-hour and fixed-offset rules."""
    return feat.hour_rule_differences(tables.training_lines(spark, base))


def validate_models(spark: SparkSession, base: str) -> DataFrame:
    """Structural checks of every stored model."""
    return mdl.model_checks(tables.model_registry(spark, base), tables.cluster_centers(spark, base))


def load_scoring_model(spark: SparkSession, base: str, model_name: str = MAIN_KMEANS) -> DataFrame:
    """The leaves and threshold of one stored model; unknown or invalid models fail."""
    model = _models(spark, base, [model_name])[model_name].check()
    return mdl.leaf_table(spark, model)


def center_distances(spark: SparkSession, base: str, model_name: str = MAIN_KMEANS) -> DataFrame:
    """Squared distance from every training invoice to every leaf of a model."""
    model = _models(spark, base, [model_name])[model_name]
    return mdl.center_distances(_training(spark, base), model)


def kmeans_score(spark: SparkSession, base: str, model_name: str = MAIN_KMEANS) -> DataFrame:
    """Nearest-centre assignment and squared distance of each training invoice."""
    model = _models(spark, base, [model_name])[model_name]
    a = model.check().nearest_leaf()
    return _training(spark, base).select("invoice_no", a["cluster"].alias("cluster"), a["distance"].alias("distance"))


def bisecting_score(spark: SparkSession, base: str, model_name: str = MAIN_BISECTING) -> DataFrame:
    """Tree-descent assignment and squared distance of each training invoice."""
    model = _models(spark, base, [model_name])[model_name].check()
    from tillwatch.functions.distance import tree_descent

    a = tree_descent(model)
    return _training(spark, base).select("invoice_no", a["cluster"].alias("cluster"), a["distance"].alias("distance"))


def _scored_all(spark: SparkSession, base: str, names=None) -> tuple[DataFrame, dict[str, mdl.StoredModel]]:
    models = _models(spark, base, names)
    ordered = [models[n] for n in sorted(models)]
    scored = mdl.score_many(_training(spark, base), ordered, ["invoice_no", *FEATURES])
    return scored, models


def clustering_cost(spark: SparkSession, base: str) -> DataFrame:
    """Invoices and total squared distance under every stored model."""
    scored, _ = _scored_all(spark, base)
    return scored.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("distance").alias("cost")
    )


def anomaly_threshold(spark: SparkSession, base: str) -> DataFrame:
    """Each model's threshold recalibrated at its own rank from the training invoices, all in one pass."""
    scored, models = _scored_all(spark, base)
    ranks = {name: m.distance_rank or DEFAULTS.threshold_rank for name, m in models.items()}
    with setting(spark, thr.RANK_LIMIT, max(ranks.values())):
        return write_thresholds(thr.nth_largest_each(scored, ranks), run_folder(spark, "thresholds"))


def write_thresholds(thresholds: DataFrame, folder: str) -> DataFrame:
    """Write each model's threshold as a one-row table ``model_name=...`` under ``folder``; all of them, as read back."""
    thresholds.repartition(1).write.partitionBy("model_name").parquet(folder)
    return thresholds.sparkSession.read.schema(thresholds.schema).parquet(folder).select(thresholds.columns)


def _main_pair(spark: SparkSession, base: str) -> DataFrame:
    """Training invoices scored with both main models, one row per invoice and model."""
    models = _models(spark, base, [MAIN_KMEANS, MAIN_BISECTING])
    scored = mdl.score_many(
        _training(spark, base), [models[MAIN_KMEANS], models[MAIN_BISECTING]], ["invoice_no"]
    )
    th = {n: models[n].threshold for n in models}
    return scored.withColumn(
        "threshold",
        F.when(F.col("model_name") == MAIN_KMEANS, F.lit(th[MAIN_KMEANS])).otherwise(F.lit(th[MAIN_BISECTING])),
    )


def anomaly_filter(spark: SparkSession, base: str) -> DataFrame:
    """Training invoices above the stored threshold of either main model."""
    pair = _main_pair(spark, base)
    return pair.filter(F.col("distance") > F.col("threshold")).select(
        "invoice_no", "model_name", "cluster", "distance"
    )


def anomaly_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Invoices flagged by at least one main model, with both verdicts and distances.

    Both models are scored in the same projection, so no join is needed.
    """
    models = _models(spark, base, [MAIN_KMEANS, MAIN_BISECTING])
    km, bi = models[MAIN_KMEANS], models[MAIN_BISECTING]
    a_km, a_bi = km.assignment(), bi.assignment()
    scored = _training(spark, base).select(
        "invoice_no",
        a_km["distance"].alias("kmeans_distance"),
        a_bi["distance"].alias("bisecting_distance"),
    )
    flagged = scored.select(
        "invoice_no",
        (F.col("kmeans_distance") > F.lit(km.threshold)).alias("flagged_kmeans"),
        (F.col("bisecting_distance") > F.lit(bi.threshold)).alias("flagged_bisecting"),
        "kmeans_distance",
        "bisecting_distance",
    )
    return flagged.filter(F.col("flagged_kmeans") | F.col("flagged_bisecting"))


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    """Size, mean items, mean and largest distance of each cluster of each model."""
    scored, _ = _scored_all(spark, base)
    return scored.groupBy("model_name", F.col("cluster").alias("leaf_index")).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("number_items").alias("mean_number_items"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def threshold_sensitivity(spark: SparkSession, base: str, ranks=(100, 500, 1000, 2000, 5000)) -> DataFrame:
    """Threshold and flagged count of the main k-means model at several ranks."""
    model = _models(spark, base, [MAIN_KMEANS])[MAIN_KMEANS]
    scored = mdl.score(_training(spark, base), model, keep=[])
    return thr.thresholds_at_ranks(scored, ranks)


def anomaly_rate_by_country_hour(spark: SparkSession, base: str) -> DataFrame:
    """Share of main k-means anomalies per country (trimmed, upper case) and hour."""
    lines = tables.training_lines(spark, base)
    training = feat.training_filter(feat.invoice_features(lines, first=["country"]))
    model = _models(spark, base, [MAIN_KMEANS])[MAIN_KMEANS]
    a = model.assignment()
    scored = training.select(
        F.upper(F.trim("country")).alias("country"),
        "invoice_hour",
        (a["distance"] > F.lit(model.threshold)).alias("_anomalous"),
    )
    out = scored.groupBy("country", "invoice_hour").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("_anomalous"), F.lit(1))).alias("anomalies"),
    )
    return out.withColumn("rate", F.col("anomalies") / F.col("invoices"))


def top_anomalies(spark: SparkSession, base: str, top: int = 20) -> DataFrame:
    """The most distant training invoices under each main model, ranked.

    Each model keeps only its own top-k (a bounded list), then the short
    lists are ranked; no full sort of the invoices happens.
    """
    models = _models(spark, base, [MAIN_KMEANS, MAIN_BISECTING])
    training = _training(spark, base)
    parts = []
    for name in (MAIN_KMEANS, MAIN_BISECTING):
        scored = mdl.score(training, models[name], keep=["invoice_no"])
        best = scored.orderBy(F.desc("distance"), F.asc("invoice_no")).limit(top)
        parts.append(best.select(F.lit(name).alias("model_name"), "invoice_no", "distance"))
    both = parts[0].unionByName(parts[1])
    from pyspark.sql import Window

    w = Window.partitionBy("model_name").orderBy(F.desc("distance"), F.asc("invoice_no"))
    return both.select("model_name", F.row_number().over(w).alias("rank"), "invoice_no", "distance")


def tree_vs_nearest_leaf(spark: SparkSession, base: str, names=(MAIN_BISECTING, "bisect_deep")) -> DataFrame:
    """Invoices that a stored tree sends to a leaf other than their nearest one."""
    models = _models(spark, base, list(names))
    training = _training(spark, base)
    parts = []
    for name in names:
        m = models[name].check()
        t, nl = m.assignment(), m.nearest_leaf()
        parts.append(
            training.select(
                F.lit(name).alias("model_name"),
                "invoice_no",
                t["cluster"].alias("tree_leaf"),
                nl["cluster"].alias("nearest_leaf"),
                t["distance"].alias("tree_distance"),
                nl["distance"].alias("nearest_distance"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("nearest_distance") < F.col("tree_distance"))


def approx_anomaly_threshold(spark: SparkSession, base: str, n: int = DEFAULTS.threshold_rank) -> DataFrame:
    """Threshold from an approximate rank of the main k-means distances."""
    model = _models(spark, base, [MAIN_KMEANS])[MAIN_KMEANS]
    scored = mdl.score(_training(spark, base), model, keep=[])
    return thr.approx_nth_largest(scored, n)


def approx_invoice_size_quantiles(
    spark: SparkSession, base: str, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of items and mean price over the training invoices.

    One aggregation computes both sketches and the exact count; the rank
    error of each quantile is at most ``invoices / accuracy``.
    """
    training = _training(spark, base)
    probs = list(probs)
    agg = training.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.percentile_approx("number_items", probs, accuracy).alias("q_items"),
        F.percentile_approx("avg_unit_price", probs, accuracy).alias("q_price"),
    )
    rows = []
    for name, col in (("number_items", "q_items"), ("avg_unit_price", "q_price")):
        for i, p in enumerate(probs):
            rows.append(
                F.struct(
                    F.lit(name).alias("feature"),
                    F.lit(float(p)).alias("p"),
                    F.col(col)[i].alias("value"),
                )
            )
    return agg.select(F.explode(F.array(*rows)).alias("_q"), "invoices").select(
        "_q.feature", "_q.p", "_q.value", F.col("invoices").cast("bigint").alias("invoices")
    )


def import_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of purchase exports: good records into a typed table, damaged ones into quarantine; all of them.

    Both are folders of one table, split by ``damaged``.
    """
    found = tables.purchase_files(spark, folder)
    target = run_folder(spark, "purchases")
    # Written one after the other, since splitting in one go would sort every file as a whole.
    found.filter("raw_record is null").write.parquet(f"{target}/damaged=false")
    found.filter("raw_record is not null").write.parquet(f"{target}/damaged=true")
    return spark.read.schema(found.schema).option("basePath", target).parquet(target).drop("damaged")
