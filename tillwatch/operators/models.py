"""Stored clustering models: loading, validation and scoring.

A model is a registry row (name, algorithm, k, threshold, calibration rank)
plus its centres.  K-means models are flat lists of leaves; bisecting
models are binary trees whose inner nodes carry centres too.  Only models
reach the driver, never invoice data, and their size is checked before
they are collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.config import FEATURES
from tillwatch.functions.distance import nearest_center, tree_descent

# Upper bound on the centre rows collected for one scoring job.  A tree for
# k leaves has 2k - 1 nodes; sweeps go up to k = 20.
MAX_MODEL_NODES = 4096
# Upper bound on the models scored together in one projection.
MAX_MODELS = 256


@dataclass(frozen=True)
class Node:
    node_id: int
    parent_id: int | None
    leaf_index: int | None
    center: tuple[float, ...]


@dataclass
class StoredModel:
    name: str
    algorithm: str
    k: int
    threshold: float | None = None
    distance_rank: int | None = None
    nodes: list[Node] = field(default_factory=list)

    def leaves(self) -> list[Node]:
        return sorted((n for n in self.nodes if n.leaf_index is not None), key=lambda n: n.leaf_index)

    def root(self) -> Node:
        roots = [n for n in self.nodes if n.parent_id is None]
        if len(roots) != 1:
            raise ValueError(f"model {self.name!r} has {len(roots)} roots")
        return roots[0]

    def children(self, node_id: int) -> list[Node]:
        return sorted((n for n in self.nodes if n.parent_id == node_id), key=lambda n: n.node_id)

    def problems(self) -> list[str]:
        """Reasons this model cannot score; empty when it is valid."""
        out = []
        leaves = self.leaves()
        if sorted(n.leaf_index for n in leaves) != list(range(self.k)):
            out.append("leaves")
        for n in self.nodes:
            if len(n.center) != len(FEATURES) or any(v is None or v != v for v in n.center):
                out.append("dims")
                break
        if self.algorithm == "kmeans":
            if any(n.parent_id is not None or n.leaf_index is None for n in self.nodes):
                out.append("tree")
        elif self.algorithm == "bisecting":
            ids = {n.node_id for n in self.nodes}
            roots = [n for n in self.nodes if n.parent_id is None]
            ok = len(roots) == 1 and all(n.parent_id is None or n.parent_id in ids for n in self.nodes)
            for n in self.nodes:
                kids = self.children(n.node_id)
                if kids and (len(kids) != 2 or n.leaf_index is not None):
                    ok = False
                if not kids and n.leaf_index is None:
                    ok = False
            if not ok:
                out.append("tree")
        else:
            out.append("algorithm")
        return out

    def check(self) -> "StoredModel":
        problems = self.problems()
        if problems:
            raise ValueError(f"model {self.name!r} is invalid ({', '.join(problems)}); refusing to score")
        return self

    def assignment(self) -> Column:
        """Struct ``(distance, cluster)`` as this model's algorithm assigns a row."""
        self.check()
        if self.algorithm == "kmeans":
            return nearest_center([(n.leaf_index, n.center) for n in self.leaves()])
        return tree_descent(self)

    def nearest_leaf(self) -> Column:
        """Struct ``(distance, cluster)`` of the nearest leaf, whatever the algorithm."""
        return nearest_center([(n.leaf_index, n.center) for n in self.leaves()])

    def center(self, cluster: Column) -> Column:
        """The centre of the leaf numbered ``cluster``, as an array."""
        pairs = [(F.lit(int(n.leaf_index)), F.array(*[F.lit(float(v)) for v in n.center])) for n in self.leaves()]
        return F.create_map(*[x for pair in pairs for x in pair])[cluster]


def distinct_centers(centers: DataFrame) -> DataFrame:
    """Centre rows with repeated ``(model_name, node_id)`` copies removed."""
    return centers.dropDuplicates(["model_name", "node_id"])


def load_models(registry: DataFrame, centers: DataFrame, names: list[str] | None = None) -> dict[str, StoredModel]:
    """Collect the named models (all registry models when ``names`` is None).

    Unknown names are an error.  The row counts are bounded before
    anything is collected.
    """
    reg = registry
    if names is not None:
        reg = reg.filter(F.col("model_name").isin(list(names)))
    reg_rows = reg.limit(MAX_MODELS + 1).collect()
    if len(reg_rows) > MAX_MODELS:
        raise ValueError(f"more than {MAX_MODELS} models requested")
    found = {r["model_name"] for r in reg_rows}
    if names is not None:
        missing = [n for n in names if n not in found]
        if missing:
            raise KeyError(f"unknown model(s): {', '.join(missing)}")
    node_rows = (
        distinct_centers(centers)
        .filter(F.col("model_name").isin(sorted(found)))
        .limit(MAX_MODEL_NODES + 1)
        .collect()
    )
    if len(node_rows) > MAX_MODEL_NODES:
        raise ValueError(f"models have more than {MAX_MODEL_NODES} centres")
    models = {
        r["model_name"]: StoredModel(
            name=r["model_name"],
            algorithm=r["algorithm"],
            k=r["k"],
            threshold=r["threshold"],
            distance_rank=r["distance_rank"],
        )
        for r in reg_rows
    }
    for r in node_rows:
        center = tuple(r["center"]) if r["center"] is not None else ()
        models[r["model_name"]].nodes.append(Node(r["node_id"], r["parent_id"], r["leaf_index"], center))
    return models


def model_checks(registry: DataFrame, centers: DataFrame) -> DataFrame:
    """One row per registry model: leaf count and the three structural checks.

    Computed with joins and aggregations over the centre table so that the
    check itself does not depend on collecting any model.
    """
    nodes = distinct_centers(centers)
    dims_ok_row = (
        (F.size("center") == len(FEATURES))
        & F.forall("center", lambda v: v.isNotNull() & ~F.isnan(v))
    )
    dims_ok_row = F.coalesce(dims_ok_row, F.lit(False))
    kids = (
        nodes.filter(F.col("parent_id").isNotNull())
        .groupBy("model_name", F.col("parent_id").alias("node_id"))
        .agg(F.count(F.lit(1)).alias("children"))
    )
    known_parent = nodes.select("model_name", F.col("node_id").alias("parent_id"), F.lit(True).alias("parent_known"))
    per_node = (
        nodes.join(kids, ["model_name", "node_id"], "left")
        .join(known_parent, ["model_name", "parent_id"], "left")
        .withColumn("children", F.coalesce("children", F.lit(0)))
    )
    per_model = per_node.groupBy("model_name").agg(
        F.count(F.col("leaf_index")).alias("leaves"),
        F.count_distinct("leaf_index").alias("distinct_leaves"),
        F.min("leaf_index").alias("min_leaf"),
        F.max("leaf_index").alias("max_leaf"),
        F.bool_and(dims_ok_row).alias("dims_ok"),
        F.sum(F.col("parent_id").isNull().cast("int")).alias("roots"),
        F.bool_and(F.col("parent_id").isNull() & F.col("leaf_index").isNotNull()).alias("flat_ok"),
        F.bool_and(
            (F.col("parent_id").isNull() | F.col("parent_known").isNotNull())
            & F.when(F.col("children") > 0, (F.col("children") == 2) & F.col("leaf_index").isNull()).otherwise(
                F.col("leaf_index").isNotNull()
            )
        ).alias("tree_nodes_ok"),
    )
    out = registry.select("model_name", "algorithm", "k").join(per_model, "model_name", "left")
    leaves = F.coalesce(F.col("leaves"), F.lit(0)).cast("bigint")
    leaves_ok = (
        (leaves == F.col("k"))
        & (F.coalesce(F.col("distinct_leaves"), F.lit(0)) == F.col("k"))
        & ((F.col("k") == 0) | ((F.col("min_leaf") == 0) & (F.col("max_leaf") == F.col("k") - 1)))
    )
    tree_ok = (
        F.when(F.col("algorithm") == "kmeans", F.coalesce(F.col("flat_ok"), F.lit(False)))
        .when(
            F.col("algorithm") == "bisecting",
            F.coalesce((F.col("roots") == 1) & F.col("tree_nodes_ok"), F.lit(False)),
        )
        .otherwise(F.lit(False))
    )
    dims_ok = F.coalesce(F.col("dims_ok"), F.lit(False))
    return out.select(
        "model_name",
        leaves.alias("leaves"),
        F.coalesce(leaves_ok, F.lit(False)).alias("leaves_ok"),
        dims_ok.alias("dims_ok"),
        tree_ok.alias("tree_ok"),
    ).withColumn("valid", F.col("leaves_ok") & F.col("dims_ok") & F.col("tree_ok"))


def leaf_table(spark, model: StoredModel) -> DataFrame:
    """The leaves of one model as a small DataFrame, in the form scoring jobs use."""
    schema = T.StructType(
        [
            T.StructField("model_name", T.StringType()),
            T.StructField("algorithm", T.StringType()),
            T.StructField("leaf_index", T.IntegerType()),
            T.StructField("center", T.ArrayType(T.DoubleType())),
            T.StructField("threshold", T.DoubleType()),
        ]
    )
    rows = [(model.name, model.algorithm, n.leaf_index, list(n.center), model.threshold) for n in model.leaves()]
    return spark.createDataFrame(rows, schema)


def score(invoices: DataFrame, model: StoredModel, keep: list[str] | None = None) -> DataFrame:
    """Append ``cluster`` and ``distance`` as the model assigns each invoice."""
    keep = keep if keep is not None else invoices.columns
    a = model.assignment()
    return invoices.select(*keep, a["cluster"].alias("cluster"), a["distance"].alias("distance"))


def score_many(invoices: DataFrame, models: list[StoredModel], keep: list[str]) -> DataFrame:
    """One row per invoice and model, computed in a single pass over the invoices.

    Each model's assignment is a struct expression; an array of them is
    exploded, so adding a model adds no scan, join or shuffle.
    """
    parts = []
    for m in models:
        a = m.assignment()
        parts.append(
            F.struct(
                F.lit(m.name).alias("model_name"),
                a["cluster"].alias("cluster"),
                a["distance"].alias("distance"),
            )
        )
    exploded = invoices.select(*keep, F.explode(F.array(*parts)).alias("_s"))
    return exploded.select(*keep, "_s.model_name", "_s.cluster", "_s.distance")


def center_distances(invoices: DataFrame, model: StoredModel) -> DataFrame:
    """Squared distance from every invoice to every leaf of one model."""
    from tillwatch.functions.distance import squared_distance

    pairs = F.array(
        *[
            F.struct(F.lit(n.leaf_index).alias("leaf_index"), squared_distance(n.center).alias("sq_distance"))
            for n in model.check().leaves()
        ]
    )
    return invoices.select("invoice_no", F.explode(pairs).alias("_p")).select(
        "invoice_no", "_p.leaf_index", "_p.sq_distance"
    )


def save_model(spark, model: StoredModel, path: str, overwrite: bool = False) -> None:
    """Write a model as two small tables, ``registry`` and ``centers``, under ``path``.

    An existing model is replaced only when ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    reg = spark.createDataFrame(
        [(model.name, model.algorithm, model.k, model.threshold, model.distance_rank)],
        "model_name string, algorithm string, k int, threshold double, distance_rank int",
    )
    nodes = spark.createDataFrame(
        [(model.name, n.node_id, n.parent_id, n.leaf_index, [float(v) for v in n.center]) for n in model.nodes],
        "model_name string, node_id int, parent_id int, leaf_index int, center array<double>",
    )
    reg.coalesce(1).write.mode(mode).parquet(f"{path}/registry")
    nodes.coalesce(1).write.mode(mode).parquet(f"{path}/centers")


def load_model(spark, path: str) -> StoredModel:
    """Read a model written by ``save_model``."""
    reg = spark.read.parquet(f"{path}/registry")
    centers = spark.read.parquet(f"{path}/centers")
    models = load_models(reg, centers)
    if len(models) != 1:
        raise ValueError(f"{path} holds {len(models)} models, expected one")
    return next(iter(models.values())).check()
