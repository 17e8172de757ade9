"""Spark session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tillwatch") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    A URL with its scheme, read from ``spark.checkpoint.dir``.  On a cluster this must be set to a
    shared file system; only a local-mode session without it gets a fresh
    folder under the system temporary directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    shared = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and shared:
        sc.setCheckpointDir(shared)
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        root = sc.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work root for one run of a job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Run the jobs started inside with another value of a Spark SQL setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to the table at ``path``, by default a fresh one called ``name``, and read the table."""
    target = path or run_folder(df.sparkSession, name)
    df.write.mode("append").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    For an intermediate result read by more than one later step: it is
    computed once instead of once per reader, and a lost executor re-reads
    the files instead of replaying the lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small_or_shuffled(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """The side of a join that is usually small: stored, counted, and sent to every task only up to ``most_rows`` short rows."""
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= most_rows else stored
