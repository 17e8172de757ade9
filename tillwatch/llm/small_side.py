"""Joins with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df``, sent to every task if it has at most ``most_rows`` rows, else left to a shuffle.

    ``df`` must be computed already (see ``materialize``) and its rows
    must be short.  The shuffle forgets how ``df`` is partitioned: then
    Spark shuffles both sides for the join, and can split a key that holds
    much of the other side over several tasks.
    """
    if df.count() <= most_rows:
        return F.broadcast(df)
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))).hint("shuffle_hash")
