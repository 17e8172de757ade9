"""Anomaly thresholds: the n-th largest training distance, exact or approximate.

The exact form keeps only the ``n`` largest distances per model: Spark
plans ``orderBy(...).limit(n)`` as a top-k (each task keeps its own n
best, the driver merges them), so no full sort or shuffle of the scored
invoices is needed.  For very large ``n`` the approximate form uses a
quantile sketch instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.session import materialize

def _no_rows_error(count_col: str, what: str):
    return F.when(F.col(count_col) == 0, F.raise_error(F.lit(f"no {what} to calibrate a threshold on")))


def nth_largest(scored: DataFrame, n: int, value: str = "distance") -> DataFrame:
    """One row: ``threshold`` = the n-th largest value, ties counted separately.

    With fewer than ``n`` rows it is the smallest value.  No rows at all is
    an error raised when the result is computed.
    """
    if n < 1:
        raise ValueError("rank must be at least 1")
    top = scored.select(F.col(value).alias("_v")).orderBy(F.desc("_v")).limit(n)
    agg = top.agg(F.min("_v").alias("threshold"), F.count(F.lit(1)).alias("_rows"))
    return agg.select(F.coalesce(_no_rows_error("_rows", "distances"), F.col("threshold")).alias("threshold"))


#: Spark stops ranking early, before the shuffle, only up to this many rows per group.
RANK_LIMIT = "spark.sql.optimizer.windowGroupLimitThreshold"


def nth_largest_each(scored: DataFrame, ranks: Mapping[str, int], key: str = "model_name", value: str = "distance") -> DataFrame:
    """One row per entry of ``ranks``: the ``key``, its rank ``n`` and the n-th largest value, as ``nth_largest`` finds it.

    All keys are ranked in one pass.  Run it with ``RANK_LIMIT`` at the
    largest rank or more, so that each task passes on only its best rows.
    """
    if min(ranks.values()) < 1:
        raise ValueError("rank must be at least 1")
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(value)))
    top = scored.select(key, value).withColumn("_rank", place).filter(F.col("_rank") <= max(ranks.values()))
    wanted = F.broadcast(scored.sparkSession.createDataFrame(list(ranks.items()), f"{key} string, n int"))
    found = top.join(wanted, key).filter(F.col("_rank") <= F.col("n")).groupBy(key).agg(F.min(value).alias("threshold"))
    none = F.raise_error(F.lit("no distances to calibrate a threshold on"))
    threshold = F.when(F.col("threshold").isNull(), none).otherwise(F.col("threshold"))
    return wanted.join(found, key, "left").select(key, "n", threshold.alias("threshold"))


def thresholds_at_ranks(scored: DataFrame, ranks: Sequence[int], value: str = "distance") -> DataFrame:
    """For each rank n: the n-th largest value and how many values lie strictly above it.

    Everything strictly above the n-th largest value is among the n - 1
    largest, so one top-k list of the largest rank answers every rank:
    the count above a value is the first rank that value takes, minus one.
    """
    ranks = sorted(set(int(r) for r in ranks))
    top = scored.select(F.col(value).alias("_v")).orderBy(F.desc("_v")).limit(max(ranks))
    # One small partition of at most max(ranks) rows.
    listed = top.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("_v"))))
    firsts = listed.groupBy("_v").agg((F.min("_rank") - 1).alias("flagged"))
    tail = listed.agg(F.count(F.lit(1)).alias("_rows")).withColumn("_one", F.lit(1))
    wanted = scored.sparkSession.createDataFrame([(r, 1) for r in ranks], "n int, _one int")
    at = (
        wanted.join(F.broadcast(tail), "_one")
        .withColumn("_at", F.least(F.col("n"), F.col("_rows")))
        .join(listed, F.col("_rank") == F.col("_at"), "left")
        .join(firsts, "_v", "left")
    )
    return at.select(
        "n",
        F.coalesce(_no_rows_error("_rows", "distances"), F.col("_v")).alias("threshold"),
        F.col("flagged").cast("bigint").alias("flagged"),
    )


def approx_nth_largest(scored: DataFrame, n: int, value: str = "distance", accuracy: int = 10000) -> DataFrame:
    """One row: ``invoices``, an approximate n-th largest ``threshold`` and ``flagged``.

    The value comes from a quantile sketch (``percentile_approx``) whose
    rank error is at most ``invoices / accuracy``; it is always a value that
    occurs in the data.  With fewer than ``n`` rows it is the smallest value.
    Only the count and the threshold reach the driver.  The distances are
    stored first, so that what they come from is computed once.
    """
    scored = materialize(scored.select(value))
    total = scored.count()
    if total == 0:
        raise ValueError("no distances to calibrate a threshold on")
    if total < n:
        threshold_col = F.min(value)
    else:
        threshold_col = F.percentile_approx(value, (total - n + 1) / total, accuracy)
    threshold = scored.agg(threshold_col.alias("t")).first()["t"]
    return scored.agg(
        F.lit(total).cast("bigint").alias("invoices"),
        F.lit(float(threshold)).alias("threshold"),
        F.count(F.when(F.col(value) > F.lit(float(threshold)), F.lit(1))).alias("flagged"),
    )


#: Parts in which the largest distances of a day are first looked for, so that no task ranks a whole day.
DAY_PARTS = 64


def daily_distances(scored: DataFrame, n: int) -> DataFrame:
    """One summary per ``day`` of ``scored``: how many ``invoices``, and their ``n`` largest distances, falling."""
    part = F.pmod(F.xxhash64("distance", F.monotonically_increasing_id()), F.lit(DAY_PARTS))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("distance")))
    rows = scored.select("day", "distance", part.alias("part"))
    some = rows.withColumn("rank", rank("day", "part")).filter(F.col("rank") <= n)
    largest = some.withColumn("rank", rank("day")).filter(F.col("rank") <= n)
    tops = largest.groupBy("day").agg(F.reverse(F.array_sort(F.collect_list("distance"))).alias("largest"))
    return scored.groupBy("day").agg(F.count(F.lit(1)).alias("invoices")).join(tops, "day")


def rolling_thresholds(summaries: DataFrame, n: int, spans: Sequence[int]) -> DataFrame:
    """The n-th largest distance over the last ``days`` days up to each ``day``, from ``daily_distances`` alone.

    With fewer than ``n`` invoices it is the smallest distance.  Days
    without a summary add nothing and get no row.
    """
    # A day counts for every later one whose span reaches back to it.
    reach = F.explode(F.array(*[F.struct(F.lit(d).alias("days"), F.lit(i).alias("later")) for d in spans for i in range(d)]))
    parts = summaries.select("day", "invoices", "largest", reach.alias("r")).select(
        F.date_add("day", F.col("r.later")).alias("day"), F.col("r.days").alias("days"), "invoices", "largest"
    )
    found = parts.join(summaries.select("day"), "day", "left_semi").groupBy("day", "days").agg(
        F.sum("invoices").alias("invoices"), F.reverse(F.array_sort(F.flatten(F.collect_list("largest")))).alias("largest")
    )
    place = F.least(F.lit(n), F.size("largest")) - 1
    return found.select("day", "days", "invoices", F.get("largest", place).alias("threshold"))
