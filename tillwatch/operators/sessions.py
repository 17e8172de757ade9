"""Sessions of purchases: runs of one invoice number separated by silences.

A new session starts where a purchase comes more than ``gap`` seconds after
the previous one of its number.  Purchases are totalled per number and time
slice first, combined on the map side.  A slice is no longer than the gap,
so two purchases inside one always belong together, and only the first and
last time of each slice decide where sessions begin.  No purchase is ever
sorted, and a busy number (a placeholder used by a till, say) costs one row
per slice however many purchases it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS
from tillwatch.operators.features import mean_price, price_aggregates
from tillwatch.functions.hour import invoice_hour

US = 1_000_000


def slice_start(us: Column, size_us: int) -> Column:
    """Start of the epoch-aligned time slice that holds ``us``; all in microseconds."""
    return us - F.pmod(us, F.lit(size_us))


def number_sessions(slices: DataFrame, gap_seconds: int = DEFAULTS.gap_seconds) -> DataFrame:
    """``slices`` with ``session_no``, counted from 1 per invoice number, and ``gap_us`` since the slice before.

    A slice has ``invoice_no``, its start ``_part``, and the first and last
    time in it, ``_first_us`` and ``_last_us``.
    """
    w = Window.partitionBy("invoice_no").orderBy("_part")
    found = slices.withColumn("gap_us", F.col("_first_us") - F.lag("_last_us").over(w))
    starts = F.coalesce(F.col("gap_us") > gap_seconds * US, F.lit(True)).cast("long")
    return found.withColumn("session_no", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))


#: What summaries of purchases need of them.
SUMMED = ("partition", "offset", "invoice_no", "quantity", "unit_price", "invoice_hour", "customer_id", "event_ts")


def summed_columns(purchases: DataFrame, slice_us: int) -> DataFrame:
    """Purchases with what summaries need, their hour read from the date, their time ``_us`` and their slice ``_part``."""
    slim = purchases.withColumn("invoice_hour", invoice_hour(F.col("invoice_date"))).select(*SUMMED)
    us = F.unix_micros("event_ts")
    return slim.withColumn("_us", us).withColumn("_part", slice_start(us, slice_us))


def slice_totals(rows: DataFrame) -> DataFrame:
    """Totals of ``summed_columns`` rows per invoice number and slice."""
    found = totals(rows, ["invoice_no", "_part"])
    return found.withColumn("_first_us", F.col("_first._us")).withColumn("_last_us", F.unix_micros("last_updated"))


def totals(rows: DataFrame, keys: list[str], price_scale: int = DEFAULTS.price_scale) -> DataFrame:
    """Mergeable totals of ``summed_columns`` rows per ``keys``; combined on the map side first."""
    first = F.struct("_us", "partition", "offset", "event_ts", "invoice_hour", "customer_id")
    return rows.groupBy(*keys).agg(
        F.min(first).alias("_first"),
        F.max("event_ts").alias("last_updated"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("_items"),
        *price_aggregates(F.col("unit_price"), price_scale),
    )


#: How each total of one part combines with those of other parts.
MERGE = {
    "_first": F.min, "last_updated": F.max, "lines": F.sum, "_items": F.sum, "_price_sum": F.sum, "_price_plain": F.sum,
    "_price_odd": F.sum, "_price_n": F.sum, "min_unit_price": F.min, "max_unit_price": F.max,
}


def merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of parts, merged per ``keys``."""
    return parts.groupBy(*keys).agg(*[how(c).alias(c) for c, how in MERGE.items()])


def summary(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Invoice-style columns of merged totals."""
    return sums.select(
        *keys,
        F.col("_first.event_ts").alias("first_ts"),
        "last_updated",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("_items").cast("double").alias("number_items"),
        mean_price().alias("avg_unit_price"),
        "min_unit_price",
        "max_unit_price",
        F.col("_first.invoice_hour").alias("invoice_hour"),
        F.col("_first.customer_id").alias("customer_id"),
    )


def invoice_sessions(purchases: DataFrame, gap_seconds: int = DEFAULTS.gap_seconds) -> DataFrame:
    """One row per session; no purchase is dropped.

    ``session_end`` is the last purchase time plus the gap: the moment the
    session is known to be over.
    """
    keys = ["invoice_no", "session_no"]
    slices = number_sessions(slice_totals(summed_columns(purchases, gap_seconds * US)), gap_seconds)
    s = summary(merged(slices, keys), keys)
    return s.select(
        "invoice_no",
        F.col("first_ts").alias("session_start"),
        (F.col("last_updated") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
        "lines",
        "number_items",
        "avg_unit_price",
        "min_unit_price",
        "max_unit_price",
        "invoice_hour",
    )


def session_gap_profile(
    purchases: DataFrame,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """How silences between neighbouring purchases of a number are distributed.

    Buckets: ``first`` (no predecessor), ``le_40s``, ``le_480s``, ``gt_480s``
    for the default limits.  Inside a slice all silences are within the
    gap, so each slice adds its purchases but one there, and one silence
    since the slice before.  Counting distinct numbers is a two-stage
    aggregation (per number, then overall), so no task receives all
    numbers of a bucket.
    """
    us = F.unix_micros("event_ts")
    slices = purchases.groupBy("invoice_no", slice_start(us, gap_seconds * US).alias("_part")).agg(
        F.min(us).alias("_first_us"), F.max(us).alias("_last_us"), F.count(F.lit(1)).alias("lines")
    )
    g, short = F.col("gap_us"), f"le_{gap_seconds}s"
    label = (
        F.when(g.isNull(), F.lit("first"))
        .when(g <= gap_seconds * US, F.lit(short))
        .when(g <= retention_seconds * US, F.lit(f"le_{retention_seconds}s"))
        .otherwise(F.lit(f"gt_{retention_seconds}s"))
    )
    silences = F.array(
        F.struct(label.alias("bucket"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit(short).alias("bucket"), (F.col("lines") - 1).alias("n")),
    )
    per_number = (
        number_sessions(slices, gap_seconds).select("invoice_no", F.inline(silences)).filter("n > 0")
        .groupBy("bucket", "invoice_no").agg(F.sum("n").alias("_n"))
    )
    counts = per_number.groupBy("bucket").agg(
        F.sum("_n").alias("gaps"), F.count(F.lit(1)).alias("invoice_numbers")
    )
    names = ["first", short, f"le_{retention_seconds}s", f"gt_{retention_seconds}s"]
    all_buckets = purchases.sparkSession.createDataFrame([(n,) for n in names], "bucket string")
    return all_buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket",
        F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
        F.coalesce("invoice_numbers", F.lit(0)).cast("bigint").alias("invoice_numbers"),
    )
