"""Outputs of the monitoring job over assembled invoices.

Invalid invoices, cancellations and their sliding counts, anomalies under
a stored model, and the text layouts of the messages published for each.
All of it is row-wise or a windowed aggregation over invoices, so the
same functions serve a batch of invoices and an invoice stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.operators.models import StoredModel


def close_ts(gap_seconds: int = DEFAULTS.gap_seconds) -> Column:
    """When an invoice is known to be closed: its last accepted line plus the gap."""
    return F.col("last_updated") + F.make_dt_interval(secs=F.lit(gap_seconds))


def is_cancelled(prefix: str = DEFAULTS.cancel_prefix) -> Column:
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def is_invalid(strict: bool = False) -> Column:
    """Missing customer, non-positive mean price, unknown hour, no items or no lines.

    ``strict`` also rejects a non-positive minimum or maximum price.
    """
    cond = (
        F.col("customer_id").isNull()
        | (F.col("avg_unit_price") <= 0)
        | (F.col("invoice_hour") < 0)
        | (F.col("number_items") <= 0)
        | (F.col("lines") <= 0)
    )
    if strict:
        cond = cond | (F.col("min_unit_price") <= 0) | (F.col("max_unit_price") <= 0)
    return F.coalesce(cond, F.lit(False))


def invalid_invoices(invoices: DataFrame, strict: bool = False) -> DataFrame:
    return invoices.filter(is_invalid(strict))


def java_number(col: Column) -> Column:
    """A double as text in its shortest round-trip form (``1.0``, ``1.2E7``)."""
    return col.cast("double").cast("string")


def invoice_text(null_text: str = "null") -> Column:
    """``Invoice(no,avg,min,max,hour,items,last_updated_ms,lines,customer,1)``."""
    parts = [
        F.col("invoice_no"),
        java_number(F.col("avg_unit_price")),
        java_number(F.col("min_unit_price")),
        java_number(F.col("max_unit_price")),
        java_number(F.col("invoice_hour")),
        java_number(F.col("number_items")),
        F.unix_millis("last_updated").cast("string"),
        F.col("lines").cast("string"),
        F.col("customer_id"),
        F.lit("1"),
    ]
    safe = [F.coalesce(p, F.lit(null_text)) for p in parts]
    return F.concat(F.lit("Invoice("), F.concat_ws(",", *safe), F.lit(")"))


def invalid_invoice_messages(invalid: DataFrame, topic: str = DEFAULTS.topic_invalid) -> DataFrame:
    """Messages for the invalid-invoices topic: key = invoice number, value = invoice text."""
    return invalid.select(F.lit(topic).alias("topic"), F.col("invoice_no").alias("key"), invoice_text().alias("value"))


def cancelled_invoices(invoices: DataFrame, gap_seconds: int = DEFAULTS.gap_seconds) -> DataFrame:
    """Cancellations with the time each one closed."""
    return invoices.filter(is_cancelled()).select(
        "invoice_no", "first_ts", "last_updated", close_ts(gap_seconds).alias("close_ts")
    )


def just_before(ts: Column) -> Column:
    """One microsecond before ``ts``: turns ``start <= t < end`` windows into ``start < ts <= end``."""
    return ts - F.make_dt_interval(secs=F.lit(0.000001))


def sliding_counts_shifted(
    events: DataFrame,
    shifted_col: str,
    counts: dict[str, Column],
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """``sliding_counts`` over a column already moved back by ``just_before``.

    A stream needs this form: its watermark must be declared on the very
    column the windows are built from.
    """
    win = F.window(F.col(shifted_col), f"{window_seconds} seconds", f"{slide_seconds} seconds")
    agg = events.groupBy(win.alias("w")).agg(*[c.alias(n) for n, c in counts.items()])
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counts.keys())


def sliding_counts(
    events: DataFrame,
    ts: Column,
    counts: dict[str, Column],
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Counts per epoch-aligned sliding window with ``start < ts <= end``.

    Spark's windows hold ``start <= t < end``; shifting the time back by one
    microsecond turns that into ``start < ts <= end``.  Each event expands
    into ``window / slide`` windows before the partial aggregation.
    """
    win = F.window(just_before(ts), f"{window_seconds} seconds", f"{slide_seconds} seconds")
    agg = events.groupBy(win.alias("w")).agg(*[c.alias(n) for n, c in counts.items()])
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *counts.keys()
    )


def cancellation_counts(
    invoices: DataFrame,
    gap_seconds: int = DEFAULTS.gap_seconds,
    window_seconds: int = DEFAULTS.window_seconds,
    slide_seconds: int = DEFAULTS.slide_seconds,
) -> DataFrame:
    """Cancelled invoices per sliding window of their close time; 0 where none cancelled."""
    return sliding_counts(
        invoices,
        close_ts(gap_seconds),
        {"cancelled": F.count(F.when(is_cancelled(), F.lit(1)))},
        window_seconds,
        slide_seconds,
    )


def cancellation_messages(
    counts: DataFrame, window_seconds: int = DEFAULTS.window_seconds, topic: str = DEFAULTS.topic_cancellations
) -> DataFrame:
    """Messages for the cancellations topic: key = count, value = sentence with the count."""
    minutes = window_seconds // 60
    return counts.select(
        "window_end",
        F.lit(topic).alias("topic"),
        F.col("cancelled").cast("string").alias("key"),
        F.concat(F.lit(f"Facturas canceladas en {minutes} minutos: "), F.col("cancelled").cast("string")).alias("value"),
    )


def anomalies(invoices: DataFrame, model: StoredModel, topic: str) -> DataFrame:
    """Invoices whose distance under ``model`` is strictly above its threshold, as messages."""
    a = model.assignment()
    scored = invoices.select("invoice_no", "first_ts", a["distance"].alias("distance"))
    flagged = scored.filter(F.col("distance") > F.lit(model.threshold))
    return flagged.select(
        "invoice_no",
        "first_ts",
        "distance",
        F.lit(topic).alias("topic"),
        F.col("invoice_no").alias("key"),
        F.concat(F.lit("Factura "), F.col("invoice_no"), F.lit(" con distancia "), java_number(F.col("distance"))).alias(
            "value"
        ),
    )


def judged_invoices(invoices: DataFrame, model: StoredModel) -> DataFrame:
    """Every invoice with the leaf that ``model`` assigns it to, its distance, and whether that is an anomaly."""
    found = invoices.select("invoice_no", "first_ts", model.assignment().alias("_a"))
    return found.select(
        F.lit(model.algorithm).alias("algorithm"), "invoice_no", "first_ts",
        F.col("_a.cluster").alias("cluster"), model.center(F.col("_a.cluster")).alias("center"),
        F.col("_a.distance").alias("distance"), F.lit(float(model.threshold)).alias("threshold"),
        (F.col("_a.distance") > F.lit(float(model.threshold))).alias("anomalous"),
    )


def invoice_vectors(invoices: DataFrame) -> DataFrame:
    """Completed invoices as five-value feature arrays, the form kept for retraining."""
    return invoices.select("invoice_no", "first_ts", F.array(*[F.col(c) for c in FEATURES]).alias("features"))


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, independent of the session time zone."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(3600 * 1_000_000)))


def hourly_activity(invoices: DataFrame, model: StoredModel, gap_seconds: int = DEFAULTS.gap_seconds) -> DataFrame:
    """Per UTC hour of close time: invoices, cancelled, invalid, anomalous and items."""
    a = model.assignment()
    invalid = (
        F.col("customer_id").isNull()
        | (F.col("avg_unit_price") <= 0)
        | (F.col("invoice_hour") < 0)
        | (F.col("number_items") <= 0)
    )
    tagged = invoices.select(
        hour_of(close_ts(gap_seconds)).alias("hour_start"),
        is_cancelled().alias("_c"),
        F.coalesce(invalid, F.lit(False)).alias("_i"),
        (a["distance"] > F.lit(model.threshold)).alias("_a"),
        "number_items",
    )
    return tagged.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("_c"), F.lit(1))).alias("cancelled"),
        F.count(F.when(F.col("_i"), F.lit(1))).alias("invalid"),
        F.count(F.when(F.col("_a"), F.lit(1))).alias("anomalous"),
        F.sum("number_items").alias("items"),
    )


def customer_anomaly_counts(invoices: DataFrame, model: StoredModel) -> DataFrame:
    """Customers with at least one anomalous invoice: all invoices, anomalies, largest distance."""
    a = model.assignment()
    tagged = invoices.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", a["distance"].alias("_d")
    ).withColumn("_a", F.col("_d") > F.lit(model.threshold))
    per = tagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("_a"), F.lit(1))).alias("anomalous"),
        F.max(F.when(F.col("_a"), F.col("_d"))).alias("max_distance"),
    )
    return per.filter(F.col("anomalous") > 0)


def feature_drift(train: DataFrame, feed: DataFrame) -> DataFrame:
    """Mean and population deviation of each feature in training and in the feed.

    ``shift`` is the feed mean's distance from the training mean in
    training standard deviations (null when that deviation is 0).
    """

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        aggs = []
        for c in FEATURES:
            aggs += [F.avg(c).alias(f"{prefix}_mean_{c}"), F.stddev_pop(c).alias(f"{prefix}_sd_{c}")]
        return df.agg(*aggs).withColumn("_one", F.lit(1))

    # Two one-row aggregates side by side.
    both = stats(train, "t").join(stats(feed, "f"), "_one")
    rows = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"t_mean_{c}").alias("train_mean"),
            F.col(f"t_sd_{c}").alias("train_stddev"),
            F.col(f"f_mean_{c}").alias("feed_mean"),
            F.col(f"f_sd_{c}").alias("feed_stddev"),
        )
        for c in FEATURES
    ]
    out = both.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
    return out.withColumn(
        "shift",
        F.when(F.col("train_stddev") != 0, (F.col("feed_mean") - F.col("train_mean")) / F.col("train_stddev")),
    )
