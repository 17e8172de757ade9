"""Named queries over the purchase message feed (batch form).

Each function reads the stored feed with its explicit schema, keeps each
record once, decodes it and runs the monitoring logic over the whole
table.  The streaming job in ``tillwatch.streaming`` computes the same
outputs incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.operators import assembly, feed, monitoring, sessions, thresholds
from tillwatch.operators import features as feat
from tillwatch.operators import models as mdl
from tillwatch.session import run_folder, written
from tillwatch.sources import tables
from tillwatch.streaming import job

MAIN_KMEANS = "kmeans_main"
MAIN_BISECTING = "bisect_main"
AS_OF = dt.datetime(2026, 11, 5, 0, 0, 0, tzinfo=dt.timezone.utc)


def records(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records of the purchases topic."""
    return feed.distinct_records(tables.feed_messages(spark, base))


def purchases(spark: SparkSession, base: str) -> DataFrame:
    """Valid purchase lines decoded from the feed."""
    return feed.decode_purchases(records(spark, base))


def invoices(spark: SparkSession, base: str) -> DataFrame:
    """Every assembled invoice of the feed."""
    return assembly.assemble_invoices(purchases(spark, base))


def publish(messages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write messages under ``folder``, one sub-folder per topic, and read back what was published."""
    target = folder or run_folder(messages.sparkSession, "published")
    messages.write.mode("append").partitionBy("topic").parquet(target)
    return messages.sparkSession.read.schema(messages.schema).parquet(target).select(messages.columns)


def _model(spark: SparkSession, base: str, name: str) -> mdl.StoredModel:
    models = mdl.load_models(tables.model_registry(spark, base), tables.cluster_centers(spark, base), [name])
    return models[name].check()


def read_feed(spark: SparkSession, base: str) -> DataFrame:
    """Raw records of the purchases topic, read as a stream, each (topic, partition, offset) once."""
    # A pattern, since the table may be one file and a plain path must be a folder.
    return read_records(spark, f"{base}/feed_messages.parquet*", run_folder(spark, "records"))


def read_records(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Take in what is new at ``source`` since the last call with ``folder``; all distinct records so far.

    The stream's checkpoint and the table of records live under ``folder``.
    The stream stores records as they come, however late, and repeated ones
    are removed on reading, so no watermark can lose a record.
    """
    columns = ["key", "value", "topic", "partition", "offset", "msg_ts"]
    fresh = job.read_messages(spark, source).select(columns)
    query = (
        fresh.writeStream.format("parquet").option("path", f"{folder}/table")
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return feed.distinct_records(spark.read.schema(fresh.schema).parquet(f"{folder}/table"))


def decode_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Typed purchase lines keyed by the invoice number inside the line; invalid records are written beside them with their text and reason."""
    decoded = feed.decode_records(records(spark, base), "value").withColumn("rejected", F.col("reason").isNotNull())
    text = F.when(F.col("rejected"), F.col("value"))
    folder = run_folder(spark, "decoded")
    decoded.withColumn("value", text).write.partitionBy("rejected").parquet(folder)
    # The folder name holds the flag, so purchases are read without opening a reject.
    return spark.read.schema(decoded.schema).parquet(folder).filter("not rejected").drop("value", "reason", "rejected")


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Records that are not valid purchase lines, with the first reason, written to a table of their own."""
    return written(feed.feed_rejects(records(spark, base)), "rejects")


def reject_rate_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records and rejected records per minute of arrival, over the feed read as a stream."""
    return feed.reject_rate_per_minute(read_feed(spark, base))


def feed_rejects_by_partition_minute(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records per partition, minute and reason, with the minute's record count."""
    return feed.rejects_by_partition_minute(records(spark, base))


def feed_quality_by_partition(spark: SparkSession, base: str) -> DataFrame:
    """Per-partition health: rows, records, offsets, rejects, late records."""
    return feed.feed_quality_by_partition(tables.feed_messages(spark, base))


def invoice_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of each invoice number split by more than 40 s of silence, no line lost."""
    return sessions.invoice_sessions(purchases(spark, base))


def session_gap_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distribution of silences between neighbouring purchases of an invoice number."""
    return sessions.session_gap_profile(purchases(spark, base))


def approx_distinct_invoices_hourly(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Purchases and an estimate of distinct invoice numbers per UTC hour of arrival."""
    p = purchases(spark, base)
    return p.groupBy(monitoring.hour_of(F.col("event_ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.approx_count_distinct("invoice_no", rsd).alias("invoice_numbers"),
    )


def assemble_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Every invoice assembled from the feed, written once to an append-only table.

    The invoices are appended under the work folder and read back, so the
    outputs that follow start from the stored invoice table.
    """
    return written(invoices(spark, base), "invoices")


def late_lines_dropped(spark: SparkSession, base: str) -> DataFrame:
    """Purchases discarded because their invoice had closed but was still remembered, written to a side table."""
    return written(assembly.late_lines_dropped(purchases(spark, base)), "late-lines")


def reopened_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoice numbers that open more than one invoice."""
    return assembly.reopened_invoices(purchases(spark, base))


def invoice_init(spark: SparkSession, base: str) -> DataFrame:
    """Each invoice's totals over its first 20-second batch."""
    return assembly.invoice_init(purchases(spark, base))


def running_invoice_state(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative invoice totals after every batch in which the invoice gained lines."""
    return assembly.running_invoice_state(purchases(spark, base))


def completed_invoices(spark: SparkSession, base: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Invoices a monitoring run has closed by ``as_of``, from purchases seen by then."""
    seen = purchases(spark, base).filter(F.col("event_ts") <= F.lit(as_of))
    return assembly.completed_by(assembly.assemble_invoices(seen), as_of)


def invalid_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices with a missing customer or impossible values."""
    return monitoring.invalid_invoices(invoices(spark, base))


def invalid_invoices_strict(spark: SparkSession, base: str) -> DataFrame:
    """Invalid invoices under the rule that also rejects non-positive min or max prices."""
    return monitoring.invalid_invoices(invoices(spark, base), strict=True)


def invalid_invoice_messages(spark: SparkSession, base: str) -> DataFrame:
    """Invalid invoices rendered as messages for the invalid-invoices topic."""
    return publish(monitoring.invalid_invoice_messages(monitoring.invalid_invoices(invoices(spark, base))))


def cancelled_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled invoices with their close time."""
    return monitoring.cancelled_invoices(invoices(spark, base))


def cancellation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Cancelled invoices per 8-minute window sliding every minute."""
    return monitoring.cancellation_counts(invoices(spark, base))


def cancellation_messages(spark: SparkSession, base: str) -> DataFrame:
    """Sliding cancellation counts rendered as messages."""
    return publish(monitoring.cancellation_messages(monitoring.cancellation_counts(invoices(spark, base))))


def stream_anomalies_kmeans(spark: SparkSession, base: str) -> DataFrame:
    """Feed invoices above the main k-means model's threshold, as messages."""
    model = _model(spark, base, MAIN_KMEANS)
    return publish(monitoring.anomalies(invoices(spark, base), model, DEFAULTS.topic_kmeans))


def stream_anomalies_bisecting(spark: SparkSession, base: str) -> DataFrame:
    """Feed invoices above the main bisecting tree's threshold, as messages."""
    model = _model(spark, base, MAIN_BISECTING)
    return publish(monitoring.anomalies(invoices(spark, base), model, DEFAULTS.topic_bisecting))


def stream_invoice_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Feed invoices as five-value feature arrays, appended to a table kept for retraining."""
    return written(monitoring.invoice_vectors(invoices(spark, base)), "invoice-vectors")


def hourly_invoice_activity(spark: SparkSession, base: str) -> DataFrame:
    """Hourly volume, cancellations, invalid invoices and k-means anomalies."""
    return monitoring.hourly_activity(invoices(spark, base), _model(spark, base, MAIN_KMEANS))


def customer_anomaly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Customers with anomalous feed invoices under the main k-means model."""
    return monitoring.customer_anomaly_counts(invoices(spark, base), _model(spark, base, MAIN_KMEANS))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Feature means and deviations of training invoices against feed invoices."""
    train = feat.training_invoices(tables.training_lines(spark, base))
    fresh = feat.training_filter(invoices(spark, base))
    return monitoring.feature_drift(train, fresh)


def cancellation_counts_by_session(spark: SparkSession, base: str) -> DataFrame:
    """Sliding counts of sessions and cancelled sessions by session end."""
    s = sessions.invoice_sessions(purchases(spark, base))
    return monitoring.sliding_counts(
        s,
        F.col("session_end"),
        {
            "sessions": F.count(F.lit(1)),
            "cancelled": F.count(F.when(F.coalesce(F.col("invoice_no").startswith("C"), F.lit(False)), F.lit(1))),
        },
    )


def model_drift_cost(spark: SparkSession, base: str) -> DataFrame:
    """Each stored model's cost over the feed's invoices, per UTC day the invoice closed.

    Only invoices that pass the training rule are scored, so a day's mean
    distance compares with what the model was fitted on; a rising mean or
    anomaly count says the model is due for retraining.  Every model is
    scored in the same pass over the invoices (k-means by nearest leaf,
    bisecting by tree descent); the grouping by model and day is partial
    on the map side and yields one row per model and day.
    """
    models = mdl.load_models(tables.model_registry(spark, base), tables.cluster_centers(spark, base))
    ordered = [models[n].check() for n in sorted(models)]
    day = F.date_from_unix_date(F.floor(F.unix_micros(monitoring.close_ts()) / F.lit(86_400_000_000)).cast("int"))
    usable = feat.training_filter(invoices(spark, base)).select(day.alias("day"), *FEATURES)
    scored = mdl.score_many(usable, ordered, ["day"])
    threshold = F.lit(None).cast("double")
    for m in ordered:
        if m.threshold is not None:
            threshold = F.when(F.col("model_name") == m.name, F.lit(float(m.threshold))).otherwise(threshold)
    out = scored.groupBy("model_name", "day").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("distance").alias("cost"),
        F.count(F.when(F.col("distance") > threshold, F.lit(1))).alias("anomalies"),
    )
    return out.select(
        "model_name", "day", "invoices", "cost", (F.col("cost") / F.col("invoices")).alias("mean_distance"), "anomalies"
    )


def rolling_thresholds(spark: SparkSession, base: str, rank: int = DEFAULTS.threshold_rank, spans=(1, 3, 7)) -> DataFrame:
    """Anomaly thresholds over the last days of monitored invoices, from one stored summary a day.

    The summaries are a table of their own, to which a daily job appends:
    no invoice is scored twice.
    """
    model = _model(spark, base, MAIN_KMEANS)
    day = F.date_from_unix_date(F.floor(F.unix_micros(monitoring.close_ts()) / F.lit(86_400_000_000)).cast("int"))
    usable = feat.training_filter(invoices(spark, base))
    scored = usable.select(day.alias("day"), model.nearest_leaf()["distance"].alias("distance"))
    return thresholds.rolling_thresholds(written(thresholds.daily_distances(scored, rank), "daily-distances"), rank, spans)
