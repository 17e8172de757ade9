"""The monitoring job: purchase messages in, four outputs out, restartable.

Two streaming queries, each with its own checkpoint:

1. ``assemble``: read the feed, keep each record once (bounded by the
   watermark), decode it, assemble invoices with bounded state.  Completed
   invoices, rejected records, and what became of every purchase go to one
   table with a folder per kind.  They are committed together, once per
   batch, also across restarts.
2. ``publish``: read the completed invoices as a stream and derive
   the invalid invoices, the sliding cancellation counts and the
   anomalies under both models.  Each output is its own sink: a Kafka
   topic when a broker is given, otherwise a parquet folder per topic.

Splitting at the invoice table avoids running four copies of the
assembly state and lets the windowed count follow the stateful
assembly, which Spark does not allow inside one query.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS
from tillwatch.operators import feed as feedops
from tillwatch.operators import monitoring as mon
from tillwatch.operators.assembly import INVOICE_COLUMNS
from tillwatch.operators.models import StoredModel, load_model, save_model
from tillwatch.session import setting
from tillwatch.sources import tables
from tillwatch.streaming.assembler import END_OF_INPUT, RECORD, STORED_PARTS, assemble_stream, remembered_invoices

#: The table of the ``assemble`` query; which columns are filled depends on ``kind``.
#: Most rows are single records, for which ``found`` is null as a whole: cheaper to write than a null per column.
ASSEMBLY_SCHEMA = """
    topic string, partition int, offset long, value string, reason string, event_ts timestamp, invoice_no string,
    found struct<
        lines: long, number_items: double, avg_unit_price: double, min_unit_price: double, max_unit_price: double,
        invoice_hour: double, customer_id: string, topics: long, offsets: array<long>, moments: array<long>,
        first_ts: timestamp, last_updated: timestamp
    >, kind string
"""
#: At least as many as there are kinds of rows in that table.
KINDS = 8
#: Parts that the open windows of the cancellation count are stored in, at most: there are as many windows as minutes.
WINDOW_PARTS = 8
#: What the assembly needs to know of a purchase.
PURCHASE = ["invoice_no", "quantity", "invoice_date", "unit_price", "customer_id"]
#: The output topics.
TOPICS = (DEFAULTS.topic_invalid, DEFAULTS.topic_cancellations, DEFAULTS.topic_kmeans, DEFAULTS.topic_bisecting)


@dataclass
class Paths:
    """Where one deployment of the job keeps its checkpoints and outputs."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def read_messages(spark: SparkSession, source: str, fmt: str = "parquet", topic: str = "purchases", **options) -> DataFrame:
    """The message stream with its explicit record schema.

    ``fmt="kafka"`` subscribes to ``topic`` (``options`` carry the broker
    settings); otherwise ``source`` is a folder of message files with the
    stored feed's columns, read in arrival order.
    """
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", topic)  # A comma-separated list of topics.
            .options(**options)
            .load()
        )
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            F.col("timestamp").alias("msg_ts"),
        )
    return spark.readStream.schema(tables.FEED_MESSAGES).options(**options).parquet(source)


def start_assembly(
    spark: SparkSession,
    messages: DataFrame,
    paths: Paths,
    watermark_seconds: int = 300,
    trigger: dict | None = None,
    topics: str = "purchases",
    quiet_seconds: int | None = None,
):
    """Start query 1 over the comma-separated ``topics``.

    A purchase is late if it comes more than ``watermark_seconds`` behind
    the newest record of earlier batches.  With ``quiet_seconds``, invoices
    also close on a feed that has fallen silent: that long after their last
    purchase came in, by the clock.
    """
    trigger = trigger or {"processingTime": f"{DEFAULTS.batch_seconds} seconds"}
    wanted = messages.filter(F.col("topic").isin([t.strip() for t in topics.split(",")]))
    # The watermark lets go of its own moment; a record exactly as old as allowed is still in time.
    records = wanted.withWatermark("msg_ts", f"{1000 * watermark_seconds + 1} milliseconds")
    purchases = feedops.decode_records(records, "topic", only=PURCHASE).filter("reason is null")
    assembled = assemble_stream(purchases, quiet_seconds=quiet_seconds)
    # Every record as it came, so that none can go missing without a trace.
    came = feedops.decode_records(wanted, "topic", "value", only=["invoice_no"]).select(
        F.when(F.col("reason").isNull(), "purchase").otherwise("reject").alias("kind"), *RECORD, "reason", "event_ts",
        F.when(F.col("reason").isNull(), F.col("invoice_no")).alias("invoice_no"),
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )
    known = ["kind", *RECORD, "invoice_no"]
    found = assembled.select(*known, F.struct(*[c for c in assembled.columns if c not in known]).alias("found"))
    # The assembly comes first: the task with the busiest number then runs beside the others, not after them.
    both = found.unionByName(came, allowMissingColumns=True)
    # With a file open per kind, rows need not be sorted by kind before they are written.
    # Hardly an offset or a time comes twice, so dictionaries of them would be built for nothing.
    with (
        _stored_in(spark, max(STORED_PARTS, spark.sparkContext.defaultParallelism)),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", KINDS),
        setting(spark, "parquet.enable.dictionary#offset", "false"),
        setting(spark, "parquet.enable.dictionary#event_ts", "false"),
        setting(spark, "parquet.enable.dictionary#found.offsets.list.element", "false"),
        setting(spark, "parquet.enable.dictionary#found.moments.list.element", "false"),
    ):
        return (
            both.writeStream.format("parquet")
            .partitionBy("kind")
            .option("checkpointLocation", paths.checkpoint("assemble"))
            .option("path", paths.table("assembly"))
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )


def _stored_in(spark: SparkSession, parts: int):
    """Streams started inside keep their state in at most so many parts; those that go on from a checkpoint keep their number.

    Each batch opens and writes every part, however little it holds.
    """
    name = "spark.sql.shuffle.partitions"
    return setting(spark, name, min(int(spark.conf.get(name)), parts))


def _unfolded(rows: DataFrame) -> DataFrame:
    """Rows of ``ASSEMBLY_SCHEMA`` with the columns inside ``found`` as columns of their own."""
    return rows.select("*", "found.*").drop("found")


def assembly_table(spark: SparkSession, paths: Paths, kind: str) -> DataFrame:
    """Rows of one kind that the ``assemble`` query has committed."""
    rows = _unfolded(spark.read.schema(ASSEMBLY_SCHEMA).parquet(paths.table("assembly")))
    return rows.filter((F.col("kind") == kind) & ~F.col("invoice_no").eqNullSafe(F.lit(END_OF_INPUT)))


def invoice_stream(spark: SparkSession, paths: Paths) -> DataFrame:
    """The completed invoices as a stream, end-of-input marker included."""
    return _unfolded(spark.readStream.schema(ASSEMBLY_SCHEMA).parquet(paths.table("assembly")).filter("kind = 'invoice'"))


def completed_invoices(spark: SparkSession, paths: Paths, *more: str) -> DataFrame:
    """The completed invoices written so far, with further columns such as ``topics`` (how many they came through)."""
    return assembly_table(spark, paths, "invoice").select(*INVOICE_COLUMNS, *more)


def running_invoices(spark: SparkSession, paths: Paths, *more: str) -> DataFrame:
    """Every invoice that the stream has begun, with its totals after the last batch, and whether it is ``closed``.

    A batch adds a row for each open invoice that it changed.  An
    invoice's totals only grow, so the row with most lines is its latest.
    """
    known = [c for c in INVOICE_COLUMNS if c not in ("invoice_no", "first_ts")]
    rows = [assembly_table(spark, paths, kind).withColumn("closed", F.lit(kind == "invoice")) for kind in ("running", "invoice")]
    latest = F.max(F.struct("lines", "closed", *[c for c in known if c != "lines"], *more)).alias("latest")
    found = rows[0].unionByName(rows[1]).groupBy("invoice_no", "first_ts").agg(latest).select("invoice_no", "first_ts", "latest.*")
    return found.select(*INVOICE_COLUMNS, *more, "closed")


def invoices_in_state(spark: SparkSession, paths: Paths, until: dt.datetime) -> DataFrame:
    """What the stopped ``assemble`` query remembers at ``until``, read from its checkpoint, which stays as it is."""
    checkpoint = paths.checkpoint("assemble")
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorName").distinct().collect()
    found = next(r["operatorId"] for r in operators if "WithState" in r["operatorName"])
    state = spark.read.format("statestore").option("operatorId", found).load(checkpoint)
    return remembered_invoices(state.select("value.groupState.*"), until)


def record_outcomes(spark: SparkSession, paths: Paths) -> DataFrame:
    """What became of every record so far: one row each, with its ``outcome``.

    ``rejected``: no valid purchase.  ``late``: came too far behind the
    newest record to be taken in.  ``dropped``: came when its invoice had
    closed but was still remembered.  ``accepted``: part of the invoice that
    began at ``first_ts``.  ``waiting``: not decided yet.
    """
    rejects = assembly_table(spark, paths, "reject").select(*RECORD, F.lit("rejected").alias("outcome")).distinct()
    came = assembly_table(spark, paths, "purchase").select(*RECORD, "invoice_no", "event_ts").distinct()
    taken = assembly_table(spark, paths, "taken").select(
        "topic", "partition", F.explode("offsets").alias("offset"), F.lit(True).alias("taken")
    )
    moments = assembly_table(spark, paths, "moment").select(
        "invoice_no", F.explode("moments").alias("_us"), "first_ts", F.lit(True).alias("decided")
    ).withColumn("event_ts", F.timestamp_micros("_us")).drop("_us")
    found = came.join(taken, RECORD, "left").join(moments, ["invoice_no", "event_ts"], "left")
    outcome = (
        F.when(F.col("taken").isNull(), "late").when(F.col("decided").isNull(), "waiting")
        .when(F.col("first_ts").isNull(), "dropped").otherwise("accepted")
    )
    first = F.when(F.col("taken"), F.col("first_ts")).alias("first_ts")
    purchases = found.select(*RECORD, outcome.alias("outcome"), "invoice_no", "event_ts", first)
    return purchases.unionByName(rejects, allowMissingColumns=True)


def _sink(df: DataFrame, name: str, paths: Paths, trigger: dict, kafka: dict | None):
    """Start one output topic; its own checkpoint publishes every message once, whatever happens to the others."""
    w = df.writeStream.option("checkpointLocation", paths.checkpoint(name)).outputMode("append").trigger(**trigger)
    if kafka:
        return w.format("kafka").options(**kafka).option("topic", name).start()
    return w.format("parquet").option("path", paths.table(name)).start()


def start_publishing(
    spark: SparkSession,
    paths: Paths,
    kmeans: StoredModel,
    bisecting: StoredModel,
    trigger: dict | None = None,
    kafka: dict | None = None,
    horizon: str = "1 minute",
    topics: Sequence[str] = TOPICS,
):
    """Start query 2 over the completed invoices; one sink per output topic, for those named in ``topics``.

    Messages carry ``source_ts``: the first line of their invoice, or the
    end of the window they count.

    The sliding count closes a window once the close-time watermark
    (``horizon`` behind the latest close seen) has passed its end, so each
    window is published once, final.
    """
    trigger = trigger or {"processingTime": f"{DEFAULTS.batch_seconds} seconds"}
    stream = invoice_stream(spark, paths)
    inv = stream.filter(F.col("invoice_no") != F.lit(END_OF_INPUT))
    invalid = mon.invalid_invoices(inv).select(
        F.lit(DEFAULTS.topic_invalid).alias("topic"), F.col("invoice_no").alias("key"), mon.invoice_text().alias("value"),
        F.col("first_ts").alias("source_ts"),
    )
    # The marker stays in the count's input: its far-future close time moves
    # the watermark past every real window; its own windows never close.
    closing = stream.withColumn("_closed", mon.just_before(mon.close_ts())).withWatermark("_closed", horizon)
    counts = mon.sliding_counts_shifted(
        closing, "_closed", {"cancelled": F.count(F.when(mon.is_cancelled(), F.lit(1)))}
    )
    outputs = {
        DEFAULTS.topic_invalid: invalid,
        DEFAULTS.topic_cancellations: mon.cancellation_messages(counts).withColumnRenamed("window_end", "source_ts"),
        DEFAULTS.topic_kmeans: mon.anomalies(inv, kmeans, DEFAULTS.topic_kmeans).withColumnRenamed("first_ts", "source_ts"),
        DEFAULTS.topic_bisecting: mon.anomalies(inv, bisecting, DEFAULTS.topic_bisecting).withColumnRenamed("first_ts", "source_ts"),
    }
    columns = ["topic", "key", "value"] if kafka else ["topic", "key", "value", "source_ts"]
    with _stored_in(spark, WINDOW_PARTS):
        return [_sink(outputs[topic].select(columns), topic, paths, trigger, kafka) for topic in topics]


def published(spark: SparkSession, paths: Paths) -> DataFrame:
    """The messages of all four topics published so far to folders."""
    schema = "topic string, key string, value string, source_ts timestamp"
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(paths.table(topic)) for topic in TOPICS])


RELEASES = "version int, valid_from timestamp, folder string"


def release_model(spark: SparkSession, paths: Paths, version: int, model: StoredModel, valid_from: dt.datetime) -> None:
    """Store ``model`` and put it in force for invoices that close at ``valid_from`` or later."""
    folder = f"{paths.root}/models/version-{version}"
    save_model(spark, model, folder)
    spark.createDataFrame([(version, valid_from, folder)], RELEASES).write.mode("append").parquet(paths.table("releases"))


def judged_by_release(invoices: DataFrame, releases: list[tuple[int, dt.datetime, StoredModel]]) -> DataFrame:
    """Every invoice, judged by the version in force when it closed; the last one counts where several have begun."""
    closed, judged = mon.close_ts(), F.lit(None)
    for version, valid_from, model in sorted(releases, key=lambda r: (r[1], r[0])):
        found = model.assignment()
        own = F.struct(
            F.lit(version).alias("version"), F.lit(model.name).alias("model_name"), F.lit(model.algorithm).alias("algorithm"),
            found["cluster"].cast("int").alias("cluster"), found["distance"].alias("distance"),
            (found["distance"] > F.lit(float(model.threshold))).alias("anomalous"),
        )
        judged = F.when(closed >= F.lit(valid_from), own).otherwise(judged)
    return invoices.select("invoice_no", "first_ts", closed.alias("close_ts"), judged.alias("judged")).select(
        "invoice_no", "first_ts", "close_ts", "judged.*"
    )


def start_judging(spark: SparkSession, paths: Paths, trigger: dict | None = None):
    """Judge completed invoices with the releases known at each batch, and publish anomalies that name the version.

    A release takes effect with the next batch, without a restart.  Each
    batch has a folder of its own, which a repeated batch replaces.
    """

    def judge(batch: DataFrame, number: int) -> None:
        known = spark.read.schema(RELEASES).parquet(paths.table("releases")).collect()
        releases = [(r["version"], r["valid_from"], load_model(spark, r["folder"])) for r in known]
        judged = judged_by_release(batch.filter(F.col("invoice_no") != END_OF_INPUT), releases)
        folder = f"{paths.table('judged')}/batch={number}"
        judged.write.mode("overwrite").parquet(folder)
        anomalies = spark.read.schema(judged.schema).parquet(folder).filter("anomalous")
        topic = F.when(F.col("algorithm") == "kmeans", DEFAULTS.topic_kmeans).otherwise(DEFAULTS.topic_bisecting)
        text = F.concat(F.lit("Factura "), "invoice_no", F.lit(" con distancia "), mon.java_number(F.col("distance")),
                        F.lit(", modelo "), F.col("version").cast("string"))
        messages = anomalies.select(topic.alias("topic"), F.col("invoice_no").alias("key"), text.alias("value"))
        messages.write.mode("overwrite").partitionBy("topic").parquet(f"{paths.table('judged-anomalies')}/batch={number}")

    stream = invoice_stream(spark, paths).writeStream.foreachBatch(judge)
    return stream.option("checkpointLocation", paths.checkpoint("judge")).trigger(**(trigger or {"processingTime": "1 second"})).start()


def run_until_silent(query, seconds: float) -> None:
    """Stop ``query`` after the first batch that begins over ``seconds`` after the last one with input."""
    began = lambda p: dt.datetime.fromisoformat(p["timestamp"])
    last = began({"timestamp": dt.datetime.now(dt.timezone.utc).isoformat()})
    while query.isActive:
        batches = query.recentProgress
        last = max([last, *(began(b) for b in batches if b["numInputRows"])])
        if batches and (began(batches[-1]) - last).total_seconds() > seconds:
            query.stop()
        time.sleep(0.5)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def run_until_done(queries) -> None:
    """Wait until queries started with an ``availableNow`` trigger have taken in all there is, however long that takes."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
