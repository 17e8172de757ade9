"""The purchase message feed: distinct records, decoding, rejects and feed health."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS
from tillwatch.functions.csvline import FIELD_NAMES, REASONS, reason_from_fields, split_fields, unquote

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(messages: DataFrame, topic: str = "purchases") -> DataFrame:
    """Records of one topic, each ``(topic, partition, offset)`` once.

    A record exported twice is one record; a producer retry (same key and
    value at a new offset) is a different record and stays.
    """
    # Copies of a record are equal in every column.  They meet by key and time
    # slice, where the lines of an invoice usually meet too: totals per invoice
    # then shrink before they are sent on.  A busy key is spread over its slices.
    near = [F.col("key"), minute_of(F.col("msg_ts"), DEFAULTS.gap_seconds)]
    found = messages.filter(F.col("topic") == topic).drop("topic").repartition(*near)
    # Rows are sorted by offset first, which tells most of them apart at once.
    copies = Window.partitionBy("offset", *[c for c in found.columns if c != "offset"], near[1]).orderBy("offset")
    first = found.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")
    return first.withColumn("topic", F.lit(topic)).select(messages.columns)


def minute_of(ts: Column, seconds: int = 60) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding ``ts`` (time-zone independent)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * 1_000_000)))


def with_decoding(records: DataFrame) -> DataFrame:
    """Append the eight decoded text fields (``_f0``..``_f7``) and ``reason``.

    Split, unquote and check are separate projections over materialized
    columns, so each regular expression runs once per record.
    """
    n = len(FIELD_NAMES)
    parts = records.withColumn("_parts", split_fields(F.col("value")))
    fields = parts.select(
        "*",
        F.size("_parts").alias("_size"),
        *[unquote(F.get(F.col("_parts"), i)).alias(f"_f{i}") for i in range(n)],
    ).drop("_parts")
    return fields.withColumn(
        "reason",
        reason_from_fields(F.col("_size"), [F.col(f"_f{i}") for i in range(n)]),
    ).drop("_size")


def decode_records(records: DataFrame, *keep: str, only: Collection[str] = FIELD_NAMES) -> DataFrame:
    """Every record as a typed purchase line with ``event_ts`` (the record timestamp) and ``reason``, null if it is valid.

    ``keep`` names columns of ``records`` to pass on, ``only`` the fields of
    the line that are wanted; others are not decoded.  The decoded row is
    built once as a struct and unpacked by ``inline``; a filter on the
    generated ``reason`` cannot be pushed below the generator, so the
    optimizer does not copy the decoding expressions into the filter.
    ``event_ts`` stays outside, so that a choice of times is made before
    anything is decoded.
    """

    dec = with_decoding(records)
    types = {"quantity": lambda c: c.try_cast("int"), "unit_price": lambda c: c.try_cast("double")}
    row = F.struct(
        F.col("partition"),
        F.col("offset"),
        *[types.get(name, lambda c: c)(F.col(f"_f{i}")).alias(name) for i, name in enumerate(FIELD_NAMES) if name in only],
        F.col("reason"),
    )
    return dec.select(F.inline(F.array(row)), F.col("msg_ts").alias("event_ts"), *keep)


def decode_purchases(records: DataFrame) -> DataFrame:
    """Valid records as typed purchase lines keyed by the invoice number inside the line.

    The message key is ignored.  Invalid records are left out here;
    ``feed_rejects`` returns them.
    """
    return decode_records(records).filter(F.col("reason").isNull()).drop("reason")


def feed_rejects(records: DataFrame) -> DataFrame:
    """Records that are not valid purchase lines, with the first reason found."""
    row = F.struct("partition", "offset", "value", "reason")
    return with_decoding(records).select(F.inline(F.array(row))).filter(F.col("reason").isNotNull())


def reject_rate_per_minute(records: DataFrame) -> DataFrame:
    """Per epoch-aligned minute of ``msg_ts``: records and rejected records."""
    tagged = with_decoding(records).select(
        minute_of(F.col("msg_ts")).alias("minute_start"),
        F.col("reason").isNotNull().alias("_bad"),
    )
    return tagged.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("rejected"),
    )


def rejects_by_partition_minute(records: DataFrame) -> DataFrame:
    """Per partition, minute of ``msg_ts`` and reason: rejected records, and all records of that minute.

    A broken till shows one reason spread over every partition; a broken
    partition shows rejects in one partition only.  One aggregation counts
    all records and each reason side by side (partial on the map side),
    then the per-reason columns become rows; only reasons that occur are
    kept.
    """
    tagged = with_decoding(records).select(
        "partition", minute_of(F.col("msg_ts")).alias("minute_start"), "reason"
    )
    counts = tagged.groupBy("partition", "minute_start").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count(F.when(F.col("reason") == r, F.lit(1))).alias(r) for r in REASONS],
    )
    per_reason = counts.unpivot(
        ["partition", "minute_start", "records"], list(REASONS), "reason", "rejected"
    )
    return per_reason.filter(F.col("rejected") > 0).select(
        "partition", "minute_start", "reason", "rejected", "records"
    )


def feed_quality_by_partition(messages: DataFrame, topic: str = "purchases", block: int = 1 << 20) -> DataFrame:
    """Per partition: stored rows, distinct records, offset range, rejects, late records.

    A record is late ("backwards") when its timestamp is earlier than the
    largest timestamp among lower offsets of its partition.  The running
    maximum is a two-level scan: within blocks of ``block`` offsets, then
    across block maxima, so no task ever sorts a whole partition.
    """
    msgs = messages.filter(F.col("topic") == topic)
    rows = msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))
    recs = with_decoding(distinct_records(messages, topic)).select(
        "partition",
        "offset",
        "msg_ts",
        F.col("reason").isNotNull().alias("_bad"),
        F.floor(F.col("offset") / F.lit(block)).alias("_block"),
    )
    w_in = Window.partitionBy("partition", "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_max_before_in", F.max("msg_ts").over(w_in))
    blocks = recs.groupBy("partition", "_block").agg(F.max("msg_ts").alias("_block_max"))
    w_b = Window.partitionBy("partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_max_before_blocks", F.max("_block_max").over(w_b)).drop("_block_max")
    scanned = recs.join(blocks, ["partition", "_block"])
    max_before = F.greatest(F.col("_max_before_in"), F.col("_max_before_blocks"))
    lateness = (F.unix_micros(max_before) - F.unix_micros(F.col("msg_ts"))) / F.lit(1e6)
    per = scanned.select("partition", "offset", "_bad", F.when(lateness > 0, lateness).alias("_late"))
    stats = per.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("_bad"), F.lit(1))).alias("rejected"),
        F.count("_late").alias("backwards"),
        F.coalesce(F.max("_late"), F.lit(0.0)).alias("max_lateness_seconds"),
    )
    return rows.join(stats, "partition", "left").select(
        "partition",
        "rows",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "min_offset",
        "max_offset",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("backwards", F.lit(0)).cast("bigint").alias("backwards"),
        F.coalesce("max_lateness_seconds", F.lit(0.0)).alias("max_lateness_seconds"),
    )
