"""Exact deduplication by progressive refinement.

Rows are grouped by length, then by a hash of their first characters, and
only rows that still share a group are hashed in full.  What a stage
learns travels to the next scan as a bitmap of fixed size, so no text is
shuffled and no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize

#: Bits of the bitmap that marks repeated keys.  It is broadcast, at most
#: BITMAP_BITS / 64 rows; a fuller bitmap only sends more rows to the full hash.
BITMAP_BITS = 1 << 22
#: Most groups of copies that are broadcast, at about 100 bytes each; more are joined by a shuffle.
BROADCAST_GROUPS = 200_000


def _still_repeated(rows: DataFrame, key: Column) -> DataFrame:
    """``rows`` with ``suspect`` cleared where ``key`` surely occurs once among the suspects.

    A key that shares its bit with a repeated one stays a suspect, which
    costs a full hash and changes no result.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(BITMAP_BITS))
    repeated = rows.where("suspect").groupBy(slot.alias("slot")).count().where("count > 1")
    bitmap = materialize(
        repeated.groupBy(F.expr("slot div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    )
    marked = rows.withColumn("slot", slot).withColumn("word", F.expr("slot div 64"))
    found = marked.join(F.broadcast(bitmap), "word", "left")
    hit = F.coalesce(F.getbit("bits", F.expr("cast(slot % 64 as int)")) == 1, F.lit(False))
    return found.withColumn("suspect", F.col("suspect") & hit).drop("slot", "word", "bits")


def duplicate_groups(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[Column] = (),
    head_chars: int = 64,
) -> DataFrame:
    """One row per row of ``df``: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns.

    Texts are equal when they are identical; a null text counts as empty.
    Of equal texts the row with the largest id stays.  A row without an id
    stays only if its whole group has none.  Rows that repeat both id and
    text are one document: they share one decision.  Other columns of
    ``df`` are ignored, whatever their names.  An empty table gives an
    empty result.
    """
    rows = df.select(
        df[id_col].alias("id"),
        F.coalesce(df[text_col], F.lit("")).alias("text"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
        F.lit(True).alias("suspect"),
    )
    length = F.octet_length("text")
    rows = _still_repeated(rows, length)
    rows = _still_repeated(rows, F.struct(length, F.substring("text", 1, head_chars)))
    hashed = materialize(rows.select("id", "carried", F.when(F.col("suspect"), F.sha2("text", 256)).alias("digest")))

    suspects = hashed.where("digest is not null")
    groups = materialize(
        suspects.groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    grouped = suspects.join(small_side(groups, BROADCAST_GROUPS), "digest", "left").select(
        "id", "carried",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
    )
    alone = hashed.where("digest is null").select(
        "id", "carried", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    decided = grouped.unionByName(alone)
    carried = [F.col("carried")[n].alias(n) for n in hashed.schema["carried"].dataType.names[1:]]
    return decided.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), *carried,
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all ``documents``: who stays, group size and the SHA-256 of each text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return duplicate_groups(docs, carry=[digest])
