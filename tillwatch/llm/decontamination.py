"""Benchmark decontamination: passages of benchmark items inside documents.

An item is cut into windows of 13 words.  A window can only occur where
all of its five-word shingles occur, so it is enough to look for the one
that is rarest in the whole corpus.  Documents and windows meet on that
shingle in an equality join; position and length rule out windows that
would stick out of the text, and the words themselves are then compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.words import split_words
from tillwatch.session import materialize

WINDOW = 13
SHINGLE = 5
#: Bits of the map of wanted shingles that every task holds: 2 MB, however many items there are.
MAP_BITS = 1 << 24


class ShingleMap:
    """A fixed-size map of wanted shingle hashes: never misses one, and lets few others through."""

    def __init__(self, keys: DataFrame):
        slot = F.pmod("key", F.lit(MAP_BITS))
        rows = (
            keys.select(slot.alias("slot"))
            .groupBy(F.expr("slot div 64").alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
            .collect()
        )
        self.bits = np.zeros(MAP_BITS // 64, np.int64)
        self.bits[[r["word"] for r in rows]] = [r["bits"] for r in rows]

    def wanted(self, keys: np.ndarray) -> np.ndarray:
        """Positions in ``keys`` that may be wanted."""
        slots = keys & (MAP_BITS - 1)
        return np.flatnonzero(self.bits[slots >> 6] >> (slots & 63) & 1)


def _item_shingles(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every shingle of every window: ``item``, ``window`` (its words), ``n`` words, ``offset``, ``size``, ``key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = split_words(text)
                n = min(WINDOW, len(words))
                size = min(SHINGLE, n)
                keys = words.shingles(size).tolist() if n else []
                for start in range(len(words) - n + 1 if n else 0):
                    window = words.text(start, start + n)
                    rows += [(item, window, n, o, size, keys[start + o]) for o in range(n - size + 1)]
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                columns[0] = columns[0].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, ["item", "window", "n", "offset", "size", "key"])

    picked = items.select(items[id_col].cast("string").alias("item"), items[text_col].alias("text"))
    return picked.mapInArrow(run, "item string, window string, n long, offset long, size long, key long")


def _shingle_counts(docs: DataFrame, text_col: str, wanted: ShingleMap, sizes: list[int]) -> DataFrame:
    """How often each wanted shingle stands in all documents: ``key``, ``uses``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column(0):
                words = split_words(text.as_py())
                for size in sizes:
                    keys = words.shingles(size)
                    found.append(keys[shared.value.wanted(keys)])
            keys, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses)], ["key", "uses"])

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(run, "key long, uses long")
    return counted.groupBy("key").agg(F.sum("uses").alias("uses"))


def _candidates(docs: DataFrame, id_col: str, text_col: str, wanted: ShingleMap, sizes: list[int]) -> DataFrame:
    """Per document ``id``, ``n_words`` and ``places``: wanted shingles with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)
    place = pa.struct([("key", pa.int64()), ("at", pa.int64()), ("before", pa.int64()), ("around", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = [], []
            for text in batch.column(1):
                words = split_words(text.as_py())
                own = []
                for size in sizes:
                    keys = words.shingles(size)
                    reach = WINDOW - size if size == SHINGLE else 0
                    for at in wanted_places(keys):
                        first = max(0, at - reach)
                        around = words.text(first, min(len(words), at + size + reach))
                        own.append({"key": int(keys[at]), "at": at, "before": at - first, "around": around})
                counts.append(len(words))
                places.append(own)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place))],
                ["id", "n_words", "places"],
            )

    def wanted_places(keys: np.ndarray) -> list[int]:
        return shared.value.wanted(keys).tolist()

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        run, f"id {id_type}, n_words long, places array<struct<key:long,at:long,before:long,around:string>>"
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A window is 13 consecutive words of an item, or the whole item if it
    has fewer (an item without words has no window).  ``n_hit`` counts the
    document's words inside any occurrence of a window, ``item_ids`` lists
    the items whose windows occur, as strings in order, and a document is
    contaminated if at least one word in twenty is hit.  Null and empty
    texts have no words.  An item without an id is searched for but not
    listed; items sharing an id count once.  Other columns are ignored.
    """
    shingles = materialize(_item_shingles(items, item_id_col, item_text_col))
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())
    uses = _shingle_counts(docs, text_col, ShingleMap(shingles.select("key")), sizes)
    rarest = F.min(F.struct("uses", "offset", "key")).alias("rarest")
    # A window with a shingle that no document has drops out: count() sees only the shingles that occur.
    windows = (
        shingles.groupBy("window", "n", "offset", "key")
        .agg(F.collect_set("item").alias("items"))
        .join(uses, "key", "left")
        .groupBy("window", "n")
        .agg(rarest, F.first("items").alias("items"), F.count("uses").alias("occur"), F.count("*").alias("all"))
        .where("occur = all")
        .select("window", "n", "items", "rarest.offset", F.col("rarest.key").alias("key"))
    )
    windows = materialize(windows)
    scanned = _candidates(docs, id_col, text_col, ShingleMap(windows.select("key")), sizes)
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))

    places = scanned.select("row", F.explode("places").alias("p")).select("row", "p.*").withColumnRenamed("key", "at_key")
    first = F.col("before") - F.col("offset")
    words = F.split("around", " ")
    fits = (first >= 0) & (first + F.col("n") <= F.size(words))
    same = F.array_join(F.slice(words, F.greatest(first, F.lit(0)) + 1, F.col("n")), " ") == F.col("window")
    begin = F.col("at") - F.col("offset")
    found = (
        places.join(windows, (F.col("at_key") == F.col("key")) & fits & same)
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct(begin.alias("begin"), (begin + F.col("n")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct(
            (s["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["begin"], s["upto"]))).alias("hit"),
            F.greatest(s["upto"], x["end"]).alias("upto"),
        ),
        lambda s: s["hit"],
    )
    hits = found.select("row", covered.alias("n_hit"), "item_ids")
    result = scanned.drop("places").join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
    return result.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` against all ``benchmark`` items: words hit, items found, and the verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )
