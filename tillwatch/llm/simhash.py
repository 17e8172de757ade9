"""Near-duplicate detection by SimHash fingerprints and Golay-code fuzzy hashing.

Two fingerprints within three bits are found by equality joins.  A
fingerprint is cut into four quarters of 16 bits; three errors leave one
quarter untouched.  Of the other 48 bits, two runs of 23 bits are read as
words of the binary Golay code, and one of the two runs has at most one
error.  The code is perfect: each 23-bit word lies within three bits of
exactly one codeword, and a word one bit away lies within four bits of it.
So one side joins on (untouched quarter, nearest codeword) and the other
on (quarter, every codeword within four bits): one key or six.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.components import connected_components
from tillwatch.session import materialize

#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the (23, 12) binary Golay code.
GENERATOR = 0b110001110101
SEED = 42
MAX_BITS = 3
#: A text is hashed in blocks of about this size.
BLOCK_BYTES = 1 << 20
_GAP = re.compile(rb"\s")


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are runs of anything but ASCII white
    space.  Every occurrence of a shingle counts.  A text shorter than a
    shingle is one shingle; a text without words (or null) has
    fingerprint 0.
    """
    data = (text or "").encode().lower()
    counts, hashed, held = np.zeros(64, np.int64), 0, []
    at = 0
    while at < len(data):
        # Blocks end between words, so that a very long text is never split up whole.
        gap = _GAP.search(data, at + BLOCK_BYTES)
        end = gap.start() if gap else len(data)
        held += data[at:end].split()
        at = end
        if len(held) >= words:
            counts += _bit_counts(_shingle_hashes(held, words))
            hashed += len(held) - words + 1
            held = held[len(held) - words + 1:]
    if not hashed:
        if not held:
            return 0
        counts, hashed = _bit_counts([xxhash.xxh64_intdigest(b" ".join(held), SEED)]), 1
    return int(np.packbits(2 * counts > hashed, bitorder="little").view("<i8")[0])


def _shingle_hashes(tokens: list[bytes], words: int) -> list[int]:
    joined = b" ".join(tokens)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.append(0, gaps + 1)[: len(tokens) - words + 1].tolist()
    ends = np.append(gaps, len(joined))[words - 1:].tolist()
    return [xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts, ends, strict=True)]


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set."""
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint_column(text: Column, words: int = 3) -> Column:
    """``fingerprint`` over a text column."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64())

    return run(text)


def _remainder(word: int) -> int:
    for shift in range(11, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the high 12 and low 11 bits of a word, and per remainder the errors to undo.

    Row r of the last table lists the error patterns of at most four bits
    that leave remainder r: the first is the one of at most three bits,
    the other five have four bits (or repeat the first where none exist).
    """
    high = np.array([_remainder(i << 11) for i in range(1 << 12)], np.int64)
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    single = [_remainder(1 << i) for i in range(23)]
    for weight in range(5):
        for places in combinations(range(23), weight):
            left = 0
            for p in places:
                left ^= single[p]
            errors[left].append(sum(1 << p for p in places))
    table = np.array([(e + [e[0]] * 5)[:6] for e in errors], np.int64)
    return high, np.arange(1 << 11), table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Per 23-bit word, six codeword numbers: the nearest first, then those exactly four bits away."""
    high, low, errors = _golay_tables()
    left = high[words >> 11] ^ low[words & 0x7FF]
    return (words[:, None] ^ errors[left]) >> 11


def fuzzy_keys(prints: np.ndarray, nearest_only: bool) -> np.ndarray:
    """Join keys of fingerprints, one row each; with ``nearest_only`` one key per quarter and run."""
    bits = prints.astype(np.int64).view(np.uint64)
    quarters = [((bits >> np.uint64(16 * q)) & np.uint64(0xFFFF)).astype(np.int64) for q in range(4)]
    keys = []
    for q in range(4):
        x, y, z = (quarters[i] for i in range(4) if i != q)
        rest = x | y << 16 | z << 32
        for half in range(2):
            index = codeword_indices(rest >> (24 * half) & 0x7FFFFF)
            index = index[:, :1] if nearest_only else index
            keys.append((2 * q + half) << 28 | quarters[q][:, None] << 12 | index)
    return np.concatenate(keys, axis=1)


def _keyed(prints: DataFrame, nearest_only: bool) -> DataFrame:
    """Rows (key, print) for every distinct join key of every fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            keys = np.sort(fuzzy_keys(values, nearest_only), axis=1)
            fresh = np.ones(keys.shape, bool)
            fresh[:, 1:] = keys[:, 1:] != keys[:, :-1]
            owner = np.broadcast_to(values[:, None], keys.shape)
            yield pa.RecordBatch.from_arrays([pa.array(keys[fresh]), pa.array(owner[fresh])], ["key", "print"])

    return prints.mapInArrow(run, "key long, print long")


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints in the single column of ``prints`` within ``max_bits`` (3 at most)."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    left = _keyed(prints, nearest_only=True).toDF("key", "a")
    right = _keyed(prints, nearest_only=False).toDF("key", "b")
    close = (left.a != right.b) & (F.bit_count(left.a.bitwiseXOR(right.b)) <= max_bits)
    pairs = left.join(right, (left.key == right.key) & close)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id_col``, ``fingerprint`` (long) and ``component_id`` for every row of ``df``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    bits lead to, the row's own included.  Null and empty texts have
    fingerprint 0 and link like any other.  Copies of a fingerprint take
    part once, so groups of copies cost nothing.  Rows without an id get
    the id of their component, and repeated rows a row each.  An empty
    table gives an empty result; other columns are ignored.
    """
    marked = materialize(
        df.select(df[id_col].alias("id"), fingerprint_column(df[text_col], words).alias("print"))
    )
    prints = materialize(marked.groupBy("print").agg(F.min("id").alias("first")))
    groups = connected_components(near_pairs(prints.select("print"), max_bits))
    linked = prints.join(groups, prints.print == groups.node, "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(smallest, "component").select("print", "component_id")
    return marked.join(named, "print").select(
        F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all ``documents``: each text's fingerprint in hex and its group."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = near_duplicates(docs)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
