"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents its predecessor kept and the
folder of tables, and returns documents with the same columns.  Between
stages the documents are written as Parquet and read again, so a lost
executor costs one stage at most.  ``doc_id`` identifies a document;
documents without one are judged but never removed as somebody's copy.
Rows that repeat both id and text are one document and share one decision.
Null and empty texts have no language and go in the first stage; an empty
table stays empty.  Columns of any other name are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.decontamination import contamination
from tillwatch.llm.exact_dedup import duplicate_groups
from tillwatch.llm.language_id import UNKNOWN, fit_languages, language_column
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.simhash import near_duplicates
from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize, run_folder


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` except those whose id is in ``removed``."""
    return docs.join(small_side(materialize(removed.select("doc_id"))), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter; label the unlabelled ones with the language found.

    Where no text is labelled there is no language to find, and ``lang`` stays empty.
    """
    network = fit_languages(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The document travels as one value, so that none of its columns can clash with the language found.
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    found = docs.select(doc, language_column(docs["text"], network)["lang"].alias("language")).where(F.col("language") != UNKNOWN)
    lang = F.coalesce(F.col("doc")["lang"], F.col("language")).alias("lang")
    return found.select([lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    return _without(docs, duplicate_groups(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, items).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their size, in random order."""
    return mix_sources(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the files of each stage stay in the shared work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
