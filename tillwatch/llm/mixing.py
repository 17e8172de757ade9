"""Mixing sources to target weights by Poisson replication.

A source that should be seen r times on average gives each of its
documents a Poisson(r) number of copies.  The draw depends only on the
seed and the document, so a repeated run gives the same mix, and no task
needs to see more than one document at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.small_side import small_side
from tillwatch.session import materialize

SEED = 17
#: Highest rate drawn at once; a higher one is the sum of several draws, which keeps the table of each source short.
DRAW_RATE = 16.0
#: Most sources whose tables are broadcast, at about 700 bytes each; more are joined by a shuffle.
BROADCAST_SOURCES = 20_000
#: Sources weigh as the square root of their size: large ones lead, small ones are heard.
SIZE_POWER = 0.5


def uniform(*key: Column) -> Column:
    """A number strictly between 0 and 1, fixed by the hash of ``key``."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / float(1 << 53)


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2... up to a tail below 1e-15.

    Terms are kept as logarithms, so that high rates do not underflow.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k.cast("double"))
        total = F.element_at(state["sums"], -1) + F.exp(log)
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(total)).alias("sums"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["sums"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def poisson_draw(steps: Column, u: Column) -> Column:
    """The Poisson number whose cumulative probability first reaches ``u``."""
    return F.size(F.filter(steps, lambda p: p < u))


def copies_of(draws: Column, steps: Column, *key: Column) -> Column:
    """The sum of ``draws`` Poisson numbers, itself one of ``draws`` times the rate, fixed by the hash of ``key``."""
    numbers = F.sequence(F.lit(1), draws)
    return F.aggregate(numbers, F.lit(0), lambda total, i: total + poisson_draw(steps, uniform(*key, i)))


def source_rates(df: DataFrame, source_col: str, weights: DataFrame | None, total: int | None) -> DataFrame:
    """``source``, ``rows`` and ``rate``, the mean number of copies of each of the source's documents."""
    sizes = df.groupBy(df[source_col].alias("source")).agg(F.count("*").alias("rows"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow(F.col("rows").cast("double"), SIZE_POWER))
    else:
        given = weights.select(F.col(weights.columns[0]).alias("name"), F.col(weights.columns[1]).alias("given"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "rows", F.greatest(F.coalesce("given", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight")
        )
    weighed = materialize(weighed)
    sums = weighed.agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows")).first()
    wanted = total if total is not None else sums["rows"] or 0
    share = F.col("weight") / F.lit(sums["weight"] or 1.0)
    return weighed.select("source", "rows", (share * F.lit(float(wanted)) / F.col("rows")).alias("rate"))


def mix_sources(
    df: DataFrame,
    weights: DataFrame | None = None,
    total: int | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``df``, each repeated as its source's weight asks, in a random global order.

    ``weights`` holds a source and its weight per row, each source once;
    a source without one is left out, and a null source is a source of its
    own.  Without ``weights``, sources weigh as the square root of their
    number of documents.  ``total`` is the expected size of the mix, by
    default that of ``df``.  All columns are kept as they are.  Documents
    that share an id are drawn alike; an empty table gives an empty mix.
    """
    rates = source_rates(df, source_col, weights, total)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / DRAW_RATE).cast("int"))
    rates = materialize(
        rates.withColumn("draws", draws).select("source", "draws", poisson_steps(F.col("rate") / draws).alias("steps"))
    )
    row = F.struct(*[df[c].alias(c) for c in df.columns])
    rows = df.select(row.alias("row"), df[source_col].alias("of"), df[id_col].alias("id"))
    drawn = rows.join(small_side(rates, BROADCAST_SOURCES), F.col("of").eqNullSafe(F.col("source"))).select(
        "row", "id", copies_of(F.col("draws"), F.col("steps"), F.lit(seed), F.col("id")).alias("copies")
    )
    copies = drawn.where("copies > 0").select(
        "row", "id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    )
    shuffled = copies.orderBy(F.xxhash64(F.lit(seed + 1), "id", "copy"))
    return shuffled.select([F.col("row")[c].alias(c) for c in df.columns])


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` mixed so that each source weighs as the square root of its size."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
