"""A bounded sample of labelled rows for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.mixing import uniform


def labelled_sample(rows: DataFrame, label: str, per_label: int, seed: int) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, or all where there are fewer.

    Rows are picked by a hash of their ``id``, so the sample does not
    depend on how the table is partitioned.  Rows without a label are left
    out.  ``stands_for`` says how many labelled rows a picked one represents.
    The number of labels must be small: one counter each.
    """
    known = rows.where(F.col(label).isNotNull())
    sizes = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    if not sizes:
        return known.withColumn("stands_for", F.lit(1.0))
    rates = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_label / n))])
    picked = known.withColumn("stands_for", 1 / rates[F.col(label)])
    return picked.where(uniform(F.lit(seed), F.col("id")) * F.col("stands_for") < 1)
