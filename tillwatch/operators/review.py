"""What analysts look at after the monitoring job: corrected invoices and anomaly cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.operators.assembly import Assembly
from tillwatch.operators.models import StoredModel
from tillwatch.operators.sessions import US, merged, summary, totals
from tillwatch.session import materialize


def restated_invoices(
    purchases: DataFrame,
    model: StoredModel,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Invoices that lost late lines, with those lines counted in, judged before and after.

    A dropped purchase belongs to the invoice that was still remembered
    when it came, which its distance in time to that invoice's last
    accepted purchase identifies.  Dropped purchases are totalled before
    they meet the invoices, so a busy number costs no more than others.
    """
    keys = ["invoice_no", "_last_us"]
    assembly = Assembly(purchases, gap_seconds, retention_seconds)
    # Seconds are whole microseconds as a double; rounding gives them back exactly.
    owner = F.col("_us") - F.round(F.col("gap_seconds") * US).cast("long")
    late = materialize(totals(assembly.dropped().withColumn("_last_us", owner), keys))
    invoices = merged(assembly.accepted(), ["invoice_no", "session_no"])
    invoices = invoices.withColumn("_last_us", F.unix_micros("last_updated")).drop("session_no")
    hit = materialize(invoices.join(late.select(*keys, F.col("lines").alias("dropped_lines")), keys))
    whole = summary(merged(hit.drop("dropped_lines").unionByName(late), keys), keys)

    distance = model.nearest_leaf()["distance"]
    old = summary(hit, [*keys, "dropped_lines"]).select(*keys, "dropped_lines", distance.alias("old_distance"))
    judged = whole.withColumn("new_distance", distance).join(old, keys)
    return judged.select(
        "invoice_no", "first_ts", "dropped_lines", "lines", "number_items",
        "avg_unit_price", "min_unit_price", "max_unit_price", "old_distance", "new_distance",
        (F.col("old_distance") > F.lit(model.threshold)).alias("old_anomalous"),
        (F.col("new_distance") > F.lit(model.threshold)).alias("new_anomalous"),
    )


def anomaly_cases(invoices: DataFrame, past: DataFrame, model: StoredModel) -> DataFrame:
    """Invoices above the model's threshold, with the feature that weighs most and the customer's past.

    ``past`` holds ``customer_id`` and ``number_items`` of earlier
    invoices.  ``top_feature`` has the largest squared difference from the
    nearest centre, the first in model order if several do; ``top_share``
    is its part of the distance.
    """
    nearest = model.nearest_leaf()
    flagged = invoices.withColumn("_near", nearest).filter(F.col("_near.distance") > F.lit(model.threshold))
    flagged = flagged.withColumn("_center", model.center(F.col("_near.cluster")))
    # The greatest struct wins: the largest part first, then the earliest feature.
    off = [F.col(name) - F.col("_center")[i] for i, name in enumerate(FEATURES)]
    parts = [
        F.struct((d * d).alias("part"), F.lit(-i).alias("order"), F.lit(name).alias("name"))
        for i, (d, name) in enumerate(zip(off, FEATURES))
    ]
    flagged = flagged.withColumn("_top", F.greatest(*parts))
    history = past.filter("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("past_invoices"), F.max("number_items").alias("past_max_items")
    )
    return flagged.join(history, "customer_id", "left").select(
        "invoice_no", "first_ts", "customer_id", "number_items",
        F.col("_near.distance").alias("distance"),
        F.col("_top.name").alias("top_feature"),
        F.try_divide(F.col("_top.part"), F.col("_near.distance")).alias("top_share"),
        F.coalesce("past_invoices", F.lit(0)).cast("bigint").alias("past_invoices"),
        "past_max_items",
    )
