"""Invoice features: purchase lines rolled up into one row per invoice number.

The mean price is computed from an exact decimal sum and a count rather
than with a floating-point ``avg``: a floating sum depends on the order in
which partial aggregates meet, so the same invoice could get a different
mean on every run.  A decimal sum is order-independent and is converted to
a double once.  Invoices with a price that the decimal type cannot hold
exactly are averaged as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS, FEATURES
from tillwatch.functions.hour import invoice_hour, invoice_hour_offset


def usable_price(price: Column) -> Column:
    """True for a price that can enter a mean: not null and not NaN."""
    return price.isNotNull() & ~F.isnan(price)


def price_aggregates(price: Column, scale: int = DEFAULTS.price_scale) -> list[Column]:
    """Aggregates shared by every invoice summary; ``mean_price`` reads the first four."""
    good = usable_price(price)
    exact = price.try_cast(f"decimal(18,{scale})")
    return [
        F.sum(F.when(good, exact)).alias("_price_sum"),
        F.sum(F.when(good, price)).alias("_price_plain"),
        F.count(F.when(good & ~exact.cast("double").eqNullSafe(price), F.lit(1))).alias("_price_odd"),
        F.count(F.when(good, F.lit(1))).alias("_price_n"),
        F.min(F.when(good, price)).alias("min_unit_price"),
        F.max(F.when(good, price)).alias("max_unit_price"),
    ]


def mean_price() -> Column:
    """Mean of the summed prices; null when there is nothing to average.

    The decimal sum counts only if the cast to decimal changed none of the
    prices; else the plain sum does, so that no price is rounded or lost.
    """
    total = F.when(F.col("_price_odd") == 0, F.col("_price_sum").cast("double")).otherwise(F.col("_price_plain"))
    return F.try_divide(total, F.col("_price_n").cast("double"))


def with_hour(lines: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Append ``invoice_hour`` parsed from the invoice date by the real-hour rule."""
    return lines.withColumn("invoice_hour", invoice_hour(F.col(date_col)))


def with_offset_hour(lines: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Append ``invoice_hour`` parsed by the fixed-offset rule."""
    return lines.withColumn("invoice_hour", invoice_hour_offset(F.col(date_col)))


def invoice_features(
    lines: DataFrame,
    key: str = "invoice_no",
    order: str = "line_no",
    price_scale: int = DEFAULTS.price_scale,
    hour_rule=invoice_hour,
    first: Sequence[str] = (),
) -> DataFrame:
    """One feature row per exact invoice number (a null number is one group).

    The hour is that of the invoice's first line by ``order``, and so are
    the columns named in ``first``, which follow the features.  Repeated
    purchase lines count each time.  Aggregation is partial (map-side), so
    an invoice number holding a large share of the lines does not load a
    single task.
    """
    price = F.col("unit_price")
    grouped = lines.groupBy(key).agg(
        *price_aggregates(price, price_scale),
        F.sum("quantity").cast("double").alias("number_items"),
        F.min_by(hour_rule(F.col("invoice_date")), F.col(order)).alias("invoice_hour"),
        F.count(F.lit(1)).alias("lines"),
        *[F.min_by(c, order).alias(c) for c in first],
    )
    return grouped.select(
        key,
        mean_price().alias("avg_unit_price"),
        "min_unit_price",
        "max_unit_price",
        "invoice_hour",
        "number_items",
        "lines",
        *first,
    )


def training_filter(features: DataFrame, cancel_prefix: str = DEFAULTS.cancel_prefix) -> DataFrame:
    """Invoices fit for training.

    Not cancelled (case-sensitive prefix), a known hour, positive items and
    positive mean, minimum and maximum price.  The filter runs after the
    aggregation, so one zero-priced line removes its whole invoice.
    """
    return features.filter(
        F.col("invoice_no").isNotNull()
        & ~F.col("invoice_no").startswith(cancel_prefix)
        & (F.col("invoice_hour") >= 0)
        & (F.col("number_items") > 0)
        & (F.col("avg_unit_price") > 0)
        & (F.col("min_unit_price") > 0)
        & (F.col("max_unit_price") > 0)
    )


def training_invoices(lines: DataFrame, price_scale: int = DEFAULTS.price_scale) -> DataFrame:
    """Features of the training invoices: ``invoice_no`` and the five features."""
    return training_filter(invoice_features(lines, price_scale=price_scale)).select("invoice_no", *FEATURES)


def feature_array(cols=FEATURES) -> Column:
    """The five features as an ``array<double>`` in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def feature_vectors(invoices: DataFrame) -> DataFrame:
    """``invoice_no`` and ``features`` (array of five unscaled doubles)."""
    return invoices.select("invoice_no", feature_array().alias("features"))


def invoice_preview(lines: DataFrame, rows: int = 5) -> DataFrame:
    """The first invoices by number, unfiltered, for a quick look at a run."""
    feats = invoice_features(lines).filter(F.col("invoice_no").isNotNull())
    return feats.select("invoice_no", *FEATURES).orderBy("invoice_no").limit(rows)


def _distinct_with_null(col: Column) -> Column:
    """Number of distinct values, a null counting as one more value."""
    return F.count_distinct(col) + F.max(col.isNull().cast("int"))


def invoice_line_conflicts(lines: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer or date."""
    agg = (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            _distinct_with_null(F.col("customer_id")).alias("customers"),
            _distinct_with_null(F.col("invoice_date")).alias("dates"),
            F.min_by("customer_id", "line_no").alias("first_customer_id"),
        )
    )
    return agg.filter((F.col("customers") > 1) | (F.col("dates") > 1)).select(
        "invoice_no",
        F.col("customers").cast("bigint").alias("customers"),
        F.col("dates").cast("bigint").alias("dates"),
        "first_customer_id",
    )


def duplicate_lines(lines: DataFrame, id_col: str = "line_no") -> DataFrame:
    """Sets of purchase lines equal in every column but the line number.

    Grouping treats nulls as equal; the aggregation is partial, so one
    set holding many copies is combined map-side.
    """
    value_cols = [c for c in lines.columns if c != id_col]
    return (
        lines.groupBy(*value_cols)
        .agg(F.min(id_col).alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("first_line_no", "copies")
    )


def hour_rule_differences(lines: DataFrame) -> DataFrame:
    """Invoices whose first-line hour differs between the two hour rules."""
    first = (
        lines.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min_by("invoice_date", "line_no").alias("first_date"))
    )
    both = first.select(
        "invoice_no",
        invoice_hour(F.col("first_date")).alias("invoice_hour"),
        invoice_hour_offset(F.col("first_date")).alias("offset_hour"),
    )
    return both.filter(F.col("invoice_hour") != F.col("offset_hour"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot contribute a usable value, with the first failing reason."""
    reason = (
        F.when(F.col("invoice_no").isNull() | F.col("invoice_no").rlike(r"^\s*$"), F.lit("missing_invoice"))
        .when(~usable_price(F.col("unit_price")), F.lit("missing_price"))
        .when(F.col("quantity").isNull(), F.lit("missing_quantity"))
        .when(invoice_hour(F.col("invoice_date")) == -1.0, F.lit("no_hour"))
    )
    return lines.select("line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())
