"""Queries for analysts who follow up what the monitoring job published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import features as feat
from tillwatch.operators import models as mdl
from tillwatch.operators import review
from tillwatch.plans import feed
from tillwatch.session import written
from tillwatch.sources import tables


def _model(spark: SparkSession, base: str, name: str = feed.MAIN_KMEANS) -> mdl.StoredModel:
    registry, centers = tables.model_registry(spark, base), tables.cluster_centers(spark, base)
    return mdl.load_models(registry, centers, [name])[name].check()


def restate_late_invoices(spark: SparkSession, base: str) -> DataFrame:
    """Invoices that lost late lines, restated and judged again, written to a corrections table."""
    return written(review.restated_invoices(feed.purchases(spark, base), _model(spark, base)), "corrections")


def anomaly_case_report(spark: SparkSession, base: str) -> DataFrame:
    """Anomalous feed invoices: the feature that makes them so, and what the customer bought before."""
    past = feat.invoice_features(tables.training_lines(spark, base), first=["customer_id"])
    past = past.filter("invoice_no is not null")
    return review.anomaly_cases(feed.invoices(spark, base), past, _model(spark, base))
