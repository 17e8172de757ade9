"""Constants of the invoice model; every one is a parameter default elsewhere."""

from __future__ import annotations

from dataclasses import dataclass

# Feature order of every stored and fitted centre.
FEATURES = (
    "avg_unit_price",
    "min_unit_price",
    "max_unit_price",
    "invoice_hour",
    "number_items",
)


@dataclass(frozen=True)
class Defaults:
    # Micro-batch interval of the monitoring stream, seconds.
    batch_seconds: int = 20
    # An invoice closes after more than this many seconds without a line.
    gap_seconds: int = 40
    # A closed invoice is remembered (and late lines dropped) for this long
    # after its last accepted line, seconds.
    retention_seconds: int = 480
    # Sliding cancellation count: window length and slide, seconds.
    window_seconds: int = 8 * 60
    slide_seconds: int = 60
    # Prefix of cancelled invoice numbers (case-sensitive).
    cancel_prefix: str = "C"
    # Candidate numbers of clusters for the training sweep.
    k_min: int = 1
    k_max: int = 20
    # Elbow rule: first k whose next cost ratio exceeds this.
    elbow_ratio: float = 0.7
    # Threshold = the n-th largest training distance.
    threshold_rank: int = 2000
    # Prices are summed as decimals of this scale so that means are exact
    # and independent of partitioning.
    price_scale: int = 4
    # Fixed seed of every clustering fit.
    seed: int = 42
    # Output topics of the monitoring job.
    topic_invalid: str = "invalid_invoices"
    topic_cancellations: str = "cancelations_ma"
    topic_kmeans: str = "anomalies_kmeans"
    topic_bisecting: str = "anomalies_kmeans_bisect"


DEFAULTS = Defaults()
