"""Invoice assembly: purchases become invoices that close after a silence.

Per invoice number, in ``(event_ts, partition, offset)`` order, the first
purchase opens an invoice.  A later purchase at most ``gap`` seconds after
the invoice's last accepted one joins it; one more than ``gap`` and at most
``retention`` seconds after it is dropped (the closed invoice is still
remembered); one more than ``retention`` seconds after it opens a new
invoice.

The rule is sequential, but accepted lines of one invoice are consecutive
purchases with gaps of at most ``gap``.  So an invoice is the tail of one
*session* (see ``sessions``), its last accepted time is that session's end,
and the next invoice opens at the first purchase later than that end plus
``retention``.  The walk has to visit sessions, not purchases, in order of
time.  A number has at most (time span / gap) of them, whatever its volume,
and the walk remembers one moment.

The walk's verdict per session (reached or not, and the cut-off time
``tau`` up to which its purchases are dropped) is joined to totals per
number and time slice, which are small however busy the number is.  Only
slices that ``tau`` cuts in two are read again purchase by purchase.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import DEFAULTS
from tillwatch.operators.sessions import (
    MERGE, US, merged, number_sessions, slice_start, slice_totals, summary, summed_columns, totals,
)
from tillwatch.session import materialize, small_or_shuffled

# The walk runs in Python workers; ship its code with the task so
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERDICT = {"invoice_no": pa.string(), "session_no": pa.int64(), "reached": pa.bool_(), "tau_us": pa.int64(), "ref_us": pa.int64()}


def walk_sessions(sessions: Iterable[tuple[str, int, int, int]], retention_us: int) -> Iterator[tuple]:
    """Which sessions (number, session, first and last time, in order) an invoice opens in.

    Gives per session: number, session, ``reached`` (an invoice opens in
    it), ``tau_us`` (purchases up to then are dropped; None if the first
    one opens the invoice) and ``ref_us`` (the last accepted time that
    dropped purchases are measured from).
    """
    current = last_us = None
    for number, session, start_us, end_us in sessions:
        if number != current:
            current, last_us = number, None
        until = None if last_us is None else last_us + retention_us
        reached = until is None or end_us > until
        late = until is not None and start_us <= until
        yield number, session, reached, until if reached and late else None, last_us if late else None
        if reached:
            last_us = end_us


def _verdicts(bounds: DataFrame, retention_seconds: int) -> DataFrame:
    """``walk_sessions`` over every session of ``bounds`` (its first and last time)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        walked = walk_sessions(rows, retention_seconds * US)
        while some := list(islice(walked, 10_000)):
            columns = [pa.array(c, kind) for c, kind in zip(zip(*some, strict=True), VERDICT.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, list(VERDICT))

    ordered = bounds.repartition("invoice_no").sortWithinPartitions("invoice_no", "session_no")
    schema = "invoice_no string, session_no long, reached boolean, tau_us long, ref_us long"
    return ordered.select("invoice_no", "session_no", "start_us", "end_us").mapInArrow(run, schema)


#: Most time slices that are named in a filter, which is applied before records are decoded.
MOST_TIMES = 10_000


class Assembly:
    """Which purchases belong to an invoice, decided once per number and time slice."""

    def __init__(
        self,
        purchases: DataFrame,
        gap_seconds: int = DEFAULTS.gap_seconds,
        retention_seconds: int = DEFAULTS.retention_seconds,
        batch_seconds: int | None = None,
    ):
        """With ``batch_seconds`` no slice reaches over the border of such a batch."""
        slice_us = (batch_seconds or gap_seconds) * US
        slice_us //= next(n for n in range(1, slice_us + 1) if slice_us % n == 0 and slice_us // n <= gap_seconds * US)
        self.slice_us = slice_us
        self.rows = summed_columns(purchases, slice_us)
        slices = materialize(number_sessions(slice_totals(self.rows), gap_seconds))
        bounds = slices.groupBy("invoice_no", "session_no").agg(
            F.min("_first_us").alias("start_us"), F.max("_last_us").alias("end_us")
        )
        self.slices = materialize(slices.join(_verdicts(bounds, retention_seconds), ["invoice_no", "session_no"]))

    def _purchases_in(self, slices: DataFrame) -> DataFrame:
        """The purchases of a few slices; others are passed over by their time alone."""
        slices = small_or_shuffled(slices)
        times = [str(r[0]) for r in slices.select("_part").distinct().limit(MOST_TIMES + 1).collect()]
        rows = self.rows
        if 0 < len(times) <= MOST_TIMES:
            start = f"unix_micros(event_ts) - pmod(unix_micros(event_ts), {self.slice_us})"
            rows = rows.filter(f"{start} in ({', '.join(times)})")
        return rows.join(slices, ["invoice_no", "_part"])

    def accepted(self) -> DataFrame:
        """Mergeable totals of the accepted purchases, per invoice (``invoice_no``, ``session_no``) and slice (``_part``)."""
        keys = ["invoice_no", "session_no", "_part"]
        reached = self.slices.filter("reached")
        whole = reached.filter("tau_us is null or _first_us > tau_us").select(*keys, *MERGE)
        cut = reached.filter("_first_us <= tau_us and _last_us > tau_us").select(*keys, "tau_us")
        late_part = self._purchases_in(cut).filter("_us > tau_us")
        return whole.unionByName(totals(late_part, keys))

    def dropped(self) -> DataFrame:
        """The purchases that belong to no invoice, with ``gap_seconds`` since the last accepted one of their number."""
        lost = self.slices.filter("not reached or _first_us <= tau_us")
        lost = lost.select("invoice_no", "_part", "ref_us", F.when(F.col("reached"), F.col("tau_us")).alias("until_us"))
        found = self._purchases_in(lost).filter("until_us is null or _us <= until_us")
        return found.withColumn("gap_seconds", (F.col("_us") - F.col("ref_us")) / F.lit(float(US)))


INVOICE_COLUMNS = [
    "invoice_no",
    "first_ts",
    "last_updated",
    "lines",
    "number_items",
    "avg_unit_price",
    "min_unit_price",
    "max_unit_price",
    "invoice_hour",
    "customer_id",
]


def assemble_invoices(
    purchases: DataFrame,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Every invoice (closed or still open) with its totals over accepted purchases."""
    keys = ["invoice_no", "session_no"]
    parts = Assembly(purchases, gap_seconds, retention_seconds).accepted()
    return summary(merged(parts, keys), keys).select(*INVOICE_COLUMNS)


def late_lines_dropped(
    purchases: DataFrame,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Purchases dropped because their invoice had closed but was still remembered."""
    dropped = Assembly(purchases, gap_seconds, retention_seconds).dropped()
    return dropped.select("partition", "offset", "invoice_no", "event_ts", "gap_seconds")


def reopened_invoices(
    purchases: DataFrame,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Invoice numbers that open two or more invoices, with when the second opened."""
    inv = assemble_invoices(purchases, gap_seconds, retention_seconds)
    w = Window.partitionBy("invoice_no").orderBy("first_ts")
    ranked = inv.select("invoice_no", "first_ts", F.row_number().over(w).alias("_n"))
    return ranked.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.min(F.when(F.col("_n") == 2, F.col("first_ts"))).alias("first_reopen_ts"),
    ).filter(F.col("invoices") >= 2)


def _accepted_by_batch(purchases: DataFrame, batch_seconds: int, gap_seconds: int, retention_seconds: int) -> DataFrame:
    """Totals of the accepted purchases per invoice and batch, ``_part`` being the start of the batch."""
    parts = Assembly(purchases, gap_seconds, retention_seconds, batch_seconds).accepted()
    parts = parts.withColumn("_part", slice_start(F.col("_part"), batch_seconds * US))
    # There are few parts per batch, so they go where a window over the invoice needs them, and are merged there.
    parts = parts.repartition("invoice_no", "session_no")
    return merged(parts, ["invoice_no", "session_no", "_part"])


def invoice_init(
    purchases: DataFrame,
    batch_seconds: int = DEFAULTS.batch_seconds,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Each invoice as first recorded: totals over its accepted purchases in its first batch.

    Batches are epoch-aligned intervals of ``batch_seconds`` of event time.
    """
    keys = ["invoice_no", "session_no"]
    parts = _accepted_by_batch(purchases, batch_seconds, gap_seconds, retention_seconds)
    # An invoice has at most one row per batch here, so the window stays small.
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("_part"))
    s = summary(parts.withColumn("_n", order).filter("_n = 1"), keys)
    return s.select(
        "invoice_no",
        "first_ts",
        "lines",
        "number_items",
        "avg_unit_price",
        "min_unit_price",
        "max_unit_price",
        "invoice_hour",
        "customer_id",
        "last_updated",
    )


def running_invoice_state(
    purchases: DataFrame,
    batch_seconds: int = DEFAULTS.batch_seconds,
    gap_seconds: int = DEFAULTS.gap_seconds,
    retention_seconds: int = DEFAULTS.retention_seconds,
) -> DataFrame:
    """Cumulative invoice totals after every batch in which the invoice gained lines.

    Totals are first reduced per invoice and batch (a partial aggregation),
    then accumulated over the invoice's batches; an invoice has at most one
    row per batch, so the running window stays small.
    """
    keys = ["invoice_no", "session_no"]
    parts = _accepted_by_batch(purchases, batch_seconds, gap_seconds, retention_seconds)
    w = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    running = parts.select(*keys, "_part", *[how(c).over(w).alias(c) for c, how in MERGE.items()])
    return summary(running, [*keys, "_part"]).select(
        "invoice_no",
        "first_ts",
        F.timestamp_micros(F.col("_part") + F.lit(batch_seconds * US)).alias("batch_end"),
        "lines",
        "number_items",
        "avg_unit_price",
        "min_unit_price",
        "max_unit_price",
        "last_updated",
    )


def completed_by(invoices: DataFrame, as_of, gap_seconds: int = DEFAULTS.gap_seconds) -> DataFrame:
    """Invoices closed by ``as_of``: last accepted purchase more than ``gap`` seconds earlier."""
    closes = F.col("last_updated") + F.make_dt_interval(secs=F.lit(gap_seconds))
    return invoices.filter(closes < F.lit(as_of))
