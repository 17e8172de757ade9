"""Wording of published messages, and reports for analysts, on cases worked out by hand."""

import datetime as dt

from tillwatch.config import FEATURES
from tillwatch.operators import monitoring, review
from tillwatch.operators.models import Node, StoredModel

START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
MODEL = StoredModel("one", "kmeans", 1, 10.0, 1, [Node(0, None, 0, (2.0, 1.0, 3.0, 8.0, 4.0))])
INVOICES = "invoice_no string, customer_id string, first_ts timestamp, last_updated timestamp, lines long, " + ", ".join(
    f"{f} double" for f in FEATURES
)


def invoices(spark, *rows):
    """Made-up invoices: number, customer and the five features in model order."""
    last = START + dt.timedelta(milliseconds=123)
    return spark.createDataFrame([(number, customer, START, last, 3, *f) for number, customer, *f in rows], INVOICES)


def test_invalid_invoice_message(spark):
    rows = invoices(spark, ("17", None, 2.5, 0.0005, 12_000_000.0, -1.0, 0.0), ("18", "7", 2.0, 1.0, 3.0, 8.0, 4.0))
    got = monitoring.invalid_invoice_messages(monitoring.invalid_invoices(rows)).collect()
    text = "Invoice(17,2.5,5.0E-4,1.2E7,-1.0,0.0,1793577600123,3,null,1)"
    assert [tuple(r) for r in got] == [("invalid_invoices", "17", text)]


def test_anomaly_message(spark):
    # Squared distances 36, 10 (just the threshold, no anomaly) and 16,000,000.
    rows = invoices(spark, ("1", "7", 2.0, 1.0, 3.0, 8.0, 10.0), ("2", "7", 2.0, 1.0, 3.0, 11.0, 5.0), ("C3", None, 2.0, 1.0, 3.0, 8.0, 4004.0))
    got = monitoring.anomalies(rows, MODEL, "odd ones").select("topic", "key", "value").collect()
    assert sorted(map(tuple, got)) == [
        ("odd ones", "1", "Factura 1 con distancia 36.0"), ("odd ones", "C3", "Factura C3 con distancia 1.6E7"),
    ]


def test_cancellation_message(spark):
    counts = spark.createDataFrame([(START, 0), (START, 12)], "window_end timestamp, cancelled long")
    got = monitoring.cancellation_messages(counts).select("key", "value").collect()
    assert sorted(map(tuple, got)) == [("0", "Facturas canceladas en 8 minutos: 0"), ("12", "Facturas canceladas en 8 minutos: 12")]


def test_restated_invoice(spark, capsys):
    # Two lines in time, one 70 s after them that is dropped, and one that opens a new invoice.
    lines = [("1", 0, 1.0), ("1", 30, 3.0), ("1", 100, 8.0), ("1", 700, 1.0), ("2", 5, 1.0)]
    rows = [(no, 0, i, START + dt.timedelta(seconds=s), 2, price, "11/2/2026 8:00", "7") for i, (no, s, price) in enumerate(lines)]
    purchases = spark.createDataFrame(rows, """invoice_no string, partition int, offset long, event_ts timestamp,
        quantity int, unit_price double, invoice_date string, customer_id string""")
    restated = review.restated_invoices(purchases, MODEL)
    (got,) = restated.collect()
    # Before: exactly the centre.  After: mean 4 instead of 2, largest price 8 instead of 3, 6 items instead of 4.
    assert tuple(got)[0] == "1" and tuple(got)[2:] == (1, 3, 6.0, 4.0, 1.0, 8.0, 0.0, 33.0, False, True)
    restated.explain()
    assert "invoice_date" not in capsys.readouterr().out, "late lines are looked up once, not by each step that needs their totals"


def test_anomaly_cases(spark):
    flagged = invoices(
        spark, ("1", "7", 2.0, 1.0, 3.0, 8.0, 10.0), ("2", "8", 5.0, 1.0, 6.0, 8.0, 4.0), ("3", None, 2.0, 1.0, 9.0, 8.0, 6.0),
        ("4", "7", 2.0, 1.0, 3.0, 8.0, 4.0),
    )
    past = spark.createDataFrame([("7", 5.0), ("7", 90.0), (None, 3.0)], "customer_id string, number_items double")
    got = {r["invoice_no"]: tuple(r)[4:] for r in review.anomaly_cases(flagged, past, MODEL).collect()}
    assert got == {
        "1": (36.0, "number_items", 1.0, 2, 90.0),
        # Mean and largest price are equally far off; the first counts.
        "2": (18.0, "avg_unit_price", 0.5, 0, None),
        "3": (40.0, "max_unit_price", 0.9, 0, None),
    }
