import datetime as dt

from tillwatch.operators import features as feat
from tillwatch.operators import monitoring as mon

SCHEMA = (
    "line_no long, invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date string, unit_price double, customer_id string, country string"
)

# Invoices made up for the test: (number, [(quantity, price)], customer, date).
INVOICES = [
    ("1", [(2, 3.0), (4, 5.0)], "c", "12/1/2010 8:26"),
    ("2", [(1, 2.0)], None, "12/1/2010 8:26"),
    ("3", [(1, 0.0), (1, 4.0)], "c", "12/1/2010 8:26"),
    ("4", [(1, 2.0)], "c", None),
    ("5", [(2, 1.0), (-2, 1.0)], "c", "12/1/2010 8:26"),
    ("C6", [(-1, 2.0)], "c", "12/1/2010 8:26"),
    ("C7", [(1, 2.0)], "c", "12/1/2010 8:26"),
    ("c8", [(1, 2.0)], "c", "12/1/2010 8:26"),
]
TRAINS = {"1", "2", "c8"}
INVALID = {"2", "4", "5", "C6"}
INVALID_STRICT = {"2", "3", "4", "5", "C6"}


def _lines(spark):
    rows, n = [], 0
    for no, lines, cust, date in INVOICES:
        for q, p in lines:
            n += 1
            rows.append((n, no, "A", "x", q, date, p, cust, "UK"))
    return spark.createDataFrame(rows, SCHEMA)


def test_training_filter(spark):
    got = {r["invoice_no"] for r in feat.training_invoices(_lines(spark)).collect()}
    assert got == TRAINS


def test_invalid_rules(spark):
    lines = _lines(spark)
    cust = lines.groupBy("invoice_no").agg(feat.F.min_by("customer_id", "line_no").alias("customer_id"))
    inv = feat.invoice_features(lines).join(cust, "invoice_no").withColumn(
        "last_updated", feat.F.lit(dt.datetime(2026, 1, 1))
    )
    assert {r["invoice_no"] for r in mon.invalid_invoices(inv).collect()} == INVALID
    assert {r["invoice_no"] for r in mon.invalid_invoices(inv, strict=True).collect()} == INVALID_STRICT


def test_mean_is_exact_and_unweighted(spark):
    row = feat.invoice_features(_lines(spark)).filter("invoice_no = '1'").first()
    assert row["avg_unit_price"] == 4.0
    assert row["number_items"] == 6.0 and row["lines"] == 2
