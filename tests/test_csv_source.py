"""Reading purchase lines from CSV exports."""

import os

from pyspark.sql import functions as F

from tillwatch.sources import tables

COLS = tables.PURCHASE_CSV.fieldNames()


def test_round_trip_of_training_lines(spark, data_dir, tmp_path):
    lines = tables.training_lines(spark, os.path.join(data_dir, "sf0.001"))
    out = str(tmp_path / "export")
    (
        lines.orderBy("line_no")
        .select(*COLS)
        .coalesce(1)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    back = tables.purchase_csv(spark, out)
    assert back.columns == ["line_no", *COLS]
    want = [tuple(r) for r in lines.orderBy("line_no").select(*COLS).collect()]
    got = [tuple(r) for r in back.orderBy("line_no").select(*COLS).collect()]
    # Written from one ordered partition, so file order is line order.
    assert got == want


def test_quoted_and_odd_lines(spark, tmp_path):
    # Made-up export lines: quoted commas and quotes, an empty customer, a bad quantity.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '536365,85123A,"WHITE HANGING HEART, T-LIGHT HOLDER",6,12/1/2010 8:26,2.55,17850,United Kingdom\n'
        '536366,22633,"HAND WARMER ""UNION JACK""",6,12/1/2010 8:28,1.85,,United Kingdom\n'
        "C536379,D,Discount,-1,12/1/2010 9:41,27.5,14527,United Kingdom\n"
        "536380,22961,JAM JAR,six,12/1/2010 9:45,0.85,17809,France\n"
    )
    path = tmp_path / "lines.csv"
    path.write_text(text)
    rows = tables.purchase_csv(spark, str(path)).orderBy("line_no").collect()
    assert [r["invoice_no"] for r in rows] == ["536365", "536366", "C536379", "536380"]
    assert rows[0]["description"] == "WHITE HANGING HEART, T-LIGHT HOLDER"
    assert rows[1]["description"] == 'HAND WARMER "UNION JACK"'
    assert rows[1]["customer_id"] is None
    assert rows[2]["quantity"] == -1 and rows[2]["unit_price"] == 27.5
    assert rows[3]["quantity"] is None and rows[3]["country"] == "France"
    assert tables.purchase_csv(spark, str(path)).filter(F.col("line_no").isNull()).count() == 0
