import pytest
from pyspark.sql import functions as F

from tillwatch.functions.hour import invoice_hour, invoice_hour_offset

CASES = [
    # (date text, real hour, fixed-offset hour)
    ("12/1/2010 8:26", 8.0, 8.0),
    ("12/10/2010 14:05", 14.0, 14.0),
    ("2010-12-01 08:26:00", 8.0, 8.0),
    ("1/4/2011 13:00", 13.0, 3.0),
    ("1/4/2011 8:26", 8.0, -1.0),
    ("2010-12-01T08:26", 8.0, -1.0),
    ("12/10/2010", -1.0, -1.0),
    ("", -1.0, -1.0),
    (None, -1.0, -1.0),
    ("bad", -1.0, -1.0),
    ("11/2/2026 99:99", 99.0, 99.0),
    ("x 123:45", -1.0, -1.0),
    ("6:38", -1.0, -1.0),
    ("11/2/2026 6", -1.0, 6.0),
    ("11/2/2026 -6:38", -1.0, -6.0),
    ("11/2/2026 x: 7:38", 7.0, -1.0),
]


@pytest.mark.parametrize("text,real,offset", CASES)
def test_hour_rules(spark, text, real, offset):
    df = spark.createDataFrame([(text,)], "d string")
    row = df.select(invoice_hour(F.col("d")).alias("h"), invoice_hour_offset(F.col("d")).alias("o")).first()
    assert row["h"] == real
    assert row["o"] == offset
