import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tillwatch.functions.csvline import FIELD_PATTERN, LINE_PATTERN, split_fields
from tillwatch.operators.feed import decode_purchases, distinct_records, feed_rejects
from tillwatch.session import setting

# Message values made up for the test, one per decoding rule.
VALUES = [
    ('1,A,"x, ""y""",6,12/1/2010 8:26,2.55,100,UK', None),
    ("2,A,x,6,12/1/2010 8:26,2.55,,UK", None),
    ("3,A,x, 6 ,12/1/2010 8:26,2.55, ,UK", None),
    ("4,A,x,,12/1/2010 8:26,2.55,100,UK", "bad_quantity"),
    ("5,A,x,6.0,12/1/2010 8:26,2.55,100,UK", "bad_quantity"),
    ("6,A,x,6", "field_count"),
    ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country", "bad_quantity"),
    ("7,A,x,6,12/1/2010 8:26,NaN,100,UK", "bad_price"),
    ("8,A,x,6,12/1/2010 8:26,2.55,100,UK,extra", "field_count"),
    ("", "field_count"),
    (',A,x,6,12/1/2010 8:26,2.55,100,UK', "missing_invoice"),
    ('9,A,"unclosed,6,12/1/2010 8:26,2.55,100,UK', "field_count"),
    ('10,A,x,99999999999,12/1/2010 8:26,2.55,100,UK', "bad_quantity"),
    ('11,A,x,+6,12/1/2010 8:26,-1.5,100,UK', None),
    ('12,A,ab"c,6,12/1/2010 8:26,"1,234.50",100,UK', "bad_price"),
]


def _records(spark):
    rows = [("k", v, "purchases", 0, i, None) for i, (v, _) in enumerate(VALUES)]
    schema = "key string, value string, topic string, partition int, offset long, msg_ts timestamp"
    return spark.createDataFrame(rows, schema)


def test_reasons(spark):
    got = {r["offset"]: r["reason"] for r in feed_rejects(_records(spark)).collect()}
    want = {i: reason for i, (_, reason) in enumerate(VALUES) if reason is not None}
    assert got == want


def test_decoded_fields(spark):
    rows = {r["offset"]: r for r in decode_purchases(_records(spark)).collect()}
    assert set(rows) == {i for i, (_, reason) in enumerate(VALUES) if reason is None}
    assert rows[0]["description"] == 'x, "y"'
    assert rows[0]["quantity"] == 6 and rows[0]["unit_price"] == 2.55 and rows[0]["customer_id"] == "100"
    assert rows[1]["customer_id"] is None
    assert rows[2]["quantity"] == 6 and rows[2]["customer_id"] is None
    assert rows[13]["quantity"] == 6 and rows[13]["unit_price"] == -1.5


def test_very_long_lines(spark):
    # Made up: a quoted description of a million characters, and a line of nothing but separators.
    long = "x, y" * 250_000
    values = [f'1,A,"{long}",6,12/1/2010 8:26,2.55,100,UK', "," * 200_000, '"' * 199_999, "7" * 500_000]
    schema = "key string, value string, topic string, partition int, offset long, msg_ts timestamp"
    records = spark.createDataFrame([("k", v, "purchases", 0, i, None) for i, v in enumerate(values)], schema)
    assert [r["description"] == long for r in decode_purchases(records).collect()] == [True]
    assert [r["reason"] for r in feed_rejects(records).orderBy("offset").collect()] == ["field_count"] * 3


def test_lines_without_quotes_are_split_as_the_pattern_says(spark):
    # Made up: empty fields at either end, spaces, line breaks.
    values = ["", ",", " , a ,,", "a,b\n", "\n,x", "a", ",,,,,,,", " ", 'a,"b,c",d', 'a,"b', None]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    pattern = F.when(F.col("value").rlike(LINE_PATTERN), F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(FIELD_PATTERN), 1))
    assert [r[0] == r[1] for r in lines.select(split_fields(F.col("value")), pattern).collect()] == [True] * len(values)


RECORD = "key string, value string, topic string, partition int, offset long, msg_ts timestamp"
START = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)


def test_copies_of_a_record_are_one_record(spark):
    # Records made up for the test: copies, an offset used twice, and missing values.
    once = [
        ("1", "a", "purchases", 0, 1, START),
        ("1", "b", "purchases", 0, 1, START),
        ("1", "a", "purchases", 1, 1, START),
        ("1", "a", "purchases", 0, 2, START),
        ("1", "a", "purchases", 0, 1, START + dt.timedelta(seconds=1)),
        (None, "a", "purchases", 0, 1, START),
        ("1", None, "purchases", 0, 1, START),
        ("1", "a", "purchases", None, None, None),
    ]
    others = [("1", "a", "returns", 0, 1, START), ("1", "a", None, 0, 1, START)]
    messages = spark.createDataFrame(once * 3 + others, RECORD).repartition(5)
    got = distinct_records(messages)
    assert got.columns == messages.columns
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, spark.createDataFrame(once, RECORD).collect()))
    assert distinct_records(messages.limit(0)).count() == 0


def test_lines_of_an_invoice_meet_when_copies_do(spark):
    """Else totals per invoice and time slice would have a row for nearly every line."""
    rows = [(str(i % 20), f"{i % 20},{i}", "purchases", i % 3, i, START + dt.timedelta(seconds=i % 40)) for i in range(400)]
    later = [(k, v, t, p, o + 400, at + dt.timedelta(hours=h)) for h in range(1, 20) for k, v, t, p, o, at in rows if k == "7"]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = distinct_records(spark.createDataFrame(rows + later, RECORD))
        places = found.select("key", F.date_trunc("hour", "msg_ts").alias("hour"), F.spark_partition_id().alias("place")).distinct()
        places = places.collect()
    assert len(places) == 20 + 19
    assert len({r["place"] for r in places if r["key"] == "7"}) > 1, "a busy key is spread"
