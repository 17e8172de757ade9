"""Readers for the stored tables, always with an explicit schema.

Every reader takes the folder holding the tables as an argument; a table
``name`` lives at ``<base>/<name>.parquet``.  Giving the schema up front
skips inference and lets Catalyst prune columns and push filters into the
parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillwatch.session import materialize

TRAINING_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
    ]
)

SWEEP_COSTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("fitted_at", T.TimestampType()),
    ]
)

EMITTED_INVOICES = T.StructType(
    [
        T.StructField("emission_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("last_line_ts", T.TimestampType()),
        T.StructField("emitted_at", T.TimestampType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("distance_rank", T.IntegerType()),
        T.StructField("training_cost", T.DoubleType()),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

CLUSTER_CENTERS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("parent_id", T.IntegerType()),
        T.StructField("leaf_index", T.IntegerType()),
        T.StructField("center", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS = {
    "training_lines": TRAINING_LINES,
    "feed_messages": FEED_MESSAGES,
    "sweep_costs": SWEEP_COSTS,
    "emitted_invoices": EMITTED_INVOICES,
    "model_registry": MODEL_REGISTRY,
    "cluster_centers": CLUSTER_CENTERS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def training_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "training_lines")


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def sweep_costs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sweep_costs")


def emitted_invoices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "emitted_invoices")


def model_registry(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_registry")


def cluster_centers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cluster_centers")


# Columns of the shop's purchase export, in file order:
# InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
PURCHASE_CSV = T.StructType([f for f in TRAINING_LINES.fields if f.name != "line_no"])


def purchase_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Purchase lines from CSV exports, in the layout of ``training_lines``.

    Columns are taken by position with the declared types (the header row,
    if any, is skipped, not used for names), so no pass over the data is
    spent inferring a schema.  Fields may be double-quoted with ``""`` for
    a quote inside; a number that does not parse becomes null, and the
    line is kept so the line checks can report it.  ``line_no`` increases
    in file order within each file (it is not consecutive); it comes from
    the split and row position, so reading never funnels through one task.
    """
    lines = (
        spark.read.schema(PURCHASE_CSV)
        .option("header", header)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return lines.select(F.monotonically_increasing_id().alias("line_no"), *PURCHASE_CSV.fieldNames())


def purchase_files(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines from a folder of CSV exports whose texts may span lines, damaged records included.

    ``file_name`` and ``record_no``, from 1 in each file, say where a line
    stands.  A record with a missing field, one too many, or a number that
    does not parse has its text in ``raw_record`` and no other value; good
    ones have no ``raw_record``.  An empty text is null.  A file is read by
    one task, as only its beginning tells which line breaks end a record.
    """
    schema = T.StructType([*PURCHASE_CSV.fields, T.StructField("raw_record", T.StringType())])
    lines = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("columnNameOfCorruptRecord", "raw_record")
        .csv(folder)
    )
    good = F.col("raw_record").isNull()
    found = materialize(lines.select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("place"),
        *[F.when(good, F.col(c)).alias(c) for c in PURCHASE_CSV.fieldNames()], "raw_record",
    ))
    # Records of a file are numbered one after the other.
    firsts = found.groupBy("file_name").agg(F.min("place").alias("first"))
    return found.join(F.broadcast(firsts), "file_name").select(
        "file_name", (F.col("place") - F.col("first") + 1).alias("record_no"), *PURCHASE_CSV.fieldNames(), "raw_record"
    )
