"""Decoding one CSV purchase line held in a message value, as column expressions.

The line layout is ``InvoiceNo,StockCode,Description,Quantity,InvoiceDate,
UnitPrice,CustomerID,Country``.  Fields are separated by commas; a field
may be double-quoted, with ``""`` standing for one quote inside; spaces
around fields are dropped; a quote inside an unquoted field is plain text.
A line whose quotes do not close, or that does not have exactly eight
fields, is not a purchase.

Everything here is built from Spark's regular-expression functions, so
decoding stays inside generated JVM code and never round-trips to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: optional spaces, then a quoted field (doubled quotes inside) or
# an unquoted one that does not start with a quote, or nothing.  Repeats are
# possessive: Java's matcher then loops where it would recurse, so neither a
# long field nor a long line can overflow its stack.
_FIELD = r'[ ]*+(?:"[^"]*+(?:""[^"]*+)*+"[ ]*+|[^," ][^,]*+|)'
# A whole well-formed line: fields separated by commas.
LINE_PATTERN = rf"^{_FIELD}(?:,{_FIELD})*+$"
# Each field of a well-formed line, in order, matched on the line with a
# comma put in front: every match then consumes its own separator, so an
# empty first field cannot be skipped as an empty match.
FIELD_PATTERN = rf",({_FIELD})"
# Field 3: an integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Field 5: a plain decimal number with an optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Reject reasons, in the order they are checked.
REASONS = ("field_count", "missing_invoice", "bad_quantity", "bad_price")

FIELD_NAMES = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def split_fields(value: Column) -> Column:
    """The raw fields of a well-formed line (null when the line is malformed).

    Most lines have no quote; they are well-formed, and every comma ends a field.
    """
    quoted = F.when(
        value.rlike(LINE_PATTERN), F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(FIELD_PATTERN), 1)
    )
    return F.when(value.contains('"'), quoted).otherwise(F.split(value, ","))


def unquote(raw: Column) -> Column:
    """Field text: outer spaces dropped, quotes removed, ``""`` -> ``"``; empty -> null."""
    text = F.trim(raw)
    inner = F.replace(F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
    value = F.when(text.startswith('"'), inner).otherwise(text)
    return F.when(value != "", value)


def decoded_fields(value: Column) -> list[Column]:
    """Eight text fields of the line, each null when empty."""
    parts = split_fields(value)
    return [unquote(F.get(parts, i)) for i in range(len(FIELD_NAMES))]


def reject_reason(value: Column) -> Column:
    """The first reason the line is not a purchase, or null for a valid line.

    Checked in order: ``field_count`` (malformed or not eight fields, blank
    value included), ``missing_invoice``, ``bad_quantity`` (not an integer
    in int range), ``bad_price`` (not a finite decimal number).
    """
    parts = split_fields(value)
    return reason_from_fields(F.size(parts), [unquote(F.get(parts, i)) for i in range(len(FIELD_NAMES))])


def reason_from_fields(size: Column, fields: list[Column]) -> Column:
    """``reject_reason`` for a line already split: ``size`` fields (-1 or null when
    malformed) and the unquoted ``fields``."""
    quantity, price = fields[3], fields[5]
    good_quantity = quantity.rlike(INTEGER_PATTERN) & quantity.try_cast("int").isNotNull()
    price_value = price.try_cast("double")
    good_price = price.rlike(DECIMAL_PATTERN) & price_value.isNotNull() & ~F.isnan(price_value) & (
        F.abs(price_value) < F.lit(float("inf"))
    )
    return (
        F.when(F.coalesce(size, F.lit(-1)) != len(FIELD_NAMES), F.lit("field_count"))
        .when(fields[0].isNull(), F.lit("missing_invoice"))
        .when(~F.coalesce(good_quantity, F.lit(False)), F.lit("bad_quantity"))
        .when(~F.coalesce(good_price, F.lit(False)), F.lit("bad_price"))
    )
