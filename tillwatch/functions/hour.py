"""Hour of day from the free-text invoice date.

Two rules exist.  The default finds the real hour wherever the date puts
it; the fixed-offset rule reproduces how older models were trained, so
their features can be recomputed exactly.  Both return -1.0, never null,
when no hour can be read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits after the first space or 'T' that are followed by ':'.
HOUR_PATTERN = r"[ T]([0-9]{1,2}):"
# A plain decimal number, as the fixed-offset rule accepts it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def invoice_hour(date: Column) -> Column:
    """Real hour: the digits before the first ':' that follows a space or 'T'."""
    digits = F.regexp_extract(date, HOUR_PATTERN, 1)
    # Most dates have a space and a plain number right before their first ':'; only others need the pattern.
    head = F.substring_index(date, ":", 1)
    last = F.substring_index(head, " ", -1)
    number = last.try_cast("int")
    usual = (
        (F.length(head) < F.length(date)) & (F.length(last) < F.length(head)) & number.between(0, 99) & (number.cast("string") == last)
    )
    return (
        F.when(usual, number.cast("double"))
        .when(date.isNull() | (digits == ""), F.lit(-1.0))
        .otherwise(digits.try_cast("double"))
    )


def invoice_hour_offset(date: Column) -> Column:
    """Fixed-offset hour: text from the 11th character up to the first ':', trimmed."""
    piece = F.trim(F.substring_index(F.substring(date, 11, 1 << 30), ":", 1))
    return (
        F.when(date.isNull() | ~piece.rlike(DECIMAL_PATTERN), F.lit(-1.0))
        .otherwise(piece.try_cast("double"))
    )
