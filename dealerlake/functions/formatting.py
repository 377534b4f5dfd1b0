"""Gold text format shared by every partner feed.

Each feed column is non-NULL text: dates as ``dd-MM-yyyy HH:mm:ss`` (midnight
for a date), decimals with exactly two places and a leading minus, booleans
as ``true``/``false``, and any NULL left over as ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, NumericType, TimestampType

from dealerlake.functions.cleaning import col_of

GOLD_DATETIME = "dd-MM-yyyy HH:mm:ss"


def format_datetime(c: str | Column) -> Column:
    """Render a date or timestamp; a date gets 00:00:00."""
    return F.coalesce(F.date_format(col_of(c), GOLD_DATETIME), F.lit(""))


def format_amount(c: str | Column) -> Column:
    """Two decimals, half-up rounding, leading minus, no separators."""
    return F.coalesce(F.round(col_of(c), 2).cast("decimal(38,2)").cast("string"), F.lit(""))


def format_flag(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def text(c: str | Column) -> Column:
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def unit_value(total: str | Column, qty: str | Column) -> Column:
    """Line total (2 decimals) divided by quantity (3 decimals), rounded half up
    to two places; NULL when the quantity is 0 or NULL.

    Computed exactly in integer cents, ``round(100 * t / q)`` as
    ``floor((2|T|*1000 + |Q|) / (2|Q|))`` with ``T = 100t`` and ``Q = 1000q``,
    so no intermediate rounding can move a value across a half-cent.  Totals
    of up to 15 digits and quantities of up to 13 fit 64-bit integers.
    """
    t, q = col_of(total), col_of(qty)
    cents, thousandths = (t * 100).cast("long"), (q * 1000).cast("long")
    whole = F.call_function("div", F.abs(cents) * 2000 + F.abs(thousandths), F.abs(thousandths) * 2)
    signed = F.when((cents < 0) != (thousandths < 0), -whole).otherwise(whole)
    return F.when(q.isNull() | (q == 0), F.lit(None)).otherwise((signed.cast("decimal(20,0)") / 100).cast("decimal(38,2)"))


def composite_id(*parts: str | Column) -> Column:
    """``a_b_c`` with NULL parts as ''; ``concat_ws`` alone would drop them."""
    return F.concat_ws("_", *[F.coalesce(col_of(p).cast("string"), F.lit("")) for p in parts])


def to_gold_text(df: DataFrame) -> DataFrame:
    """Render every column of ``df`` in the Gold text format, in one projection."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, (DateType, TimestampType)):
            out = format_datetime(c)
        elif isinstance(t, DecimalType) or (isinstance(t, NumericType) and not isinstance(t, BooleanType)):
            out = format_amount(c)
        elif isinstance(t, BooleanType):
            out = format_flag(c)
        else:
            out = text(c)
        cols.append(out.alias(field.name))
    return df.select(*cols)


def null_to_empty(df: DataFrame) -> DataFrame:
    """Cast every column to text and replace NULL with ''."""
    return df.select(*[text(F.col(f.name)).alias(f.name) for f in df.schema.fields])
