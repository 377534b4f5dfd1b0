"""Column expressions that clean landed ERP text.

Every helper returns a ``Column`` built from native Spark functions, so the
work stays inside whole-stage code generation and never leaves the JVM.
Landed values arrive as nullable strings with stray spaces, zero-padded keys,
two date layouts with sentinels, and amounts whose minus may trail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted from the source: compact and ISO.
COMPACT_DATE = r"^[0-9]{8}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The "no date" and "open end" sentinels of the source system.
DATE_SENTINELS = ("00000000", "99991231")
# An amount: digits with optional decimals and a leading or trailing minus.
AMOUNT_LEADING_MINUS = r"^-?[0-9]+(\.[0-9]+)?$"
AMOUNT_TRAILING_MINUS = r"^[0-9]+(\.[0-9]+)?-$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only; tabs and inner spaces stay.

    Spark's one-argument ``trim`` strips exactly the ASCII space and takes
    the fast path that a custom trim string would not.
    """
    return F.trim(col_of(c))


def is_blank(c: str | Column) -> Column:
    """True for NULL or for a value that is empty after trimming spaces."""
    return F.coalesce(strip_spaces(c) == F.lit(""), F.lit(True))


def non_blank(c: str | Column) -> Column:
    return ~is_blank(c)


def strip_zeros(c: str | Column) -> Column:
    """Trimmed identifier without leading zeros; an all-zero key becomes ''."""
    return F.ltrim(strip_spaces(c), F.lit("0"))


def digits_only(c: str | Column) -> Column:
    """Keep only the digits (tax IDs, phone numbers); NULL stays NULL."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def merge_name_parts(*parts: str | Column) -> Column:
    """Join trimmed name parts with one space, skipping NULL parts."""
    return strip_spaces(F.concat_ws(" ", *[strip_spaces(p) for p in parts]))


def clean_email(c: str | Column) -> Column:
    return F.lower(strip_spaces(c))


def default_if_blank(c: str | Column, default: str) -> Column:
    """Trimmed value, or ``default`` when blank or NULL."""
    v = strip_spaces(c)
    return F.when(is_blank(v), F.lit(default)).otherwise(v)


def flag_set(c: str | Column, marker: str = "X") -> Column:
    """Single-character source flag: True when the trimmed value is the marker."""
    return strip_spaces(c).eqNullSafe(F.lit(marker))


def parse_date(c: str | Column) -> Column:
    """Parse ``YYYYMMDD`` or ``YYYY-MM-DD`` into a date.

    Sentinels, blanks, NULLs and impossible dates (month 13, 30 February)
    give NULL.  The layout is checked by pattern first, so a short or mixed
    value is never accepted.  A cast reads a date many times faster than a
    format pattern does.
    """
    v = strip_spaces(c)
    iso = (
        F.when(v.isin(*DATE_SENTINELS, "9999-12-31"), F.lit(None).cast("string"))
        .when(v.rlike(COMPACT_DATE), F.concat_ws("-", F.substring(v, 1, 4), F.substring(v, 5, 2), F.substring(v, 7, 2)))
        .when(v.rlike(ISO_DATE), v)
    )
    return iso.try_cast("date")


def is_amount_text(c: str | Column) -> Column:
    v = strip_spaces(c)
    return v.rlike(AMOUNT_LEADING_MINUS) | v.rlike(AMOUNT_TRAILING_MINUS)


def parse_amount(c: str | Column, precision: int = 15, scale: int = 2, blank_as_zero: bool = True) -> Column:
    """Parse an amount with a leading or trailing minus into a decimal.

    Blank and NULL give 0 (or NULL when ``blank_as_zero`` is false); any other
    text that is not a plain number gives NULL.  Extra decimals round half up.
    """
    v = strip_spaces(c)
    signed = F.when(v.contains("-"), F.regexp_replace(v, r"^(.*)-$", "-$1")).otherwise(v)
    number = F.when(is_amount_text(v), signed.try_cast("decimal(38,10)"))
    typed = F.round(number, scale).try_cast(f"decimal({precision},{scale})")
    if blank_as_zero:
        return F.when(is_blank(v), F.lit(0).cast(f"decimal({precision},{scale})")).otherwise(typed)
    return typed
