"""Value parsing and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# 'yyyy-MMM-dd HH:mm' with English month abbreviations in title case.
APPROACH_TIME_PATTERN = r"^[0-9]{4}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
APPROACH_TIME_FORMAT = "yyyy-MMM-dd HH:mm"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def decimal_or_null(text: Column | str) -> Column:
    """The text read as a decimal number, null when it is not one ('' included)."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def approach_time(text: Column | str) -> Column:
    """'2024-Mar-05 13:47' read as a UTC instant; other forms give null."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(APPROACH_TIME_FORMAT + " Z"))
    return F.when(t.rlike(APPROACH_TIME_PATTERN), parsed)


def strict_json(text: Column | str) -> Column:
    """The text as a variant if it is one JSON value and nothing else, otherwise null.

    The parser stops after a first value, so the text is also parsed inside an
    object and inside an array: whatever follows a value breaks one of the two.
    """
    t = F.col(text) if isinstance(text, str) else text
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(listed.isNotNull(), F.variant_get(inside, "$.v", "variant"))


def round_half_even(value: Column | str, scale: int = 0) -> Column:
    """Banker's rounding, as Python's round() does."""
    v = F.col(value) if isinstance(value, str) else value
    return F.bround(v, scale)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def midpoint_diameter(lo: Column | str, hi: Column | str) -> Column:
    """(min + max) / 2 rounded to a whole number, halves to the even neighbour; null if either is."""
    a = F.col(lo) if isinstance(lo, str) else lo
    b = F.col(hi) if isinstance(hi, str) else hi
    return round_half_even((a + b) / F.lit(2.0), 0)
