"""Column expressions that parse exported text into typed values.

All parsing is built from JVM-side expressions (regular expressions and
``try_cast``), so it runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text the export uses for a missing value; read as null in every column.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
]

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Thousands separators, type suffixes and hex are not numbers.
DECIMAL_NUMBER_RE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_RE = r"^[+-]?(?i:inf|infinity)$"

# Wall-clock time: a date, optionally a time with fraction, optionally a zone
# designator that is dropped rather than applied.
WALLCLOCK_RE = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def parse_number(c: Column) -> Column:
    """Text to double: decimals and infinities parse, anything else is null.

    NaN never comes out: the NaN spellings are missing-value tokens.
    """
    return parse_number_text(strip_ws(c))


def parse_number_text(s: Column) -> Column:
    """As :func:`parse_number`, for text already stripped of surrounding white space."""
    return (
        F.when(s.rlike(DECIMAL_NUMBER_RE), s.try_cast("double"))
        .when(
            s.rlike(INFINITY_RE),
            F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
        .otherwise(F.lit(None).cast("double"))
    )


def is_decimal_text(c: Column) -> Column:
    return strip_ws(c).rlike(DECIMAL_NUMBER_RE)


def parse_wallclock(c: Column) -> Column:
    """Text to timestamp_ntz, row by row, keeping the wall-clock time.

    Accepts ``YYYY-MM-DD``, ``YYYY-MM-DDTHH:MM:SS`` and ``YYYY-MM-DD HH:MM:SS``
    with optional fraction and optional ``Z`` / ``+hh:mm`` (dropped).  Impossible
    dates and any other layout give null.
    """
    return parse_wallclock_text(strip_ws(c))


def parse_wallclock_text(s: Column) -> Column:
    """As :func:`parse_wallclock`, for text already stripped of surrounding white space.

    A matching text is cast without its zone designator; a date alone casts to
    midnight.
    """
    # Behind the date, only a designator such as +03:00 holds a sign.
    offset = (F.length(s) >= 16) & F.substring(s, -6, 1).isin("+", "-")
    end = F.length(s) - F.when(s.endswith("Z"), 1).when(offset, 6).otherwise(0)
    return F.when(s.rlike(WALLCLOCK_RE), s.substr(F.lit(1), end).try_cast("timestamp_ntz")).otherwise(
        F.lit(None).cast("timestamp_ntz")
    )


def null_missing_tokens(c: Column) -> Column:
    """Null when the text is one of the missing-value tokens, else unchanged."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)
