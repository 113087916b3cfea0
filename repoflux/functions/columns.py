"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with whole or fractional seconds and a Z or +hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Characters trimmed from both ends of texts: space, tab, CR and LF only.
EDGE_WHITESPACE_PATTERN = r"^[ \t\r\n]+|[ \t\r\n]+$"

# The creation window of a search, as in "created:<start>..<end>".
WINDOW_PATTERN = r"created:([0-9T:+\-Z.]+)\.\.([0-9T:+\-Z.]+)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(c: str | Column) -> Column:
    """True when the text is a well-formed ISO-8601 instant that parses."""
    text = col(c)
    return text.rlike(ISO_INSTANT_PATTERN) & text.try_cast("timestamp").isNotNull()


def parse_instant(c: str | Column, name: str) -> Column:
    """Parse ISO-8601 text into a UTC instant.

    NULL and '' give NULL. Any other text that is not an ISO-8601 instant
    stops the job with an error naming the column and the value, whatever
    the session's ANSI setting.
    """
    text = col(c)
    parsed = text.try_cast("timestamp")
    bad = text.isNotNull() & (text != "") & ~is_iso_instant(text)
    return F.when(
        bad,
        F.raise_error(F.concat(F.lit(f"malformed timestamp in {name}: "), text)).cast(
            "timestamp"
        ),
    ).otherwise(F.when(text != "", parsed))


def try_instant(c: str | Column) -> Column:
    """Parse ISO-8601 text into an instant; NULL for NULL, '' or bad text."""
    text = col(c)
    return F.when(is_iso_instant(text), text.try_cast("timestamp"))


def round_half_up(c: str | Column, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is first held as a decimal with 8 places, so that a mean such
    as 1.005 rounds to 1.01 as it does in decimal arithmetic, and summation
    noise in the last bits does not move the result.
    """
    return F.round(col(c).cast("decimal(38,8)"), places).cast("double")


def strip_edges(c: str | Column) -> Column:
    """Remove leading and trailing spaces, tabs, CR and LF; keep other spaces."""
    return F.regexp_replace(col(c), EDGE_WHITESPACE_PATTERN, "")


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is pinned to UTC)."""
    return F.to_date(col(c))


def window_start(query: str | Column) -> Column:
    """Start instant of the created:<start>..<end> qualifier of a search."""
    return F.regexp_extract(col(query), WINDOW_PATTERN, 1).try_cast("timestamp")


def window_end(query: str | Column) -> Column:
    """End instant of the created:<start>..<end> qualifier of a search."""
    return F.regexp_extract(col(query), WINDOW_PATTERN, 2).try_cast("timestamp")
