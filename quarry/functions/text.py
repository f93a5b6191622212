"""Text expressions: whole-value patterns, zero padding, shapes, normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns for Java regular expressions.  ``\z`` anchors at the
# very end (``$`` would also accept a trailing newline) and ``[0-9]`` admits
# ASCII digits only.
WELL_FORMED_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"  # YYYY-MM with month 01..12
WHOLE_STOREY_RANGE = r"^[0-9]{2} TO [0-9]{2}\z"  # "NN TO NN"; low above high passes


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_whole(c: str | Column, pattern: str) -> Column:
    """True when the value matches ``pattern``; false (never null) for null."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def well_formed_month(c: str | Column) -> Column:
    return matches_whole(c, WELL_FORMED_MONTH)


def zfill(c: str | Column, width: int) -> Column:
    """Left-pad with zeros to at least ``width`` characters, never truncating."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def value_shape(c: str | Column) -> Column:
    """ASCII digits become ``9`` and Unicode letters ``A``; all else is kept."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), r"\p{L}", "A")


def normal_form(c: str | Column) -> Column:
    """Unicode lower case without leading/trailing space, tab, CR or LF."""
    return F.regexp_replace(F.lower(_col(c)), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def spaced_form(c: str | Column) -> Column:
    """Unicode lower case with every run of white space, non-breaking space included, as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), "[ \\t\\r\\n\u00a0]+", " "))
