"""Ordering and hashing keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_number(c: str | Column) -> Column:
    """True for a value that is neither null nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def seeded_hash(seed: int | str, *cols: str | Column, sep: str = "|") -> Column:
    """Lowercase hex MD5 of ``'<seed>:' + cols joined by sep``; a seeded order."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    body = parts[0] if len(parts) == 1 else F.concat_ws(sep, *parts)
    return F.md5(F.concat(F.lit(f"{seed}:"), body))
