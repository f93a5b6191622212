"""Small relational building blocks used by the curation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_scope(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Rows with ``lo <= column <= hi`` by text comparison; others (and nulls) are dropped."""
    return df.where(F.col(column).between(lo, hi))


def drop_nulls_except(df: DataFrame, exempt: list[str]) -> DataFrame:
    """Rows with a value in every column not in ``exempt``; NaN and '' count as values."""
    cond = F.lit(True)
    for c in df.columns:
        if c not in exempt:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)
