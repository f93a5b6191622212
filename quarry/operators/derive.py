"""Derived columns: lease text, rounded group means, pseudonymisation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import usable_number


def lease_text_reference(start: str | Column, as_of: dt.date, term: int = 99) -> Column:
    """``'<a> years, <b> months'`` with a = start + term - (Y + 1), b = 11 - M.

    This is the published formula: it assumes the lease began on 1 January
    and counts months as ``11 - M``, so December yields ``-1 months``.
    Null start gives null.
    """
    start = F.col(start) if isinstance(start, str) else start
    years = start + F.lit(term - (as_of.year + 1))
    months = F.lit(11 - as_of.month)
    return F.concat(years.cast("string"), F.lit(" years, "), months.cast("string"), F.lit(" months"))


def lease_text_calendar(start: str | Column, as_of: dt.date, term: int = 99) -> Column:
    """Calendar-correct remaining lease from 1 January of ``start``.

    t = (start + term - Y) * 12 - M + (1 if the day is the 1st), floored at 0,
    shown as ``'<t div 12> years, <t mod 12> months'``.
    """
    start = F.col(start) if isinstance(start, str) else start
    first_day = 1 if as_of.day == 1 else 0
    # greatest() skips nulls, so a null start is kept null explicitly.
    t = F.when(
        start.isNotNull(),
        F.greatest((start + F.lit(term - as_of.year)) * 12 - F.lit(as_of.month) + F.lit(first_day), F.lit(0)),
    )
    return F.concat(
        F.floor(t / 12).cast("bigint").cast("string"), F.lit(" years, "),
        F.pmod(t, F.lit(12)).cast("string"), F.lit(" months"),
    )


def group_mean(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per key: row count ``n`` and the mean of usable values rounded half-even.

    Null keys group together.  Means of whole-unit amounts are exact in
    double precision (the sum of integers below 2^53 is exact), so the
    rounding is stable regardless of summation order.
    """
    usable = F.when(usable_number(value), F.col(value))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.bround(F.avg(usable), 0).cast("bigint").alias(name),
    )


def attach_group_mean(df: DataFrame, keys: list[str], value: str, name: str, few_groups: bool = False) -> DataFrame:
    """Attach each row's group mean (see :func:`group_mean`), joining null-safe.

    With ``few_groups`` the means go to the rows, which then stay where they are.
    """
    means = group_mean(df, keys, value, name).drop("n")
    means = means.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    if few_groups:
        means = F.broadcast(means)
    cond = [df[k].eqNullSafe(means[f"_g_{k}"]) for k in keys]
    return df.join(means, cond, "left").drop(*[f"_g_{k}" for k in keys])


def sha256_hex(c: str | Column, salt: str | None = None) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 text; an optional secret salt is prefixed.

    Unsalted digests of a small identifier space can be enumerated, so this
    is pseudonymisation, not anonymisation; pass a salt kept outside the lake
    when the digests must not be reversible by dictionary.
    """
    c = F.col(c) if isinstance(c, str) else c
    if salt:
        c = F.when(c.isNotNull(), F.concat(F.lit(salt), c))
    return F.sha2(c, 256)


def pseudonymize(df: DataFrame, column: str, salt: str | None = None) -> DataFrame:
    """Replace ``column`` by its digest under the same name; nulls stay null."""
    return df.withColumn(column, sha256_hex(column, salt))


def hash_lookup(df: DataFrame, column: str, hash_name: str = "hash", salt: str | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` with their digests."""
    return (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .select(column, sha256_hex(column, salt).alias(hash_name))
    )
