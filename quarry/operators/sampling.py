"""Exact, seeded, reproducible samples.

Rows are ranked by the lowercase hex MD5 of ``'<seed>:' + id`` (then the id),
so the same seed always draws the same rows, a larger sample is a superset
of a smaller one, and any SQL engine with MD5 can reproduce the draw.
"""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import seeded_hash


def sample_n(df: DataFrame, n: int, id_col: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement (a bounded top-k)."""
    return df.orderBy(seeded_hash(seed, id_col), id_col).limit(n)


def stratified_sample(df: DataFrame, by: str, n: int, id_col: str, seed: int) -> DataFrame:
    """min(round(n / s) half-even, stratum size) rows per stratum, s = strata present.

    The per-stratum size is computed first so the row-number bound is a
    literal, which lets Spark keep only that many rows per stratum on each
    mapper before the shuffle.  Only ids are ranked, so no task sorts whole
    rows; the few drawn ids then pick theirs.
    """
    s = df.select(F.count_distinct(by)).first()[0]
    if not s:
        return df.limit(0)
    per = int((Decimal(n) / Decimal(s)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    w = Window.partitionBy(by).orderBy(seeded_hash(seed, id_col), id_col)
    drawn = df.select(by, id_col).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per)
    return df.join(F.broadcast(drawn.select(id_col)), id_col, "left_semi").select(*df.columns)


def sample_group(df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """All rows of one seeded group: the non-null key with the least MD5(seed:k1|k2|...).

    The pick is a single global minimum, so only one row is broadcast back.
    """
    complete = df
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    pick = complete.select(
        F.min(F.struct(seeded_hash(seed, *keys).alias("_h"), *[F.col(k) for k in keys])).alias("_g")
    ).select(*[F.col(f"_g.{k}").alias(k) for k in keys])
    return df.join(F.broadcast(pick), keys)
