"""Deterministic deduplication and key-multiplicity audits.

Keys are compared null-safe (null equals null) and NaN equals NaN, which is
what Spark's grouping and window partitioning do.  Every operator here
reduces before it shuffles: counts use partial (map-side) aggregation, and
the keep-the-best dedup uses ``row_number() = 1``, which Spark plans with a
partial window group limit so each map task forwards at most one candidate
per key.  A key holding a large share of the rows therefore never lands
whole in one task.  Rows are matched back on a key struct, which joins
null-safe, and adaptive execution splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import usable_number
from quarry.operators.validate import Split

KEY = "_key"


def key_struct(keys: list[str]) -> Column:
    """A struct of the key columns; equal structs mean equal keys, nulls included."""
    return F.struct(*[F.col(k) for k in keys])


def best_per_key(df: DataFrame, keys: list[str], value: str, tie_breakers: list[str]) -> DataFrame:
    """Exactly one row per key: highest usable ``value``, then smallest tie-breakers.

    Expressed as ``row_number() = 1`` over the key, which Spark plans with a
    partial window group limit before the shuffle: each map task keeps only
    its best row per key, so a hot key is reduced map-side just like a
    partial aggregation, and only candidates cross the network.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*best_first_order(value, tie_breakers))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def best_first_order(value: str, tie_breakers: list[str | Column]) -> list[Column]:
    """Sort order putting the highest usable ``value`` first (null and NaN last),
    then the smallest tie-breakers."""
    usable = usable_number(value)
    return [
        F.when(usable, F.lit(0)).otherwise(F.lit(1)).asc(),
        F.when(usable, F.col(value)).desc_nulls_last(),
        *[(F.col(t) if isinstance(t, str) else t).asc_nulls_last() for t in tie_breakers],
    ]


def keep_best(df: DataFrame, keys: list[str], value: str, id_col: str, tie_breakers: list[str] | None = None) -> Split:
    """Split into one winner per key and everything else.

    ``failed`` is the input minus the winners, matched on ``id_col`` (a unique
    row id), so the halves are disjoint and add up to the input.
    """
    kept = best_per_key(df, keys, value, tie_breakers or [id_col])
    return Split(kept=kept, failed=losers(df, kept, id_col))


def losers(df: DataFrame, kept: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``df`` whose id is not among ``kept``'s."""
    return df.join(kept.select(id_col), id_col, "left_anti")


def key_counts(df: DataFrame, keys: list[str], name: str = "nb_rows") -> DataFrame:
    """Rows per key, one row per distinct key (the key as a struct column)."""
    return df.groupBy(key_struct(keys).alias(KEY)).agg(F.count(F.lit(1)).alias(name))


def join_on_key(df: DataFrame, per_key: DataFrame, keys: list[str]) -> DataFrame:
    """Attach the columns of ``per_key``, which has one row per key struct, to the rows with that key.

    A hash of the key leads the join, so rows are sorted by a number and whole keys are compared only where it is equal.
    """
    left = df.withColumn(KEY, key_struct(keys)).withColumn("_hash", F.xxhash64(KEY))
    return left.join(per_key.withColumn("_hash", F.xxhash64(KEY)), ["_hash", KEY]).drop("_hash")


def with_key_count(df: DataFrame, keys: list[str], name: str = "nb_rows") -> DataFrame:
    """Attach the number of rows sharing each row's key."""
    counts = key_counts(df, keys, name)
    return join_on_key(df, counts, keys).drop(KEY)


def duplicate_rows(df: DataFrame, keys: list[str], name: str = "nb_rows") -> DataFrame:
    """Every row whose key occurs more than once, with the key's row count."""
    counts = key_counts(df, keys, name).where(F.col(name) > 1)
    return join_on_key(df, counts, keys).drop(KEY)


def key_multiplicity(df: DataFrame, keys: list[str]) -> DataFrame:
    """Histogram ``(nb_rows, count, pcnt)``: how many keys have that many rows.

    ``pcnt`` is a 0-1 share of distinct keys; the key is unique when only
    ``nb_rows = 1`` appears.
    """
    per_key = key_counts(df, keys)
    n_keys = per_key.select(F.count(F.lit(1))).scalar()
    return (
        per_key.groupBy("nb_rows")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("nb_rows", "count", F.try_divide(F.col("count"), n_keys).cast("double").alias("pcnt"))
    )


def keep_max_ties(df: DataFrame, keys: list[str], value: str, name: str = "n_at_max") -> DataFrame:
    """Every row at its key's maximum ``value``, with how many rows tie there.

    Null values are never kept; NaN is the greatest value and equals NaN
    (Spark's ordering and equality for doubles).
    """
    # Rows are counted per value first, so that they are matched, and sorted for it, only once.
    ties = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(name))
    at_max = ties.groupBy(*keys).agg(F.max(F.struct(value, name)).alias("_max")).select(
        *keys, F.col("_max")[value].alias(value), F.col("_max")[name].alias(name))
    return join_on_key(df, at_max.select(key_struct([*keys, value]).alias(KEY), name), [*keys, value]).drop(KEY)
