"""Audits that return DataFrames: retention between steps and one-to-one digests."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retention_ratio(before: DataFrame, after: DataFrame, step: str = "step") -> DataFrame:
    """One row: ``step``, ``before`` and ``after`` row counts and ``ratio`` (null when before is 0).

    Both counts are scalar subqueries, so no table is paired with another.
    """
    spark = before.sparkSession
    b = before.select(F.count(F.lit(1))).scalar()
    a = after.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(step).alias("step"), b.alias("before"), a.alias("after"),
        F.try_divide(a, b).cast("double").alias("ratio"),
    )


def digest_audit(plain: DataFrame, hashed: DataFrame, id_col: str, column: str) -> DataFrame:
    """Rows, distinct plain values and distinct digests agree, row for row.

    One row: ``n_rows`` (hashed rows), ``n_distinct_identifier``,
    ``n_distinct_hash`` (null counts as a value) and ``ok``, which also
    requires both tables to hold the same ids.
    """
    t = plain.select(id_col, F.col(column).alias("_ident"), F.lit(True).alias("_t"))
    h = hashed.select(id_col, F.col(column).alias("_digest"), F.lit(True).alias("_h"))
    agg = t.join(h, id_col, "full_outer").agg(
        F.count_if(F.col("_h")).alias("n_rows"),
        F.count_if(F.col("_t") & F.col("_h").isNull()).alias("_only_t"),
        F.count_if(F.col("_h") & F.col("_t").isNull()).alias("_only_h"),
        F.count_distinct(F.struct(F.when(F.col("_t"), F.col("_ident")).alias("i"))).alias("_nd_i"),
        F.count_distinct(F.struct(F.when(F.col("_h"), F.col("_digest")).alias("d"))).alias("_nd_h"),
    )
    return agg.select(
        "n_rows",
        F.col("_nd_i").alias("n_distinct_identifier"),
        F.col("_nd_h").alias("n_distinct_hash"),
        (
            (F.col("n_rows") == F.col("_nd_i")) & (F.col("_nd_i") == F.col("_nd_h"))
            & (F.col("_only_t") == 0) & (F.col("_only_h") == 0)
        ).alias("ok"),
    )


def distinct_digests(hashed: DataFrame, column: str) -> DataFrame:
    """One row: ``n_distinct_hash``, the distinct hexadecimal digests in ``column``; null counts as one.

    They are compared as bytes, which take half the room of their digits.
    """
    return hashed.select(F.count_distinct(F.struct(F.unhex(column))).alias("n_distinct_hash"))


def recovered_digests(digests: DataFrame, digest: str, parts: list[list[str]]) -> DataFrame:
    """How many distinct digests equal the SHA-256 of a text made of one piece of each of ``parts``, in order.

    One row: ``n_candidates``, ``n_digests``, ``n_recovered`` and their ratio
    ``pcnt_recovered`` (null without digests).  The pieces of a part must be equally
    long, so that all candidates differ.  Every task makes up and hashes its
    own share of them, and only digests leave it.
    """
    spark = digests.sparkSession
    choices = [sorted(set(p)) for p in parts]
    n_candidates = math.prod(len(c) for c in choices)
    pieces, rest = [], F.col("id")
    for part in choices if n_candidates else []:
        pieces.append(F.element_at(F.array(*map(F.lit, part)), (rest % len(part) + 1).cast("int")))
        rest = F.floor(rest / len(part))
    tried = spark.range(n_candidates).select(F.sha2(F.concat(*pieces, F.lit("")), 256).alias(digest))
    known = digests.where(F.col(digest).isNotNull()).select(digest).distinct()
    n_digests = known.select(F.count(F.lit(1))).scalar()
    n_recovered = tried.join(known, digest).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(n_candidates).cast("long").alias("n_candidates"), n_digests.alias("n_digests"), n_recovered.alias("n_recovered"),
        F.try_divide(n_recovered, n_digests).cast("double").alias("pcnt_recovered"))


def partition_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """What became of each partition: ``keys``, ``change`` (kept, rewritten, new, removed), ``n_before`` and ``n_after``.

    A partition is kept if it has the same rows equally often.  Rows are
    compared by sums of their hashes, which depend on how often a row occurs
    but not on the order.  Null equals null and NaN equals NaN.
    """
    columns = sorted(before.columns)
    # The hash passes over nulls, so where they stand is hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    digest = F.xxhash64(*columns, nulls).cast("decimal(20,0)")

    def summed(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"n_{name}"), F.sum(digest).alias(name))

    sides = summed(before, "before").unionByName(summed(after, "after"), allowMissingColumns=True)
    both = sides.groupBy(*keys).agg(*[F.max(c).alias(c) for c in ("n_before", "before", "n_after", "after")])
    change = (F.when(F.col("n_before").isNull(), "new").when(F.col("n_after").isNull(), "removed")
              .when((F.col("n_before") == F.col("n_after")) & (F.col("before") == F.col("after")), "kept").otherwise("rewritten"))
    return both.select(*keys, change.alias("change"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_after")])
