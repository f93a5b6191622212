"""Bringing values to the spelling that the data's owner allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import spaced_form


def to_owner_spelling(df: DataFrame, domains: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` in the owner's spelling, and ``unmatched``: those without an allowed counterpart.

    ``domains`` has ``column_name`` and ``allowed_value``.  A value fits an
    allowed one if they differ only by case and white space.  An allowed value
    stays as it is even if others fit too; any other becomes the least fitting one by code point.  Nulls and values
    that fit nothing stay, and their columns are listed in order in ``unmatched``.
    """
    spellings = domains.where(F.col("allowed_value").isNotNull()).groupBy(
        "column_name", spaced_form("allowed_value").alias("form")).agg(
        F.array_sort(F.collect_set("allowed_value")).alias("fits"))
    out = df
    for c in columns:
        own = spellings.where(F.col("column_name") == c).select(F.col("form").alias("_form"), F.col("fits").alias(f"_{c}"))
        out = out.join(own, spaced_form(out[c]) == F.col("_form"), "left").drop("_form")
    fitting = {c: F.when(F.array_contains(f"_{c}", F.col(c)), F.col(c)).otherwise(F.coalesce(F.col(f"_{c}")[0], F.col(c)))
               for c in columns}
    unmatched = F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNull(), F.lit(c)) for c in sorted(columns)]))
    return out.withColumn("unmatched", unmatched).withColumns(fitting).select(*df.columns, "unmatched")


def unmatched_values(harmonised: DataFrame, columns: list[str]) -> DataFrame:
    """Every ``value`` without an allowed counterpart, per ``column_name``, with its ``n`` rows."""
    listed = harmonised.select(F.explode(F.filter(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]),
        lambda x: F.array_contains("unmatched", x["column_name"]))).alias("_kv"))
    return listed.groupBy("_kv.column_name", "_kv.value").agg(F.count(F.lit(1)).alias("n"))
