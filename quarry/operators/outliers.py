"""Cohort quartiles and 1.5-IQR outlier fences, exact and approximate.

Exact quartiles come from running sums over the distinct values, so that a hot
cohort never lands whole in one task.  They are attached back to the rows with a null-safe join on the cohort keys; adaptive execution broadcasts
the cohort table when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import usable_number
from quarry.operators.ordering import group_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def cohort_quartiles(df: DataFrame, value: str, by: list[str], k: float = 1.5,
                     approx_accuracy: int | None = None) -> DataFrame:
    """Per cohort: ``n`` rows, ``n_usable``, q1, median, q3, iqr and fences.

    Exact quartiles interpolate linearly at position p(n-1) among the usable
    (non-null, non-NaN) values; with ``approx_accuracy`` each quartile is an
    actual value within rank error n / accuracy instead.
    """
    if approx_accuracy:
        u = F.when(usable_number(value), F.col(value))
        stats = df.groupBy(*by).agg(
            F.count(F.lit(1)).alias("n"),
            F.count(u).alias("n_usable"),
            F.percentile_approx(u, QUARTILES, approx_accuracy).alias("quantiles"),
        )
    else:
        stats = group_quantiles(df, value, by, QUARTILES)
    q1, med, q3 = (F.col("quantiles")[i].cast("double") for i in range(3))
    iqr = q3 - q1
    return stats.select(
        *by, "n", "n_usable",
        q1.alias("q1"), med.alias("median"), q3.alias("q3"), iqr.alias("iqr"),
        (q1 - k * iqr).alias("lower_fence"), (q3 + k * iqr).alias("upper_fence"),
    )


def outside_fences(value: str | Column, lower: str | Column, upper: str | Column) -> Column:
    """Strictly outside [lower, upper]; false for null/NaN values or missing fences."""
    v = F.col(value) if isinstance(value, str) else value
    lo = F.col(lower) if isinstance(lower, str) else lower
    hi = F.col(upper) if isinstance(upper, str) else upper
    return F.coalesce(usable_number(v) & ((v < lo) | (v > hi)), F.lit(False))


def flag_outliers(df: DataFrame, value: str, by: list[str], stats: DataFrame | None = None) -> DataFrame:
    """Every row with its cohort's statistics and ``is_outlier``; nothing is dropped.

    ``stats`` are the statistics of :func:`cohort_quartiles` if they are known already.
    """
    stats = cohort_quartiles(df, value, by) if stats is None else stats
    stats = stats.select(*[F.col(c).alias(f"_c_{c}") for c in by], *[c for c in stats.columns if c not in by])
    cond = [df[c].eqNullSafe(stats[f"_c_{c}"]) for c in by]
    joined = df.join(stats, cond, "left").drop(*[f"_c_{c}" for c in by])
    return joined.withColumn("is_outlier", outside_fences(value, "lower_fence", "upper_fence"))
