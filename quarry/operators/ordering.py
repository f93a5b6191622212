"""Order-dependent helpers that avoid funnelling a whole table through one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import usable_number
from quarry.session import ensure_checkpoint_dir


def running_sum(df: DataFrame, partition_by: list[str], order_col: str, weight_col: str,
                out: str = "running_before", total: str = "running_total",
                num_partitions: int | None = None) -> DataFrame:
    """Attach, per ``partition_by`` group, the sum ``out`` of ``weight_col`` over rows
    strictly before each row in ``order_col`` order (``order_col`` unique per group),
    and the sum ``total`` over the whole group.  Null keys form groups too.

    A window ordered over a whole group would sort that group in one task.
    Here rows are range-partitioned on (group, order), each range partition
    computes its local running sums, and the per-partition totals -- a table
    bounded by the number of partitions plus groups -- give every partition
    its offset within the group.  The range-partitioned rows are checkpointed
    to the shared folder so that totals and rows come from the same sampled
    bounds (and survive the loss of an executor).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by)
    ranged = (
        df.repartitionByRange(n, *keys, order_col)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_part", *keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(weight_col).over(local), F.lit(0)))
    totals = ranged.groupBy("_part", *keys).agg(F.sum(weight_col).alias("_part_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"_of_{k}") for k in ["_part", *keys]],
        F.coalesce(F.sum("_part_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_part_total").over(Window.partitionBy(*keys)).alias(total),
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in ["_part", *keys]])
    return (
        with_local.join(offsets, same)
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset", *[f"_of_{k}" for k in ["_part", *keys]])
    )


def centred_ranks(values: DataFrame, partition_by: list[str], value: str, weight: str,
                  out: str = "rank") -> DataFrame:
    """Mid-ranks of distinct ``value``s weighted by ``weight`` (their row counts), less their group's mean rank.

    A value shared by w rows, after c of the group's n rows with smaller values,
    holds ranks c+1..c+w.  Their average is c + (w + 1) / 2, and the mean of all is (n + 1) / 2.
    """
    summed = running_sum(values, partition_by, value, weight, "_before", "_total")
    return summed.withColumn(out, F.col("_before") + (F.col(weight) - F.col("_total")) / 2.0).drop("_before", "_total")


def group_quantiles(df: DataFrame, value: str, by: list[str], probabilities: list[float], weight: str | None = None) -> DataFrame:
    """Per ``by`` group: ``n`` rows, ``n_usable``, ``mean`` and exact ``quantiles`` (array of double).

    Usable values are neither null nor NaN.  Quantiles interpolate linearly at
    position p(n_usable-1); they and the mean are null where no value is usable.
    Rows are counted per value before anything moves, and running sums of the
    counts find the values at the wanted positions, so that no task holds a whole group.
    A row of ``df`` stands for as many rows as its ``weight`` says, for one without it.
    """
    rows = F.col(weight) if weight else F.lit(1)
    counts = (
        df.select(*by, F.when(usable_number(value), F.col(value).cast("double")).alias("_value"), rows.alias("_weight"))
        .groupBy(*by, "_value").agg(F.sum("_weight").alias("_rows"))
        .withColumn("_usable", F.when(F.col("_value").isNull(), 0).otherwise(F.col("_rows")))
    )
    summed = running_sum(counts, by, "_value", "_usable", "_before", "_total")

    def value_at(position: Column) -> Column:
        here = (F.col("_before") <= position) & (position < F.col("_before") + F.col("_usable"))
        return F.max(F.when(here, F.col("_value")))

    found = summed.groupBy(*by).agg(
        F.sum("_rows").alias("n"), F.max("_total").alias("n_usable"),
        F.try_divide(F.sum(F.col("_value") * F.col("_usable")), F.max("_total")).alias("mean"),
        *[value_at(F.floor(p * (F.col("_total") - 1))).alias(f"_low{i}") for i, p in enumerate(probabilities)],
        *[value_at(F.ceil(p * (F.col("_total") - 1))).alias(f"_high{i}") for i, p in enumerate(probabilities)],
    )

    def between(i: int, p: float) -> Column:
        low, high, position = F.col(f"_low{i}"), F.col(f"_high{i}"), p * (F.col("n_usable") - 1)
        return F.when(low == high, low).otherwise(low + (high - low) * (position - F.floor(position)))

    return found.select(*by, "n", "n_usable", "mean",
                        F.array(*[between(i, p) for i, p in enumerate(probabilities)]).alias("quantiles"))
