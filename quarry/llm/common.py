"""What the corpus operators share: reading tables, cutting lineage, learning folds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def small_batches(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes``, or of single longer rows, to bound a task's memory."""
    for batch in batches:
        step = max(1, batch.num_rows * most_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the cluster's shared checkpoint folder.

    Later steps read the written rows, so neither a second use nor a lost
    executor computes the texts again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


#: Groups with more than this part of all members are joined apart from the rest; there can be no more of them than this.
HOT_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, members: str, spread: str) -> DataFrame:
    """``rows`` with the columns of their group, null where there is none.

    ``groups`` has one row per text ``key`` and its number of ``members``; pass
    a written table, since it is read several times.  The few groups that hold
    a large part of all members are broadcast.  Their rows have found their group then and go
    through the join with the others under a key of their own, made of the column ``spread``,
    so that no task gets a whole hot group.
    """
    whole = groups.agg(F.sum(members)).first()[0] or 0
    is_hot = F.col(members) > whole / HOT_GROUPS
    values = F.struct(*[c for c in groups.columns if c != key])
    hot = groups.where(is_hot).select(key, values.alias("_hot"))
    others = groups.where(~is_hot).select(F.col(key).alias("_key"), values.alias("_other"))
    own_key = F.when(F.col("_hot").isNull(), F.col(key)).otherwise(F.concat_ws(":", F.lit("hot"), F.col(spread).cast("string")))
    return (rows.join(F.broadcast(hot), key, "left").withColumn("_key", own_key).join(others, "_key", "left")
            .withColumn("_group", F.coalesce("_hot", "_other")).select(*rows.columns, "_group.*"))
