"""K-d tree sharding: even shards of rows that resemble each other in their metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import settled

COORDINATE_BITS = 20
TIE_BITS = 40
DIGIT_BITS = 12
ROWS_PER_BLOCK = 50_000


@dataclass
class Node:
    """A box of the tree; it ends up as ``shards`` shards, numbered from ``first``."""

    first: int
    shards: int
    dimension: int = -1
    cut: int = 0
    low: Node | None = None
    high: Node | None = None

    def leaf_of(self, keys: list[Column]) -> Column:
        """The number of the first shard of the leaf that a row falls into."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(keys[self.dimension] < self.cut, self.low.leaf_of(keys)).otherwise(self.high.leaf_of(keys))


def kd_shards(rows: DataFrame, row_id: str, weight: str, dimensions: list[str], shards: int) -> DataFrame:
    """``rows`` plus ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within its shard).

    The tree starts as one box of all rows.  Each box that must hold several
    shards is cut at a weighted quantile along its widest dimension, so that
    both sides get the weight their number of shards calls for; a leaf holds
    the total weight over ``shards``, give or take single rows.  The cuts come
    from histograms: Spark sums weights per box and digit of the coordinate,
    and the driver sees at most ``2**DIGIT_BITS`` sums per box, however many
    rows there are.

    ``dimensions`` are numeric columns; nulls count as the lowest value.  Rows
    with equal values are told apart by a hash of ``row_id``, so a value shared
    by a third of all rows is cut as evenly as any other.  Rows repeated with
    their id stay together.  An empty table gives an empty result.  Columns
    that are named ``shard`` or ``slot`` already are replaced.  ``rows`` should
    hold the metadata only, without the texts.
    """
    spread = _ranges(rows, dimensions)
    tie = F.shiftrightunsigned(F.xxhash64(row_id), 64 - TIE_BITS)
    keyed = settled(rows.select(
        F.struct(*rows.columns).alias("row"), F.col(weight).cast("double").alias("weight"),
        *[(_coordinate(F.col(name), *spread[i]) * (1 << TIE_BITS) + tie).alias(f"key{i}")
          for i, name in enumerate(dimensions)]))
    keys = [F.col(f"key{i}") for i in range(len(dimensions))]
    root = Node(0, shards)
    open_nodes = [root] if shards > 1 else []
    target = None
    while open_nodes:
        boxes = {r["node"]: r for r in keyed.groupBy(root.leaf_of(keys).alias("node")).agg(
            F.sum("weight").alias("weight"),
            *[F.min(k).alias(f"min{i}") for i, k in enumerate(keys)],
            *[F.max(k).alias(f"max{i}") for i, k in enumerate(keys)]).collect()}
        if target is None:
            target = sum(b["weight"] for b in boxes.values()) / shards
        wanted = {}
        for node in open_nodes:
            box = boxes.get(node.first)
            node.dimension = 0 if box is None else max(
                range(len(keys)), key=lambda i: box[f"max{i}"] - box[f"min{i}"])
            if box is not None:
                wanted[node.first] = box["weight"] * (node.shards // 2) / node.shards
        cuts = _cuts(keyed, root.leaf_of(keys), {n.first: n.dimension for n in open_nodes}, wanted, target)
        following = []
        for node in open_nodes:
            node.cut = cuts.get(node.first, 0)
            half = node.shards // 2
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.shards - half)
            following += [side for side in (node.low, node.high) if side.shards > 1]
        open_nodes = following
    placed = _with_slots(keyed.select("row", root.leaf_of(keys).alias("shard")), row_id, shards)
    own = [F.col("row").getField(c).alias(c) for c in rows.columns if c not in ("shard", "slot")]
    return placed.select(*own, "shard", "slot")


def _ranges(rows: DataFrame, dimensions: list[str]) -> list[tuple[float, float]]:
    found = rows.agg(*[f(F.col(name).cast("double")).alias(f"{i}{f.__name__}")
                       for i, name in enumerate(dimensions) for f in (F.min, F.max)]).first()
    return [(found[f"{i}min"] or 0.0, found[f"{i}max"] or 0.0) for i in range(len(dimensions))]


def _coordinate(value: Column, low: float, high: float) -> Column:
    """The value's place in its range, from 0 to ``2**COORDINATE_BITS`` - 1."""
    top = (1 << COORDINATE_BITS) - 1
    place = (value.cast("double") - low) / ((high - low) or 1.0) * top
    return F.coalesce(F.greatest(F.lit(0), F.least(F.lit(top), F.round(place))), F.lit(0)).cast("long")


def _cuts(keyed: DataFrame, leaf: Column, dimension: dict[int, int], wanted: dict[int, float],
          target: float) -> dict[int, int]:
    """For each box the key below which the wanted weight lies.

    Each pass reads one more digit of the keys, only in the digit's bin where
    the cut lies, until that bin is one row or weighs under a thousandth of a shard.
    """
    cuts, bins, below = {}, {n: 0 for n in wanted}, dict.fromkeys(wanted, 0.0)
    shift = COORDINATE_BITS + TIE_BITS
    while bins and shift > 0:
        digits = min(DIGIT_BITS, shift)
        key = F.lit(None).cast("long")
        for i in sorted(set(dimension.values())):
            key = F.when(F.col("node").isin([n for n in bins if dimension[n] == i]), F.col(f"key{i}")).otherwise(key)
        start = F.lit(None).cast("long")
        for node, prefix in bins.items():
            start = F.when(F.col("node") == node, F.lit(prefix)).otherwise(start)
        sums = (keyed.withColumn("node", leaf).withColumn("key", key)
                .where(F.shiftright("key", shift) == start)
                .groupBy("node", F.shiftright("key", shift - digits).alias("bin"))
                .agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")).collect())
        shift -= digits
        following = {}
        for node in bins:
            for row in sorted((r for r in sums if r["node"] == node), key=lambda r: r["bin"]):
                rest = wanted[node] - below[node]
                if row["weight"] <= rest:
                    below[node] += row["weight"]
                    cuts[node] = (row["bin"] + 1) << shift
                elif row["weight"] > target / 1000 and row["rows"] > 1 and shift > 0:
                    following[node] = row["bin"]
                    cuts[node] = row["bin"] << shift
                    break
                else:
                    cuts[node] = (row["bin"] + (row["weight"] < 2 * rest)) << shift
                    break
        bins = following
    return cuts


def _with_slots(rows: DataFrame, row_id: str, shards: int) -> DataFrame:
    """Number the rows (``row`` and ``shard``) of each shard, in blocks that one task can sort."""
    own_id = F.col("row").getField(row_id)
    n_blocks = max(1, -(-rows.count() // (shards * ROWS_PER_BLOCK)))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64(own_id), F.lit(n_blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy("shard", "block").count()
              .select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "block").orderBy(own_id)
    return (blocked.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["shard", "block"])
            .select("row", "shard", (F.col("start") + F.col("place")).alias("slot")))
