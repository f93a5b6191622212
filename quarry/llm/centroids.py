"""Exact clustering of integer vectors, with a nearest-centroid search that rejects by mean and deviation."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Components up to this size keep a squared distance of 64 of them within 63 bits.
LARGEST = 1 << 27


@dataclass
class Centroids:
    """Integer centroids in the order of their component means, for searching outward from a vector's mean."""

    points: np.ndarray

    def __post_init__(self) -> None:
        means = self.points.mean(axis=1)
        self.order = np.argsort(means, kind="stable")
        self.sorted_means = means[self.order]
        self.sorted_deviations = deviation(self.points, means)[self.order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid (the smaller one of equals) and its squared distance.

        With d components, a centroid is no nearer than d * (difference of means)^2
        + (difference of deviations)^2.  All vectors step outward together
        through the centroids by mean, each to its own closest remaining one.
        Where the first term alone exceeds the best distance so far, all that
        lie further out do too and the vector is done; where the sum exceeds it,
        only this centroid is skipped.  The others are measured in whole numbers.
        """
        n, size = vectors.shape
        means = vectors.mean(axis=1)
        deviations = deviation(vectors, means)
        best = np.full(n, np.iinfo(np.int64).max)
        label = np.zeros(n, np.int64)
        above = np.searchsorted(self.sorted_means, means)
        below = above - 1
        last = len(self.points) - 1
        active = np.arange(n)
        while len(active):
            low, high, mean = below[active], above[active], means[active]
            gap_low = np.where(low >= 0, mean - self.sorted_means[np.maximum(low, 0)], np.inf)
            gap_high = np.where(high <= last, self.sorted_means[np.minimum(high, last)] - mean, np.inf)
            down = gap_low <= gap_high
            by_mean = size * np.minimum(gap_low, gap_high) ** 2
            # Bounds are rounded; the margin keeps ties and near ties for the exact comparison.
            limit = best[active] * (1 + 1e-9) + 1
            going = by_mean <= limit
            active, down, by_mean, limit = active[going], down[going], by_mean[going], limit[going]
            at = np.where(down, below[active], above[active])
            below[active] -= down
            above[active] += ~down
            near = by_mean + (deviations[active] - self.sorted_deviations[at]) ** 2 <= limit
            rows, found = active[near], self.order[at[near]]
            distance = ((vectors[rows] - self.points[found]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | (distance == best[rows]) & (found < label[rows])
            best[rows[better]], label[rows[better]] = distance[better], found[better]
        return label, best


def deviation(vectors: np.ndarray, means: np.ndarray) -> np.ndarray:
    """The length of what remains of each vector without its mean."""
    return np.sqrt(((vectors - means[:, None]) ** 2).sum(axis=1))


def whole_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``size`` finite components, and those rows as ``floor(SCALE * x)``."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False)
    parts = pc.list_flatten(vectors.filter(pa.array(fits))).cast(pa.float64())
    # Nulls become NaN here and fall out with the other values that aren't finite.
    values = parts.to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    fits[fits] = finite
    scaled = np.floor(SCALE * values[finite])
    if (np.abs(scaled) > LARGEST).any():
        raise ValueError(f"a component beyond +-{LARGEST // SCALE} has no exact 64-bit distance")
    return fits, scaled.astype(np.int64)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` per usable vector.

    Vectors of another size or with a null or non-finite component are left
    out; components are made whole numbers, so results don't depend on the
    order of sums.  The first centroids are the vectors whose ``seed:id`` has the
    smallest SHA-256 digest; with fewer vectors there are fewer clusters, with none the
    result is empty.  Rows repeated with their id are vectors of their own.  A
    vector without an id is clustered, but starts a cluster only after all others.
    Components beyond +-131072 raise an error.

    A round sums the vectors per cluster within each task, so only one row per
    cluster and component leaves it.  ``vectors`` is read once per round: pass a table.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    points = first_centroids(rows, clusters, size, seed)
    if not len(points):
        return spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, "
                                         "distance long, cluster_inertia long, inertia long, centroid array<long>")
    for _ in range(rounds):
        totals = cluster_totals(rows, points)
        for number, (count, sums, _) in totals.items():
            points[number] = [total // count for total in sums]
    inertia = {number: distance for number, (_, _, distance) in cluster_totals(rows, points).items()}
    figures = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), point.tolist()) for number, point in enumerate(points)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned(rows, points).join(F.broadcast(figures), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def first_centroids(rows: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """The usable vectors with the smallest digests of their ids; vectors with the same id by their components."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found = (rows.where((F.size("vector") == size) & finite)
             .orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").collect())
    return whole_vectors(pa.array([row["vector"] for row in found], pa.list_(pa.float64())), size)[1]


def cluster_totals(rows: DataFrame, points: np.ndarray) -> dict[int, tuple[int, list[int], int]]:
    """Per cluster with vectors: their number, the sum of each component and of their distances."""
    size = points.shape[1]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        sums: dict[int, list[int]] = {}
        for batch in batches:
            _, vectors = whole_vectors(batch.column(1), size)
            label, distance = centroids.nearest(vectors)
            for number in np.unique(label).tolist():
                mine = label == number
                # Distances can be so large that only Python's integers hold their sum.
                total = [*vectors[mine].sum(axis=0).tolist(), int(mine.sum()), sum(distance[mine].tolist())]
                sums[number] = [a + b for a, b in zip(sums.get(number, [0] * len(total)), total)]
        for number, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * len(total), pa.int32()), pa.array(range(len(total)), pa.int32()),
                 pa.array(total, pa.decimal128(38, 0))], ["cluster", "place", "total"])

    summed = (rows.mapInArrow(totals, "cluster int, place int, total decimal(38,0)")
              .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    found: dict[int, list[int]] = {}
    for row in summed:
        found.setdefault(row["cluster"], [0] * (size + 2))[row["place"]] = int(row["total"])
    return {number: (total[size], total[:size], total[size + 1]) for number, total in found.items()}


def assigned(rows: DataFrame, points: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` of every usable vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = Centroids(points)
        for batch in batches:
            fits, vectors = whole_vectors(batch.column(1), points.shape[1])
            label, distance = centroids.nearest(vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(fits)), pa.array(label.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assign, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")
