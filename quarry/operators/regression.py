"""Least squares over several category effects and numbers at once.

The normal equations of such a model are nothing but cross tables: how often
two categories meet, and sums of the numbers per category.  Spark counts them
in one pass with a map-side sum; only the tables, whose size depends on the
number of distinct categories, reach the driver, which solves them there.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stands for a null category, which is a level like any other.
NO_VALUE = "\0"
#: The driver solves a dense system with a row per level.
MOST_LEVELS = 6000


def level(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(NO_VALUE))


@dataclass(frozen=True)
class Effects:
    """A fitted model: target = constant + one effect per category + slope * number."""

    constant: float
    levels: dict[str, dict[str, float]]
    slopes: dict[str, float]


@dataclass(frozen=True)
class NormalEquations:
    """Sums of products of all features (``gram``) and of features with the target (``moment``), per fold."""

    positions: dict[str, dict[str, int]]
    numbers: list[str]
    gram: np.ndarray
    moment: np.ndarray

    def solve(self, leave_out: int | None = None, penalty: float = 0.0) -> Effects:
        """The fit over all folds, or all but one.

        Category effects are redundant: one can rise if another falls.  Of all
        equally good fits the smallest is taken, so differences between levels
        of one category, which don't depend on that choice, come out right.  ``penalty`` counts as so
        many rows without effect per level, which holds back rare levels; the constant and slopes aren't held back.
        """
        gram, moment = self.gram.sum(axis=0), self.moment.sum(axis=0)
        if leave_out is not None:
            gram, moment = gram - self.gram[leave_out], moment - self.moment[leave_out]
        places = np.array([p for levels in self.positions.values() for p in levels.values()], dtype=int)
        gram = gram.copy()
        gram[places, places] += penalty
        # With a diagonal of ones, rare and frequent levels weigh alike when redundant directions are told apart.
        diagonal = gram.diagonal()
        scale = np.where(diagonal > 0, 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1)), 0)
        values, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
        inverse = np.where(values > 1e-10 * values.max(initial=0), 1 / np.where(values > 0, values, 1), 0)

        def solution(right: np.ndarray) -> np.ndarray:
            return scale * (vectors @ (inverse * (vectors.T @ (scale * right))))

        fit = solution(moment)
        fit += solution(moment - gram @ fit)  # makes up for rounding in the first solution
        return Effects(
            float(fit[0]), {c: {v: float(fit[p]) for v, p in levels.items()} for c, levels in self.positions.items()},
            {x: float(fit[i]) for i, x in enumerate(self.numbers, 1)})


def normal_equations(rows: DataFrame, target: str, categories: list[str], numbers: list[str],
                     fold: str | None = None, folds: int = 1) -> NormalEquations:
    """Sums up ``rows`` for a fit of ``target``, per ``fold`` (0 to ``folds`` - 1) where one is named.

    Null categories count as a level.  ``target`` and ``numbers`` must be finite; numbers far from 0
    should be shifted near it beforehand, which changes only the constant.
    """
    terms = [*numbers, target]
    named = rows.select((F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"),
                        *[level(c).alias(c) for c in categories], *terms)
    sets = [*combinations(categories, 2), *[(c,) for c in categories], ()]
    tables = named.groupingSets([["_fold", *s] for s in sets], "_fold", *categories).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(t).alias(f"_s{i}") for i, t in enumerate(terms)],
        *[F.sum(F.col(a) * F.col(b)).alias(f"_p{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate(terms) if i <= j],
    ).toPandas()

    n_present = tables[categories].notna().sum(axis=1)
    positions, size = {}, 1 + len(numbers)
    for c in categories:
        seen = sorted(tables.loc[(n_present == 1) & tables[c].notna(), c].unique())
        positions[c] = {v: size + i for i, v in enumerate(seen)}
        size += len(seen)
    if size > MOST_LEVELS:
        raise ValueError(f"{size} levels are too many for a dense system; pool rare ones first")
    gram, moment = np.zeros((folds, size, size)), np.zeros((folds, size))
    k = len(numbers)

    def fill(f, a, b, value) -> None:
        gram[f, a, b] = value
        gram[f, b, a] = value

    for present in sets:
        # The grouping set of a row shows in which categories it has.
        part = tables[(n_present == len(present)) & tables[list(present)].notna().all(axis=1)] if present else tables[n_present == 0]
        f = part["_fold"].to_numpy()
        at = [part[c].map(positions[c]).to_numpy(dtype=int) for c in present]
        if len(at) == 2:
            fill(f, at[0], at[1], part["_n"])
            continue
        own = at[0] if at else np.zeros(len(part), int)
        fill(f, own, own, part["_n"])
        fill(f, own, 0, part["_n"])
        moment[f, own] = part[f"_s{k}"]
        for i in range(k):
            fill(f, own, 1 + i, part[f"_s{i}"])
            if not at:
                moment[f, 1 + i] = part[f"_p{i}_{k}"]
                for j in range(i, k):
                    fill(f, 1 + i, 1 + j, part[f"_p{i}_{j}"])
    return NormalEquations(positions, numbers, gram, moment)


def frequent_levels(rows: DataFrame, categories: list[str], most: int) -> dict[str, list[str]]:
    """Per category its ``most`` frequent values, ties by value; nulls don't count."""
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in categories])).alias("_kv")).select("_kv.*")
    counts = values.where("value is not null").groupBy("category", "value").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("n"), "value"))
    found: dict[str, list[str]] = {c: [] for c in categories}
    for row in counts.withColumn("place", place).where(F.col("place") <= most).collect():
        found[row["category"]].append(row["value"])
    return found
