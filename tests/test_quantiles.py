"""Exact quantiles of groups, against numpy."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.operators.ordering import group_quantiles


def test_quantiles_with_a_hot_group_null_keys_and_unusable_values(spark):
    rng = random.Random(5)
    keys = [("hot", 1), ("a", None), (None, None), (None, 2)]
    rows = [(*rng.choices(keys, [5, 1, 1, 1])[0], rng.choice([None, float("nan"), *map(float, range(-40, 400))]))
            for _ in range(6000)] + [("none", 1, None), ("none", 1, float("nan")), ("one", 1, float("inf"))]
    df = spark.createDataFrame(rows, "k string, g int, v double").repartition(7)
    found = {(r.k, r.g): r for r in group_quantiles(df, "v", ["k", "g"], [0.25, 0.5, 0.9]).collect()}
    assert set(found) == {*keys, ("none", 1), ("one", 1)}
    for key in keys:
        group = [v for k, g, v in rows if (k, g) == key]
        usable = [v for v in group if v is not None and v == v]
        row = found[key]
        assert (row.n, row.n_usable, row["mean"]) == (len(group), len(usable), pytest.approx(np.mean(usable)))
        assert row.quantiles == pytest.approx(list(np.quantile(usable, [0.25, 0.5, 0.9])))
    assert (found["none", 1].n, found["none", 1].n_usable, found["none", 1].quantiles) == (2, 0, [None] * 3)
    assert found["one", 1].quantiles == [float("inf")] * 3
