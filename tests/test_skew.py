"""A key holding a third of the rows: results stay exact when adaptive execution splits it."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import dedup, derive, outliers

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.fixture()
def hot_rows(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 == 0 else f"k{rng.randint(0, 400)}"
        price = None if i % 97 == 0 else float(rng.randint(1, 50) * 1000)
        rows.append((f"r{i:05d}", key, price))
    return rows, spark.createDataFrame(rows, "id string, key string, price double").repartition(6)


def _want_best(rows):
    best = {}
    for rid, key, price in rows:
        rank = (price is None, -(price or 0.0), rid)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, rid)
    return {rid for _, rid in best.values()}


def test_keep_best_under_skew(skewed_conf, hot_rows):
    rows, df = hot_rows
    split = dedup.keep_best(df, ["key"], "price", "id")
    assert {r.id for r in split.kept.collect()} == _want_best(rows)
    assert split.kept.count() + split.failed.count() == len(rows)


def test_group_mean_join_under_skew(skewed_conf, hot_rows):
    rows, df = hot_rows
    got = {r.id: r.g for r in derive.attach_group_mean(df, ["key"], "price", "g").collect()}
    sums = {}
    for _, key, price in rows:
        if price is not None:
            s, n = sums.get(key, (0.0, 0))
            sums[key] = (s + price, n + 1)
    for rid, key, _ in rows:
        s, n = sums.get(key, (0.0, 0))
        want = round(s / n) if n else None
        assert got[rid] == want


def test_key_counts_and_fences_under_skew(skewed_conf, hot_rows):
    rows, df = hot_rows
    counts = {r.id: r.nb_rows for r in dedup.with_key_count(df, ["key"]).collect()}
    per_key = {}
    for _, key, _ in rows:
        per_key[key] = per_key.get(key, 0) + 1
    assert all(counts[rid] == per_key[key] for rid, key, _ in rows)
    flagged = outliers.flag_outliers(df, "price", ["key"]).where(F.col("key") == "HOT")
    assert flagged.count() == per_key["HOT"]
