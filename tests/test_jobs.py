"""Named jobs without reference SQL, checked against brute force on the smallest tables."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from quarry.plans import resale_jobs as jobs
from quarry.plans.resale import RAW_COLUMNS
from quarry.session import LAKE_ROOT_CONF

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def src(data_dir, request):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def raw_pd(spark, src):
    return jobs.unify_extracts(spark, src).toPandas()


def test_sale_clusters_match_union_find(spark, src):
    prepared = jobs._prepared(spark, src).collect()
    kept = jobs.resale.with_identifier(jobs.clean_stage(spark, src)).collect()
    parent = {r.record_id: r.record_id for r in prepared}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for r in prepared:
        groups.setdefault(("k",) + tuple(_norm(r[c]) for c in jobs.COMPOSITE_KEY), []).append(r.record_id)
    for r in kept:
        if r.resale_identifier is not None:
            groups.setdefault(("i", r.resale_identifier), []).append(r.record_id)
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    comp = {r: find(r) for r in parent}
    sizes = pd.Series(comp).value_counts()
    got = jobs.sale_duplicate_clusters(spark, src).collect()
    assert len(got) == len(prepared)
    for row in got:
        assert row.cluster_id == comp[row.record_id]
        assert row.cluster_size == sizes[comp[row.record_id]]


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_approx_distinct_within_error(spark, src):
    rows = jobs.unify_extracts(spark, src).collect()
    got = {r.column_name: r.approx_distinct for r in jobs.approx_distinct_profile(spark, src).collect()}
    for col in rows[0].__fields__:
        exact = len({_norm(r[col]) for r in rows if r[col] is not None})
        if exact <= 100:
            assert got[col] == exact, col
        else:
            assert abs(got[col] - exact) <= 0.05 * exact, col


def test_approx_quartiles_within_rank_error(spark, src, raw_pd):
    df = raw_pd.assign(year=raw_pd.month.str[:4])
    got = jobs.approx_cohort_quartiles(spark, src).toPandas()
    for row in got.itertuples():
        sel = df[(df.year.fillna("<n>") == (row.year if row.year is not None else "<n>"))
                 & (df.flat_type.fillna("<n>") == (row.flat_type if row.flat_type is not None else "<n>"))]
        prices = np.sort(sel.resale_price.dropna().to_numpy())
        prices = prices[~np.isnan(prices)]
        n = len(prices)
        assert row.n == n
        for p, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.nonzero(prices == value)[0] + 1
            assert ranks.size and min(abs(ranks - p * n)) <= 0.01 * n + 1


def test_approx_top_models_thresholds(spark, src, raw_pd):
    n = len(raw_pd)
    counts = raw_pd.flat_model.dropna().value_counts()
    got = {r.flat_model: r.approx_count for r in jobs.approx_top_models(spark, src).collect()}
    for value, c in counts.items():
        if c >= 0.01 * n:
            assert abs(got[value] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert value not in got


def test_profile_overview_matches_brute_force(spark, src):
    rows = jobs.unify_extracts(spark, src).collect()
    r = jobs.profile_overview(spark, src).first()
    assert r.n_rows == len(rows) and r.n_columns == 13
    assert r.n_missing_cells == sum(v is None for row in rows for v in row)
    distinct = {tuple(_norm(v) for v in row[:-1]) for row in rows}
    assert r.n_duplicate_rows == len(rows) - len(distinct)


def test_profile_top_values_match_pandas(spark, src, raw_pd):
    got = jobs.profile_top_values(spark, src).toPandas()
    town = raw_pd.town.fillna("\x00null").value_counts()
    top = sorted(town.items(), key=lambda kv: (-kv[1], kv[0] == "\x00null", kv[0]))[:10]
    mine = got[got.column_name == "town"].sort_values("rank")
    assert [(v if v is not None else "\x00null", c) for v, c in zip(mine.value, mine["count"])] == top


def test_distinct_counts_hashed_match_brute_force(spark, src):
    rows = jobs.hash_stage(spark, src).collect()
    got = {r.column_name: (r.n_distinct, r.n_rows) for r in jobs.distinct_counts_hashed(spark, src).collect()}
    for col in rows[0].__fields__:
        assert got[col] == (len({_norm(r[col]) for r in rows}), len(rows)), col
    assert got["record_id"][0] == got["resale_identifier"][0] == len(rows)


def test_run_level_reports(spark, src):
    audit = jobs.hash_audit(spark, src).first()
    assert audit.ok and audit.n_rows == audit.n_distinct_identifier == audit.n_distinct_hash
    steps = {r.step: (r.before, r.after, r.ratio) for r in jobs.stage_retention(spark, src).collect()}
    assert steps["validate"][1] == steps["scope"][0]
    assert steps["hash"][0] == steps["hash"][1]
    assert all(math.isclose(a / b, ratio) for b, a, ratio in steps.values() if b)
    report = jobs.publish_hashed(spark, src, view="resale_hashed_test").collect()
    assert all(r.problem is None for r in report) and len(report) == 14
    n = spark.sql("SELECT count(*) FROM resale_hashed_test").first()[0]
    assert n == steps["hash"][1]


def test_supplied_domain_checks(spark, src, raw_pd):
    dom = pd.read_parquet(os.path.join(src, "domain_values.parquet"))
    allowed = {c: set(g.allowed_value) for c, g in dom.groupby("column_name")}
    month = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")
    storey = re.compile(r"[0-9]{2} TO [0-9]{2}")
    want = {}
    for row in raw_pd.itertuples():
        checks = []
        for col, pat in (("month", month), ("storey_range", storey)):
            v = getattr(row, col)
            if v is None:
                checks.append(f"{col}:not_null")
            elif not pat.fullmatch(v):
                checks.append(f"{col}:pattern")
        for col in ("town", "flat_type", "flat_model"):
            v = getattr(row, col)
            if v is None:
                checks.append(f"{col}:not_null")
            elif v not in allowed.get(col, set()):
                checks.append(f"{col}:domain")
        if checks:
            want[row.record_id] = sorted(checks)
    got = {r.record_id: list(r.failed_checks) for r in jobs.validate_supplied_domains(spark, src).collect()}
    assert got == want


def test_profile_stage_and_alerts(spark, src):
    index = {r.report: r.n_rows for r in jobs.profile_stage(spark, src).collect()}
    assert index["rows_per_version"] == 3 and index["profile_columns"] == 13
    alerts = {(r.column_name, r.alert) for r in jobs.profile_alerts(spark, src).collect()}
    assert ("record_id", "unique") in alerts and ("month", "dates_as_text") in alerts


def test_extract_coverage_matches_pandas(spark, src, raw_pd):
    cat = pd.read_parquet(os.path.join(src, "extract_catalog.parquet"))
    good = raw_pd.month.fillna("").str.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])")
    got = {r.tabling_version: r for r in jobs.extract_coverage(spark, src).collect()}
    for c in cat[cat.loaded].itertuples():
        rows = raw_pd[raw_pd.tabling_version == c.tabling_version]
        g = good[rows.index]
        months = set(rows.month[g])
        cal = pd.period_range(c.first_month, c.last_month, freq="M").strftime("%Y-%m")
        r = got[c.tabling_version]
        assert r.n_rows == len(rows)
        assert r.n_before == int((rows.month[g] < c.first_month).sum())
        assert r.n_after == int((rows.month[g] > c.last_month).sum())
        assert r.n_malformed == int((~g).sum())
        assert r.n_missing_months == sum(1 for m in cal if m not in months)


def test_sampling_jobs(spark, src):
    a = {r.record_id for r in jobs.sample_rows(spark, src, n=50, seed=1).collect()}
    b = {r.record_id for r in jobs.sample_rows(spark, src, n=80, seed=1).collect()}
    assert len(a) == 50 and a <= b
    strat = jobs.stratified_sample(spark, src).toPandas()
    assert strat.groupby("tabling_version").size().max() <= 5 and len(strat) <= 15
    spot = jobs.spot_check_group(spark, src).toPandas()
    assert len(spot) >= 1 and spot[["month", "town", "flat_type"]].drop_duplicates().shape[0] == 1
    faults = jobs.inject_faults_check(spark, src).toPandas()
    assert faults.record_id.nunique() == 5


def test_schema_summary_reads_schemas_only(spark, data_dir, scratch_dir):
    root = spark.conf.get(LAKE_ROOT_CONF)
    try:
        spark.conf.set(LAKE_ROOT_CONF, scratch_dir + "/new-lake")
        found = {r.column_name: r.data_type for r in jobs.schema_summary(spark, os.path.join(data_dir, "sf0.001")).collect()}
    finally:
        spark.conf.set(LAKE_ROOT_CONF, root)
    assert not os.path.exists(scratch_dir + "/new-lake")
    assert list(found) == RAW_COLUMNS and found["tabling_version"] == "int" and found["resale_price"] == "double"
