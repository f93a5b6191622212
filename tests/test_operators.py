"""Operator tests on small rows built here, checked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions import WELL_FORMED_MONTH, WHOLE_STOREY_RANGE, matches_whole, value_shape, zfill
from quarry.operators import dedup, derive, outliers, profile, unify, validate
from quarry.operators.validate import Domains
from quarry.plans import resale

EXTRACT_SCHEMA = (
    "line_no bigint, month string, town string, flat_type string, block string, street_name string, "
    "storey_range string, floor_area_sqm double, flat_model string, lease_commence_date bigint, resale_price double"
)


def _sale(line_no, month, town, flat_type, block, price):
    return (line_no, month, town, flat_type, block, "AVE 1", "01 TO 03", 70.0, "Model A", 1986, float(price))


@pytest.fixture()
def hand_extracts(spark):
    """Ten sales across three versions whose fate through the curation is known."""
    v2 = spark.createDataFrame([
        _sale(0, "2011-12", "ANG MO KIO", "3 ROOM", "170", 300000),
        _sale(1, "2012-01", "ANG MO KIO", "2 ROOM", "19", 230000),
        _sale(2, "2012-01", "ANG MO KIO", "2 ROOM", "19", 220000),
        _sale(3, "2012-01", "ANG MO KIO", "2 ROOM", "19", 230000),
    ], EXTRACT_SCHEMA)
    v3 = spark.createDataFrame([
        _sale(0, "2013-01", "ANG MO KIO", "2 ROOM", "19A", 235000),
        _sale(1, "2014-06", "BEDOK", "4 ROOM", "1234B", 229999),
        _sale(2, "2014-06", "BEDOK", "4 ROOM", "5", 230000),
    ], EXTRACT_SCHEMA)
    v4 = spark.createDataFrame([
        _sale(0, "2016-12", "TOA PAYOH", "5 ROOM", "ABC", 1050000),
        _sale(1, "2017-01", "TOA PAYOH", "5 ROOM", "8", 500000),
        _sale(2, "2025 January", "BEDOK", "4 ROOM", "9", 400000),
    ], EXTRACT_SCHEMA).withColumn("remaining_lease", F.lit(60).cast("bigint"))
    return {2: v2, 3: v3, 4: v4}


def test_hand_made_pipeline(hand_extracts):
    raw = resale.unify_extracts(hand_extracts)
    ids = [r.record_id for r in raw.orderBy("record_id").collect()]
    assert ids == ["002-0", "002-1", "002-2", "002-3", "003-4", "003-5", "003-6", "004-7", "004-8", "004-9"]
    split = resale.validate_raw(raw)
    assert [r.record_id for r in split.failed.collect()] == ["004-9"]
    prepared = resale.prepare(split.kept, dt.date(2026, 7, 17))
    assert prepared.count() == 7
    cleaned = resale.clean(prepared)
    assert sorted(r.record_id for r in cleaned.failed.collect()) == ["002-2", "002-3"]
    parts = {r.record_id: r for r in resale.identifier_parts(cleaned.kept).collect()}
    assert parts["002-1"].resale_identifier == "S0192301A"
    assert parts["003-4"].resale_identifier == "S0192301A"
    assert parts["003-5"].resale_identifier == "S1232306B"
    assert parts["003-6"].resale_identifier == "S0052306B"
    assert parts["004-7"].resale_identifier == "S0001012T"
    assert parts["003-5"].avg_price_group == 230000
    transformed = resale.transform(cleaned.kept)
    assert sorted(r.record_id for r in transformed.kept.collect()) == ["003-4", "003-5", "003-6", "004-7"]
    assert [r.record_id for r in transformed.failed.collect()] == ["002-1"]
    hashed = {r.record_id: r.resale_identifier for r in resale.hash_identifiers(transformed.kept).collect()}
    assert hashed["003-4"] == "448f39f057bbe98860987d8d529913af05548f08fb3395021ed5105d324dd993"
    assert hashed["003-4"] == hashlib.sha256(b"S0192301A").hexdigest()


def test_sampled_dry_run_writes_nothing(spark, data_dir, scratch_dir):
    from quarry.sources.lake import Lake

    lake = Lake(spark, scratch_dir + "/lake")
    sources = resale.ResaleSources.in_folder(data_dir + "/sf0.001")
    cur = resale.ResaleCuration(spark, sources, lake, sample=15, sample_seed=4)
    n = cur.run().count()
    assert 0 < n <= 15
    assert not lake.files.exists(scratch_dir + "/lake")


@pytest.mark.parametrize(
    "as_of, ref, cal",
    [
        (dt.date(2026, 7, 1), "58 years, 4 months", "58 years, 6 months"),
        (dt.date(2026, 7, 17), "58 years, 4 months", "58 years, 5 months"),
        (dt.date(2026, 12, 15), "58 years, -1 months", "58 years, 0 months"),
        (dt.date(2027, 1, 9), "57 years, 10 months", "57 years, 11 months"),
    ],
)
def test_lease_text(spark, as_of, ref, cal):
    df = spark.createDataFrame([(1986,), (None,)], "y bigint")
    rows = df.select(derive.lease_text_reference("y", as_of).alias("r"),
                     derive.lease_text_calendar("y", as_of).alias("c")).collect()
    assert (rows[0].r, rows[0].c) == (ref, cal)
    assert (rows[1].r, rows[1].c) == (None, None)


def test_lease_calendar_floors_at_zero(spark):
    df = spark.createDataFrame([(1900,)], "y bigint")
    row = df.select(derive.lease_text_calendar("y", dt.date(2026, 7, 17)).alias("c")).first()
    assert row.c == "0 years, 0 months"


def test_iqr_example_and_single_row(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("a", None), ("a", float("nan"))],
        "g string, v double",
    )
    flagged = {(r.g, r.v if r.v == r.v else "nan"): r for r in outliers.flag_outliers(df, "v", ["g"]).collect()}
    a = flagged[("a", 10.0)]
    assert (a.q1, a.median, a.q3) == (1.75, 2.5, 4.75)
    assert (a.lower_fence, a.upper_fence) == (-2.75, 9.25)
    assert a.n == 6 and a.is_outlier
    assert not flagged[("a", 3.0)].is_outlier
    assert not flagged[("a", None)].is_outlier and not flagged[("a", "nan")].is_outlier
    b = flagged[("b", 5.0)]
    assert b.iqr == 0.0 and not b.is_outlier


def test_month_calendar_and_coverage(spark):
    df = spark.createDataFrame([("2012-11",), ("2013-01",), ("bad",), (None,)], "month string")
    cal = {r.month: r.in_data for r in profile.month_calendar(df, "month").collect()}
    assert cal == {"2012-11": 1, "2012-12": None, "2013-01": 1}
    cov = {r.year: (r.n_months, r.n_present) for r in profile.year_coverage(profile.month_calendar(df, "month")).collect()}
    assert cov == {2012: (2, 1), 2013: (1, 1)}


def test_key_multiplicity_counts_null_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    got = {r.nb_rows: (r["count"], r.pcnt) for r in dedup.key_multiplicity(df, ["k"]).collect()}
    assert got == {1: (1, 1 / 3), 2: (2, 2 / 3)}


def test_union_diagonal_refuses_type_drift(spark):
    a = spark.createDataFrame([(1,)], "remaining_lease bigint")
    b = spark.createDataFrame([("1",)], "remaining_lease string")
    with pytest.raises(unify.SchemaDriftError) as err:
        unify.union_diagonal({"a": a, "b": b})
    assert any(r[0] == "remaining_lease" and r[-1] is False for r in err.value.report)


def test_union_strict_refuses_other_widths(spark):
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(unify.SchemaDriftError):
        unify.union_strict([a, b])
    assert unify.union_strict([a, a]).count() == 2


def test_whole_value_patterns(spark):
    values = [("2012-01", True), ("2012-13", False), ("2012-01\n", False), (" 2012-01", False),
              ("2012-00", False), ("２０１２-01", False), (None, False)]
    df = spark.createDataFrame(values, "m string, ok boolean")
    for r in df.select("ok", matches_whole("m", WELL_FORMED_MONTH).alias("got")).collect():
        assert r.got == r.ok
    storeys = [("09 TO 07", True), ("1 TO 3", False), ("10 TO 12\n", False), ("07-09", False), (None, False)]
    df = spark.createDataFrame(storeys, "s string, ok boolean")
    for r in df.select("ok", matches_whole("s", WHOLE_STOREY_RANGE).alias("got")).collect():
        assert r.got == r.ok


def test_failure_cases_null_fails_not_null_only(spark):
    df = spark.createDataFrame(
        [("r1", None, "A", "T", "M", "01 TO 03"), ("r2", "2012-13", "A", "T", "M", "1 TO 3"),
         ("r3", "2012-01", "A", "T", "M", "01 TO 03")],
        "record_id string, month string, town string, flat_type string, flat_model string, storey_range string",
    )
    cases = {(r.record_id, r.column_name, r.check) for r in
             validate.failure_cases(df, resale.RESALE_RULES, Domains.learned(), ["record_id"]).collect()}
    assert cases == {("r1", "month", "not_null"), ("r2", "month", "pattern"), ("r2", "storey_range", "pattern")}
    split = validate.quarantine_split(df, resale.RESALE_RULES, Domains.learned())
    assert split.kept.count() + split.failed.count() == 3


def test_injected_faults_give_five_cases_on_five_rows(spark, hand_extracts):
    raw = resale.unify_extracts(hand_extracts).where(F.col("month") != "2025 January")
    corrupted, victims = resale.inject_default_faults(raw)
    cases = validate.failure_cases(corrupted, resale.RESALE_RULES, Domains.learned_from(raw), ["record_id"])
    cases = cases.join(victims, "record_id", "left_semi").collect()
    assert len(cases) == 5 and len({c.record_id for c in cases}) == 5
    assert {c.failure_case for c in cases} == {v for _, v in resale.DEFAULT_FAULTS}


def test_row_index_matches_sorted_order(spark):
    rng = random.Random(7)
    rows = []
    for v in (2, 3, 4):
        line = 0
        for _ in range(rng.randint(50, 400)):
            line += rng.randint(1, 5)
            rows.append((v, line))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "v int, line_no bigint").repartition(5)
    indexed = unify.with_row_index(df, "v", "line_no", "idx", block_lines=100)
    got = [(r.v, r.line_no, r.idx, r._n_rows) for r in indexed.collect()]
    want = sorted(rows)
    assert sorted(got, key=lambda r: r[2]) == [(v, ln, i, len(rows)) for i, (v, ln) in enumerate(want)]


@pytest.mark.parametrize("lines", [
    [n for n in range(-200, 9000) if n % 3 and n // 500 != 7],  # gaps within words and whole words missing
    [n // 2 for n in range(300)],
    [n * 977 for n in range(300)],
    [],
], ids=["gaps", "repeated", "far apart", "none"])
def test_row_index_for_any_line_numbers(spark, lines):
    rows = [(v, line) for line in reversed(lines) for v in (3, 2)]
    indexed = unify.with_row_index(spark.createDataFrame(rows, "v int, line_no bigint").repartition(3), "v", "line_no", "idx")
    got = sorted((r.idx, r.v, r.line_no, r._n_rows) for r in indexed.collect())
    assert got == [(i, v, line, len(rows)) for i, (v, line) in enumerate(sorted(rows))]


def test_record_id_padding_never_truncates(spark):
    df = spark.createDataFrame([(2, 5, 11), (12, 10, 11), (1234, 0, 1)], "v int, i bigint, n bigint")
    got = [r.rid for r in df.select(unify.record_id("v", "i", "n").alias("rid")).collect()]
    assert got == ["002-05", "012-10", "1234-0"]


def test_zfill_and_shapes(spark):
    df = spark.createDataFrame([("19",), ("1234",), ("",), (None,)], "b string")
    assert [r.z for r in df.select(zfill("b", 3).alias("z")).collect()] == ["019", "1234", "000", None]
    df = spark.createDataFrame([("649A",), ("１２３A",), ("01 TO 03",), ("É9",)], "v string")
    assert [r.s for r in df.select(value_shape("v").alias("s")).collect()] == ["999A", "１２３A", "99 AA 99", "A9"]


def test_best_per_key_ranking(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("k", "r1", 5.0), ("k", "r0", 5.0), ("k", "r2", nan), ("k", "r3", None),
         ("n", "r4", None), ("n", "r5", nan), (None, "r6", 1.0), (None, "r7", 2.0)],
        "key string, id string, p double",
    )
    split = dedup.keep_best(df, ["key"], "p", "id")
    assert sorted(r.id for r in split.kept.collect()) == ["r0", "r4", "r7"]
    assert split.kept.count() + split.failed.count() == df.count()


def test_keep_max_ties_keeps_every_tie(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", 3.0), ("b", None), ("c", float("nan"))],
                               "k string, v double")
    got = sorted((r.k, r.n_at_max) for r in dedup.keep_max_ties(df, ["k"], "v").collect())
    assert got == [("a", 2), ("a", 2), ("c", 1)]


def test_rank_correlation_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 300
    a = rng.integers(0, 20, n).astype(float)
    b = a * 2 + rng.integers(0, 15, n)
    c = rng.normal(size=n).round(1)
    d = np.full(n, 4.0)
    a[5] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c, "d": d})
    df = spark.createDataFrame(pdf)
    got = {(r.col_a, r.col_b): (r.n, r.spearman) for r in profile.rank_correlations(df, ["a", "b", "c", "d"]).collect()}
    for (x, y), (n_got, rho) in got.items():
        sub = pdf[[x, y]].dropna()
        assert n_got == len(sub)
        if sub[x].nunique() < 2 or sub[y].nunique() < 2:
            assert rho is None
        else:
            want = sub[x].rank().corr(sub[y].rank())
            assert math.isclose(rho, want, rel_tol=1e-9, abs_tol=1e-12)


def test_pearson_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"x": rng.normal(size=200), "y": rng.normal(size=200)})
    pdf.loc[3, "x"] = np.nan
    got = profile.numeric_correlations(spark.createDataFrame(pdf), ["x", "y"]).first()
    sub = pdf.dropna()
    assert got.n == len(sub)
    assert math.isclose(got.pearson, sub.x.corr(sub.y), rel_tol=1e-9)


def test_cramers_v_matches_brute_force(spark):
    rng = np.random.default_rng(11)
    x = rng.choice(list("abcd"), 500)
    y = np.where(rng.random(500) < 0.6, x, rng.choice(list("xyz"), 500))
    pdf = pd.DataFrame({"p": x, "q": y})
    got = profile.categorical_association(spark.createDataFrame(pdf), ["p", "q"]).first()
    table = pd.crosstab(pdf.p, pdf.q).to_numpy().astype(float)
    n = table.sum()
    expected = np.outer(table.sum(1), table.sum(0)) / n
    chi2 = ((table - expected) ** 2 / expected).sum()
    want = math.sqrt(chi2 / (n * (min(table.shape) - 1)))
    assert got.n == 500 and math.isclose(got.cramers_v, want, rel_tol=1e-9)


def test_histogram_matches_brute_force(spark):
    vals = [1.0, 2.0, 2.5, 3.0, 10.0, float("nan"), None]
    df = spark.createDataFrame([(v, 7.0) for v in vals], "x double, k double")
    got = {(r.column_name, r.bin): r["count"] for r in profile.profile_histogram(df, ["x", "k"], 10).collect()}
    usable = [v for v in vals if v is not None and v == v]
    lo, hi = min(usable), max(usable)
    want = [0] * 10
    for v in usable:
        want[min(9, int(math.floor(10 * (v - lo) / (hi - lo))))] += 1
    assert [got[("x", b)] for b in range(1, 11)] == want
    assert [got[("k", b)] for b in range(1, 11)] == [7] + [0] * 9


def test_numeric_profile_moments(spark):
    vals = [1.0, 2.0, 2.0, 7.0, 0.0, -3.0]
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    r = profile.profile_numeric(df, ["x"]).first()
    arr = np.array(vals)
    m = arr.mean()
    m2, m3, m4 = ((arr - m) ** 2).mean(), ((arr - m) ** 3).mean(), ((arr - m) ** 4).mean()
    assert r.n == 6 and r.n_zero == 1 and r.n_negative == 1
    assert math.isclose(r.std, arr.std(ddof=1))
    assert math.isclose(r.skewness, m3 / m2 ** 1.5) and math.isclose(r.kurtosis, m4 / m2 ** 2 - 3)
    assert (r.q25, r.median, r.q75) == tuple(np.quantile(arr, [0.25, 0.5, 0.75]))


def test_distinct_counts_nan_and_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (float("nan"), "a"), (None, "b"), (-0.0, "b"), (0.0, "a")],
                               "x double, s string")
    got = {r.column_name: r.n_distinct for r in profile.distinct_counts(df).collect()}
    assert got == {"x": 3, "s": 2}
    with_null = {r.column_name: r.n_distinct for r in profile.distinct_counts(df, include_null=True).collect()}
    assert with_null == {"x": 4, "s": 3}


def test_case_variants(spark):
    # An inner non-breaking space makes a different value, not a case variant.
    rows = ["Bedok", "BEDOK", "bedok ", "BEDOK", "Other", "NEW TOWN", "new town", "NEW\u00a0TOWN"]
    df = spark.createDataFrame([(r,) for r in rows], "town string")
    got = {r.normal_form: (r.variants, r.n_rows) for r in profile.case_variants(df, ["town"]).collect()}
    assert got == {"bedok": (["BEDOK", "Bedok", "bedok "], 4), "new town": (["NEW TOWN", "new town"], 2)}


def test_csv_ingest_forces_types(spark, scratch_dir):
    from pyspark.sql.types import DoubleType, StringType

    from quarry.sources.extracts import csv_ingest

    path = scratch_dir + "/extract.csv"
    with open(path, "w") as fh:
        fh.write("month,block,floor_area_sqm,resale_price,lease_commence_date\n")
        fh.write("2012-01,19,70,230000,1986\n2012-02,0019A,68.5,240500,1990\n")
    df = csv_ingest(spark, path, {"block": StringType(), "floor_area_sqm": DoubleType(), "resale_price": DoubleType()})
    types = dict(df.dtypes)
    assert types["block"] == "string" and types["resale_price"] == "double" and types["floor_area_sqm"] == "double"
    assert types["lease_commence_date"] in ("int", "bigint")
    assert [r.block for r in df.collect()] == ["19", "0019A"]


def test_relational_helpers(spark):
    from quarry.operators import relational

    df = spark.createDataFrame(
        [("2011-12", "A", 1.0), ("2012-01", None, 2.0), ("2016-12", "B", float("nan")), (None, "A", 3.0)],
        "month string, town string, x double",
    )
    assert relational.period_scope(df, "month", "2012-01", "2016-12").count() == 2
    assert relational.drop_nulls_except(df, ["town"]).count() == 3


def test_sampling_operators(spark):
    from quarry.operators import sampling

    df = spark.createDataFrame([(f"r{i}", i % 3, f"g{i % 4}") for i in range(60)], "id string, s int, g string")
    a = {r.id for r in sampling.sample_n(df, 10, "id", 7).collect()}
    b = {r.id for r in sampling.sample_n(df, 20, "id", 7).collect()}
    want = sorted(range(60), key=lambda i: (hashlib.md5(f"7:r{i}".encode()).hexdigest(), f"r{i}"))
    assert a == {f"r{i}" for i in want[:10]} and a <= b
    strat = sampling.stratified_sample(df, "s", 7, "id", 3).collect()
    counts = {}
    for r in strat:
        counts[r.s] = counts.get(r.s, 0) + 1
    assert counts == {0: 2, 1: 2, 2: 2}
    group = sampling.sample_group(df, ["g"], 4).collect()
    picked = min(("g0", "g1", "g2", "g3"), key=lambda g: (hashlib.md5(f"4:{g}".encode()).hexdigest(), g))
    assert {r.g for r in group} == {picked} and len(group) == 15


def test_retention_and_digest_audit(spark):
    from quarry.operators import audit

    before = spark.range(10)
    r = audit.retention_ratio(before, before.where("id < 4"), "filter").first()
    assert (r.step, r.before, r.after, r.ratio) == ("filter", 10, 4, 0.4)
    empty = audit.retention_ratio(before.where("id < 0"), before.where("id < 0")).first()
    assert empty.ratio is None
    plain = spark.createDataFrame([("a", "S1"), ("b", "S2"), ("c", None)], "id string, v string")
    hashed = plain.withColumn("v", F.sha2("v", 256))
    ok = audit.digest_audit(plain, hashed, "id", "v").first()
    assert ok.ok and ok.n_rows == 3 and ok.n_distinct_identifier == 3
    bad = audit.digest_audit(plain, hashed.where("id != 'a'"), "id", "v").first()
    assert not bad.ok
