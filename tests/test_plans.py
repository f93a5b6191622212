"""Plan checks: jobs stay in the JVM, never pair all rows, and reduce before shuffling."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import audit, dedup, profile, sampling, unify
from quarry.plans import resale
from quarry.plans import resale_jobs as jobs
from quarry.plans.refresh import refresh_version
from quarry.sources.lake import Lake

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]

BATCH_JOBS = [
    "unify_extracts", "validate_quarantine", "clean_stage", "transform_stage", "hash_stage",
    "validation_failure_cases", "validate_supplied_domains", "iqr_outliers", "cohort_fences",
    "profile_columns", "profile_numeric", "profile_histogram", "profile_top_values", "numeric_correlations",
    "rank_correlations", "categorical_association", "profile_alerts", "value_shapes", "case_variants",
    "composite_max_ties", "composite_key_multiplicity", "duplicate_composite_rows", "cross_version_duplicates",
    "identifier_multiplicity", "identifier_collisions", "month_gaps", "extract_coverage", "sample_rows",
    "stratified_sample", "spot_check_group", "approx_distinct_profile", "approx_cohort_quartiles",
    "quality_by_month", "reject_reasons", "load_landed_csv", "sale_duplicate_clusters", "price_per_sqm_by_town_year",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="extended")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_plan_stays_in_jvm_and_pairs_nothing(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_dedup_reduces_per_key_before_the_shuffle(spark, data_dir):
    cur = resale.curation_for(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(resale.clean(cur.prepared()).kept)
    physical = plan.split("== Physical Plan ==")[1]
    # One group limit before the exchange (partial) and one after it (final).
    assert physical.count("WindowGroupLimit") == 2
    plan = _plan(resale.transform(cur.cleaned()).kept)
    assert plan.split("== Physical Plan ==")[1].count("WindowGroupLimit") == 2


def test_raw_scans_are_pruned(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    plan = _plan(jobs.rows_per_version(spark, src))
    assert "ReadSchema: struct<>" in plan
    plan = _plan(jobs.month_span_per_version(spark, src))
    assert "ReadSchema: struct<month:string>" in plan


def test_raw_is_numbered_in_as_many_tasks_as_its_rows_need(spark, monkeypatch):
    monkeypatch.setattr(unify, "ROWS_PER_TASK", 10)
    lines = spark.range(1000).select(F.lit(2).alias("version"), F.col("id").alias("line_no"))
    numbered = unify.with_row_index(lines, "version", "line_no", block_lines=5)
    # Rows stay in the tasks that read them; only those that must be sorted are dealt out.
    assert "REPARTITION_BY_NUM" not in _plan(numbered) and "row_number" not in _plan(numbered)
    assert numbered.where("row_index <> line_no OR _n_rows <> 1000").count() == 0
    far_apart = lines.withColumn("line_no", F.col("line_no") * 1000)
    dealt = unify.with_row_index(far_apart, "version", "line_no", block_lines=5000)
    assert "REPARTITION_BY_NUM" in _plan(dealt) and ", 100), REPARTITION_BY_NUM" in _plan(dealt)
    assert dealt.where("row_index * 1000 <> line_no OR _n_rows <> 1000").count() == 0


def test_validated_rows_are_written_where_they_are_read(spark, data_dir, scratch_dir, monkeypatch):
    moved, write = {}, Lake._write_run

    def watched(self, zone, df, partition_by, clustered):
        moved[zone] = not clustered
        return write(self, zone, df, partition_by, clustered)

    monkeypatch.setattr(Lake, "_write_run", watched)
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir)).validated()
    assert not moved["validated"]


def test_digests_and_rejects_are_written_where_they_are_made(spark, data_dir, scratch_dir, monkeypatch):
    moved, write = {}, Lake._write_run

    def watched(self, zone, df, partition_by, clustered):
        moved.setdefault(zone, set()).add(not clustered)
        return write(self, zone, df, partition_by, clustered)

    monkeypatch.setattr(Lake, "_write_run", watched)
    src = os.path.join(data_dir, "sf0.001")
    cur = resale.ResaleCuration(spark, resale.ResaleSources.in_folder(src), Lake(spark, scratch_dir))
    refresh_version(cur, 4, f"{src}/resale_v4_revised.parquet")
    for zone in ("raw", "validated", "composite_rejects", "identifier_rejects", "hashed"):
        assert moved[zone] == {False}, zone


def test_ties_are_matched_once(spark):
    rows = spark.createDataFrame([(1, "a", 2.0), (2, "a", 2.0), (3, "a", 1.0), (4, None, float("nan")), (5, None, 9.0), (6, "b", None),
                                  (7, "c", 0.0), (8, "c", -0.0)], "id int, k string, v double")
    found = dedup.keep_max_ties(rows, ["k"], "v")
    assert _plan(found).split("== Physical Plan ==")[1].count("Join") == 1
    assert sorted((r.id, r.n_at_max) for r in found.collect()) == [(1, 2), (2, 2), (4, 1), (7, 2), (8, 2)]


def test_a_stratified_sample_ranks_ids_alone(spark):
    rows = spark.range(100).selectExpr("cast(id as string) AS id", "id % 2 AS part", "repeat('x', 100) AS long_text")
    drawn = sampling.stratified_sample(rows, "part", 10, "id", 1)
    ranked = _plan(drawn).split("== Physical Plan ==")[1].split("Window", 1)[1]
    assert "repeat" not in ranked and "xxx" not in ranked
    assert drawn.columns == rows.columns and sorted(r.part for r in drawn.collect()) == [0] * 5 + [1] * 5


def test_group_means_go_to_the_sales(spark, data_dir):
    cleaned = resale.curation_for(spark, os.path.join(data_dir, "sf0.001")).cleaned()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(resale.with_identifier(cleaned))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_collisions_copy_kinds_of_sales_and_not_sales(spark, data_dir):
    plan = _plan(jobs.identifier_collisions(spark, os.path.join(data_dir, "sf0.001"))).split("== Physical Plan ==")[1]
    assert "HashAggregate(keys=[resale_identifier" in plan.partition("Expand")[2]


def test_rows_find_their_key_by_its_hash(spark):
    rows = spark.createDataFrame([(1, 0.0, None), (2, -0.0, None), (3, float("nan"), "a"), (4, float("nan"), "a"), (5, 1.0, "a")],
                                 "id int, x double, y string")
    found = dedup.duplicate_rows(rows, ["x", "y"])
    assert "xxhash64" in _plan(found)
    assert sorted((r.id, r.nb_rows) for r in found.collect()) == [(i, 2) for i in range(1, 5)]


@pytest.mark.parametrize("name", ["profile_columns", "profile_alerts", "value_shapes", "frequent_values"])
def test_profiles_copy_no_row_per_column(spark, name):
    rows = spark.createDataFrame([("a1", 1.0), ("b2", None), ("a1", 1.0)], "t string, x double")
    found = {
        "profile_columns": lambda: [profile.profile_columns(rows)],
        "profile_alerts": lambda: [profile.profile_alerts(rows)],
        "value_shapes": lambda: [profile.value_shapes(rows, ["t"])],
        "frequent_values": lambda: [profile.profile_top_values(rows, ["t"]), profile.case_variants(rows, ["t"])],
    }[name]()
    for df in found:
        plan = _plan(df).split("== Physical Plan ==")[1]
        counted = plan.partition("HashAggregate(keys=[t#")[2]
        assert counted and "Generate" not in counted


def test_duplicated_rows_are_found_by_their_digest(spark):
    nan = float("nan")
    rows = spark.createDataFrame([
        (1, "a", None, 0.0), (2, "a", None, -0.0), (3, None, "a", 0.0), (4, "a", "a", nan), (5, "a", "a", nan), (6, None, None, None),
    ], "id int, s string, t string, x double")
    overview = profile.profile_overview(rows, ["id"])
    assert "xxhash64" in _plan(overview)
    assert overview.first().n_duplicate_rows == 2


def test_digests_are_compared_as_bytes(spark):
    digests = spark.createDataFrame([("00ff",), ("00ff",), ("ff00",), (None,)], "d string")
    found = audit.distinct_digests(digests, "d")
    assert "unhex" in _plan(found) and found.first()[0] == 3
