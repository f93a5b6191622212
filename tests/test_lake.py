"""Committed zones: invisible until complete, replaced whole, reused only when current."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quarry.plans import resale
from quarry.sources.lake import Lake
from quarry.sources.publish import publish


def test_zone_commit_and_replace(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    assert lake.latest("z") is None
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "n int, p string")
    first = lake.write("z", df, ["p"], "fp1")
    assert first.rows == 3 and lake.is_current("z", "fp1") and not lake.is_current("z", "fp2")
    assert lake.read("z").columns == ["n", "p"]
    second = lake.write("z", df.where("n > 1"), ["p"], "fp2")
    assert second.runs != first.runs
    assert sorted(r.n for r in lake.read("z").collect()) == [2, 3]
    assert sorted(r.n for r in lake.read_commit(first).collect()) == [1, 2, 3]
    # An earlier state with the wanted fingerprint is taken up again instead of written anew.
    assert lake.is_current("z", "fp1") and lake.latest("z").runs == first.runs


def test_uncommitted_write_is_invisible(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    df = spark.createDataFrame([(1,)], "n int")
    lake.write("z", df, [], "fp1")
    # A stopped writer leaves a run without a marker.
    df.write.parquet(lake.zone_dir("z") + "/run=1")
    assert lake.read("z").count() == 1 and lake.latest("z").fingerprint == "fp1"


def test_update_replaces_only_partitions_with_other_rows(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    rows = [(1, "it's"), (1, "it's"), (2, "b"), (3, "c"), (4, "d"), (None, None)]
    first = lake.write("z", spark.createDataFrame(rows, "n int, p string"), ["p"], "fp1")
    new = [(1, "it's"), (2, "b"), (5, "e"), (None, None)]  # once instead of twice, the same, new, the same
    changes = lake.update("z", spark.createDataFrame(new, "n int, p string"), "coalesce(p <> 'd', true)", "fp2")
    assert {c["p"]: c["change"] for c in changes} == {"it's": "rewritten", "c": "removed", "e": "new"}
    assert sorted(lake.read("z").collect(), key=str) == sorted([(1, "it's"), (2, "b"), (4, "d"), (5, "e"), (None, None)], key=str)
    assert lake.latest("z").rows == 5
    files = {r.p: r.f for r in lake.read("z").select("p", F.input_file_name().alias("f")).collect()}
    old = f"run={first.runs[0][0]}/"
    assert {p for p, f in files.items() if old in f} == {"b", "d", None}
    assert lake.update("z", lake.read("z"), "true", "fp3") == [] and lake.is_current("z", "fp3")


def test_empty_zone_reads_back_with_schema(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    empty = spark.createDataFrame([], "n int, p string")
    lake.write("z", empty, ["p"], "fp")
    back = lake.read("z")
    assert back.count() == 0 and back.columns == ["n", "p"]


def test_rerun_reuses_zones_and_resumes(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    lake = Lake(spark, scratch_dir + "/lake")
    first = resale.ResaleCuration(spark, sources, lake).run()
    rows = sorted(repr(tuple(r)) for r in first.collect())
    commits = {z: lake.latest(z).runs for z in resale.ZONE_PARTITIONS}
    # A stop after the cleaned zones: drop the later commits by starting a new lake
    # that shares the committed early zones through a fresh run of the same inputs.
    again = resale.ResaleCuration(spark, sources, lake).run()
    assert sorted(repr(tuple(r)) for r in again.collect()) == rows
    assert {z: lake.latest(z).runs for z in resale.ZONE_PARTITIONS} == commits


def test_resume_after_partial_run(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    full = Lake(spark, scratch_dir + "/full")
    want = sorted(repr(tuple(r)) for r in resale.ResaleCuration(spark, sources, full).run().collect())
    lake = Lake(spark, scratch_dir + "/partial")
    partial = resale.ResaleCuration(spark, sources, lake)
    partial.cleaned()  # the run stops here
    raw_commit = lake.latest("raw").runs
    got = sorted(repr(tuple(r)) for r in resale.ResaleCuration(spark, sources, lake).run().collect())
    assert got == want
    assert lake.latest("raw").runs == raw_commit
    for zone in resale.ZONE_PARTITIONS:
        a = sorted(repr(tuple(r)) for r in full.read(zone).collect())
        b = sorted(repr(tuple(r)) for r in lake.read(zone).collect())
        assert a == b, zone


def test_publish_checks_contract(spark, scratch_dir):
    lake = Lake(spark, scratch_dir + "/lake")
    df = spark.createDataFrame([("x", 1, "2016-01")], "record_id string, tabling_version int, month string")
    lake.write("hashed", df, ["tabling_version", "month"], "fp")
    contract = [("record_id", "string"), ("tabling_version", "int"), ("month", "string")]
    report = publish(spark, lake, "hashed", "published_ok", contract, ["tabling_version", "month"])
    assert all(r.problem is None for r in report.collect())
    assert spark.sql("SELECT count(*) FROM published_ok WHERE month = '2016-01'").first()[0] == 1
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.sql("SELECT * FROM published_ok WHERE month = '2016-01' AND tabling_version = 1").explain()
    plan = out.getvalue()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]
    bad = [("record_id", "bigint"), ("tabling_version", "int"), ("extra_col", "string")]
    refused = publish(spark, lake, "hashed", "published_bad", bad, ["tabling_version"])
    assert {r.column_name: r.problem for r in refused.collect()} == {
        "record_id": "type", "tabling_version": None, "extra_col": "missing", "month": "extra"}
    assert not spark.catalog.tableExists("published_bad")


def test_csv_landed_extracts_give_the_same_raw(spark, data_dir, scratch_dir):
    parquet_sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    csv_paths = {}
    for version, path in parquet_sources.extracts.items():
        target = f"{scratch_dir}/csv/v{version}"
        (spark.read.parquet(path).coalesce(1).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(target))
        csv_paths[version] = target
    csv_sources = resale.ResaleSources(csv_paths, fmt="csv")
    from_parquet = resale.ResaleCuration(spark, parquet_sources, Lake(spark, scratch_dir + "/a")).raw()
    from_csv = resale.ResaleCuration(spark, csv_sources, Lake(spark, scratch_dir + "/b")).raw()
    assert from_csv.dtypes == from_parquet.dtypes
    assert sorted(repr(tuple(r)) for r in from_csv.collect()) == sorted(repr(tuple(r)) for r in from_parquet.collect())


def test_a_finished_lake_is_not_audited_again(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    lake = Lake(spark, scratch_dir)
    resale.ResaleCuration(spark, sources, lake).hashed()
    # Spark lists a zone's many month folders in a job of its own, which isn't meant here.
    listing = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    spark.conf.set(listing, 1000)
    spark.sparkContext.setJobGroup("second run", "must stay empty")
    try:
        resale.ResaleCuration(spark, sources, lake).hashed()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("second run")
    finally:
        spark.sparkContext.setJobGroup("tests", "")
        spark.conf.unset(listing)


def test_a_repeated_identifier_stops_the_run(spark, data_dir, scratch_dir, monkeypatch):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    cur = resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir))
    monkeypatch.setattr(resale, "hash_identifiers", lambda df, salt: df.withColumn("resale_identifier", F.lit("same")))
    for _ in range(2):  # a failed audit isn't recorded as passed
        with pytest.raises(resale.InvariantError):
            cur.hashed()


def test_domains_are_written_before_rows_are_validated_against_them(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "odd"))
    lake = Lake(spark, scratch_dir)
    cur = resale.ResaleCuration(spark, sources, lake)
    valid = cur.validated()
    assert lake.latest("learned_domains").runs[0][0] < lake.latest("validated").runs[0][0]
    learned = {(r.column_name, r.value) for r in lake.read("learned_domains").collect()}
    assert learned == {(c, r[c]) for c in resale.DOMAIN_COLUMNS for r in cur.raw().select(c).dropna().distinct().collect()}
    assert valid.count() + cur.validation_rejects().count() == cur.raw().count()


def test_files_have_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("quarry.sources.lake.ROWS_PER_FILE", 10)
    lake = Lake(spark, scratch_dir)
    lake.write("numbers", spark.range(0, 100, 1, 1), [], "fp")
    per_file = lake.read("numbers").groupBy(F.input_file_name()).count().collect()
    assert [r["count"] for r in per_file] == [10] * 10


def test_rows_are_not_sorted_by_partition_before_they_are_written(spark, scratch_dir, monkeypatch):
    name, parquet, open_files = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(self, path, *args, **kwargs):
        open_files.append(int(spark.conf.get(name)))
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(name)
    # More partitions than a task keeps open.
    rows = spark.range(400).selectExpr("id", "cast(id % 40 as int) AS k")
    lake = Lake(spark, scratch_dir)
    lake.write("zone", rows, ["k"], "f")
    assert open_files[0] > 0 and spark.conf.get(name) == before
    assert sorted(map(tuple, lake.read("zone").collect())) == sorted(map(tuple, rows.collect()))


def test_tasks_of_a_write_do_not_grow_with_the_tables_it_reads(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("quarry.sources.lake.ROWS_PER_FILE", 10)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    partitions, was_merged = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(merged)
    lake = Lake(spark, scratch_dir)
    lake.write("numbers", spark.range(0, 4000, 1, 1), [], "fp")  # 400 files
    numbers = lake.read("numbers")
    spark.conf.set(merged, "false")
    try:
        lake.write("read", numbers.withColumn("task", F.spark_partition_id()), [], "fp")
        lake.write("shuffled", numbers.repartition("id").withColumn("task", F.spark_partition_id()), [], "fp")
    finally:
        spark.conf.set(merged, was_merged)
    for zone in ("read", "shuffled"):
        per_task = [r["count"] for r in lake.read(zone).groupBy("task").count().collect()]
        assert sum(per_task) == 4000 and max(per_task) <= 150, zone
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
