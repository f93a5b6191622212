"""Fault injection through the whole run, and the feed fold against a full recomputation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quarry.operators.validate import Domains
from quarry.plans import resale
from quarry.plans.feed_fold import feed_as_prepared, fold_feed
from quarry.plans.refresh import refresh_version
from quarry.sources.lake import Lake
from quarry.streaming import feed
from quarry.streaming.feed import FeedJob


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_fault_injection_quarantines_five_more_rows(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    clean = resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir + "/clean"))
    faulty = resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir + "/faulty"), inject_faults=True)
    clean_rejects = {r.record_id for r in clean.validation_rejects().collect()}
    faulty_rejects = faulty.validation_rejects().collect()
    extra = [r for r in faulty_rejects if r.record_id not in clean_rejects]
    assert len(extra) == 5
    bad = {v for _, v in resale.DEFAULT_FAULTS}
    assert all(bad & {r.month, r.town, r.flat_type, r.flat_model, r.storey_range} for r in extra)
    assert faulty.validated().count() == clean.validated().count() - 5
    faulty.hashed()


def test_feed_fold_matches_full_recomputation(spark, data_dir, scratch_dir):
    src = os.path.join(data_dir, "sf0.001")
    sources = resale.ResaleSources.in_folder(src)
    all_msgs = spark.read.parquet(sources.feed)
    feed_dir = scratch_dir + "/feed"
    early = all_msgs.where(F.col("delivered_at") < F.lit("2018-01-01").cast("timestamp"))
    late = all_msgs.where(~(F.col("delivered_at") < F.lit("2018-01-01").cast("timestamp")))
    early.write.parquet(feed_dir + "/part=1")
    cur = resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir + "/lake"))
    job = FeedJob(spark, feed_dir, sources.domain_values, scratch_dir + "/jobs")
    fold_feed(cur, feed.validate_feed(job))
    late.write.parquet(feed_dir + "/part=2")
    folded = fold_feed(cur, feed.validate_feed(job))
    # The same result computed in one go, without the month bookkeeping.
    msgs = all_msgs.dropDuplicates(["msg_id"])
    passing = resale.validate.quarantine_split(msgs, feed.FEED_RULES, Domains.supplied(spark.read.parquet(sources.domain_values))).kept
    cleaned = cur.cleaned().unionByName(resale.clean(feed_as_prepared(passing, cur.as_of)).kept)
    want = resale.hash_identifiers(resale.transform(cleaned).kept)
    assert _rows(folded) == _rows(want)


def plain_changes(before: list, after: list, keys: list[str]) -> tuple:
    """Kept, rewritten and removed partitions, by comparing their sorted rows."""
    def partitions(rows: list) -> dict:
        found: dict = {}
        for row in rows:
            found.setdefault(tuple(row[k] for k in keys), []).append(repr(row))
        return {key: sorted(texts) for key, texts in found.items()}

    old, new = partitions(before), partitions(after)
    rewritten, removed = {k for k in new if new[k] != old.get(k)}, old.keys() - new.keys()
    months = sorted({k[1] for k in rewritten | removed}) if len(keys) > 1 else None
    return len(new) - len(rewritten), len(rewritten), len(removed), months


def test_refreshing_twice_and_folding_keep_all_versions(spark, data_dir, scratch_dir):
    sources = resale.ResaleSources.in_folder(os.path.join(data_dir, "sf0.001"))
    revised = os.path.join(data_dir, "sf0.001", "resale_v4_revised.parquet")
    cur = resale.ResaleCuration(spark, sources, Lake(spark, scratch_dir + "/lake"))
    cur.hashed()
    before = {zone: cur.zone(zone).collect() for zone in resale.ZONE_PARTITIONS}
    cur, same = refresh_version(cur, 4, sources.extracts[4])
    assert all((r.n_rewritten, r.n_removed) == (0, 0) for r in same.collect())
    cur, report = refresh_version(cur, 4, revised)
    assert {r.zone: tuple(r)[1:] for r in report.collect()} == {
        zone: plain_changes(rows, cur.zone(zone).collect(), resale.ZONE_PARTITIONS[zone]) for zone, rows in before.items()}
    fresh_sources = resale.ResaleSources({**sources.extracts, 4: revised})
    fresh = resale.ResaleCuration(spark, fresh_sources, Lake(spark, scratch_dir + "/fresh"))
    fresh.hashed()
    for zone in resale.ZONE_PARTITIONS:
        assert _rows(cur.lake.read(zone)) == _rows(fresh.lake.read(zone)), zone
    messages = feed.validate_feed(FeedJob(spark, sources.feed, sources.domain_values, scratch_dir + "/jobs"))
    assert _rows(fold_feed(cur, messages)) == _rows(fold_feed(fresh, messages))


def test_refresh_without_rejected_rows(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sources = resale.ResaleSources.in_folder(folder)
    clean = {}
    for version, path in sources.extracts.items():
        rows = spark.read.parquet(path)
        split = resale.validate_raw(rows).kept
        clean[version] = f"{scratch_dir}/v{version}"
        split.select(*rows.columns).write.parquet(clean[version])
    lake = Lake(spark, scratch_dir + "/lake")
    cur = resale.ResaleCuration(spark, resale.ResaleSources(clean), lake)
    cur, _ = refresh_version(cur, 4, clean[4])
    assert lake.read("validation_rejects").count() == 0
    assert lake.read("raw").count() == sum(spark.read.parquet(p).count() for p in clean.values())
