"""Feed streams: exactly-once results across restarts, dedup, upsert and lateness."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from quarry.streaming import feed
from quarry.streaming.feed import FEED_SCHEMA, FeedJob


def _msg(msg_id, day, month, town="ALPHA", price=100.0, block="1"):
    # Made-up feed messages for the test.
    return (msg_id, dt.datetime(2017, 1, 1) + dt.timedelta(days=day), month, town, "3 ROOM", block, "ST 1",
            "01 TO 03", 70.0, "Model A", 1990, 70, price)


def _domains(spark, path):
    rows = [("town", "ALPHA"), ("flat_type", "3 ROOM"), ("flat_model", "Model A")]
    spark.createDataFrame(rows, "column_name string, allowed_value string").write.parquet(path)


def test_feed_jobs_survive_restart(spark, scratch_dir):
    feed_dir = scratch_dir + "/feed"
    dom = scratch_dir + "/domains"
    _domains(spark, dom)
    first = [_msg(1, 0, "2017-01"), _msg(1, 0, "2017-01"), _msg(2, 1, "2017-01", price=90.0),
             _msg(3, 2, "2017-01", town="BETA"), _msg(4, 70, "2017-01", price=120.0)]
    spark.createDataFrame(first, FEED_SCHEMA).coalesce(1).write.parquet(feed_dir + "/part=1")
    job = FeedJob(spark, feed_dir, dom, scratch_dir + "/jobs")
    assert sorted(r.msg_id for r in feed.dedup_feed(job).collect()) == [1, 2, 3, 4]
    assert sorted(r.msg_id for r in feed.validate_feed(job).collect()) == [1, 2, 4]
    counts = {r.month: (r.n_on_time, r.n_late) for r in feed.monthly_counts(job).collect()}
    assert counts == {"2017-01": (2, 1)}
    # More messages arrive, including a repeat of an already processed one.
    second = [_msg(4, 70, "2017-01", price=120.0), _msg(5, 71, "2017-02", price=50.0),
              _msg(6, 72, "2017-01", price=130.0)]
    spark.createDataFrame(second, FEED_SCHEMA).coalesce(1).write.parquet(feed_dir + "/part=2")
    assert sorted(r.msg_id for r in feed.dedup_feed(job).collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.msg_id for r in feed.validate_feed(job).collect()) == [1, 2, 4, 5, 6]
    counts = {r.month: (r.n_on_time, r.n_late) for r in feed.monthly_counts(job).collect()}
    assert counts == {"2017-01": (2, 2), "2017-02": (1, 0)}


def test_message_files_have_a_bounded_number_of_rows(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("quarry.streaming.feed.ROWS_PER_FILE", 10)
    _domains(spark, scratch_dir + "/domains")
    rows = [_msg(i, 0, "2017-01") for i in range(400)]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(scratch_dir + "/feed/part=1")
    stored = FeedJob(spark, scratch_dir + "/feed", scratch_dir + "/domains", scratch_dir + "/jobs").received()
    per_file = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 400 and max(per_file) <= 10


def test_upsert_keeps_best_message_per_sale(spark, scratch_dir):
    feed_dir = scratch_dir + "/feed"
    dom = scratch_dir + "/domains"
    _domains(spark, dom)
    rows = [_msg(1, 0, "2017-01", price=100.0), _msg(2, 1, "2017-01", price=110.0),
            _msg(3, 2, "2017-01", price=110.0), _msg(4, 3, "2017-02", price=None, block="9"),
            _msg(5, 4, "2017-02", price=float("nan"), block="9")]
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(feed_dir + "/part=1")
    job = FeedJob(spark, feed_dir, dom, scratch_dir + "/jobs")
    assert sorted(r.msg_id for r in feed.upsert_sales(job).collect()) == [2, 4]
    more = [_msg(6, 5, "2017-01", price=105.0), _msg(7, 6, "2017-01", price=200.0, block="2")]
    spark.createDataFrame(more, FEED_SCHEMA).coalesce(1).write.parquet(feed_dir + "/part=2")
    assert sorted(r.msg_id for r in feed.upsert_sales(job).collect()) == [2, 4, 7]


def forget_last_batch(job: FeedJob, table: str) -> None:
    done = f"{job.root}/{table}-progress/commits"
    last = max((n for n in os.listdir(done) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{done}/{name}")


def test_messages_out_of_order_repeated_and_replayed(spark, scratch_dir):
    feed_dir, dom = scratch_dir + "/feed", scratch_dir + "/domains"
    _domains(spark, dom)
    job = FeedJob(spark, feed_dir, dom, scratch_dir + "/jobs")

    def deliver(part: int, *messages) -> None:
        spark.createDataFrame(list(messages), FEED_SCHEMA).coalesce(1).write.parquet(f"{feed_dir}/part={part}")

    deliver(1, _msg(30, 30, "2017-01"), _msg(31, 31, "2017-01", block="2"))
    assert sorted(r.msg_id for r in feed.dedup_feed(job).collect()) == [30, 31]
    # An older file arrives after a newer one, with a message that was delivered before.
    deliver(2, _msg(10, 10, "2017-01", block="3"), _msg(30, 30, "2017-01"))
    assert sorted(r.msg_id for r in feed.dedup_feed(job).collect()) == [10, 30, 31]
    # A stop before the batch was recorded as done makes the stream run it again.
    forget_last_batch(job, "messages")
    assert sorted(r.msg_id for r in feed.dedup_feed(job).collect()) == [10, 30, 31]
    assert sorted(r.msg_id for r in feed.upsert_sales(job).collect()) == [10, 30, 31]


def test_deadline_is_in_utc_whatever_the_session_says(spark, scratch_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Singapore")
        limit = spark.sql("SELECT '2017-01' AS month").select(feed.deadline().cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert limit == int(dt.datetime(2017, 3, 1, tzinfo=dt.timezone.utc).timestamp())


def plain_history(messages: list[tuple]) -> set[tuple]:
    """One sorted pass over all messages of a sale (here told apart by block)."""
    found = set()
    for block in {m[5] for m in messages}:
        distinct = sorted({(m[1], m[0], repr(m[12])) for m in messages if m[5] == block})
        opening = [m for i, m in enumerate(distinct) if i == 0 or distinct[i - 1][2] != m[2]]
        for number, (start, msg_id, price) in enumerate(opening, 1):
            found.add((msg_id, block, price, number, start, opening[number][0] if number < len(opening) else None))
    return found


def test_price_history_equals_one_sorted_pass_however_messages_arrive(spark, scratch_dir):
    rng = random.Random(11)
    prices = [100.0, 100.0, 110.0, None, float("nan"), 0.0]
    messages = [_msg(i, rng.randrange(40), "2017-01", price=rng.choice(prices), block=rng.choice(["1", "2", '"3"', None]))
                for i in range(80)]
    rng.shuffle(messages)
    feed_dir = scratch_dir + "/feed"
    job = FeedJob(spark, feed_dir, "", scratch_dir + "/jobs")
    for part in range(4):
        # Each delivery repeats some messages of those before it.
        rows = messages[part * 20:part * 20 + 20] + rng.sample(messages[:part * 20 + 20], 5)
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{feed_dir}/part={part}")
        if part == 3:
            forget_last_batch(job, "prices")
        found = feed.price_history(job).collect()
        assert {(r.msg_id, r.block, repr(r.resale_price), r.version_no, r.valid_from, r.valid_to) for r in found} == \
            plain_history(messages[:part * 20 + 20])
        assert len(found) == len({r.msg_id for r in found})
    assert {r.remaining_lease for r in found} == {70} and {r.floor_area_sqm for r in found} == {70.0}
