"""Folding the delivery feed into the curated zones, one month at a time.

Feed months lie after the extracts' 2012-2016 scope, so feed sales never
share a composite key with extract sales: the zone ``with_feed/cleaned`` holds
the cleaned feed sales alone.  A fold cleans only the months whose
validated messages changed since the last fold (late messages reopen their
month).  The resale identifier ignores the year, so a new month can change
which sale keeps an identifier; ``with_feed/transformed``, its rejects and
``with_feed/hashed`` cover extract and feed sales, and are kept in step for
the calendar months that changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import dedup, derive
from quarry.plans import resale
from quarry.plans.refresh import IdentifierZones, any_of
from quarry.plans.resale import CLEAN_COLUMNS, ResaleCuration
from quarry.sources.lake import fingerprint

FEED_VERSION = 5


def feed_as_prepared(messages: DataFrame, as_of: dt.date) -> DataFrame:
    """Validated feed messages in the cleaned-stage shape (before dedup).

    Feed rows are tagged version 5 and numbered by message: ``005-`` followed
    by the zero-padded ``msg_id``, so they sort after every extract row.
    """
    return messages.select(
        F.concat(F.lit(f"{FEED_VERSION:03d}-"), F.lpad(F.col("msg_id").cast("string"), 19, "0")).alias("record_id"),
        "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm", "flat_model",
        F.col("lease_commence_date").alias("lease_commence_year"),
        "resale_price",
        F.lit(FEED_VERSION).cast("int").alias("tabling_version"),
        derive.lease_text_reference("lease_commence_date", as_of).alias("remaining_lease"),
    ).select(*CLEAN_COLUMNS)


def fold_feed(cur: ResaleCuration, messages: DataFrame) -> DataFrame:
    """Fold validated, distinct feed messages into the ``with_feed/*`` zones; return the hashed rows."""
    lake = cur.lake
    base = cur.cleaned()  # brings the batch zones up to date (reused when current)
    # One small row per month summarising its messages; a month is redone when it changes.
    found = {
        r.month: f"{r.n}:{r.h}"
        for r in messages.groupBy("month").agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*messages.columns).cast("decimal(20,0)")).alias("h")).collect()
    }
    cleaned, transformed = "with_feed/cleaned", "with_feed/transformed"
    rejects, hashed = "with_feed/identifier_rejects", "with_feed/hashed"
    fp = fingerprint("with_feed", cur.fingerprint_of("cleaned"), found)

    def changed_since(months: dict[str, str]) -> set[str]:
        return {m for m in found.keys() | months.keys() if found.get(m) != months.get(m)}

    state = lake.latest(cleaned)
    scope = any_of("month", changed_since(state.info if state else {}))
    kept = resale.clean(feed_as_prepared(messages.where(scope), cur.as_of)).kept
    if state is None:
        lake.write(cleaned, kept, ["tabling_version", "month"], fp, info=found)
    elif state.fingerprint != fp:
        lake.update(cleaned, kept, scope, fp, info=found)

    folded = base.unionByName(lake.read(cleaned))
    fps = {zone: fingerprint(zone, fp, cur.fingerprint_of("hashed")) for zone in (transformed, rejects, hashed)}
    last = lake.latest(hashed)
    info = {"base": cur.fingerprint_of("hashed"), "months": found}
    if last is None or last.info["base"] != info["base"]:
        lake.write(transformed, resale.transform(folded).kept, ["tabling_version", "month"], fps[transformed])
        lake.write(rejects, dedup.losers(folded, lake.read(transformed), "record_id"), ["tabling_version"], fps[rejects])
        lake.write(hashed, resale.hash_identifiers(lake.read(transformed), cur.salt), ["tabling_version", "month"], fps[hashed],
                   info=info)
    elif last.fingerprint != fps[hashed]:
        IdentifierZones(lake, transformed, rejects, hashed, cur.salt).update(folded, changed_since(last.info["months"]), fps, info)
    return lake.read(hashed)
