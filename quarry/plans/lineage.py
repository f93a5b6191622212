"""From a published sale back to the extract lines it stands for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.resale import COMPOSITE_KEY, RECORD_ID, SCOPE, VERSION, ResaleCuration, unify_extracts, with_identifier


def winners_of(lost: DataFrame, kept: DataFrame, key: list[str], name: str) -> DataFrame:
    """``record_id`` of every row, with the id of the kept row of its ``key`` as ``name``; null keys are equal.

    ``kept`` has one row per key, so a key that many lost rows share is spread over several tasks.
    """
    winners = kept.select(*[F.col(c).alias(f"_{c}") for c in key], F.col(RECORD_ID).alias(name))
    same: Column = F.lit(True)
    for c in key:
        same &= lost[c].eqNullSafe(winners[f"_{c}"])
    found = lost.join(winners, same).select(RECORD_ID, name)
    return kept.select(RECORD_ID, F.col(RECORD_ID).alias(name)).unionByName(found)


def trace_sales(cur: ResaleCuration) -> DataFrame:
    """Per valid line in scope its extract and ``line_no``, the cleaned sale and the published sale it went into.

    A line that lost a deduplication leads to the row that won, over both:
    the composite key leads to ``cleaned_id``, that row's resale identifier to ``published_id``.
    """
    cur.hashed()
    cleaned = winners_of(cur.composite_rejects(), cur.cleaned(), COMPOSITE_KEY, "cleaned_id")
    identified = with_identifier(cur.cleaned()).select(RECORD_ID, "resale_identifier")
    lost = identified.join(cur.identifier_rejects().select(RECORD_ID), RECORD_ID, "left_semi")
    published = winners_of(lost, cur.transformed(), ["resale_identifier"], "published_id")
    lines = unify_extracts(cur.sources.read_extracts(cur.spark), [RECORD_ID, VERSION, "line_no", "month"])
    return (lines.where(F.col("month").between(*SCOPE)).drop("month")
            .join(cleaned, RECORD_ID)
            .join(published.withColumnRenamed(RECORD_ID, "cleaned_id"), "cleaned_id")
            .select(RECORD_ID, VERSION, "line_no", "cleaned_id", "published_id"))
