"""Replacing one republished extract version, redoing only what its changes reach.

Row numbers run over (version, line), so earlier versions keep their record
ids as long as the last number keeps its digit count.  Validation looks at
single rows.  A composite key includes the month, and a resale identifier the
calendar month, so a changed month can change winners only among sales of the
same calendar month.  Each zone is recomputed within these bounds, and of the
result only partitions with other rows than before replace their files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import audit, dedup
from quarry.plans import resale
from quarry.plans.resale import MONTH, PRICE, RECORD_ID, SCOPE, VERSION, ZONE_PARTITIONS, ResaleCuration
from quarry.sources.extracts import read_extract
from quarry.sources.lake import Lake, fingerprint, sql_literal

REPORT = "zone string, n_kept long, n_rewritten long, n_removed long, redone_months array<string>"


def any_of(column: str, values: set[str]) -> str:
    """A condition on a partition column; false for no values."""
    return f"{column} IN ({', '.join(map(sql_literal, sorted(values)))})" if values else "false"


@dataclass(frozen=True)
class IdentifierZones:
    """Keeps the zones after ``cleaned`` in step with it: one sale per identifier, the others, and the digests."""

    lake: Lake
    transformed: str
    rejects: str
    hashed: str
    salt: str | None = None

    def update(self, cleaned: DataFrame, changed_months: set[str], fps: dict[str, str],
               info: dict | None = None) -> dict[str, list[dict]]:
        """Bring the zones up to date after sales of ``changed_months`` changed; returns each zone's changed partitions.

        Only identifiers of the same calendar months can have new winners.
        Sales without an identifier form one group over all months, so its old
        and new winner's calendar months are redone as well.
        ``info`` is kept with the digests, which are written last.
        """
        nobody = F.col("resale_identifier").isNull()
        winner = dedup.best_per_key(resale.with_identifier(cleaned).where(nobody), ["resale_identifier"], PRICE, [RECORD_ID])
        # Each of the two has one row at most.
        winners = winner.collect()
        before = self.lake.read(self.transformed).where(nobody).select(MONTH).collect()
        digits = {m[5:7] for m in changed_months} | {r[MONTH][5:7] for r in [*winners, *before]}
        scope = any_of(f"substring({MONTH}, 6, 2)", digits)
        within = cleaned.where(scope)
        named = dedup.best_per_key(resale.with_identifier(within).where(~nobody), ["resale_identifier"], PRICE, [RECORD_ID])
        best = named.unionByName(self.lake.spark.createDataFrame(winners, named.schema))
        changes = {self.transformed: self.lake.update(self.transformed, best, scope, fps[self.transformed])}
        kept = self.lake.read(self.transformed)
        lost = dedup.losers(within, kept.where(scope), RECORD_ID)
        others = self.lake.read(self.rejects).where(f"NOT ({scope})")
        changes[self.rejects] = self.lake.update(self.rejects, others.unionByName(lost), "true", fps[self.rejects], clustered=True)
        changes[self.hashed] = self.lake.update(
            self.hashed, resale.hash_identifiers(kept.where(scope), self.salt), scope, fps[self.hashed], info, clustered=True)
        return changes


def refresh_version(cur: ResaleCuration, version: int, new_path: str) -> tuple[ResaleCuration, DataFrame]:
    """Swap in ``new_path`` for ``version``; returns the refreshed curation and a report.

    The report has one row per zone: how many partitions were kept, rewritten
    (or new) and removed, and the months of the latter two where months are
    partitions.  It is stored, so asking again for the same replacement redoes nothing.
    """
    lake = cur.lake
    sources = replace(cur.sources, extracts={**cur.sources.extracts, version: new_path})
    new = replace(cur, sources=sources, _fps={}, _done={})
    fps = {zone: new.fingerprint_of(zone) for zone in ZONE_PARTITIONS}
    done = fingerprint("refresh", cur.fingerprint_of("hashed"), fps["hashed"])
    if not lake.is_current("refresh_report", done):
        cur.hashed()
        n_before = {zone: lake.read(zone).select(*keys).distinct().count() for zone, keys in ZONE_PARTITIONS.items()}
        changes = _replace(cur, new, version, fps)
        rows = []
        for zone, keys in ZONE_PARTITIONS.items():
            kinds = [c["change"] for c in changes[zone]]
            months = sorted({c[MONTH] for c in changes[zone]}) if MONTH in keys else None
            rows.append((zone, n_before[zone] - len(kinds) + kinds.count("new"), len(kinds) - kinds.count("removed"),
                         kinds.count("removed"), months))
        new.hashed()  # checks that no stage lost rows
        lake.write("refresh_report", lake.spark.createDataFrame(rows, REPORT), [], done)
    new.hashed()
    return new, lake.read("refresh_report")


def _replace(cur: ResaleCuration, new: ResaleCuration, version: int, fps: dict[str, str]) -> dict[str, list[dict]]:
    lake = cur.lake
    changes = {}
    extracts = new.sources.read_extracts(cur.spark)
    same_digits = len(str(lake.latest("raw").rows - 1)) == len(str(sum(df.count() for df in extracts.values()) - 1))
    scope = f"{VERSION} >= {version}" if same_digits else "true"
    old_validated = lake.latest("validated")
    changes["raw"] = lake.update("raw", resale.unify_extracts(extracts).where(scope), scope, fps["raw"], clustered=True)

    # Raises if rows are lost, like the other checks of the curation.
    domains = new.learned_domains()
    raw = lake.read("raw")
    if cur.inject_faults:
        raw, _ = resale.inject_default_faults(raw, cur.fault_seed)
        scope = "true"  # other rows may be drawn for the faults
    split = resale.validate_raw(raw, domains)
    for zone, rows in (("validated", split.kept), ("validation_rejects", split.failed)):
        changes[zone] = lake.update(zone, rows.where(scope), scope, fps[zone], clustered=zone == "validated")

    in_scope = F.col(MONTH).between(*SCOPE)
    moved = audit.partition_changes(lake.read_commit(old_validated).where(in_scope), lake.read("validated").where(in_scope), [MONTH])
    months = any_of(MONTH, {r[MONTH] for r in moved.where("change <> 'kept'").collect()})
    prepared = resale.prepare(lake.read("validated").where(months), cur.as_of)
    changes["cleaned"] = lake.update("cleaned", resale.clean(prepared).kept, months, fps["cleaned"])
    cleaned = lake.read("cleaned")
    lost = dedup.losers(prepared, cleaned.where(months), RECORD_ID)
    others = lake.read("composite_rejects").where(f"NOT ({months})")
    changes["composite_rejects"] = lake.update(
        "composite_rejects", others.unionByName(lost), "true", fps["composite_rejects"], clustered=True)

    later = IdentifierZones(lake, "transformed", "identifier_rejects", "hashed", cur.salt)
    return changes | later.update(cleaned, {c[MONTH] for c in changes["cleaned"]}, fps)
