"""The housing-resale curation: extracts -> raw -> validated -> cleaned -> transformed -> hashed.

This module is the only place that knows the resale schema.  Each stage is a
pure function from DataFrames to DataFrames (or to a kept/failed
:class:`~quarry.operators.validate.Split`); :class:`ResaleCuration` runs the
stages against a :class:`~quarry.sources.lake.Lake`, committing every zone
and skipping a zone whose committed fingerprint shows it was computed from
the same inputs, parameters and code.  A stopped run is therefore resumed by
running it again.

Zones (all partitioned Parquet):

=====================  ==============================  =========================
zone                   content                         partitioned by
=====================  ==============================  =========================
raw                    unified extracts + record_id    tabling_version
validated              rows passing the five rules     tabling_version
validation_rejects     rows failing any rule           tabling_version
cleaned                one sale per composite key      tabling_version, month
composite_rejects      in-scope rows losing that dedup tabling_version
transformed            one sale per resale identifier  tabling_version, month
identifier_rejects     cleaned rows losing that dedup  tabling_version
hashed                 identifier replaced by SHA-256  tabling_version, month
=====================  ==============================  =========================
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from quarry.functions import WELL_FORMED_MONTH, WHOLE_STOREY_RANGE, seeded_hash, zfill
from quarry.operators import audit, dedup, derive, relational, sampling, unify, validate
from quarry.operators.validate import Domains, Rule, RuleSet, Split
from quarry.session import lake_root
from quarry.sources.extracts import csv_ingest, read_extract, source_fingerprint
from quarry.sources.lake import Commit, Lake, fingerprint

# Bumped whenever a stage's output for the same input would change, so that
# committed zones from older code are recomputed instead of reused.
LOGIC_VERSION = "resale-2"

EXTRACT_TABLES = {2: "resale_v2", 3: "resale_v3", 4: "resale_v4"}
VERSION = "tabling_version"
RECORD_ID = "record_id"
PRICE = "resale_price"
MONTH = "month"

RAW_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
    "flat_model", "lease_commence_date", "resale_price", "tabling_version", "remaining_lease", "record_id",
]
CLEAN_COLUMNS = [
    "record_id", "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
    "flat_model", "lease_commence_year", "resale_price", "tabling_version", "remaining_lease",
]
TRANSFORMED_COLUMNS = CLEAN_COLUMNS + ["resale_identifier"]
COMPOSITE_KEY = [
    "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
    "flat_model", "lease_commence_year", "remaining_lease",
]
MEAN_KEY = ["month", "town", "flat_type"]
NUMERIC_COLUMNS = ["floor_area_sqm", "resale_price", "lease_commence_date", "remaining_lease"]
SCOPE = ("2012-01", "2016-12")

# The five column rules every published row must satisfy.
RESALE_RULES = RuleSet(
    [
        Rule("month", pattern=WELL_FORMED_MONTH),
        Rule("town", domain=True),
        Rule("flat_type", domain=True),
        Rule("flat_model", domain=True),
        Rule("storey_range", pattern=WHOLE_STOREY_RANGE),
    ]
)
DOMAIN_COLUMNS = ["town", "flat_type", "flat_model"]

# Seeded test faults: one bad value per ruled column, applied in this order.
DEFAULT_FAULT_SEED = 22345
DEFAULT_FAULTS = [
    ("month", "2025 January"),
    ("town", "Taman Mount Austin"),
    ("flat_type", "Maisonette"),
    ("flat_model", "Model-a"),
    ("storey_range", "Higher Floor"),
]

ZONE_PARTITIONS = {
    "raw": ["tabling_version"],
    "validated": ["tabling_version"],
    "validation_rejects": ["tabling_version"],
    "cleaned": ["tabling_version", "month"],
    "composite_rejects": ["tabling_version"],
    "transformed": ["tabling_version", "month"],
    "identifier_rejects": ["tabling_version"],
    "hashed": ["tabling_version", "month"],
}


class InvariantError(RuntimeError):
    """A row-count or uniqueness invariant between stages does not hold."""


# ---------------------------------------------------------------- sources


# Types forced when extracts land as CSV: amounts are doubles even when every
# value is whole, text stays text (inference would read '2012-03' months as
# timestamps and '007' blocks as numbers), years and line numbers are bigints.
CSV_TYPES = {
    "line_no": LongType(), "month": StringType(), "town": StringType(), "flat_type": StringType(),
    "block": StringType(), "street_name": StringType(), "storey_range": StringType(),
    "floor_area_sqm": DoubleType(), "flat_model": StringType(), "lease_commence_date": LongType(),
    "remaining_lease": LongType(), "resale_price": DoubleType(),
}


@dataclass(frozen=True)
class ResaleSources:
    """Locations of the landed extracts (by version) and the side tables.

    ``fmt`` is the extracts' format: ``parquet``, or ``csv`` for headered
    CSV read with :data:`CSV_TYPES` forced over the inferred schema.
    """

    extracts: dict[int, str]
    feed: str | None = None
    domain_values: str | None = None
    catalog: str | None = None
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, folder: str) -> "ResaleSources":
        folder = folder.rstrip("/")
        return cls(
            extracts={v: f"{folder}/{t}.parquet" for v, t in EXTRACT_TABLES.items()},
            feed=f"{folder}/resale_feed.parquet",
            domain_values=f"{folder}/domain_values.parquet",
            catalog=f"{folder}/extract_catalog.parquet",
        )

    def read_extracts(self, spark: SparkSession) -> dict[int, DataFrame]:
        if self.fmt == "csv":
            return {v: csv_ingest(spark, p, CSV_TYPES) for v, p in sorted(self.extracts.items())}
        return {v: read_extract(spark, p, self.fmt) for v, p in sorted(self.extracts.items())}


# ---------------------------------------------------------------- stages


def unify_extracts(extracts: dict[int, DataFrame], columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Union the versioned extracts by column name and number the rows.

    Rows are ordered by (tabling_version, line_no) and numbered 0..N-1
    globally; ``record_id`` is the version padded to 3, '-', and that number
    padded to the digit count of N-1.  ``line_no`` isn't among the ``columns``
    returned unless it is asked for.
    """
    tagged = {f"v{v}": unify.tag_source(df, VERSION, F.lit(v).cast("int")) for v, df in extracts.items()}
    unioned = unify.union_diagonal(tagged)
    if "remaining_lease" not in unioned.columns:
        unioned = unioned.withColumn("remaining_lease", F.lit(None).cast("bigint"))
    indexed = unify.with_row_index(unioned, VERSION, "line_no", "_index")
    return indexed.withColumn(RECORD_ID, unify.record_id(VERSION, "_index", "_n_rows")).select(*columns)


def validate_raw(raw: DataFrame, domains: Domains | None = None) -> Split:
    """Quarantine split of raw under the five rules (domains learned from raw by default)."""
    return validate.quarantine_split(raw, RESALE_RULES, domains or Domains.learned())


def learned_values(raw: DataFrame) -> DataFrame:
    """The distinct non-null ``value``s of every domain column in raw, with their ``n`` rows."""
    values = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DOMAIN_COLUMNS
    ])).alias("_kv")).select("_kv.*").where(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def prepare(validated: DataFrame, as_of: dt.date) -> DataFrame:
    """Scope to 2012-01..2016-12 by text, rename the lease year, recompute lease text."""
    lo, hi = SCOPE
    return (
        relational.period_scope(validated, MONTH, lo, hi)
        .withColumnRenamed("lease_commence_date", "lease_commence_year")
        .withColumn("remaining_lease", derive.lease_text_reference("lease_commence_year", as_of))
        .select(*CLEAN_COLUMNS)
    )


def clean(prepared: DataFrame) -> Split:
    """One sale per composite key: highest usable price, ties to the smallest record_id."""
    return dedup.keep_best(prepared, COMPOSITE_KEY, PRICE, RECORD_ID)


def identifier_parts(cleaned: DataFrame) -> DataFrame:
    """Attach the group mean and the parts of the nine-character resale identifier.

    ``S`` + block digits (non-digits removed, zero-padded to 3, first 3) +
    first two characters of the rounded (month, town, flat_type) mean price +
    the two month digits + the town's first character.
    """
    # There are no more means than months, towns and flat types allow, however many sales there are.
    with_mean = derive.attach_group_mean(cleaned, MEAN_KEY, PRICE, "avg_price_group", few_groups=True)
    return (
        with_mean.withColumn("block_digits", F.substring(zfill(F.regexp_replace("block", "[^0-9]", ""), 3), 1, 3))
        .withColumn("avg_price_digits", F.substring(F.col("avg_price_group").cast("string"), 1, 2))
        .withColumn("month_digits", F.substring(MONTH, 6, 2))
        .withColumn("town_initial", F.substring("town", 1, 1))
        .withColumn(
            "resale_identifier",
            F.concat(F.lit("S"), "block_digits", "avg_price_digits", "month_digits", "town_initial"),
        )
        .withColumn(
            "resale_identifier_validate",
            F.concat(
                F.lit("S-"), "block_digits", F.lit("-"), "avg_price_digits", F.lit("-"),
                "month_digits", F.lit("-"), "town_initial",
            ),
        )
    )


def with_identifier(cleaned: DataFrame) -> DataFrame:
    return identifier_parts(cleaned).select(*TRANSFORMED_COLUMNS)


def transform(cleaned: DataFrame) -> Split:
    """One sale per resale identifier (null identifiers form one group).

    Kept rows carry the identifier; rejects keep the cleaned columns only.
    """
    identified = with_identifier(cleaned)
    kept = dedup.best_per_key(identified, ["resale_identifier"], PRICE, [RECORD_ID])
    return Split(kept=kept, failed=dedup.losers(cleaned, kept, RECORD_ID))


def hash_identifiers(transformed: DataFrame, salt: str | None = None) -> DataFrame:
    return derive.pseudonymize(transformed, "resale_identifier", salt).select(*TRANSFORMED_COLUMNS)


def inject_default_faults(raw: DataFrame, seed: int = DEFAULT_FAULT_SEED,
                          faults: list[tuple[str, str]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Corrupt one rule column in each of the first rows of the seeded MD5 order."""
    order = [seeded_hash(seed, RECORD_ID), F.col(RECORD_ID)]
    return validate.inject_faults(raw, faults or DEFAULT_FAULTS, order, RECORD_ID)


def complete_rows(df: DataFrame, exempt: tuple[str, ...] = ("remaining_lease",)) -> DataFrame:
    """Rows with a value in every column but ``exempt``; NaN and '' are values."""
    return relational.drop_nulls_except(df, list(exempt))


def stratified_sample(df: DataFrame, n: int, seed: int, stratum: str = VERSION) -> DataFrame:
    """min(round(n / s) half-even, stratum size) rows per version in seeded MD5 order."""
    return sampling.stratified_sample(df, stratum, n, RECORD_ID, seed)


# ---------------------------------------------------------------- the curation run


def _memoized(method):
    """Run a stage's commit step once per curation object (zones are immutable once committed)."""

    def wrapper(self):
        if method.__name__ not in self._done:
            self._done[method.__name__] = method(self)
        return self._done[method.__name__]

    wrapper.__name__ = method.__name__
    wrapper.__doc__ = method.__doc__
    return wrapper


@dataclass
class ResaleCuration:
    """Runs the stages against a lake, committing and reusing zones.

    ``inject_faults`` corrupts the seeded rows before validation (to prove
    the rules bite); ``sample`` switches to a dry run over an exact seeded
    sample of complete in-scope validated rows, and then nothing is written.
    """

    spark: SparkSession
    sources: ResaleSources
    lake: Lake
    as_of: dt.date = dt.date(2026, 7, 17)
    inject_faults: bool = False
    fault_seed: int = DEFAULT_FAULT_SEED
    sample: int | None = None
    sample_seed: int = 1
    salt: str | None = None
    _fps: dict[str, str] = field(default_factory=dict)
    _done: dict[str, tuple] = field(default_factory=dict)

    # -------------------------------------------------------------- plumbing

    def _source_fp(self) -> str:
        if "sources" not in self._fps:
            self._fps["sources"] = fingerprint(
                {v: source_fingerprint(self.spark, p) for v, p in sorted(self.sources.extracts.items())}
            )
        return self._fps["sources"]

    def _ensure(self, zone: str, compute, clustered: bool = False) -> Commit:
        fp = self.fingerprint_of(zone)
        if self.lake.is_current(zone, fp):
            return self.lake.latest(zone)
        return self.lake.write(zone, compute(), ZONE_PARTITIONS.get(zone, []), fp, clustered)

    def _audit_once(self, stage: str, commits: list[Commit], audit_stage) -> None:
        """Run ``audit_stage``, which raises if it fails, unless it has passed for these same written zones."""
        name = f"audits/{stage}"
        fp = fingerprint([(c.zone, c.fingerprint, c.runs, c.rows) for c in commits])
        if not self.lake.is_current(name, fp):
            audit_stage()
            self.lake.mark(name, fp)

    def fingerprint_of(self, zone: str) -> str:
        """What ``zone`` is computed from: the sources, the parameters of its stages and the code."""
        def of(stage: str, *inputs) -> str:
            return fingerprint(LOGIC_VERSION, stage, *inputs)

        if zone == "raw":
            return of(zone, self._source_fp())
        if zone == "learned_domains":
            return of(zone, self.fingerprint_of("raw"))
        if zone in ("validated", "validation_rejects"):
            return of(zone, self.fingerprint_of("raw"), {"faults": self.inject_faults, "seed": self.fault_seed})
        if zone in ("cleaned", "composite_rejects"):
            return of(zone, self.fingerprint_of("validated"), {"as_of": self.as_of.isoformat()})
        if zone in ("transformed", "identifier_rejects"):
            return of(zone, self.fingerprint_of("cleaned"))
        return of(zone, self.fingerprint_of("transformed"), hashlib.sha256(self.salt.encode()).hexdigest() if self.salt else None)

    def zone(self, name: str) -> DataFrame:
        return self.lake.read(name)

    # -------------------------------------------------------------- stages

    def raw(self) -> DataFrame:
        return self.lake.read_commit(self._raw_commit())

    @_memoized
    def _raw_commit(self) -> Commit:
        # Rows arrive clustered by version and line.
        return self._ensure("raw", lambda: unify_extracts(self.sources.read_extracts(self.spark)), clustered=True)

    def learned_domains(self) -> Domains:
        """The values of raw's domain columns, written before anything is validated against them."""
        commit = self._ensure("learned_domains", lambda: learned_values(self.raw()))
        return Domains.supplied(self.lake.read_commit(commit), "column_name", "value")

    @_memoized
    def _validation_commits(self) -> tuple[Commit, Commit]:
        raw_c = self._raw_commit()
        domains = self.learned_domains()
        raw = self.raw()
        if self.inject_faults:
            raw, _ = inject_default_faults(raw, self.fault_seed)
        split = validate_raw(raw, domains)
        # Raw's files hold one version each, and rows are judged where they are read.
        ok = self._ensure("validated", lambda: split.kept, clustered=True)
        bad = self._ensure("validation_rejects", lambda: split.failed)
        if ok.rows + bad.rows != raw_c.rows:
            raise InvariantError(
                f"validation lost rows: {ok.rows} passed + {bad.rows} failed != {raw_c.rows} raw"
            )
        return ok, bad

    def validated(self) -> DataFrame:
        return self.lake.read_commit(self._validation_commits()[0])

    def validation_rejects(self) -> DataFrame:
        return self.lake.read_commit(self._validation_commits()[1])

    def prepared(self) -> DataFrame:
        """In-scope validated rows with lease year and lease text (not written)."""
        return prepare(self.validated(), self.as_of)

    @_memoized
    def _clean_commits(self) -> tuple[Commit, Commit]:
        ok_c, _ = self._validation_commits()
        prepared = prepare(self.lake.read_commit(ok_c), self.as_of)
        kept = self._ensure("cleaned", lambda: clean(prepared).kept)
        lost = self._ensure(
            "composite_rejects",
            lambda: dedup.losers(prepared, self.lake.read_commit(kept), RECORD_ID),
            clustered=True,  # there are only as many partitions as versions
        )

        def nothing_lost() -> None:
            n_scope = prepared.count()
            if kept.rows + lost.rows != n_scope:
                raise InvariantError(
                    f"composite dedup lost rows: {kept.rows} kept + {lost.rows} rejected != {n_scope} in scope"
                )

        self._audit_once("cleaned", [ok_c, kept, lost], nothing_lost)
        return kept, lost

    def cleaned(self) -> DataFrame:
        return self.lake.read_commit(self._clean_commits()[0])

    def composite_rejects(self) -> DataFrame:
        return self.lake.read_commit(self._clean_commits()[1])

    @_memoized
    def _transform_commits(self) -> tuple[Commit, Commit]:
        clean_c, _ = self._clean_commits()
        kept = self._ensure("transformed", lambda: transform(self.lake.read_commit(clean_c)).kept)
        lost = self._ensure(
            "identifier_rejects",
            lambda: dedup.losers(self.lake.read_commit(clean_c), self.lake.read_commit(kept), RECORD_ID),
            clustered=True,
        )
        if kept.rows + lost.rows != clean_c.rows:
            raise InvariantError(
                f"identifier dedup lost rows: {kept.rows} kept + {lost.rows} rejected != {clean_c.rows} cleaned"
            )

        def unique_identifiers() -> None:
            n_ids = self.lake.read_commit(kept).select(F.count_distinct(F.struct("resale_identifier"))).first()[0]
            if n_ids != kept.rows:
                raise InvariantError(f"resale identifiers are not unique: {n_ids} distinct in {kept.rows} rows")

        self._audit_once("transformed", [kept], unique_identifiers)
        return kept, lost

    def transformed(self) -> DataFrame:
        return self.lake.read_commit(self._transform_commits()[0])

    def identifier_rejects(self) -> DataFrame:
        return self.lake.read_commit(self._transform_commits()[1])

    @_memoized
    def _hash_commit(self) -> Commit:
        kept_c, _ = self._transform_commits()
        # The files of transformed hold one partition each, and digests are made where its rows are read.
        hashed_c = self._ensure("hashed", lambda: hash_identifiers(self.lake.read_commit(kept_c), self.salt), clustered=True)

        def one_digest_each() -> None:
            # Identifiers were checked unique when transformed was committed, so the
            # audit needs only the row count and the number of distinct digests.
            n_digests = audit.distinct_digests(self.lake.read_commit(hashed_c), "resale_identifier").first()[0]
            if not (hashed_c.rows == kept_c.rows == n_digests):
                raise InvariantError(
                    f"pseudonymisation audit failed: {hashed_c.rows} rows, {kept_c.rows} identifiers, "
                    f"{n_digests} digests"
                )

        self._audit_once("hashed", [kept_c, hashed_c], one_digest_each)
        return hashed_c

    def hashed(self) -> DataFrame:
        return self.lake.read_commit(self._hash_commit())

    def run(self) -> DataFrame:
        """The whole curation; in sample mode a dry run that writes nothing."""
        if self.sample is None:
            return self.hashed()
        raw = unify_extracts(self.sources.read_extracts(self.spark))
        if self.inject_faults:
            raw_in, _ = inject_default_faults(raw, self.fault_seed)
            split = validate_raw(raw_in, Domains.learned_from(raw))
        else:
            split = validate_raw(raw)
        lo, hi = SCOPE
        pool = complete_rows(split.kept.where(F.col(MONTH).between(lo, hi)))
        sampled = stratified_sample(pool, self.sample, self.sample_seed)
        cleaned = clean(prepare(sampled, self.as_of)).kept
        return hash_identifiers(transform(cleaned).kept, self.salt)


def hash_audit(transformed: DataFrame, hashed: DataFrame) -> DataFrame:
    """Rows, distinct identifiers and distinct digests agree, and no row was lost."""
    return audit.digest_audit(transformed, hashed, RECORD_ID, "resale_identifier")


def curation_for(spark: SparkSession, source_dir: str, **kwargs) -> ResaleCuration:
    """A curation of the extracts landed in ``source_dir``, in the session's lake.

    Each landed folder gets its own sub-lake, so runs over different
    deliveries never overwrite each other's zones.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    name = source_dir.rstrip("/").rsplit("/", 1)[-1]
    lake = Lake(spark, f"{lake_root(spark)}/{name}-{tag}")
    return ResaleCuration(spark, ResaleSources.in_folder(source_dir), lake, **kwargs)
