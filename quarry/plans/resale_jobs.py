"""Named curation jobs over a folder of landed resale tables.

Each job takes ``(spark, source_dir)``: ``source_dir`` holds the extracts
``resale_v2``, ``resale_v3``, ``resale_v4`` (plus ``domain_values``,
``extract_catalog`` and ``resale_feed`` for the jobs that need them).  Stage
jobs commit their zones to the session's lake (see
:func:`quarry.plans.resale.curation_for`) and return the committed rows;
profiling and audit jobs read the committed zones, so every job reads only
the columns and partitions it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions import well_formed_month
from quarry.operators import audit, dedup, derive, harmonise, outliers, profile, sampling, unify, validate
from quarry.operators.ordering import group_quantiles
from quarry.operators.validate import Domains
from quarry.plans import price_models, resale
from quarry.plans.feed_fold import fold_feed
from quarry.plans.lineage import trace_sales, winners_of
from quarry.plans.refresh import refresh_version
from quarry.plans.resale import (
    COMPOSITE_KEY, DOMAIN_COLUMNS, EXTRACT_TABLES, NUMERIC_COLUMNS, PRICE, RAW_COLUMNS, RECORD_ID, RESALE_RULES,
    VERSION, ResaleSources, curation_for,
)
from quarry.sources.csv_files import csv_records
from quarry.sources.extracts import read_extract, source_fingerprint
from quarry.sources.lake import fingerprint
from quarry.sources.publish import publish
from quarry.streaming import feed
from quarry.streaming.feed import FeedJob

AS_OF = dt.date(2026, 7, 17)
TEXT_COLUMNS = ["month", "town", "flat_type", "block", "street_name", "storey_range", "flat_model"]
CATEGORICAL_COLUMNS = ["town", "flat_type", "flat_model", "storey_range"]
CASE_COLUMNS = ["town", "flat_type", "flat_model", "street_name", "storey_range"]
SHAPE_COLUMNS = ["month", "storey_range", "block"]
LANDED_CSV_TYPES = {
    "month": "string", "town": "string", "flat_type": "string", "block": "string", "street_name": "string",
    "storey_range": "string", "floor_area_sqm": "double", "flat_model": "string", "lease_commence_date": "bigint",
    "resale_price": "double",
}


def _cur(spark: SparkSession, source_dir: str, **kw):
    kw.setdefault("as_of", AS_OF)
    return curation_for(spark, source_dir, **kw)


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cur(spark, source_dir).raw()


def _year(month: str = "month"):
    return F.substring(month, 1, 4)


# ================================================================ stages


def unify_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unified raw table: every extract line, its version and a traceable record id."""
    return _raw(spark, source_dir)


def validate_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows passing the five column rules (the failing ones are quarantined)."""
    return _cur(spark, source_dir).validated()


def validation_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing any of the five rules, as written to the quarantine zone."""
    return _cur(spark, source_dir).validation_rejects()


def clean_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """One sale per composite key among validated 2012-2016 rows, with lease text."""
    return _cur(spark, source_dir).cleaned()


def composite_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-scope validated rows that lost the composite-key deduplication."""
    return _cur(spark, source_dir).composite_rejects()


def transform_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned sales with their resale identifier, one sale per identifier."""
    return _cur(spark, source_dir).transformed()


def identifier_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows that lost the identifier deduplication (without identifier)."""
    return _cur(spark, source_dir).identifier_rejects()


def hash_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transformed rows with the identifier replaced by its SHA-256 digest."""
    return _cur(spark, source_dir).hashed()


def resale_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole curation from the three extracts to the hashed zone, every zone written."""
    return _cur(spark, source_dir).run()


def resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rerun the curation: complete zones with unchanged inputs are kept, the rest redone.

    Zones commit atomically and carry the fingerprint of their inputs, so a
    run stopped anywhere and started again ends with the zones of one clean run.
    """
    return _cur(spark, source_dir).run()


# ================================================================ validation detail


def validation_failure_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (raw row, failed check) under the five rules with learned domains."""
    return validate.failure_cases(_raw(spark, source_dir), RESALE_RULES, Domains.learned(), [RECORD_ID])


def validation_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of failed checks and of distinct failing rows in raw."""
    return validate.failure_summary(validation_failure_cases(spark, source_dir), RECORD_ID)


def validate_supplied_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows failing the rules with the owner's domains, with every failed check.

    The failing rows and their checks are committed to their own quarantine zone.
    """
    cur = _cur(spark, source_dir)
    domains_path = ResaleSources.in_folder(source_dir).domain_values
    domains = Domains.supplied(read_extract(spark, domains_path))
    raw = cur.raw()
    raw_commit = cur.lake.latest("raw")
    labels = validate.failed_check_labels(raw, RESALE_RULES, domains, [RECORD_ID, VERSION])
    fp = fingerprint("supplied-domain-rejects", raw_commit.fingerprint, source_fingerprint(spark, domains_path))
    if not cur.lake.is_current("supplied_domain_rejects", fp):
        cur.lake.write("supplied_domain_rejects", labels, ["tabling_version"], fp)
    return cur.lake.read("supplied_domain_rejects")


def inject_faults_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure cases caused on the five seeded rows that receive one fault each."""
    raw = _raw(spark, source_dir)
    corrupted, victims = resale.inject_default_faults(raw)
    cases = validate.failure_cases(corrupted, RESALE_RULES, Domains.learned_from(raw), [RECORD_ID])
    # One id per fault: the broadcast side is as small as the fault list.
    return cases.join(F.broadcast(victims), RECORD_ID, "left_semi")


def learned_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null town, flat type and flat model values of raw, with row counts."""
    cur = _cur(spark, source_dir)
    cur.learned_domains()
    return cur.zone("learned_domains")


def domain_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values outside the owner's domains ('unexpected') and allowed values never seen ('unused')."""
    seen = learned_domains(spark, source_dir)
    allowed = (
        read_extract(spark, ResaleSources.in_folder(source_dir).domain_values)
        .where(F.col("column_name").isin(DOMAIN_COLUMNS))
        .select("column_name", F.col("allowed_value").alias("value"))
        .distinct()
    )
    unexpected = seen.join(allowed, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.lit("unexpected").alias("kind"), "n"
    )
    unused = allowed.join(seen, ["column_name", "value"], "left_anti").select(
        "column_name", "value", F.lit("unused").alias("kind"), F.lit(0).cast("bigint").alias("n")
    )
    return unexpected.unionByName(unused)


# ================================================================ schema jobs


def _extract_schemas(spark: SparkSession, source_dir: str) -> dict[str, StructType]:
    srcs = ResaleSources.in_folder(source_dir)
    return {EXTRACT_TABLES[v]: read_extract(spark, p).schema for v, p in sorted(srcs.extracts.items())}


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each column's type in each extract and whether all three agree (schemas only)."""
    schemas = _extract_schemas(spark, source_dir)
    return unify.schema_drift(spark, schemas, ["v2_type", "v3_type", "v4_type"])


def union_same_width(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append version 2 and 3, which share one schema; differing widths are refused."""
    srcs = ResaleSources.in_folder(source_dir)
    dfs = [unify.tag_source(read_extract(spark, srcs.extracts[v]), VERSION, F.lit(v).cast("int")) for v in (2, 3)]
    return unify.union_strict(dfs)


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each extract against the five ruled string columns; extra columns allowed."""
    return validate.schema_check(_extract_schemas(spark, source_dir), RESALE_RULES, spark)


def schema_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw's columns with their Spark type names, from the extracts' schemas: no rows are read or written."""
    extracts = ResaleSources.in_folder(source_dir).extracts
    unified = unify.union_diagonal({f"v{v}": read_extract(spark, path) for v, path in extracts.items()})
    numbered = unified.withColumn(VERSION, F.lit(0)).withColumn(RECORD_ID, F.lit(""))
    return profile.schema_summary(numbered.select(*RAW_COLUMNS))


def load_landed_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the landed CSV files of version 1, with the file and record each came from.

    All records are written to the zone ``landed_csv``, partitioned by whether they could be
    ``loaded``.  Broken ones keep their original text there.
    """
    path = f"{source_dir}/landed_csv.parquet"
    lake = _cur(spark, source_dir).lake
    fp = fingerprint(resale.LOGIC_VERSION, "landed_csv", source_fingerprint(spark, path))
    if not lake.is_current("landed_csv", fp):
        records = csv_records(read_extract(spark, path), "content", LANDED_CSV_TYPES)
        lake.write("landed_csv", records.withColumn(VERSION, F.lit(1)), ["loaded", VERSION], fp)
    return lake.read("landed_csv").where("loaded").drop("record", "loaded")


def extract_revision_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that don't occur equally often in version 4 and its revision, with their number in each.

    Lines are compared by everything but their number.  Both extracts are
    summed up in one pass, so a line that is repeated often costs one row a task.
    """
    before = read_extract(spark, f"{source_dir}/resale_v4.parquet")
    after = read_extract(spark, f"{source_dir}/resale_v4_revised.parquet")
    content = [c for c in before.columns if c != "line_no"]
    lines = before.select(*content, F.lit(1).alias("before")).unionByName(after.select(*content, F.lit(0).alias("before")))
    counts = lines.groupBy(*content).agg(
        F.sum("before").alias("n_before"), F.sum(1 - F.col("before")).alias("n_after"))
    return counts.where("n_before <> n_after")


# ================================================================ counts and time coverage


def rows_per_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per source version."""
    return profile.group_counts(_raw(spark, source_dir), [VERSION], "n")


def sales_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per stored month value (malformed and null months are their own groups)."""
    return profile.group_counts(_raw(spark, source_dir), ["month"], "number_of_sales")


def latest_months_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each version's twelve latest well-formed months with their sales counts."""
    out = profile.latest_months(_raw(spark, source_dir), "month", [VERSION], 12)
    return out.select(VERSION, "month", "number_of_sales")


def month_span_per_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last well-formed month per version and its malformed-month rows."""
    return profile.month_span(_raw(spark, source_dir), "month", [VERSION])


def monthly_count_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of sales per well-formed month (nearest-rank quartiles)."""
    raw = _raw(spark, source_dir)
    counts = raw.where(well_formed_month("month")).groupBy("month").agg(F.count(F.lit(1)).alias("x"))
    return profile.describe_counts(counts, "x")


def month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every calendar month between raw's first and last month, marking months without rows."""
    return profile.month_calendar(_raw(spark, source_dir), "month")


def year_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months and months with data per year of raw's calendar."""
    return profile.year_coverage(month_gaps(spark, source_dir))


def extract_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded extract's rows against the period its catalog entry declares."""
    raw = _raw(spark, source_dir)
    catalog = read_extract(spark, ResaleSources.in_folder(source_dir).catalog).where(F.col("loaded"))
    cat = catalog.select(F.col("tabling_version").cast("int").alias(VERSION), "first_month", "last_month")
    ok = well_formed_month("month")
    per_version = raw.join(cat, VERSION).groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok & (F.col("month") < F.col("first_month"))).alias("n_before"),
        F.count_if(ok & (F.col("month") > F.col("last_month"))).alias("n_after"),
        F.count_if(~ok).alias("n_malformed"),
    )
    # The declared calendar is as long as the catalogued periods, not the data.
    calendar = cat.select(
        VERSION,
        F.explode(F.sequence(F.to_date(F.concat("first_month", F.lit("-01"))),
                             F.to_date(F.concat("last_month", F.lit("-01"))),
                             F.expr("INTERVAL 1 MONTH"))).alias("_d"),
    ).select(VERSION, F.date_format("_d", "yyyy-MM").alias("month"))
    present = raw.where(ok).select(VERSION, "month").distinct()
    missing = calendar.join(present, [VERSION, "month"], "left_anti").groupBy(VERSION).agg(
        F.count(F.lit(1)).alias("n_missing_months")
    )
    return (
        cat.select(VERSION)
        .join(per_version, VERSION, "left")
        .join(missing, VERSION, "left")
        .select(
            VERSION,
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["n_rows", "n_before", "n_after", "n_malformed", "n_missing_months"]],
        )
    )


# ================================================================ outliers


COHORT = ["year", "flat_type"]


def _priced_cohorts(raw: DataFrame) -> DataFrame:
    return raw.select(RECORD_ID, "month", "flat_type", PRICE).withColumn("year", _year())


def _outlier_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw prices with the fences of their cohort, which are written once to the zone ``cohort_fences``."""
    cur = _cur(spark, source_dir)
    rows = _priced_cohorts(cur.raw())
    fp = fingerprint("cohort_fences", cur.fingerprint_of("raw"))
    if not cur.lake.is_current("cohort_fences", fp):
        cur.lake.write("cohort_fences", outliers.cohort_quartiles(rows, PRICE, COHORT), [], fp)
    return outliers.flag_outliers(rows, PRICE, COHORT, cur.zone("cohort_fences"))


def iqr_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw row with its (year, flat type) cohort's quartiles, fences and outlier flag."""
    flagged = _outlier_rows(spark, source_dir)
    return flagged.select(
        RECORD_ID, "month", "flat_type", PRICE, "year",
        F.col("n").alias("group_samplesize"), "q1", F.col("median").alias("group_median"), "q3", "iqr",
        "lower_fence", "upper_fence", "is_outlier",
    )


def cohort_fences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles, fences and outlier count per (year, flat type) cohort."""
    return _outlier_rows(spark, source_dir).groupBy(
        "year", "flat_type", "n", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
    ).agg(F.count_if("is_outlier").alias("n_outlier"))


def outlier_rate_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cohort outliers per year (null year is a group)."""
    return _outlier_rows(spark, source_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("n_outlier"),
    ).withColumn("pcnt_outlier", F.try_divide(F.col("n_outlier"), F.col("n")).cast("double"))


def outlier_rate_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall share of raw rows flagged as cohort price outliers."""
    return _outlier_rows(spark, source_dir).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("n_outlier"),
    ).withColumn("pcnt_outlier", F.try_divide(F.col("n_outlier"), F.col("n")).cast("double"))


def approx_cohort_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based quartiles per cohort (rank error at most n / 10000)."""
    raw = _raw(spark, source_dir).select("flat_type", PRICE, _year().alias("year"))
    stats = outliers.cohort_quartiles(raw, PRICE, ["year", "flat_type"], approx_accuracy=10000)
    return stats.where(F.col("n_usable") > 0).select(
        "year", "flat_type", F.col("n_usable").alias("n"), "q1", "median", "q3"
    )


def approx_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort outlier flags from sketch quartiles: one pass, bounded memory per cohort."""
    rows = _priced_cohorts(_raw(spark, source_dir))
    flagged = outliers.flag_outliers(rows, PRICE, COHORT, outliers.cohort_quartiles(rows, PRICE, COHORT, approx_accuracy=10000))
    return flagged.select(
        RECORD_ID, "month", "flat_type", PRICE, "year", F.col("n").alias("group_samplesize"),
        "q1", F.col("median").alias("group_median"), "q3", "lower_fence", "upper_fence", "is_outlier",
    )


# ================================================================ frequencies and profile


def flat_model_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each stored flat model value occurs, with its 0-1 share."""
    return profile.frequency_table(_raw(spark, source_dir), ["flat_model"])


def flat_model_long_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null flat model values with counts, marking those under 100 rows as rare."""
    return profile.value_counts(_raw(spark, source_dir), "flat_model", rare_below=100)


def profile_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, missing cells and duplicated rows (ignoring record_id) of raw."""
    return profile.profile_overview(_raw(spark, source_dir), [RECORD_ID])


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: type, nulls, distinct values, range and text lengths."""
    return profile.profile_columns(_raw(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution statistics of the numeric raw columns."""
    return profile.profile_numeric(_raw(spark, source_dir), NUMERIC_COLUMNS)


def profile_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric raw column."""
    return profile.profile_histogram(_raw(spark, source_dir), NUMERIC_COLUMNS, 10)


def profile_top_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most frequent values of every text column of raw except record_id."""
    return profile.profile_top_values(_raw(spark, source_dir), TEXT_COLUMNS, 10)


def numeric_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric raw columns."""
    return profile.numeric_correlations(_raw(spark, source_dir), NUMERIC_COLUMNS)


def rank_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman correlation of each pair of numeric raw columns."""
    return profile.rank_correlations(_raw(spark, source_dir), NUMERIC_COLUMNS)


def categorical_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cramér's V of each pair of categorical raw columns."""
    return profile.categorical_association(_raw(spark, source_dir), CATEGORICAL_COLUMNS)


def profile_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns that look constant, unique, high-cardinality, incomplete, or typed as text."""
    return profile.profile_alerts(_raw(spark, source_dir))


def value_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shapes of month, storey range and block values, with counts and an example."""
    return profile.value_shapes(_raw(spark, source_dir), SHAPE_COLUMNS)


def case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spellings of one value that differ only by case or outer white space."""
    return profile.case_variants(_raw(spark, source_dir), CASE_COLUMNS)


def approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per raw column.

    Sketches (lgK 14, about 0.8% standard error) merge across partitions, so
    the cost per column is a fixed-size register array whatever the data
    size; small cardinalities are counted exactly by the sketch's list mode.
    Doubles are sketched by their text form, with -0.0 folded into 0.0.
    """
    raw = _raw(spark, source_dir)
    exprs = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() in ("double", "float"):
            c = (c + F.lit(0.0)).cast("string")
        elif f.dataType.simpleString() not in ("string", "bigint", "int", "binary"):
            c = c.cast("string")
        exprs.append(F.hll_sketch_estimate(F.hll_sketch_agg(c, 14)).cast("double").alias(f.name))
    wide = raw.agg(*exprs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("approx_distinct"))
        for f in raw.schema.fields
    ])))


def approx_top_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat model values holding at least 1% of raw rows, with their counts.

    Per-value counts are exact (an aggregation with map-side combining needs
    memory only per distinct value), which is within any approximation
    tolerance; values below the 1% threshold are not reported.
    """
    raw = _raw(spark, source_dir)
    total = raw.select(F.count(F.lit(1))).scalar()
    counts = raw.where(F.col("flat_model").isNotNull()).groupBy("flat_model").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= total * 0.01).select("flat_model", F.col("_n").cast("double").alias("approx_count"))


# ================================================================ prepared-row audits


def _prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    return _cur(spark, source_dir).prepared()


def composite_max_ties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every prepared row at its composite key's maximum price, with the tie count."""
    return dedup.keep_max_ties(_prepared(spark, source_dir), COMPOSITE_KEY, PRICE, "n_at_max")


def composite_key_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of prepared rows per composite key."""
    return dedup.key_multiplicity(_prepared(spark, source_dir), COMPOSITE_KEY)


def duplicate_composite_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All prepared rows whose composite key occurs more than once."""
    return dedup.duplicate_rows(_prepared(spark, source_dir), COMPOSITE_KEY, "nb_rows")


def cross_version_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite keys whose rows come from two or more source versions."""
    prepared = _prepared(spark, source_dir)
    per_key = prepared.groupBy(*COMPOSITE_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set(VERSION)).alias("versions"),
    )
    return per_key.where(F.size("versions") >= 2)


def identifier_multiplicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of cleaned sales per resale identifier before its deduplication."""
    cleaned = _cur(spark, source_dir).cleaned()
    return dedup.key_multiplicity(resale.with_identifier(cleaned), ["resale_identifier"])


def group_mean_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rounded mean price per (month, town, flat type) of cleaned sales."""
    return derive.group_mean(_cur(spark, source_dir).cleaned(), resale.MEAN_KEY, PRICE, "avg_price_group")


def remaining_lease_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lease text under the published formula and a calendar-correct one, per raw row."""
    raw = _raw(spark, source_dir)
    return raw.select(
        RECORD_ID,
        F.col("lease_commence_date").alias("lease_commence_year"),
        derive.lease_text_reference("lease_commence_date", AS_OF).alias("lease_reference"),
        derive.lease_text_calendar("lease_commence_date", AS_OF).alias("lease_calendar"),
    )


def remaining_lease_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of the recomputed lease texts among cleaned sales."""
    return profile.frequency_table(_cur(spark, source_dir).cleaned(), ["remaining_lease"])


def resale_identifier_derive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned sale's identifier with its parts, for review."""
    parts = resale.identifier_parts(_cur(spark, source_dir).cleaned())
    return parts.select(
        RECORD_ID, "avg_price_group", "block_digits", "avg_price_digits", "month_digits", "town_initial",
        "resale_identifier", "resale_identifier_validate",
    )


def identifier_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers shared by several cleaned sales and how unrelated those sales are."""
    ident = resale.identifier_parts(_cur(spark, source_dir).cleaned()).where(F.col("resale_identifier").isNotNull())
    # Equal sales are counted first: distinct counts copy each row they read once per counted column.
    kinds = ident.groupBy("resale_identifier", _year().alias("year"), "flat_type", "block", "town").agg(
        F.count(F.lit(1)).alias("n"))
    return kinds.groupBy("resale_identifier").agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("year").alias("n_years"),
        F.count_distinct("flat_type").alias("n_flat_types"),
        F.count_distinct("block").alias("n_blocks"),
        F.count_distinct("town").alias("n_towns"),
    ).where(F.col("n_rows") >= 2)


def hash_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct resale identifiers with their SHA-256 digests."""
    return derive.hash_lookup(_cur(spark, source_dir).transformed(), "resale_identifier", "hash")


def hash_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct identifiers and distinct digests agree, and no row was lost."""
    cur = _cur(spark, source_dir)
    return resale.hash_audit(cur.transformed(), cur.hashed())


def distinct_counts_hashed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct values per column of the hashed table (null and NaN count once)."""
    hashed = _cur(spark, source_dir).hashed()
    n_rows = hashed.select(F.count(F.lit(1))).scalar()
    return profile.distinct_counts(hashed, include_null=True).withColumn("n_rows", n_rows)


def median_price_by_month_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and mean price per (month, flat type) of published sales."""
    hashed = _cur(spark, source_dir).hashed()
    return group_quantiles(hashed, PRICE, ["month", "flat_type"], [0.5]).select(
        "month", "flat_type", "n", F.col("n_usable").alias("n_priced"),
        F.col("quantiles")[0].alias("median_price"), F.col("mean").alias("mean_price"),
    )


# ================================================================ sampling


def sample_rows(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 1) -> DataFrame:
    """Exact seeded sample of raw rows: the first ``n`` in MD5(seed:record_id) order."""
    return sampling.sample_n(_raw(spark, source_dir), n, RECORD_ID, seed)


def stratified_sample(spark: SparkSession, source_dir: str, n: int = 15, seed: int = 4) -> DataFrame:
    """Exact seeded sample of complete in-scope validated rows, equal-sized per version."""
    lo, hi = resale.SCOPE
    pool = resale.complete_rows(_cur(spark, source_dir).validated().where(F.col("month").between(lo, hi)))
    return resale.stratified_sample(pool, n, seed)


def spot_check_group(spark: SparkSession, source_dir: str, seed: int = 4) -> DataFrame:
    """All cleaned sales of one seeded (month, town, flat type) group, with identifier parts."""
    parts = resale.identifier_parts(_cur(spark, source_dir).cleaned())
    return sampling.sample_group(parts, ["month", "town", "flat_type"], seed).select(
        RECORD_ID, "month", "town", "flat_type", "block", PRICE, "avg_price_group", "resale_identifier"
    )


def complete_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows with a value in every column except remaining lease."""
    return resale.complete_rows(_raw(spark, source_dir))


# ================================================================ run-level reports


def stage_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows before and after each curation step, from the committed zones."""
    cur = _cur(spark, source_dir)
    cur.hashed()
    n = {z: cur.lake.latest(z).rows for z in ("raw", "validated", "cleaned", "transformed", "hashed")}
    n_scope = cur.prepared().count()
    steps = [
        ("validate", n["raw"], n["validated"]),
        ("scope", n["validated"], n_scope),
        ("composite_dedup", n_scope, n["cleaned"]),
        ("identifier_dedup", n["cleaned"], n["transformed"]),
        ("hash", n["transformed"], n["hashed"]),
    ]
    rows = [(s, b, a, (a / b) if b else None) for s, b, a in steps]
    return spark.createDataFrame(rows, "step string, before bigint, after bigint, ratio double")


def quality_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per well-formed month: raw rows, validation failures, cleaned and published rows."""
    cur = _cur(spark, source_dir)
    cur.hashed()

    def per_month(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("month").agg(F.count(F.lit(1)).alias(name))

    raw = cur.raw().where(well_formed_month("month"))
    out = per_month(raw, "n_raw")
    for zone, name in [("validation_rejects", "n_failed"), ("cleaned", "n_cleaned"), ("hashed", "n_published")]:
        out = out.join(per_month(cur.zone(zone).select("month"), name), "month", "left")
    return out.select("month", "n_raw", *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_failed", "n_cleaned", "n_published"]
    ])


def reject_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stage that removed each raw row missing from the published table."""
    cur = _cur(spark, source_dir)
    cur.hashed()
    lo, hi = resale.SCOPE
    stages = (
        cur.zone("validation_rejects").select(RECORD_ID, VERSION, F.lit("validation").alias("stage"))
        .unionByName(cur.validated().where(~F.coalesce(F.col("month").between(lo, hi), F.lit(False)))
                     .select(RECORD_ID, VERSION, F.lit("out_of_scope").alias("stage")))
        .unionByName(cur.zone("composite_rejects").select(RECORD_ID, VERSION, F.lit("composite_duplicate").alias("stage")))
        .unionByName(cur.zone("identifier_rejects").select(RECORD_ID, VERSION, F.lit("identifier_duplicate").alias("stage")))
    )
    return stages


# ================================================================ clusters


def sale_duplicate_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of prepared sales linked by composite key or by shared identifier.

    A composite key keeps exactly one row, and that row has one identifier.  So
    all rows that are linked, over however many steps, lead to the same identifier in two; without one, a key's
    rows are a cluster of their own.
    """
    cur = _cur(spark, source_dir)
    kept = winners_of(cur.composite_rejects(), cur.cleaned(), COMPOSITE_KEY, "kept_id")
    named = resale.with_identifier(cur.cleaned()).select(F.col(RECORD_ID).alias("kept_id"), "resale_identifier")
    linked = kept.join(named, "kept_id").select(RECORD_ID, F.coalesce("resale_identifier", "kept_id").alias("group"))
    clusters = linked.groupBy("group").agg(F.min(RECORD_ID).alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size"))
    return linked.join(clusters, "group").select(RECORD_ID, "cluster_id", "cluster_size")


# ================================================================ delivery feed


def _feed_job(spark: SparkSession, source_dir: str) -> FeedJob:
    """Checkpoints and sinks of the feed jobs for ``source_dir``, under the shared folder."""
    srcs = ResaleSources.in_folder(source_dir)
    cur = _cur(spark, source_dir)
    return FeedJob(spark, srcs.feed, srcs.domain_values, f"{cur.lake.root}/feed")


def feed_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed read as a stream with re-delivered messages dropped."""
    return feed.dedup_feed(_feed_job(spark, source_dir))


def feed_validate_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct feed messages passing the rules with the owner's domains."""
    return feed.validate_feed(_feed_job(spark, source_dir))


def feed_monthly_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed messages per month, on time versus late."""
    return feed.monthly_counts(_feed_job(spark, source_dir))


def feed_upsert_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed sales merged into a keyed table, the best message per sale key."""
    return feed.upsert_sales(_feed_job(spark, source_dir))


def feed_price_history_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price that a feed sale was reported with and the time it held."""
    return feed.price_history(_feed_job(spark, source_dir))


def feed_outlier_flags_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed prices flagged against the fences of published 2016 sales per flat type."""
    return feed.outlier_flags(_feed_job(spark, source_dir), _cur(spark, source_dir).hashed())


# ================================================================ publishing and profiling stage

# The published table: exact columns, types and partition keys.
HASHED_CONTRACT = [
    ("record_id", "string"), ("month", "string"), ("town", "string"), ("flat_type", "string"),
    ("block", "string"), ("street_name", "string"), ("storey_range", "string"),
    ("floor_area_sqm", "double"), ("flat_model", "string"), ("lease_commence_year", "bigint"),
    ("resale_price", "double"), ("tabling_version", "int"), ("remaining_lease", "string"),
    ("resale_identifier", "string"),
]
HASHED_PARTITIONS = ["tabling_version", "month"]


def publish_hashed(spark: SparkSession, source_dir: str, view: str = "resale_hashed") -> DataFrame:
    """Check the hashed zone against its contract; expose it as a SQL view only if it holds."""
    cur = _cur(spark, source_dir)
    cur.hashed()
    return publish(spark, cur.lake, "hashed", view, HASHED_CONTRACT, HASHED_PARTITIONS)


PROFILE_REPORTS = {
    "rows_per_version": rows_per_version,
    "sales_per_month": sales_per_month,
    "latest_months_sales": latest_months_sales,
    "month_span_per_version": month_span_per_version,
    "monthly_count_stats": monthly_count_stats,
    "month_gaps": month_gaps,
    "year_coverage": year_coverage,
    "schema_summary": schema_summary,
    "flat_model_frequency": flat_model_frequency,
    "flat_model_long_tail": flat_model_long_tail,
    "cohort_fences": cohort_fences,
    "outlier_rate_by_year": outlier_rate_by_year,
    "outlier_rate_overall": outlier_rate_overall,
    "profile_overview": profile_overview,
    "profile_columns": profile_columns,
    "profile_numeric": profile_numeric,
    "profile_histogram": profile_histogram,
    "profile_top_values": profile_top_values,
    "numeric_correlations": numeric_correlations,
    "rank_correlations": rank_correlations,
    "categorical_association": categorical_association,
    "profile_alerts": profile_alerts,
    "value_shapes": value_shapes,
    "case_variants": case_variants,
}


def profile_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole profiling stage over raw, each report committed to the lake.

    Returns an index of the reports: name, row count and committed location.
    Reports are recomputed only when raw has changed.
    """
    cur = _cur(spark, source_dir)
    cur.raw()
    raw_fp = cur.lake.latest("raw").fingerprint
    rows = []
    for name, job in PROFILE_REPORTS.items():
        zone = f"profile/{name}"
        fp = fingerprint(resale.LOGIC_VERSION, "profile", name, raw_fp)
        commit = cur.lake.latest(zone) if cur.lake.is_current(zone, fp) else None
        if commit is None:
            commit = cur.lake.write(zone, job(spark, source_dir), [], fp)
        rows.append((name, commit.rows, f"{commit.path}/run={commit.runs[0][0]}"))
    return spark.createDataFrame(rows, "report string, n_rows bigint, location string")


def feed_merge_into_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fold validated feed months into cleaned, transformed and hashed zones incrementally.

    The feed is validated as a stream first (exactly-once sink); only months
    whose messages changed since the last fold are recomputed.
    """
    validated = feed.validate_feed(_feed_job(spark, source_dir))
    return fold_feed(_cur(spark, source_dir), validated)


def _refreshed(spark: SparkSession, source_dir: str) -> tuple[resale.ResaleCuration, DataFrame]:
    return refresh_version(_cur(spark, source_dir), 4, f"{source_dir.rstrip('/')}/resale_v4_revised.parquet")


def refresh_one_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed rows after version 4 is replaced by its republished extract, redoing only what that changes."""
    return _refreshed(spark, source_dir)[0].hashed()


def refresh_one_version_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per zone, how many partitions the republished version 4 left alone, rewrote and removed."""
    return _refreshed(spark, source_dir)[1]


# ================================================================ added reports


def price_per_sqm_by_town_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and mean price per square metre per town and year of published sales.

    Only sales with a usable price and a positive usable floor area count.
    """
    hashed = _cur(spark, source_dir).hashed()
    usable = (
        F.col(PRICE).isNotNull() & ~F.isnan(PRICE)
        & F.col("floor_area_sqm").isNotNull() & ~F.isnan("floor_area_sqm") & (F.col("floor_area_sqm") > 0)
    )
    per_sqm = F.when(usable, F.col(PRICE) / F.col("floor_area_sqm"))
    sales = hashed.select("town", _year().alias("year"), per_sqm.alias("per_sqm"))
    return group_quantiles(sales, "per_sqm", ["town", "year"], [0.5]).select(
        "town", "year", "n", F.col("n_usable").alias("n_priced"),
        F.col("quantiles")[0].alias("median_price_per_sqm"), F.col("mean").alias("mean_price_per_sqm"),
    )


def feed_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed messages failing validation, with the columns that failed."""
    return feed.quarantined(_feed_job(spark, source_dir))


def feed_late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed messages delivered on or after their month's two-month deadline."""
    return feed.late_messages(_feed_job(spark, source_dir))


# ================================================================ price models


def quality_adjusted_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price index of cleaned sales, free of changes in the mix of flats sold."""
    return price_models.price_index(_cur(spark, source_dir).cleaned())


def implausible_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw prices against the price learned from comparable sales, marking implausible ones."""
    return price_models.implausible_prices(_raw(spark, source_dir))


# ================================================================ answers for data owners and complaints


def trace_published_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid extract line in scope with the cleaned and the published sale that stand for it."""
    return trace_sales(_cur(spark, source_dir))


def harmonise_to_owner_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw with towns, flat types and flat models in the owner's spelling, and the columns that have none.

    The values without an allowed counterpart are written with their row counts to the zone ``unmatched_values``.
    """
    cur = _cur(spark, source_dir)
    path = ResaleSources.in_folder(source_dir).domain_values
    harmonised = harmonise.to_owner_spelling(cur.raw(), read_extract(spark, path), DOMAIN_COLUMNS)
    fp = fingerprint("unmatched-values", cur.lake.latest("raw").fingerprint, source_fingerprint(spark, path))
    if not cur.lake.is_current("unmatched_values", fp):
        cur.lake.write("unmatched_values", harmonise.unmatched_values(harmonised, DOMAIN_COLUMNS), [], fp)
    return harmonised


def unmatched_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Towns, flat types and flat models that fit no allowed value in any spelling, with their row counts."""
    harmonise_to_owner_values(spark, source_dir)
    return _cur(spark, source_dir).zone("unmatched_values")


def digest_recovery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many published identifier digests can be undone by hashing every possible identifier."""
    towns = read_extract(spark, ResaleSources.in_folder(source_dir).domain_values).where("column_name = 'town'")
    # There are no more first letters than the owner's towns.
    initials = towns.where("allowed_value <> ''").select(F.substring("allowed_value", 1, 1)).distinct().collect()
    return audit.recovered_digests(_cur(spark, source_dir).hashed(), "resale_identifier", [
        ["S"], [f"{n:03d}" for n in range(1000)], [str(n) for n in range(10, 100)], [f"{n:02d}" for n in range(1, 13)],
        [r[0] for r in initials]])
