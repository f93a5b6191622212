"""Table profiling: counts, time coverage, column statistics and associations.

Every profile is a DataFrame.  Moments are computed in a single aggregation
over the table and then turned into one row per column.  Whatever depends on
values alone is computed from the distinct ones and their row counts, for
which each column is read and counted by itself.  Totals that a share is
divided by come in as scalar subqueries, not through the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from quarry.functions import normal_form, usable_number, value_shape, well_formed_month
from quarry.operators.ordering import centred_ranks, group_quantiles
from quarry.session import ensure_checkpoint_dir


def _total(df: DataFrame) -> Column:
    return df.select(F.count(F.lit(1))).scalar()


def _rows_to_table(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into rows: ``structs`` are built from its columns."""
    return agg_row.select(F.inline(F.array(*structs)))


# ------------------------------------------------------------------ counts


def group_counts(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key (null is a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def frequency_table(df: DataFrame, keys: list[str], count_name: str = "count", share_name: str = "pcnt") -> DataFrame:
    """``count`` and ``pcnt`` (0-1 share of all rows) per key; null is a group."""
    total = _total(df)
    return group_counts(df, keys, count_name).withColumn(
        share_name, F.try_divide(F.col(count_name), total).cast("double")
    )


def value_counts(df: DataFrame, column: str, rare_below: int = 100) -> DataFrame:
    """Non-null values with their counts and ``is_rare`` (count < rare_below)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("is_rare", F.col("count") < rare_below)
    )


# ------------------------------------------------------------------ time coverage


def month_span(df: DataFrame, month: str, by: list[str]) -> DataFrame:
    """Per group: least and greatest well-formed month and the malformed/null count."""
    ok = well_formed_month(month)
    m = F.when(ok, F.col(month))
    return df.groupBy(*by).agg(
        F.min(m).alias("first_month"),
        F.max(m).alias("last_month"),
        F.count_if(~ok).alias("n_malformed"),
    )


def latest_months(df: DataFrame, month: str, by: list[str], n: int = 12, name: str = "number_of_sales") -> DataFrame:
    """Per group, the ``n`` greatest well-formed months with their row counts."""
    counts = df.where(well_formed_month(month)).groupBy(*by, month).agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy(*by).orderBy(F.col(month).desc())
    return counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def month_calendar(df: DataFrame, month: str) -> DataFrame:
    """Every calendar month from the least to the greatest well-formed month,
    with ``in_data`` 1 when some row has exactly that month, else null.

    The calendar is generated from one aggregated row (its size is the span in
    months, not the row count) and matched against the distinct months.
    """
    present = df.where(well_formed_month(month)).select(F.col(month).alias("_m")).distinct()
    bounds = present.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.to_date(F.concat("lo", F.lit("-01"))),
                F.to_date(F.concat("hi", F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_d")
    ).select(F.date_format("_d", "yyyy-MM").alias("month"))
    return calendar.join(present.withColumn("in_data", F.lit(1)), calendar["month"] == present["_m"], "left").select(
        "month", F.col("in_data").cast("int").alias("in_data")
    )


def year_coverage(calendar: DataFrame) -> DataFrame:
    """Per calendar year: months in range (``n_months``) and months with data (``n_present``)."""
    return calendar.groupBy(F.substring("month", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.count("in_data").alias("n_present"),
    )


def describe_counts(counts: DataFrame, x: str) -> DataFrame:
    """n, mean, sample std, min, nearest-rank quartiles and max of ``x``."""
    def pct(p: float) -> Column:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{x}`)").cast("bigint")

    return counts.agg(
        F.count(x).alias("n_months"),
        F.avg(x).cast("double").alias("mean"),
        F.stddev_samp(x).cast("double").alias("std"),
        F.min(x).cast("bigint").alias("min"),
        pct(0.25).alias("q25"),
        pct(0.5).alias("median"),
        pct(0.75).alias("q75"),
        F.max(x).cast("bigint").alias("max"),
    )


# ------------------------------------------------------------------ whole-table profile


def schema_summary(df: DataFrame) -> DataFrame:
    """``(column_name, data_type)`` per column, from the schema alone."""
    rows = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def _counted(df: DataFrame, column: str) -> DataFrame:
    """The distinct ``value``s of a column with their ``n`` rows; null and NaN are one value each, and -0.0 is 0.0."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))


def counted_values(df: DataFrame, columns: list[str], as_type: str = "string") -> DataFrame:
    """The distinct values of ``columns`` with their row counts: ``(column_name, value, n)``.

    Tables are stored by column, so each one is read and counted alone.  No row
    is copied once per column, and a task remembers the values of one column only.
    """
    return reduce(DataFrame.unionByName, [
        _counted(df, c).select(F.lit(c).alias("column_name"), F.col("value").cast(as_type).alias("value"), "n") for c in columns])


def _per_column(df: DataFrame, figures: Callable[[Column, StructField], list[Column]]) -> DataFrame:
    """One row per column: its ``column_name`` and the ``figures``, aggregates over its distinct values with ``n`` rows each."""
    return reduce(DataFrame.unionByName, [
        _counted(df, f.name).agg(*figures(F.col("value"), f)).withColumn("column_name", F.lit(f.name)) for f in df.schema.fields])


def _rows_with(condition: Column) -> Column:
    """The rows whose value meets ``condition``, for :func:`_per_column`."""
    return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))


def distinct_counts(df: DataFrame, columns: list[str] | None = None, include_null: bool = False) -> DataFrame:
    """Exact distinct values per column: ``(column_name, n_distinct)``.

    NaN counts as one value; null counts only when ``include_null``.
    """
    found = F.count(F.lit(1) if include_null else F.col("value"))
    return _per_column(df.select(*(columns or df.columns)), lambda value, field: [found.alias("n_distinct")]).select(
        "column_name", "n_distinct")


def _row_digest(columns: list[str]) -> Column:
    """128 bits that are equal for equal rows: null equals null, NaN equals NaN and -0.0 equals 0.0."""
    # The hash passes over nulls, so where they stand is hashed too.
    nulls = [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*columns, *nulls), F.xxhash64(*nulls, *reversed(columns)))


def profile_overview(df: DataFrame, exclude_from_duplicates: list[str]) -> DataFrame:
    """Rows, columns, missing cells (NaN is not missing) and fully duplicated rows.

    Rows are compared by a digest of all their values, so that tasks needn't remember and exchange whole rows.
    That any two of a billion different rows have the same one has a probability of about 10^-21.
    """
    compared = [c for c in df.columns if c not in exclude_from_duplicates]
    missing = sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0))
    n_cols = len(df.columns)
    out = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        missing.cast("bigint").alias("n_missing_cells"),
        F.count_distinct(_row_digest(compared)).alias("_distinct"),
    )
    return out.select(
        "n_rows",
        F.lit(n_cols).cast("bigint").alias("n_columns"),
        "n_missing_cells",
        (F.col("n_rows") - F.col("_distinct")).alias("n_duplicate_rows"),
        F.try_divide(F.col("n_missing_cells"), F.col("n_rows") * n_cols).cast("double").alias("pcnt_missing"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, distinct non-null values and ratio, range as text, text lengths."""
    def figures(value: Column, field: StructField) -> list[Column]:
        length = F.length(value) if isinstance(field.dataType, StringType) else F.lit(None).cast("int")
        return [
            F.lit(field.dataType.simpleString()).alias("data_type"),
            _rows_with(F.lit(True)).alias("_rows"),
            _rows_with(value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.min(value).cast("string").alias("min_value"),
            F.max(value).cast("string").alias("max_value"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        ]

    return _per_column(df, figures).select(
        "column_name", "data_type", "n_null", "n_distinct",
        F.try_divide(F.col("n_distinct"), F.col("_rows")).cast("double").alias("distinct_ratio"),
        "min_value", "max_value", "min_length", "max_length",
    )


def profile_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distribution statistics of usable (non-null, non-NaN) values per column.

    Skewness and kurtosis use population central moments (excess kurtosis).
    """
    exprs = []
    for i, c in enumerate(columns):
        u = F.when(usable_number(c), F.col(c).cast("double"))
        exprs += [
            F.count(u).alias(f"_n{i}"),
            F.avg(u).alias(f"_mean{i}"),
            F.stddev_samp(u).alias(f"_std{i}"),
            F.min(u).alias(f"_min{i}"),
            F.max(u).alias(f"_max{i}"),
            F.count_if(u == 0).alias(f"_zero{i}"),
            F.count_if(u < 0).alias(f"_neg{i}"),
            F.skewness(u).alias(f"_skew{i}"),
            F.kurtosis(u).alias(f"_kurt{i}"),
        ]
    wide = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_n{i}").alias("n"),
            F.col(f"_mean{i}").alias("mean"),
            F.col(f"_std{i}").alias("std"),
            F.col(f"_min{i}").alias("min"),
            F.col(f"_max{i}").alias("max"),
            F.col(f"_zero{i}").alias("n_zero"),
            F.col(f"_neg{i}").alias("n_negative"),
            F.col(f"_skew{i}").alias("skewness"),
            F.col(f"_kurt{i}").alias("kurtosis"),
        )
        for i, c in enumerate(columns)
    ]
    quartiles = group_quantiles(_counted_numbers(df, columns), "value", ["column_name"], [0.25, 0.5, 0.75], "n")
    q25, median, q75 = (F.col("quantiles")[i].alias(name) for i, name in enumerate(["q25", "median", "q75"]))
    return _rows_to_table(wide, rows).join(quartiles.select("column_name", "quantiles"), "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", q25, median, q75, "max", "n_zero", "n_negative", "skewness", "kurtosis")


def _counted_numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n) for every usable numeric value of ``columns``."""
    return counted_values(df, columns, "double").where(usable_number("value"))


def profile_histogram(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max; the max falls in the last bin."""
    long = _counted_numbers(df, columns)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per profiled column, so the range table is as small as the column list.
    with_range = long.join(F.broadcast(ranges), "column_name")
    raw_bin = F.floor(F.lit(bins) * (F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo"))) + 1
    binned = with_range.withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.sum("n").alias("count"))
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        grid.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name", "bin",
            (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
            (F.col("lo") + F.col("bin") * width).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def profile_top_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column (null is a value), ties by value."""
    total = _total(df)
    counts = counted_values(df, columns).withColumnRenamed("n", "count")
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", "count",
                F.try_divide(F.col("count"), total).cast("double").alias("pcnt"))
    )


def value_shapes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, the shapes of its values, their counts and the least example."""
    return counted_values(df, columns).groupBy("column_name", value_shape("value").alias("shape")).agg(
        F.sum("n").alias("count"), F.min("value").alias("example")
    )


def case_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values that differ only by case or outer white space, grouped by normal form.

    Distinct spellings are counted first, so each normal form gathers only its
    handful of spellings, never its rows.
    """
    spellings = counted_values(df, columns).where(F.col("value").isNotNull())
    return (
        spellings.groupBy("column_name", normal_form("value").alias("normal_form"))
        .agg(F.sort_array(F.collect_list("value")).alias("variants"), F.sum("n").alias("n_rows"))
        .where(F.size("variants") >= 2)
    )


# ------------------------------------------------------------------ associations


def _pairs(columns: list[str]) -> list[tuple[str, str]]:
    names = sorted(columns)
    return [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]


def numeric_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation per unordered pair, over rows where both are usable."""
    exprs, rows = [], []
    for i, (a, b) in enumerate(_pairs(columns)):
        both = usable_number(a) & usable_number(b)
        x = F.when(both, F.col(a).cast("double"))
        y = F.when(both, F.col(b).cast("double"))
        exprs += [
            F.count_if(both).alias(f"_n{i}"),
            F.covar_samp(x, y).alias(f"_cov{i}"),
            F.stddev_samp(x).alias(f"_sx{i}"),
            F.stddev_samp(y).alias(f"_sy{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_n{i}").alias("n"),
                F.when(F.col(f"_n{i}") >= 2,
                       F.try_divide(F.col(f"_cov{i}"), F.col(f"_sx{i}") * F.col(f"_sy{i}"))).alias("pearson"),
            )
        )
    return _rows_to_table(df.agg(*exprs), rows)


def rank_correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Spearman correlation per pair: Pearson of mid-ranks over rows where both are usable.

    Rows are first collapsed to (pair, x, y) cells with counts, ranks come
    from distributed running sums over the distinct values, and the
    correlation is a weighted sum over the cells with ranks centred on
    (n + 1) / 2 for numerical stability.
    """
    pairs = _pairs(columns)
    cells = df.select(
        F.explode(F.array(*[
            F.when(usable_number(a) & usable_number(b),
                   F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                            F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y")))
            for a, b in pairs
        ])).alias("_c")
    ).where(F.col("_c").isNotNull()).select("_c.*").groupBy("col_a", "col_b", "x", "y").agg(
        F.count(F.lit(1)).alias("w")
    )
    # Both rank tables and the join read the cells: materialise them once.
    ensure_checkpoint_dir(df.sparkSession)
    cells = cells.checkpoint(eager=True)
    xr = centred_ranks(cells.groupBy("col_a", "col_b", "x").agg(F.sum("w").alias("wx")),
                       ["col_a", "col_b"], "x", "wx", "cx").drop("wx")
    yr = centred_ranks(cells.groupBy("col_a", "col_b", "y").agg(F.sum("w").alias("wy")),
                       ["col_a", "col_b"], "y", "wy", "cy").drop("wy")
    ranked = cells.join(xr, ["col_a", "col_b", "x"]).join(yr, ["col_a", "col_b", "y"])
    stats = ranked.groupBy("col_a", "col_b").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("cx") * F.col("cy")).alias("sxy"),
        F.sum(F.col("w") * F.col("cx") * F.col("cx")).alias("sxx"),
        F.sum(F.col("w") * F.col("cy") * F.col("cy")).alias("syy"),
    )
    spark = df.sparkSession
    all_pairs = spark.createDataFrame(pairs, "col_a string, col_b string")
    out = all_pairs.join(stats, ["col_a", "col_b"], "left").select(
        "col_a", "col_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))).alias("spearman"),
    )
    return out


def categorical_association(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cramér's V per pair, without bias correction, over rows where both are non-null.

    chi2 = n * sum(O^2 / (R * C)) - n over the observed cells only: cells
    with zero count contribute exactly their expected count, which that
    identity already accounts for, so the r x c grid is never materialised.
    """
    pairs = _pairs(columns)
    # Equal rows are counted first, so that each combination of values is paired once.
    cells = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).select(
        "_n", F.explode(F.array(*[
            F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                   F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                            F.col(a).cast("string").alias("x"), F.col(b).cast("string").alias("y")))
            for a, b in pairs
        ])).alias("_c")
    ).where(F.col("_c").isNotNull()).select("_n", "_c.*").groupBy("col_a", "col_b", "x", "y").agg(
        F.sum("_n").alias("o")
    )
    row_tot = cells.groupBy("col_a", "col_b", "x").agg(F.sum("o").alias("r_tot"))
    col_tot = cells.groupBy("col_a", "col_b", "y").agg(F.sum("o").alias("c_tot"))
    joined = cells.join(row_tot, ["col_a", "col_b", "x"]).join(col_tot, ["col_a", "col_b", "y"])
    stats = joined.groupBy("col_a", "col_b").agg(
        F.sum("o").alias("n"),
        # Ratios first: products of counts would overflow a long beyond three billion rows.
        F.sum((F.col("o") / F.col("r_tot")) * (F.col("o") / F.col("c_tot"))).alias("s"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("c"),
    )
    chi2 = F.col("n") * F.col("s") - F.col("n")
    k = F.least("r", "c") - 1
    all_pairs = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return all_pairs.join(stats, ["col_a", "col_b"], "left").select(
        "col_a", "col_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(k >= 1, F.sqrt(F.greatest(F.try_divide(chi2, F.col("n") * k), F.lit(0.0)))).alias("cramers_v"),
    )


# ------------------------------------------------------------------ alerts

DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def profile_alerts(df: DataFrame, share: float = 0.95, high_cardinality: float = 0.5) -> DataFrame:
    """(column_name, alert) for constant, unique, high-cardinality, missing,
    numbers-as-text and dates-as-text columns."""
    def figures(value: Column, field: StructField) -> list[Column]:
        is_text = isinstance(field.dataType, StringType)
        is_number = is_date = F.lit(False)
        if is_text:
            is_number = F.trim(value).rlike(DECIMAL_NUMBER)
            is_date = well_formed_month(value) | (
                F.coalesce(value.rlike(ISO_DATE), F.lit(False)) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
            )
        return [
            F.lit(is_text).alias("is_text"),
            F.count(value).alias("n_distinct"),
            _rows_with(F.lit(True)).alias("n"),
            _rows_with(value.isNull()).alias("n_null"),
            _rows_with(value.isNotNull()).alias("n_present"),
            _rows_with(is_number).alias("n_number"),
            _rows_with(is_date).alias("n_date"),
        ]

    stats = _per_column(df, figures)
    d, n, nn = F.col("n_distinct"), F.col("n"), F.col("n_present")
    text = F.col("is_text")
    checks = [
        ("constant", d == 1),
        ("unique", d == n),
        ("high_cardinality", text & (d > high_cardinality * n) & (d != n)),
        ("missing", F.col("n_null") > 0),
        ("numbers_as_text", text & (nn > 0) & (F.col("n_number") >= share * nn)),
        ("dates_as_text", text & (nn > 0) & (F.col("n_date") >= share * nn)),
    ]
    alerts = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return stats.select("column_name", F.explode(alerts).alias("alert")).where(F.col("alert").isNotNull())
