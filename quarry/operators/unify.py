"""Unifying versioned extracts: tagging, drift report, unions, row numbering."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quarry.functions import zfill

MISSING_TYPE = "None"
LINES_PER_BLOCK = 1 << 16
ROWS_PER_TASK = 1 << 19
#: A word has the bits of 64 line numbers.
LEAST_LINES_PER_WORD = 8


class SchemaDriftError(ValueError):
    """Raised when extracts cannot be unioned; carries the drift report rows."""

    def __init__(self, message: str, report: list[tuple]):
        super().__init__(message)
        self.report = report


def tag_source(df: DataFrame, name: str, value) -> DataFrame:
    """Stamp every row of an extract with its source (e.g. its version)."""
    return df.withColumn(name, F.lit(value))


def drift_rows(schemas: dict[str, StructType]) -> list[tuple]:
    """(column, type per source..., match) for every column name seen anywhere.

    Computed from schemas alone, so no data is scanned.  A missing column
    reads ``'None'`` and therefore never matches.
    """
    names: list[str] = []
    for schema in schemas.values():
        for f in schema.fields:
            if f.name not in names:
                names.append(f.name)
    rows = []
    for name in names:
        types = []
        for schema in schemas.values():
            field = next((f for f in schema.fields if f.name == name), None)
            types.append(field.dataType.simpleString() if field is not None else MISSING_TYPE)
        rows.append((name, *types, len(set(types)) == 1 and MISSING_TYPE not in types))
    return rows


def schema_drift(spark: SparkSession, schemas: dict[str, StructType], type_columns: list[str]) -> DataFrame:
    """Drift report as a DataFrame: ``column_name``, one type column per source, ``match``."""
    fields = [StructField("column_name", StringType())]
    fields += [StructField(c, StringType()) for c in type_columns]
    fields.append(StructField("match", BooleanType()))
    return spark.createDataFrame(drift_rows(schemas), StructType(fields))


def union_strict(dfs: list[DataFrame]) -> DataFrame:
    """Append tables that share one column set; refuse anything else.

    The check reads schemas only, so a mismatch fails before any row is read.
    """
    first = dfs[0]
    for other in dfs[1:]:
        if len(other.columns) != len(first.columns) or set(other.columns) != set(first.columns):
            raise SchemaDriftError(
                f"union_strict needs equal column sets: {first.columns} vs {other.columns}",
                drift_rows({"left": first.schema, "right": other.schema}),
            )
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_diagonal(dfs: dict[str, DataFrame]) -> DataFrame:
    """Bag union over all column names, filling absent columns with null.

    Shared columns must have equal types; Spark would otherwise coerce
    silently (or fail only at run time), so the drift is reported up front.
    """
    rows = drift_rows({k: v.schema for k, v in dfs.items()})
    conflicts = [r for r in rows if len({t for t in r[1:-1] if t != MISSING_TYPE}) > 1]
    if conflicts:
        lines = "\n".join(f"  {r[0]}: " + ", ".join(f"{k}={t}" for k, t in zip(dfs, r[1:-1])) for r in conflicts)
        raise SchemaDriftError(f"extracts disagree on column types:\n{lines}", rows)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs.values())


def with_row_index(df: DataFrame, group: str, line: str, name: str = "row_index",
                   block_lines: int = LINES_PER_BLOCK) -> DataFrame:
    """Add a gap-free, 0-based position in (``group``, ``line``) order, plus ``_n_rows``.

    Rows are numbered where they are read.  A first pass over the line numbers
    alone notes which of them occur, as one bit each, and a row's position is
    the number of bits before its own.  Positions depend on nothing but the
    data, so a task that runs again gives the same ones.
    Where line numbers are missing, repeated or so far apart that their bits
    would take more room than they save, rows are sorted in blocks of ``block_lines`` lines instead.
    """
    number = F.col(line).cast("bigint")
    bit = (number.bitwiseAND(F.lit(63))).cast("int")
    words = df.groupBy(group, F.shiftright(number, 6).alias("_word")).agg(
        F.count(F.lit(1)).alias("_rows"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_lines"))
    n_rows, n_lines, n_words = words.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)), F.coalesce(F.sum(F.bit_count("_lines")), F.lit(0)), F.count(F.lit(1))).first()
    if n_lines < n_rows or n_words * LEAST_LINES_PER_WORD > n_rows:
        return _with_sorted_index(df, group, line, name, block_lines, n_rows)

    # 64 words make a block.  Of a full block, the line number itself tells the position.
    in_block = F.map_from_entries(F.collect_list(F.struct(F.col("_word").bitwiseAND(F.lit(63)).cast("int"), "_lines")))
    places = F.sequence(F.lit(0), F.lit(63))
    blocks = (
        words.groupBy(group, F.shiftright("_word", 6).alias("_block"))
        .agg(F.sum(F.bit_count("_lines")).alias("_size"), in_block.alias("_words"))
        .withColumn("_lines", F.when(F.col("_size") < 64 * 64, F.transform(
            places, lambda i: F.coalesce(F.element_at("_words", i), F.lit(0).cast("bigint")))))
        .withColumn("_before", F.transform(places, lambda i: F.aggregate(
            F.slice("_lines", F.lit(1), i), F.lit(0), lambda n, word: n + F.bit_count(word))))
        .select(group, "_block", "_lines", F.when(F.col("_lines").isNotNull(), F.col("_before")).alias("_before"),
                _rows_before(group).alias("_offset"))
    )
    word = F.shiftright(number, 6).bitwiseAND(F.lit(63)).cast("int")
    earlier = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("bigint"), bit))
    place = F.coalesce(F.col("_before")[word] + F.bit_count(F.col("_lines")[word].bitwiseAND(earlier)),
                       number.bitwiseAND(F.lit(64 * 64 - 1)))
    return (
        df.withColumn("_block", F.shiftright(number, 12)).join(F.broadcast(blocks), [group, "_block"])
        .withColumn(name, F.col("_offset") + place).withColumn("_n_rows", F.lit(n_rows).cast("bigint"))
        .drop("_block", "_lines", "_before", "_offset")
    )


def _rows_before(group: str) -> Column:
    """Rows in the blocks before each one, from their ``_size``."""
    ordered = Window.orderBy(group, "_block").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_size").over(ordered), F.lit(0))


def _with_sorted_index(df: DataFrame, group: str, line: str, name: str, block_lines: int, n_rows: int) -> DataFrame:
    """The positions of :func:`with_row_index` for any line numbers.

    Rows are numbered inside their block and moved on by the number of rows in the blocks before.
    Blocks are dealt out over as many tasks as the rows need, so that each sorts its share in memory.
    """
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))
    block = F.coalesce(F.floor(F.col(line) / block_lines), F.lit(-1))  # rows without a line number come first
    blocks = df.groupBy(group, block.alias("_block")).agg(F.count(F.lit(1)).alias("_size")).select(
        group, "_block", _rows_before(group).alias("_offset"))
    in_block = F.row_number().over(Window.partitionBy(group, "_block").orderBy(line)) - 1
    return (
        df.withColumn("_block", block).repartition(n_tasks, group, "_block").withColumn("_in_block", in_block)
        .join(blocks, [group, "_block"])
        .withColumn(name, F.col("_offset") + F.col("_in_block")).withColumn("_n_rows", F.lit(n_rows).cast("bigint"))
        .drop("_block", "_in_block", "_offset")
    )


def record_id(version: str, index: str, n_rows: str) -> Column:
    """``VVV-NNN...``: version zero-padded to 3, index padded to the digits of N-1."""
    digits = F.length((F.col(n_rows) - 1).cast("string"))
    return F.concat(
        zfill(F.col(version).cast("string"), 3),
        F.lit("-"),
        F.lpad(F.col(index).cast("string"), F.greatest(digits, F.length(F.col(index).cast("string"))), "0"),
    )
