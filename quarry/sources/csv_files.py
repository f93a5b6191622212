"""Whole CSV files held as table rows, parsed into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text in double quotes, in which a double quote is written twice, or any text up to the next comma or line end.
FIELD = r'(?:"(?:[^"]++|"")*+"?+[^,\n]*+|[^,\n]*+)'
RECORD = rf"{FIELD}(?:,{FIELD})*+(?:\n|\z)"
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _fields(record: Column) -> Column:
    # With a comma before every field no match is empty, so no field is skipped.
    bare = F.regexp_replace(record, r"\r?\n\z", "")
    return F.regexp_extract_all(F.concat(F.lit(","), bare), F.lit(f",({FIELD})"), F.lit(1))


def _text(field: Column) -> Column:
    """An unquoted empty field is null, a quoted one is empty text."""
    inner = F.regexp_extract(field, r'^"((?:[^"]++|"")*+)', 1)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(field != "", field)


def csv_records(files: DataFrame, content: str, types: dict[str, str]) -> DataFrame:
    """One row per record after the header of each file.

    ``files`` has one file per row, its text in ``content``; the other columns
    are kept.  Columns are matched by the names in each file's own header, so
    their order may differ.  Added are ``record_no`` (1 for the first record),
    the columns of ``types`` (name to SQL type), ``record`` (the text as it came) and ``loaded``:
    false for a record with more or fewer fields than its header, or with a
    value that is no number where ``types`` wants one.
    """
    kept = [c for c in files.columns if c != content]
    # A few files may fill one partition, so their texts are dealt out before they are parsed.
    dealt = files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # The header is read before the records are listed; beside them it would be sought in the whole file for every record.
    named = dealt.withColumn("_names", F.transform(_fields(F.regexp_extract(content, RECORD, 0)), _text))
    records = named.select(
        *kept, "_names", F.posexplode(F.regexp_extract_all(content, F.lit(RECORD), F.lit(0))).alias("record_no", "record"),
    ).where("record_no > 0 AND record <> ''")
    split = records.withColumn("_fields", _fields(F.col("record")))
    texts = split.select(
        *kept, "record_no", "record", (F.size("_fields") == F.size("_names")).alias("_whole"),
        *[_text(F.get("_fields", (F.array_position("_names", name) - 1).cast("int"))).alias(name) for name in types],
    )
    loaded = F.col("_whole")
    for name, kind in types.items():
        if kind != "string":
            loaded &= F.col(name).isNull() | F.col(name).rlike(NUMBER) & F.col(name).try_cast(kind).isNotNull()
    return texts.select(
        *kept, F.col("record_no").cast("long").alias("record_no"),
        *[F.col(name).try_cast(kind).alias(name) for name, kind in types.items()], "record", loaded.alias("loaded"),
    )
