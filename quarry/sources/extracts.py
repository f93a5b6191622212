"""Reading landed extracts, each with its own schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from quarry.sources.lake import HadoopFiles, fingerprint


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with the schema stored in its own files.

    Extracts are never read through a shared schema: drift between versions
    must stay visible so that it can be reported and refused.
    """
    return spark.read.format(fmt).load(path)


def csv_ingest(
    spark: SparkSession,
    path: str,
    overrides: dict[str, DataType] | None = None,
    sample_ratio: float = 1.0,
) -> DataFrame:
    """Read a headered CSV extract, inferring types but forcing ``overrides``.

    The inferred schema is patched by column name and the file is then read
    with that explicit schema, so the forced types hold for every row and the
    full read happens once.  Values may hold quoted line breaks (multi-line
    records), as raw extracts do.  CSV schemas bind by position, so the patched
    schema keeps the header's column order.  Inference reads ``sample_ratio``
    of the rows; very large extracts can lower it, at the risk of inferring a
    narrower type than some unsampled row needs (such rows then read as null).
    """
    reader = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    inferred = reader.option("inferSchema", True).option("samplingRatio", sample_ratio).csv(path).schema
    overrides = overrides or {}
    schema = StructType(
        [StructField(f.name, overrides.get(f.name, f.dataType), True) for f in inferred.fields]
    )
    return reader.schema(schema).csv(path)


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files under ``path`` (names, sizes, modification times)."""
    return fingerprint(HadoopFiles(spark).file_listing(path))
