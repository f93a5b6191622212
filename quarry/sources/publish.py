"""Publishing a committed zone to SQL readers behind a schema contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quarry.sources.lake import Lake

REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType()),
        StructField("expected_type", StringType()),
        StructField("actual_type", StringType()),
        StructField("is_partition", BooleanType()),
        StructField("problem", StringType()),
    ]
)


class ContractError(RuntimeError):
    """The zone does not match the contract it is published under."""


def contract_report(spark: SparkSession, lake: Lake, zone: str,
                    columns: list[tuple[str, str]], partition_by: list[str]) -> DataFrame:
    """One row per column of the contract or the zone, with what is wrong with it.

    ``problem`` is 'missing', 'extra', 'type', 'partition' (wrong partition
    flag) or null.  Only schemas and the commit record are read.
    """
    commit = lake.latest(zone)
    actual = {f.name: f.dataType.simpleString() for f in commit.schema.fields} if commit else {}
    parts = set(commit.partition_by) if commit else set()
    expected = dict(columns)
    rows = []
    for name in list(expected) + [c for c in actual if c not in expected]:
        exp, act = expected.get(name), actual.get(name)
        is_part = name in parts
        if act is None:
            problem = "missing"
        elif exp is None:
            problem = "extra"
        elif exp != act:
            problem = "type"
        elif is_part != (name in partition_by):
            problem = "partition"
        else:
            problem = None
        rows.append((name, exp, act, is_part, problem))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def publish(spark: SparkSession, lake: Lake, zone: str, view: str,
            columns: list[tuple[str, str]], partition_by: list[str]) -> DataFrame:
    """Check the zone against the contract and register ``view`` only if it holds.

    The view reads the committed partitioned files, so filters on the
    partition columns prune directories.  Returns the contract report.
    """
    report = contract_report(spark, lake, zone, columns, partition_by)
    problems = [r for r in report.collect() if r["problem"] is not None]
    if not problems:
        lake.read(zone).createOrReplaceTempView(view)
    return report
