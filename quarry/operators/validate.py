"""Declarative column rules, failure cases and quarantine splits.

A :class:`Rule` names a column and what a good value looks like: non-null,
matching a whole-value pattern, and/or belonging to a domain.  Domains come
from a :class:`Domains` source: learned from the very table being checked
(every non-null value is then in its domain by construction, so no join is
planned), learned from another table, or supplied by the data owner as a
long ``(column_name, allowed_value)`` table.  Membership in a table-backed
domain is a left join on the value; the planner broadcasts the domain when
its measured size is small and falls back to a shuffle join otherwise.

All rules are evaluated on every row in one projection that builds an array
of failed checks, so no row is scanned twice and nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quarry.functions import matches_whole

CASE_FIELDS = ["column_name", "check", "failure_case"]


@dataclass(frozen=True)
class Rule:
    column: str
    not_null: bool = True
    pattern: str | None = None
    domain: bool = False
    dtype: str = "string"


@dataclass
class Domains:
    """Where allowed values come from.

    ``Domains.learned()`` -- the distinct non-null values of the checked table.
    ``Domains.learned_from(df)`` -- the distinct non-null values of ``df``.
    ``Domains.supplied(df, column_col, value_col)`` -- an owner's long table.
    """

    kind: str
    table: DataFrame | None = None
    column_col: str = "column_name"
    value_col: str = "allowed_value"

    @staticmethod
    def learned() -> "Domains":
        return Domains("self")

    @staticmethod
    def learned_from(df: DataFrame) -> "Domains":
        return Domains("learned", df)

    @staticmethod
    def supplied(df: DataFrame, column_col: str = "column_name", value_col: str = "allowed_value") -> "Domains":
        return Domains("supplied", df, column_col, value_col)

    def allowed(self, column: str) -> DataFrame:
        """Distinct allowed values of ``column`` as a one-column DataFrame ``value``."""
        if self.kind == "learned":
            return self.table.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
        if self.kind == "supplied":
            return (
                self.table.where(F.col(self.column_col) == column)
                .select(F.col(self.value_col).alias("value"))
                .where(F.col("value").isNotNull())
                .distinct()
            )
        raise ValueError("self-learned domains have no separate table")


@dataclass
class Split:
    """Two disjoint halves of one input: rows kept and rows failed."""

    kept: DataFrame
    failed: DataFrame


@dataclass
class RuleSet:
    rules: list[Rule] = field(default_factory=list)

    @property
    def columns(self) -> list[str]:
        return [r.column for r in self.rules]


def _with_domain_flags(df: DataFrame, rules: RuleSet, domains: Domains) -> tuple[DataFrame, dict[str, Column]]:
    """Attach one membership flag per domain rule; return the in-domain predicates."""
    in_domain: dict[str, Column] = {}
    for rule in rules.rules:
        if not rule.domain:
            continue
        if domains.kind == "self":
            in_domain[rule.column] = F.col(rule.column).isNotNull()
            continue
        flag = f"_in_domain_{rule.column}"
        allowed = domains.allowed(rule.column).select(
            F.col("value").alias(f"_domain_{rule.column}"), F.lit(True).alias(flag)
        )
        df = df.join(allowed, df[rule.column] == allowed[f"_domain_{rule.column}"], "left").drop(
            f"_domain_{rule.column}"
        )
        in_domain[rule.column] = F.coalesce(F.col(flag), F.lit(False))
    return df, in_domain


def _case(column: str, check: str, value: Column | None) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check"),
        (value.cast("string") if value is not None else F.lit(None).cast("string")).alias("failure_case"),
    )


def with_failures(df: DataFrame, rules: RuleSet, domains: Domains, out: str = "_failures") -> DataFrame:
    """Add ``out``: array of ``(column_name, check, failure_case)`` for every failed check.

    A null fails ``not_null`` only; a present value may fail ``pattern`` and
    ``domain``.  The array is empty for a row that passes every rule.
    """
    flagged, in_domain = _with_domain_flags(df, rules, domains)
    cases = []
    for rule in rules.rules:
        c = F.col(rule.column)
        if rule.not_null:
            cases.append(F.when(c.isNull(), _case(rule.column, "not_null", None)))
        if rule.pattern is not None:
            cases.append(F.when(c.isNotNull() & ~matches_whole(c, rule.pattern), _case(rule.column, "pattern", c)))
        if rule.domain:
            cases.append(F.when(c.isNotNull() & ~in_domain[rule.column], _case(rule.column, "domain", c)))
    helper = [x for x in flagged.columns if x.startswith("_in_domain_")]
    return flagged.withColumn(out, F.filter(F.array(*cases), lambda x: x.isNotNull())).drop(*helper)


def failure_cases(df: DataFrame, rules: RuleSet, domains: Domains, id_cols: list[str]) -> DataFrame:
    """One row per failed check: the id columns, ``column_name``, ``check``, ``failure_case``."""
    flagged = with_failures(df, rules, domains)
    return flagged.select(*id_cols, F.inline("_failures"))


def failure_summary(cases: DataFrame, id_col: str) -> DataFrame:
    """Number of failed checks and of distinct failing rows (0 and 0 when clean)."""
    return cases.agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count_distinct(id_col).alias("n_failed_rows"),
    )


def failed_check_labels(df: DataFrame, rules: RuleSet, domains: Domains, id_cols: list[str]) -> DataFrame:
    """One row per failing row: the id columns and a sorted ``column:check`` array."""
    flagged = with_failures(df, rules, domains)
    labels = F.array_sort(F.transform("_failures", lambda x: F.concat(x["column_name"], F.lit(":"), x["check"])))
    return flagged.where(F.size("_failures") > 0).select(*id_cols, labels.alias("failed_checks"))


def quarantine_split(df: DataFrame, rules: RuleSet, domains: Domains) -> Split:
    """Rows breaking any rule go to ``failed``; the others to ``kept``.

    The flag is never null (three-valued logic would drop a row from both
    halves), so the halves are disjoint and add up to the input.
    """
    flagged = with_failures(df, rules, domains)
    ok = F.size("_failures") == 0
    return Split(
        kept=flagged.where(ok).select(*df.columns),
        failed=flagged.where(~ok).select(*df.columns),
    )


def schema_check(table_schemas: dict[str, StructType], rules: RuleSet, spark) -> DataFrame:
    """One row per (table, ruled column): expected type, actual type, ``ok``.

    Extra columns are allowed and not listed.  Reads schemas only.
    """
    rows = []
    for table, schema in table_schemas.items():
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        for rule in rules.rules:
            actual = types.get(rule.column)
            rows.append((table, rule.column, rule.dtype, actual, actual == rule.dtype))
    out = StructType(
        [
            StructField("table_name", StringType()),
            StructField("column_name", StringType()),
            StructField("expected_type", StringType()),
            StructField("actual_type", StringType()),
            StructField("ok", BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, out)


def inject_faults(
    df: DataFrame, faults: list[tuple[str, str]], order: list[Column], id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite one cell in each of the first ``len(faults)`` rows of ``order``.

    Returns the corrupted table and the ids of the corrupted rows.

    The victims are chosen with a top-k over the seeded order (bounded by the
    number of faults), numbered, and joined back on ``id_col``; the fault
    table is as small as the fault list, so it is broadcast.
    """
    k = len(faults)
    victims = df.select(id_col, *[o.alias(f"_o{i}") for i, o in enumerate(order)]).orderBy(
        *[f"_o{i}" for i in range(len(order))]
    ).limit(k)
    numbered = victims.withColumn(
        "_fault_no", F.row_number().over(Window.orderBy(*[f"_o{i}" for i in range(len(order))])) - 1
    ).select(id_col, "_fault_no")
    out = df.join(F.broadcast(numbered), id_col, "left")
    for i, (column, bad) in enumerate(faults):
        out = out.withColumn(column, F.when(F.col("_fault_no") == i, F.lit(bad)).otherwise(F.col(column)))
    return out.select(*df.columns), numbered.select(id_col)
