"""Lake zones: partitioned Parquet tables that change all at once.

A zone is a plain Parquet table, partitioned by ``run`` and then by its own
keys.  Every write adds a run.  When Spark has finished it, a small marker says
which partitions of which runs make up the zone, as conditions on partition
columns that Spark prunes by.  A run without a marker is never read, so a
stopped write does no harm, and partitions that an update leaves alone keep their files.

A marker also has a fingerprint of everything the zone was computed from.  A
pipeline skips a zone only if it has finished with the same fingerprint.
Nothing is ever deleted, which keeps earlier states readable.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.operators.audit import partition_changes

FINISHED = "_finished"
#: Coded columns take few bytes a row, so a scan task bounded by bytes alone could get more rows than it can sort in memory.
ROWS_PER_FILE = 1 << 16
#: A task keeps files of so many partitions open, and needn't sort its rows before it writes them.
OPEN_FILES = 16
#: Rows are shuffled to a partition for so many files that they come from, so that what a task must sort doesn't grow with the table.
FILES_PER_PARTITION = 8
#: Compressed bytes that a task reads at most, from files and from a shuffle: about half a million whole rows.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": 32 << 20, "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20}


def fingerprint(*parts) -> str:
    """Stable digest of JSON-serialisable inputs."""
    text = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


class HadoopFiles:
    """The few file-system calls the lake needs, through Hadoop's FileSystem.

    Going through Hadoop keeps the lake portable to any store Spark can read
    (local disk, HDFS, object stores) without extra client libraries.
    """

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        return bool(self._fs(path).getFileStatus(self._path(path)).isFile())

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [s.getPath().getName() for s in self._fs(folder).listStatus(self._path(folder))]

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomically(self, path: str, text: str) -> None:
        """Write to a hidden sibling, then rename into place (never overwrites)."""
        folder, name = path.rsplit("/", 1)
        tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
        fs = self._fs(path)
        out = fs.create(self._path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(self._path(tmp), self._path(path)):
            raise RuntimeError(f"could not commit {path}: it already exists")

    def file_listing(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every file under ``path``."""
        fs = self._fs(path)
        found = []
        it = fs.listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        return sorted(found)


@dataclass(frozen=True)
class Commit:
    """A finished state of a zone: the ``runs`` it is read from, each with the condition its rows must meet."""

    zone: str
    path: str
    fingerprint: str
    partition_by: tuple[str, ...]
    schema_json: str
    rows: int
    runs: tuple[tuple[int, str], ...]
    extra: str = "{}"

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    @property
    def info(self) -> dict:
        return json.loads(self.extra)


class Lake:
    """A lake root holding named zones; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    def zone_dir(self, zone: str) -> str:
        return f"{self.root}/{zone}"

    def _markers(self, zone: str) -> list[str]:
        return sorted(n for n in self.files.list_names(f"{self.zone_dir(zone)}/{FINISHED}") if n.endswith(".json") and n[0] != ".")

    def _read_marker(self, zone: str, name: str) -> Commit:
        record = json.loads(self.files.read_text(f"{self.zone_dir(zone)}/{FINISHED}/{name}"))
        return Commit(zone, self.zone_dir(zone), record["fingerprint"], tuple(record["partition_by"]), record["schema"],
                      record["rows"], tuple((run, holds) for run, holds in record["runs"]), json.dumps(record["info"], sort_keys=True))

    def latest(self, zone: str) -> Commit | None:
        names = self._markers(zone)
        return self._read_marker(zone, names[-1]) if names else None

    def is_current(self, zone: str, fp: str) -> bool:
        """Whether the zone is in the state with this fingerprint; an earlier state with it becomes the latest again."""
        names = self._markers(zone)
        same = [n for n in names if n.endswith(f"-{fp}.json")]
        if same and same[-1] != names[-1]:
            self._finish(self._read_marker(zone, same[-1]))
        return bool(same)

    def _finish(self, state: Commit) -> Commit:
        record = {"fingerprint": state.fingerprint, "partition_by": state.partition_by, "schema": state.schema_json,
                  "rows": state.rows, "runs": state.runs, "info": state.info}
        name = f"{time.time_ns():020d}-{state.fingerprint}.json"
        self.files.write_text_atomically(f"{self.zone_dir(state.zone)}/{FINISHED}/{name}", json.dumps(record, sort_keys=True))
        return state

    def mark(self, name: str, fp: str) -> None:
        """Record that something without rows of its own is done for the inputs behind ``fp``."""
        self._finish(Commit(name, self.zone_dir(name), fp, (), StructType([]).json(), 0, ()))

    def _write_settings(self, df: DataFrame) -> dict[str, int]:
        """Settings that bound what a task of a write holds in memory; those of the session hold where they make smaller tasks."""
        session = self.spark.conf
        in_bytes = self.spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        partitions = max(int(session.get("spark.sql.shuffle.partitions")), len(df.inputFiles()) // FILES_PER_PARTITION)
        return {"spark.sql.maxConcurrentOutputFileWriters": OPEN_FILES, "spark.sql.shuffle.partitions": partitions,
                **{name: min(most, in_bytes(session.get(name))) for name, most in TASK_BYTES.items()}}

    def _write_run(self, zone: str, df: DataFrame, partition_by: list[str], clustered: bool) -> tuple[int, int]:
        """Write ``df`` as a new run; returns its number and how many rows it has.

        Rows are clustered by the partition keys first so that each key value
        lands in few files instead of one file per task.  The rebalance hint
        lets adaptive execution split a partition key that holds a large share
        of the rows over several tasks instead of one.
        """
        run = time.time_ns()
        # Rows are counted while they are written.  The observation sits in the
        # final stage (after the last exchange), whose successful tasks are
        # never re-run, so recomputed upstream stages cannot count twice.
        observed = Observation(f"rows-{run}")
        rows = df.hint("rebalance", *partition_by) if partition_by and not clustered else df
        settings = self._write_settings(df)
        before = {name: self.spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                self.spark.conf.set(name, value)
            (rows.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").partitionBy(*partition_by)
             .option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{self.zone_dir(zone)}/run={run}"))
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)
        return run, int(observed.get["rows"])

    def write(self, zone: str, df: DataFrame, partition_by: list[str], fp: str, clustered: bool = False,
              info: dict | None = None) -> Commit:
        """Write ``df`` as the new content of ``zone``.

        Pass ``clustered`` when each task of ``df`` already has rows of few partition keys.
        """
        run, rows = self._write_run(zone, df, partition_by, clustered)
        return self._finish(Commit(zone, self.zone_dir(zone), fp, tuple(partition_by), df.schema.json(), rows,
                                   ((run, "true"),), json.dumps(info or {}, sort_keys=True)))

    def update(self, zone: str, df: DataFrame, scope: str, fp: str, info: dict | None = None,
               clustered: bool = False) -> list[dict]:
        """Replace the partitions of ``zone`` that meet ``scope``, a condition on partition columns, by those of ``df``.

        A partition that comes out with the same rows keeps its old files.
        ``clustered`` is as for :meth:`write`.
        Returns the other ones as ``audit.partition_changes`` describes them.
        """
        old = self.latest(zone)
        keys = list(old.partition_by)
        extra = old.extra if info is None else json.dumps(info, sort_keys=True)
        run, _ = self._write_run(zone, df.select(*old.schema.fieldNames()), keys, clustered)
        new = replace(old, runs=((run, "true"),))
        changes = [r.asDict() for r in partition_changes(
            self.read_commit(old).where(scope), self.read_commit(new), keys).where("change <> 'kept'").collect()]
        if not changes:
            self._finish(replace(old, fingerprint=fp, extra=extra))
            return changes
        changed = " OR ".join("(" + " AND ".join(f"{k} <=> {sql_literal(c[k])}" for k in keys) + ")" for c in changes)
        kept_runs = tuple((r, f"({holds}) AND NOT ({changed})") for r, holds in old.runs)
        rows = old.rows + sum(c["n_after"] - c["n_before"] for c in changes)
        self._finish(replace(old, fingerprint=fp, rows=rows, runs=((run, changed), *kept_runs), extra=extra))
        return changes

    def read(self, zone: str) -> DataFrame:
        """The current content of ``zone``, columns in their written order."""
        commit = self.latest(zone)
        if commit is None:
            raise FileNotFoundError(f"zone {zone!r} has no finished data under {self.root}")
        return self.read_commit(commit)

    def read_commit(self, commit: Commit) -> DataFrame:
        """One scan of the runs that make up a state."""
        schema = StructType([*commit.schema.fields, StructField("run", LongType())])
        held = " OR ".join(f"(run = {run} AND ({holds}))" for run, holds in commit.runs)
        rows = self.spark.read.schema(schema).option("basePath", commit.path).parquet(
            *[f"{commit.path}/run={run}" for run, _ in commit.runs])
        return (rows.where(held) if len(commit.runs) > 1 else rows).select(*commit.schema.fieldNames())


def sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else str(value)
