"""Structured Streaming jobs over the delivery feed of new registrations.

Three streams read the feed with its declared schema: one keeps every message
once with the rule checks it fails, one the best message per sale, and one the
prices that each sale was reported with.  What they must remember lies in
Spark's state store, so a batch costs as much as the messages in it, however
many came before.  Their results are Parquet tables.  After a stop the
streams resume from their checkpoints with no message lost or repeated.  Messages may arrive in any order and any time later.  Each job
function first takes in what has arrived since the last run.

Very large feeds should set ``spark.sql.streaming.stateStore.providerClass``
to Spark's RocksDB provider, which keeps the state on disk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from quarry.functions import usable_number
from quarry.operators import dedup, outliers, validate
from quarry.operators.validate import Domains, Rule, RuleSet
from quarry.plans.resale import RESALE_RULES
from quarry.sources.lake import ROWS_PER_FILE, HadoopFiles

FEED_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("delivered_at", TimestampType()),
        StructField("month", StringType()),
        StructField("town", StringType()),
        StructField("flat_type", StringType()),
        StructField("block", StringType()),
        StructField("street_name", StringType()),
        StructField("storey_range", StringType()),
        StructField("floor_area_sqm", DoubleType()),
        StructField("flat_model", StringType()),
        StructField("lease_commence_date", LongType()),
        StructField("remaining_lease", LongType()),
        StructField("resale_price", DoubleType()),
    ]
)
FEED_COLUMNS = FEED_SCHEMA.fieldNames()
SALE_KEY = [
    "month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm",
    "flat_model", "lease_commence_date", "remaining_lease",
]
STORED_SCHEMA = StructType([*FEED_SCHEMA.fields, StructField("failed_columns", ArrayType(StringType()))])
SECONDS_A_DAY = 86_400


@dataclass
class FeedJob:
    """Where the feed comes from and where its progress and messages are kept."""

    spark: SparkSession
    feed_path: str
    domain_path: str
    root: str
    max_files_per_trigger: int | None = None

    # ---------------------------------------------------------------- inputs

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(FEED_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(stream_path(self.spark, self.feed_path))

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        """The table ``name`` under the job's root, after adding what the stream ``rows`` holds since the last run."""
        path = f"{self.root}/{name}"
        (rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{self.root}/{name}-progress")
         .option("maxRecordsPerFile", ROWS_PER_FILE).trigger(availableNow=True).start(path).awaitTermination())
        if not HadoopFiles(self.spark).list_names(f"{path}/_spark_metadata"):
            return self.spark.createDataFrame([], rows.schema)
        return self.spark.read.schema(rows.schema).parquet(path)

    def updates(self, name: str, groups: DataFrame) -> DataFrame:
        """The table ``name``, to which each ``batch`` adds the new state of the ``groups`` that its messages touch.

        A batch that runs again after a stop may add the same rows once more, so a
        reader must take one row per group: the best or the one of the last batch.
        """
        path = f"{self.root}/{name}"

        def add(batch: DataFrame, batch_id: int) -> None:
            batch.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

        (groups.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", f"{self.root}/{name}-progress")
         .trigger(availableNow=True).start().awaitTermination())
        schema = StructType([*groups.schema.fields, StructField("batch", LongType())])
        if not HadoopFiles(self.spark).exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def received(self) -> DataFrame:
        """Every message delivered so far, once, with the columns that fail a rule (none when valid)."""
        return self.table("messages", self.checked(self.stream().dropDuplicates(["msg_id"])))

    def checked(self, messages: DataFrame) -> DataFrame:
        domains = Domains.supplied(self.spark.read.parquet(self.domain_path))
        failed = F.array_sort(F.array_distinct(F.transform("_failures", lambda x: x["column_name"])))
        return validate.with_failures(messages, FEED_RULES, domains).withColumn("failed_columns", failed).select(
            *FEED_COLUMNS, "failed_columns")

    def valid(self) -> DataFrame:
        return self.received().where(F.size("failed_columns") == 0).select(*FEED_COLUMNS)


# The feed rules: the five column rules with the owner's domains.  Unlike the
# extracts, a null fails every rule it touches (there is no separate report).
FEED_RULES = RuleSet([Rule(r.column, True, r.pattern, r.domain) for r in RESALE_RULES.rules])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a glob matching just that file (the source lists folders)."""
    path = path.rstrip("/")
    if HadoopFiles(spark).is_file(path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


# ==================================================================== jobs


def dedup_feed(job: FeedJob) -> DataFrame:
    """Distinct feed messages (any copy of a re-delivered message is the row)."""
    return job.received().select(*FEED_COLUMNS)


def validate_feed(job: FeedJob) -> DataFrame:
    """Messages that pass all rules."""
    return job.valid()


def quarantined(job: FeedJob) -> DataFrame:
    """Messages that fail a rule, with ``failed_columns``."""
    return job.received().where(F.size("failed_columns") > 0)


def deadline(month: str = "month"):
    """00:00 UTC on the first day of the month two months after ``month``, whatever the session's time zone."""
    first_day = F.try_to_date(F.concat(F.col(month), F.lit("-01")), "yyyy-MM-dd")
    return F.timestamp_seconds(F.unix_date(F.add_months(first_day, 2)).cast("long") * SECONDS_A_DAY)


def late_messages(job: FeedJob) -> DataFrame:
    """Valid messages delivered on or after their month's deadline."""
    return job.valid().where(F.col("delivered_at") >= deadline())


def monthly_counts(job: FeedJob) -> DataFrame:
    """Valid messages per month, split into on time and late."""
    on_time = F.col("delivered_at") < deadline()
    return job.valid().groupBy("month").agg(F.count_if(on_time).alias("n_on_time"), F.count_if(~on_time).alias("n_late"))


def _best_per_sale(df: DataFrame) -> DataFrame:
    """One message per sale key: highest usable price, then earliest delivery, then smallest msg_id."""
    return dedup.best_per_key(df, SALE_KEY, "resale_price", ["delivered_at", "msg_id"])


def upsert_sales(job: FeedJob) -> DataFrame:
    """Merge valid messages into a keyed table: one row per sale key, the best message.

    A streaming aggregation remembers each sale's best message.  A batch adds
    the rows of the sales in it, and of a sale's rows the best one holds.
    """
    valid = job.checked(job.stream()).where(F.size("failed_columns") == 0)
    no_price = ~F.coalesce(usable_number("resale_price"), F.lit(False))
    # In the order of _best_per_sale; the id comes last, so no later field decides.
    rank = F.struct(no_price.alias("no_price"), F.when(~no_price, -F.col("resale_price")).alias("price"),
                    "delivered_at", "msg_id", "resale_price")
    best = valid.groupBy(*SALE_KEY).agg(F.min(rank).alias("best")).select(*SALE_KEY, "best.delivered_at", "best.msg_id", "best.resale_price")
    return _best_per_sale(job.updates("sales", best).select(*FEED_COLUMNS))


def price_history(job: FeedJob) -> DataFrame:
    """Every price that a sale was reported with: ``version_no`` within the sale, ``valid_from`` and ``valid_to``.

    A sale's messages count in the order of their delivery times, however they
    arrive.  A version begins with the first message and with each one whose
    price differs from the message before it.  A late message can thus split,
    shorten or end versions written earlier: the stream remembers each sale's
    messages and writes the versions of the sales in a batch anew, and the last writing holds.
    """
    told = F.struct("delivered_at", "msg_id", "resale_price")
    sales = job.stream().groupBy(*SALE_KEY).agg(F.array_sort(F.collect_set(told)).alias("told"))
    opening = F.filter("told", lambda m, i: (i == 0) | ~m["resale_price"].eqNullSafe(F.get("told", i - 1)["resale_price"]))
    written = job.updates("prices", sales.select(*SALE_KEY, opening.alias("versions")))
    latest = written.groupBy(*SALE_KEY).agg(F.max_by("versions", "batch").alias("versions"))
    return latest.select("*", F.posexplode("versions").alias("place", "version")).select(
        "version.msg_id", *SALE_KEY, "version.resale_price", (F.col("place") + 1).cast("long").alias("version_no"),
        F.col("version.delivered_at").alias("valid_from"), F.get("versions", F.col("place") + 1)["delivered_at"].alias("valid_to"))


def outlier_flags(job: FeedJob, published: DataFrame) -> DataFrame:
    """Flag valid messages outside the 1.5-IQR fences of published 2016 sales of their flat type.

    The fences are one row per flat type, joined to the messages; the planner broadcasts them when their size allows.
    """
    base = published.where(F.col("month").startswith("2016"))
    fences = outliers.cohort_quartiles(base, "resale_price", ["flat_type"]).select(
        F.col("flat_type").alias("_ft"), "lower_fence", "upper_fence"
    )
    valid = job.valid()
    joined = valid.join(fences, valid["flat_type"] == fences["_ft"], "left")
    return joined.select(
        "msg_id", "month", "flat_type", "resale_price", "lower_fence", "upper_fence",
        outliers.outside_fences("resale_price", "lower_fence", "upper_fence").alias("is_outlier"),
    )

