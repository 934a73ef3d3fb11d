"""Streaming page views: redelivery removal, hourly counts, related members.

Views may arrive days late and more than once.  Nothing is dropped for
lateness, so the operators keep their state without a watermark; the state
store (RocksDB when configured) is checkpointed, so a restart neither loses
nor repeats views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.functions import utc_hour_start
from legiscope.operators import navigation as nav
from legiscope.sources import sinks

VIEW_SCHEMA = ("view_id bigint, view_time timestamp, arrived_at timestamp, user_id string, "
               "session_id string, member_name string")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap (only if no provider is set)."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def read_view_stream(spark: SparkSession, source_dir: str, file_glob: str = "page_views{,-*}.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(VIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def dedup_views(stream: DataFrame) -> DataFrame:
    """Each view once: the first arrival of every ``view_id`` (redeliveries are copies)."""
    return stream.dropDuplicates(["view_id"])


def hourly_member_counts(stream: DataFrame) -> DataFrame:
    """Running view counts per (UTC hour of event time, member)."""
    views = dedup_views(stream).where(F.col("member_name").isNotNull())
    return (views.groupBy(utc_hour_start("view_time").alias("hour_start"), "member_name")
            .agg(F.count(F.lit(1)).alias("views")))


class KeyedChangelog:
    """``foreachBatch`` handler: a log of the keys each batch changed, merged now and then.

    Each non-empty batch writes only the rows it changed to
    ``<root>/batch=<id>`` (overwritten if a failed batch is replayed, so a
    replay never doubles anything).  With ``additive`` the rows are deltas
    and a key's value is their sum; otherwise a row carries the key's new
    value and the newest batch wins.

    After ``merge_every`` written batches the log is merged into a base,
    ``<root>/_merged/v=<batch>``.  Readers take the newest complete base and
    the batches after it, so they never combine more than ``merge_every``
    batches however long the stream runs.  Nothing is removed.
    """

    def __init__(self, root: str, keys: list[str], value: str, schema: str, additive: bool = False,
                 merge_every: int = 50):
        self.root = root.rstrip("/")
        self.keys = keys
        self.value = value
        self.schema = schema
        self.additive = additive
        self.merge_every = merge_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Kept, so that looking for rows and writing them update the stream's state once.
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                self.write(batch, batch_id)
        finally:
            batch.unpersist()

    def write(self, changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        if self.additive:
            changes = changes.groupBy(*self.keys).agg(F.sum(self.value).cast("bigint").alias(self.value))
        changes.select(*self.keys, self.value).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        base, waiting = self._parts(spark, batch_id)
        if len(waiting) >= self.merge_every and base != batch_id:
            sinks.write_snapshot(self._combined(spark, base, waiting), f"{self.root}/_merged", f"{batch_id:012d}")

    def _parts(self, spark: SparkSession, last: int | None = None) -> tuple[int, list[int]]:
        """The batch that the newest base includes (-1 without one) and the written batches after it, up to ``last``."""
        base = max([int(v) for v in sinks.complete_versions(spark, f"{self.root}/_merged")], default=-1)
        batches = [int(name) for name in sinks.list_partitions(spark, self.root, "batch")]
        return base, [b for b in batches if b > base and (last is None or b <= last)]

    def _combined(self, spark: SparkSession, base: int, batches: list[int]) -> DataFrame:
        log = spark.createDataFrame([], f"{self.schema}, batch bigint")
        if batches:
            log = (spark.read.schema(f"{self.schema}, batch bigint").option("basePath", self.root)
                   .parquet(*[f"{self.root}/batch={b}" for b in batches]))
        if base >= 0:
            merged = spark.read.schema(self.schema).parquet(sinks.version_path(f"{self.root}/_merged", f"{base:012d}"))
            log = log.unionByName(merged.withColumn("batch", F.lit(base).cast("bigint")))
        value = F.sum(self.value).cast("bigint") if self.additive else F.max_by(self.value, "batch")
        return log.groupBy(*self.keys).agg(value.alias(self.value))

    def latest(self, spark: SparkSession) -> DataFrame:
        """Every key's present value; sums of zero are left out."""
        current = self._combined(spark, *self._parts(spark))
        return current.where(F.col(self.value) != 0) if self.additive else current


MICROS_PER_HOUR = 3_600_000_000
ENDS = "struct<first: string, last: string>"


def visit_hours(stream: DataFrame) -> DataFrame:
    """Each hour of a visit that a batch touches, with its views before and after that batch.

    The state holds the views of one visit and UTC hour, so a late view only
    touches the hour it belongs to, and a visit of any length is spread by
    hour.  Views are ordered by time, then id; copies count once.
    """
    arrived = F.current_timestamp()  # one fixed time for each batch, also when it is replayed
    micros = F.unix_micros("view_time")
    views = (stream.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull() & F.col("member_name").isNotNull())
             .select("user_id", "session_id", F.floor(micros / MICROS_PER_HOUR).cast("bigint").alias("hour"),
                     F.struct(micros.alias("micros"), "view_id", "member_name").alias("view"), arrived.alias("arrived")))
    found = (views.groupBy("user_id", "session_id", "hour")
             .agg(F.collect_list(F.struct("view", "arrived")).alias("found")))
    members = lambda rows: F.transform(F.array_sort(F.array_distinct(F.transform(rows, lambda r: r["view"]))),
                                       lambda v: v["member_name"])
    return found.select("user_id", "session_id", "hour",
                        members(F.filter("found", lambda r: r["arrived"] != arrived)).alias("before"),
                        members(F.col("found")).alias("after"))


def _neighbours(members: str, delta: int) -> Column:
    """Each member with the next one in the list, and ``delta``."""
    return F.transform(F.slice(members, 2, F.greatest(F.size(members), F.lit(1))),
                       lambda dst, i: F.struct(F.get(members, i).alias("src"), dst.alias("dst"),
                                               F.lit(delta).cast("bigint").alias("cnt")))


class VisitPairs:
    """``foreachBatch`` handler over :func:`visit_hours` that keeps the pair counts of all visits.

    Pairs inside an hour are logged as changes of their counts.  Of each hour
    the first and last member are logged too; the few pairs that join two
    hours of a visit are made from them when the counts are read.
    """

    def __init__(self, root: str, merge_every: int = 50):
        self.pairs = KeyedChangelog(f"{root}/pair_counts", ["src", "dst"], "cnt", "src string, dst string, cnt bigint",
                                    additive=True, merge_every=merge_every)
        self.ends = KeyedChangelog(f"{root}/hour_ends", ["user_id", "session_id", "hour"], "ends",
                                   f"user_id string, session_id string, hour bigint, ends {ENDS}", merge_every=merge_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            changes = F.concat(_neighbours("after", 1), _neighbours("before", -1))
            self.pairs.write(batch.select(F.inline(changes)), batch_id)
            ends = F.struct(F.get("after", F.lit(0)).alias("first"), F.element_at("after", -1).alias("last"))
            self.ends.write(batch.withColumn("ends", ends), batch_id)
        finally:
            batch.unpersist()

    def latest(self, spark: SparkSession) -> DataFrame:
        """How often each member's page was followed by another's: ``src``, ``dst``, ``cnt``."""
        previous = F.lag("ends").over(Window.partitionBy("user_id", "session_id").orderBy("hour"))
        joints = (self.ends.latest(spark).select(previous["last"].alias("src"), F.col("ends.first").alias("dst"))
                  .where(F.col("src").isNotNull()).withColumn("cnt", F.lit(1).cast("bigint")))
        return (self.pairs.latest(spark).unionByName(joints).groupBy("src", "dst")
                .agg(F.sum("cnt").cast("bigint").alias("cnt")))


def related_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    return nav.top_next(counts, k)
