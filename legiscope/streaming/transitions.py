"""Streaming transition totals from access-log files as they land.

One streaming query reads new log files; every micro-batch is handled by
:class:`TransitionTotals` inside ``foreachBatch``:

* rejected lines are written aside with their reason (the stream goes on);
* the batch's own pair counts and its first lines are written per batch;
* a new totals snapshot ``v=<batch id>`` is written: the previous complete
  snapshot plus this batch's counts.  The seed (stored totals) is the base
  under the first snapshot, so it is counted once and never added to a
  published snapshot again;
* the overall top five and every member's top five are recomputed from it.

Exactly once: the checkpoint records which files each batch read.  A
replayed batch whose snapshot is already complete only publishes its
rankings if they are missing; one whose snapshot never completed is rewritten.  Readers take the newest snapshot
with the committer's ``_SUCCESS`` marker, so they never see a partial one,
and no snapshot is removed before a newer one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import navigation as nav
from legiscope.sources import sinks

TOTALS_SCHEMA = "src string, dst string, cnt bigint"
PREVIEW_LINES = 20


def version_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def read_access_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "access_log{,-*}.parquet",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """New access-log files landing in ``source_dir`` as a stream of lines.

    ``file_glob`` may match files or folders of part files: by default the
    table itself and files landed as ``access_log-<part>.parquet``.
    """
    reader = spark.readStream.schema("log_file string, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


class TransitionTotals:
    """Per-batch handler that keeps all-time transition totals as snapshots."""

    def __init__(self, root: str, seed: DataFrame | None = None, preview_lines: int = PREVIEW_LINES):
        self.root = root.rstrip("/")
        self.seed = seed
        self.preview_lines = preview_lines

    @property
    def totals_root(self) -> str:
        return f"{self.root}/totals"

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame:
        for version in reversed(sinks.list_versions(spark, self.totals_root)):
            if version < version_name(batch_id):
                path = sinks.version_path(self.totals_root, version)
                if sinks.is_complete(spark, path):
                    return spark.read.schema(TOTALS_SCHEMA).parquet(path)
        if self.seed is not None:
            return self.seed
        return spark.createDataFrame([], TOTALS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot = sinks.version_path(self.totals_root, version_name(batch_id))
        if sinks.is_complete(spark, snapshot):
            # A run may have ended after the totals and before the rankings.
            if not sinks.is_complete(spark, sinks.version_path(f"{self.root}/top", version_name(batch_id))):
                self._publish_rankings(spark, batch_id)
            return
        if batch.isEmpty():
            return
        # One pass over the batch: pair counts and distinct bad lines in one
        # small aggregate, kept for the writes below.
        combined = nav.counts_and_rejects(nav.parse_access_log(batch)).persist()
        try:
            tag = f"batch={batch_id}"
            batch.select("log_file", "line").limit(self.preview_lines) \
                .write.mode("overwrite").parquet(f"{self.root}/preview/{tag}")
            nav.rejects_of(combined).write.mode("overwrite").parquet(f"{self.root}/rejects/{tag}")
            nav.counts_of(combined).write.mode("overwrite").parquet(f"{self.root}/batch_counts/{tag}")
            delta = spark.read.parquet(f"{self.root}/batch_counts/{tag}")
            totals = nav.merge_counts(self._previous(spark, batch_id), delta, admit_new=True)
            sinks.write_snapshot(totals, self.totals_root, version_name(batch_id))
            self._publish_rankings(spark, batch_id)
        finally:
            combined.unpersist()

    def _publish_rankings(self, spark: SparkSession, batch_id: int) -> None:
        version = version_name(batch_id)
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(sinks.version_path(self.totals_root, version))
        sinks.write_snapshot(top_rankings(totals), f"{self.root}/top", version)

    def start(self, stream: DataFrame, checkpoint: str | None = None, available_now: bool = True,
              interval: str = "10 seconds"):
        writer = (stream.writeStream.foreachBatch(self)
                  .option("checkpointLocation", checkpoint or f"{self.root}/checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        return writer.start()

    # Readers of what the stream published.
    def latest_totals(self, spark: SparkSession) -> DataFrame:
        frame = sinks.read_latest(spark, self.totals_root, TOTALS_SCHEMA)
        if frame is not None:
            return frame
        return self.seed if self.seed is not None else spark.createDataFrame([], TOTALS_SCHEMA)

    def latest_top(self, spark: SparkSession) -> DataFrame:
        frame = sinks.read_latest(spark, f"{self.root}/top")
        if frame is not None:
            return frame
        return top_rankings(self.latest_totals(spark))

    def _per_batch(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not sinks.path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self._per_batch(spark, "rejects", "log_file string, line string, reject_reason string, batch int")

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        return self._per_batch(spark, "batch_counts", "src string, dst string, cnt bigint, batch int")

    def preview(self, spark: SparkSession) -> DataFrame:
        return self._per_batch(spark, "preview", "log_file string, line string, batch int")


def top_rankings(totals: DataFrame, k: int = 5) -> DataFrame:
    """Overall top ``k`` pairs (scope 'all') and every member's top ``k`` (scope 'member')."""
    overall = nav.top_pairs(totals, k).select(F.lit("all").alias("scope"), "src", "dst", "cnt", "rnk")
    per_member = nav.top_next(totals, k).select(F.lit("member").alias("scope"), "src", "dst", "cnt", "rnk")
    return overall.unionByName(per_member)


def run_to_end(handler: TransitionTotals, stream: DataFrame, checkpoint: str | None = None) -> None:
    """Process everything available now, then stop."""
    query = handler.start(stream, checkpoint, available_now=True)
    query.awaitTermination()
