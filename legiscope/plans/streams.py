"""Streaming jobs: each reads a landed table as a stream, runs it to the end
of what has landed (``availableNow``) under a fresh run folder, and returns
what the stream published.  In production the same handlers run with a
processing-time trigger against the landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import navigation as nav
from legiscope.plans.navigation import PARSED_LOG_SQL, STORED_COUNTS_SQL
from legiscope.session import configure, job_dir
from legiscope.sources.tables import read_table
from legiscope.streaming import transitions as st
from legiscope.streaming import views as sv

# DuckDB SQL stating the expected result (used by the tests) for the view streams' final results.
STREAM_DEDUP_VIEWS_SQL = """
SELECT view_id, any_value(view_time) AS view_time, any_value(arrived_at) AS arrived_at,
       any_value(user_id) AS user_id, any_value(session_id) AS session_id,
       any_value(member_name) AS member_name
FROM page_views GROUP BY view_id
"""

STREAM_TOP_TRANSITIONS_SQL = STORED_COUNTS_SQL + "," + PARSED_LOG_SQL.strip()[len("WITH"):] + """
, merged AS (
  SELECT coalesce(s.src, c.src) AS src, coalesce(s.dst, c.dst) AS dst,
         (coalesce(s.cnt, 0) + coalesce(c.cnt, 0))::BIGINT AS cnt
  FROM stored s FULL OUTER JOIN counts c ON s.src = c.src AND s.dst = c.dst)
SELECT 'all' AS scope, src, dst, cnt, rnk::INT AS rnk FROM (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, src, dst) AS rnk FROM merged) WHERE rnk <= 5
UNION ALL
SELECT 'member', src, dst, cnt, rnk::INT FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst) AS rnk FROM merged) WHERE rnk <= 5
"""

STREAM_HOURLY_MEMBER_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views WHERE member_name IS NOT NULL)
SELECT date_trunc('hour', view_time AT TIME ZONE 'UTC') AS hour_start, member_name,
       count(*)::BIGINT AS views
FROM v GROUP BY 1, 2
"""


def run_transition_stream(spark: SparkSession, tables_dir: str, root: str,
                          max_files_per_trigger: int | None = None) -> st.TransitionTotals:
    """Run the access-log stream over everything landed in ``tables_dir``."""
    configure(spark)
    seed = nav.stored_totals(nav.parse_stored_counts(read_table(spark, tables_dir, "stored_counts")))
    handler = st.TransitionTotals(root, seed)
    stream = st.read_access_log_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    st.run_to_end(handler, stream)
    return handler


def _transitions(spark: SparkSession, tables_dir: str, job: str) -> st.TransitionTotals:
    return run_transition_stream(spark, tables_dir, job_dir(spark, job))


def stream_transition_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time transition totals kept by the stream on top of the stored totals."""
    handler = _transitions(spark, tables_dir, "stream_transition_totals")
    return handler.latest_totals(spark)


def stream_publish_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest complete totals snapshot the stream published."""
    handler = _transitions(spark, tables_dir, "stream_publish_totals")
    return handler.latest_totals(spark)


def stream_top_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall and per-member top five, as refreshed after the last batch."""
    handler = _transitions(spark, tables_dir, "stream_top_transitions")
    return handler.latest_top(spark).select("scope", "src", "dst", "cnt", "rnk")


def stream_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts of every non-empty micro-batch."""
    handler = _transitions(spark, tables_dir, "stream_batch_counts")
    return handler.batch_counts(spark).select("batch", "src", "dst", "cnt")


def stream_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first lines of every micro-batch."""
    handler = _transitions(spark, tables_dir, "stream_preview")
    return handler.preview(spark).select("batch", "log_file", "line")


def stream_access_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the stream set aside, with their reason."""
    handler = _transitions(spark, tables_dir, "stream_access_rejects")
    return handler.rejects(spark).select("log_file", "line", "reject_reason")


def stream_dedup_views(spark: SparkSession, tables_dir: str, root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The view stream with redeliveries removed, written to a Parquet sink."""
    configure(spark)
    sv.use_rocksdb_state(spark)
    out = root or job_dir(spark, "stream_dedup_views")
    query = (sv.dedup_views(sv.read_view_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
             .writeStream.format("parquet").option("path", f"{out}/views")
             .option("checkpointLocation", f"{out}/checkpoint").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(sv.VIEW_SCHEMA).parquet(f"{out}/views")


def stream_hourly_member_views(spark: SparkSession, tables_dir: str, root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Views per member and UTC hour of event time, late views included."""
    configure(spark)
    sv.use_rocksdb_state(spark)
    out = root or job_dir(spark, "stream_hourly_member_views")
    handler = sv.KeyedChangelog(f"{out}/counts", ["hour_start", "member_name"], "views",
                                "hour_start timestamp, member_name string, views bigint")
    query = (sv.hourly_member_counts(sv.read_view_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return handler.latest(spark)


def stream_related_members_from_views(spark: SparkSession, tables_dir: str, root: str | None = None,
                                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each member's top five next members, maintained from the view stream."""
    configure(spark)
    sv.use_rocksdb_state(spark)
    out = root or job_dir(spark, "stream_related_members_from_views")
    handler = sv.VisitPairs(out)
    hours = sv.visit_hours(sv.read_view_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger))
    query = (hours.writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sv.related_from_counts(handler.latest(spark), 5)
