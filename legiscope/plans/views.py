"""Jobs over page views: visits, transitions, related members, traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legiscope.operators import navigation as nav
from legiscope.operators import views as ops
from legiscope.session import configure
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests) over the page_views table.
DISTINCT_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views
           WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND member_name IS NOT NULL),
t AS (SELECT view_id, view_time, user_id, session_id,
             lag(member_name) OVER (PARTITION BY user_id, session_id ORDER BY view_time, view_id) AS src,
             member_name AS dst FROM v)
"""

DERIVE_TRANSITIONS_SQL = DISTINCT_VIEWS_SQL + """
SELECT * FROM t WHERE src IS NOT NULL
"""

RELATED_MEMBERS_FROM_VIEWS_SQL = DISTINCT_VIEWS_SQL + """
, c AS (SELECT src, dst, count(*)::BIGINT AS cnt FROM t WHERE src IS NOT NULL GROUP BY src, dst)
SELECT src, dst, cnt, rnk::INT AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst) AS rnk FROM c)
WHERE rnk <= 5
"""

SESSION_SUMMARY_SQL = DISTINCT_VIEWS_SQL + """
SELECT user_id, session_id, count(*)::BIGINT AS views, count(DISTINCT member_name)::BIGINT AS members,
       min(view_time) AS first_view, max(view_time) AS last_view,
       (epoch_us(max(view_time)) - epoch_us(min(view_time))) // 1000000 AS duration_s
FROM v GROUP BY user_id, session_id
"""

SESSIONIZE_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views WHERE user_id IS NOT NULL),
g AS (SELECT view_id, user_id, view_time,
             CASE WHEN lag(view_time) OVER w IS NULL
                    OR epoch_us(view_time) - epoch_us(lag(view_time) OVER w) > 1800000000
                  THEN 1 ELSE 0 END AS is_start
      FROM v WINDOW w AS (PARTITION BY user_id ORDER BY view_time, view_id)),
n AS (SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY view_time, view_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
      FROM g)
SELECT view_id, user_id, visit_no::INT AS visit_no,
       min(view_time) OVER (PARTITION BY user_id, visit_no) AS visit_start
FROM n
"""

MEMBER_DAILY_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views WHERE member_name IS NOT NULL)
SELECT CAST(view_time AT TIME ZONE 'UTC' AS DATE) AS day, member_name,
       count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS visitors
FROM v GROUP BY 1, 2
"""


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, "page_views")


def derive_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each view paired with the previous view of its logged visit."""
    return ops.derive_transitions(_views(spark, tables_dir))


def related_members_from_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's five most frequent next members, from page views."""
    return nav.top_next(nav.transition_counts(ops.derive_transitions(_views(spark, tables_dir))), 5)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, views and distinct members of every logged visit."""
    return ops.session_summary(_views(spark, tables_dir))


def sessionize_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits cut at 30 minutes of inactivity, ignoring logged session ids."""
    return ops.sessionize(_views(spark, tables_dir), 30)


def member_daily_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and distinct visitors per member and UTC day."""
    return ops.member_daily_views(_views(spark, tables_dir))


def approx_distinct_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per member (HyperLogLog++, 1% rsd)."""
    return ops.approx_distinct_visitors(_views(spark, tables_dir), rsd=0.01)


def approx_visit_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of visit length."""
    return ops.duration_quantiles(ops.session_summary(_views(spark, tables_dir)),
                                  (0.5, 0.9, 0.99), 10_000)
