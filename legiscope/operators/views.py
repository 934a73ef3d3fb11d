"""Page-view analytics: visits, transitions between members, daily traffic.

Page views arrive late and redelivered.  Every operator here first drops rows
that are equal in every column, then places views by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legiscope.functions import utc_day, whole_seconds_between

VIEW_COLUMNS = ["view_id", "view_time", "arrived_at", "user_id", "session_id", "member_name"]
_MICROS_PER_HOUR = 3_600_000_000


def _time_chunk(chunk_hours: int) -> "F.Column":
    """The UTC time bucket of a view (``chunk_hours`` long) as an integer.

    A visitor's views are windowed per bucket; a day suits most traffic,
    an hour splits a visitor whose views crowd into one day.
    """
    return F.floor(F.unix_micros("view_time") / (_MICROS_PER_HOUR * chunk_hours)).cast("long")


def _previous_in_order(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``prev``: ``value`` on the row before, per key group ordered by (view_time, view_id).

    Windows run per ``(keys, chunk)``, so a visitor with a huge number of
    views is split over many tasks by day.  The first row of a chunk takes
    the last value of the nearest earlier chunk of its group, found on a
    table with one row per (keys, chunk).
    """
    w = Window.partitionBy(*keys, "chunk").orderBy("view_time", "view_id")
    inner = rows.select("*", F.lag(value).over(w).alias("_lag"), F.row_number().over(w).alias("_rn"))
    # Same grouping key as the window, so this aggregate needs no exchange.
    last = (inner.groupBy(*keys, "chunk")
            .agg(F.max_by(F.col(value), F.struct("view_time", "view_id")).alias("_last")))
    carried = last.select(*keys, "chunk",
                          F.lag("_last").over(Window.partitionBy(*keys).orderBy("chunk")).alias("_carry"))
    # Most groups lie in one chunk: nothing is carried into it, so its row is not shuffled to the join.
    carried = carried.where(F.col("_carry").isNotNull())
    return (inner.join(carried, [*keys, "chunk"], "left")
            .withColumn("prev", F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_lag", "_rn", "_carry"))


def distinct_views(views: DataFrame, columns=None, partition_by=None) -> DataFrame:
    """Rows equal in every column count once.

    ``columns`` projects first (they must include ``view_id``: rows sharing
    a view id are redelivered copies, so deduplicating the projection is
    the same as deduplicating whole rows, and the scan reads only what is
    used).  ``partition_by`` hash-partitions on the visit or visitor key
    before deduplicating; the later window or aggregate on that key then
    needs no second shuffle.
    """
    kept = views.select(*columns) if columns else views
    if partition_by:
        kept = kept.repartition(*partition_by)
    return kept.dropDuplicates()


def derive_transitions(views: DataFrame, chunk_hours: int = 24) -> DataFrame:
    """Pair each view with the previous view of the same visit.

    Views without user, session or member are ignored.  Within a
    ``(user_id, session_id)`` views are ordered by ``view_time`` then
    ``view_id``; every view but the first yields ``src`` (previous member)
    and ``dst`` (its own member).  Rows are shuffled once, on
    (user, session, day); see :func:`_previous_in_order`.
    """
    kept = distinct_views(views.where(F.col("user_id").isNotNull()
                                      & F.col("session_id").isNotNull()
                                      & F.col("member_name").isNotNull())
                          .withColumn("chunk", _time_chunk(chunk_hours)),
                          ["view_id", "view_time", "user_id", "session_id", "member_name", "chunk"],
                          ["user_id", "session_id", "chunk"])
    paired = _previous_in_order(kept, ["user_id", "session_id"], "member_name")
    return (paired.where(F.col("prev").isNotNull())
            .select("view_id", "view_time", "user_id", "session_id", F.col("prev").alias("src"),
                    F.col("member_name").alias("dst")))


def session_summary(views: DataFrame) -> DataFrame:
    """One row per logged visit: views, distinct members, first/last view, length.

    Views are first counted per visit and member, so a visit with a huge
    number of views reaches its task as one row per member.
    """
    kept = distinct_views(views.where(F.col("user_id").isNotNull()
                                      & F.col("session_id").isNotNull()
                                      & F.col("member_name").isNotNull()),
                          ["view_id", "view_time", "user_id", "session_id", "member_name"])
    per_member = (kept.groupBy("user_id", "session_id", "member_name")
                  .agg(F.count(F.lit(1)).alias("views"), F.min("view_time").alias("first_view"),
                       F.max("view_time").alias("last_view")))
    return (per_member.groupBy("user_id", "session_id")
            .agg(F.sum("views").alias("views"),
                 F.count(F.lit(1)).alias("members"),
                 F.min("first_view").alias("first_view"),
                 F.max("last_view").alias("last_view"))
            .withColumn("duration_s", whole_seconds_between("first_view", "last_view")))


def sessionize(views: DataFrame, gap_minutes: int = 30, chunk_hours: int = 24) -> DataFrame:
    """Split each visitor's views into visits at gaps longer than ``gap_minutes``.

    Logged session ids are ignored.  A gap of exactly ``gap_minutes``
    continues the visit.  Views are handled per (visitor, UTC day), so one
    visitor with a huge share of all views spreads over many tasks: each
    day's visit starts are counted locally, and a table with one row per
    (visitor, day) carries the number of earlier starts and the start of a
    visit still open from an earlier day.  Rows are shuffled once.
    """
    kept = distinct_views(views.where(F.col("user_id").isNotNull()).withColumn("chunk", _time_chunk(chunk_hours)),
                          ["view_id", "view_time", "user_id", "chunk"], ["user_id", "chunk"])
    gap_micros = gap_minutes * 60 * 1_000_000
    timed = _previous_in_order(kept, ["user_id"], "view_time")
    starts = timed.withColumn(
        "is_start",
        F.col("prev").isNull() | ((F.unix_micros("view_time") - F.unix_micros("prev")) > gap_micros))
    running = (Window.partitionBy("user_id", "chunk").orderBy("view_time", "view_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = starts.select(
        "view_id", "user_id", "chunk",
        F.sum(F.col("is_start").cast("int")).over(running).alias("local_no"),
        F.last(F.when(F.col("is_start"), F.col("view_time")), ignorenulls=True).over(running).alias("local_start"))
    per_chunk = starts.groupBy("user_id", "chunk").agg(
        F.sum(F.col("is_start").cast("int")).alias("n_starts"),
        F.max(F.when(F.col("is_start"), F.col("view_time"))).alias("last_start"))
    earlier = (Window.partitionBy("user_id").orderBy("chunk")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_chunk.select(
        "user_id", "chunk",
        F.coalesce(F.sum("n_starts").over(earlier), F.lit(0)).alias("offset"),
        F.last("last_start", ignorenulls=True).over(earlier).alias("open_start"))
    return (local.join(offsets, ["user_id", "chunk"], "left")
            .select("view_id", "user_id", (F.col("offset") + F.col("local_no")).cast("int").alias("visit_no"),
                    F.coalesce("local_start", "open_start").alias("visit_start")))


def member_daily_views(views: DataFrame) -> DataFrame:
    """Views and distinct visitors per UTC day and member."""
    kept = distinct_views(views.where(F.col("member_name").isNotNull()),
                          ["view_id", "view_time", "user_id", "member_name"])
    return (kept.groupBy(utc_day("view_time").alias("day"), "member_name")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.count_distinct("user_id").alias("visitors")))


def approx_distinct_visitors(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per member.

    Sketches merge map-side, so a hot member never gathers its visitors in
    one task.  ``rsd`` is the relative standard deviation of the estimate.
    """
    return (views.where(F.col("member_name").isNotNull())
            .groupBy("member_name")
            .agg(F.approx_count_distinct("user_id", rsd=rsd).cast("bigint").alias("visitors")))


def duration_quantiles(summary: DataFrame, quantiles=(0.5, 0.9, 0.99),
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of visit length (Greenwald-Khanna sketches).

    The rank error is at most ``1/accuracy`` of the row count.
    """
    qs = list(quantiles)
    approx = summary.agg(F.percentile_approx("duration_s", qs, accuracy).alias("v"))
    return (approx.select(F.posexplode("v").alias("i", "duration_s"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("duration_s").cast("bigint").alias("duration_s")))


def related_members(transitions: DataFrame, k: int = 5) -> DataFrame:
    """Each member's ``k`` most frequent next members from derived transitions."""
    from legiscope.operators.navigation import top_next, transition_counts
    return top_next(transition_counts(transitions), k)
