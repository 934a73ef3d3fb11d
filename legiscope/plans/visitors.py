"""Jobs over page views that ask what visitors open next, and when they look at a member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.functions import utc_day
from legiscope.operators import members as member_ops
from legiscope.operators import navigation as nav
from legiscope.operators import views as ops
from legiscope.plans.bills import BILLS_SQL, BillPipeline
from legiscope.plans.views import DERIVE_TRANSITIONS_SQL
from legiscope.session import configure, ensure_checkpoint_dir
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests).
RECOMMEND_FOR_VISITORS_SQL = "WITH moves AS (" + DERIVE_TRANSITIONS_SQL + """),
v AS (SELECT DISTINCT * FROM page_views
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND member_name IS NOT NULL),
latest AS (SELECT user_id, session_id FROM v
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY view_time DESC, view_id DESC) = 1),
seen AS (SELECT DISTINCT user_id, member_name FROM v JOIN latest USING (user_id, session_id)),
scored AS (SELECT seen.user_id, dst AS member_name, count(*)::BIGINT AS score
           FROM seen JOIN moves ON src = member_name GROUP BY 1, 2)
SELECT user_id, member_name, score,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, member_name)::INT AS rnk
FROM scored ANTI JOIN seen USING (user_id, member_name) QUALIFY rnk <= 5
"""

BACKTEST_RELATED_MEMBERS_SQL = "WITH moves AS (" + DERIVE_TRANSITIONS_SQL + """),
t AS (SELECT src, dst, view_time AT TIME ZONE 'UTC' < TIMESTAMP '2020-03-01' AS learned FROM moves),
related AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, dst) AS place
            FROM t WHERE learned GROUP BY 1, 2),
popular AS (SELECT dst, row_number() OVER (ORDER BY count(*) DESC, dst) AS place FROM t WHERE learned GROUP BY 1),
places AS (SELECT 'related' AS method, r.place FROM t LEFT JOIN related r ON t.src = r.src AND t.dst = r.dst
           WHERE NOT learned
           UNION ALL SELECT 'popular', p.place FROM t LEFT JOIN popular p ON t.dst = p.dst WHERE NOT learned)
SELECT m.method, k::INT AS k, count(p.method)::BIGINT AS tests, count(*) FILTER (WHERE place <= k)::BIGINT AS hits,
       CASE WHEN count(p.method) > 0 THEN count(*) FILTER (WHERE place <= k) / count(p.method) END AS hit_rate
FROM (VALUES ('related'), ('popular')) m(method) CROSS JOIN range(1, 6) r(k) LEFT JOIN places p ON p.method = m.method
GROUP BY 1, 2
"""

VIEWS_AROUND_DECISIONS_SQL = BILLS_SQL + """
, v AS (SELECT DISTINCT view_id, CAST(view_time AT TIME ZONE 'UTC' AS DATE) AS day, nfc_normalize(member_name) AS label
        FROM page_views WHERE member_name IS NOT NULL),
span AS (SELECT min(day) AS first_day, max(day) AS last_day FROM v),
decided AS (SELECT bill_no, general_result, proc_dt, nfc_normalize(proposer || '(' || proposer_hj || ')') AS label
            FROM sponsored, span WHERE politician_no IS NOT NULL AND proposer IS NOT NULL AND proposer_hj IS NOT NULL
            AND proc_dt - 7 >= first_day AND proc_dt + 6 <= last_day)
SELECT general_result, count(DISTINCT bill_no)::BIGINT AS bills,
       count(*) FILTER (WHERE day < proc_dt)::BIGINT AS views_before,
       count(*) FILTER (WHERE day >= proc_dt)::BIGINT AS views_after,
       CASE WHEN views_before > 0 THEN views_after / views_before END AS change
FROM decided d LEFT JOIN v ON v.label = d.label AND day BETWEEN proc_dt - 7 AND proc_dt + 6 GROUP BY 1
"""


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, "page_views")


def recommend_for_visitors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Members to suggest to each visitor, given all members of their latest visit.

    A member scores the number of moves to it, by anyone, from the members
    seen in that visit.  Visitors who saw the same members get the same
    suggestions, so these are worked out once per set of members.
    """
    views = _views(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    visits = views.where("user_id IS NOT NULL AND session_id IS NOT NULL AND member_name IS NOT NULL").groupBy(
        "user_id", "session_id").agg(F.sort_array(F.collect_set("member_name")).alias("seen"),
                                     F.max(F.struct("view_time", "view_id")).alias("last"))
    # Both are counted before they are used: materialised once in the shared folder.
    latest = visits.groupBy("user_id").agg(F.max_by("seen", "last").alias("seen")).checkpoint()
    counts = nav.transition_counts(ops.derive_transitions(views)).checkpoint()
    sets = latest.groupBy("seen").agg(F.min("user_id").alias("set_id"))
    best = nav.best_next_of_sets(sets, counts, k)
    return latest.join(sets, "seen").join(best, "set_id").select("user_id", "member_name", "score", "rnk")


def backtest_related_members(spark: SparkSession, tables_dir: str, cutoff: str = "2020-03-01 00:00:00",
                             most: int = 5) -> DataFrame:
    """How often the page opened next is among the first k suggestions, for k up to ``most``.

    Suggestions are learned from moves before ``cutoff`` (UTC) and tested on
    later ones: each member's most frequent next members against the most
    viewed next members overall.
    """
    early = F.col("view_time") < F.lit(cutoff).cast("timestamp")
    pairs = ops.derive_transitions(_views(spark, tables_dir)).groupBy("src", "dst").agg(
        F.count_if(early).alias("cnt"), F.count_if(~early).alias("tests"))
    learned = pairs.where("cnt > 0")
    related = nav.top_next(learned.select("src", "dst", "cnt"), most).select("src", "dst", F.col("rnk").alias("related"))
    top = learned.groupBy("dst").agg(F.sum("cnt").alias("cnt")).orderBy(F.desc("cnt"), "dst").limit(most)
    popular = top.select("dst", F.row_number().over(Window.orderBy(F.desc("cnt"), "dst")).alias("popular"))
    tested = pairs.where("tests > 0").join(related, ["src", "dst"], "left").join(popular, "dst", "left")
    hits = {(m, k): F.coalesce(F.sum(F.when(F.col(m) <= k, F.col("tests"))), F.lit(0))
            for m in ("related", "popular") for k in range(1, most + 1)}
    rows = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(k).alias("k"), n.alias("hits"))
                     for (m, k), n in hits.items()])
    total = tested.agg(F.coalesce(F.sum("tests"), F.lit(0)).alias("tests"), rows.alias("rows"))
    return total.select("tests", F.explode("rows").alias("r")).select(
        "r.method", "r.k", "tests", "r.hits", F.try_divide("r.hits", "tests").alias("hit_rate"))


def views_around_decisions(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Views of a bill's lead sponsor in the days before and after its decision, by outcome.

    Views are counted per member and day first.  Only bills count whose days
    all lie between the first and the last day with a view.
    """
    views = ops.distinct_views(_views(spark, tables_dir).where("member_name IS NOT NULL"),
                               ["view_id", "view_time", "member_name"])
    daily = views.groupBy("member_name", utc_day("view_time").alias("day")).agg(F.count("*").alias("views"))
    daily = daily.select(member_ops.nfc("member_name").alias("label"), "day", "views").groupBy("label", "day").agg(
        F.sum("views").alias("views"))
    span = daily.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    label = F.concat("proposer", F.lit("("), "proposer_hj", F.lit(")"))
    decided = BillPipeline(spark, tables_dir).sponsored().where("politician_no IS NOT NULL AND proc_dt IS NOT NULL")
    decided = decided.select("general_result", "proc_dt", label.alias("label")).where("label IS NOT NULL").groupBy(
        "general_result", "proc_dt", "label").agg(F.count("*").alias("bills"))
    # One row with the first and last day.
    decided = decided.join(F.broadcast(span), (F.date_sub("proc_dt", days) >= F.col("first_day"))
                           & (F.date_add("proc_dt", days - 1) <= F.col("last_day")))
    near = decided.select("general_result", "bills", member_ops.nfc("label").alias("label"),
                          F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset"), "proc_dt")
    near = near.withColumn("day", F.date_add("proc_dt", F.col("offset"))).join(daily, ["label", "day"], "left")
    seen = F.coalesce(F.col("views") * F.col("bills"), F.lit(0))
    return near.groupBy("general_result").agg(
        F.sum(F.when(F.col("offset") == 0, F.col("bills"))).alias("bills"),
        F.sum(F.when(F.col("offset") < 0, seen).otherwise(0)).alias("views_before"),
        F.sum(F.when(F.col("offset") >= 0, seen).otherwise(0)).alias("views_after")).withColumn(
        "change", F.try_divide("views_after", "views_before"))
