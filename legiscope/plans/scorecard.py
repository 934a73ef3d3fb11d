"""Member scorecard: page traffic beside legislative output, one row per member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.functions import strip_space
from legiscope.operators import bills as bill_ops
from legiscope.operators import members as member_ops
from legiscope.operators import navigation as nav
from legiscope.operators import views as view_ops
from legiscope.plans.bills import BILLS_SQL, BillPipeline
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests), built on the bill SQL.
MEMBER_SCORECARD_SQL = BILLS_SQL + r"""
, md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deptcd, num ORDER BY ingest_seq DESC) AS rn
    FROM member_detail) WHERE rn = 1),
cm AS (SELECT i.deptcd::BIGINT AS politician_no,
              nfc_normalize(regexp_replace(i.empnm, '^\s+|\s+$', '', 'g') || '(' || nullif(i.hjnm, '') || ')')
                AS label
       FROM mi i JOIN md d ON i.deptcd = d.deptcd AND i.num = d.num),
pv AS (SELECT DISTINCT view_id, user_id, nfc_normalize(member_name) AS label FROM page_views
       WHERE member_name IS NOT NULL),
traffic AS (SELECT label, count(*)::BIGINT AS views,
                   count(DISTINCT user_id)::BIGINT AS visitors FROM pv GROUP BY 1),
act AS (SELECT politician_no, count(*)::BIGINT AS bills, count(general_result)::BIGINT AS processed,
               count(*) FILTER (WHERE general_result IN ('원안가결', '수정가결'))::BIGINT AS passed
        FROM sponsored WHERE politician_no IS NOT NULL GROUP BY 1)
SELECT cm.politician_no, cm.label, coalesce(t.views, 0)::BIGINT AS views,
       coalesce(t.visitors, 0)::BIGINT AS visitors, coalesce(a.bills, 0)::BIGINT AS bills,
       coalesce(a.processed, 0)::BIGINT AS processed, coalesce(a.passed, 0)::BIGINT AS passed,
       CASE WHEN a.processed > 0 THEN a.passed / a.processed END::DOUBLE AS pass_rate
FROM cm LEFT JOIN traffic t ON cm.label = t.label LEFT JOIN act a ON cm.politician_no = a.politician_no
"""


def member_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per curated member: page views and distinct visitors of their page, and
    the bills they led, processed and passed.

    Pages are labelled ``Name(Hanja)``; labels on both sides are folded to
    NFC before matching, so a Hanja name landed with a compatibility
    ideograph still finds its page.  Members without traffic or bills get 0.
    """
    pipeline = BillPipeline(spark, tables_dir)
    members = member_ops.curate_members(pipeline.member_info, pipeline.member_detail)
    labelled = members.select(
        "politician_no",
        F.concat(strip_space("politician_kor_name"), F.lit("("), F.col("politician_hj_name"), F.lit(")"))
        .alias("label"))
    labelled = labelled.select("politician_no", member_ops.nfc("label").alias("label"))
    views = view_ops.distinct_views(read_table(spark, tables_dir, "page_views")
                                    .where(F.col("member_name").isNotNull()),
                                    ["view_id", "user_id", "member_name"])
    # One row per spelling and visitor is folded; a visitor of both spellings counts once.
    visits = views.groupBy("member_name", "user_id").agg(F.count(F.lit(1)).alias("views"))
    traffic = (nav.fold_labels(visits, ("member_name",)).groupBy(F.col("member_name").alias("label"))
               .agg(F.sum("views").alias("views"), F.count_distinct("user_id").alias("visitors")))
    activity = bill_ops.member_bill_activity(pipeline.sponsored()).drop("pass_rate")
    out = labelled.join(traffic, "label", "left").join(activity, "politician_no", "left")
    return out.select(
        "politician_no", "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("views", "visitors", "bills", "processed", "passed")],
        F.when(F.col("processed") > 0, F.col("passed") / F.col("processed")).alias("pass_rate"))
