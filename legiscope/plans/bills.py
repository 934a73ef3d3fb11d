"""Jobs that build and audit the bill table.

Pipeline: landed feed records -> conformed records -> one row per bill ->
sponsor by name -> sponsor repaired by homonym links -> summary attached ->
curated bill table (snapshot + document store) and its constraint report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import bills as ops
from legiscope.operators import quality
from legiscope.operators import upserts
from legiscope.operators.members import curate_members as curate_member_rows
from legiscope.session import configure, job_dir, shared_dir
from legiscope.sources import xml_pages
from legiscope.sources.sinks import (path_exists, read_latest, write_documents, write_parquet,
                                    write_snapshot)
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests).  BILLS_SQL is the common prefix: conformed records,
# one row per bill, members, homonyms and sponsor attribution.
BILLS_SQL = r"""
WITH conformed AS (
  SELECT ingest_seq, feed, nullif(billno, '') AS bill_no, nullif(billname, '') AS bill_name,
         nullif(proposer, '') AS proposer, nullif(proposerkind, '') AS proposer_kind,
         CASE WHEN regexp_full_match(proposedt, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(proposedt, '%Y-%m-%d')::DATE END AS propose_dt,
         CASE WHEN regexp_full_match(submitdt, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(submitdt, '%Y-%m-%d')::DATE END AS submit_dt,
         nullif(committeename, '') AS committee_name,
         CASE WHEN regexp_full_match(procdt, '\d{4}-\d{2}-\d{2}')
              THEN try_strptime(procdt, '%Y-%m-%d')::DATE END AS proc_dt,
         nullif(generalresult, '') AS general_result
  FROM bill_docs),
union_b AS (
  SELECT * EXCLUDE (rn, ingest_seq) FROM (
    SELECT *, row_number() OVER (PARTITION BY bill_no
                                 ORDER BY (feed = 'processed') DESC, ingest_seq DESC) AS rn
    FROM conformed) WHERE rn = 1),
mi AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deptcd ORDER BY ingest_seq DESC) AS rn
    FROM member_info) WHERE rn = 1),
hom AS (
  SELECT regexp_replace(empnm, '^\s+|\s+$', '', 'g') AS name,
         count(DISTINCT deptcd)::BIGINT AS members,
         list_sort(list(DISTINCT deptcd::BIGINT)) AS member_nos
  FROM member_info GROUP BY 1 HAVING count(DISTINCT deptcd) >= 2),
uniq AS (
  SELECT regexp_replace(empnm, '^\s+|\s+$', '', 'g') AS name,
         any_value(deptcd::BIGINT) AS politician_no, any_value(hjnm) AS hjnm
  FROM mi GROUP BY 1 HAVING count(*) = 1),
names AS (SELECT * FROM uniq WHERE name NOT IN (SELECT name FROM hom)),
resolved AS (
  SELECT u.* EXCLUDE (proposer), n.politician_no, coalesce(n.name, u.proposer) AS proposer,
         n.hjnm AS proposer_hj
  FROM union_b u LEFT JOIN names n
    ON u.proposer_kind = '의원'
   AND CASE WHEN strpos(u.proposer, '의원') > 1
            THEN substr(u.proposer, 1, strpos(u.proposer, '의원') - 1) END = n.name),
all_links AS (
  SELECT bill_no, arg_max({'no': politician_no, 'p': proposer, 'hj': proposer_hj}, ingest_seq) AS l
  FROM sponsor_hits GROUP BY bill_no),
hom_links AS (
  SELECT bill_no, arg_max({'no': politician_no, 'p': proposer, 'hj': proposer_hj}, ingest_seq) AS l
  FROM sponsor_hits
  WHERE politician_no IN (SELECT unnest(member_nos) FROM hom) GROUP BY bill_no),
linked AS (
  SELECT r.* EXCLUDE (politician_no, proposer, proposer_hj),
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.no ELSE r.politician_no END AS politician_no,
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.p ELSE r.proposer END AS proposer,
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.hj ELSE r.proposer_hj END AS proposer_hj
  FROM resolved r LEFT JOIN all_links k ON r.bill_no = k.bill_no),
sponsored AS (
  SELECT r.* EXCLUDE (politician_no, proposer, proposer_hj),
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.no ELSE r.politician_no END AS politician_no,
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.p ELSE r.proposer END AS proposer,
         CASE WHEN k.bill_no IS NOT NULL THEN k.l.hj ELSE r.proposer_hj END AS proposer_hj
  FROM resolved r LEFT JOIN hom_links k ON r.bill_no = k.bill_no),
unresolved AS (
  SELECT bill_no, proposer,
         CASE WHEN strpos(proposer, '의원') > 1 THEN substr(proposer, 1, strpos(proposer, '의원') - 1) END
           AS sponsor_name
  FROM sponsored WHERE politician_no IS NULL AND proposer_kind = '의원')
"""

PENDING_BACKLOG_SQL = BILLS_SQL + """
, b AS (SELECT * FROM union_b WHERE propose_dt IS NOT NULL AND NOT (feed = 'processed' AND proc_dt IS NULL)),
months AS (SELECT last_day(m::DATE) AS month_end FROM (
  SELECT unnest(generate_series(date_trunc('month', min(propose_dt))::TIMESTAMP,
                                greatest(max(propose_dt), max(proc_dt))::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM b))
SELECT month_end, committee_name, count(*)::BIGINT AS pending, avg(month_end - propose_dt) AS avg_age_days,
       max(month_end - propose_dt)::INT AS oldest_days
FROM months JOIN b ON propose_dt <= month_end AND (proc_dt IS NULL OR proc_dt > month_end) GROUP BY 1, 2
"""

CONFORM_BILLS_SQL = BILLS_SQL + """
SELECT ingest_seq, feed, bill_no, bill_name, proposer, proposer_kind, propose_dt, submit_dt,
       committee_name, proc_dt, general_result FROM conformed
"""

UNION_BILLS_SQL = BILLS_SQL + """
SELECT bill_no, feed, bill_name, proposer, proposer_kind, propose_dt, submit_dt, committee_name,
       proc_dt, general_result FROM union_b
"""

EXTRACT_SPONSOR_NAMES_SQL = """
SELECT ingest_seq, billno, proposer,
       CASE WHEN strpos(proposer, '의원') > 1 THEN substr(proposer, 1, strpos(proposer, '의원') - 1) END
         AS sponsor_name
FROM bill_docs
"""

RESOLVE_SPONSORS_SQL = BILLS_SQL + """
SELECT bill_no, proposer_kind, politician_no, proposer, proposer_hj FROM resolved
"""

APPLY_SPONSOR_LINKS_SQL = BILLS_SQL + """
SELECT bill_no, proposer_kind, politician_no, proposer, proposer_hj FROM linked
"""

RESOLVE_HOMONYM_SPONSORS_SQL = BILLS_SQL + """
SELECT bill_no, proposer_kind, politician_no, proposer, proposer_hj FROM sponsored
"""

ATTRIBUTION_COVERAGE_SQL = BILLS_SQL + """
SELECT count(politician_no)::BIGINT AS with_member,
       (count(*) - count(politician_no))::BIGINT AS without_member FROM sponsored
"""

UNRESOLVED_BILLS_SQL = BILLS_SQL + """
SELECT bill_no, proposer, sponsor_name FROM unresolved
"""

PREVIEW_UNRESOLVED_SQL = BILLS_SQL + """
SELECT bill_no, proposer, sponsor_name, row_number() OVER (ORDER BY bill_no)::INT AS rnk
FROM unresolved ORDER BY bill_no LIMIT 5
"""

MEMBER_BILL_ACTIVITY_SQL = BILLS_SQL + """
SELECT politician_no, count(*)::BIGINT AS bills, count(general_result)::BIGINT AS processed,
       count(*) FILTER (WHERE general_result IN ('원안가결', '수정가결'))::BIGINT AS passed,
       CASE WHEN count(general_result) > 0
            THEN count(*) FILTER (WHERE general_result IN ('원안가결', '수정가결')) / count(general_result)
       END::DOUBLE AS pass_rate
FROM sponsored WHERE politician_no IS NOT NULL GROUP BY politician_no
"""

COMMITTEE_OUTCOMES_SQL = BILLS_SQL + """
SELECT committee_name, general_result, count(*)::BIGINT AS bills FROM union_b GROUP BY 1, 2
"""

COMMITTEE_PROCESSING_DAYS_SQL = BILLS_SQL + """
SELECT committee_name, count(*)::BIGINT AS bills, avg(proc_dt - propose_dt)::DOUBLE AS avg_days,
       quantile_disc(proc_dt - propose_dt, 0.5)::INT AS median_days,
       max(proc_dt - propose_dt)::INT AS max_days
FROM union_b WHERE propose_dt IS NOT NULL AND proc_dt IS NOT NULL GROUP BY committee_name
"""

MONTHLY_BILLS_BY_PARTY_SQL = BILLS_SQL + """
, md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deptcd, num ORDER BY ingest_seq DESC) AS rn
    FROM member_detail) WHERE rn = 1),
cm AS (SELECT i.deptcd::BIGINT AS politician_no, nullif(d.polynm, '') AS party
       FROM mi i JOIN md d ON i.deptcd = d.deptcd AND i.num = d.num)
SELECT date_trunc('month', s.propose_dt)::DATE AS month, cm.party, count(*)::BIGINT AS bills
FROM sponsored s LEFT JOIN cm ON s.politician_no = cm.politician_no
WHERE s.propose_dt IS NOT NULL GROUP BY 1, 2
"""

BILL_CONSTRAINT_VIOLATIONS_SQL = BILLS_SQL + """
, lens AS (
  UNPIVOT (SELECT bill_no, bill_no AS bill_no_text, bill_name, proposer, proposer_kind, committee_name,
                  general_result, proposer_hj FROM sponsored)
  ON COLUMNS(* EXCLUDE (bill_no)) INTO NAME column_name VALUE v)
SELECT bill_no, 'bill_no' AS column_name, 'duplicate_key' AS rule, count(*)::BIGINT AS rows
FROM conformed WHERE bill_no IS NOT NULL GROUP BY bill_no HAVING count(*) > 1
UNION ALL
SELECT bill_no, 'bill_no', 'null_key', count(*)::BIGINT FROM conformed WHERE bill_no IS NULL GROUP BY bill_no
UNION ALL
SELECT bill_no, CASE column_name WHEN 'bill_no_text' THEN 'bill_no' ELSE column_name END, 'too_long', 1::BIGINT
FROM lens WHERE strlen(v) > CASE column_name WHEN 'proposer_hj' THEN 10 ELSE 1000 END
"""

BILL_LANDING_DUPLICATES_SQL = """
SELECT billno, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE feed = 'pending')::BIGINT AS pending_records,
       count(*) FILTER (WHERE feed = 'processed')::BIGINT AS processed_records,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM bill_docs GROUP BY billno HAVING count(*) >= 2
"""

SPONSOR_LINK_CONFLICTS_SQL = """
SELECT bill_no, list_sort(list(DISTINCT politician_no)) AS members,
       arg_max(politician_no, ingest_seq) AS chosen
FROM sponsor_hits GROUP BY bill_no HAVING count(DISTINCT politician_no) >= 2
"""

BILLS_PER_MEMBER_SQL = """
SELECT politician_no, count(DISTINCT bill_no)::BIGINT AS bills FROM sponsor_hits GROUP BY politician_no
"""


class BillPipeline:
    """The bill pipeline's intermediate frames for one folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        configure(spark)
        self.spark = spark
        self.bill_docs = read_table(spark, tables_dir, "bill_docs")
        self.bill_pages = read_table(spark, tables_dir, "bill_pages")
        self.member_info = read_table(spark, tables_dir, "member_info")
        self.member_detail = read_table(spark, tables_dir, "member_detail")
        self.sponsor_hits = read_table(spark, tables_dir, "sponsor_hits")

    def conformed(self) -> DataFrame:
        return ops.conform_bills(self.bill_docs)

    def union(self) -> DataFrame:
        return ops.union_bills(self.conformed())

    def resolved(self) -> DataFrame:
        return ops.resolve_sponsors(self.union(), self.member_info)

    def sponsored(self) -> DataFrame:
        return ops.resolve_homonym_sponsors(self.resolved(), self.sponsor_hits, self.member_info)

    def parsed_pages(self) -> DataFrame:
        return xml_pages.parse_pages(xml_pages.first_fetches(self.bill_pages))

    def items(self) -> DataFrame:
        return xml_pages.page_items(self.parsed_pages())

    def summaries(self) -> DataFrame:
        return xml_pages.latest_summaries(self.items())

    def curated(self) -> DataFrame:
        return ops.curate(self.sponsored(), self.summaries())


def pending_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills pending before each committee at every month's end, with their mean and largest age.

    Bills are first counted by the months in which they were proposed and
    decided, so what is spread over the months does not grow with the bills.
    """
    bills = BillPipeline(spark, tables_dir).union().where(
        "propose_dt IS NOT NULL AND NOT (feed = 'processed' AND proc_dt IS NULL)")
    latest = bills.select(F.last_day(F.greatest(F.max("propose_dt"), F.max("proc_dt")))).scalar()
    until = F.coalesce(F.last_day(F.add_months("proc_dt", -1)), latest)
    spells = bills.groupBy("committee_name", F.last_day("propose_dt").alias("from"), until.alias("until")).agg(
        F.count("*").alias("n"), F.min("propose_dt").alias("oldest"), F.sum(F.unix_date("propose_dt")).alias("days"))
    months = F.transform(F.sequence(F.trunc("from", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")),
                         F.last_day)
    ends = spells.where(F.col("from") <= F.col("until")).withColumn("month_end", F.explode(months))
    return ends.groupBy("month_end", "committee_name").agg(
        F.sum("n").alias("pending"), (F.unix_date("month_end") - F.sum("days") / F.sum("n")).alias("avg_age_days"),
        F.date_diff("month_end", F.min("oldest")).alias("oldest_days"))


def conform_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bill record as typed bill columns."""
    return BillPipeline(spark, tables_dir).conformed()


def union_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bill; the processed record wins, then the latest landing."""
    return BillPipeline(spark, tables_dir).union()


def extract_sponsor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead sponsor's name carried by each landed record's proposer text."""
    configure(spark)
    return ops.extract_sponsor_names(read_table(spark, tables_dir, "bill_docs"))


def resolve_sponsors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills attributed by the unique member name in their proposer text."""
    return BillPipeline(spark, tables_dir).resolved().select(*ops.SPONSOR_COLUMNS)


def apply_sponsor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-based attribution overwritten by the latest search link of each bill."""
    b = BillPipeline(spark, tables_dir)
    return ops.apply_sponsor_links(b.resolved(), b.sponsor_hits).select(*ops.SPONSOR_COLUMNS)


def resolve_homonym_sponsors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name-based attribution repaired by the links of members sharing a name."""
    return BillPipeline(spark, tables_dir).sponsored().select(*ops.SPONSOR_COLUMNS)


def land_bill_detail_pages(spark: SparkSession, tables_dir: str, item_store: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Parse landed bill-detail pages into items; reject malformed pages.

    Items are appended to the raw item store (earlier items are never
    rewritten) and malformed pages are written with their reason.  Returns
    the items parsed in this run.
    """
    b = BillPipeline(spark, tables_dir)
    out = out_dir or job_dir(spark, "land_bill_detail_pages")
    store = item_store or f"{shared_dir(spark)}/legiscope/raw/bill_items"
    parsed = b.parsed_pages()
    write_parquet(xml_pages.malformed_pages(parsed), f"{out}/rejects")
    items = xml_pages.page_items(parsed)
    write_parquet(items, f"{out}/items")
    landed = spark.read.parquet(f"{out}/items")
    landed.write.mode("append").parquet(store)
    return landed


def page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paged request: pages its total calls for against pages landed."""
    configure(spark)
    return xml_pages.page_coverage(read_table(spark, tables_dir, "bill_pages"))


def attach_bill_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bill's summary from the latest landed bill-detail item."""
    b = BillPipeline(spark, tables_dir)
    return ops.attach_summaries(b.union().select("bill_no"), b.summaries())


def curate_bills(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                 document_store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the typed bill table and write it to both sinks.

    Writes a new snapshot of the bill table, writes the same rows as a new
    version of the bill document store and writes the constraint report; returns the rows
    read back from the snapshot.
    """
    b = BillPipeline(spark, tables_dir)
    root = shared_dir(spark) + "/legiscope"
    snapshot = write_snapshot(b.curated(), table_root or f"{root}/tables/bill")
    curated = spark.read.parquet(snapshot)
    write_documents(curated, document_store or f"{root}/documents/bill")
    out = out_dir or job_dir(spark, "curate_bills")
    write_parquet(quality.bill_violations(b.conformed(), curated), f"{out}/violations")
    return curated


def bill_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills that would break the bill table's key or length limits."""
    b = BillPipeline(spark, tables_dir)
    return quality.bill_violations(b.conformed(), b.curated())


def attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills with and without an attributed member."""
    return ops.attribution_coverage(BillPipeline(spark, tables_dir).sponsored())


def unresolved_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-led bills still without an attributed member."""
    return ops.unresolved(BillPipeline(spark, tables_dir).sponsored())


def preview_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five unresolved member-led bills by bill number."""
    return ops.first_by_bill_no(ops.unresolved(BillPipeline(spark, tables_dir).sponsored()), 5)


def bills_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bills the sponsor search found per member."""
    configure(spark)
    return ops.bills_per_member(read_table(spark, tables_dir, "sponsor_hits"))


def sponsor_link_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills linked to several members, and the link that wins."""
    configure(spark)
    return ops.link_conflicts(read_table(spark, tables_dir, "sponsor_hits"))


def bill_landing_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill numbers landed more than once, by feed."""
    configure(spark)
    return ops.landing_duplicates(read_table(spark, tables_dir, "bill_docs"))


def committee_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills per committee and outcome."""
    return ops.committee_outcomes(BillPipeline(spark, tables_dir).union())


def committee_processing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from proposal to processing per committee."""
    return ops.committee_processing_days(BillPipeline(spark, tables_dir).union())


def member_bill_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member: bills led, processed, passed and pass rate."""
    return ops.member_bill_activity(BillPipeline(spark, tables_dir).sponsored())


def monthly_bills_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills per proposal month and sponsoring member's party."""
    b = BillPipeline(spark, tables_dir)
    members = curate_member_rows(b.member_info, b.member_detail)
    return ops.monthly_bills_by_party(b.sponsored(), members)


def upsert_bills(spark: SparkSession, store_root: str, bill_docs: DataFrame, bill_pages: DataFrame,
                 sponsor_hits: DataFrame, member_info: DataFrame) -> DataFrame:
    """Merge newly landed bill records, pages and links into the stored bill table.

    ``store_root`` holds the append-only raw stores (records, page registry,
    items, links), the versioned bill-state snapshots and the bill table
    snapshots.  Reads the newest complete state, writes a new state version
    and a new bill table version (never the one being read) and returns the
    new bill table.
    """
    configure(spark)
    root = store_root.rstrip("/")
    registry = spark.read.parquet(f"{root}/raw/pages") if path_exists(spark, f"{root}/raw/pages") else None
    pages = upserts.unseen_pages(bill_pages, registry).persist()
    try:
        parsed = xml_pages.parse_pages(pages)
        items = xml_pages.page_items(parsed)
        bill_docs.write.mode("append").parquet(f"{root}/raw/bill_docs")
        sponsor_hits.write.mode("append").parquet(f"{root}/raw/sponsor_hits")
        items.write.mode("append").parquet(f"{root}/raw/bill_items")
        fresh = upserts.new_state(bill_docs, items, sponsor_hits)
        stored = read_latest(spark, f"{root}/state", upserts.STATE_SCHEMA)
        state_path = write_snapshot(upserts.merge_state(stored, fresh), f"{root}/state")
        pages.select("request_id", "page_no", "page_id").write.mode("append").parquet(f"{root}/raw/pages")
    finally:
        pages.unpersist()
    state = spark.read.schema(upserts.STATE_SCHEMA).parquet(state_path)
    table = write_snapshot(upserts.bill_table(state, member_info), f"{root}/tables/bill")
    return spark.read.parquet(table)
