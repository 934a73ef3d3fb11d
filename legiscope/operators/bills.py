"""Bills: conforming landed feed records, one row per bill, sponsor attribution.

A bill's record comes from the pending or the processed feed; the processed
one wins, then the latest landing.  The lead sponsor is first attributed by
the member name in the proposer text, then repaired with the links the
bills-by-sponsor search found, which tell apart members sharing a name.

"Latest wins" choices are aggregates (``max_by`` / ``max`` over a struct
ordering key), which combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.functions import (BILL_DATE_FORMAT, MEMBER_TITLE, blank_to_null, parse_date,
                                 sponsor_name)
from legiscope.operators.members import homonyms, latest_info, member_name

FEED_PROCESSED = "processed"
FEED_PENDING = "pending"
# Proposer kind of bills led by a member.
KIND_MEMBER = MEMBER_TITLE
# Outcomes that mean a bill passed: as proposed, or amended.
PASSED_RESULTS = ("원안가결", "수정가결")

CONFORMED_COLUMNS = ["ingest_seq", "feed", "bill_no", "bill_name", "proposer", "proposer_kind",
                     "propose_dt", "submit_dt", "committee_name", "proc_dt", "general_result"]
BILL_COLUMNS = ["bill_no", "bill_name", "politician_no", "proposer", "proposer_hj", "proposer_kind",
                "propose_dt", "submit_dt", "committee_name", "proc_dt", "general_result",
                "summary", "analysed"]
BILL_SCHEMA = ("bill_no string, bill_name string, politician_no bigint, proposer string, proposer_hj string, "
               "proposer_kind string, propose_dt date, submit_dt date, committee_name string, proc_dt date, "
               "general_result string, summary string, analysed boolean")
SPONSOR_COLUMNS = ["bill_no", "proposer_kind", "politician_no", "proposer", "proposer_hj"]


def conform_bills(bill_docs: DataFrame) -> DataFrame:
    """Landed pending/processed records as typed bill columns, one per record.

    Empty strings become NULL; dates are ``yyyy-MM-dd`` and NULL when not a
    real date.  The submission date is read from ``submitdt`` (or
    ``submit_dt`` where a feed spells it that way).
    """
    submit = "submitdt" if "submitdt" in bill_docs.columns else "submit_dt"
    return bill_docs.select(
        "ingest_seq", "feed",
        blank_to_null("billno").alias("bill_no"),
        blank_to_null("billname").alias("bill_name"),
        blank_to_null("proposer").alias("proposer"),
        blank_to_null("proposerkind").alias("proposer_kind"),
        parse_date("proposedt", BILL_DATE_FORMAT).alias("propose_dt"),
        parse_date(submit, BILL_DATE_FORMAT).alias("submit_dt"),
        blank_to_null("committeename").alias("committee_name"),
        parse_date("procdt", BILL_DATE_FORMAT).alias("proc_dt"),
        blank_to_null("generalresult").alias("general_result"),
    )


def union_bills(conformed: DataFrame) -> DataFrame:
    """One row per bill: the processed record if any, then the latest landing."""
    priority = F.struct((F.col("feed") == FEED_PROCESSED).alias("processed"), "ingest_seq")
    cols = [c for c in CONFORMED_COLUMNS if c not in ("ingest_seq", "bill_no")]
    best = (conformed.groupBy("bill_no")
            .agg(F.max_by(F.struct(*cols), priority).alias("r")))
    return best.select("bill_no", "r.feed", "r.bill_name", "r.proposer", "r.proposer_kind",
                       "r.propose_dt", "r.submit_dt", "r.committee_name", "r.proc_dt",
                       "r.general_result")


def extract_sponsor_names(bill_docs: DataFrame) -> DataFrame:
    """Each landed record with the lead sponsor's name from its proposer text."""
    return bill_docs.select("ingest_seq", "billno", "proposer",
                            sponsor_name("proposer").alias("sponsor_name"))


def unique_member_names(member_info: DataFrame) -> DataFrame:
    """Names (trimmed) that exactly one current member holds and that are no homonym."""
    members = latest_info(member_info)
    single = (members.groupBy(member_name().alias("name"))
              .agg(F.count(F.lit(1)).alias("holders"),
                   F.max_by(F.struct(F.col("deptcd").cast("bigint").alias("politician_no"),
                                     F.col("hjnm").alias("hjnm")), "deptcd").alias("m"))
              .where(F.col("holders") == 1))
    return (single.join(homonyms(member_info).select("name"), "name", "left_anti")
            .select("name", "m.politician_no", "m.hjnm"))


def resolve_sponsors(bills: DataFrame, member_info: DataFrame) -> DataFrame:
    """Attribute member-led bills by the name in their proposer text.

    A bill resolves when its kind is member, its sponsor name exists, is not
    a homonym and exactly one member holds it.  Otherwise ``politician_no``
    and ``proposer_hj`` stay NULL and ``proposer`` is unchanged.  The member
    side has one row per name, so the join never multiplies bills; its size
    follows the member list and AQE broadcasts it when it is small.
    """
    names = unique_member_names(member_info)
    key = F.when(F.col("proposer_kind") == KIND_MEMBER, sponsor_name("proposer"))
    b = bills.withColumn("_name", key)
    joined = b.join(names, b["_name"] == names["name"], "left")
    return joined.select(
        *[c for c in bills.columns if c not in ("proposer",)],
        F.col("politician_no"),
        F.coalesce(F.col("name"), F.col("proposer")).alias("proposer"),
        F.col("hjnm").alias("proposer_hj"),
    )


def latest_links(links: DataFrame) -> DataFrame:
    """Per bill, the sponsor link with the highest ``ingest_seq``."""
    return (links.groupBy("bill_no")
            .agg(F.max_by(F.struct("politician_no", "proposer", "proposer_hj"), "ingest_seq").alias("l"))
            .select("bill_no", F.col("l.politician_no").alias("link_no"),
                    F.col("l.proposer").alias("link_proposer"),
                    F.col("l.proposer_hj").alias("link_hj")))


def apply_sponsor_links(resolved: DataFrame, links: DataFrame) -> DataFrame:
    """Overwrite sponsors with each bill's latest link, even when already resolved.

    Links for unknown bills insert nothing; applying twice changes nothing.
    """
    latest = latest_links(links)
    joined = resolved.join(latest, "bill_no", "left")
    linked = F.col("link_no").isNotNull()
    return joined.select(
        *[c for c in resolved.columns if c not in ("politician_no", "proposer", "proposer_hj")],
        F.when(linked, F.col("link_no")).otherwise(F.col("politician_no")).alias("politician_no"),
        F.when(linked, F.col("link_proposer")).otherwise(F.col("proposer")).alias("proposer"),
        F.when(linked, F.col("link_hj")).otherwise(F.col("proposer_hj")).alias("proposer_hj"),
    )


def homonym_links(links: DataFrame, member_info: DataFrame) -> DataFrame:
    """Links whose member shares a name with another member."""
    member_nos = homonyms(member_info).select(F.explode("member_nos").alias("politician_no"))
    return links.join(member_nos, "politician_no", "left_semi")


def resolve_homonym_sponsors(resolved: DataFrame, links: DataFrame, member_info: DataFrame) -> DataFrame:
    """Apply only the links of members who share a name."""
    return apply_sponsor_links(resolved, homonym_links(links, member_info))


def attach_summaries(bills: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join of each bill to its latest summary; bills are never dropped."""
    return bills.join(summaries.select("bill_no", "summary"), "bill_no", "left")


def curate(sponsored: DataFrame, summaries: DataFrame) -> DataFrame:
    """The typed bill table from attributed bills: summary attached, flag added.

    ``sponsored`` is :func:`union_bills` after sponsor attribution, so every
    record field and the three sponsor fields are already on one row.
    """
    return (attach_summaries(sponsored, summaries)
            .withColumn("analysed", F.lit(False)).select(*BILL_COLUMNS))


def unresolved(curated: DataFrame) -> DataFrame:
    """Member-led bills without an attributed member, with the carried name."""
    return (curated.where(F.col("politician_no").isNull() & (F.col("proposer_kind") == KIND_MEMBER))
            .select("bill_no", "proposer", sponsor_name("proposer").alias("sponsor_name")))


def first_by_bill_no(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``bill_no`` (byte order) with a rank."""
    top = df.orderBy("bill_no").limit(n)
    ranked = top.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows"))
    return (ranked.select(F.posexplode("rows").alias("pos", "row"))
            .select("row.*", (F.col("pos") + 1).cast("int").alias("rnk")))


def attribution_coverage(curated: DataFrame) -> DataFrame:
    return curated.agg(F.count_if(F.col("politician_no").isNotNull()).alias("with_member"),
                       F.count_if(F.col("politician_no").isNull()).alias("without_member"))


def landing_duplicates(bill_docs: DataFrame) -> DataFrame:
    """Bill numbers landed more than once, by feed, with first and last landing."""
    return (bill_docs.groupBy("billno")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("feed") == FEED_PENDING).alias("pending_records"),
                 F.count_if(F.col("feed") == FEED_PROCESSED).alias("processed_records"),
                 F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"))
            .where(F.col("records") >= 2))


def link_conflicts(links: DataFrame) -> DataFrame:
    """Bills linked to two or more members, and the member the latest link names."""
    return (links.groupBy("bill_no")
            .agg(F.array_sort(F.collect_set("politician_no")).alias("members"),
                 F.max_by("politician_no", "ingest_seq").alias("chosen"))
            .where(F.size("members") >= 2))


def bills_per_member(links: DataFrame) -> DataFrame:
    return links.groupBy("politician_no").agg(F.count_distinct("bill_no").alias("bills"))


def committee_outcomes(union: DataFrame) -> DataFrame:
    return union.groupBy("committee_name", "general_result").agg(F.count(F.lit(1)).alias("bills"))


def committee_processing_days(union: DataFrame) -> DataFrame:
    """Proposal-to-processing days per committee: count, mean, lower median, max."""
    days = (union.where(F.col("propose_dt").isNotNull() & F.col("proc_dt").isNotNull())
            .select("committee_name", F.datediff("proc_dt", "propose_dt").alias("days")))
    return days.groupBy("committee_name").agg(
        F.count(F.lit(1)).alias("bills"),
        F.avg("days").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"))


def member_bill_activity(curated: DataFrame) -> DataFrame:
    """Per member: bills led, processed, passed and the pass rate."""
    passed = F.col("general_result").isin(*PASSED_RESULTS)
    return (curated.where(F.col("politician_no").isNotNull())
            .groupBy("politician_no")
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.count_if(F.col("general_result").isNotNull()).alias("processed"),
                 F.count_if(passed).alias("passed"))
            .withColumn("pass_rate", F.when(F.col("processed") > 0,
                                            F.col("passed") / F.col("processed"))))


def monthly_bills_by_party(curated: DataFrame, members: DataFrame) -> DataFrame:
    """Bills per proposal month and the sponsoring member's party."""
    parties = members.select("politician_no", F.col("poly_name").alias("party"))
    return (curated.where(F.col("propose_dt").isNotNull())
            .select(F.trunc("propose_dt", "month").alias("month"), "politician_no")
            .join(parties, "politician_no", "left")
            .groupBy("month", "party").agg(F.count(F.lit(1)).alias("bills")))
