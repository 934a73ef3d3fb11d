"""Incremental bill table: merge newly landed records into the stored state.

The stored snapshot is a per-bill *state*: the winning feed record with its
ordering key, the latest summary with its key and the latest link to each
member the bill was found for.  Which of these links count is decided when the
table is built, as a member may get a namesake later.  Summaries and links whose bill has not landed yet are kept as
well, so a record landing in a later run still finds them.  Merging a run is
a full outer join of the stored state with that run's candidates, keeping
the greater key per component, so the result equals a rebuild over
everything landed so far however the landings are split into runs, and
re-running with nothing new changes nothing.  The bill table is a
projection of the state; name attribution is recomputed from the stored raw
proposer text on every run, against the current member list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.operators import bills as bill_ops
from legiscope.sources import xml_pages

RECORD_FIELDS = ["bill_name", "raw_proposer", "proposer_kind", "propose_dt", "submit_dt",
                 "committee_name", "proc_dt", "general_result"]
STATE_SCHEMA = (
    "bill_no string, "
    "rec struct<bill_name: string, raw_proposer: string, proposer_kind: string, propose_dt: date, "
    "submit_dt: date, committee_name: string, proc_dt: date, general_result: string>, "
    "rec_key struct<processed: boolean, ingest_seq: bigint>, "
    "summary_key struct<page_id: bigint, item_pos: int>, summary string, "
    "links array<struct<ingest_seq: bigint, politician_no: bigint, proposer: string, proposer_hj: string>>")


def record_candidates(bill_docs: DataFrame) -> DataFrame:
    """Best landed record per bill among ``bill_docs`` (processed first, then latest)."""
    conformed = bill_ops.conform_bills(bill_docs).withColumnRenamed("proposer", "raw_proposer")
    key = F.struct((F.col("feed") == bill_ops.FEED_PROCESSED).alias("processed"), "ingest_seq")
    return (conformed.groupBy("bill_no")
            .agg(F.max_by(F.struct(*RECORD_FIELDS), key).alias("rec"), F.max(key).alias("rec_key")))


def summary_candidates(items: DataFrame) -> DataFrame:
    key = F.struct("page_id", "item_pos")
    return (items.where(F.col("bill_no").isNotNull()).groupBy("bill_no")
            .agg(F.max(key).alias("summary_key"),
                 F.max_by(F.struct("summary"), key).alias("s"))
            .select("bill_no", "summary_key", "s.summary"))


def link_candidates(links: DataFrame) -> DataFrame:
    """The latest link of each bill and member, one list per bill (as long as the members found for it)."""
    latest = links.groupBy("bill_no", "politician_no").agg(
        F.max(F.struct("ingest_seq", "politician_no", "proposer", "proposer_hj")).alias("link"))
    return latest.groupBy("bill_no").agg(F.array_sort(F.collect_list("link")).alias("links"))


def new_state(bill_docs: DataFrame, items: DataFrame, sponsor_hits: DataFrame) -> DataFrame:
    """The state built from one run's landings alone."""
    recs = record_candidates(bill_docs)
    sums = summary_candidates(items)
    links = link_candidates(sponsor_hits)
    return (recs.join(sums, "bill_no", "full").join(links, "bill_no", "full")
            .select("bill_no", "rec", "rec_key", "summary_key", "summary", "links"))


def _pick(newer_key, newer_val, older_key, older_val):
    take_new = older_key.isNull() | (newer_key.isNotNull() & (newer_key > older_key))
    return F.when(take_new, newer_val).otherwise(older_val)


def merge_state(stored: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Per bill and component, the candidate with the greater key wins."""
    if stored is None:
        return fresh
    s, n = stored.alias("s"), fresh.alias("n")
    joined = s.join(n, F.col("s.bill_no") == F.col("n.bill_no"), "full")
    return joined.select(
        F.coalesce("s.bill_no", "n.bill_no").alias("bill_no"),
        _pick(F.col("n.rec_key"), F.col("n.rec"), F.col("s.rec_key"), F.col("s.rec")).alias("rec"),
        _pick(F.col("n.rec_key"), F.col("n.rec_key"), F.col("s.rec_key"), F.col("s.rec_key")).alias("rec_key"),
        _pick(F.col("n.summary_key"), F.col("n.summary_key"), F.col("s.summary_key"),
              F.col("s.summary_key")).alias("summary_key"),
        _pick(F.col("n.summary_key"), F.col("n.summary"), F.col("s.summary_key"),
              F.col("s.summary")).alias("summary"),
        _latest_links(F.col("s.links"), F.col("n.links")).alias("links"),
    )


def _latest_links(stored, fresh):
    """Both lists together, the greater ``ingest_seq`` winning for each member."""
    both = F.array_distinct(F.concat(F.coalesce(stored, F.array()), F.coalesce(fresh, F.array())))
    newer = lambda link: F.exists(both, lambda x: (x["politician_no"] == link["politician_no"])
                                  & (x["ingest_seq"] > link["ingest_seq"]))
    return F.array_sort(F.filter(both, lambda link: ~newer(link)))


def bill_table(state: DataFrame, member_info: DataFrame) -> DataFrame:
    """Project the state to the bill table (bills with a landed record only)."""
    links = state.select("bill_no", F.explode("links").alias("l")).select("bill_no", "l.*")
    latest = bill_ops.homonym_links(links, member_info).groupBy("bill_no").agg(
        F.max_by(F.struct("politician_no", "proposer", "proposer_hj"), "ingest_seq").alias("link"))
    bills = state.where(F.col("rec").isNotNull()).join(latest, "bill_no", "left").select(
        "bill_no", F.col("rec.raw_proposer").alias("proposer"),
        *[F.col(f"rec.{c}").alias(c) for c in RECORD_FIELDS if c != "raw_proposer"],
        "summary", "link")
    resolved = bill_ops.resolve_sponsors(bills, member_info)
    linked = F.col("link").isNotNull()
    return resolved.select(
        "bill_no", "bill_name",
        F.when(linked, F.col("link.politician_no")).otherwise(F.col("politician_no")).alias("politician_no"),
        F.when(linked, F.col("link.proposer")).otherwise(F.col("proposer")).alias("proposer"),
        F.when(linked, F.col("link.proposer_hj")).otherwise(F.col("proposer_hj")).alias("proposer_hj"),
        "proposer_kind", "propose_dt", "submit_dt", "committee_name", "proc_dt", "general_result",
        "summary", F.lit(False).alias("analysed"))


def unseen_pages(pages: DataFrame, registry: DataFrame | None) -> DataFrame:
    """First fetches of pages not landed by an earlier run."""
    first = xml_pages.first_fetches(pages)
    if registry is None:
        return first
    return first.join(registry.select("request_id", "page_no"), ["request_id", "page_no"], "left_anti")
