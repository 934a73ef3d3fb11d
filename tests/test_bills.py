"""Bill and member jobs against DuckDB, brute-force XML parsing and small cases."""

import os
import xml.etree.ElementTree as ET

import duckdb
import pytest

from legiscope.operators import bills as ops
from legiscope.operators import members as member_ops
from legiscope.plans import bills as jobs
from legiscope.plans import members as member_jobs
from legiscope.plans import scorecard
from tests.oracle import assert_same, duck

CASES = [
    (jobs.conform_bills, jobs.CONFORM_BILLS_SQL),
    (jobs.union_bills, jobs.UNION_BILLS_SQL),
    (jobs.extract_sponsor_names, jobs.EXTRACT_SPONSOR_NAMES_SQL),
    (jobs.resolve_sponsors, jobs.RESOLVE_SPONSORS_SQL),
    (jobs.apply_sponsor_links, jobs.APPLY_SPONSOR_LINKS_SQL),
    (jobs.resolve_homonym_sponsors, jobs.RESOLVE_HOMONYM_SPONSORS_SQL),
    (jobs.attribution_coverage, jobs.ATTRIBUTION_COVERAGE_SQL),
    (jobs.unresolved_bills, jobs.UNRESOLVED_BILLS_SQL),
    (jobs.preview_unresolved, jobs.PREVIEW_UNRESOLVED_SQL),
    (jobs.member_bill_activity, jobs.MEMBER_BILL_ACTIVITY_SQL),
    (jobs.committee_outcomes, jobs.COMMITTEE_OUTCOMES_SQL),
    (jobs.committee_processing_days, jobs.COMMITTEE_PROCESSING_DAYS_SQL),
    (jobs.monthly_bills_by_party, jobs.MONTHLY_BILLS_BY_PARTY_SQL),
    (jobs.bill_landing_duplicates, jobs.BILL_LANDING_DUPLICATES_SQL),
    (jobs.bill_constraint_violations, jobs.BILL_CONSTRAINT_VIOLATIONS_SQL),
    (member_jobs.normalize_member_hanja, member_jobs.NORMALIZE_MEMBER_HANJA_SQL),
    (jobs.sponsor_link_conflicts, jobs.SPONSOR_LINK_CONFLICTS_SQL),
    (jobs.bills_per_member, jobs.BILLS_PER_MEMBER_SQL),
    (member_jobs.curate_members, member_jobs.CURATE_MEMBERS_SQL),
    (scorecard.member_scorecard, scorecard.MEMBER_SCORECARD_SQL),
    (member_jobs.join_member_details, member_jobs.JOIN_MEMBER_DETAILS_SQL),
    (member_jobs.find_homonyms, member_jobs.FIND_HOMONYMS_SQL),
    (member_jobs.members_named, member_jobs.MEMBERS_NAMED_SQL),
    (member_jobs.member_constraint_violations, member_jobs.MEMBER_CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def _items_by_python(tables_dir):
    """Parse the landed pages with the standard library, page by page."""
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, request_id, page_no, body FROM "
                        f"read_parquet('{os.path.join(tables_dir, 'bill_pages.parquet')}') ORDER BY page_id").fetchall()
    seen, items, bad = set(), [], []
    for page_id, request_id, page_no, body in pages:
        if (request_id, page_no) in seen:
            continue
        seen.add((request_id, page_no))
        try:
            root = ET.fromstring(body.encode("utf-8"))
        except ET.ParseError:
            bad.append(page_id)
            continue
        for pos, item in enumerate(root.iter("item"), start=1):
            fields = {}
            for child in item:
                fields[child.tag.lower()] = "".join(child.itertext()) or None
            items.append((request_id, page_no, pos, page_id, fields.get("billno"),
                          fields.get("proposer"), fields.get("summary")))
    return items, bad


def test_land_pages_matches_python_parser(spark, sf001):
    expected, bad = _items_by_python(sf001)
    got = jobs.land_bill_detail_pages(spark, sf001)
    rows = sorted(tuple(r) for r in got.select("request_id", "page_no", "item_pos", "page_id",
                                               "bill_no", "proposer", "summary").collect())
    assert rows == sorted(expected)
    from legiscope.sources import xml_pages
    malformed = xml_pages.malformed_pages(jobs.BillPipeline(spark, sf001).parsed_pages())
    assert sorted(r.page_id for r in malformed.collect()) == sorted(bad)


def test_summaries_latest_item_wins(spark, sf001):
    expected, _ = _items_by_python(sf001)
    latest = {}
    for request_id, page_no, pos, page_id, bill_no, proposer, summary in expected:
        if bill_no is not None and (bill_no not in latest or latest[bill_no][0] < (page_id, pos)):
            latest[bill_no] = ((page_id, pos), summary)
    got = {r.bill_no: r.summary for r in jobs.attach_bill_summaries(spark, sf001).collect()}
    bills = {r[0] for r in duck(sf001, "SELECT DISTINCT billno FROM bill_docs").itertuples(index=False)}
    assert set(got) == bills
    for bill_no, summary in got.items():
        assert summary == (latest[bill_no][1] if bill_no in latest else None)


def test_curate_bills_keeps_every_bill(spark, sf001):
    curated = jobs.curate_bills(spark, sf001)
    n_bills = duck(sf001, "SELECT count(DISTINCT billno) AS n FROM bill_docs")["n"][0]
    assert curated.count() == n_bills == curated.select("bill_no").distinct().count()
    assert curated.where("analysed").count() == 0
    # Every field but the summary equals the SQL; summaries equal the brute-force parse.
    fields = ["bill_no", "bill_name", "politician_no", "proposer", "proposer_hj", "proposer_kind",
              "propose_dt", "submit_dt", "committee_name", "proc_dt", "general_result"]
    assert_same(curated.select(*fields), duck(sf001, jobs.BILLS_SQL + "SELECT " + ", ".join(fields) + " FROM sponsored"))
    summaries = {r.bill_no: r.summary for r in jobs.attach_bill_summaries(spark, sf001).collect()}
    assert {r.bill_no: r.summary for r in curated.collect()} == summaries


# Made-up members and bills: one plain name, two members sharing a name.
MEMBERS = [(1, "1", "1", "가람", "佳藍"), (2, "2", "2", "다온", "多溫"), (3, "3", "3", "다온 ", "茶溫")]
BILLS = [("b1", "의원", "가람의원 등 10인"), ("b2", "의원", "다온의원 등 12인"), ("b3", "의원", "마루의원 등 11인"),
         ("b4", "정부", "정부"), ("b5", "의원", "가람"), ("b6", "위원장", "가람의원"), ("b7", "의원", None)]


def test_sponsor_cases(spark):
    info = spark.createDataFrame(MEMBERS, "ingest_seq long, deptcd string, num string, empnm string, hjnm string")
    bills = spark.createDataFrame(BILLS, "bill_no string, proposer_kind string, proposer string")
    links = spark.createDataFrame([(10, "b2", 3, "다온", "茶溫"), (11, "b9", 2, "다온", "多溫")],
                                  "ingest_seq long, bill_no string, politician_no long, proposer string, proposer_hj string")
    resolved = {r.bill_no: (r.politician_no, r.proposer) for r in ops.resolve_sponsors(bills, info).collect()}
    assert resolved["b1"] == (1, "가람")
    assert resolved["b2"] == (None, "다온의원 등 12인")
    assert all(resolved[b][0] is None for b in ("b3", "b4", "b5", "b6", "b7"))
    final = ops.resolve_homonym_sponsors(ops.resolve_sponsors(bills, info), links, info)
    rows = {r.bill_no: (r.politician_no, r.proposer, r.proposer_hj) for r in final.collect()}
    assert rows["b2"] == (3, "다온", "茶溫") and "b9" not in rows and len(rows) == 7
    again = ops.resolve_homonym_sponsors(final, links, info)
    assert sorted(again.collect()) == sorted(final.collect())
    unresolved = sorted(r.bill_no for r in ops.unresolved(final.withColumn("x", final.proposer)).collect())
    assert unresolved == ["b3", "b5", "b7"]


def test_union_prefers_processed(spark):
    docs = spark.createDataFrame(
        [(1, "pending", "7", "", "2019-01-01", "", ""), (2, "processed", "7", "위", "2019-01-02", "2019-02-30", "가결"),
         (3, "pending", "7", "", "2019-01-03", "", "")],
        "ingest_seq long, feed string, billno string, billname string, proposedt string, procdt string, generalresult string")
    docs = docs.selectExpr("*", "'x' AS proposer", "'의원' AS proposerkind", "'' AS submitdt", "'c' AS committeename")
    row = ops.union_bills(ops.conform_bills(docs)).collect()
    assert len(row) == 1 and row[0].feed == "processed" and row[0].proc_dt is None
    assert row[0].bill_name == "위" and str(row[0].propose_dt) == "2019-01-02"


def test_hanja_normal_form(spark):
    info = spark.createDataFrame([(1, "1", "劉承旼"), (2, "2", "劉承旼"), (3, "3", None)],
                                 "ingest_seq long, deptcd string, hjnm string")
    rows = member_ops.hanja_to_normalise(info).collect()
    assert [(r.ingest_seq, r.hjnm_nfc) for r in rows] == [(1, "劉承旼")]


def test_page_coverage_brute_force(spark, sf001):
    import math
    import re
    pages = duck(sf001, "SELECT page_id, request_id, page_no, body FROM bill_pages")
    by_request = {}
    for page_id, request_id, page_no, body in pages.itertuples(index=False):
        entry = by_request.setdefault(request_id, {"nos": [], "totals": []})
        entry["nos"].append(page_no)
        try:
            ET.fromstring(body.encode("utf-8"))
            found = re.search(r"<totalCount>\s*(\d+)\s*</totalCount>", body)
            if found:
                entry["totals"].append(int(found.group(1)))
        except ET.ParseError:
            pass
    got = {r.request_id: r for r in jobs.page_coverage(spark, sf001).collect()}
    assert set(got) == set(by_request)
    for request_id, entry in by_request.items():
        total = max(entry["totals"]) if entry["totals"] else None
        expected = None if total is None else math.ceil(total / 400)
        row = got[request_id]
        assert (row.total_count, row.expected_pages) == (total, expected)
        assert row.landed_pages == len(set(entry["nos"]))
        assert row.duplicate_fetches == len(entry["nos"]) - len(set(entry["nos"]))
        assert list(row.missing_pages) == [p for p in range(1, (expected or 0) + 1) if p not in entry["nos"]]
