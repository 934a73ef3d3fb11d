"""Hand-made cases for constraint reports, XML pages and label folding."""

from pyspark.sql import functions as F

from legiscope.operators import bills as bill_ops
from legiscope.operators import navigation as nav
from legiscope.operators import quality
from legiscope.sources import xml_pages


def test_bill_violations(spark):
    conformed = spark.createDataFrame([(1, "b1"), (2, "b1"), (3, "b2")], "ingest_seq long, bill_no string")
    curated = spark.createDataFrame(
        [("b1", "劉承旼金", "x" * 1001), ("b2", "劉承旼", "ok")],
        "bill_no string, proposer_hj string, bill_name string")
    for c in quality.BILL_LIMITS:
        if c not in curated.columns:
            curated = curated.withColumn(c, F.lit(None).cast("string"))
    rows = {(r.bill_no, r.column_name, r.rule): r.rows for r in
            quality.bill_violations(conformed, curated).collect()}
    # Four Hanja are 12 bytes in UTF-8, over the 10-byte limit; three are 9.
    assert rows == {("b1", "bill_no", "duplicate_key"): 2, ("b1", "proposer_hj", "too_long"): 1,
                    ("b1", "bill_name", "too_long"): 1}


def test_member_violations(spark):
    rows = spark.createDataFrame([(1, "가람", None, "A"), (1, "가람", "佳藍", "A"), (2, "가" * 40, "多", None)],
                                 "politician_no long, politician_kor_name string, politician_hj_name string, "
                                 "politician_eng_name string")
    for c in quality.MEMBER_LIMITS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("string"))
    got = {(r.politician_no, r.column_name, r.rule): r.rows for r in quality.member_violations(rows).collect()}
    assert got == {(1, "politician_no", "duplicate_key"): 2, (1, "politician_hj_name", "null_required"): 1,
                   (2, "politician_eng_name", "null_required"): 1, (2, "politician_kor_name", "too_long"): 1}


# Made-up pages: repeated tag, CDATA with markup, entities, empty tag, a bare '&'.
PAGES = [
    (1, "r", 1, "<response><body><items>"
                "<item><billNo>0000007</billNo><summary>first</summary><summary><![CDATA[ 교육 <지원> ]]></summary></item>"
                "<item><BILLNO>0000008</BILLNO><summary/></item>"
                "<item><billNo>0000009</billNo><summary>a &amp; b</summary></item>"
                "</items><totalCount>801</totalCount></body></response>"),
    (2, "r", 2, "<response><body><items><item><billNo>1 & 2</billNo></item></items></body></response>"),
    (3, "r", 1, "<response><body><items><item><billNo>0000007</billNo><summary>refetch</summary></item>"
                "</items><totalCount>801</totalCount></body></response>"),
]


def test_xml_pages(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, request_id string, page_no int, body string")
    parsed = xml_pages.parse_pages(xml_pages.first_fetches(pages))
    items = {r.bill_no: r.summary for r in xml_pages.page_items(parsed).collect()}
    assert items == {"0000007": " 교육 <지원> ", "0000008": None, "0000009": "a & b"}
    assert [r.page_id for r in xml_pages.malformed_pages(parsed).collect()] == [2]
    cov = xml_pages.page_coverage(pages).first()
    assert (cov.total_count, cov.expected_pages, cov.landed_pages, list(cov.missing_pages),
            cov.duplicate_fetches) == (801, 3, 2, [3], 1)


def test_sponsor_name_rule(spark):
    df = spark.createDataFrame([(" 가람의원 등",), ("의원",), ("정부",), (None,), ("가람의원의원",)], "p string")
    from legiscope.functions import sponsor_name
    assert [r.n for r in df.select(sponsor_name("p").alias("n")).collect()] == [" 가람", None, None, None, "가람"]
    assert bill_ops.KIND_MEMBER == "의원"


def test_fold_labels_merges_compatibility_ideograph(spark):
    # U+F9C7 and U+5289 look alike; byte for byte they are two labels.
    t = spark.createDataFrame([("유도준(劉烕晚)", "가(A)"), ("유도준(劉烕晚)", "가(A)")], "src string, dst string")
    assert nav.transition_counts(t).count() == 2
    folded = nav.transition_counts(nav.fold_labels(t)).collect()
    assert [(r.src, r.cnt) for r in folded] == [("유도준(劉烕晚)", 2)]
