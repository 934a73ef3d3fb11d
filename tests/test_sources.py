"""File scans, document stores, generic transforms and the feed connector."""

import os
import tempfile

from pyspark.sql import functions as F

from legiscope.operators import common, terms
from legiscope.sources import feeds, files, sinks


def test_text_scan_keeps_file_names_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    with open(os.path.join(folder, "31001.csv"), "w", encoding="utf-8") as f:
        f.write("word,b1,b2\n교육,1,2\nword,b1,b2\n안전,0,5\n예산,x,1\n")
    lines = files.numbered_lines(files.scan_text(spark, folder, whole_file=True))
    rows = sorted((r.line_no, r.line) for r in lines.collect())
    assert rows[0] == (1, "word,b1,b2") and len(rows) == 5
    parsed = terms.parse_term_lines(lines.withColumn("member_no", F.lit(31001)))
    totals = {r.word: r.total for r in terms.term_totals(parsed).collect()}
    assert totals == {"교육": 3.0, "안전": 5.0}
    plain = files.scan_text(spark, folder)
    assert plain.where(F.col("file_name") == "31001.csv").count() == 5


def test_csv_and_document_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    df = spark.createDataFrame([("a", "b", 3), ("가", "나", 1)], "src string, dst string, cnt bigint")
    sinks.write_csv(df, f"{folder}/csv")
    assert sorted(files.scan_csv(spark, f"{folder}/csv", "src string, dst string, cnt bigint").collect()) == \
        sorted(df.collect())
    sinks.append_documents(df, f"{folder}/docs")
    sinks.append_documents(df, f"{folder}/docs")
    back = files.scan_documents(spark, f"{folder}/docs", "src string, dst string, cnt bigint", ["src", "cnt"])
    assert back.count() == 4 and back.columns == ["src", "cnt"]


def test_snapshots_take_newest_complete(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_snapshot(df, root, "000001")
    os.makedirs(f"{root}/v=000002")  # a version whose write never completed
    assert sinks.latest_complete(spark, root).endswith("v=000001")


def test_generic_transforms(spark):
    df = spark.createDataFrame([("1", "劉"), ("2", "x")], "id string, hj string")
    fixed = common.update_where(df, F.col("id") == "1", {"hj": "劉"})
    assert sorted(r.hj for r in fixed.collect()) == ["x", "劉"]
    assert common.project(df, {"key": "id"}).columns == ["key"]
    doc = spark.createDataFrame([({"a": "", "b": "v"},)], "m map<string,string>")
    row = doc.select(common.field_or_null("m", "a").alias("a"), common.field_or_null("m", "b").alias("b"),
                     common.field_or_null("m", "zz").alias("z")).first()
    assert (row.a, row.b, row.z) == (None, "v", None)


def test_page_manifest_counts(spark):
    requests = spark.createDataFrame([("r0", "q", 0), ("r1", "q", 1), ("r100", "q", 100), ("r101", "q", 101)],
                                     "request_id string, query string, total long")
    pages = {r.request_id: r.n for r in feeds.page_manifest(requests, 100).groupBy("request_id")
             .agg(F.count("*").alias("n")).collect()}
    assert pages == {"r1": 1, "r100": 1, "r101": 2}


def test_feed_data_source_reads_every_page(spark):
    folder = tempfile.mkdtemp(prefix="recorded-")
    os.makedirs(f"{folder}/getBillInfoList")
    for page in (1, 2, 4):  # page 3 was never recorded
        with open(f"{folder}/getBillInfoList/page-{page}.xml", "w", encoding="utf-8") as f:
            f.write(f"<response><body><items><item><billNo>{page:07d}</billNo></item></items>"
                    f"<totalCount>4</totalCount></body></response>")
    feeds.register_feed_source(spark)
    pages = (spark.read.format("legiscope_feed")
             .options(operation="getBillInfoList", query="ord=A01", pages="4", page_size="1",
                      pages_per_partition="2", recorded_folder=folder, request_id="r1").load())
    rows = sorted((r.page_no, r.status) for r in pages.collect())
    assert rows == [(1, 200), (2, 200), (3, 404), (4, 200)]
    items = feeds.xml_items(pages.where("status = 200"), "billno string")
    assert sorted(r.item.billno for r in items.collect()) == ["0000001", "0000002", "0000004"]
