"""Folder-shaped tables, replays, late namesakes and odd cells. All rows are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from legiscope.functions.numeric import is_decimal
from legiscope.operators import navigation as nav
from legiscope.plans import bills, navigation, streams
from legiscope.session import ensure_checkpoint_dir
from legiscope.sources.sinks import version_path
from legiscope.sources.tables import read_table
from legiscope.streaming import transitions as st


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def as_folders(spark, sf0001):
    """The same tables, each stored as a folder of part files."""
    folder = tempfile.mkdtemp(prefix="folders-")
    for name in ("access_log", "page_views", "stored_counts"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["stream_transition_totals", "stream_access_rejects", "stream_dedup_views",
                                 "stream_hourly_member_views"])
def test_streams_read_folders_of_parts(spark, sf0001, as_folders, job):
    run = getattr(streams, job)
    from_file = _rows(run(spark, sf0001))
    assert from_file and _rows(run(spark, as_folders)) == from_file


def _log(spark, lines, folder):
    spark.createDataFrame([("w-2019-06-04-01.log", x) for x in lines], "log_file string, line string").write.parquet(
        f"{folder}/access_log.parquet")


def test_labels_with_spaces_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="spaces-")
    _log(spark, [f"2019-06-04 01:02:0{i}|u|s|{pair}" for i, pair in enumerate(["A/B", "A /B", "A/ B", "A/B"])], folder)
    out = folder + "/out"
    related = navigation.related_members_batch(spark, folder, out)
    assert len(_rows(related.select("src", "dst"))) == related.select("src", "dst").distinct().count()
    schema = "src string, dst string, cnt bigint"
    assert _rows(spark.read.schema(schema).csv(f"{out}/pair_counts")) == _rows(navigation.transition_counts(spark, folder))


def test_replay_publishes_missing_rankings(spark):
    root = tempfile.mkdtemp(prefix="replay-") + "/run"
    handler = st.TransitionTotals(root)
    batch = spark.createDataFrame([("f.log", "2019-06-04 01:02:03|u|s|A/B")] * 3, "log_file string, line string")
    # The totals were written, then the run ended.
    nav.transition_counts(nav.valid_transitions(nav.parse_access_log(batch))).write.parquet(
        version_path(handler.totals_root, st.version_name(0)))
    handler(batch, 0)
    assert ("all", "A", "B", 3, 1) in _rows(spark.read.parquet(version_path(f"{root}/top", st.version_name(0))))


def test_link_of_a_later_namesake_is_kept(spark, sf0001):
    info = read_table(spark, sf0001, "member_info")
    docs, pages = read_table(spark, sf0001, "bill_docs"), read_table(spark, sf0001, "bill_pages")
    bill = docs.where("proposerkind = '의원'").select("billno").first()[0]
    member = info.groupBy("empnm").agg(F.count_distinct("deptcd").alias("n"), F.min("deptcd").alias("no")).where("n = 1").first()
    hits = spark.createDataFrame([(1, bill, int(member.no), member.empnm, None)],
                                 "ingest_seq bigint, bill_no string, politician_no bigint, proposer string, proposer_hj string"
                                 ).withColumn("fetched_at", F.current_timestamp())
    namesake = info.where(F.col("deptcd") == member.no).limit(1).withColumn("deptcd", F.lit("99999999")).withColumn(
        "ingest_seq", F.lit(10**9).cast("bigint"))
    both = info.unionByName(namesake)
    store = tempfile.mkdtemp(prefix="links-")
    bills.upsert_bills(spark, store + "/a", docs, pages, hits, info)
    later = bills.upsert_bills(spark, store + "/a", docs.limit(0), pages.limit(0), hits.limit(0), both)
    rebuilt = bills.upsert_bills(spark, store + "/b", docs, pages, hits, both)
    assert _rows(later.where(F.col("bill_no") == bill)) == _rows(rebuilt.where(F.col("bill_no") == bill))
    assert later.where(F.col("bill_no") == bill).first().politician_no == int(member.no)


def test_cell_ending_in_a_line_break_is_no_number(spark):
    cells = spark.createDataFrame([("1",), ("1\r",), ("1\n",)], "c string")
    assert [r[0] for r in cells.select(is_decimal("c")).collect()] == [True, False, False]


def test_unsettled_ranks_are_an_error(spark):
    ensure_checkpoint_dir(spark)
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 2), ("c", "a", 1), ("a", "c", 5)],
                                  "src string, dst string, cnt bigint")
    with pytest.raises(RuntimeError, match="after 5 steps"):
        nav.pagerank(pairs, tol=0.0, max_iter=5)


def test_document_store_holds_one_version_per_run(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-")
    for _ in range(2):
        table = bills.curate_bills(spark, sf0001, f"{store}/table", f"{store}/documents", tempfile.mkdtemp() + "/out")
    versions = sorted(v for v in os.listdir(f"{store}/documents") if v.startswith("v="))
    assert len(versions) == 2
    assert spark.read.json(f"{store}/documents/{versions[-1]}").count() == table.count()
