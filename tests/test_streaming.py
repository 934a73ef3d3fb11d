"""Streams equal their batch results across several micro-batches and a restart."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from legiscope.operators import navigation as nav
from legiscope.operators import views as view_ops
from legiscope.plans import navigation as nav_jobs
from legiscope.plans import streams
from legiscope.streaming import transitions as st
from legiscope.streaming import views as sv
from tests.oracle import assert_same, duck


def _split(src_dir, name, dest, parts, order):
    """Write a table as ``parts`` files in ``order`` (landing order) named <name>-NN.parquet."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def landing(sf001):
    folder = tempfile.mkdtemp(prefix="landing-")
    shutil.copy(os.path.join(sf001, "stored_counts.parquet"), folder)
    return folder


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_totals_over_batches_and_restart(spark, sf001, landing):
    staging = tempfile.mkdtemp(prefix="staging-")
    files = _split(sf001, "access_log", staging, 4, [("log_file", "ascending")])
    root = tempfile.mkdtemp(prefix="stream-") + "/run"
    for f in files[:2]:
        shutil.move(f, landing)
    first = streams.run_transition_stream(spark, landing, root, max_files_per_trigger=1)
    assert first.batch_counts(spark).select("batch").distinct().count() == 2
    for f in files[2:]:
        shutil.move(f, landing)
    handler = streams.run_transition_stream(spark, landing, root, max_files_per_trigger=1)
    expected = nav_jobs.merge_transition_counts(spark, sf001)
    assert _sorted(handler.latest_totals(spark)) == _sorted(expected)
    assert handler.batch_counts(spark).select("batch").distinct().count() == 4
    assert _sorted(handler.rejects(spark).select("log_file", "line", "reject_reason")) == \
        _sorted(nav_jobs.access_log_rejects(spark, sf001))
    top = handler.latest_top(spark)
    assert _sorted(top.where("scope = 'member'").select("src", "dst", "cnt", "rnk")) == \
        _sorted(nav.top_next(expected, 5))
    assert _sorted(top.where("scope = 'all'").select("src", "dst", "cnt", "rnk")) == \
        _sorted(nav.top_pairs(expected, 5))


def test_replayed_batch_is_skipped(spark, sf001):
    root = tempfile.mkdtemp(prefix="replay-") + "/run"
    seed = nav.stored_totals(nav.parse_stored_counts(spark.read.parquet(f"{sf001}/stored_counts.parquet")))
    handler = st.TransitionTotals(root, seed)
    batch = spark.read.parquet(f"{sf001}/access_log.parquet")
    handler(batch, 0)
    once = _sorted(handler.latest_totals(spark))
    handler(batch, 0)
    assert _sorted(handler.latest_totals(spark)) == once
    handler(batch.limit(0), 1)
    assert _sorted(handler.latest_totals(spark)) == once


def test_view_streams_equal_batch(spark, sf001):
    landing = tempfile.mkdtemp(prefix="views-")
    _split(sf001, "page_views", landing, 4, [("arrived_at", "ascending"), ("view_id", "ascending")])
    root = tempfile.mkdtemp(prefix="vstream-")
    related = streams.stream_related_members_from_views(spark, landing, root + "/related", 1)
    expected = nav.top_next(nav.transition_counts(view_ops.derive_transitions(
        spark.read.parquet(f"{sf001}/page_views.parquet"))), 5)
    assert _sorted(related) == _sorted(expected)
    assert len(os.listdir(root + "/related/pair_counts")) >= 4
    hourly = streams.stream_hourly_member_views(spark, landing, root + "/hourly", 1)
    assert_same(hourly, duck(sf001, streams.STREAM_HOURLY_MEMBER_VIEWS_SQL))
    dedup = streams.stream_dedup_views(spark, landing, root + "/dedup", 1)
    assert dedup.count() == dedup.select("view_id").distinct().count() == \
        duck(sf001, "SELECT count(DISTINCT view_id) AS n FROM page_views")["n"][0]


def test_change_log_is_merged(spark):
    """Sums and newest values stay right over several merges and a replayed batch."""
    root = tempfile.mkdtemp(prefix="log-")
    sums = sv.KeyedChangelog(f"{root}/sums", ["k"], "n", "k string, n bigint", additive=True, merge_every=2)
    newest = sv.KeyedChangelog(f"{root}/newest", ["k"], "n", "k string, n bigint", merge_every=2)
    assert _sorted(sums.latest(spark)) == []
    for batch_id, rows in enumerate([[("a", 1), ("b", 2)], [("a", 5)], [("b", -2)], [], [("c", 7)], [("a", 1)]]):
        batch = spark.createDataFrame(rows, "k string, n bigint")
        for _ in range(2 if batch_id in (1, 2) else 1):
            sums(batch, batch_id)
            newest(batch, batch_id)
    assert _sorted(sums.latest(spark)) == [("a", 7), ("c", 7)]
    assert _sorted(newest.latest(spark)) == [("a", 1), ("b", -2), ("c", 7)]
    assert os.listdir(f"{root}/sums/_merged") and sums._parts(spark)[0] == 4


def test_late_views_split_pairs_across_hours(spark):
    """Views of one visit arrive out of order, twice, and over several hours."""
    landing, root = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-run-")
    at = lambda hour, minute: dt.datetime(2020, 5, 1, hour, minute, tzinfo=dt.timezone.utc)
    views = [(1, at(1, 0), "A"), (2, at(1, 50), "B"), (3, at(4, 0), "C"), (4, at(1, 20), "C"), (2, at(1, 50), "B"),
             (5, at(2, 30), "A"), (6, at(2, 30), "B"), (7, at(0, 10), None)]
    found = None
    for i in range(0, len(views), 2):
        rows = [(v, t, t, "u", "s", m) for v, t, m in views[i:i + 2]]
        (spark.createDataFrame(rows, sv.VIEW_SCHEMA).coalesce(1).write.parquet(f"{landing}/page_views-{i}.parquet"))
        found = streams.stream_related_members_from_views(spark, landing, root)
    # In order of time: A C B | A B | C
    assert sorted((r.src, r.dst, r.cnt) for r in found.collect()) == [
        ("A", "B", 1), ("A", "C", 1), ("B", "A", 1), ("B", "C", 1), ("C", "B", 1)]


def test_seeded_totals_empty_batch_and_restart(spark):
    root = tempfile.mkdtemp(prefix="seeded-") + "/run"
    seed = spark.createDataFrame([("A", "B", 3)], "src string, dst string, cnt bigint")
    lines = "log_file string, line string"
    batch = spark.createDataFrame([("w-2020-05-01-10.log", "2020-05-01 10:00:00|u|s|A/B")] * 2, lines)
    st.TransitionTotals(root, seed)(batch, 0)
    assert _sorted(st.TransitionTotals(root, seed).latest_totals(spark)) == [("A", "B", 5)]
    st.TransitionTotals(root, seed)(spark.createDataFrame([], lines), 1)
    assert _sorted(st.TransitionTotals(root, seed).latest_totals(spark)) == [("A", "B", 5)]
    late = spark.createDataFrame([("w-2020-05-01-11.log", "2019-05-01 10:00:00|u|s|A/B")], lines)
    restarted = st.TransitionTotals(root, seed)
    restarted(late, 2)
    assert _sorted(restarted.latest_totals(spark)) == [("A", "B", 6)]


def test_neighbouring_tables_are_not_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name in ("access_log", "access_log_old"):
        shutil.copy(os.path.join(sf0001, "access_log.parquet"), os.path.join(folder, f"{name}.parquet"))
    shutil.copy(os.path.join(sf0001, "stored_counts.parquet"), folder)
    handler = streams.run_transition_stream(spark, folder, tempfile.mkdtemp(prefix="stream-") + "/run")
    assert _sorted(handler.latest_totals(spark)) == _sorted(nav_jobs.merge_transition_counts(spark, sf0001))
