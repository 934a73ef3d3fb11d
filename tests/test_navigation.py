"""Navigation and page-view jobs against DuckDB, plus small hand-made cases."""

import math

import pytest
from pyspark.sql import functions as F

from legiscope.operators import navigation as nav
from legiscope.plans import navigation as jobs
from legiscope.operators import views as view_ops
from legiscope.plans import views as view_jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.parse_access_log, jobs.PARSE_ACCESS_LOG_SQL),
    (jobs.access_log_rejects, jobs.ACCESS_LOG_REJECTS_SQL),
    (jobs.transition_counts, jobs.TRANSITION_COUNTS_SQL),
    (jobs.top_transitions, jobs.TOP_TRANSITIONS_SQL),
    (jobs.related_members_batch, jobs.RELATED_MEMBERS_BATCH_SQL),
    (jobs.top_next_for_member, jobs.TOP_NEXT_FOR_MEMBER_SQL),
    (jobs.late_log_lines, jobs.LATE_LOG_LINES_SQL),
    (jobs.import_stored_counts, jobs.IMPORT_STORED_COUNTS_SQL),
    (jobs.merge_transition_counts, jobs.MERGE_TRANSITION_COUNTS_SQL),
    (jobs.merge_transition_counts_existing, jobs.MERGE_TRANSITION_COUNTS_EXISTING_SQL),
    (jobs.related_members_normalized, jobs.RELATED_MEMBERS_NORMALIZED_SQL),
    (view_jobs.derive_transitions, view_jobs.DERIVE_TRANSITIONS_SQL),
    (view_jobs.related_members_from_views, view_jobs.RELATED_MEMBERS_FROM_VIEWS_SQL),
    (view_jobs.session_summary, view_jobs.SESSION_SUMMARY_SQL),
    (view_jobs.sessionize_views, view_jobs.SESSIONIZE_VIEWS_SQL),
    (view_jobs.member_daily_views, view_jobs.MEMBER_DAILY_VIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


def _lines(spark, lines):
    return spark.createDataFrame([("web-2019-06-24-10.log", x) for x in lines], "log_file string, line string")


# Made-up log lines covering quoting, unpadded times and each reject reason.
SAMPLE_LINES = [
    '"2019-06-24 10:00:00"|u1|s1|가람(佳藍)/나래(羅來)',
    '"2019-06-24 10:00:05|u2|s2|가람(佳藍)/나래(羅來)"',
    "2019-6-4 1:2:3|u1|s1|나래(羅來)/가람(佳藍)|extra",
    "2019-06-24 10:01:00||s3|가람(佳藍)/가람(佳藍) \r",
    "not-a-time|u4|s4|가람(佳藍)/나래(羅來)",
    "2019-06-24 10:02:00|u5",
    "",
    "2019-06-24 10:02:00|u5|s5|가람(佳藍)",
    "2019-06-24 10:02:00|u5|s5|/가람(佳藍)",
]


def test_parse_small_log(spark):
    parsed = nav.parse_access_log(_lines(spark, SAMPLE_LINES))
    counts = {(r.src, r.dst): r.cnt for r in nav.transition_counts(nav.valid_transitions(parsed)).collect()}
    assert counts == {("가람(佳藍)", "나래(羅來)"): 2, ("나래(羅來)", "가람(佳藍)"): 1,
                      ("가람(佳藍)", "가람(佳藍)"): 1}
    reasons = sorted(r.reject_reason for r in nav.rejected_lines(parsed).collect())
    assert reasons == ["bad_pair", "bad_pair", "bad_time", "too_few_fields", "too_few_fields"]
    empty_user = [r for r in nav.valid_transitions(parsed).collect() if r.session_id == "s3"]
    assert empty_user[0].user_id is None


def test_one_pass_counts_and_rejects(spark, sf001):
    parsed = nav.parse_access_log(spark.read.parquet(f"{sf001}/access_log.parquet"))
    combined = nav.counts_and_rejects(parsed)
    assert sorted(nav.counts_of(combined).collect()) == \
        sorted(nav.transition_counts(nav.valid_transitions(parsed)).collect())
    assert sorted(nav.rejects_of(combined).collect()) == sorted(nav.rejected_lines(parsed).collect())


def test_top_pairs_sort_numerically(spark):
    counts = spark.createDataFrame([("a", "b", 9), ("a", "c", 10), ("b", "c", 100)], "src string, dst string, cnt bigint")
    assert [r.cnt for r in nav.top_pairs(counts, 5).orderBy("rnk").collect()] == [100, 10, 9]


def test_merge_counts_modes(spark):
    stored = nav.stored_totals(nav.parse_stored_counts(spark.createDataFrame(
        [("A/B", "3.0"), ("A/C", " 1 "), ("A/D", "2.5"), ("AD", "4"), ("A/C", "")], "name string, count string")))
    delta = spark.createDataFrame([("A", "B", 2), ("B", "C", 4)], "src string, dst string, cnt bigint")
    full = {(r.src, r.dst): r.cnt for r in nav.merge_counts(stored, delta, True).collect()}
    assert full == {("A", "B"): 5, ("A", "C"): 1, ("B", "C"): 4}
    kept = {(r.src, r.dst): r.cnt for r in nav.merge_counts(stored, delta, False).collect()}
    assert kept == {("A", "B"): 5, ("A", "C"): 1}


def test_merge_equals_batchwise_merge(spark, sf001):
    """Merging the log in two parts equals merging it whole."""
    parsed = nav.valid_transitions(nav.parse_access_log(spark.read.parquet(f"{sf001}/access_log.parquet")))
    stored = nav.stored_totals(nav.parse_stored_counts(spark.read.parquet(f"{sf001}/stored_counts.parquet")))
    first = parsed.where(F.col("log_file") < "web000-2019-09")
    second = parsed.where(~(F.col("log_file") < "web000-2019-09"))
    step = nav.merge_counts(nav.merge_counts(stored, nav.transition_counts(first)), nav.transition_counts(second))
    whole = nav.merge_counts(stored, nav.transition_counts(parsed))
    assert sorted(step.collect()) == sorted(whole.collect())


def test_pagerank_fixed_point(spark):
    from legiscope.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    counts = spark.createDataFrame([("a", "b", 2), ("b", "a", 1), ("b", "c", 1), ("c", "c", 1), ("a", "d", 1)],
                                   "src string, dst string, cnt bigint")
    ranks = {r.member: r.rank for r in nav.pagerank(counts).collect()}
    # Brute-force power iteration on the same graph.
    nodes = sorted(ranks)
    w = {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 1, ("c", "c"): 1, ("a", "d"): 1}
    out = {n: sum(v for (s, _), v in w.items() if s == n) for n in nodes}
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        sink = sum(r[n] for n in nodes if out[n] == 0)
        r = {v: 0.15 / len(nodes) + 0.85 * (sum(r[s] * c / out[s] for (s, d), c in w.items() if d == v)
                                              + sink / len(nodes)) for v in nodes}
    for n in nodes:
        assert ranks[n] == pytest.approx(r[n], rel=1e-6)
    assert sum(ranks.values()) == pytest.approx(1.0, rel=1e-9)


def test_approx_distinct_visitors_within_error(spark, sf001):
    exact = duck(sf001, "SELECT member_name, count(DISTINCT user_id) AS n FROM page_views "
                        "WHERE member_name IS NOT NULL GROUP BY member_name")
    exact = dict(zip(exact["member_name"], exact["n"]))
    approx = {r.member_name: r.visitors for r in view_jobs.approx_distinct_visitors(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for member, n in exact.items():
        bound = 0.05 if n >= 1000 else 0.10
        assert abs(approx[member] - n) <= bound * max(n, 1)


def test_visit_length_quantiles_within_rank_error(spark, sf001):
    durations = sorted(duck(sf001, view_jobs.SESSION_SUMMARY_SQL)["duration_s"].tolist())
    n = len(durations)
    for row in view_jobs.approx_visit_length_quantiles(spark, sf001).collect():
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, v in enumerate(durations) if v == row.duration_s]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_sessionize_across_days_brute_force(spark):
    import datetime as dt
    import random
    rng = random.Random(7)
    # Made-up views: one heavy visitor over several days, visits crossing midnight.
    base = dt.datetime(2019, 6, 1, 22, 0, 0)
    rows, t = [], base
    for i in range(3000):
        t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 600]))
        rows.append((i, t, "heavy", "s", "M(H)"))
    rows += [(10_000 + i, base + dt.timedelta(minutes=45 * i), "light", "s", "M(H)") for i in range(5)]
    rows.append(rows[10])
    views = spark.createDataFrame(rows, "view_id long, view_time timestamp, user_id string, session_id string, "
                                        "member_name string")
    got = {r.view_id: (r.visit_no, r.visit_start) for r in view_ops.sessionize(views, 30).collect()}
    expected = {}
    for user in ("heavy", "light"):
        mine = sorted({r for r in rows if r[2] == user}, key=lambda r: (r[1], r[0]))
        no, start, prev = 0, None, None
        for r in mine:
            if prev is None or (r[1] - prev).total_seconds() > 1800:
                no, start = no + 1, r[1]
            expected[r[0]] = (no, start)
            prev = r[1]
    assert got == expected
    hourly = {r.view_id: (r.visit_no, r.visit_start) for r in view_ops.sessionize(views, 30, chunk_hours=1).collect()}
    assert hourly == expected
    pairs = view_ops.derive_transitions(views).count()
    assert pairs == 3000 - 1 + 5 - 1 == view_ops.derive_transitions(views, chunk_hours=1).count()


def test_pagerank_on_log_graph_matches_numpy(spark, sf001):
    import numpy as np
    from legiscope.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(spark)
    counts = duck(sf001, jobs.TRANSITION_COUNTS_SQL)
    nodes = sorted(set(counts["src"]) | set(counts["dst"]))
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in zip(counts["src"], counts["dst"], counts["cnt"]):
        w[index[s], index[d]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.zeros(n)
        nz = out > 0
        flow += (r[nz, None] * w[nz] / out[nz, None]).sum(axis=0)
        r = 0.15 / n + 0.85 * (flow + r[~nz].sum() / n)
    got = {row.member: row.rank for row in jobs.member_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for name in nodes:
        assert got[name] == pytest.approx(r[index[name]], rel=1e-4)


def test_repeated_bad_lines_keep_their_number(spark):
    combined = spark.createDataFrame([("bad_time", "f", "x", 10), ("bad_pair", "f", "y", 1), (None, "a", "b", 5)],
                                     "reject_reason string, k1 string, k2 string, n long")
    assert sorted(r.line for r in nav.rejects_of(combined, chunk=3).collect()) == ["x"] * 10 + ["y"]
