"""What visitors open next, views around decisions, the backlog of bills, and the paged feeds."""

import pytest

from legiscope.plans import bills, visitors
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job, sql", [
    (visitors.recommend_for_visitors, visitors.RECOMMEND_FOR_VISITORS_SQL),
    (visitors.backtest_related_members, visitors.BACKTEST_RELATED_MEMBERS_SQL),
    (visitors.views_around_decisions, visitors.VIEWS_AROUND_DECISIONS_SQL),
    (bills.pending_backlog, bills.PENDING_BACKLOG_SQL),
])
def test_results_equal_their_sql(spark, sf001, job, sql):
    assert assert_same(job(spark, sf001), duck(sf001, sql)) > 0


def test_suggestions_are_the_same_in_many_parts(spark):
    from legiscope.operators import navigation as nav
    sets = spark.createDataFrame([(f"u{i}", sorted({f"m{i % 9}", f"m{i * 5 % 11}", "unknown"})) for i in range(40)],
                                 "set_id string, seen array<string>")
    moves = [(f"m{a}", f"m{b}", 1 + (a * b) % 5) for a in range(12) for b in range(a % 3, 15, 2)]
    counts = spark.createDataFrame(moves, "src string, dst string, cnt long")
    expected = set()
    for row in sets.collect():
        scores = {}
        for src, dst, n in moves:
            if src in row.seen and dst not in row.seen:
                scores[dst] = scores.get(dst, 0) + n
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:5]
        expected |= {(row.set_id, name, score, place) for place, (name, score) in enumerate(best, 1)}
    for sizes in ((65_536, 524_288), (7, 20)):
        assert {tuple(r) for r in nav.best_next_of_sets(sets, counts, 5, *sizes).collect()} == expected
    local = nav.best_of_sets(sets.toPandas(), counts.toPandas(), 5, cells=30)
    assert set(local.itertuples(index=False, name=None)) == {e[:3] for e in expected}


class MadeUpFeed:
    """Answers every request with a made-up page of a feed of 250 items."""

    def get(self, operation, query):
        return 200, f"<response><body><items/><totalCount>250</totalCount></body></response><!--{operation}-->"


def test_moves_within_a_day_over_midnight_and_after_days_without_views(spark):
    from legiscope.operators import views
    rows = [("1", "2020-01-01 10:00", "u", "s", "a"), ("2", "2020-01-01 11:00", "u", "s", "b"),
            ("2", "2020-01-01 11:00", "u", "s", "b"), ("3", "2020-01-02 00:00", "u", "s", "c"),
            ("4", "2020-01-02 01:00", "u", "s", None), ("5", "2020-01-05 09:00", "u", "s", "a"),
            ("6", "2020-01-05 10:00", "u", "other", "b"), ("7", "2020-01-06 10:00", None, "s", "b"),
            ("8", None, "v", "s", "a"), ("9", "2020-01-01 10:00", "v", "s", "b")]
    table = spark.createDataFrame(rows, "view_id string, time string, user_id string, session_id string, member_name string")
    moves = views.derive_transitions(table.selectExpr("*", "cast(time AS timestamp) AS view_time")).collect()
    assert sorted((m.view_id, m.src, m.dst) for m in moves) == [("2", "a", "b"), ("3", "b", "c"), ("5", "c", "a"), ("9", "a", "b")]
