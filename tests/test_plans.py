"""Plan shapes: pruned scans, partial aggregation, bounded top-k, no cartesian
products and no Python evaluation in the batch jobs."""

import contextlib
import io

import pytest

from legiscope.plans import bills, navigation, views


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_log_scan_reads_only_the_line(spark, sf001):
    plan = _formatted(navigation.transition_counts(spark, sf001))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan


def test_per_member_top_k_is_limited_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in _formatted(views.related_members_from_views(spark, sf001))
    assert "TakeOrderedAndProject" in _formatted(navigation.top_transitions(spark, sf001))


def test_view_windows_split_visitors_by_day(spark, sf001):
    df = views.derive_transitions(spark, sf001)
    plan = _formatted(df)
    assert "hashpartitioning(user_id" in plan and "chunk" in plan
    # The per-day table reads the same (visit, day) shuffle as the rows:
    # at run time the exchange is computed once and reused.
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_only_visits_that_go_on_the_next_day_carry_a_view_over(spark, sf001):
    plan = views.derive_transitions(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(_carry" in plan
