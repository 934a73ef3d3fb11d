"""Properties: partition-independent results, split-invariant merging."""

from hypothesis import given, settings
from hypothesis import strategies as st

from legiscope.operators import navigation as nav
from legiscope.plans import bills, navigation, views


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = [_rows(job(spark, sf001)) for job in (navigation.related_members_batch, views.sessionize_views,
                                                     bills.resolve_homonym_sponsors)]
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = [_rows(job(spark, sf001)) for job in (navigation.related_members_batch, views.sessionize_views,
                                                      bills.resolve_homonym_sponsors)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


PAIRS = st.lists(st.tuples(st.sampled_from(["가(A)", "나(B)", "다(C)"]), st.sampled_from(["가(A)", "나(B)"])),
                 max_size=30)


@settings(max_examples=8, deadline=None)
@given(stored=PAIRS, log=PAIRS, cut=st.integers(min_value=0, max_value=30))
def test_merging_any_split_equals_counting_whole(spark, stored, log, cut):
    schema = "src string, dst string"
    seed = nav.transition_counts(spark.createDataFrame(stored, schema))
    first = nav.transition_counts(spark.createDataFrame(log[:cut], schema))
    second = nav.transition_counts(spark.createDataFrame(log[cut:], schema))
    whole = nav.transition_counts(spark.createDataFrame(log, schema))
    stepwise = nav.merge_counts(nav.merge_counts(seed, first), second)
    assert _rows(stepwise) == _rows(nav.merge_counts(seed, whole))
