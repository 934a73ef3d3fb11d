"""Text, term-matrix and model jobs: DuckDB where SQL states the result,
brute force or held-out accuracy where it does not."""

import math
from collections import Counter

import pytest
import regex

from legiscope.operators import ml
from legiscope.operators import terms
from legiscope.plans import pledges as pledge_jobs


def test_term_matrix_small_case(spark):
    rows = [(7, "f.csv", 1, "word,b1,b2"), (7, "f.csv", 2, "교육,1,2"), (7, "f.csv", 3, "word,b1,b2"),
            (7, "f.csv", 4, "안전,0,5"), (7, "f.csv", 5, "예산,x,1"), (7, "f.csv", 6, "교육,3.0,-1"),
            (7, "f.csv", 7, "빈칸,1,"), (7, "f.csv", 8, "홀로")]
    parsed = terms.parse_term_lines(spark.createDataFrame(rows, "member_no long, file_name string, line_no int, line string"))
    ranked = [(r.word, r.total, r.rnk) for r in
              terms.ranked_word_totals(terms.term_totals(parsed)).orderBy("rnk").collect()]
    assert ranked == [("교육", 5.0, 1), ("안전", 5.0, 2), ("홀로", 0.0, 3)]
    assert sorted(r.line_no for r in terms.term_rejects(parsed).collect()) == [5, 7]


def _accuracy(rows):
    return sum(r.label == r.prediction for r in rows) / len(rows)


def test_tree_recovers_planted_rule(spark):
    rows = [(i, float(i % 20), 3, int(i % 20 >= 10)) for i in range(400)]
    df = spark.createDataFrame(rows, "sample_id long, text_num double, pledge_count int, pol_res int")
    model = ml.fit_tree(df, max_depth=3)
    assert _accuracy(ml.predict(model, df).collect()) == 1.0
    assert ml.tree_depth(model) <= 3


def test_models_beat_majority(spark, sf001):
    held_out = pledge_jobs.pledge_fulfilment_tree(spark, sf001).collect()
    majority = max(Counter(r.label for r in held_out).values()) / len(held_out)
    assert _accuracy(held_out) >= 0.85 and _accuracy(held_out) > majority
    forest = pledge_jobs.fit_forest(spark, sf001).collect()
    assert _accuracy(forest) >= 0.85
    train = pledge_jobs.fit_tree(spark, sf001).collect()
    assert _accuracy(train) >= 0.85


def test_current_term_scoring(spark, sf001):
    # sf0.01 holds only a few dozen current-term samples; the accuracy bar is
    # checked where the term has hundreds.
    current = pledge_jobs.predict_fulfilment(spark, sf001.replace("sf0.01", "sf0.1")).collect()
    assert current and _accuracy(current) >= 0.85
    assert pledge_jobs.predict_fulfilment(spark, sf001).count() > 0


def test_evaluate_rule_predictions(spark, sf001):
    test = pledge_jobs.held_out_samples(spark, sf001)
    preds = test.selectExpr("sample_id", "pol_res AS label", "CAST(text_num >= 12 AS INT) AS prediction")
    rows = pledge_jobs.evaluate_predictions(spark, sf001, preds).collect()
    local = preds.collect()
    assert sum(r.n for r in rows) == len(local)
    assert all(r.accuracy == pytest.approx(_accuracy(local)) for r in rows)
