"""Word analysis of new bills: one run, several runs and runs that stopped half way. The summaries are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F
from legiscope.operators.bills import BILL_SCHEMA
from legiscope.plans import analysis
from legiscope.sources import sinks
from legiscope.sources.files import scan_latest_documents


def _strip(token):
    for particle in sorted(analysis.PARTICLES, key=len, reverse=True):
        if token.endswith(particle) and len(token) - len(particle) >= 2:
            return token[:-len(particle)]
    return token


def _rows(df):
    return sorted((r.politician_no, r.word, r.total, r.bills) for r in df.collect())


@pytest.fixture()
def stores(spark):
    root = tempfile.mkdtemp(prefix="analysis-")
    rows = [(f"{i:04d}", i % 3 or None, None if i == 7 else f"교육은 및 water{i % 4} 교육을 {'법안의 ' * (i % 3)}", False) for i in range(20)]
    bills = spark.createDataFrame(rows, "bill_no string, politician_no long, summary string, analysed boolean")
    missing = [F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in BILL_SCHEMA.split(", ") if f.split()[0] not in bills.columns]
    sinks.write_documents(bills.select("*", *missing), f"{root}/documents")
    return f"{root}/documents", f"{root}/words"


def test_any_split_into_runs_gives_the_same_totals(spark, stores):
    documents, words = stores
    once = _rows(analysis.analyse_waiting_bills(spark, documents, words + "-once", F.lit(True)))
    flags = scan_latest_documents(spark, documents, BILL_SCHEMA)
    assert flags.where("analysed").count() == flags.where("politician_no IS NOT NULL AND summary IS NOT NULL").count() == 12
    sinks.write_documents(flags.withColumn("analysed", F.lit(False)), documents)
    for last in "37":
        analysis.analyse_waiting_bills(spark, documents, words, F.col("bill_no").endswith(last))
    assert _rows(analysis.analyse_waiting_bills(spark, documents, words)) == once
    versions = sinks.complete_versions(spark, documents), sinks.complete_versions(spark, words + "/totals")
    assert _rows(analysis.analyse_waiting_bills(spark, documents, words)) == once
    assert versions == (sinks.complete_versions(spark, documents), sinks.complete_versions(spark, words + "/totals"))


@pytest.mark.parametrize("lost_step", ["write_documents", "add_new_words"])
def test_a_run_that_stopped_half_way_is_not_counted_twice(spark, stores, monkeypatch, lost_step):
    documents, words = stores
    once = _rows(analysis.analyse_waiting_bills(spark, documents, words + "-once", F.lit(True)))
    sinks.write_documents(scan_latest_documents(spark, documents, BILL_SCHEMA).withColumn("analysed", F.lit(False)), documents)

    def lost(*_):
        raise InterruptedError
    with monkeypatch.context() as patched:
        patched.setattr(analysis, lost_step, lost)
        with pytest.raises(InterruptedError):
            analysis.analyse_waiting_bills(spark, documents, words, F.col("bill_no") < "0010")
    assert _rows(analysis.analyse_waiting_bills(spark, documents, words)) == once
    assert scan_latest_documents(spark, documents, BILL_SCHEMA).where("analysed").count() == 12
