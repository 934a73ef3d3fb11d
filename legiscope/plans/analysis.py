"""Word analysis of new bills: each stored bill is analysed once and flagged.

Three stores work together, all written as complete versions only:

* the bill document store, whose ``analysed`` flag tells which bills wait;
* ``<word_store>/bills``, one version for each run with the words of the bills
  it analysed;
* ``<word_store>/totals``, every member's word totals.  A version of the totals
  has the name of the last run it includes.

A run first writes its words, then the totals, then the flags.  Bills whose
words are stored already are never counted again, so a run that stopped half
way is finished by running it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import text as ops
from legiscope.operators.bills import BILL_SCHEMA
from legiscope.plans.bills import BillPipeline
from legiscope.session import configure, job_dir
from legiscope.sources.files import scan_latest_documents
from legiscope.sources.sinks import complete_versions, read_latest, version_path, write_documents, write_snapshot

# Particles that follow a noun, and words that every summary holds.
PARTICLES = ("은", "는", "이", "가", "을", "를", "의", "에", "에서", "으로", "로", "과", "와", "도")
STOP_WORDS = ("및", "것임", "하려는")

BILL_WORDS_SCHEMA = "politician_no bigint, bill_no string, word string, tf bigint"
TOTALS_SCHEMA = "politician_no bigint, word string, total bigint, bills bigint"


def _bill_words(spark: SparkSession, root: str, after: str = "") -> DataFrame:
    """Words of all analysed bills, or of the runs later than ``after``."""
    runs = [version_path(root, v) for v in complete_versions(spark, root) if v > after]
    return spark.read.schema(BILL_WORDS_SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], BILL_WORDS_SCHEMA)


def add_new_words(spark: SparkSession, word_store: str) -> None:
    """Write totals that include every run; nothing happens when they already do."""
    runs = complete_versions(spark, f"{word_store}/bills")
    included = (complete_versions(spark, f"{word_store}/totals") or [""])[-1]
    if not runs or runs[-1] <= included:
        return
    new = _bill_words(spark, f"{word_store}/bills", included).groupBy("politician_no", "word").agg(
        F.sum("tf").alias("total"), F.count("*").alias("bills"))
    before = read_latest(spark, f"{word_store}/totals", TOTALS_SCHEMA)
    if before is not None:
        new = before.unionByName(new).groupBy("politician_no", "word").agg(
            F.sum("total").alias("total"), F.sum("bills").alias("bills"))
    write_snapshot(new, f"{word_store}/totals", runs[-1])


def analyse_waiting_bills(spark: SparkSession, document_store: str, word_store: str, chosen: Column | None = None,
                          particles=PARTICLES, stop_words=STOP_WORDS) -> DataFrame:
    """Analyse the stored bills that wait and return every member's word totals.

    A bill waits while it is not flagged and has both a member and a summary;
    ``chosen`` narrows a run down to some of them.  The bills are flagged in a
    new version of the document store.  Without waiting bills nothing is
    written.  One run at a time may work on a store.
    """
    bills = scan_latest_documents(configure(spark), document_store, BILL_SCHEMA)
    if bills is None:
        raise FileNotFoundError(f"no complete version of a document store in {document_store}")
    waits = ~F.coalesce("analysed", F.lit(False)) & F.col("politician_no").isNotNull() & F.col("summary").isNotNull()
    if chosen is not None:
        waits = waits & F.coalesce(chosen, F.lit(False))
    waiting = bills.where(waits)
    if not waiting.isEmpty():
        counted = _bill_words(spark, f"{word_store}/bills").select("bill_no").distinct()
        words = ops.content_words(ops.tokenize(waiting.join(counted, "bill_no", "left_anti")), particles, stop_words)
        write_snapshot(ops.term_counts(words), f"{word_store}/bills")
        add_new_words(spark, word_store)
        write_documents(bills.withColumn("analysed", F.coalesce("analysed", F.lit(False)) | waits), document_store)
    else:
        add_new_words(spark, word_store)
    totals = read_latest(spark, f"{word_store}/totals", TOTALS_SCHEMA)
    return spark.createDataFrame([], TOTALS_SCHEMA) if totals is None else totals


def analyse_new_bills(spark: SparkSession, tables_dir: str, document_store: str | None = None,
                      word_store: str | None = None) -> DataFrame:
    """Each member's word totals after analysing every bill that waits in the bill document store.

    An empty or new store is first filled with the curated bills of the
    landed tables.  Name the stores to keep totals between runs.
    """
    store = document_store or job_dir(spark, "bill_documents")
    if not complete_versions(configure(spark), store):
        write_documents(BillPipeline(spark, tables_dir).curated(), store)
    return analyse_waiting_bills(spark, store, word_store or job_dir(spark, "bill_words"))
