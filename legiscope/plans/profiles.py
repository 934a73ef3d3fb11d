"""One document per member with all that the member's page shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.functions import strip_space
from legiscope.operators import members as member_ops
from legiscope.operators import navigation as nav
from legiscope.operators import text as text_ops
from legiscope.plans.bills import BillPipeline
from legiscope.plans.navigation import transition_counts
from legiscope.session import job_dir, shared_dir
from legiscope.sources.files import scan_documents
from legiscope.sources.sinks import write_documents

PROFILE_SCHEMA = ("politician_no bigint, name string, party string, district string, latest_bills array<string>, "
                  "words array<string>, related array<bigint>")


def first_values(rows: DataFrame, value: str, order: list[Column], k: int) -> DataFrame:
    """Each member's first ``k`` values in the given order, as an array.

    Rows beyond ``k`` are dropped before they are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy("politician_no").orderBy(*order))
    top = rows.select("politician_no", value, rank.alias("rank")).where(F.col("rank") <= k)
    ranked = F.array_sort(F.collect_list(F.struct("rank", F.col(value).alias("value"))))
    return top.groupBy("politician_no").agg(F.transform(ranked, lambda r: r["value"]).alias(value))


def page_labels(members: DataFrame) -> DataFrame:
    """``label`` (``Name(Hanja)`` in NFC) and ``politician_no``; labels that fit several members are left out."""
    label = F.concat(strip_space("politician_kor_name"), F.lit("("), F.col("politician_hj_name"), F.lit(")"))
    labels = members.select("politician_no", label.alias("label")).where(F.col("label").isNotNull())
    return labels.select("politician_no", member_ops.nfc("label").alias("label")).groupBy("label").agg(
        F.min("politician_no").alias("politician_no"), F.count("*").alias("members")).where("members = 1").drop("members")


def member_transitions(counts: DataFrame, members: DataFrame) -> DataFrame:
    """Moves from one member's page to another's by member number; all spellings of a label add up."""
    labels = page_labels(members)
    folded = nav.fold_labels(counts, ("src", "dst")).groupBy("src", "dst").agg(F.sum("cnt").alias("cnt"))
    both = folded.join(labels.toDF("src", "politician_no"), "src").join(labels.toDF("dst", "related"), "dst")
    return both.where(F.col("politician_no") != F.col("related")).select("politician_no", "related", "cnt")


def member_profiles(spark: SparkSession, tables_dir: str, document_store: str | None = None) -> DataFrame:
    """Who each curated member is, their latest bills, main words and related members.

    Writes a new version of the profile document store and returns it read
    back.  Lists are empty when there is nothing to show.
    """
    pipeline = BillPipeline(spark, tables_dir)
    work = job_dir(spark, "member_profiles")
    pipeline.curated().where(F.col("politician_no").isNotNull()).write.parquet(f"{work}/bills")
    bills = spark.read.parquet(f"{work}/bills")
    member_ops.curate_members(pipeline.member_info, pipeline.member_detail).write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    latest = first_values(bills.withColumn("latest_bills", F.col("bill_no")), "latest_bills",
                          [F.desc_nulls_last("propose_dt"), F.desc("bill_no")], 5)
    counts = text_ops.term_counts(text_ops.tokenize(bills.where(F.col("summary").isNotNull())))
    words = first_values(text_ops.word_cloud(counts, k=10).withColumnRenamed("word", "words"), "words", [F.col("rnk")], 10)
    related = first_values(member_transitions(transition_counts(spark, tables_dir), members), "related",
                           [F.desc("cnt"), F.col("related")], 5)
    profiles = members.select("politician_no", F.col("politician_kor_name").alias("name"), F.col("poly_name").alias("party"),
                              F.col("orig_name").alias("district"))
    for part in (latest, words, related):
        profiles = profiles.join(part, "politician_no", "left")
    empty = lambda name, kind: F.coalesce(name, F.array().cast(f"array<{kind}>")).alias(name)
    profiles = profiles.select("politician_no", "name", "party", "district", empty("latest_bills", "string"),
                               empty("words", "string"), empty("related", "bigint"))
    path = write_documents(profiles, document_store or f"{shared_dir(spark)}/legiscope/documents/member_profile")
    return scan_documents(spark, path, PROFILE_SCHEMA)
