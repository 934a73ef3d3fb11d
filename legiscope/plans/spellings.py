"""Spellings of member labels across logs, feeds and searches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.operators.members import nfc
from legiscope.plans.navigation import PARSED_LOG_SQL, transition_counts
from legiscope.sources.tables import read_table

PLACES = ("logs", "feeds", "searches")

# DuckDB SQL stating the expected result (used by the tests).
MEMBER_NAME_VARIANTS_SQL = PARSED_LOG_SQL + r"""
, seen AS (
  SELECT src AS label, 'logs' AS place FROM valid
  UNION ALL SELECT dst, 'logs' FROM valid
  UNION ALL SELECT member_name, 'logs' FROM page_views
  UNION ALL SELECT empnm || '(' || hjnm || ')', 'feeds' FROM member_info
  UNION ALL SELECT label, 'searches' FROM member_searches
  UNION ALL SELECT proposer || '(' || proposer_hj || ')', 'searches' FROM sponsor_hits),
spelled AS (
  SELECT label, place, nfc_normalize(regexp_replace(label,
    '[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g')) AS canonical
  FROM seen WHERE label IS NOT NULL),
counted AS (
  SELECT label, canonical, count(*) FILTER (WHERE place = 'logs')::BIGINT AS logs,
         count(*) FILTER (WHERE place = 'feeds')::BIGINT AS feeds,
         count(*) FILTER (WHERE place = 'searches')::BIGINT AS searches
  FROM spelled WHERE canonical <> '' GROUP BY 1, 2)
SELECT * FROM counted WHERE canonical IN (SELECT canonical FROM counted GROUP BY 1 HAVING count(*) > 1)
"""


def spelling_variants(counts: DataFrame) -> DataFrame:
    """Labels that differ from another one only in white space or Unicode form.

    ``counts`` holds ``label`` and a count for each of ``PLACES``.  The
    canonical form is the label without white space, in NFC.
    """
    canonical = nfc(F.regexp_replace("label", r"\p{IsWhite_Space}+", ""))
    labels = counts.groupBy("label").agg(*[F.sum(p).alias(p) for p in PLACES]).withColumn("canonical", canonical)
    spellings = F.count("*").over(Window.partitionBy("canonical"))
    return (labels.where(F.col("canonical") != "").withColumn("spellings", spellings).where("spellings > 1")
            .select("label", "canonical", *PLACES))


def member_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of members that are spelled in several ways, and how often each place uses it."""
    moves = transition_counts(spark, tables_dir).select(F.explode(F.array("src", "dst")).alias("label"), "cnt")
    once = F.lit(1).cast("bigint").alias("cnt")
    label = lambda name, hanja: F.concat(name, F.lit("("), hanja, F.lit(")")).alias("label")
    read = lambda name: read_table(spark, tables_dir, name)
    seen = [("logs", moves), ("logs", read("page_views").select(F.col("member_name").alias("label"), once)),
            ("feeds", read("member_info").select(label("empnm", "hjnm"), once)),
            ("searches", read("member_searches").select("label", once)),
            ("searches", read("sponsor_hits").select(label("proposer", "proposer_hj"), once))]
    # Each table is counted by label before the labels meet.
    counts = [rows.where("label IS NOT NULL").groupBy("label").agg(F.sum("cnt").alias("cnt")).select(
        "label", *[(F.col("cnt") if p == place else F.lit(0).cast("bigint")).alias(p) for p in PLACES])
        for place, rows in seen]
    return spelling_variants(reduce(DataFrame.union, counts))
