"""Constraint checks that report violations as rows instead of failing a load.

Each check is ``(column_name, rule, condition)``.  All checks run in one pass
over the rows: failing checks are exploded to ``(key, column_name, rule)`` and
counted, so a table of any size is checked with one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte limits of the bill table's text columns.
BILL_LIMITS = {"bill_no": 1000, "bill_name": 1000, "proposer": 1000, "proposer_kind": 1000,
               "committee_name": 1000, "general_result": 1000, "proposer_hj": 10}
# Byte limits of the member table's text columns.
MEMBER_LIMITS = {"politician_kor_name": 100, "politician_hj_name": 100, "politician_eng_name": 100,
                 "poly_name": 100, "orig_name": 100, "shrt_name": 500, "reele_gbn_name": 100,
                 "election_name": 100, "assem_tel": 100, "assem_homep": 100, "assem_email": 100,
                 "hbby_cd": 100, "exam_cd": 100, "politician_jpg_link": 1000}
MEMBER_REQUIRED = ("politician_kor_name", "politician_hj_name", "politician_eng_name")

VIOLATION_COLUMNS = ["column_name", "rule", "rows"]


def too_long(limits: dict[str, int]) -> list[tuple[str, str, Column]]:
    """UTF-8 byte length over the limit; nothing is truncated."""
    return [(c, "too_long", F.octet_length(F.col(c)) > limit) for c, limit in limits.items()]


def required(columns) -> list[tuple[str, str, Column]]:
    return [(c, "null_required", F.col(c).isNull()) for c in columns]


def row_violations(rows: DataFrame, key: str, checks) -> DataFrame:
    """``(key, column_name, rule, rows)``: failing rows counted per key and check."""
    flags = F.array(*[F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
                      for col, rule, cond in checks])
    failed = rows.select(key, F.explode(F.filter(flags, lambda v: v.isNotNull())).alias("v"))
    return (failed.groupBy(key, "v.column_name", "v.rule")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keys held by more than one row, with the number of rows."""
    return (rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(key, F.lit(key).alias("column_name"), F.lit("duplicate_key").alias("rule"), "rows"))


def null_keys(rows: DataFrame, key: str) -> DataFrame:
    """One row counting rows whose key is NULL (nothing when there are none)."""
    return (rows.where(F.col(key).isNull())
            .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .select(key, F.lit(key).alias("column_name"), F.lit("null_key").alias("rule"), "rows"))


def bill_violations(conformed: DataFrame, curated: DataFrame) -> DataFrame:
    """Key and length violations of the bill table.

    Duplicate and NULL keys come from the conformed feed records (a bill in
    both feeds would break the key); lengths from the curated rows.
    """
    lengths = (row_violations(curated, "bill_no", too_long(BILL_LIMITS))
               .withColumn("rows", F.lit(1).cast("bigint")))
    return (duplicate_keys(conformed.where(F.col("bill_no").isNotNull()), "bill_no")
            .unionByName(null_keys(conformed, "bill_no"))
            .unionByName(lengths))


def member_violations(rows: DataFrame) -> DataFrame:
    """Duplicate keys, missing required names and over-long text of member rows."""
    checks = required(MEMBER_REQUIRED) + too_long(MEMBER_LIMITS)
    return duplicate_keys(rows, "politician_no").unionByName(
        row_violations(rows, "politician_no", checks))
