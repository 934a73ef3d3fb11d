"""Members: the member list and detail feeds, names, homonyms and Hanja forms.

A member's key is ``deptcd`` (``politician_no`` as BIGINT).  The list feed
may land a member several times; the record with the highest ``ingest_seq``
is current.  Names are compared byte for byte after trimming white space.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legiscope.functions import BIRTH_DATE_FORMAT, blank_to_null, parse_date, strip_space

MEMBER_COLUMNS = [
    "politician_no", "politician_num", "politician_kor_name", "politician_hj_name",
    "politician_eng_name", "bth_date", "poly_name", "orig_name", "shrt_name", "reele_gbn_name",
    "election_name", "assem_tel", "assem_homep", "assem_email", "hbby_cd", "exam_cd",
    "politician_jpg_link",
]
MEMBER_SCHEMA = (
    "politician_no bigint, politician_num bigint, politician_kor_name string, "
    "politician_hj_name string, politician_eng_name string, bth_date date, poly_name string, "
    "orig_name string, shrt_name string, reele_gbn_name string, election_name string, "
    "assem_tel string, assem_homep string, assem_email string, hbby_cd string, exam_cd string, "
    "politician_jpg_link string")

# Raw field of the member list feed for each member column.
INFO_FIELDS = {
    "politician_kor_name": "empnm", "politician_hj_name": "hjnm", "politician_eng_name": "engnm",
    "reele_gbn_name": "reelegbnnm", "politician_jpg_link": "jpglink",
}
# Raw field of the member detail feed for each member column.
DETAIL_FIELDS = {
    "poly_name": "polynm", "orig_name": "orignm", "shrt_name": "shrtnm",
    "election_name": "electionnum", "assem_tel": "assemtel", "assem_homep": "assemhomep",
    "assem_email": "assememail", "hbby_cd": "hbbycd", "exam_cd": "examcd",
}


def member_name(col: str = "empnm") -> Column:
    """A member's name for matching: ``empnm`` with surrounding white space removed."""
    return strip_space(F.col(col))


def latest_info(member_info: DataFrame) -> DataFrame:
    """The current list record of every member (highest ``ingest_seq`` per deptcd)."""
    cols = [c for c in member_info.columns if c != "deptcd"]
    return (member_info.groupBy("deptcd")
            .agg(F.max_by(F.struct(*cols), "ingest_seq").alias("r"))
            .select("deptcd", *[F.col(f"r.{c}").alias(c) for c in cols]))


def latest_detail(member_detail: DataFrame) -> DataFrame:
    """The latest detail record per ``(deptcd, num)``."""
    cols = [c for c in member_detail.columns if c not in ("deptcd", "num")]
    return (member_detail.groupBy("deptcd", "num")
            .agg(F.max_by(F.struct(*cols), "ingest_seq").alias("r"))
            .select("deptcd", "num", *[F.col(f"r.{c}").alias(c) for c in cols]))


def join_member_details(member_info: DataFrame, member_detail: DataFrame) -> DataFrame:
    """Every pair of a list record and a detail record with equal deptcd and num."""
    i = member_info.select(F.col("ingest_seq").alias("info_seq"), "deptcd", "num")
    d = member_detail.select(F.col("ingest_seq").alias("detail_seq"), "deptcd", "num")
    return i.join(d, ["deptcd", "num"]).select("info_seq", "detail_seq", "deptcd", "num")


def to_member_columns(info_detail: DataFrame) -> DataFrame:
    """Map joined list and detail fields to the member columns ('' is NULL)."""
    cols = [F.col("deptcd").cast("bigint").alias("politician_no"),
            F.col("num").cast("bigint").alias("politician_num")]
    for name in MEMBER_COLUMNS[2:]:
        if name == "bth_date":
            cols.append(parse_date(blank_to_null("bthdate"), BIRTH_DATE_FORMAT).alias(name))
        elif name in INFO_FIELDS:
            cols.append(blank_to_null(INFO_FIELDS[name]).alias(name))
        else:
            cols.append(blank_to_null(DETAIL_FIELDS[name]).alias(name))
    return info_detail.select(*cols)


def curate_members(member_info: DataFrame, member_detail: DataFrame) -> DataFrame:
    """One row per member: current list record joined to its latest detail.

    A member without a matching detail is left out.
    """
    info = latest_info(member_info).drop("ingest_seq")
    detail = latest_detail(member_detail).drop("ingest_seq")
    return to_member_columns(info.join(detail, ["deptcd", "num"]))


def member_pairs_as_rows(member_info: DataFrame, member_detail: DataFrame) -> DataFrame:
    """Every list/detail pair mapped to member columns: the rows a load would insert."""
    i = member_info.drop("ingest_seq")
    d = member_detail.drop("ingest_seq")
    return to_member_columns(i.join(d, ["deptcd", "num"]))


def homonyms(member_info: DataFrame) -> DataFrame:
    """Names (trimmed) held by two or more members, with their numbers ascending."""
    return (member_info.select(member_name().alias("name"), F.col("deptcd").cast("bigint").alias("no"))
            .groupBy("name")
            .agg(F.count_distinct("no").alias("members"),
                 F.array_sort(F.collect_set("no")).alias("member_nos"))
            .where(F.col("members") >= 2))


def members_named(member_info: DataFrame, names, exclude: bool = False) -> DataFrame:
    """Current members whose trimmed name is (or with ``exclude`` is not) listed.

    ``names`` is a list of names or a frame with a ``name`` column.
    """
    members = latest_info(member_info).select(
        F.col("deptcd").cast("bigint").alias("politician_no"),
        member_name().alias("name"), "hjnm")
    if isinstance(names, DataFrame):
        return members.join(names.select("name").distinct(), "name",
                            "left_anti" if exclude else "left_semi").select("politician_no", "name", "hjnm")
    match = F.col("name").isin(list(names))
    return members.where(~match if exclude else match)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Add rows to a table as given; nothing is deduplicated or touched."""
    return table.unionByName(rows.select(*table.columns))


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form (for example U+F9C7 becomes U+5289)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def hanja_to_normalise(member_info: DataFrame) -> DataFrame:
    """List records whose Hanja name is not in NFC, with the NFC form.

    Names repeat across records, so only distinct names go through the
    vectorised UDF; the result is joined back on the name.
    """
    names = member_info.select("hjnm").where(F.col("hjnm").isNotNull()).distinct()
    forms = names.select("hjnm", nfc("hjnm").alias("hjnm_nfc")).where(F.col("hjnm") != F.col("hjnm_nfc"))
    return member_info.join(forms, "hjnm").select("ingest_seq", "deptcd", "hjnm", "hjnm_nfc")


def normalise_hanja(member_info: DataFrame) -> DataFrame:
    """The list records with ``hjnm`` replaced by its NFC form where it differs."""
    forms = hanja_to_normalise(member_info).select("ingest_seq", "hjnm_nfc")
    return (member_info.join(forms, "ingest_seq", "left")
            .withColumn("hjnm", F.coalesce("hjnm_nfc", "hjnm")).select(*member_info.columns))
