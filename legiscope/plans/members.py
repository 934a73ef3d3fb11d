"""Jobs that build and audit the member table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.functions import percent_encode
from legiscope.operators import members as ops
from legiscope.operators import quality
from legiscope.session import configure, job_dir, shared_dir
from legiscope.sources.sinks import (read_latest, write_documents, write_parquet,
                                    write_snapshot)
from legiscope.sources.tables import read_table

# Fixed part of the bills-by-sponsor search request (ordinal range of the
# 20th Assembly, search by name, member-led bills only).
SPONSOR_SEARCH_PARAMS = ("ord=A01&start_ord=20&end_ord=20&gbn=dae_num_name&mem_name_check=G01"
                         "&proposer_kind_cd=F01")
SPONSOR_SEARCH_PAGE_SIZE = 100

# DuckDB SQL stating the expected result (used by the tests) over member_info and member_detail.
MEMBERS_SQL = r"""
WITH mi AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deptcd ORDER BY ingest_seq DESC) AS rn
    FROM member_info) WHERE rn = 1),
md AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY deptcd, num ORDER BY ingest_seq DESC) AS rn
    FROM member_detail) WHERE rn = 1),
pairs AS (
  SELECT i.ingest_seq AS info_seq, d.ingest_seq AS detail_seq, i.deptcd, i.num
  FROM member_info i JOIN member_detail d ON i.deptcd = d.deptcd AND i.num = d.num),
members AS (
  SELECT i.deptcd::BIGINT AS politician_no, i.num::BIGINT AS politician_num,
         nullif(empnm, '') AS politician_kor_name, nullif(hjnm, '') AS politician_hj_name,
         nullif(engnm, '') AS politician_eng_name,
         CASE WHEN regexp_full_match(bthdate, '\d{8}') THEN try_strptime(bthdate, '%Y%m%d')::DATE END AS bth_date,
         nullif(polynm, '') AS poly_name, nullif(orignm, '') AS orig_name,
         nullif(shrtnm, '') AS shrt_name, nullif(reelegbnnm, '') AS reele_gbn_name,
         nullif(electionnum, '') AS election_name, nullif(assemtel, '') AS assem_tel,
         nullif(assemhomep, '') AS assem_homep, nullif(assememail, '') AS assem_email,
         nullif(hbbycd, '') AS hbby_cd, nullif(examcd, '') AS exam_cd,
         nullif(jpglink, '') AS politician_jpg_link
  FROM mi i JOIN md d ON i.deptcd = d.deptcd AND i.num = d.num),
hom AS (
  SELECT regexp_replace(empnm, '^\s+|\s+$', '', 'g') AS name,
         count(DISTINCT deptcd)::BIGINT AS members,
         list_sort(list(DISTINCT deptcd::BIGINT)) AS member_nos
  FROM member_info GROUP BY 1 HAVING count(DISTINCT deptcd) >= 2)
"""

CURATE_MEMBERS_SQL = MEMBERS_SQL + "SELECT * FROM members"

JOIN_MEMBER_DETAILS_SQL = MEMBERS_SQL + "SELECT * FROM pairs"

FIND_HOMONYMS_SQL = MEMBERS_SQL + "SELECT * FROM hom"

MEMBERS_NAMED_SQL = MEMBERS_SQL + r"""
SELECT deptcd::BIGINT AS politician_no, regexp_replace(empnm, '^\s+|\s+$', '', 'g') AS name, hjnm
FROM mi WHERE regexp_replace(empnm, '^\s+|\s+$', '', 'g') IN (SELECT name FROM hom)
"""

MEMBER_CONSTRAINT_VIOLATIONS_SQL = MEMBERS_SQL + r"""
, rows AS (
  SELECT i.deptcd::BIGINT AS politician_no,
         nullif(empnm, '') AS politician_kor_name, nullif(hjnm, '') AS politician_hj_name,
         nullif(engnm, '') AS politician_eng_name,
         nullif(polynm, '') AS poly_name, nullif(orignm, '') AS orig_name,
         nullif(shrtnm, '') AS shrt_name, nullif(reelegbnnm, '') AS reele_gbn_name,
         nullif(electionnum, '') AS election_name, nullif(assemtel, '') AS assem_tel,
         nullif(assemhomep, '') AS assem_homep, nullif(assememail, '') AS assem_email,
         nullif(hbbycd, '') AS hbby_cd, nullif(examcd, '') AS exam_cd,
         nullif(jpglink, '') AS politician_jpg_link
  FROM member_info i JOIN member_detail d ON i.deptcd = d.deptcd AND i.num = d.num),
checks AS (
  UNPIVOT rows ON COLUMNS(* EXCLUDE (politician_no)) INTO NAME column_name VALUE v),
lens AS (
  SELECT politician_no, column_name, 'too_long' AS rule, count(*)::BIGINT AS rows FROM checks
  WHERE strlen(v) > CASE column_name WHEN 'shrt_name' THEN 500
                                   WHEN 'politician_jpg_link' THEN 1000 ELSE 100 END
  GROUP BY 1, 2),
nulls AS (
  SELECT politician_no, column_name, 'null_required' AS rule, count(*)::BIGINT AS rows FROM (
    SELECT politician_no, 'politician_kor_name' AS column_name FROM rows WHERE politician_kor_name IS NULL
    UNION ALL SELECT politician_no, 'politician_hj_name' FROM rows WHERE politician_hj_name IS NULL
    UNION ALL SELECT politician_no, 'politician_eng_name' FROM rows WHERE politician_eng_name IS NULL)
  GROUP BY 1, 2),
dups AS (
  SELECT politician_no, 'politician_no' AS column_name, 'duplicate_key' AS rule, count(*)::BIGINT AS rows
  FROM rows GROUP BY 1 HAVING count(*) > 1)
SELECT * FROM dups UNION ALL SELECT * FROM nulls UNION ALL SELECT * FROM lens
"""

SPONSOR_SEARCH_REQUESTS_SQL = MEMBERS_SQL + r"""
SELECT deptcd::BIGINT AS politician_no, regexp_replace(empnm, '^\s+|\s+$', '', 'g') AS mem_name,
       hjnm AS hj_nm,
       'ord=A01&start_ord=20&end_ord=20&gbn=dae_num_name&mem_name_check=G01&proposer_kind_cd=F01&mem_name='
         || url_encode(regexp_replace(empnm, '^\s+|\s+$', '', 'g')) || '&hj_nm=' || url_encode(hjnm) AS query,
       100 AS page_size
FROM mi
"""

NORMALIZE_MEMBER_HANJA_SQL = """
SELECT ingest_seq, deptcd, hjnm, nfc_normalize(hjnm) AS hjnm_nfc FROM member_info
WHERE hjnm <> nfc_normalize(hjnm)
"""


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, tables_dir, "member_info"), read_table(spark, tables_dir, "member_detail")


def curate_members(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                   document_store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Build the typed member table and write it to both sinks.

    Writes a new snapshot of the member table, writes the same rows as a new
    version of the member document store and writes the constraint report; returns the
    rows read back from the snapshot.
    """
    info, detail = _tables(spark, tables_dir)
    root = shared_dir(spark) + "/legiscope"
    snapshot = write_snapshot(ops.curate_members(info, detail), table_root or f"{root}/tables/member")
    members = spark.read.parquet(snapshot)
    write_documents(members, document_store or f"{root}/documents/member")
    out = out_dir or job_dir(spark, "curate_members")
    write_parquet(quality.member_violations(ops.member_pairs_as_rows(info, detail)), f"{out}/violations")
    return members


def join_member_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every list/detail record pair sharing both member keys."""
    info, detail = _tables(spark, tables_dir)
    return ops.join_member_details(info, detail)


def member_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys, missing names and over-long text in the rows a load would insert."""
    info, detail = _tables(spark, tables_dir)
    return quality.member_violations(ops.member_pairs_as_rows(info, detail))


def find_homonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names held by more than one member."""
    info, _ = _tables(spark, tables_dir)
    return ops.homonyms(info)


def members_named(spark: SparkSession, tables_dir: str, names=None, exclude: bool = False) -> DataFrame:
    """Members with (or without) the given names; by default the homonym names."""
    info, _ = _tables(spark, tables_dir)
    chosen = names if names is not None else ops.homonyms(info).select("name")
    return ops.members_named(info, chosen, exclude)


def append_manual_members(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """The curated member table plus hand-entered rows, as given."""
    info, detail = _tables(spark, tables_dir)
    return ops.append_rows(ops.curate_members(info, detail), rows)


def normalize_member_hanja(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """List records whose Hanja name is not NFC, with the NFC form.

    Also writes a corrected snapshot of the member list with those names
    replaced.
    """
    info, _ = _tables(spark, tables_dir)
    root = table_root or f"{shared_dir(spark)}/legiscope/tables/member_info_nfc"
    write_snapshot(ops.normalise_hanja(info), root)
    return ops.hanja_to_normalise(info)


def sponsor_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bills-by-sponsor search request of every member, names percent-encoded."""
    info, _ = _tables(spark, tables_dir)
    current = ops.latest_info(info).select(
        F.col("deptcd").cast("bigint").alias("politician_no"),
        ops.member_name().alias("mem_name"), F.col("hjnm").alias("hj_nm"))
    query = F.concat(F.lit(SPONSOR_SEARCH_PARAMS + "&mem_name="), percent_encode("mem_name"),
                     F.lit("&hj_nm="), percent_encode("hj_nm"))
    return current.select("politician_no", "mem_name", "hj_nm", query.alias("query"),
                          F.lit(SPONSOR_SEARCH_PAGE_SIZE).cast("int").alias("page_size"))


def upsert_members(spark: SparkSession, store_root: str, member_info: DataFrame,
                   member_detail: DataFrame) -> DataFrame:
    """Merge newly landed list and detail records into the stored member table.

    New records are appended to the raw stores under ``store_root``
    (append-only); the member table is rebuilt from all landed records, so
    the newest list record and the newest detail win whatever the split
    between runs.  Members of the previous snapshot that the rebuild lacks
    stay.  The member list is small (one row per member), so the rebuild is
    cheap at any log volume.  Writes a new table version and returns it.
    """
    configure(spark)
    root = store_root.rstrip("/")
    previous = read_latest(spark, f"{root}/tables/member", ops.MEMBER_SCHEMA)
    member_info.write.mode("append").parquet(f"{root}/raw/member_info")
    member_detail.write.mode("append").parquet(f"{root}/raw/member_detail")
    rebuilt = ops.curate_members(spark.read.parquet(f"{root}/raw/member_info").dropDuplicates(["ingest_seq"]),
                                 spark.read.parquet(f"{root}/raw/member_detail").dropDuplicates(["ingest_seq"]))
    if previous is not None:
        rebuilt = rebuilt.unionByName(previous.join(rebuilt.select("politician_no"), "politician_no", "left_anti"))
    return spark.read.parquet(write_snapshot(rebuilt, f"{root}/tables/member"))
