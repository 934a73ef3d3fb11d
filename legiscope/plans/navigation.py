"""Jobs over the access log: related members, transition totals, rankings.

Every job takes a session and the folder holding the landed tables and
returns a DataFrame.  Jobs that must leave results behind (CSV of all pair
counts, reject reports) write them under a fresh run folder inside the
shared checkpoint folder and return frames read back from what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.operators import navigation as nav
from legiscope.session import configure, ensure_checkpoint_dir, job_dir
from legiscope.sources.sinks import write_csv, write_parquet
from legiscope.sources.tables import read_table

# DuckDB SQL stating the expected result (used by the tests).  PARSED_LOG_SQL is the common prefix: access_log lines
# split, cleaned and validated; the queries below append to it.
PARSED_LOG_SQL = r"""
WITH split AS (
  SELECT log_file, line, string_split(replace(line, '"', ''), '|') AS f FROM access_log),
fields AS (
  SELECT log_file, line, len(f) AS n,
         regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS t_raw,
         regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS u,
         regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS s,
         regexp_replace(f[4], '^\s+|\s+$', '', 'g') AS pair
  FROM split),
parsed AS (
  SELECT log_file, line, try_strptime(t_raw, '%Y-%m-%d %H:%M:%S') AS access_time,
         nullif(u, '') AS user_id, nullif(s, '') AS session_id,
         substr(pair, 1, strpos(pair, '/') - 1) AS src,
         substr(pair, strpos(pair, '/') + 1) AS dst,
         CASE WHEN n < 4 THEN 'too_few_fields'
              WHEN try_strptime(t_raw, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN strpos(pair, '/') <= 1 OR strpos(pair, '/') = length(pair) THEN 'bad_pair'
         END AS reject_reason
  FROM fields),
valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL),
counts AS (SELECT src, dst, count(*)::BIGINT AS cnt FROM valid GROUP BY src, dst)
"""

PARSE_ACCESS_LOG_SQL = PARSED_LOG_SQL + """
SELECT log_file, access_time, user_id, session_id, src, dst FROM valid
"""

ACCESS_LOG_REJECTS_SQL = PARSED_LOG_SQL + """
SELECT log_file, line, reject_reason FROM parsed WHERE reject_reason IS NOT NULL
"""

TRANSITION_COUNTS_SQL = PARSED_LOG_SQL + """
SELECT src, dst, cnt FROM counts
"""

TOP_TRANSITIONS_SQL = PARSED_LOG_SQL + """
SELECT src, dst, cnt, row_number() OVER (ORDER BY cnt DESC, src, dst)::INT AS rnk
FROM counts ORDER BY cnt DESC, src, dst LIMIT 5
"""

RELATED_MEMBERS_BATCH_SQL = PARSED_LOG_SQL + """
SELECT src, dst, cnt, rnk::INT AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst) AS rnk FROM counts)
WHERE rnk <= 5
"""

TOP_NEXT_FOR_MEMBER_SQL = PARSED_LOG_SQL + """
, busiest AS (SELECT src FROM valid GROUP BY src ORDER BY count(*) DESC, src LIMIT 1)
SELECT src, dst, cnt, rnk::INT AS rnk FROM (
  SELECT *, row_number() OVER (ORDER BY cnt DESC, dst) AS rnk
  FROM counts WHERE src IN (SELECT src FROM busiest))
WHERE rnk <= 5
"""

LATE_LOG_LINES_SQL = PARSED_LOG_SQL + """
, hours AS (
  SELECT log_file, access_time,
         strptime(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2}-\\d{2})\\.log$', 1),
                  '%Y-%m-%d-%H') AS hour_start
  FROM valid)
SELECT log_file, count(*)::BIGINT AS late_lines,
       max(floor(epoch_us(hour_start - access_time) / 1000000))::BIGINT AS max_late_s
FROM hours WHERE access_time < hour_start - INTERVAL 1 HOUR
GROUP BY log_file
"""

STORED_COUNTS_SQL = r"""
WITH s AS (
  SELECT name, count, regexp_replace(count, '^\s+|\s+$', '', 'g') AS c FROM stored_counts),
stored AS (
  SELECT substr(name, 1, strpos(name, '/') - 1) AS src, substr(name, strpos(name, '/') + 1) AS dst,
         sum(CAST(regexp_extract(c, '^(-?[0-9]+)', 1) AS BIGINT))::BIGINT AS cnt
  FROM s
  WHERE strpos(name, '/') > 1 AND strpos(name, '/') < length(name)
    AND regexp_full_match(c, '-?[0-9]+(\.0+)?')
  GROUP BY 1, 2)
"""

RELATED_MEMBERS_NORMALIZED_SQL = PARSED_LOG_SQL + """
, folded AS (SELECT nfc_normalize(src) AS src, nfc_normalize(dst) AS dst, count(*)::BIGINT AS cnt
             FROM valid GROUP BY 1, 2)
SELECT src, dst, cnt, rnk::INT AS rnk FROM (
  SELECT *, row_number() OVER (PARTITION BY src ORDER BY cnt DESC, dst) AS rnk FROM folded)
WHERE rnk <= 5
"""

IMPORT_STORED_COUNTS_SQL = STORED_COUNTS_SQL + """
SELECT src, dst, cnt FROM stored
"""

MERGE_TRANSITION_COUNTS_SQL = STORED_COUNTS_SQL + "," + PARSED_LOG_SQL.strip()[len("WITH"):] + """
SELECT coalesce(s.src, c.src) AS src, coalesce(s.dst, c.dst) AS dst,
       (coalesce(s.cnt, 0) + coalesce(c.cnt, 0))::BIGINT AS cnt
FROM stored s FULL OUTER JOIN counts c ON s.src = c.src AND s.dst = c.dst
"""

MERGE_TRANSITION_COUNTS_EXISTING_SQL = STORED_COUNTS_SQL + "," + PARSED_LOG_SQL.strip()[len("WITH"):] + """
SELECT s.src, s.dst, (s.cnt + coalesce(c.cnt, 0))::BIGINT AS cnt
FROM stored s LEFT JOIN counts c ON s.src = c.src AND s.dst = c.dst
"""


def _parsed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return nav.parse_access_log(read_table(spark, tables_dir, "access_log"))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nav.transition_counts(nav.valid_transitions(_parsed_log(spark, tables_dir)))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid access-log lines as typed transition records."""
    return nav.valid_transitions(_parsed_log(spark, tables_dir))


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines that cannot be parsed, with the first failing check."""
    return nav.rejected_lines(_parsed_log(spark, tables_dir))


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transitions counted per ordered member pair."""
    return _counts(spark, tables_dir)


def top_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent transitions overall, counted numerically."""
    return nav.top_pairs(_counts(spark, tables_dir), 5)


def top_next_for_member(spark: SparkSession, tables_dir: str, member: str | None = None) -> DataFrame:
    """The five members most often viewed right after ``member``.

    Without ``member`` the busiest source member of the log is used,
    chosen by Spark and joined in, never collected.
    """
    valid = nav.valid_transitions(_parsed_log(spark, tables_dir))
    chosen = member if member is not None else nav.busiest_source(valid)
    return nav.top_next_for(nav.transition_counts(valid), chosen, 5)


def related_members_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each member's five most frequent next members, from raw log lines.

    Writes every pair count, also as a headerless CSV result, and the rejected
    lines with their reason, then ranks from the written counts.  The log
    is scanned once: one aggregate holds both the pair counts and the
    distinct rejected lines, and is kept only for the two writes.
    """
    out = out_dir or job_dir(spark, "related_members_batch")
    combined = nav.counts_and_rejects(_parsed_log(spark, tables_dir)).persist()
    try:
        write_parquet(nav.rejects_of(combined), f"{out}/rejects")
        write_parquet(nav.counts_of(combined), f"{out}/counts")
    finally:
        combined.unpersist()
    counts = spark.read.parquet(f"{out}/counts")
    write_csv(counts, f"{out}/pair_counts")
    return nav.top_next(counts, 5)


def related_members_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's five most frequent next members, labels folded to NFC.

    The same member written with a compatibility ideograph and with its
    canonical character counts as one member on both sides of a pair.
    """
    folded = nav.fold_labels(_counts(spark, tables_dir))
    return nav.top_next(folded.groupBy("src", "dst").agg(F.sum("cnt").alias("cnt")), 5)


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file, valid lines timed more than an hour before the file's hour."""
    valid = nav.valid_transitions(_parsed_log(spark, tables_dir))
    hour_text = F.regexp_extract("log_file", r"(\d{4}-\d{2}-\d{2}-\d{2})\.log$", 1)
    hour_start = F.try_to_timestamp(hour_text, F.lit("yyyy-MM-dd-HH"))
    late_s = F.floor((F.unix_micros(hour_start) - F.unix_micros("access_time")) / 1_000_000)
    return (valid.select("log_file", "access_time", hour_start.alias("hour_start"))
            .where(F.unix_micros("access_time") < F.unix_micros("hour_start") - 3_600_000_000)
            .groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("late_lines"),
                 F.max(late_s.cast("bigint")).alias("max_late_s")))


def import_stored_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored totals as BIGINT counts per pair; invalid rows are written aside."""
    configure(spark)
    parsed = nav.parse_stored_counts(read_table(spark, tables_dir, "stored_counts"))
    out = out_dir or job_dir(spark, "import_stored_counts")
    write_parquet(nav.stored_rejects(parsed), f"{out}/rejects")
    return nav.stored_totals(parsed)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return nav.stored_totals(nav.parse_stored_counts(read_table(spark, tables_dir, "stored_counts")))


def merge_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals plus the counts of the whole log, new pairs admitted."""
    return nav.merge_counts(_stored(spark, tables_dir), _counts(spark, tables_dir), admit_new=True)


def merge_transition_counts_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals plus new counts for stored pairs only; unseen pairs are lost."""
    return nav.merge_counts(_stored(spark, tables_dir), _counts(spark, tables_dir), admit_new=False)


def member_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of members over the transition graph (damping 0.85)."""
    ensure_checkpoint_dir(spark)
    return nav.pagerank(_counts(spark, tables_dir), tol=1e-6)
