"""A typed archive of the access log, stored by the day of the event.

Raw log text is parsed once; later jobs read only the days they need.  A run
writes three things under one version name: the typed lines by ``log_date``,
the rejected lines, and last the names of the log files it took up.  Only runs
with complete file names count, so a run that stopped half way leaves nothing
behind that is read, and the next run takes up its files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.functions import utc_day
from legiscope.operators import navigation as nav
from legiscope.plans.navigation import PARSED_LOG_SQL
from legiscope.session import configure, job_dir, run_id
from legiscope.sources.sinks import complete_versions, version_path, write_snapshot
from legiscope.sources.tables import read_table

ARCHIVE_SCHEMA = ("log_file string, access_time timestamp, user_id string, session_id string, src string, "
                  "dst string, log_date date")
REJECT_SCHEMA = "log_file string, line string, reject_reason string"

# DuckDB SQL stating the expected result (used by the tests).
ARCHIVE_ACCESS_LOG_SQL = PARSED_LOG_SQL + r"""
SELECT access_time::DATE AS log_date, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE try_cast(regexp_extract(log_file, '\d{4}-\d{2}-\d{2}') AS DATE) > access_time::DATE)::BIGINT
         AS late_lines,
       count(DISTINCT user_id)::BIGINT AS visitors
FROM valid GROUP BY 1
"""


def _read(spark: SparkSession, archive: str, part: str, schema: str) -> DataFrame:
    """One part of all complete runs."""
    runs = [version_path(f"{archive}/{part}", v) for v in complete_versions(spark, f"{archive}/files")]
    if not runs:
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).option("basePath", f"{archive}/{part}").parquet(*runs)
    return found.drop("v")


def archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived line; a filter on ``log_date`` reads only those days."""
    return _read(spark, archive, "lines", ARCHIVE_SCHEMA)


def archived_rejects(spark: SparkSession, archive: str) -> DataFrame:
    """The lines of archived files that could not be parsed, with the reason."""
    return _read(spark, archive, "rejects", REJECT_SCHEMA)


def archive_files(access_log: DataFrame, archive: str) -> None:
    """Archive the log files that no earlier run has; nothing is written when there are none.

    One run at a time may work on an archive.
    """
    spark = access_log.sparkSession
    new = access_log.join(_read(spark, archive, "files", "log_file string"), "log_file", "left_anti")
    if new.isEmpty():
        return
    run = run_id()
    parsed = nav.parse_access_log(new)
    write_snapshot(nav.valid_transitions(parsed).withColumn("log_date", utc_day("access_time")),
                   f"{archive}/lines", run, stored_by="log_date")
    write_snapshot(nav.rejected_lines(parsed), f"{archive}/rejects", run)
    write_snapshot(new.select("log_file").distinct(), f"{archive}/files", run)


def archive_access_log(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive the landed log files and report, per day, its lines, late lines and visitors.

    A line is late when its file is named for a later day.  Name the archive
    to keep it between runs.
    """
    root = archive or job_dir(configure(spark), "access_archive")
    archive_files(read_table(spark, tables_dir, "access_log"), root)
    file_date = F.try_to_timestamp(F.regexp_extract("log_file", r"\d{4}-\d{2}-\d{2}", 0), F.lit("yyyy-MM-dd")).cast("date")
    return archived_lines(spark, root).groupBy("log_date").agg(
        F.count("*").alias("lines"), F.count_if(file_date > F.col("log_date")).alias("late_lines"),
        F.count_distinct("user_id").alias("visitors"))
