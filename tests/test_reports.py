"""Reports, the log archive and label spellings against DuckDB and brute force."""

import tempfile

import pytest
from pyspark.sql import functions as F
from legiscope.plans import archive, spellings
from legiscope.plans.bills import BillPipeline
from legiscope.plans.members import curate_members
from legiscope.plans.navigation import ACCESS_LOG_REJECTS_SQL
from legiscope.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_archive_in_several_runs(spark, sf001):
    log = read_table(spark, sf001, "access_log")
    root = tempfile.mkdtemp(prefix="archive-")
    archive.archive_files(log.where(F.crc32("log_file") % 3 == 0), root)
    # A run that stopped before it named its files: its lines don't count.
    archive.write_snapshot(archive.archived_lines(spark, root), f"{root}/lines", "99999999", stored_by="log_date")
    for _ in range(2):
        assert_same(archive.archive_access_log(spark, sf001, root), duck(sf001, archive.ARCHIVE_ACCESS_LOG_SQL))
    assert_same(archive.archived_rejects(spark, root), duck(sf001, ACCESS_LOG_REJECTS_SQL))
