"""Landed tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "member_info", "member_detail", "bill_docs", "bill_pages", "sponsor_hits",
    "access_log", "page_views", "term_lines", "pledge_sample", "stored_counts",
    "member_searches",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row parsing (regexes, XML, timestamps).
CPU_HEAVY = ("access_log", "page_views", "bill_pages", "term_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read one landed table.  Column pruning and filters reach the scan.

    A landing folder of many files already gives one scan task per file
    split.  When a CPU-heavy table arrives as fewer splits than the cluster
    has cores (a single large file, say), its rows are spread round-robin
    over all cores before parsing; with enough splits nothing is added.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread is None:
        spread = name in CPU_HEAVY
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df
