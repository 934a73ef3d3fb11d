"""Reading text, CSV and document-store files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.sources.sinks import latest_complete


def scan_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Lines of text files as ``(file_name, line)``; with ``whole_file`` one row per file.

    The file name comes from the scan's metadata column, so a per-member
    file (``<member id>.csv``) keeps its member id without a join.
    """
    df = spark.read.text(path, wholetext=whole_file)
    return df.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def numbered_lines(files: DataFrame) -> DataFrame:
    """Whole files (``scan_text(..., whole_file=True)``) split into 1-based numbered lines."""
    lines = F.split(F.regexp_replace("line", r"\r?\n$", ""), r"\r?\n", -1)
    return files.select("file_name", F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def scan_csv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """CSV parts with a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", str(header).lower()).csv(path)


def scan_latest_documents(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """Records of the newest complete version of a document store, or None when there is none yet."""
    path = latest_complete(spark, root)
    return scan_documents(spark, path, schema) if path else None


def scan_documents(spark: SparkSession, path: str, schema: str, fields=None) -> DataFrame:
    """Records of a JSON-lines document store, optionally only some fields."""
    df = spark.read.schema(schema).json(path)
    return df.select(*fields) if fields else df
