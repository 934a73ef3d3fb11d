"""Writing results: Parquet and CSV outputs, document stores, versioned snapshots.

A snapshot is a folder ``<root>/v=<version>`` written once.  Spark's file
committer drops a ``_SUCCESS`` marker only when every task has committed, so
readers take the newest version that has the marker and never see a
half-written table.  A new version never overwrites the one being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legiscope.session import run_id

SUCCESS_MARKER = "_SUCCESS"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless CSV result, white space in values kept; one file only when asked (it serialises the write)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").option("ignoreLeadingWhiteSpace", "false").option(
        "ignoreTrailingWhiteSpace", "false").csv(path)


def append_documents(df: DataFrame, path: str) -> None:
    """Append records to a document store (JSON lines); earlier records stay."""
    df.write.mode("append").json(path)


def write_documents(df: DataFrame, root: str) -> str:
    """Write a table as a new version of a document store (JSON lines) and return its path."""
    path = version_path(root, run_id())
    df.write.json(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a written folder carries the committer's success marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_partitions(spark: SparkSession, root: str, column: str) -> list[str]:
    """Values of the ``<column>=<value>`` folders under ``root``, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(n[len(column) + 1:] for n in names if n.startswith(f"{column}="))


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Version names under a snapshot root, ascending."""
    return list_partitions(spark, root, "v")


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def latest_complete(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot under ``root``, or None."""
    for version in reversed(list_versions(spark, root)):
        path = version_path(root, version)
        if is_complete(spark, path):
            return path
    return None


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all complete versions under ``root``, oldest first."""
    return [v for v in list_versions(spark, root) if is_complete(spark, version_path(root, v))]


def write_snapshot(df: DataFrame, root: str, version: str | None = None, stored_by: str | None = None) -> str:
    """Write ``df`` as a new snapshot version, with a folder per ``stored_by`` value, and return its path.

    Rewriting a version that exists but never completed is allowed (a crashed
    attempt); a complete version is never overwritten.
    """
    spark = df.sparkSession
    name = version or run_id()
    path = version_path(root, name)
    if is_complete(spark, path):
        raise FileExistsError(f"snapshot {path} is complete and is never rewritten")
    df.write.mode("overwrite").parquet(path, partitionBy=stored_by)
    return path


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    path = latest_complete(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
