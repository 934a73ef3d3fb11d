"""Small helpers shared by the jobs of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.session import job_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage with files every executor can read, so a lost executor
    never causes the steps before to run again.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """``df`` written once with a row number, and that column's name.

    Row numbers tell rows apart whose keys are missing or repeated; writing
    them down keeps them the same each time the rows are read.
    """
    row = free_name(df, "row_number")
    return written(df.withColumn(row, F.monotonically_increasing_id()), job), row
