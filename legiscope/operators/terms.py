"""Per-member term-matrix files: ``word,n1,...,nk`` lines under a header line.

Line 1 of each file is its header; every line of that file equal to the
header (byte for byte) is dropped, wherever it repeats.  A line with any cell
that is not a plain decimal number is set aside as a reject instead of
stopping the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.functions import all_decimal, array_sum
from legiscope.sources.files import numbered_lines, scan_text

REJECT_BAD_CELL = "bad_cell"
REJECT_NO_HEADER = "no_header"
REJECT_WIDTH = "wrong_field_count"


def drop_headers(term_lines: DataFrame) -> DataFrame:
    """Lines that are not equal to their file's header line.

    An anti join on ``(file_name, line)`` against the header of each file:
    both sides are hash-partitioned on the pair, so a large file spreads
    over many tasks.
    """
    headers = term_lines.where(F.col("line_no") == 1).select("file_name", "line")
    return term_lines.join(headers, ["file_name", "line"], "left_anti")


def parse_term_lines(term_lines: DataFrame) -> DataFrame:
    """Non-header lines split into ``word`` and string ``cells`` with a validity flag."""
    fields = F.split(F.col("line"), ",", -1)
    body = drop_headers(term_lines)
    return body.select(
        "member_no", "file_name", "line_no", "line",
        F.get(fields, 0).alias("word"),
        F.slice(fields, 2, F.size(fields) - 1).alias("cells"),
    ).withColumn("valid", all_decimal("cells"))


def term_totals(parsed: DataFrame) -> DataFrame:
    """Sum of each valid line's cells (0 when it has none); repeated words stay apart."""
    return (parsed.where("valid")
            .select("member_no", "file_name", "line_no", "word", array_sum("cells").alias("total")))


def term_rejects(parsed: DataFrame) -> DataFrame:
    """Lines with a non-numeric cell."""
    return (parsed.where(~F.col("valid"))
            .select("member_no", "file_name", "line_no", "line", F.lit(REJECT_BAD_CELL).alias("reason")))


def ranked_word_totals(totals: DataFrame) -> DataFrame:
    """Per member, each word's total over all its lines and files, ranked."""
    per_word = totals.groupBy("member_no", "word").agg(F.sum("total").alias("total"))
    w = Window.partitionBy("member_no").orderBy(F.desc("total"), "word")
    return per_word.select("member_no", "word", "total", F.row_number().over(w).cast("int").alias("rnk"))


def read_term_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder of term-matrix files, with the columns of the landed table.

    A file belongs to the member whose number its name starts with.
    """
    lines = numbered_lines(scan_text(spark, folder, whole_file=True))
    member = F.regexp_extract("file_name", r"^([0-9]+)", 1).try_cast("bigint")
    return lines.select(member.alias("member_no"), "file_name", "line_no", "line")


def align_with_headers(term_lines: DataFrame) -> DataFrame:
    """Every line below a header with its file's bill numbers, its counts, and the ``reason`` if it can't be used.

    The header is one row per file.  Lines equal to it are dropped wherever
    they stand; counts and bill numbers pair up by position.
    """
    fields = lambda col: F.split(F.col(col), ",", -1)
    headers = term_lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    lines = term_lines.join(headers, "file_name", "left").where(~F.col("line").eqNullSafe(F.col("header")))
    counts = F.slice(fields("line"), 2, F.size(fields("line")) - 1)
    bills = F.slice(fields("header"), 2, F.size(fields("header")) - 1)
    rows = lines.select("member_no", "file_name", "line_no", "line", F.get(fields("line"), 0).alias("word"),
                        bills.alias("bills"), counts.alias("counts"))
    return rows.withColumn("reason", F.when(F.col("bills").isNull(), REJECT_NO_HEADER)
                           .when(F.size("bills") != F.size("counts"), REJECT_WIDTH)
                           .when(~all_decimal("counts"), REJECT_BAD_CELL))


def matrix_counts(aligned: DataFrame) -> DataFrame:
    """How often each word occurs in each bill: ``member_no``, ``bill_no``, ``word`` and ``cnt``, zeros left out.

    Zero cells, most of a matrix, are dropped before anything is shuffled.
    """
    cells = aligned.where(F.col("reason").isNull()).select(
        "member_no", "word", F.explode(F.arrays_zip("bills", "counts")).alias("cell"))
    cells = cells.select("member_no", F.col("cell.bills").alias("bill_no"), "word", F.col("cell.counts").cast("double").alias("cnt"))
    return cells.where("cnt <> 0").groupBy("member_no", "bill_no", "word").agg(F.sum("cnt").alias("cnt")).where("cnt <> 0")
