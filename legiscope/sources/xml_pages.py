"""Bill-detail pages: landed XML ``response`` documents, one row per page.

Parsing runs in the JVM with ``from_xml``: child tags match field names
case-insensitively, a repeated child keeps its last value, CDATA and
entities are resolved and surrounding white space is kept.  A page that is
not well-formed XML (for example a bare '&') parses to NULL and is rejected
as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.functions import blank_to_null, strip_space

# Fields read from each page; other tags are ignored.  A body that is not
# well-formed lands whole in the corrupt-record field.
CORRUPT = "_corrupt_record"
PAGE_SCHEMA = ("body struct<items struct<item array<struct<billno string, proposer string, "
               f"summary string>>>, totalcount string>, {CORRUPT} string")
PAGE_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                "columnNameOfCorruptRecord": CORRUPT}
BILL_DETAIL_PAGE_SIZE = 400
REJECT_MALFORMED = "malformed_xml"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``doc`` (the parsed page) and ``well_formed``.

    A page that is not well-formed XML keeps its text in the corrupt-record
    field and is never read for items or totals.
    """
    doc = F.from_xml("body", PAGE_SCHEMA, PAGE_OPTIONS)
    return (pages.withColumn("doc", doc)
            .withColumn("well_formed", F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull()))


def first_fetches(pages: DataFrame) -> DataFrame:
    """A page fetched more than once counts once: its lowest ``page_id``.

    Only the small key columns are aggregated; the bodies are then taken
    by a semi join on the kept ids.
    """
    kept = pages.groupBy("request_id", "page_no").agg(F.min("page_id").alias("page_id"))
    return pages.join(kept.select("page_id"), "page_id", "left_semi")


def page_items(parsed: DataFrame) -> DataFrame:
    """One row per ``item`` of every well-formed page, with its 1-based position."""
    items = parsed.where("well_formed").select(
        "request_id", "page_no", "page_id",
        F.posexplode_outer("doc.body.items.item").alias("pos", "item"))
    return items.where(F.col("item").isNotNull()).select(
        "request_id", F.col("page_no").cast("int").alias("page_no"),
        (F.col("pos") + 1).cast("int").alias("item_pos"), "page_id",
        blank_to_null("item.billno").alias("bill_no"),
        blank_to_null("item.proposer").alias("proposer"),
        blank_to_null("item.summary").alias("summary"))


def malformed_pages(parsed: DataFrame) -> DataFrame:
    """Pages whose body is not well-formed XML, with a reason."""
    return (parsed.where(~F.col("well_formed"))
            .select("page_id", "request_id", "page_no", F.lit(REJECT_MALFORMED).alias("reason")))


def page_totals(parsed: DataFrame) -> DataFrame:
    """The total count each well-formed page reports."""
    total = F.col("doc.body.totalcount")
    return (parsed.where("well_formed")
            .select("request_id", "page_no", "page_id",
                    strip_space(total).try_cast("bigint").alias("total_count")))


def page_coverage(pages: DataFrame, page_size: int = BILL_DETAIL_PAGE_SIZE) -> DataFrame:
    """Per request: pages the total calls for against pages landed.

    ``missing_pages`` is built from a ``sequence`` bounded by the request's
    own total, so its size follows that request, not the table.
    """
    totals = (page_totals(parse_pages(pages)).groupBy("request_id")
              .agg(F.max("total_count").alias("total_count")))
    landed = (pages.groupBy("request_id")
              .agg(F.count_distinct("page_no").cast("int").alias("landed_pages"),
                   (F.count(F.lit(1)) - F.count_distinct("page_no")).cast("int").alias("duplicate_fetches"),
                   F.collect_set("page_no").alias("landed")))
    expected = F.ceil(F.col("total_count") / F.lit(page_size)).cast("int")
    joined = landed.join(totals, "request_id", "left").withColumn("expected_pages", expected)
    missing = F.when(
        F.col("expected_pages") > 0,
        F.filter(F.sequence(F.lit(1), F.col("expected_pages")),
                 lambda p: ~F.array_contains(F.col("landed"), p))
    ).otherwise(F.array().cast("array<int>"))
    return joined.select("request_id", "total_count", F.lit(page_size).cast("int").alias("page_size"),
                         "expected_pages", "landed_pages", missing.alias("missing_pages"),
                         "duplicate_fetches")


def latest_summaries(items: DataFrame) -> DataFrame:
    """Per bill number, the summary of the item landed last (page_id, then item_pos)."""
    return (items.where(F.col("bill_no").isNotNull())
            .groupBy("bill_no")
            .agg(F.max_by(F.struct("summary"), F.struct("page_id", "item_pos")).alias("s"))
            .select("bill_no", "s.summary"))


__all__ = ["PAGE_SCHEMA", "parse_pages", "first_fetches", "page_items", "malformed_pages",
           "page_totals", "page_coverage", "latest_summaries"]
