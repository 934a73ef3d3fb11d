"""Paged public-data API feeds: request manifests, fetching and replay.

A paged request reports its total item count; :func:`page_manifest` expands
every request into one row per page, so the pages of all requests spread
over the cluster.  :func:`fetch_pages` calls the API from executors with
``mapInPandas`` (``repartition(n)`` caps how many requests run at once);
:func:`replay_pages` serves the same manifest from an archive of recorded
responses with a join, which is how earlier landings are re-read without
the network.  Landed pages are append-only.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.parse
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Operation and page size of each feed of the assembly's public-data API.
FEEDS = {
    "bill_detail": ("getBillInfoList", 400),
    "processed_bills": ("getJsictionComiteProcessList", 100),
    "pending_bills": ("getRecentMoorList", 100),
    "members": ("getMemberCurrStateList", 300),
    "member_detail": ("getMemberDetailInfoList", None),
    "bills_by_sponsor": ("getBillInfoList", 100),
}

PAGE_SCHEMA = ("request_id string, page_no int, query string, fetched_at timestamp, status int, "
               "body string")


def page_manifest(requests: DataFrame, page_size: int) -> DataFrame:
    """One row per page of every request with a positive ``total``.

    ``requests`` has ``request_id``, ``query`` (parameters without paging)
    and ``total``.  Pages are ``1..ceil(total / page_size)``; the query of
    each page carries ``pageNo`` and ``numOfRows``.
    """
    pages = F.sequence(F.lit(1), F.ceil(F.col("total") / F.lit(page_size)).cast("int"))
    return (requests.where(F.col("total") > 0)
            .select("request_id", "query", F.explode(pages).alias("page_no"))
            .select("request_id", F.col("page_no").cast("int").alias("page_no"),
                    F.concat_ws("&", "query", F.concat(F.lit("pageNo="), F.col("page_no")),
                                F.lit(f"numOfRows={page_size}")).alias("query")))


class HttpTransport:
    """GET requests against the API with a service key, timeout and retries."""

    def __init__(self, base_url: str, service_key: str | None = None, timeout: float = 30.0,
                 retries: int = 3, backoff: float = 2.0):
        self.base_url = base_url.rstrip("/")
        self.service_key = service_key
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def url(self, operation: str, query: str) -> str:
        key = f"serviceKey={urllib.parse.quote(self.service_key, safe='')}&" if self.service_key else ""
        return f"{self.base_url}/{operation}?{key}{query}"

    def get(self, operation: str, query: str) -> tuple[int, str | None]:
        last_error = None
        for attempt in range(self.retries):
            try:
                with urllib.request.urlopen(self.url(operation, query), timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8")
            except OSError as err:
                last_error = err
                time.sleep(self.backoff * (attempt + 1))
        return -1, str(last_error)


def fetch_pages(manifest: DataFrame, transport: HttpTransport, operation: str,
                parallelism: int = 8) -> DataFrame:
    """Fetch every manifest page from the API on the executors.

    A task retry repeats its requests, so land the result before parsing.
    """
    def run(frames):
        for pdf in frames:
            out = []
            for request_id, page_no, query in zip(pdf["request_id"], pdf["page_no"], pdf["query"]):
                status, body = transport.get(operation, query)
                out.append((request_id, int(page_no), query, dt.datetime.now(dt.timezone.utc), status, body))
            yield pd.DataFrame(out, columns=["request_id", "page_no", "query", "fetched_at", "status", "body"])

    return manifest.repartition(parallelism).mapInPandas(run, PAGE_SCHEMA)


def replay_pages(manifest: DataFrame, archive: DataFrame) -> DataFrame:
    """Serve manifest pages from recorded responses (the first good response to each page).

    ``archive`` has ``request_id``, ``page_no``, ``page_id``, ``fetched_at``
    and ``body``.  A page missing from the archive comes back with status 404
    and no body, so gaps stay visible.  A response is good when it states a
    total; an error response is served only where no good one was recorded.
    """
    first = (response_total(archive).groupBy("request_id", "page_no")
             .agg(F.min_by(F.struct("fetched_at", "body"), F.struct(F.col("total").isNull(), "page_id")).alias("r")))
    joined = manifest.join(first, ["request_id", "page_no"], "left")
    return joined.select("request_id", "page_no", "query", F.col("r.fetched_at").alias("fetched_at"),
                         F.when(F.col("r").isNull(), F.lit(404)).otherwise(F.lit(200)).alias("status"),
                         F.col("r.body").alias("body"))


def xml_items(bodies: DataFrame, item_schema: str, body_col: str = "body") -> DataFrame:
    """One row per ``item`` of each well-formed response body, fields as given."""
    schema = f"body struct<items struct<item array<struct<{item_schema}>>>>, _corrupt_record string"
    parsed = bodies.withColumn("_doc", F.from_xml(body_col, schema,
                                                  {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false",
                                                   "columnNameOfCorruptRecord": "_corrupt_record"}))
    keep = [c for c in bodies.columns if c != body_col]
    return (parsed.where(F.col("_doc").isNotNull() & F.col("_doc._corrupt_record").isNull())
            .select(*keep, F.posexplode("_doc.body.items.item").alias("item_pos", "item")))


def response_total(bodies: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``total``: the ``totalCount`` a response reports (NULL when malformed)."""
    schema = "body struct<totalcount string>, _corrupt_record string"
    doc = F.from_xml(body_col, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    total = F.trim(doc["body"]["totalcount"]).try_cast("bigint")
    return bodies.withColumn("total", F.when(doc["_corrupt_record"].isNull(), total))


class RecordedFilesTransport:
    """Responses recorded earlier as files: ``<folder>/<operation>/page-<pageNo>.xml``.

    Re-reads a landed raw archive through the same code path as the live
    API; a page without a file answers 404.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def get(self, operation: str, query: str) -> tuple[int, str | None]:
        params = dict(urllib.parse.parse_qsl(query))
        path = f"{self.folder}/{operation}/page-{params.get('pageNo', '1')}.xml"
        try:
            with open(path, encoding="utf-8") as f:
                return 200, f.read()
        except FileNotFoundError:
            return 404, None


def _transport_from_options(options: dict):
    if options.get("recorded_folder"):
        return RecordedFilesTransport(options["recorded_folder"])
    return HttpTransport(options["base_url"], options.get("service_key"),
                         float(options.get("timeout", "30")), int(options.get("retries", "3")))


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class PageRange(InputPartition):
        def __init__(self, first: int, last: int):
            self.first = first
            self.last = last

    class FeedReader(DataSourceReader):
        def __init__(self, options: dict, schema):
            self.options = options
            self.schema = schema

        def partitions(self):
            pages = int(self.options["pages"])
            per_task = int(self.options.get("pages_per_partition", "10"))
            return [PageRange(p, min(pages, p + per_task - 1)) for p in range(1, pages + 1, per_task)]

        def read(self, partition):
            transport = _transport_from_options(self.options)
            size = self.options.get("page_size", "100")
            for page in range(partition.first, partition.last + 1):
                query = f"{self.options.get('query', '')}&pageNo={page}&numOfRows={size}".lstrip("&")
                status, body = transport.get(self.options["operation"], query)
                yield (self.options.get("request_id", self.options["operation"]), page, query,
                       dt.datetime.now(dt.timezone.utc), status, body)

    class FeedDataSource(DataSource):
        """``spark.read.format("legiscope_feed")``: every page of one paged request.

        Options: ``base_url``, ``operation``, ``query``, ``pages``,
        ``page_size``, optional ``service_key``, ``request_id``,
        ``pages_per_partition``; ``recorded_folder`` replays responses
        recorded as files instead of calling ``base_url``.  One partition per run of pages, so the
        pages are fetched in parallel by the executors.
        """

        @classmethod
        def name(cls):
            return "legiscope_feed"

        def schema(self):
            return PAGE_SCHEMA

        def reader(self, schema):
            return FeedReader(self.options, schema)

    def register_feed_source(spark) -> None:
        spark.dataSource.register(FeedDataSource)
except ImportError:
    def register_feed_source(spark) -> None:
        raise RuntimeError("this Spark version has no Python data source API")
