"""Web archives: writing captures as WARC records and assembling them again.

A capture is a transaction of three records: the request, the response and
metadata about the fetch.  They may lie anywhere in the archives; request and
metadata name the response's record id in ``WARC-Concurrent-To``.  Reading
brings them together by that id and gives one nested row per capture.

A page whose payload another page has already is written as a revisit: the
record names the response it repeats and carries no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.llm.tables import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: eight letters for each five bytes."""
    whole = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(whole, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(kind: str, page_id: Column, digest: Column, url: Column, copy: Column) -> Column:
    """A record id that is the same on every run and differs for every row, equal ones included."""
    page = F.coalesce(page_id.cast("string"), F.lit("-"))
    of = F.md5(F.concat_ws("|", F.lit(kind), page, digest, copy.cast("string"), url))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        of, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(fields: dict[str, Column]) -> Column:
    """``Name: value`` lines; a null value leaves its line out."""
    return F.concat(F.concat_ws(CRLF, *[F.concat(F.lit(f"{k}: "), v.cast("string")) for k, v in fields.items()]),
                    F.lit(CRLF))


def _record(fields: dict[str, Column], block: Column) -> Column:
    head = _lines(fields | {"Content-Length": F.octet_length(block)})
    return F.concat(F.lit("WARC/1.1" + CRLF), head, F.lit(CRLF), block)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, pages_per_file: int = 10_000,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write every page as a request, a response or revisit, and a metadata record.

    Of equal payloads of at least ``least_bytes`` bytes the page with the
    smallest id is the response and the others revisit it; smaller ones are
    all responses.  A missing payload is an empty one.  Every row is a capture
    of its own: under one id the smallest URL comes first, rows without an id
    come last, and fully equal rows are numbered.  Archives are compressed files
    of at most ``pages_per_file`` pages.
    """
    rows = pages.select(
        F.col(id_col).alias("page"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("urn:unknown")), r"[\x00-\x20]", "").alias("url"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn(
        "bytes", F.octet_length("payload").cast("long"))
    equal = rows.groupBy("digest", "page", "url").agg(F.count("*").alias("copies"))
    place = F.struct(F.col("page").isNull().alias("missing"), "page", "url")
    firsts = written(equal.groupBy("digest").agg(F.min(place).alias("first"), F.sum("copies").alias("n"),
                                                 F.max("copies").alias("copies")).where("n > 1").drop("n"), "archive_firsts")
    rows = rows.join(firsts, "digest", "left").withColumn("copy", F.lit(0).cast("long"))
    if not firsts.where("copies > 1").isEmpty():
        # Equal rows are counted, which keeps one payload of them, and written as many times.
        alone = F.coalesce(F.col("copies"), F.lit(1)) == 1
        many = rows.where(~alone).groupBy("digest", "page", "url", "bytes", "first").agg(
            F.min("payload").alias("payload"), F.count("*").alias("copies"))
        many = many.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        rows = rows.where(alone).unionByName(many)
    is_first = place.eqNullSafe(F.col("first")) & (F.col("copy") == 0)
    rows = rows.withColumn("again", F.col("first").isNotNull() & (F.col("bytes") >= least_bytes) & ~is_first)

    ids = [F.col("page"), F.col("digest"), F.col("url"), F.col("copy")]
    own = _record_id("response", *ids)
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    beside = shared | {"WARC-Concurrent-To": own}
    host = F.coalesce(F.try_parse_url(F.col("url"), F.lit("HOST")), F.lit("unknown"))
    request = _record({"WARC-Type": F.lit("request"), **beside,
                       "WARC-Record-ID": _record_id("request", *ids),
                       "Content-Type": F.lit("application/http;msgtype=request")},
                      F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(CRLF * 2)))
    again = F.col("again")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit(CRLF * 2))
    response = _record({"WARC-Type": F.when(again, "revisit").otherwise("response"), **shared, "WARC-Record-ID": own,
                        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                        "WARC-Profile": F.when(again, PROFILE),
                        "WARC-Refers-To": F.when(again, _record_id(
                            "response", F.col("first.page"), F.col("digest"), F.col("first.url"), F.lit(0))),
                        "Content-Type": F.lit("application/http;msgtype=response")},
                       F.concat(http, F.when(again, "").otherwise(F.col("payload"))))
    metadata = _record({"WARC-Type": F.lit("metadata"), **beside,
                        "WARC-Record-ID": _record_id("metadata", *ids),
                        "Content-Type": F.lit("application/warc-fields")},
                       _lines({"page-id": F.col("page"), "repeats-page-id": F.when(again, F.col("first.page"))}))
    # Each record ends with two line ends: those between the three, and the writer's own.
    rows.select(F.concat_ws(CRLF * 2, request, response, metadata).alias("value")).write.option(
        "lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", pages_per_file).text(folder)


def records_in(archive: bytes):
    """``(headers, block)`` of every record in a compressed archive, by its stated lengths."""
    with gzip.GzipFile(fileobj=io.BytesIO(archive)) as f:
        while line := f.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := f.readline()).strip():
                name, _, value = line.decode("utf-8").partition(":")
                headers[name.strip().lower()] = value.strip()
            yield headers, f.read(int(headers["content-length"]))


RECORD = "type string, record_id string, capture string, url string, bytes long, digest string, fields map<string,string>"


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The records of all archives in a folder, payloads only if asked for.

    ``capture`` is the id of the response a record belongs to.  ``bytes`` and
    ``digest`` are worked out from a response's payload and taken from the
    headers of a revisit, which has none.
    """

    def parse(batches):
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for headers, block in records_in(archive):
                    kind, bytes_, digest, fields, payload = headers["warc-type"], None, None, None, None
                    head, _, body = block.partition(b"\r\n\r\n")
                    if kind == "response":
                        payload, bytes_ = body, len(body)
                        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    elif kind == "revisit":
                        lines = dict(x.lower().split(b": ", 1) for x in head.split(b"\r\n")[1:])
                        bytes_, digest = int(lines[b"content-length"]), headers["warc-payload-digest"].partition(":")[2]
                    elif kind == "metadata":
                        fields = dict(x.split(": ", 1) for x in block.decode("utf-8").split("\r\n") if x)
                    own = headers["warc-record-id"]
                    rows.append((kind, own, headers.get("warc-concurrent-to", own), headers.get("warc-target-uri"),
                                 bytes_, digest, fields, *([payload] if payloads else [])))
                    size += len(payload or b"") if payloads else 1000
                    if size > 16_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    schema = RECORD + (", payload binary" if payloads else "")
    names = [c.strip().split(" ")[0] for c in RECORD.replace("map<string,string>", "map").split(",")] + ["payload"] * payloads
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content").mapInPandas(
        parse, schema)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture with ``response``, ``request`` and ``metadata`` as nested rows.

    Grouping by the response's id joins the three in one shuffle.  A record
    whose partners are missing gives a row with nulls in their place.
    """
    whole = F.struct(*[c for c in records.columns if c != "capture"])
    pick = lambda *types: F.first(F.when(F.col("type").isin(*types), whole), ignorenulls=True)
    return records.groupBy("capture").agg(pick("response", "revisit").alias("response"), pick("request").alias("request"),
                                          pick("metadata").alias("metadata"))
