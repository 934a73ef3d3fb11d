"""Vector searches against brute force and web archives by round trip. All rows are made up."""

import base64
import hashlib
import tempfile

import numpy as np
from pyspark.sql import functions as F

from legiscope.llm import collision_search, maxscore, warc


def _vectors(spark, n=600, width=16):
    values = np.random.default_rng(7).standard_normal((n, width)).round(3)
    values[100:160] = values[100]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(9001, None), (9002, [None] * width), (9003, [float("nan")] * width), (9004, [float("inf")] + [0.0] * (width - 1)),
           (None, values[0].tolist())]
    return values, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_top_matches_equal_brute_force(spark):
    values, table = _vectors(spark)
    whole = np.floor(values * 256).astype(np.int64)
    found = maxscore.top_matches(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(values), 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(values)), -scores)) if i != q][:5]
        expected += [(q, r + 1, i, scores[i]) for r, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_nearest_vectors_are_mostly_found(spark):
    values, table = _vectors(spark)
    found = collision_search.nearest(table, F.col("vec_id") % 20 == 0, 20).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = values @ values[q]
        hits += len({i for i in np.argsort(-scores) if i != q and scores[i] >= np.sort(np.delete(scores, q))[-20]} & set(own.vec_id))
        assert np.allclose(own.score, scores[own.vec_id]) and q not in set(own.vec_id) and len(own) == 20
    assert hits / len(found) >= 0.9


def test_a_repeated_query_keeps_all_its_matches(spark):
    rows = [(i, [float(i), 1.0]) for i in range(9)] + [(0, [0.0, 1.0]), (0, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search in (maxscore.top_matches, collision_search.nearest):
        found = search(table, F.col("vec_id") == 0, 5).orderBy("rank").collect()
        assert [(r["rank"], r.vec_id) for r in found] == [(i, i) for i in range(1, 6)]


def test_searches_of_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<double>")
    every = F.col("vec_id") >= 0
    assert maxscore.top_matches(few, every, 5).count() == 6
    assert collision_search.nearest(few, every, 5).count() == 2
    assert maxscore.top_matches(few.limit(0), every, 5).count() == collision_search.nearest(few.limit(0), every, 5).count() == 0


def test_archives_keep_pages_with_malformed_urls(spark):
    urls = ["http://example.com/a|b", "http://example.com/?q={x}", "http://example.com/100%", "http://[::1", "http://example.com/"]
    pages = spark.createDataFrame([(i, u, f"<p>{i}</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(pages, folder)
    captures = warc.assemble(warc.read_records(spark, folder)).collect()
    assert {int(c.metadata.fields["page-id"]): c.response.url for c in captures} == dict(enumerate(urls))


def test_every_row_is_a_capture(spark):
    rows = [(1, "u", "a"), (1, "u", "a"), (1, "t", "a"), (None, "u", "a"), (None, "u", "a"), (None, "u", "b"), (None, None, "b"), (2, "u", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    warc.write_archives(pages, folder)
    records = warc.read_records(spark, folder)
    assert records.count() == records.select("record_id").distinct().count() == 3 * len(rows)
    captures = warc.assemble(records).collect()
    found = [(c.metadata.fields.get("page-id"), c.response.url, c.response.type) for c in captures]
    assert sorted(found, key=str) == sorted([
        ("1", "t", "response"), ("1", "u", "revisit"), ("1", "u", "revisit"), (None, "u", "revisit"), (None, "u", "revisit"),
        (None, "u", "response"), (None, "urn:unknown", "revisit"), ("2", "u", "response")], key=str)


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", "", None, "WARC/1.1\r\n\r\n\r\nWARC-Type: response\r\n", "é" * 50_000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.com/{i} x\r\n", h, "kept") for i, h in enumerate(html)]
                                  + [(9, "http://example.com/9", "ü", "kept")],
                                  "page_id long, url string, html string, digest string")
    for least, repeats in ((0, {1: 0, 6: 0, 3: 2}), (5, {1: 0, 6: 0})):
        folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
        warc.write_archives(pages, folder, least_bytes=least, pages_per_file=3)
        captures = warc.assemble(warc.read_records(spark, folder, payloads=True)).collect()
        assert len(captures) == len(html) + 1
        for c in captures:
            page = int(c.metadata.fields["page-id"])
            body = ([*html, "", "", "ü"][page] or "").encode()
            assert c.response.digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
            assert c.response.bytes == len(body) and c.request.type == "request"
            assert c.response.type == ("revisit" if page in repeats else "response")
            assert c.response.payload == (None if page in repeats else body)
            assert c.metadata.fields.get("repeats-page-id") == (str(repeats[page]) if page in repeats else None)
    warc.write_archives(pages.limit(0), folder + "-none")
    assert warc.assemble(warc.read_records(spark, folder + "-none")).count() == 0
