"""Ready-made jobs over the tables of a folder: ``job(spark, tables_dir) -> DataFrame``.

Each applies one operator of this package to a whole table and returns its
result in a compact form: counts, spans and digests instead of whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legiscope.llm import (bpe, collision_search, maxscore, mixing, pii, secrets, simhash, token_files, toxicity, warc,
                           whitening)
from legiscope.session import configure, job_dir
from legiscope.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(configure(spark), tables_dir, name)


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_copies(_read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def is_held_out(doc_id):
    """Marks a third of all documents, by id, whose labels no model is trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a grammar learned from the labels not held out."""
    docs = _read(spark, tables_dir, "documents")
    grammar = toxicity.learn_grammar(docs, training_labels(spark, tables_dir))
    return toxicity.toxicity(docs, grammar).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def span_list(spans):
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what patterns find, and all spans."""
    found = pii.find(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", *[kind_count(F.col("base"), k).alias(f"n_{k}") for k in pii.BASE_KINDS],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of sources by weight takes."""
    chosen = mixing.mixed_sizes(_read(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return chosen.select("doc_id", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), "target",
                         (F.col("size") * F.col("copies")).alias("taken"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text they decode to."""
    return bpe.round_trip(_read(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and describe each page's capture."""
    pages = _read(spark, tables_dir, "pages")
    folder = job_dir(spark, "archives")
    warc.write_archives(pages, folder)
    captures = warc.assemble(warc.read_records(spark, folder))
    kind = pages.schema["page_id"].dataType
    return captures.select(
        F.col("metadata.fields")["page-id"].cast(kind).alias("page_id"), F.col("response.bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.col("metadata.fields")["repeats-page-id"].cast(kind).alias("refers_to"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, counted between separators in flat token files."""
    blocks = token_files.token_blocks(_read(spark, tables_dir, "documents"))
    return token_files.token_counts(blocks).select("doc_id", "n_tokens")


def best_vector_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every 50th vector by rounded inner product, exactly."""
    return maxscore.top_matches(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every 20th vector, found by counting collisions."""
    return collision_search.nearest(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the known formats, and all spans."""
    found = secrets.find(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", *[kind_count(F.col("base"), k).alias(f"n_{k}") for k in secrets.BASE_KINDS],
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's first 32 components of unit variance, fitted on all rows."""
    found = whitening.whiten(_read(spark, tables_dir, "embeddings"), components=32, scale=64, offset=1_000_000)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
