"""Token counts per document from flat token files.

A flat token file is nothing but token ids, two bytes each, with an
end-of-document id after every document: no index, no lengths.  Files come as
streams of blocks of bounded size.  Each block is searched for separators with
one vectorised comparison, and documents that run over a block's end are
stitched together from the counts of the blocks before: a prefix scan over one
short row per block.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legiscope.llm.tables import written

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 50256
BLOCK_TOKENS = 1 << 20


# Longer runs of white space are more than the tokenizer's pattern can match.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, whatever runs of white space it holds.

    The pattern takes a run as one piece, but for a last character that is
    followed by something else.  Long runs are cut out there and merged without
    the pattern.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[done:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode_ordinary(text[done:])


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_blocks(docs: DataFrame, vocabulary: str | None = None, block_tokens: int = BLOCK_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise all texts into streams of flat blocks, written once to the shared folder.

    Every task writes one stream, cut every ``block_tokens`` tokens wherever
    that falls.  ``keys`` lists the ids of the documents that end in a block.
    A missing text is an empty document.
    """
    vocabulary = vocabulary or default_vocabulary()
    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]

    def run(batches):
        encoding = load_encoding(vocabulary)
        stream, block = TaskContext.get().partitionId(), 0
        held, size, keys = [], 0, []
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                tokens = np.array([*encode_text(encoding, text or ""), END_OF_DOCUMENT], "<u2")
                while size + len(tokens) > block_tokens:
                    held.append(tokens[:block_tokens - size])
                    yield _block_row(stream, block, held, keys)
                    tokens, held, size, keys, block = tokens[block_tokens - size:], [], 0, [], block + 1
                held.append(tokens)
                size += len(tokens)
                keys.append(key)
        if size:
            yield _block_row(stream, block, held, keys)

    # Ids travel as text, so that any kind of id may be missing.
    coded = docs.select(F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text")).mapInPandas(
        run, "stream long, block long, tokens binary, keys array<string>")
    return written(coded, "token_blocks").withColumn("keys", F.col("keys").cast(f"array<{kind}>"))


def _block_row(stream: int, block: int, held: list[np.ndarray], keys: list) -> pd.DataFrame:
    return pd.DataFrame({"stream": [stream], "block": [block], "tokens": [np.concatenate(held).tobytes()],
                         "keys": [keys]})


def read_token_files(spark: SparkSession, path: str, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Flat token files from disk as streams of blocks, one stream per file; documents have no ids."""
    files = spark.read.format("binaryFile").load(path)
    size = 2 * block_tokens
    blocks = F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / size))
    return files.select("path", "content", F.explode(blocks).alias("block")).select(
        F.col("path").alias("stream"), "block",
        F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})").alias("tokens"),
        F.lit(None).cast("array<long>").alias("keys"))


def token_counts(blocks: DataFrame, separator: int = END_OF_DOCUMENT) -> DataFrame:
    """``stream``, ``place`` (from 0), ``doc_id`` and ``n_tokens`` of every document in the blocks.

    Separators are not counted.  Tokens after a stream's last separator are an
    unfinished document: it is returned too, with ``finished`` false and no id.
    """

    def scan(batches):
        for batch in batches:
            rows = []
            for stream, block, tokens in zip(batch["stream"], batch["block"], batch["tokens"]):
                ids = np.frombuffer(tokens, "<u2")
                ends = np.flatnonzero(ids == separator)
                rows.append((stream, block, np.diff(ends, prepend=-1) - 1, len(ids) - (ends[-1] + 1 if len(ends) else 0)))
            yield pd.DataFrame(rows, columns=["stream", "block", "sizes", "tail"])

    kind = dict(blocks.dtypes)["stream"]
    found = blocks.select("stream", "block", "tokens").mapInPandas(
        scan, f"stream {kind}, block long, sizes array<long>, tail long")
    order = Window.partitionBy("stream").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Blocks since the last one with a separator, that one included, belong together.
    found = found.withColumn("part", F.coalesce(F.sum(F.when(F.size("sizes") > 0, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    found = found.withColumn("since", F.sum("tail").over(
        Window.partitionBy("stream", "part").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)))
    found = found.withColumn("carried", F.coalesce(F.lag("since").over(order), F.lit(0)))
    found = found.withColumn("first", F.coalesce(F.sum(F.size("sizes")).over(before), F.lit(0)))
    found = found.withColumn("last", F.lead("block").over(order).isNull())
    keyed = found.join(blocks.select("stream", "block", "keys"), ["stream", "block"])
    ended = keyed.select("stream", "first", "carried", "keys", F.posexplode("sizes").alias("i", "n")).select(
        "stream", (F.col("first") + F.col("i")).alias("place"), F.get("keys", F.col("i")).alias("doc_id"),
        F.when(F.col("i") == 0, F.col("n") + F.col("carried")).otherwise(F.col("n")).alias("n_tokens"),
        F.lit(True).alias("finished"))
    rest = keyed.where("last and since > 0").select(
        "stream", (F.col("first") + F.size("sizes")).alias("place"), F.get("keys", F.lit(-1)).alias("doc_id"),
        F.col("since").alias("n_tokens"), F.lit(False).alias("finished"))
    return ended.unionByName(rest)
