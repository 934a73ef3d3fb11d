"""Byte-pair encoding of whole texts with a lexicon of ready-made words.

The tokenizer splits a text into words and merges each word's bytes by rank.
Most words of a collection are a few frequent ones, so their ids are looked up
instead of merged again.  The frequent words are compiled into a minimal
acyclic transducer: an automaton that shares beginnings and endings, whose arcs
add up to the word's number and so to its ids.  It is a few flat arrays in one
file, which every worker memory-maps.  Words outside it are merged exactly, by
the tokenizer's own merge table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import tokenizers
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE

from legiscope.llm.tables import written
from legiscope.session import job_dir, run_id

# Control characters that Python takes for white space and the tokenizer does not.
NOT_SPACE = re.compile("[\x1c-\x1f]")
# Steps of word frequency between one power of two and the next.
LEVELS = 16
CHUNK = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(others)) for b in range(256)]


@dataclass
class Tokenizer:
    """What a tokenizer file says: tokens, merges and the pattern that splits texts."""

    tokens: list[str]
    library: tokenizers.Tokenizer
    merges: BPE
    letters: dict[int, str]
    added: dict[str, int]
    pattern: str

    def merge(self, word: str) -> list[int]:
        """Ids of one word: its bytes, merged by rank until no pair of neighbours has one."""
        return [t.id for t in self.merges.tokenize(word.encode("utf-8").decode("latin-1").translate(self.letters))]

    def decode(self, ids) -> str:
        """Tokens joined by spaces, word ends kept: the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


def load_tokenizer(path: str) -> Tokenizer:
    """Read a ``tokenizers`` file of the kind with word ends and lower case."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab = spec["model"]["vocab"]
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [""] * (1 + max([*vocab.values(), *added.values()]))
    for token, i in [*vocab.items(), *added.items()]:
        tokens[i] = token
    pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
    library = tokenizers.Tokenizer.from_file(path)
    return Tokenizer(tokens, library, library.model, dict(enumerate(byte_letters())), added, pattern)


def normal_form(text: str) -> str:
    """Composed characters in lower case, each character lowered by itself."""
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    # Python lowers a capital sigma by its neighbours.
    return text.replace("Σ", "σ").lower() if "Σ" in text else text.lower()


def chunks(text: str) -> list[str]:
    return CHUNK.findall(text) if NOT_SPACE.search(text) else text.split()


def is_new(chunk: str) -> bool:
    """Whether a chunk holds characters that this Python's Unicode tables do not know."""
    return not chunk.isascii() and any(unicodedata.category(c) == "Cn" for c in chunk)


class Splitter:
    """Splits chunks between white space into the tokenizer's words."""

    def __init__(self, tokenizer: Tokenizer):
        self.findall = regex.compile(tokenizer.pattern).findall
        self.library = tokenizer.library

    def words(self, chunk: str) -> list[str]:
        """Plain words, with a comma or stop or without, need no pattern.

        Characters newer than Python's tables are left to the tokenizer's own
        rules, which may know them as letters or lower them.
        """
        if chunk.isalpha():
            return [chunk]
        if chunk[-1] in ",." and chunk[:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
        if not is_new(chunk):
            return self.findall(chunk)
        chunk = self.library.normalizer.normalize_str(chunk)
        return [chunk[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(chunk)]


# --- The lexicon ---------------------------------------------------------------------------------


def compile_lexicon(entries: dict[str, list[int]]) -> np.ndarray:
    """Words and their ids as one array of 32-bit numbers, ready to be memory-mapped.

    States that accept the same endings are one state.  An arc carries how
    many words come before those it leads to; along a word's path these add up
    to its place in the sorted list, where its ids are.
    """
    words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items() if w)
    known: dict[tuple, int] = {}
    sizes: list[int] = []
    arcs: list[tuple[int, int, int]] = []
    finals: list[int] = []
    path: list[list] = [[0, []]]

    def close(depth: int) -> int:
        """Turn the states below ``depth`` into shared ones, the deepest first."""
        while len(path) > depth:
            final, out = path.pop()
            key = (final, tuple(out))
            state = known.get(key)
            if state is None:
                state = known[key] = len(sizes)
                before = final
                for byte, to in out:
                    arcs.append((state << 8 | byte, to, before))
                    before += sizes[to]
                sizes.append(before)
                finals.append(final)
            if not path:
                return state
            path[-1][1].append((last[len(path) - 1], state))
        return -1

    last = b""
    for word, _ in words:
        shared = len(os.path.commonprefix([word, last]))
        close(shared + 1)
        path.extend([0, []] for _ in range(len(word) - shared))
        path[-1][0], last = 1, word
    root = close(0)
    starts = np.cumsum([0] + [len(ids) for _, ids in words])
    table = np.array(arcs, np.int64).reshape(-1, 3)
    parts = [table[:, 0], table[:, 1], table[:, 2], np.array(finals), starts,
             np.fromiter((i for _, ids in words for i in ids), np.int64)]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int32)


class Lexicon:
    """Looks words up in a compiled lexicon, many at a time."""

    def __init__(self, data: np.ndarray):
        ends = np.cumsum(data[1:7]) + 7
        self.root = int(data[0])
        self.keys, self.to, self.skip, self.final, self.starts, self.ids = (
            data[a:b] for a, b in zip([7, *ends[:-1]], ends))

    def find(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, or None where the lexicon lacks it."""
        found: list[list[int] | None] = [None] * len(words)
        if not len(self.keys):
            return found
        data = [w.encode("utf-8") for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        begins = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(data), np.uint8)
        alive = np.flatnonzero(lengths)
        state, place = np.full(len(alive), self.root, np.int64), np.zeros(len(alive), np.int64)
        depth = 0
        while len(alive):
            key = state << 8 | letters[begins[alive] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            good = self.keys[arc] == key
            alive, arc = alive[good], arc[good]
            state, place = self.to[arc].astype(np.int64), place[good] + self.skip[arc]
            depth += 1
            over = lengths[alive] == depth
            hit = over & (self.final[state] == 1)
            for i, p in zip(alive[hit].tolist(), place[hit].tolist()):
                found[i] = self.ids[self.starts[p]:self.starts[p + 1]].tolist()
            alive, state, place = alive[~over], state[~over], place[~over]
        return found


def frequent_words(docs: DataFrame, tokenizer: Tokenizer, most: int, text_col: str = "text") -> list[str]:
    """The most frequent words of all texts, ``most`` at most, counted over the whole table.

    A few rows that tell how many words are how frequent come first; then only
    the words above the frequency they give reach the driver.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # as large as the tokenizer file

    def count(batches):
        splitter = Splitter(shared.value)
        for batch in batches:
            counts: Counter = Counter()
            for text in batch["text"]:
                counts.update(chunks(normal_form(text or "")))
            found: Counter = Counter()
            for chunk, n in counts.items():
                for word in splitter.words(chunk):
                    found[word] += n
            yield pd.DataFrame(found.items(), columns=["word", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    level = F.floor(F.log2("n") * LEVELS)
    counted = written(counted.groupBy("word").agg(F.sum("n").alias("n")).select("word", level.alias("level")), "frequent_words")
    least, taken = None, 0
    for r in sorted(counted.groupBy("level").agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += r.words
        if taken > most:
            break
        least = r.level
    return [] if least is None else [r.word for r in counted.where(F.col("level") >= least).select("word").collect()]


def ship(spark: SparkSession, data: np.ndarray) -> str:
    """Put a compiled lexicon into the shared folder and hand it to every executor; returns its file name."""
    # Executors keep the files of a session by name, so each lexicon gets its own.
    name = f"lexicon-{run_id()}.bin"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{job_dir(spark, 'lexicon')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(data.tobytes())
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


# --- Encoding ------------------------------------------------------------------------------------


class Encoder:
    """Encodes texts; remembers the chunks between white space it has met."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon, remembered: int = 250_000):
        self.tokenizer, self.lexicon, self.remembered = tokenizer, lexicon, remembered
        self.splitter = Splitter(tokenizer)
        self.added = re.compile("(" + "|".join(map(re.escape, tokenizer.added)) + ")") if tokenizer.added else None
        self.known: dict[str, bytes] = {}

    def parts(self, text: str | None) -> list[list[str] | bytes]:
        """Chunks between white space, and the ids of added tokens, which are found before anything else."""
        text = text or ""
        parts = self.added.split(text) if self.added else [text]
        return [np.array([self.tokenizer.added[p]], "<u4").tobytes() if i % 2 else chunks(normal_form(p))
                for i, p in enumerate(parts)]

    def learn(self, texts: list[list[list[str] | bytes]]) -> None:
        """Work out the ids of the chunks not met before, all in one pass over the lexicon."""
        own = set().union(*(part for parts in texts for part in parts if isinstance(part, list)))
        if len(self.known) > self.remembered:
            self.known.clear()
        split = {chunk: self.splitter.words(chunk) for chunk in own - self.known.keys()}
        words = list({w for found in split.values() for w in found})
        ids = {w: array("I", found or self.tokenizer.merge(w)).tobytes()
               for w, found in zip(words, self.lexicon.find(words))}
        for chunk, found in split.items():
            self.known[chunk] = ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))

    def encode(self, texts, together: int = 2_000_000):
        """The ids of each text in order; about ``together`` characters are worked on at a time."""
        group, size = [], 0
        for text in [*texts, None]:
            if group and (size >= together or text is None):
                self.learn(group)
                for parts in group:
                    yield np.frombuffer(b"".join(
                        part if isinstance(part, bytes) else b"".join(map(self.known.__getitem__, part))
                        for part in parts), "<u4")
                group, size = [], 0
            group.append(self.parts(text))
            size += len(text or "")


def grouped(encoded, together: int = 500_000):
    """Lists of neighbouring texts' ids, so that a task holds those of a few texts only."""
    group, size = [], 0
    for ids in encoded:
        group.append(ids.astype(np.int32))
        size += len(ids)
        if size >= together:
            yield group
            group, size = [], 0
    if group:
        yield group


def with_encoder(docs: DataFrame, tokenizer_path: str, lexicon_words: int, text_col: str):
    """A function that makes an encoder inside a task, with the lexicon of ``docs``' frequent words."""
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    words = frequent_words(docs, tokenizer, lexicon_words, text_col)
    name = ship(spark, compile_lexicon({w: tokenizer.merge(w) for w in words}))
    shared = spark.sparkContext.broadcast(tokenizer)  # as large as the tokenizer file

    def make() -> Encoder:
        return Encoder(shared.value, Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r")))
    return make


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer_path: str | None = None, lexicon_words: int = 100_000,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text, one row per input row.

    Missing and empty texts have no ids.
    """
    make = with_encoder(docs, tokenizer_path or default_tokenizer(), lexicon_words, text_col)

    def run(batches):
        encoder = make()
        for batch in batches:
            done = 0
            for ids in grouped(encoder.encode(batch["text"])):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done:done + len(ids)], "ids": ids})
                done += len(ids)

    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_path: str | None = None, lexicon_words: int = 100_000,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text; return counts and digests of both results.

    ``ids_sha256`` is over the ids as little-endian 32-bit numbers,
    ``decoded_sha256`` over the decoded text in UTF-8.  Missing and empty texts
    have no tokens and the digests of nothing.
    """
    make = with_encoder(docs, tokenizer_path or default_tokenizer(), lexicon_words, text_col)

    def digest(encoder: Encoder, doc_id, ids) -> tuple:
        decoded = encoder.tokenizer.decode(ids.tolist())
        return doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(
            decoded.encode("utf-8")).hexdigest()

    def run(batches):
        encoder = make()
        for batch in batches:
            yield pd.DataFrame([digest(encoder, i, ids) for i, ids in zip(batch["doc_id"], encoder.encode(batch["text"]))],
                               columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.select(F.col(id_col).alias("doc_id")).dtypes)["doc_id"]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
