"""Document fingerprints that tell how alike two texts are by edit distance: Order MinHash.

A text is taken as its k-mers, runs of ``KMER`` code points, each numbered by
how often it has come before.  All are hashed onto a ring.  The hash functions
of the fingerprint are one hash read from different points of that ring: the
least pairs of each are the first ones met from its point on.  They are put
back into the order they have in the text and hashed together, so moving a
passage changes the fingerprint although the k-mers stay.

The share of equal places of two fingerprints is their likeness: 1 for equal
texts, near 0 for texts that have little in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

KMER = 6
# Places of a fingerprint, each written as four hexadecimal digits.
PLACES = 128
# K-mers hashed together for one place.
TOGETHER = 2

_ODD = np.uint64(0x9E3779B97F4A7C15)
_POINTS = np.arange(PLACES, dtype=np.uint64) * np.uint64(2 ** 64 // PLACES)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def numbered_kmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all k-mers with their occurrence number, and the place of each in the text.

    A text shorter than a k-mer counts as one.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = min(KMER, len(codes))
    kmers = codes[:len(codes) - size + 1].copy()
    for i in range(1, size):
        kmers *= _ODD
        kmers += codes[i:len(codes) - size + 1 + i]
    order = np.argsort(kmers, kind="stable")
    kmers = kmers[order]
    places = np.arange(len(kmers))
    first = np.append(True, kmers[1:] != kmers[:-1])
    earlier = places - np.maximum.accumulate(np.where(first, places, 0))
    return _mixed(_mixed(kmers) + earlier.astype(np.uint64) * _ODD), order


def fingerprint(text: str | None) -> str:
    """The fingerprint as ``PLACES`` groups of four hexadecimal digits; all zeros for a missing or empty text."""
    if not text:
        return "0000" * PLACES
    hashes, places = numbered_kmers(text)
    ring = np.argsort(hashes)
    met = np.searchsorted(hashes, _POINTS, sorter=ring)[:, None] + np.arange(min(TOGETHER, len(ring)))
    met = ring[met % len(ring)]
    met = np.take_along_axis(met, np.argsort(places[met], axis=1), axis=1)
    joined = np.zeros(PLACES, np.uint64)
    for column in hashes[met].T:
        joined = _mixed(joined * _ODD + column)
    # Zero is left to texts without any k-mer.
    return np.maximum(joined >> np.uint64(48), 1).astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of the places at which two fingerprints agree."""
    one, other = (np.frombuffer(bytes.fromhex(x), ">u2") for x in (one, other))
    return float((one == other).mean())


@F.pandas_udf(StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """Column of ``fingerprint`` values."""
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def likeness_of(ones: pd.Series, others: pd.Series) -> pd.Series:
    """Column of ``likeness`` values; null where a fingerprint is missing."""
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in zip(ones, others)], dtype="float64")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, whole texts, in one pass without a shuffle.

    Missing texts count as empty; rows without an id and repeated rows stay.
    """
    return docs.select(F.col(id_col).alias("doc_id"), fingerprint_of(F.col(text_col)).alias("fingerprint"))
