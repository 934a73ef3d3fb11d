"""Near-duplicate groups by SimHash fingerprints.

Every text gets a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are near copies, and groups are the connected
sets of near copies.

Candidates come from a segment-popcount embedding.  A fingerprint is cut into
32 segments of two bits and each segment is replaced by its number of set bits.
The Manhattan distance between two such count vectors never exceeds the bit
distance of the fingerprints, so vectors further apart than the limit need no
look.  The segments are dealt to k + 3 axes; with at most k differing bits at
least three axes agree, so two near copies share a cell of at least one grid
spanned by three axes.  Cells are told apart by the very bits of their axes, on
which near copies agree there too: by counts alone cells would fill with
strangers as the texts grow in number.  A pair in a cell passes the Manhattan
bound first and the exact bit distance last.

Equal fingerprints are collapsed first, so copies never pair up.  Fingerprints
alone in their cells are dropped where cells are formed, in one shuffle.  A
cell with several fingerprints gives only as many links as connect them, not
all its pairs.  The fingerprints of a cell too full for one task are linked
through shared midpoints (two fingerprints within k bits have a common
neighbour within k/2 bits, rounded up), which costs a fixed number of rows per
fingerprint however many crowd together.

Exploded rows are never one side of a join: Spark takes them to be as few as
the rows before, and would send them all to every task.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legiscope.llm.tables import free_name, numbered, written

HASH_SEED = 42
SEGMENTS = 32
SHARED_AXES = 3
MOST_BITS = 7
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 for a text without words.

    A-Z is lower-cased, words are separated by ASCII white space, repeated
    shingles count each time.  A bit is set if more than half the shingle
    hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        starts = np.concatenate(([0], ends[:-shingle_words] + 1))
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                  for a, b in zip(starts.tolist(), ends[shingle_words - 1:].tolist())]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = np.array(hashes[i:i + 65536], np.uint64)
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_udf(shingle_words: int):
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of


def segment_counts(fp):
    """Bits set in each two-bit segment, written in unary: 00, 01 or 11.

    In unary the Manhattan distance of two count vectors is the number of
    differing bits of their codes.
    """
    high = F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(LOW_BITS))
    low = fp.bitwiseAND(F.lit(LOW_BITS))
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseOR(low))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >= 1 << 63 else bits


def grid_masks(max_bits: int) -> list[int]:
    """One mask of whole axes for each grid that near copies may share a cell of."""
    n = max_bits + SHARED_AXES
    axes = [sum(3 << (2 * segment) for segment in range(axis, SEGMENTS, n)) for axis in range(n)]
    return [_signed(sum(chosen)) for chosen in combinations(axes, SHARED_AXES)]


def _masks(masks: list[int]):
    """An array column of 64-bit constants."""
    return F.expr("array(" + ",".join(f"{m}L" for m in masks) + ")")


def _close(a, b, max_bits: int):
    return F.bit_count(a.bitwiseXOR(b)) <= max_bits


def flip_masks(radius: int) -> list[int]:
    """Every 64-bit mask with at most ``radius`` bits set."""
    return [_signed(sum(1 << i for i in chosen))
            for n in range(radius + 1) for chosen in combinations(range(64), n)]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links ``(a, b)``, ``a < b``, fewer than there are fingerprints, that join all those connected by close pairs."""
    links, left = [], np.unique(prints)
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            own = reached.pop()
            close = np.bitwise_count((left ^ own).view(np.uint64)) <= max_bits
            reached.extend(left[close])
            links += [(min(own, other), max(own, other)) for other in left[close]]
            left = left[~close]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = 4, crowded: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that join all different fingerprints within ``max_bits`` bits.

    ``prints`` has one column ``fp`` of distinct values.  A cell of two is one
    candidate pair.  A fuller cell is compared in one task that returns fewer
    links than there are members.  Beyond ``crowded`` members, links go through
    midpoints instead, which connects the same groups.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    cells = prints.select("fp", F.explode(_masks(grid_masks(max_bits))).alias("mask")).select(
        "fp", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("cell"))
    members = written(cells.withColumn("n", F.count("*").over(Window.partitionBy("cell"))).where("n > 1"),
                      "simhash_members")
    pairs = members.where("n = 2").groupBy("cell").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).select("a", "b")
    counts = [segment_counts(F.col(side)) for side in "ab"]
    pairs = pairs.where(_close(*counts, max_bits)).where(_close(F.col("a"), F.col("b"), max_bits))

    def linked(batches):
        for batch in batches:
            links = [link for group in batch["fps"] for link in spanning_links(np.asarray(group), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    some = members.where((F.col("n") > 2) & (F.col("n") <= crowded))
    groups = some.groupBy("cell").agg(F.collect_list("fp").alias("fps")).select("fps").mapInPandas(linked, "a long, b long")
    many = members.where((F.col("n") > 2) & (F.col("n") > crowded)).select("fp").distinct()
    return pairs.union(groups).union(_midpoint_links(many, max_bits)).distinct()


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links of fingerprints through points half-way between them.

    Every point is reached by the fingerprints near it, which are linked to the
    smallest of them.  An odd limit is split unevenly: only members within
    ``k // 2`` bits of the point may be the one that others, up to
    ``k - k // 2`` bits away, are linked to.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    reached = prints.select("fp", F.explode(_masks(flip_masks(far))).alias("flips")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flips")).alias("middle"),
        F.when(F.bit_count("flips") <= near, F.col("fp")).alias("hub"))
    met = reached.select("fp", F.min("hub").over(Window.partitionBy("middle")).alias("hub")).where("fp <> hub")
    return met.select(F.least("fp", "hub").alias("a"), F.greatest("fp", "hub").alias("b"))


def connected(links: DataFrame, job: str = "connected") -> DataFrame:
    """``(node, root)`` for every linked node; the root is the smallest node it reaches.

    Each pass hangs every node's neighbours under its smallest neighbour, from
    the larger side and then from the smaller side, which at least halves long
    chains.  It ends when a pass changes no link.
    """
    links = written(links.select("a", "b").where("a <> b"), job)
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = links.where("a <> b").distinct()
        # Now a > b everywhere: hang a and its smaller neighbours under the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = written(links.select("l.a", "l.b").where("a <> b").distinct(), job)
        now = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or not now.n:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = now


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``' ids with ``fingerprint`` and ``component_id``, one row per input row.

    ``component_id`` is the smallest id among all rows reachable over links of
    at most ``max_bits`` differing bits.  Missing and wordless texts have
    fingerprint 0.  A row without id takes part; a component in which no row
    has an id has a null ``component_id``.  Repeated rows stay repeated.
    """
    prints = written(docs.select(F.col(id_col).alias("doc_id"),
                                 fingerprint_udf(shingle_words)(F.col(text_col)).alias("fp")), "simhash_prints")
    return with_components(prints, max_bits)


def with_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``component_id`` to rows with ``doc_id`` and ``fp``."""
    classes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash_classes")
    roots = written(connected(fingerprint_links(classes.select("fp"), max_bits), "simhash_links"), "simhash_roots")
    linked = classes.join(roots.withColumnRenamed("node", "fp"), "fp")
    firsts = linked.groupBy("root").agg(F.min("first_id").alias("component_first"))
    linked = linked.join(firsts, "root").select("fp", "component_first")
    classes = classes.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_first", "first_id").alias("component_id"))
    return prints.join(classes, "fp")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of near copies: that with the smallest id.

    Rows with equal or missing ids are told apart, so repeated rows leave one
    row too.  Rows without words are copies of each other.
    """
    fp = free_name(docs, "fingerprint")
    rows, row = numbered(docs.withColumn(fp, fingerprint_udf(shingle_words)(F.col(text_col))), "simhash_rows")
    # The row number stands in for the id: its order is that of (id, row).
    ids = rows.select(F.col(row).alias("doc_id"), F.col(fp).alias("fp"), F.col(id_col).alias("own_id"))
    groups = with_components(ids, max_bits)
    best = groups.groupBy("component_id").agg(
        F.min(F.struct(F.col("own_id").isNull().alias("missing"), "own_id", "doc_id")).alias("best"))
    gone = ids.select(F.col("doc_id").alias(row)).join(best.select(F.col("best.doc_id").alias(row)), row, "left_anti")
    return rows.join(written(gone, "simhash_dropped"), row, "left_anti").select(*docs.columns)
