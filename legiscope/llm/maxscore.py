"""Exact top-k search by inner product, skipping what cannot reach the top.

Vectors are rounded to integers; each component is a term and each term has a
posting list with every vector's value.  A term's score bound for a query is
the most it can add above its least contribution.  Terms are split by these
bounds: as long as the bounds of the smallest ones together cannot lift a
vector over the k-th best score so far, they are non-essential.  The posting
lists of the essential terms are traversed; the others are probed only for
vectors that are still competitive.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legiscope.llm.vector_blocks import best_matches, usable

# Whole numbers up to here are exact in double precision, where products are fastest.
EXACT = 2.0 ** 52
# Terms probed before the competition is looked at again, and read for a first k-th best score.
PROBED = 8


def top_of_shard(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query the ``k`` best vectors of one shard, with ties at the end decided by smaller id."""
    least, most = values.min(axis=0), values.max(axis=0)
    largest = np.abs(queries).max(initial=0) * np.abs(values).max(initial=0) * max(values.shape[1], 1)
    kind = np.float64 if largest < EXACT else np.int64
    postings, queries = np.ascontiguousarray(values.T).astype(kind), queries.astype(kind)
    least, most = least.astype(kind), most.astype(kind)
    for query_id, query in zip(query_ids, queries):
        base = np.where(query >= 0, query * least, query * most)
        bounds = np.abs(query) * (most - least)
        order = np.argsort(-bounds, kind="stable")
        # What the terms from each place on can add at most.
        beyond = np.append(np.cumsum((bounds + base)[order][::-1])[::-1], 0)
        # What a vector can reach that adds the least in all terms before each place.
        reach = np.append(0, np.cumsum(base[order])) + beyond
        own = np.searchsorted(ids, query_id)
        mine = own < len(ids) and ids[own] == query_id
        # The vectors best in the strongest terms give a first k-th best score.
        first = min(len(order), PROBED)
        partial = query[order[:first]] @ postings[order[:first]]
        if mine:
            same = slice(own, np.searchsorted(ids, query_id, side="right"))
            partial[same] = np.iinfo(np.int64).min // 2
        there = len(ids) - (same.stop - same.start if mine else 0)
        if there <= 0:
            continue
        some = np.argpartition(-partial, min(4 * k, len(partial) - 1))[:4 * k]
        some = some[partial[some] > np.iinfo(np.int64).min // 4]
        seen = np.sort(query @ postings[:, some])[::-1]
        kth = seen[k - 1] if len(seen) >= k else None
        alive = np.flatnonzero(partial > np.iinfo(np.int64).min // 4)
        # Only terms before this place can lift a vector to the k-th best score.
        essential = len(order) if kth is None else min(int(np.count_nonzero(reach >= kth)), len(order))
        score, at = partial[alive], max(first, essential)
        if essential > first:
            score = score + (query[order[first:essential]] @ postings[order[first:essential]])[alive]
        while at < len(order):
            if kth is not None:
                keep = score + beyond[at] >= kth
                alive, score = alive[keep], score[keep]
            terms = order[at:at + PROBED]
            whole = len(alive) * 2 > len(ids)
            added = query[terms] @ postings[terms] if whole else None
            score = score + (added[alive] if whole else query[terms] @ postings[terms[:, None], alive])
            at += PROBED
        best = np.lexsort((alive, -score))[:k]
        yield query_id, ids[alive[best]], score[best].astype(np.int64)


def top_matches(vectors: DataFrame, is_query, k: int, scale: int = 256,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best matches of every query by inner product of ``floor(scale * x)``, exactly.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.  ``is_query`` is
    a condition on ``vec_id``.  Missing vectors, and those with missing or
    non-finite components, take no part; fewer than ``k`` others give fewer
    rows; ties go to the smaller id; shorter vectors count as filled up with
    zeros.
    """
    rows = usable(vectors, id_col, vector_col, zeros=True)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return best_matches(rows, is_query, k, top_of_shard, "long")
