"""Approximate nearest neighbours by counting collisions of random projections.

Each shard of vectors is indexed by a number of random projections, every one a
sorted array.  A query opens a window around its own projection in each array
and widens all windows step by step, which is the same as hashing anew with
wider buckets.  A vector met in enough windows is a candidate; once there are
enough candidates their inner products are worked out exactly.

The largest inner product is made a smallest distance by one more component
that brings every vector of the shard to the same length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from legiscope.llm.vector_blocks import best_matches, usable

PROJECTIONS = 32
# Share of the windows that must hold a vector before it is verified.
COLLISIONS = 0.7
# Candidates to verify: so many times k, and this share of the shard.
TIMES_K, SHARE = 10, 0.3
# Half the width of the first windows, for vectors of length one, and its growth.
FIRST_REACH, WIDEN = 0.75, 1.2


def nearest_in_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """For each query up to ``k`` near vectors of one shard with their exact inner products."""
    n, width = vectors.shape
    norms = np.sqrt((vectors ** 2).sum(axis=1))
    longest = norms.max()
    level = np.column_stack((vectors, np.sqrt(np.maximum(longest ** 2 - norms ** 2, 0)))) / longest
    directions = np.random.default_rng(42).standard_normal((width + 1, PROJECTIONS))
    places = level @ directions
    order = np.argsort(places, axis=0, kind="stable").T.ravel()
    # One ascending array of all projections: each is shifted beyond the one before it.
    shift = np.arange(PROJECTIONS) * (4 * np.abs(places).max() + 100.0)
    arrays = (np.sort(places, axis=0) + shift).T.ravel()
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    centres = (queries / lengths[:, None]) @ directions[:-1]
    limit = np.abs(places).max() + 1
    wanted = min(n, int(TIMES_K * k + SHARE * n))
    enough = int(np.ceil(COLLISIONS * PROJECTIONS))
    for query_id, query, centre in zip(query_ids, queries, np.clip(centres, -limit, limit) + shift):
        counts = np.zeros(n, np.int64)
        low = high = np.searchsorted(arrays, centre)
        reach = FIRST_REACH
        while True:
            to_low = np.searchsorted(arrays, centre - reach)
            to_high = np.searchsorted(arrays, centre + reach, side="right")
            new = [order[a:b] for a, b in zip(to_low.tolist(), low.tolist())]
            new += [order[a:b] for a, b in zip(high.tolist(), to_high.tolist())]
            counts += np.bincount(np.concatenate(new), minlength=n)
            low, high = to_low, to_high
            found = np.flatnonzero(counts >= enough)
            if len(found) >= wanted or reach > 2 * limit:
                break
            reach *= WIDEN
        found = found[ids[found] != query_id]
        rough = vectors[found] @ query
        if len(found) > k:
            # Summed in one fixed order, equal vectors score equally; only those near the top need it.
            found = found[rough >= np.partition(rough, -k)[-k] - 1e-9 * max(1.0, np.abs(rough).max())]
        scores = (vectors[found] * query).sum(axis=1)
        best = np.lexsort((found, -scores))[:k]
        if len(best):
            yield query_id, ids[found[best]], scores[best]


def nearest(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows of largest inner product for every query, with exact scores.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.  ``is_query`` is
    a condition on ``vec_id``.  Vectors that are missing, zero, or hold missing
    or non-finite components take no part; ties go to the smaller id.
    """
    return best_matches(usable(vectors, id_col, vector_col, zeros=False), is_query, k, nearest_in_shard, "double")
