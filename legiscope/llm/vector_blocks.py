"""Searching vectors for many queries in blocks of bounded size.

Vectors are dealt into shards and queries into blocks by a hash of their id and
content.  Every block meets every shard once, in a task that holds one of each;
the best of every shard are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192
QUERY_BLOCK = 8192


def usable(vectors: DataFrame, id_col: str, vector_col: str, zeros: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and a vector of finite numbers.

    With ``zeros`` false, vectors of length zero are left out as well.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~odd)
    return rows if zeros else rows.where(F.exists("vector", lambda x: x != 0))


def stack(vectors) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_matches(rows: DataFrame, is_query, k: int, search: Callable, score_type: str) -> DataFrame:
    """Each query's ``k`` best rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties to the smaller id.

    ``rows`` has ``vec_id`` and ``vector``; those where ``is_query`` holds are
    queries too.  ``search(ids, matrix, query_ids, query_matrix, k)`` yields
    ``(query_id, vec_ids, scores)`` for one shard, whose ids ascend.  A query
    never finds itself.  A repeated query is searched once; of several vectors
    under one query's id the smallest is searched.  Repeated candidates stay.
    """
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n = rows.agg(F.count("*").alias("rows"), F.count(F.when(is_query, 1)).alias("queries")).first()
    shards, blocks = -(-max(n.rows, 1) // SHARD), -(-max(n.queries, 1) // QUERY_BLOCK)
    deal = lambda parts: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = rows.select("vec_id", "vector", deal(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("vec_id", "vector", deal(blocks).alias("block"), every(shards).alias("shard"))

    def meet(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            shard = shard.sort_values("vec_id")
            both = stack([*shard["vector"], *block["vector"]])
            found = [pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in search(
                shard["vec_id"].to_numpy(), both[:len(shard)], block["vec_id"].to_numpy(), both[len(shard):], k)]
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(found) if found else empty

    kind = dict(rows.dtypes)["vec_id"]
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(
        meet, f"query_id {kind}, vec_id {kind}, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
