"""Exact top-k search by inner product, in tiles.

Queries and candidates are dealt into blocks of bounded size.  Each pair of blocks
is a tile: one matrix product, from which every query keeps its ``k`` best.  The
short lists of a query are then merged in a tree.

Vectors that are null or hold a null or non-finite component take no part.  Of rows
that share an id, the smallest vector stands for it.  A shorter vector counts as if
filled up with zeros.  Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192
FAN_IN = 16


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; floats hold them as long as no sum can pass 2**53."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def _tile(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame({"query_id": [], "part": [], "vec_id": [], "score": []}, dtype="int64")
        if queries.empty or candidates.empty:
            return none
        candidates = candidates.sort_values("vec_id")
        width = max(queries["vector"].map(len).max(), candidates["candidate"].map(len).max())
        ids, part = candidates["vec_id"].to_numpy(), queries["part"].iloc[0]
        scores = _scores(_matrix(queries["vector"], width), _matrix(candidates["candidate"], width))
        out = []
        for query, row in zip(queries["id"], scores):
            row, own = (row[ids != query], ids[ids != query])
            if len(row) > k:  # all above the k-th score, and of its ties those that come first
                edge = np.partition(row, len(row) - k)[len(row) - k]
                above = np.flatnonzero(row > edge)
                chosen = np.concatenate([above, np.flatnonzero(row == edge)[:k - len(above)]])
                row, own = row[chosen], own[chosen]
            out.append(pd.DataFrame({"query_id": query, "part": part, "vec_id": own, "score": row}))
        return pd.concat(out) if out else none
    return best


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the best ``k`` other rows for each query.

    ``vector`` holds integers (of any numeric type); ``is_query`` picks the queries.
    """
    usable = F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = stage(vectors.where(usable).select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                                              is_query.alias("is_query"))
                 .groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query")), "vectors")
    size = rows.agg(F.count("*"), F.count_if("is_query")).first()
    parts, blocks = (math.ceil(n / most) or 1 for n, most in zip(size, (CANDIDATE_BLOCK, QUERY_BLOCK)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    queries = rows.where("is_query").select("id", "vector", spread(blocks, 1).alias("block"), every(parts).alias("part"))
    candidates = rows.select(F.col("id").alias("vec_id"), F.col("vector").alias("candidate"), spread(parts, 2).alias("part"), every(blocks).alias("block"))
    lists = (queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part"))
             .applyInPandas(_tile(k), "query_id long, part long, vec_id long, score long"))
    order = F.struct((-F.col("score")).alias("down"), "vec_id")
    merged = F.slice(F.array_sort(F.collect_list(order)), 1, k)
    while parts > 1:
        parts = math.ceil(parts / FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(merged.alias("best"))
                 .select("query_id", "part", F.explode("best").alias("hit"))
                 .select("query_id", "part", "hit.vec_id", (-F.col("hit.down")).alias("score")))
    return (lists.groupBy("query_id").agg(merged.alias("best"))
            .select("query_id", F.posexplode("best").alias("nr", "hit"))
            .select("query_id", (F.col("nr") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score")))
