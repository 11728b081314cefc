"""Exact nearest vectors by inner product, with score bounds for each dimension."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, about; a page is searched before bounds are renewed.
SHARD, BLOCK, PAGE = 16_384, 1_024, 4_096


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """The ``k`` best of a shard's vectors for each query: query ids, vector ids, scores.

    The dimensions of a query are its terms, and a dimension's values in the shard its postings.
    A term adds at most its bound to a score. The terms with the smallest bounds, which together
    can't reach the k-th best score so far, are non-essential: essential terms are scored for
    all vectors, the others only for vectors that can still get among the best.
    """
    order = np.argsort(ids, kind="stable")
    ids, postings = ids[order], np.ascontiguousarray(vectors[order].T)
    found = []
    for query, own in zip(queries, query_ids):
        bounds = np.maximum(query * postings.max(axis=1), query * postings.min(axis=1))
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # most that terms from i on can add
        best, best_ids, least = np.zeros(0), np.zeros(0, np.int64), -math.inf
        for start in range(0, len(ids), PAGE):
            page = postings[:, start:start + PAGE]
            at = np.flatnonzero(ids[start:start + PAGE] != own)
            essential = next(iter(np.flatnonzero(rest < least)), len(terms))
            scores = (query[terms[:essential]] @ page[terms[:essential]])[at]
            while essential < len(terms):
                competitive = scores + rest[essential] >= least
                at, scores = at[competitive], scores[competitive]
                more = terms[essential:essential + 8]
                scores = scores + query[more] @ page[np.ix_(more, at)]
                essential += len(more)
            best, best_ids = np.append(best, scores), np.append(best_ids, ids[start:start + PAGE][at])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
            if len(best) == k:
                least = best[-1]
        found.append((np.full(len(best), own), best_ids, best))
    return (np.concatenate(column) for column in zip(*found))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors with the highest inner products for each query.

    Both tables have ``vec_id`` (long) and ``embedding`` (array of float or double); components x
    count as floor(``scale`` * x), so scores are exact. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; of equal scores the smaller ``vec_id`` comes first. A query is compared
    with all vectors of its length but those with its own id.

    Rows with a NULL id, and vectors that are NULL or hold NULL or non-finite components, take no
    part. A repeated query counts once; repeated vectors are all listed. Empty tables give an
    empty result. Queries meet vectors in blocks: each block of queries visits every shard.
    """
    def numbered(table: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        table = table.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        parts = max(1, math.ceil(table.count() / size))
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        return table.select("vec_id", whole.alias("embedding"), F.size("embedding").alias("length"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(name)), parts

    queries, blocks = numbered(queries.dropDuplicates(["vec_id"]), BLOCK, "block")
    vectors, shards = numbered(vectors, SHARD, "shard")
    queries = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    vectors = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def matrix(table: pa.Table) -> np.ndarray:
        values = table.column("embedding").combine_chunks().flatten().to_numpy()
        values = values.reshape(len(table), -1)
        # Doubles add up whole numbers exactly below 2**53, and faster.
        small = values.size == 0 or np.abs(values).max() ** 2 * values.shape[1] < 2**50
        return values.astype(np.float64) if small else values.astype(object)

    def search(some: pa.Table, shard: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if len(some) and len(shard) and matrix(some).size:
            columns = search_shard(matrix(some), some.column("vec_id").to_numpy(),
                                   matrix(shard), shard.column("vec_id").to_numpy(), k)
        return pa.table({name: pa.array(np.asarray(column).astype(np.int64))
                         for name, column in zip(("query_id", "vec_id", "score"), columns)})

    keys = ["length", "block", "shard"]
    best = queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (best.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
