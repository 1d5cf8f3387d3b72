"""Exact nearest vectors by inner product, with columnar branch and bound.

Candidates lie in vertical layout, one row of a matrix per dimension.  A query
adds up its products a block of dimensions at a time.  What the dimensions left
can still add is at most the product of the two remaining norms, so after each
block the candidates that can no longer reach the query's best k are dropped
and the survivors compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 16
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 32_768  # queries that one broadcast holds; more are searched in further passes


def scaled_vectors(vectors: DataFrame, scale: int = 1024, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Columns vec_id and v: each component x as floor(scale * x).  Vectors that are NULL or empty, or hold
    NULL or non-finite components, are left out."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    kept = vectors.where(F.col(key).isNotNull() & (F.size(x) > 0) & finite)
    return kept.select(F.col(key).cast("bigint").alias("vec_id"), F.transform(x, lambda c: F.floor(c * F.lit(float(scale)))).alias("v"))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, best: list, block: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge a block of candidates (dimensions x candidates) into ``best``, each query's (scores, ids) so far."""
    dims = block.shape[0]
    cuts = range(0, dims, DIMENSION_BLOCK)
    left = np.sqrt(np.cumsum((block**2)[::-1], axis=0)[::-1])
    query_left = np.sqrt(np.cumsum((queries**2)[:, ::-1], axis=1)[:, ::-1])
    first = queries[:, :DIMENSION_BLOCK] @ block[:DIMENSION_BLOCK]
    for q, vector in enumerate(queries):
        scores, own = best[q]
        floor = scores[-1] if len(scores) == k else -np.inf
        alive, partial = np.flatnonzero(ids != query_ids[q]), first[q]
        partial = partial[alive]
        for cut in cuts:
            if cut:
                partial = partial + vector[cut : cut + DIMENSION_BLOCK] @ block[cut : cut + DIMENSION_BLOCK, alive]
            after = cut + DIMENSION_BLOCK
            # Rounding of the norms must not drop a candidate that ties with the last of the best.
            bound = partial + query_left[q, after] * left[after, alive] * (1 + 1e-9) + 1e-6 if after < dims else partial
            stays = bound >= floor
            alive, partial = alive[stays], partial[stays]
        scores, own = np.concatenate([scores, partial]), np.concatenate([own, ids[alive]])
        top = np.lexsort((own, -scores))[:k]
        best[q] = scores[top], own[top]


def _search(block, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for start in range(0, len(batch), CANDIDATE_BLOCK):
                part = batch.slice(start, CANDIDATE_BLOCK)
                vectors = part.column(1).flatten().to_numpy().astype(np.float64).reshape(len(part), -1)
                best_of_block(queries, query_ids, best, np.ascontiguousarray(vectors.T), part.column(0).to_numpy(), k)
        counts = [len(ids) for _, ids in best]
        if sum(counts):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, counts)), pa.array(np.concatenate([i for _, i in best])), pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))],
                ["query_id", "vec_id", "score"],
            )

    return search


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's k highest inner products: query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id.

    Both sides have columns vec_id and v, an integer array.  A query is not
    its own candidate.  Candidate rows with one vec_id count one by one; of
    query rows with one vec_id, one is searched.  A query meets only
    candidates with as many dimensions.  Products are exact while they stay
    below 2**53.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("vec_id").agg(F.min("v").alias("v"))
    shapes = queries.groupBy(F.size("v").alias("dims")).count().collect()  # one row per length of vector
    found = []
    for dims, count in shapes:
        same = candidates.where(F.size("v") == dims)
        wanted = queries.where(F.size("v") == dims)
        blocks = -(-count // (QUERY_BLOCK // 2))
        for number in range(blocks):
            # Blocks hold half of QUERY_BLOCK on average, so that no block exceeds it by chance.
            rows = wanted.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toPandas()
            held = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(np.int64), np.array(rows["v"].tolist(), np.float64).reshape(len(rows), dims)))
            if len(rows):
                found.append(same.select("vec_id", "v").mapInArrow(_search(held, k), "query_id long, vec_id long, score long"))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    partial = found[0]
    for more in found[1:]:
        partial = partial.unionAll(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
