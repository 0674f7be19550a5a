"""Exact top-k search by inner product with a table of pivot distances.

Vectors are searched as integers, floor(1024 x) of each component. Distances
from every vector to a few pivots are worked out once per block. For a query,
the triangle inequality turns them into a lower bound on each distance, and so
into an upper bound on each inner product. Candidates are scored in the order
of their bounds until no bound reaches the k-th best score, so the result is
exact whatever the pivots.

Queries and vectors meet in blocks of bounded size, each pair of blocks in a
task of its own.

Defined results for odd rows: vectors that are null, or hold a null or a
component for which 1024 x is not finite, take no part; scores that a long
cannot hold count as the nearest long; vectors of different lengths are never
compared; rows that repeat an id are candidates
each, but not for a query of that id; an empty table gives an empty result.
Columns other than id and vector are not read.
"""

from __future__ import annotations

from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import ship_package
from tessera.sources.tables import read_table

PIVOTS = 32
VECTORS_PER_BLOCK = 8_192
QUERIES_PER_BLOCK = 4_096
STEP = 256
LARGE = 1 << 20  # vectors with larger whole numbers are compared one by one
FOUND = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(1024.0 * flat).reshape(len(column), dims)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query, vector, score) of vectors in a block, each query's k best among them."""
    large, asks_large = (np.abs(m).max(1, initial=0) >= LARGE for m in (vectors, queries))
    pivots = pivots[np.abs(pivots).max(1, initial=0) < LARGE]
    return (_search(ids[~large], vectors[~large], query_ids[~asks_large], queries[~asks_large], pivots, k)
            + _search_large(ids[large], vectors[large], query_ids, queries, k)
            + _search_large(ids[~large], vectors[~large], query_ids[asks_large], queries[asks_large], k))


def _search_large(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """The k best by comparing all, in whole numbers of any size."""
    whole = [(i, [int(x) for x in v]) for i, v in zip(ids.tolist(), vectors.tolist())]
    found = []
    for query_id, query in zip(query_ids.tolist(), queries.tolist() if whole else []):
        query = [int(x) for x in query]
        scores = ((-max(-1 << 63, min((1 << 63) - 1, sum(map(int.__mul__, query, v)))), i)
                  for i, v in whole if i != query_id)
        found += [(query_id, i, -score) for score, i in nsmallest(k, scores)]
    return found


def _search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
            pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best by the bounds that pivots give; ties go to the smaller id."""
    exact = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * vectors.shape[1] < 2 ** 52
    if not exact:  # sums that doubles cannot hold: whole numbers, more slowly
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    real = vectors.astype(np.float64)
    table, norms = _distances(real, pivots), (real * real).sum(1)
    to_pivots = _distances(queries.astype(np.float64), pivots)
    found = []
    for query_id, query, near in zip(query_ids, queries, to_pivots):
        norm = float((query.astype(np.float64) ** 2).sum())
        least = np.abs(table - near).max(1, initial=0)
        # The slack covers rounding, which is far below one part in a billion.
        bound = (norm + norms - least * least) / 2 + 1 + 1e-9 * (norm + norms)
        bound[ids == query_id] = -np.inf
        by_bound = np.argsort(-bound)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(ids), STEP):
            rows = by_bound[at:at + STEP]
            rows = rows[bound[rows] > -np.inf]
            if not len(rows) or len(best) == k and bound[rows[0]] < best[-1]:
                break
            best = np.concatenate([best, (vectors[rows] @ query).astype(np.int64)])
            best_ids = np.concatenate([best_ids, ids[rows]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found += zip([int(query_id)] * len(best), best_ids.tolist(), best.tolist())
    return found


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the k best other vectors for each row where ``is_query``."""
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(1024 * x.cast("double")) < float("inf"), F.lit(False)))
    usable_rows = vectors.filter(usable & F.col("vec_id").isNotNull()).select(
        "vec_id", "embedding", F.size("embedding").alias("dims"), is_query.alias("is_query"))
    sizes = usable_rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).first()
    blocks, query_blocks = 1 + sizes["n"] // VECTORS_PER_BLOCK, 1 + sizes["q"] // QUERIES_PER_BLOCK
    pivots = [r["embedding"] for r in
              usable_rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("embedding").limit(PIVOTS).collect()]

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    one_of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    stored = usable_rows.select("vec_id", "embedding", "dims", one_of(blocks).alias("block"),
                                every(query_blocks).alias("query_block"))
    asked = usable_rows.filter("is_query").select("vec_id", "embedding", "dims", every(blocks).alias("block"),
                                                  one_of(query_blocks).alias("query_block"))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        rows = []
        if len(block) and len(queries):
            dims = block["dims"][0].as_py()
            same = [p for p in pivots if len(p) == dims]
            rows = search_block(
                block["vec_id"].to_numpy(), _matrix(block["embedding"], dims),
                queries["vec_id"].to_numpy(), _matrix(queries["embedding"], dims),
                np.floor(1024.0 * np.array(same, np.float64).reshape(len(same), dims)), k)
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))],
                        ["query_id", "vec_id", "score"])

    keys = ["dims", "block", "query_block"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    return top_k(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
