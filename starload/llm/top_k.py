"""Exact search for the vectors with the highest inner products, by sorted lists.

Every component is a list: the block's vectors sorted by it.  A query reads the lists in the order of
falling contributions to its score.  What has been read bounds each vector's score from below and above
(no-random-access aggregation).  Reading stops once at most an eighth of the vectors can still reach the
k-th best lower bound by their upper bound.  Only these are then scored in full.

Many queries read to one depth together: what a list has told of a vector is then the same for
all of them, so their bounds are matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.workers import find_package

#: Vectors, and queries, that meet in one task at a time.
BLOCK = 16384
#: Queries that read the lists together.
TOGETHER = 128
FOUND = "query_id long, vec_id long, score long"


def whole_components(column: str, scale: int = 256) -> Column:
    """Components as whole numbers, floor(scale * x); null if any is null or not finite."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


class SortedLists:
    """The vectors of a block, with one list per component from its smallest value to its largest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.values = vectors.astype(np.float32)
        self.lists = np.sort(self.values, axis=0)
        # Where reading is first checked: half of the lists, then where the queries before stopped.
        self.step = max(1, len(ids) // 16)
        self.depth = 8 * self.step
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest that each component can be, after ``depth`` entries of its list.

        The first half of the columns is for lists read from their largest value, where it adds most to
        a score, the second for those read from their smallest.  Each bound is the one on the score's side.
        """
        if depth not in self.known:
            high, low = self.lists[-depth], self.lists[depth - 1]
            least = np.hstack([np.where(self.values >= high, self.values, self.lists[0]),
                               np.where(self.values <= low, self.values, self.lists[-1])])
            most = np.hstack([np.maximum(self.values, high), np.minimum(self.values, low)])
            self.known[depth] = least.T.copy(), most.T.copy()
        return self.known[depth]

    def possible(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query, whether each vector may still be among its ``k`` best when reading stops."""
        n = len(self.ids)
        possible = self.ids != query_ids[:, None]
        if n <= k + 1:
            return possible
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float32)
        # The sums of two bounds may be off by the margin, as floats are rounded at each component.
        off = 2 * (weights.shape[1] + 3) * np.finfo(np.float32).eps
        margin = off * np.abs(weights).sum(1) * np.abs(self.lists[[0, -1]]).max(initial=0)
        reading, depth, stops = np.arange(len(queries)), self.depth, []
        while len(reading) and depth < n:
            least, most = self.read(depth)
            lower = weights[reading] @ least
            lower[self.ids == query_ids[reading, None]] = -np.inf
            enough = np.partition(lower, n - k, axis=1)[:, n - k] - margin[reading]
            possible[reading] &= weights[reading] @ most >= enough[:, None]
            done = possible[reading].sum(1) <= max(k, n // 8)
            stops += [depth] * int(done.sum())
            reading, depth = reading[~done], depth + self.step
        if stops:
            self.depth = sorted(stops)[len(stops) // 2]
        return possible

    def candidates(self, query_id: int, query: np.ndarray, k: int) -> np.ndarray:
        """Places of the vectors that may still be among one query's ``k`` best when reading stops."""
        return np.flatnonzero(self.possible(np.array([query_id]), query[None], k)[0])

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Rows of query id, vector id and score: the ``k`` best but the query's own, ties to smaller ids."""
        found = []
        for query_id, query, possible in zip(query_ids, queries, self.possible(query_ids, queries, k), strict=True):
            left = np.flatnonzero(possible)
            scores = self.vectors[left] @ query
            best = np.lexsort((self.ids[left], -scores))[:k]
            found.append(np.column_stack([np.full(len(best), query_id), self.ids[left][best], scores[best]]))
        return np.concatenate(found)


def _matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components of rows."""
    vectors = rows.column("v").combine_chunks().flatten().to_numpy()
    return rows.column("id").to_numpy(), vectors.reshape(rows.num_rows, -1)


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [np.empty((0, 3), np.int64)]
        if queries.num_rows and vectors.num_rows:
            lists, (ids, asking) = SortedLists(*_matrix(vectors)), _matrix(queries)
            for i in range(0, len(ids), TOGETHER):
                found.append(lists.top(ids[i:i + TOGETHER], asking[i:i + TOGETHER], k))
        columns = np.concatenate(found).T.copy()
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best vectors for each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``id`` and ``v``, an array of whole numbers up to 2**24 in size.  The score is the
    inner product.  A query doesn't find its own id, and only vectors of its length.  Ties
    go to smaller ids; a query with fewer candidates returns them all.  Null vectors and ids take no part.

    Both tables are dealt into blocks of about ``BLOCK`` rows.  Each pair of blocks meets in a group of
    its own, so memory doesn't grow with the tables, and returns k rows per query.
    """
    usable = "id is not null and v is not null and size(v) > 0"
    vectors, queries = (t.where(usable).select("id", "v", F.size("v").alias("dims"))
                        for t in (vectors, queries))
    n_vectors, n_queries = (max(1, -(-t.count() // BLOCK)) for t in (vectors, queries))

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows in their own block, once for each block of the other table."""
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))
                .groupBy("dims", "vector_block", "query_block"))

    find_package()
    found = (dealt(queries, "query_block", n_queries, "vector_block", n_vectors)
             .cogroup(dealt(vectors, "vector_block", n_vectors, "query_block", n_queries))
             .applyInArrow(_search(k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark, root: str) -> DataFrame:
    """The 5 best partners among all embeddings for every embedding whose id is divisible by 50."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet")
               .select(F.col("vec_id").alias("id"), whole_components("embedding").alias("v")))
    return exact_top_k(vectors, vectors.where("id % 50 = 0"), k=5)
