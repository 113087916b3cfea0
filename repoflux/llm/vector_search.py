"""Exact top-k inner products with vector-approximation files.

Each component is also kept as a one-byte cell. The cells of all vectors give an upper
bound of every score; exact vectors are then read from the highest bound down, until
the k-th best score found is above all bounds that are left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
CELLS = 256
#: Vectors and queries that meet in one task.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
_QUERIES_AT_ONCE = 64
#: Vectors with larger scaled components travel as 64-bit integers, others as 32-bit ones.
_LARGEST_NARROW = 1 << 22


class ApproximationFile:
    """The cells of a block of integer vectors beside the vectors themselves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = vectors.min(axis=0)
        self.width = (vectors.max(axis=0) - self.low) // CELLS + 1
        self.cells = ((self.vectors - self.low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Highest score that each vector's cells allow, for each query (queries, vectors)."""
        from_cells = (queries * self.width).astype(float) @ self.cells.T.astype(float)
        highest = queries @ self.low + np.maximum(queries, 0) @ (self.width - 1)
        return from_cells.astype(np.int64) + highest[:, None]

    def best(self, query_id: int, query: np.ndarray, bounds: np.ndarray, k: int) -> tuple:
        """Ids and scores of the k best vectors, ties to smaller ids."""
        order = np.argsort(-bounds, kind="stable")
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        read, step = 0, 4 * k
        while read < len(order):
            if len(scores) == k and scores[-1] > bounds[order[read]]:
                break
            some = order[read : read + step]
            read, step = read + step, 2 * step
            some = some[self.ids[some] != query_id]
            ids = np.concatenate([ids, self.ids[some]])
            scores = np.concatenate([scores, self.vectors[some] @ query])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
        return ids, scores


def _best_of_large(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple:
    """The same as ``ApproximationFile.best`` for components whose products pass 2^53.

    Floating-point scores and their largest rounding error choose the vectors that may be
    among the k best; those are scored with integers of any size. A score that does not
    fit into 64 bits raises an OverflowError.
    """
    others = ids != query_id
    ids, vectors = ids[others], vectors[others]
    numbers, question = vectors.astype(float), query.astype(float)
    about = numbers @ question
    error = np.abs(numbers) @ np.abs(question) * (len(query) + 4) * 2.0**-52
    if len(ids) > k:
        near = about + error >= np.partition(about - error, -k)[-k]
        ids, vectors = ids[near], vectors[near]
    scores = vectors.astype(object) @ query.astype(object)
    top = sorted(range(len(ids)), key=lambda at: (-scores[at], ids[at]))[:k]
    return ids[top], np.array([scores[at] for at in top], np.int64)


def _exact_in_floats(vectors: np.ndarray, queries: np.ndarray) -> bool:
    """Whether all scores, and the bounds from cells, are whole numbers below 2^53."""
    largest = [max(int(m.max()), -int(m.min())) for m in (vectors, queries)]
    return vectors.shape[1] * (2 * largest[0] + CELLS) * largest[1] < 1 << 53


def _matrix(rows: pa.Table) -> np.ndarray:
    column = rows["vector"]
    if rows["large"].null_count < len(rows):
        column = pc.coalesce(rows["large"], column.cast(rows["large"].type))
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.int64).reshape(len(column), -1)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k vectors of highest score for each query: query_id, rank, vec_id, score.

    Components are scaled by 1024 and rounded down; scores are integer inner
    products, exact for components of any size; one that does not fit into 64 bits raises
    an error, as does a scaled component. A query never finds its own id. Rows without an id, and vectors that
    are null, empty or hold a null or non-finite component, take no part; vectors only
    meet queries of their length. Of queries with equal ids one is used. Queries meet
    vectors in blocks of bounded size, each of which returns k rows a query at most.
    """

    def scaled(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        is_large = F.exists(vector, lambda x: F.abs(x.cast("double") * SCALE) > _LARGEST_NARROW)

        def whole(x: Column) -> Column:
            number = x.cast("double") * SCALE
            too_large = F.raise_error(F.lit("vector component does not fit into 64 bits")).cast("long")
            return F.when(F.abs(number) < 2.0**63, F.floor(number)).otherwise(too_large)

        return rows.where(
            F.col(id_col).isNotNull() & (F.size(vector) > 0) & _usable(vector)
        ).select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.when(
                ~is_large, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
            ).alias("vector"),
            F.when(is_large, F.transform(vector, whole)).alias("large"),
            F.size(vector).alias("length"),
        )

    def dealt(rows: DataFrame, name: str, n_blocks: int) -> DataFrame:
        return rows.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(n_blocks)).cast("int"))

    def everywhere(rows: DataFrame, name: str, n_blocks: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    asked = scaled(queries).dropDuplicates(["vec_id"])
    n_blocks = -(-vectors.count() // BLOCK_VECTORS) or 1
    n_query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    keys = ["length", "block", "query_block"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            vec_ids, numbers = left["vec_id"].to_numpy(), _matrix(left)
            query_ids, questions = right["vec_id"].to_numpy(), _matrix(right)
            if not _exact_in_floats(numbers, questions):
                for query_id, question in zip(query_ids, questions):
                    ids, scores = _best_of_large(vec_ids, numbers, query_id, question, k)
                    found.append((np.full(len(ids), query_id), ids, scores))
                query_ids = query_ids[:0]
            file = ApproximationFile(vec_ids, numbers) if len(query_ids) else None
            for at in range(0, len(query_ids), _QUERIES_AT_ONCE):
                some = slice(at, at + _QUERIES_AT_ONCE)
                bounds = file.bounds(questions[some])
                for query_id, question, bound in zip(query_ids[some], questions[some], bounds):
                    ids, scores = file.best(query_id, question, bound, k)
                    found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)

    blocks = everywhere(dealt(scaled(vectors), "block", n_blocks), "query_block", n_query_blocks)
    questions = everywhere(dealt(asked, "query_block", n_query_blocks), "block", n_blocks)
    found = (
        blocks.groupBy(*keys)
        .cogroup(questions.groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
