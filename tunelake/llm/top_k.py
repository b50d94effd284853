"""Exact top-k inner-product search using columnar branch and bound.

Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed data" (2002).
Queries and candidates are hash-partitioned into blocks, and each pair of blocks (a tile) is a bounded unit
of work, so neither side is broadcast. Candidate blocks use a columnar layout. Scores are accumulated a few
dimensions at a time, and a candidate is pruned once its upper bound falls below the top-k threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from tunelake.llm.arrays import flatten_lists
from tunelake.operators.skew import repartition_for_fanout

_INT64_INFO = np.iinfo(np.int64)
_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"
# Small enough that a batch's scores against one candidate block fit in the CPU cache.
_QUERIES_PER_BATCH = 16
# Below this fraction of unpruned pairs, gathering their components is cheaper than a dense matrix product.
_SPARSE_THRESHOLD = 1 / 16
_GROUPS_PER_RESULT = 6


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component x to the long floor(scale * x). Return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    query_block: int = 4096,
    candidate_block: int = 8192,
    dimension_block: int = 8,
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all of them if there are fewer.

    Both inputs need a `vec_id` and an integer `vector`. The result has `query_id`, a 1-based `rank`,
    `vec_id` and `score`, with ties broken by the smaller id. Rows with a null id, vector or component are
    dropped, and self-matches (same id) are excluded. Duplicate queries are deduplicated, while duplicate
    candidates are ranked separately. Shorter vectors are zero-padded. Scores are exact, clamped to the
    int64 range. The block sizes bound per-task memory and don't affect the result.
    """
    if min(k, query_block, candidate_block, dimension_block) < 1:
        raise ValueError("k and the block sizes must be positive")
    grid_rows = math.ceil(queries.count() / query_block) or 1
    grid_cols = math.ceil(candidates.count() / candidate_block) or 1

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, dimension_block)

    tiled_queries = _assign_tiles(
        _filter_valid_vectors(queries).distinct(), "row", grid_rows, "column", grid_cols
    )
    tiled_candidates = _assign_tiles(
        _filter_valid_vectors(candidates), "column", grid_cols, "row", grid_rows
    )
    tile_top_k = (
        tiled_queries.groupBy("row", "column")
        .cogroup(tiled_candidates.groupBy("row", "column"))
        .applyInArrow(search, _RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _assign_tiles(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash-partition vectors into blocks and replicate each block once per block of the other side."""
    hashed = vectors.withColumn("hash", xxhash64("vec_id", "vector"))
    bucketed = hashed.withColumn(block_col, pmod("hash", lit(num_blocks)).cast("int"))
    return repartition_for_fanout(
        bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        ),
        "row",
        "column",
    )


class VerticalBlock:
    """Columnar block of candidate vectors, with precomputed residual norms for each step.

    Dimensions are sorted by descending sum of squares. Components are integers, stored as floats or
    Python ints. `products` counts the multiplications performed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, step: int):
        self._ids = ids
        self._steps = [
            slice(start, start + step) for start in range(0, vectors.shape[1], step)
        ]
        self._order = np.argsort(-np.square(vectors.astype(float)).sum(axis=0))
        self._columns = np.ascontiguousarray(vectors.T[self._order])
        self._remaining = self._remaining_norms(self._columns)
        self.products = 0

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top `k` matches in rank order, as (query row indices, candidate ids, scores).

        Each step is a dense matrix product until most pairs are pruned. The remaining pairs are then
        compacted into a sparse list, which is pruned further at each step.
        """
        query_cols = np.ascontiguousarray(queries.T[self._order])
        steps = zip(self._steps, self._remaining_norms(query_cols), self._remaining)
        scores = np.zeros((len(query_ids), len(self._ids)), query_cols.dtype)
        thresholds = np.full(len(query_ids), -math.inf, query_cols.dtype)
        for dimensions, query_norms, candidate_norms in steps:
            scores += query_cols[dimensions].T @ self._columns[dimensions]
            self.products += scores.size * len(query_cols[dimensions])
            thresholds = np.maximum(
                thresholds,
                self._reached(query_ids, query_cols, scores, dimensions.stop, k),
            )
            is_active = (
                np.outer(query_norms, candidate_norms) >= thresholds[:, None] - scores
            )
            if np.count_nonzero(is_active) < _SPARSE_THRESHOLD * is_active.size:
                break

        query_idx, candidate_idx = np.nonzero(
            is_active & (query_ids[:, None] != self._ids)
        )
        scores = scores[query_idx, candidate_idx]
        for dimensions, query_norms, candidate_norms in steps:
            scores += self._partial(query_cols, dimensions, query_idx, candidate_idx)
            active_idx = np.flatnonzero(
                query_norms[query_idx] * candidate_norms[candidate_idx]
                >= thresholds[query_idx] - scores
            )
            query_idx = query_idx[active_idx]
            candidate_idx = candidate_idx[active_idx]
            scores = scores[active_idx]

        ids = self._ids[candidate_idx]
        scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        sorted_idx = np.lexsort((ids, ~scores, query_idx))
        top_idx = sorted_idx[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return query_idx[top_idx], ids[top_idx], scores[top_idx]

    def _reached(
        self,
        query_ids: np.ndarray,
        query_cols: np.ndarray,
        scores: np.ndarray,
        next_dim: int,
        k: int,
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score by fully scoring the top candidate of each group."""
        num_groups = min(_GROUPS_PER_RESULT * k, len(self._ids))
        if num_groups <= k:
            return np.full(len(query_ids), -math.inf, scores.dtype)
        group_size = len(self._ids) // num_groups
        query_idx = np.arange(len(query_ids))[:, None]
        top_idx = scores[:, : num_groups * group_size].reshape(
            -1, num_groups, group_size
        ).argmax(axis=2) + group_size * np.arange(num_groups)
        full_scores = scores[query_idx, top_idx] + self._partial(
            query_cols, slice(next_dim, None), query_idx, top_idx
        )
        # Scores are clamped to the int64 range, so those at a limit tie with all scores beyond it.
        full_scores[
            (self._ids[top_idx] == query_ids[:, None])
            | (full_scores <= _INT64_INFO.min)
        ] = -math.inf
        return np.minimum(np.sort(full_scores)[:, -k], _INT64_INFO.max)

    def _partial(
        self,
        query_cols: np.ndarray,
        dimensions: slice,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
    ) -> np.ndarray:
        products = query_cols[dimensions].take(query_idx, axis=1) * self._columns[
            dimensions
        ].take(candidate_idx, axis=1)
        self.products += products.size
        return products.sum(axis=0)

    def _remaining_norms(self, columns: np.ndarray) -> np.ndarray:
        """Return the residual L2 norms after each step, which bound the remaining score by Cauchy-Schwarz."""
        squares = np.pad(np.square(columns.astype(float)), ((0, 1), (0, 0)))
        suffix_sums = np.cumsum(squares[::-1], axis=0)[::-1].take(
            [step.stop for step in self._steps], 0, mode="clip"
        )
        # The margin covers rounding error in the norms and their products, so ties are never pruned.
        return (np.sqrt(suffix_sums) * (1 + 1e-6)).astype(columns.dtype)


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, step: int
) -> pa.Table:
    results = [np.zeros((4, 0), np.int64)]
    if query_table.num_rows and candidate_table.num_rows:
        queries, candidates = _to_matrices(query_table, candidate_table)
        block = VerticalBlock(candidate_table["vec_id"].to_numpy(), candidates, step)
        query_ids = query_table["vec_id"].to_numpy()
        query_hashes = query_table["hash"].to_numpy()
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            query_idx, ids, scores = block.best(query_ids[batch], queries[batch], k)
            results.append(
                np.stack(
                    [
                        query_ids[batch][query_idx],
                        query_hashes[batch][query_idx],
                        ids,
                        scores,
                    ]
                )
            )
    return pa.table(
        list(np.hstack(results)), ["query_id", "query_hash", "vec_id", "score"]
    )


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width, in the fastest dtype that keeps scores exact."""
    flattened = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = [np.zeros((table.num_rows, width), np.int64) for table in tables]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    # No partial sum exceeds the product of the norms, and no difference of two sums exceeds twice that.
    score_bound = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max(initial=1)
        for matrix in matrices
    )
    exact_dtype = next(
        (
            dtype
            for dtype in (np.float32, np.float64)
            if score_bound < 2.0 ** (np.finfo(dtype).nmant - 1)
        ),
        object,
    )
    return [matrix.astype(exact_dtype) for matrix in matrices]
