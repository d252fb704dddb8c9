"""Shared helpers for the two vector searches: input filtering and merging of partial results."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.arrays import unpack_lists
from shopweave.operators.ranking import keep_first, top_k

Hits = tuple[np.ndarray, np.ndarray]


def all_finite(vector_col: str) -> Column:
    """Check that a vector is not null and has no null, infinite or NaN component."""
    return F.coalesce(
        F.forall(vector_col, lambda x: F.abs(x) < float("inf")), F.lit(False)
    )


def deduplicate_vectors(vectors: DataFrame, is_valid: Column) -> DataFrame:
    """Return the valid rows as (vec_id, embedding), keeping the vector that sorts first per id."""
    valid_df = vectors.filter(is_valid & F.col("vec_id").isNotNull())
    valid_df = valid_df.select(F.col("vec_id").cast("bigint"), "embedding")
    return keep_first(valid_df, ["vec_id"], ["embedding"])


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum embedding dimension."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, width or 0


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Build a matrix with one row per vector, zero-padded to ``width``."""
    values, offsets = unpack_lists(vectors)
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def top_k_by_cost(ids: np.ndarray, costs: np.ndarray, k: int) -> Hits:
    """Return the ``k`` lowest-cost ids and their costs, breaking ties by ascending id."""
    if len(ids) > k:
        within_cutoff = costs <= np.partition(costs, k - 1)[k - 1]
        ids = ids[within_cutoff]
        costs = costs[within_cutoff]
    order = np.lexsort((ids, costs))[:k]
    return ids[order], costs[order]


def hits_table(query_ids: np.ndarray, hits: Iterable[Hits]) -> pa.Table:
    """Flatten the (ids, scores) of one or more queries into (query_id, vec_id, score) rows."""
    ids, scores = zip(*hits, strict=True)
    repeated_query_ids = np.repeat(query_ids, [len(hit_ids) for hit_ids in ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def merge_top_k(hits: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` hits per query across all shards, breaking ties by ascending id."""
    top_hits = top_k(hits, ["query_id"], [order_by, "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")
