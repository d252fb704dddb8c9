"""Exact top-k inner products from an impact-ordered index, score at a time (Anh and Moffat, 2006).

Each shard lists, for every dimension, the vectors that have a component there, in segments of
nearly equal value. A query reads segments from the largest impact down. It stops once the unread
segments provably cannot lift any but a few vectors into its top k, and scores those few exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.arrays import run_start_mask
from shopweave.llm.sharding import shard_count, visit_shards
from shopweave.llm.vectors import (
    Hits,
    all_finite,
    count_and_width,
    hits_table,
    top_k_by_cost,
    to_matrix,
    deduplicate_vectors,
    merge_top_k,
)
from shopweave.operators.lineage import materialize

# Number of impact levels on each side of zero, per dimension.
_IMPACT_LEVELS = 32
# A query scans its postings in this many equal batches, checking for early termination after each.
_SEARCH_ROUNDS = 8
# Stop scanning once at most 1 / _RESCORE_DIVISOR of the vectors remain candidates.
_RESCORE_DIVISOR = 32
_MAX_COMPONENT = 2**62
_MAX_SCORE = 2**63 - 1


class ImpactIndex:
    """Inverted index of segmented posting lists for one shard of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        self._reach = np.abs(vectors).max(axis=0, initial=0)
        bucket_widths = self._reach // _IMPACT_LEVELS + 1
        segments = (
            dimensions * (2 * _IMPACT_LEVELS) + values // bucket_widths[dimensions]
        )
        order = np.argsort(segments, kind="stable")
        starts = np.flatnonzero(run_start_mask(segments[order]))

        self._postings = np.split(rows[order], starts[1:])
        self._sizes = np.diff(starts, append=len(order))
        self._dimensions = dimensions[order[starts]]
        self._least = np.minimum.reduceat(values[order], starts).astype(float)
        self._most = np.maximum.reduceat(values[order], starts).astype(float)

    def search(self, query: np.ndarray, query_id: int, k: int) -> Hits:
        """Return the top ``k`` ids and their exact scores, excluding ``query_id``."""
        candidates, _ = self.possible_members(query, query_id, k)
        if np.abs(query.astype(float)) @ self._reach < _MAX_SCORE / 2:
            scores = self._vectors[candidates] @ query
        else:
            unclipped_scores = self._vectors[candidates].astype(object) @ query.astype(
                object
            )
            scores = unclipped_scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        ids, costs = top_k_by_cost(self._ids[candidates], -scores, k)
        return ids, -costs

    def possible_members(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, int]:
        """Return the candidate row indices and the number of postings read.

        The candidates are guaranteed to include the top ``k`` and any ties.
        """
        is_eligible = self._ids != query_id
        candidates = np.flatnonzero(is_eligible)
        rescore_threshold = max(k, len(is_eligible) // _RESCORE_DIVISOR)

        weights = query[self._dimensions].astype(float)
        impacts = weights * (self._least + self._most) / 2
        quantisation_errors = np.abs(weights) * (self._most - self._least) / 2
        # Per-segment bound on the gap between a vector's true and accumulated contributions.
        error_bounds = np.abs(impacts) + quantisation_errors
        rounding_tolerance = 1e-9 * error_bounds.sum()

        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_sizes = np.cumsum(self._sizes[order])
        batch_bounds = np.linspace(
            0, cumulative_sizes.max(initial=0), _SEARCH_ROUNDS, endpoint=False
        )[1:]
        accumulators = np.where(is_eligible, 0.0, -np.inf)
        postings_read = 0
        for batch in filter(
            len, np.split(order, np.searchsorted(cumulative_sizes, batch_bounds))
        ):
            if len(candidates) <= rescore_threshold:
                break
            postings = np.concatenate(
                [self._postings[segment] for segment in batch.tolist()]
            )
            contributions = np.repeat(impacts[batch], self._sizes[batch])
            accumulators += np.bincount(postings, contributions, len(is_eligible))
            postings_read += len(postings)

            # A vector is in at most one segment per dimension, so its score is within ``margin`` of
            # its accumulator. Prune vectors whose upper bound is below the lower bound of k others.
            error_bounds[batch] = quantisation_errors[batch]
            max_error_per_dim = np.zeros(len(query))
            np.maximum.at(max_error_per_dim, self._dimensions, error_bounds)
            margin = max_error_per_dim.sum() + rounding_tolerance
            kth_score = np.partition(accumulators[candidates], -k)[-k]
            candidates = candidates[
                accumulators[candidates] + margin >= kth_score - margin
            ]
        return candidates, postings_read


def quantise(vector_col: str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, clamped to [-2 ** 62, 2 ** 62].

    Non-finite components become null.
    """

    def quantise_component(component: Column) -> Column:
        limit = F.lit(float(_MAX_COMPONENT))
        scaled = F.greatest(-limit, F.least(component.cast("double") * scale, limit))
        return F.when(F.abs(component) < float("inf"), F.floor(scaled))

    return F.transform(vector_col, quantise_component)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    postings_per_shard: int = 1 << 20,
    queries_per_task: int = 4096,
) -> DataFrame:
    """Each query's ``k`` highest inner products, exactly, as (query_id, rank, vec_id, score).

    Both frames have ``vec_id`` and an integer ``embedding``. A query never finds its own id, gets
    all candidates if there are fewer than ``k``, and ties go to the smaller id.

    A row takes no part if its id, its vector or a component is null. A score beyond 64 bits is
    reported and ranked as the nearest that fits. Of rows that share an id, the smallest vector
    counts. Shorter vectors are padded with zeros. Other columns are ignored.
    """
    is_valid = all_finite("embedding")
    vectors, queries = (
        materialize(deduplicate_vectors(df, is_valid)) for df in (vectors, queries)
    )
    row_count, width = count_and_width(vectors)
    num_shards = shard_count(row_count * width, postings_per_shard)

    routed_queries = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1))).alias("shard"),
        "vec_id",
        # Components beyond the longest indexed vector would only be multiplied by zero.
        F.slice("embedding", 1, width).alias("embedding"),
    )
    hits = visit_shards(
        vectors.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
        ),
        routed_queries,
        ["shard"],
        queries_per_task,
        partial(_search_shard, width=width, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    return merge_top_k(hits, F.desc("score"), k)


def _search_shard(shard: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    index = ImpactIndex(
        np.asarray(shard["vec_id"]), to_matrix(shard["embedding"], width, np.int64)
    )
    query_ids = np.asarray(queries["vec_id"])
    query_vectors = to_matrix(queries["embedding"], width, np.int64)
    return hits_table(
        query_ids, map(partial(index.search, k=k), query_vectors, query_ids)
    )
