"""Approximate nearest neighbours using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

Spark range-sorts all rows along each of several curves. A query's candidates are the rows within a
window around its position on any curve. Candidates are merged and reranked by exact distance.

The required window size depends on the data: a few dozen rows if it is clustered or lies near a
low-dimensional manifold, but a fraction of the whole table if it is uniformly distributed. The
window is therefore calibrated against a brute-force search.
"""

import logging
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.hilbert import Curves
from shopweave.llm.runtime import apply_model_udf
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
from shopweave.operators.ordered import running_sum

log = logging.getLogger(__name__)

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_TASK = 8192
_ROUNDING_TOLERANCE = 8 * np.finfo(float).eps
# Roles of the records sorted along the curves. Indexed rows sort last on equal keys, so that a
# query with many duplicates is positioned at those with the smallest ids.
_PROBE, _QUERY, _ROW = _ROLES = range(3)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    curves: int = 8,
    axes: int = 16,
    window: int | None = None,
    recall: float = 0.98,
    sample_rows: int = 256,
    page_rows: int = 8192,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as (query_id, rank, vec_id, score).

    Both DataFrames need ``vec_id`` and ``embedding``. The score is the double-precision Euclidean
    distance between the original vectors. A query never matches its own id, and returns all
    candidates if there are fewer than ``k``. Ties are broken by the smaller id.

    Every row is indexed on ``curves`` curves of ``axes`` dimensions, fitted on at most
    ``sample_rows`` rows. A query scans ``window`` rows on each side of its position. The default is
    the smallest window that achieves the target ``recall`` on the sampled rows.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped. Rows
    are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded. Other
    columns are ignored.
    """
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    row_count, width = _count_and_max_width(vectors, queries)
    if not row_count:
        return merge_top_k(
            vectors.sparkSession.createDataFrame([], _HITS_SCHEMA), F.asc("score"), k
        )

    probes = materialize(_sample(vectors, row_count, sample_rows))
    sample = np.unique(to_matrix(probes.toArrow()["embedding"], width, float), axis=0)
    positions = _compute_curve_positions(
        Curves.fit(sample, curves, axes), [probes, queries, vectors]
    )
    if window is None:
        ground_truth = _brute_force_search(
            vectors, probes, k, row_count, width, page_rows
        )
        window = _min_window_for_recall(
            ground_truth, positions[_PROBE], positions[_ROW], recall
        )
        log.info(
            "A recall of %.2f needs a window of %d in %d rows.",
            recall,
            window,
            row_count,
        )
    window = max(window, k + 1)

    start = F.col("place") - window
    stop = F.col("place") + window
    pages = F.sequence(
        F.floor(F.greatest(start, F.lit(0)) / page_rows),
        F.floor((F.least(stop, F.lit(row_count)) - 1) / page_rows),
    )
    routed_queries = positions[_QUERY].join(queries, "vec_id")
    routed_queries = routed_queries.withColumns(
        {"first": start, "stop": stop}
    ).withColumn("page", F.explode(pages))
    rows = positions[_ROW].join(vectors, "vec_id")
    rows = rows.withColumn("page", F.floor(F.col("place") / page_rows))
    rerank = partial(_nearest_in_page, width=width, k=k)
    hits = visit_shards(
        rows, routed_queries, ["curve", "page"], _QUERIES_PER_TASK, rerank, _HITS_SCHEMA
    )
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return merge_top_k(unique_hits, F.asc("score"), k)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, page_rows: int = 8192
) -> DataFrame:
    """Compute the exact counterpart of ``nearest_neighbours`` with a blocked brute-force search."""
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    return _brute_force_search(
        vectors, queries, k, *_count_and_max_width(vectors, queries), page_rows
    )


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hit_count, total = joined.agg(F.count("rank"), F.count("*")).first()
    return hit_count / total if total else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_vectors(
        vectors, all_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    )


def _count_and_max_width(vectors: DataFrame, queries: DataFrame) -> tuple[int, int]:
    """Return the number of rows to index and the maximum vector length across both inputs."""
    row_count, width = count_and_width(vectors)
    return row_count, max(width, count_and_width(queries)[1])


def _sample(vectors: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    id_hash = F.xxhash64("vec_id")
    prefilter = (id_hash / 2.0**64 + 0.5) * row_count <= 2 * sample_size + 50
    return vectors.filter(prefilter).orderBy(id_hash).limit(sample_size)


def _compute_curve_positions(
    curves: Curves, vectors_by_role: list[DataFrame]
) -> list[DataFrame]:
    """Return one (curve, vec_id, place) DataFrame per role.

    ``place`` is the number of indexed rows that precede the record on that curve.
    """
    probes, queries, rows = (
        vectors_by_role[role].withColumn("role", F.lit(role)) for role in _ROLES
    )
    combined = probes.unionByName(queries).unionByName(rows)
    keys = apply_model_udf(
        rows.sparkSession,
        curves,
        Curves.keys_of_each,
        "array<binary>",
        F.col("embedding"),
    )
    keyed = materialize(
        combined.select("role", "vec_id", F.posexplode(keys).alias("curve", "key"))
    )
    is_indexed = (F.col("role") == _ROW).cast("bigint")
    running_counts = running_sum(
        keyed, ["curve"], ["key", "role", "vec_id"], is_indexed, "rows"
    )
    positions = materialize(
        running_counts.select(
            "role", "curve", "vec_id", (F.col("rows") - is_indexed).alias("place")
        )
    )
    return [positions.filter(F.col("role") == role).drop("role") for role in _ROLES]


def _min_window_for_recall(
    ground_truth: DataFrame,
    probe_positions: DataFrame,
    row_positions: DataFrame,
    recall: float,
) -> int:
    """Return the smallest window that achieves the target ``recall`` on the probe queries."""
    starts = probe_positions.toDF("curve", "query_id", "start")
    pairs = ground_truth.join(starts, "query_id").join(
        row_positions, ["curve", "vec_id"]
    )
    required_window = F.greatest(
        F.col("place") + 1 - F.col("start"), F.col("start") - F.col("place")
    )
    min_windows = pairs.groupBy("query_id", "vec_id").agg(
        F.min(required_window).alias("window")
    )
    window_sizes = [row.window for row in min_windows.collect()]
    return int(np.quantile(window_sizes or [0], recall, method="higher"))


def _brute_force_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    row_count: int,
    width: int,
    page_rows: int,
) -> DataFrame:
    """Hash-partition the rows into pages and scan every page in full for each query."""
    num_pages = shard_count(row_count, page_rows)
    page = F.pmod(F.xxhash64("vec_id"), F.lit(num_pages)).cast("int")
    rows = vectors.withColumns({"page": page, "place": F.lit(0)})
    routed_queries = queries.withColumns({"first": F.lit(0), "stop": F.lit(1)})
    routed_queries = routed_queries.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.lit(num_pages - 1)))
    )
    rerank = partial(_nearest_in_page, width=width, k=k)
    hits = visit_shards(
        rows, routed_queries, ["page"], _QUERIES_PER_TASK, rerank, _HITS_SCHEMA
    )
    return merge_top_k(hits, F.asc("score"), k)


def _nearest_in_page(page: pa.Table, visits: pa.Table, width: int, k: int) -> pa.Table:
    page = page.sort_by("place")
    ids = np.asarray(page["vec_id"])
    rows = to_matrix(page["embedding"], width, float)
    squared_norms = np.square(rows).sum(axis=1)

    def search_window(query_id: int, query: np.ndarray, start: int, stop: int) -> Hits:
        candidates = start + np.flatnonzero(ids[start:stop] != query_id)
        if len(candidates) > k:
            # Ranking by inner product is fast but subject to rounding error. Keep every row that
            # could be in the top k within that error, then compute its distance directly.
            estimates = (squared_norms[start:stop] - 2 * (rows[start:stop] @ query))[
                candidates - start
            ]
            error = (
                _ROUNDING_TOLERANCE
                * width
                * (squared_norms[candidates] + query @ query)
            )
            candidates = candidates[
                estimates - error <= np.partition(estimates + error, k - 1)[k - 1]
            ]
        return top_k_by_cost(
            ids[candidates], np.sqrt(np.square(rows[candidates] - query).sum(axis=1)), k
        )

    query_ids = np.asarray(visits["vec_id"])
    query_vectors = to_matrix(visits["embedding"], width, float)
    starts, stops = (
        np.searchsorted(page["place"], visits[bound]) for bound in ("first", "stop")
    )
    return hits_table(
        query_ids, map(search_window, query_ids, query_vectors, starts, stops)
    )
