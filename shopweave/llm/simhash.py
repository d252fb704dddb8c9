"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first. The 64 bits are split into blocks, and two fingerprints within
the Hamming radius differ in at most ``radius`` blocks. Bucketing by every combination of all but
``radius`` blocks therefore misses no match. Each bucket is compared using bit slicing, and each
task emits only a spanning forest of its matches instead of every pair.
"""

from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopweave.llm.arrays import to_byte_strings, run_start_mask
from shopweave.llm.bit_slices import find_pairs_within_radius
from shopweave.llm.documents import (
    ROW_KEY,
    to_keyed_rows,
    sanitize_text,
    deduplicate_hot_keys,
)
from shopweave.llm.runtime import apply_batch_udf, configure_session
from shopweave.llm.sharding import shard_count
from shopweave.operators.joins import skew_join
from shopweave.operators.lineage import materialize, materialize_with_count
from shopweave.operators.ranking import keep_first
from shopweave.social.components import find_component_leaders

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
# Blocking keys are sized so that uniformly distributed fingerprints give buckets no larger than this.
_BUCKET_ROWS = 4096


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    cell_rows: int = 1 << 15,
) -> DataFrame:
    """Return each row's doc_id, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of fingerprints that differ in at most ``radius`` bits. Null
    and blank texts have fingerprint 0 and are matched like any other. Duplicate rows each produce
    an output row. ``component_id`` is null only if every id in the group is null.
    """
    fingerprinted = materialize(
        documents.select(
            "doc_id", _fingerprint_column(documents, "text", shingle_words)
        )
    )
    representatives = _find_group_representatives(
        fingerprinted, "doc_id", radius, cell_rows
    )
    return skew_join(fingerprinted, representatives, "fingerprint").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    cell_rows: int = 1 << 15,
) -> DataFrame:
    """Keep exactly one unmodified row from each of the ``near_duplicate_groups``.

    The row with the group's minimum id is kept. Ties are broken by row content.
    """
    keyed = to_keyed_rows(documents)
    fingerprints = _fingerprint_column(keyed, "row.text", shingle_words)
    fingerprinted = materialize(
        keyed.select(F.struct(*ROW_KEY).alias("key"), fingerprints)
    )
    representatives = _find_group_representatives(
        fingerprinted, "key", radius, cell_rows
    )
    keys_to_keep = materialize(
        representatives.filter("first = own_first").select("first.*")
    )
    key_counts = fingerprinted.select("key.*").groupBy(*ROW_KEY).count()
    tiebreakers = [F.to_json(F.col("row").dropFields("text"))]
    candidates = deduplicate_hot_keys(keyed, key_counts, tiebreakers).join(
        keys_to_keep, ROW_KEY, "left_semi"
    )
    # The join and the deduplication use the same key, so they share one shuffle.
    return keep_first(candidates, ROW_KEY, tiebreakers).select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_spanning_edges(
    fingerprints: DataFrame, num_fingerprints: int, radius: int, cell_rows: int
) -> DataFrame:
    """Return (node, neighbor) edges with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be distinct. Buckets are hash-partitioned into cells of about
    ``cell_rows`` rows. A skewed cell is split into slices, and each pair of slices is compared as a
    separate tile, which keeps task size bounded.
    """
    configure_session(fingerprints.sparkSession)
    masks = build_blocking_masks(num_fingerprints, radius)
    num_cells = shard_count(num_fingerprints * len(masks), cell_rows)
    mask_column = F.explode(
        F.array(*(F.lit(mask).cast("bigint") for mask in masks))
    ).alias("mask")
    cell_id = F.pmod(F.xxhash64("mask", F.expr("fingerprint & mask")), F.lit(num_cells))
    entries = fingerprints.select("fingerprint", mask_column).withColumn(
        "cell", cell_id
    )

    num_slices = F.ceil(F.count("*") / (2 * cell_rows)).alias("slices")
    sliced = entries.join(
        materialize(entries.groupBy("cell").agg(num_slices)), "cell"
    ).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), slices) AS own",
        "explode(sequence(0, slices - 1)) AS other",
    )
    tiles = sliced.selectExpr(
        "cell",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "mask",
        "fingerprint",
    )

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            np.asarray(tile["fingerprint"]), np.asarray(tile["mask"]), radius
        )

    forests = tiles.groupBy("cell", "low", "high").applyInArrow(
        build_tile_forest, "a bigint, b bigint"
    )
    symmetrize_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    return forests.selectExpr(symmetrize_expr).toDF("node", "neighbor").distinct()


def build_blocking_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any pair within ``radius`` matches under at least one."""
    if not 0 <= radius < 32:
        raise ValueError("The radius must be between 0 and 31 bits.")
    num_blocks = radius + 1
    while num_blocks < 64 and num_fingerprints > _BUCKET_ROWS * 2 ** (
        64 * (num_blocks - radius) / num_blocks
    ):
        num_blocks += 1
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << stop) - (1 << start) for start, stop in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _fingerprint_column(documents: DataFrame, text: str, shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint(text_bytes, shingle_words)
                for text_bytes in to_byte_strings(texts)
            ],
            "int64",
        )

    column = apply_batch_udf(
        documents.sparkSession, fingerprint_batch, "bigint", sanitize_text(text)
    )
    return column.alias("fingerprint")


def _find_group_representatives(
    fingerprinted: DataFrame, key: str, radius: int, cell_rows: int
) -> DataFrame:
    """Return each distinct fingerprint's minimum key (``own_first``) and its group's (``first``)."""
    fingerprints, num_fingerprints = materialize_with_count(
        fingerprinted.groupBy("fingerprint").agg(F.min(key).alias("own_first"))
    )
    leaders = find_component_leaders(
        find_spanning_edges(fingerprints, num_fingerprints, radius, cell_rows)
    )
    members = materialize(
        fingerprints.join(leaders.toDF("fingerprint", "leader"), "fingerprint")
    )
    group_min_keys = members.groupBy("leader").agg(F.min("own_first").alias("first"))
    representatives = skew_join(members, group_min_keys, "leader").select(
        "fingerprint", "first"
    )
    return fingerprints.join(representatives, "fingerprint", "left").withColumn(
        "first", F.coalesce("first", "own_first")
    )


def _build_spanning_forest(
    fingerprints: np.ndarray, masks: np.ndarray, radius: int
) -> pa.Table:
    """Run union-find on the matches in each bucket and return (fingerprint, root) edges."""
    order = np.lexsort((fingerprints, fingerprints & masks, masks))
    fingerprints = fingerprints[order]
    masks = masks[order]
    bucket_ids = np.cumsum(run_start_mask(masks, fingerprints & masks))
    bucket_stops = np.searchsorted(bucket_ids, bucket_ids, side="right")

    roots = np.arange(len(order))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), bucket_stops, radius
    ):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    has_parent = roots != np.arange(len(order))
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )
