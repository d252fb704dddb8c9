"""Shard a corpus to co-locate identical word windows, avoiding pairwise shard comparisons.

A window's anchor is its minimiser (Roberts et al., 2004): the lowest hash among its word n-grams.
Identical windows have the same anchor, so a window whose anchor occurs in no other document cannot
be a duplicate and is skipped. All windows that share an anchor use the routing key of one of them.
Adjacent anchors in duplicated text pick the same key, so they are shuffled as long passages.

Anchors only affect routing. A hash collision can shuffle extra text but never misses a duplicate.
Documents are keyed by ``holder``, a hash of the id and text, because the id alone may be null or
heavily skewed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopweave.llm.arrays import (
    to_binary_array,
    to_byte_strings,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from shopweave.llm.documents import HOT_KEY_THRESHOLD, ROW_KEY, deduplicate_hot_keys
from shopweave.llm.runtime import configure_session
from shopweave.llm.sharding import shard_count
from shopweave.operators.lineage import IterationCheckpointer, materialize

PASSAGES_SCHEMA = "shard bigint, doc_id bigint, text_hash bigint, start int, salted boolean, words string"

# Windows per document chunk. Each chunk has a routing key, and no span or passage crosses chunks.
_CHUNK_SIZE = 128
# A span is a run of consecutive windows, tagged with its anchor or its routing key (``home``).
_SPAN_FIELDS = [("start", "<i4"), ("windows", "u1"), ("holder", "<i8")]
_ANCHORED_SPAN_DTYPE = np.dtype([("anchor", "<u4"), *_SPAN_FIELDS])
_ROUTED_SPAN_DTYPE = np.dtype([("home", "<u4"), ("salted", "?"), *_SPAN_FIELDS])
_PACKED_SPANS_SCHEMA = "bucket bigint, size bigint, spans binary"


def shard_passages(
    texts: DataFrame, window: int, shard_words: int, checkpointer: IterationCheckpointer
) -> tuple[DataFrame, int]:
    """Return passages covering every candidate duplicate window, and the number of shards.

    ``texts`` has doc_id, text_hash and text columns, and the output follows ``PASSAGES_SCHEMA``.
    Identical windows share a shard unless they are frequent enough to overflow it, in which case
    they are spread across shards and marked ``salted``. Heavily duplicated rows are processed only
    once, since the result applies to all of their duplicates.
    """
    configure_session(texts.sparkSession)
    key_counts = materialize(
        texts.groupBy(*ROW_KEY, F.octet_length("text").alias("size")).count()
    )
    texts = deduplicate_hot_keys(texts, key_counts, ["text"]).withColumn(
        "holder", F.xxhash64(*ROW_KEY)
    )
    total_bytes = key_counts.selectExpr(
        f"sum(size * IF(count > {HOT_KEY_THRESHOLD}, 1, count))"
    ).first()[0]
    bucket_bytes = 32 * shard_words
    max_anchor_words = max(1, shard_words // 128)
    buckets = shard_count(total_bytes or 0, bucket_bytes)
    pack = partial(_pack_anchored_spans, window=window, buckets=buckets)
    packed_spans, _ = checkpointer.save(
        texts.select("holder", "text").mapInArrow(pack, _PACKED_SPANS_SCHEMA)
    )

    # Split buckets skewed by a hot anchor into sub-partitions. A sub-partition cannot determine
    # which anchors are shared, so all of its spans are salted and forwarded.
    num_parts = F.ceil(F.sum("size") / (4 * bucket_bytes)).alias("parts")
    partitioned = packed_spans.join(
        materialize(packed_spans.groupBy("bucket").agg(num_parts)), "bucket"
    )
    partitioned = partitioned.withColumn("part", F.pmod(F.xxhash64("spans"), "parts"))

    def route_partition(partition: pa.Table) -> pa.Table:
        spans = _unpack_spans(partition, _ANCHORED_SPAN_DTYPE)
        if partition["parts"][0].as_py() == 1:
            routed = _route_shared_spans(spans, window, max_anchor_words)
        else:
            routed = _build_routed_spans(
                spans, _salted_routing_keys(spans), salted=True
            )
        return pa.table(_pack_spans(routed["holder"] % buckets, routed))

    def merge_bucket_spans(bucket: pa.Table) -> pa.Table:
        return _merge_spans_by_document(
            _unpack_spans(bucket, _ROUTED_SPAN_DTYPE), window
        )

    routed_spans, _ = checkpointer.save(
        partitioned.groupBy("bucket", "part").applyInArrow(
            route_partition, _PACKED_SPANS_SCHEMA
        )
    )
    schema = "holder bigint, words bigint, spans binary"
    doc_spans, _ = checkpointer.save(
        routed_spans.groupBy("bucket").applyInArrow(merge_bucket_spans, schema)
    )
    shards = shard_count(doc_spans.agg(F.sum("words")).first()[0] or 0, shard_words)
    extract = partial(_extract_passages, window=window, shards=shards)
    return (
        texts.join(doc_spans.drop("words"), "holder").mapInArrow(
            extract, PASSAGES_SCHEMA
        ),
        shards,
    )


def find_anchored_spans(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return runs of same-anchor windows as (text index, start, window count, anchor) arrays."""
    hashes_per_text = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    offsets = lengths_to_offsets([len(hashes) for hashes in hashes_per_text])
    word_hashes = np.concatenate([*hashes_per_text, np.zeros(window, np.uint64)])

    # Eight-word n-grams rarely repeat by chance, and each one anchors several windows.
    ngram_size = min(window, max(8, window // 2))
    ngram_hashes = word_hashes
    for shift in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
        )
    anchors = ngram_hashes
    for shift in range(1, window - ngram_size + 1):
        anchors = np.minimum(anchors[:-1], ngram_hashes[shift:])

    text_indices, positions = expand_ranges(offsets[:-1], offsets[1:] - window + 1)
    anchors = anchors[positions]
    starts = positions - offsets[text_indices]
    span_offsets = np.flatnonzero(run_start_mask(anchors) | (starts % _CHUNK_SIZE == 0))
    window_counts = np.diff(span_offsets, append=len(positions))
    return (
        text_indices[span_offsets],
        starts[span_offsets],
        window_counts,
        mix64(anchors[span_offsets]),
    )


def _pack_anchored_spans(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, starts, window_counts, anchors = find_anchored_spans(
            to_byte_strings(batch["text"]), window
        )
        spans = _to_structured_array(
            _ANCHORED_SPAN_DTYPE,
            anchors,
            starts,
            window_counts,
            np.asarray(batch["holder"])[text_indices],
        )
        yield _pack_spans((anchors >> 32) % buckets, spans)


def _route_shared_spans(
    spans: np.ndarray, window: int, max_anchor_words: int
) -> np.ndarray:
    """Route shared-anchor spans, salting to roughly ``max_anchor_words`` per anchor and key."""
    spans = spans.take(np.argsort(spans["anchor"]))
    group_starts, group_ids = _group_sorted_keys(spans["anchor"])
    is_shared = np.logical_or.reduceat(
        spans["holder"] != spans["holder"][group_starts][group_ids], group_starts
    )
    spans = spans[is_shared[group_ids]]

    group_starts, group_ids = _group_sorted_keys(spans["anchor"])
    # Round up to a power of two so that adjacent anchors usually get the same salt count.
    skew_factors = np.maximum(
        np.add.reduceat(_span_word_counts(spans, window), group_starts)
        / max_anchor_words,
        1,
    )
    salt_counts = (2 ** np.ceil(np.log2(skew_factors))).astype(np.uint64)[group_ids]
    chunk_keys = _salted_routing_keys(spans)
    routing_keys = mix64(
        np.minimum.reduceat(chunk_keys, group_starts)[group_ids]
        + chunk_keys % salt_counts
    )
    return _build_routed_spans(spans, routing_keys, salted=salt_counts > 1)


def _salted_routing_keys(spans: np.ndarray) -> np.ndarray:
    return mix64(spans["holder"] + spans["start"] // _CHUNK_SIZE)


def _build_routed_spans(
    spans: np.ndarray, routing_keys: np.ndarray, salted: np.ndarray | bool
) -> np.ndarray:
    return _to_structured_array(
        _ROUTED_SPAN_DTYPE,
        routing_keys,
        salted,
        spans["start"],
        spans["windows"],
        spans["holder"],
    )


def _merge_spans_by_document(spans: np.ndarray, window: int) -> pa.Table:
    """Merge adjacent spans with the same routing key and return one row per document."""
    spans = spans.take(np.lexsort((spans["start"], spans["holder"])))
    stops = spans["start"] + spans["windows"]
    is_span_start = run_start_mask(
        spans["holder"], spans["home"], spans["salted"], spans["start"] // _CHUNK_SIZE
    )
    is_span_start[1:] |= spans["start"][1:] > stops[:-1]
    spans = spans[is_span_start]
    spans["windows"] = (
        np.maximum.reduceat(stops, np.flatnonzero(is_span_start)) - spans["start"]
    )

    doc_starts, _ = _group_sorted_keys(spans["holder"])
    word_counts = np.add.reduceat(_span_word_counts(spans, window), doc_starts)
    packed = to_binary_array(spans, np.append(doc_starts, len(spans)))
    return pa.table(
        {"holder": spans["holder"][doc_starts], "words": word_counts, "spans": packed}
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, passages = [], []
        texts_with_spans = zip(
            to_byte_strings(batch["text"]), to_byte_strings(batch["spans"]), strict=True
        )
        for row_index, (text, packed) in enumerate(texts_with_spans):
            words = text.split()
            for start, num_windows in np.frombuffer(packed, _ROUTED_SPAN_DTYPE)[
                ["start", "windows"]
            ].tolist():
                row_indices.append(row_index)
                passages.append(
                    b" ".join(words[start : start + num_windows + window - 1])
                )
        spans = _unpack_spans(batch, _ROUTED_SPAN_DTYPE)
        passage_batch = pa.record_batch(
            {
                "shard": spans["home"].astype(np.int64) % shards,
                "doc_id": batch["doc_id"].take(row_indices),
                "text_hash": batch["text_hash"].take(row_indices),
                "start": spans["start"].copy(),
                "salted": spans["salted"].copy(),
                "words": pa.array(passages, pa.string()),
            }
        )
        # After a ``holder`` hash collision, a row may get spans beyond the end of its text.
        yield passage_batch.filter(
            pa.array([bool(passage) for passage in passages], pa.bool_())
        )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _group_sorted_keys(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each group of equal keys, and the group id of each key."""
    is_group_start = run_start_mask(sorted_keys)
    return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1


def _span_word_counts(spans: np.ndarray, window: int) -> np.ndarray:
    return spans["windows"].astype(np.int64) + window - 1


def _pack_spans(buckets: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    """Pack spans into one ``_PACKED_SPANS_SCHEMA`` row per bucket to reduce shuffle overhead."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts, _ = _group_sorted_keys(buckets[order])
    offsets = np.append(bucket_starts, len(spans))
    return pa.record_batch(
        {
            "bucket": buckets[order[bucket_starts]].astype(np.int64),
            "size": np.diff(offsets) * spans.itemsize,
            "spans": to_binary_array(spans.take(order), offsets),
        }
    )


def _unpack_spans(rows: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(to_byte_strings(rows["spans"])), dtype)
