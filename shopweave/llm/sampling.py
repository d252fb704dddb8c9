"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from collections import Counter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopweave.llm.documents import sanitize_text
from shopweave.operators.lineage import materialize


class Example(NamedTuple):
    text: str
    label: Any
    # Sample weight: the number of distinct texts with this label that the example represents.
    weight: float


def sampling_columns() -> list[Column]:
    """Return the hash and size columns that let ``bounded_sample`` avoid shuffling full texts."""
    return [
        F.xxhash64(sanitize_text()).alias("draw"),
        F.octet_length(sanitize_text()).alias("size"),
    ]


def bounded_sample(
    metadata: DataFrame, documents: DataFrame, max_rows: int, max_bytes: int
) -> list[Example]:
    """Sample up to ``max_rows`` whole texts totalling at most ``max_bytes``, in random order.

    ``metadata`` has a ``label`` and the ``sampling_columns`` for each labelled document. Sampling
    is stratified by interleaving labels, so rare labels are well represented. Duplicate texts count
    once, and empty texts and null labels are excluded. The result is deterministic regardless of
    row order or partitioning.
    """
    metadata = materialize(metadata.filter("label IS NOT NULL AND size > 0").distinct())
    label_counts = materialize(
        metadata.groupBy("label").agg(F.count("*").alias("total"))
    )
    # Estimate each text's rank within its label when ordered by hash.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("total")
    candidates = metadata.join(label_counts, "label").filter(
        approx_rank <= 2 * max_rows
    )

    sampled, remaining_bytes = [], max_bytes
    for row in (
        candidates.orderBy(approx_rank, "draw", "label").limit(max_rows).collect()
    ):
        if row.size <= remaining_bytes:
            sampled.append(row)
            remaining_bytes -= row.size

    sampled_hashes = pa.table(
        {"draw": pa.array([row.draw for row in sampled], pa.int64())}
    )
    texts = (
        documents.select(sampling_columns()[0], sanitize_text())
        .join(
            F.broadcast(documents.sparkSession.createDataFrame(sampled_hashes)),
            "draw",
            "left_semi",
        )
        .distinct()
    )
    text_by_hash = dict(texts.collect())
    sample_counts = Counter(row.label for row in sampled)
    return [
        Example(text_by_hash[row.draw], row.label, row.total / sample_counts[row.label])
        for row in sampled
    ]
