"""Cross-document line deduplication for boilerplate such as menus, footers and notices.

Each distinct line is identified by a 128-bit hash. Each shard of hashes is indexed by a minimal
perfect hash function over compact fingerprint and count arrays, using about six bytes per line.
Documents then probe this index. The line text itself is never shuffled or joined.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopweave.llm.arrays import RankedBits, to_byte_strings, lengths_to_offsets
from shopweave.llm.documents import (
    to_keyed_rows,
    doc_id_sort_key,
    from_keyed_rows,
    sanitize_text,
    with_struct_fields,
)
from shopweave.llm.perfect_hash import PerfectHash
from shopweave.llm.runtime import apply_batch_udf, shuffle_cleanup, apply_model_udf
from shopweave.llm.sharding import shard_count, visit_shards
from shopweave.operators.lineage import IterationCheckpointer

MAX_COUNT = 255

_SHARD_ARRAY_DTYPES = {
    "level_sizes": np.int64,
    "bits": np.uint64,
    "fingerprints": np.uint32,
    "counts": np.uint8,
    "owners": np.int64,
}
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)
_RESULT_SQL_TYPE = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
_PROBES_PER_TASK = 1 << 20


@dataclass
class LineShard:
    """Index shard with a 32-bit fingerprint and document count (capped at ``MAX_COUNT``) per line.

    ``owners`` holds the lowest doc_id for each line found in multiple documents, in slot order.
    """

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, counts: np.ndarray, owners: np.ndarray
    ) -> "LineShard":
        perfect_hash = PerfectHash.build(hashes)
        order = np.argsort(perfect_hash.slots(hashes))
        counts = np.minimum(counts[order], MAX_COUNT).astype(np.uint8)
        return cls(
            perfect_hash,
            _extract_fingerprints(hashes[order]),
            counts,
            owners[order][counts > 1],
        )

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> "LineShard":
        sizes, bits, *arrays = (
            np.frombuffer(row[name], dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        )
        return cls(PerfectHash(sizes, RankedBits(bits)), *arrays)

    def to_row(self) -> dict[str, bytes]:
        perfect_hash_arrays = (self.function.level_sizes, self.function.bits.words)
        arrays = (*perfect_hash_arrays, self.fingerprints, self.counts, self.owners)
        return {
            name: array.tobytes()
            for name, array in zip(_SHARD_ARRAY_DTYPES, arrays, strict=True)
        }

    def owned_by_others(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Flag lines found in at least ``min_documents`` documents and owned by another doc_id."""
        slots = self.function.slots(hashes)
        mask = (slots >= 0) & (
            self.fingerprints[slots] == _extract_fingerprints(hashes)
        )
        mask &= self.counts[slots] >= min_documents
        mask[mask.copy()] = (
            self.owners[self._repeated.rank(slots[mask])] != doc_ids[mask]
        )
        return mask

    @cached_property
    def _repeated(self) -> RankedBits:
        return RankedBits.of(self.counts > 1)


@dataclass(frozen=True)
class LineIndex:
    """A checkpointed table with one ``LineShard`` per row, plus the metadata needed to probe it."""

    table: DataFrame
    shards: int
    size_in_bytes: int
    min_length: int


def drop_repeated_lines(
    documents: DataFrame,
    index: LineIndex | None = None,
    min_documents: int = 2,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove ``text`` lines shared by at least ``min_documents``, except from the lowest doc_id.

    Adds ``n_lines`` (before deduplication) and ``n_dropped``. By default, ``index`` is built from
    ``documents``. With an index built from other documents, unindexed lines are kept, barring a
    fingerprint collision (probability 1 in 2 ** 32).

    An index of at most ``broadcast_bytes`` is broadcast to avoid a shuffle. For a larger index,
    line hashes are shuffled to their shards. Both strategies give the same result.

    Null or empty text counts as one empty line and is returned as an empty string. Lines repeated
    only within one document are kept. Rows with the same id are not deduplicated against each
    other. Null ids sort last.
    """
    if not 2 <= min_documents <= MAX_COUNT:
        raise ValueError(f"min_documents must be between 2 and {MAX_COUNT}.")
    index = index or build_line_index(documents)
    probe = (
        _probe_with_broadcast
        if index.size_in_bytes <= broadcast_bytes
        else _probe_with_shuffle
    )
    return probe(documents, index, min_documents)


def build_line_index(
    documents: DataFrame, min_length: int = 10, lines_per_shard: int = 1 << 18
) -> LineIndex:
    """Index every distinct line whose key has at least ``min_length`` code points.

    The key is the line with surrounding ASCII whitespace stripped and A-Z lowercased.
    """
    hashes = F.transform(
        _line_keys_column(documents, "text", min_length),
        lambda key: key.dropFields("line"),
    )
    lines = documents.select(doc_id_sort_key().alias("doc_id"), F.inline(hashes))
    line_counts = lines.groupBy("high", "low").agg(
        F.count_distinct("doc_id").alias("count"), F.min("doc_id").alias("owner")
    )

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = LineShard.build(
            _extract_hashes(rows), np.asarray(rows["count"]), np.asarray(rows["owner"])
        )
        shard_id = pa.array([rows["shard"][0]], pa.int64())
        return pa.Table.from_pylist([shard.to_row()]).append_column("shard", shard_id)

    checkpointer = IterationCheckpointer(documents.sparkSession)
    with shuffle_cleanup(documents.sparkSession):
        distinct_lines, n_distinct = checkpointer.save(line_counts)
        n_shards = shard_count(n_distinct, lines_per_shard)
        schema = ", ".join(
            [*(f"{name} binary" for name in _SHARD_ARRAY_DTYPES), "shard bigint"]
        )
        grouped = distinct_lines.withColumn(
            "shard", F.pmod("high", F.lit(n_shards))
        ).groupBy("shard")
        table, _ = checkpointer.save(grouped.applyInArrow(build_shard, schema))
    size_in_bytes = table.agg(
        F.sum(sum(F.length(name) for name in _SHARD_ARRAY_DTYPES))
    ).first()[0]
    return LineIndex(table, n_shards, size_in_bytes or 0, min_length)


def _probe_with_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    shards_by_id = {row.shard: LineShard.from_row(row) for row in index.table.collect()}
    n_shards = index.shards
    min_length = index.min_length

    def deduplicate_batch(
        shards: dict[int, LineShard], ids: pa.Array, texts: pa.Array
    ) -> pa.Array:
        texts = to_byte_strings(texts)
        keys = _hash_lines(texts, min_length)
        doc_ids = np.repeat(np.asarray(ids), np.diff(keys.offsets))
        shard_ids = keys.hashes[:, 0].view(np.int64) % n_shards
        is_duplicate = np.zeros(len(shard_ids), bool)
        for shard_id, shard in shards.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            is_duplicate[indices] = shard.owned_by_others(
                keys.hashes[indices], doc_ids[indices], min_documents
            )
        end_offsets = lengths_to_offsets(is_duplicate)[keys.offsets[1:]]
        return _remove_lines(
            texts, np.split(keys.lines[is_duplicate], end_offsets)[:-1]
        )

    spark = documents.sparkSession
    result = apply_model_udf(
        spark,
        shards_by_id,
        deduplicate_batch,
        _RESULT_SQL_TYPE,
        doc_id_sort_key(),
        sanitize_text(),
    )
    return with_struct_fields(documents, result, _RESULT_ARROW_TYPE.names)


def _probe_with_shuffle(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    spark = documents.sparkSession
    keyed_rows = to_keyed_rows(documents)
    join_keys = ["doc_id", "text_hash"]

    def probe_shard(shard_table: pa.Table, probes: pa.Table) -> pa.Table:
        shard = LineShard.from_row(shard_table.to_pylist()[0])
        doc_ids = np.asarray(probes["doc_id"])
        is_duplicate = shard.owned_by_others(
            _extract_hashes(probes), doc_ids, min_documents
        )
        return probes.select([*join_keys, "line"]).filter(is_duplicate)

    def drop_lines(texts: pa.Array, line_numbers: pa.Array) -> pa.Array:
        return _remove_lines(
            to_byte_strings(texts),
            (numbers or () for numbers in line_numbers.to_pylist()),
        )

    checkpointer = IterationCheckpointer(spark)
    with shuffle_cleanup(spark):
        lines = keyed_rows.select(
            *join_keys,
            F.inline(_line_keys_column(keyed_rows, "row.text", index.min_length)),
        )
        # Salt with the input partition id so probes from duplicate rows can be spread across tasks.
        partition_columns = {
            "shard": F.pmod("high", F.lit(index.shards)),
            "part": F.spark_partition_id(),
        }
        probes, _ = checkpointer.save(lines.withColumns(partition_columns))
        schema = "doc_id bigint, text_hash bigint, line int"
        matches = visit_shards(
            index.table, probes, ["shard"], _PROBES_PER_TASK, probe_shard, schema
        )
        duplicates, _ = checkpointer.save(
            matches.groupBy(*join_keys).agg(F.collect_set("line").alias("lines"))
        )
    result = apply_batch_udf(
        spark, drop_lines, _RESULT_SQL_TYPE, sanitize_text("row.text"), F.col("lines")
    )
    return from_keyed_rows(
        keyed_rows.join(duplicates, join_keys, "left"), result, _RESULT_ARROW_TYPE.names
    )


class _LineKeys(NamedTuple):
    """Line numbers and hashes of the lines that meet the minimum key length.

    The entries for text ``i`` are at ``offsets[i]:offsets[i + 1]``.
    """

    offsets: np.ndarray
    lines: np.ndarray
    hashes: np.ndarray


def _hash_lines(texts: Sequence[bytes], min_length: int) -> _LineKeys:
    offsets, line_numbers, digests = [0], [], []
    for text in texts:
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            # A UTF-8 code point is at most four bytes, so most keys need no decoding.
            if len(key) >= 4 * min_length or len(key.decode()) >= min_length:
                line_numbers.append(line_number)
                digests.append(xxh3_128_digest(key))
        offsets.append(len(line_numbers))
    hashes = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return _LineKeys(np.array(offsets), np.array(line_numbers, np.int32), hashes)


def _line_keys_column(documents: DataFrame, text: str, min_length: int) -> Column:
    """Build an array column of line numbers and hash halves for keys of at least ``min_length``."""

    def compute_line_keys(texts: pa.Array) -> pa.Array:
        keys = _hash_lines(to_byte_strings(texts), min_length)
        fields = [keys.lines, *keys.hashes.view(np.int64).T]
        structs = pa.StructArray.from_arrays(fields, ["line", "high", "low"])
        return pa.ListArray.from_arrays(keys.offsets, structs)

    return_type = "array<struct<line: int, high: bigint, low: bigint>>"
    return apply_batch_udf(
        documents.sparkSession, compute_line_keys, return_type, sanitize_text(text)
    )


def _extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"], rows["low"]]).view(np.uint64)


def _extract_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes[:, 1].astype(np.uint32)


def _remove_lines(
    texts: Sequence[bytes], lines_to_drop: Iterable[Iterable[int]]
) -> pa.Array:
    results = []
    for text, drop_indices in zip(texts, map(set, lines_to_drop), strict=True):
        lines = text.split(b"\n")
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in drop_indices
        ]
        results.append((b"\n".join(remaining_lines), len(lines), len(drop_indices)))
    return pa.array(results, _RESULT_ARROW_TYPE)
