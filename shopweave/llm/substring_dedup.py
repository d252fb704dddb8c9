"""Exact substring deduplication: remove passages found in an earlier document (Lee et al., 2022).

Candidate passages are partitioned into shards of bounded size. Each shard builds a compressed
FM-index over its words and queries it with its own passages. Wherever the matching statistic
against earlier documents reaches the window length, the interval is recorded for removal. Words
are compared by value, not by hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.arrays import to_byte_strings, expand_ranges, unpack_lists
from shopweave.llm.documents import (
    ROW_KEY,
    to_keyed_rows,
    from_keyed_rows,
    sanitize_text,
)
from shopweave.llm.fm_index import FMIndex
from shopweave.llm.passages import shard_passages
from shopweave.llm.runtime import apply_batch_udf, shuffle_cleanup
from shopweave.llm.sharding import shard_count
from shopweave.operators.lineage import IterationCheckpointer, materialize_with_count
from shopweave.sources.scratch import scratch_scope

_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_RESULT_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_ARROW_TYPE,
    }
)
_RESULT_SQL_TYPE = (
    "struct<text: string, n_words: bigint, n_removed: bigint,"
    " removed: array<struct<start: int, stop: int>>>"
)
# Rows with null ``words`` are confirmed duplicate intervals. The rest are unresolved windows, where
# ``origin`` identifies the group of shards in which the window is known to be the first occurrence.
_SHARD_RESULT_SCHEMA = (
    "doc_id bigint, text_hash bigint, start int, stop int, origin bigint, words string"
)


def drop_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    shard_words: int = 1 << 19,
    fan_in: int = 1024,
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs under a smaller doc_id.

    Adds ``n_words``, ``n_removed`` and ``removed`` (half-open intervals of word indices). Words are
    split on ASCII whitespace and compared exactly. All windows are matched against the original
    input. Words are removed with their trailing whitespace, and all other text is preserved.

    ``shard_words`` limits the size of each index, and ``fan_in`` limits how many shards' copies of
    a hot window are merged per pass. Neither affects the result.

    A null text has no words and is returned as an empty string. Passages that repeat only within
    one document are kept. Rows that share an id are not deduplicated against each other. Null ids
    sort last.
    """
    if window < 1 or fan_in < 2:
        raise ValueError(
            "The window needs at least one word, and the fan-in two shards."
        )
    spark = documents.sparkSession
    keyed = to_keyed_rows(documents)
    checkpointer = IterationCheckpointer(spark)
    with shuffle_cleanup(spark), scratch_scope(spark):
        texts = keyed.select(*ROW_KEY, sanitize_text("row.text").alias("text"))
        passages, num_shards = shard_passages(texts, window, shard_words, checkpointer)
        passages = passages.withColumn("origin", F.col("shard"))
        intervals = _find_repeated_intervals(
            passages, num_shards, window, shard_words, fan_in
        )
        bounds = F.flatten(F.collect_set(F.array("start", "stop"))).alias("bounds")
        duplicate_bounds, _ = checkpointer.save(intervals.groupBy(*ROW_KEY).agg(bounds))
    result = apply_batch_udf(
        spark,
        _remove_intervals_batch,
        _RESULT_SQL_TYPE,
        sanitize_text("row.text"),
        F.col("bounds"),
    )
    return from_keyed_rows(
        keyed.join(duplicate_bounds, ROW_KEY, "left"), result, _RESULT_ARROW_TYPE.names
    )


def _find_repeated_intervals(
    passages: DataFrame, num_origins: int, window: int, shard_words: int, fan_in: int
) -> DataFrame:
    """Find duplicate intervals per shard, then recurse on salted windows with no earlier match.

    Each recursive pass merges a window's remaining occurrences from ``fan_in`` origins, so even a
    window found in a third of all documents is never shuffled to a single task. If a window repeats
    within a document, its first position represents all of its occurrences there.
    """

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, window)

    shards = passages.withColumn(
        "salted", F.col("salted") & F.lit(num_origins > 1)
    ).groupBy("shard")
    is_unresolved = F.col("words").isNotNull()
    shard_results, num_unresolved = materialize_with_count(
        shards.applyInArrow(search, _SHARD_RESULT_SCHEMA), is_unresolved
    )
    confirmed_intervals = shard_results.filter(~is_unresolved).select(
        *ROW_KEY, "start", "stop"
    )
    if not num_unresolved:
        return confirmed_intervals

    windows, num_windows = materialize_with_count(
        shard_results.filter(is_unresolved)
        .groupBy(*ROW_KEY, "words", F.floor(F.col("origin") / fan_in).alias("origin"))
        .agg(F.min("start").alias("start"), F.collect_set("start").alias("starts"))
    )
    shard_id = F.pmod(
        F.xxhash64("words", "origin"),
        F.lit(shard_count(num_windows * window, shard_words)),
    )
    resharded = windows.drop("starts").withColumns(
        {"shard": shard_id, "salted": F.lit(True)}
    )
    cross_shard_intervals = _find_repeated_intervals(
        resharded, shard_count(num_origins, fan_in), window, shard_words, fan_in
    )
    duplicate_windows = windows.join(
        cross_shard_intervals, [*ROW_KEY, "start"], "left_semi"
    )
    occurrences = duplicate_windows.select(*ROW_KEY, F.explode("starts").alias("start"))
    return confirmed_intervals.union(
        occurrences.withColumn("stop", F.col("start") + window)
    )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    # A trailing space gives each passage an empty final token, which acts as the separator.
    terminated = pc.binary_join_element_wise(
        passages["words"].combine_chunks(), "", " "
    )
    word_lists = pc.split_pattern(terminated, " ")
    words = word_lists.flatten()
    offsets = np.asarray(word_lists.offsets, np.int64)
    symbols = np.asarray(words.dictionary_encode().indices)
    passage_indices = np.repeat(
        np.arange(len(passages), dtype=np.int32), np.diff(offsets)
    )
    doc_ranks = np.unique(passages["doc_id"], return_inverse=True)[1].astype(np.int32)

    index = FMIndex(symbols, doc_ranks[passage_indices], window)
    is_duplicate = (
        index.matching_statistics(symbols, offsets[:-1], offsets[1:] - 1, doc_ranks)
        >= window
    )
    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )

    is_salted = np.asarray(passages["salted"])
    _, unresolved_starts = expand_ranges(
        offsets[:-1][is_salted], offsets[1:][is_salted] - window
    )
    unresolved_starts = unresolved_starts[~is_duplicate[unresolved_starts]]
    window_words = words.take(
        expand_ranges(unresolved_starts, unresolved_starts + window)[1]
    )
    windows = pa.ListArray.from_arrays(
        np.arange(len(unresolved_starts) + 1) * window, window_words
    )

    starts = np.concatenate([run_starts, unresolved_starts])
    lengths = (
        np.concatenate([run_stops - run_starts - 1, np.zeros_like(unresolved_starts)])
        + window
    )
    source_rows = passages.drop_columns("words").take(passage_indices[starts])
    starts_in_doc = (
        np.asarray(source_rows["start"]) + starts - offsets[passage_indices[starts]]
    )
    texts = pa.concat_arrays(
        [pa.nulls(len(run_starts), pa.string()), pc.binary_join(windows, " ")]
    )
    bounds = {
        "start": np.int32(starts_in_doc),
        "stop": np.int32(starts_in_doc + lengths),
    }
    keys = {name: source_rows[name] for name in ROW_KEY}
    return pa.table(keys | bounds | {"origin": source_rows["origin"], "words": texts})


def _remove_intervals_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    values, offsets = unpack_lists(bounds)
    intervals = (
        row_bounds.reshape(-1, 2) for row_bounds in np.split(values, offsets[1:])
    )
    return pa.array(
        list(map(_remove_intervals, to_byte_strings(texts), intervals)),
        _RESULT_ARROW_TYPE,
    )


def _remove_intervals(text: bytes, intervals: np.ndarray) -> tuple:
    """Remove possibly overlapping word-index intervals and return a ``_RESULT_ARROW_TYPE`` row."""
    byte_values = np.frombuffer(text, np.uint8)
    # ASCII whitespace is 32 and 9 to 13. Bytes below 9 wrap around in the uint8 subtraction.
    in_word = (byte_values != 32) & (byte_values - 9 > 4)
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    num_words = np.count_nonzero(is_word_start)
    if not len(intervals):
        return text, num_words, 0, []

    starts, stops = np.sort(intervals, axis=0).T
    has_gap = starts[1:] > stops[:-1]
    merged = np.column_stack(
        [starts[np.append(True, has_gap)], stops[np.append(has_gap, True)]]
    )
    byte_offsets = np.append(np.flatnonzero(is_word_start), len(text))[merged.ravel()]
    boundaries = [0, *byte_offsets.tolist(), len(text)]
    remaining_text = b"".join(
        text[start:stop]
        for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return (
        remaining_text,
        num_words,
        int(np.diff(merged).sum()),
        list(map(tuple, merged.tolist())),
    )
