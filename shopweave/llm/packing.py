"""Pack tokenised documents into training sequences that each match the target source mix.

Each source is a token queue. Deficit round-robin interleaves the queues into one stream, which is
split into sequences, so all but the last are full. Texts are tokenised once and materialised. A
task then needs only its documents' queue offsets to compute the output positions of their tokens.

A task can hold the schedule for only a limited number of queues. The remaining sources are first
interleaved by a sort, each with its own quantum and deficit, and the merged stream becomes queue 0.
"""

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Model

from shopweave.llm.arrays import (
    to_binary_array,
    to_byte_strings,
    expand_ranges,
    lengths_to_offsets,
    run_start_mask,
)
from shopweave.llm.documents import sanitize_text
from shopweave.llm.memo import WordCache
from shopweave.llm.mixture import DeficitSchedule
from shopweave.llm.runtime import configure_session
from shopweave.operators.joins import join_null_safe
from shopweave.operators.lineage import materialize
from shopweave.operators.ordered import running_sum

_TOKENISED_SCHEMA = (
    "doc_id bigint, source string, tokens binary, size bigint, ahead bigint"
)
# A run is ``size`` consecutive tokens at document offset ``start`` and queue offset ``first``.
_RUN_COLUMNS = [
    "doc_id",
    "source",
    "doc_tokens",
    "queue",
    "start",
    "first",
    "size",
    "tokens",
]
_TURNS_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, queue int, start bigint, first bigint,"
    " size bigint, tokens binary, cycle bigint"
)
_PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, ids binary, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)

# No normaliser combines these letters. A plain word is a run of them plus any trailing punctuation.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]*)")


class DocumentTokenizer:
    """A ``tokenizers`` wrapper that appends ``end_id`` to each document as its only special token.

    Set ``by_word`` if the tokenizer discards whitespace, never uses context across it, and treats
    each run of letters as one pre-token. Encodings are then cached per word, and plain words are
    passed directly to the model. This produces the same ids several times faster.
    """

    def __init__(self, path: str | Path, end_id: int, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        max_id = max(end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
        self.id_type = "H" if max_id < 2**16 else "I"
        self._end = array(self.id_type, [end_id]).tobytes()

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as a packed ``id_type`` array of token ids followed by the end id."""
        if self._by_word:
            return b"".join(map(self._memo.__getitem__, text.split())) + self._end
        return self._ids(text) + self._end

    def _ids(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return array(self.id_type, encoding.ids).tobytes()

    def _word_ids(self, word: bytes) -> bytes:
        plain_match = _PLAIN_WORD.fullmatch(word.decode())
        if not plain_match:
            return self._ids(word)
        letters, punctuation = plain_match.groups()
        if punctuation:
            return self._memo[letters.encode()] + self._memo[punctuation.encode()]
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return array(self.id_type, [token.id for token in tokens]).tobytes()

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table from each Latin letter to its normalised, pre-tokenised form."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = normaliser.normalize_str(text) if normaliser else text
            return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]

        table = {ord(letter): "".join(preprocess(letter)) for letter in _LATIN_LETTERS}
        if preprocess(f" {_LATIN_LETTERS}.") != [_LATIN_LETTERS.translate(table), "."]:
            raise ValueError("This tokenizer cannot be applied word by word.")
        return table

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._word_ids)

    def __getstate__(self) -> dict:
        return {
            key: vars(self)[key]
            for key in ("_definition", "_by_word", "id_type", "_end")
        }


def pack_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    length: int = 2048,
    weights: Mapping[str, float] | None = None,
    cycle_tokens: int | None = None,
    max_sources: int = 64,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``length`` tokens.

    Each output row is a piece with its document's ``doc_id``, ``source`` and ``doc_tokens``, its
    ``start`` in that document, its ``length``, its ``ids`` as little-endian 32-bit integers, and
    its ``sequence_id`` and ``offset`` in that sequence.

    ``weights`` sets the target proportions of the named sources, which hold until a source is
    exhausted. Unweighted sources come last, so no token is dropped or duplicated. By default,
    sources are weighted by token count, which keeps the mix constant across all sequences.

    Each source gets its own quantum per cycle of ``cycle_tokens`` (default: one sequence) and
    carries its own deficit, even if the quantum is less than one token. Longer cycles split
    documents less often. Tokens from the named sources, or by default the ``max_sources`` largest,
    are assigned without a shuffle. The remaining sources require a sort.

    Documents are dequeued in input order, so sort or shuffle the input first if order matters.
    Null or empty text encodes to just the end id. Rows with a null source are treated as one
    source. Duplicate rows and rows with a null id are packed like any other.
    """
    if length < 1 or min((weights or {}).values(), default=0) < 0:
        raise ValueError("The length must be positive, and no weight negative.")
    spark = documents.sparkSession
    configure_session(spark)
    inputs = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        sanitize_text().alias("text"),
    )
    tokenise = partial(_tokenise, spark.sparkContext.broadcast(tokenizer))
    tokenised = materialize(
        inputs.mapInArrow(tokenise, _TOKENISED_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )

    # Compute each input partition's starting token offset within each source.
    partition_sizes = materialize(
        tokenised.groupBy("source", "part").agg(F.sum("size").alias("size"))
    )
    source_totals = materialize(
        partition_sizes.groupBy("source").agg(F.sum("size").alias("total"))
    )
    running_totals = running_sum(
        partition_sizes, ["source"], ["part"], F.col("size"), "through"
    )
    partition_offsets = running_totals.selectExpr(
        "source", "part", "through - size AS earlier"
    )
    partition_offsets = materialize(
        join_null_safe(partition_offsets, source_totals, ["source"])
    )

    sources = sorted(weights or _largest_sources(source_totals, max_sources))
    queue_stats = source_totals.groupBy(_source_queue_index(sources)).agg(
        F.sum("total"), F.count("*")
    )
    sizes = [0] * (len(sources) + 1)
    source_counts = Counter()
    for queue, size, count in queue_stats.collect():
        sizes[queue], source_counts[queue] = size, count
    queue_weights = [0, *(weights[source] for source in sources)] if weights else sizes
    cycle_tokens = cycle_tokens or length

    runs = join_null_safe(tokenised, partition_offsets, ["source", "part"]).withColumns(
        {
            "doc_tokens": F.col("size"),
            "queue": _source_queue_index(sources),
            "start": F.lit(0).cast("bigint"),
            "first": F.col("earlier") + F.col("ahead"),
        }
    )
    if source_counts[0] > 1:
        # Zero-weight queues share cycles only with other zero-weight queues.
        coscheduled_sizes = (
            size
            for size, weight in zip(sizes, queue_weights, strict=True)
            if queue_weights[0] or not weight
        )
        cycles = sum(coscheduled_sizes) / cycle_tokens
        interleaved_runs = _interleave_sources(
            runs.filter("queue = 0"), cycles, tokenizer.id_type
        )
        runs = runs.filter("queue > 0").select(_RUN_COLUMNS).union(interleaved_runs)
    schedule = DeficitSchedule(sizes, queue_weights, cycle_tokens)
    assign_pieces = partial(
        _assign_pieces_to_sequences, schedule, length, tokenizer.id_type
    )
    return runs.select(_RUN_COLUMNS).mapInArrow(assign_pieces, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens`` and packed ``ids``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    ordered_ids = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated_ids = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_ids = F.rpad("ids", 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    is_power_of_two = F.bit_count("n_tokens") == 1
    return sequences.withColumn(
        "ids", F.when(is_power_of_two, F.col("ids")).otherwise(padded_ids)
    )


def _largest_sources(source_totals: DataFrame, limit: int) -> list[str]:
    ranked = source_totals.filter("source IS NOT NULL").orderBy(
        F.desc("total"), "source"
    )
    return [row.source for row in ranked.limit(limit).collect()]


def _source_queue_index(sources: list[str]) -> Column:
    """Return the 1-based index of each row's source in ``sources``. Other rows share queue 0."""
    position = F.array_position(F.lit(sources).cast("array<string>"), F.col("source"))
    return F.coalesce(position, F.lit(0)).cast("int")


def _tokenise(
    tokenizer: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise one partition. ``ahead`` is each row's per-source token offset in the partition."""
    source_offsets = Counter()
    bytes_per_id = array(tokenizer.value.id_type).itemsize
    for batch in batches:
        tokens = list(map(tokenizer.value.encode, to_byte_strings(batch["text"])))
        sizes = [len(ids) // bytes_per_id for ids in tokens]
        row_offsets = []
        for source, size in zip(batch["source"].to_pylist(), sizes, strict=True):
            row_offsets.append(source_offsets[source])
            source_offsets[source] += size
        yield (
            batch.select(["doc_id", "source"])
            .append_column("tokens", pa.array(tokens, pa.binary()))
            .append_column("size", pa.array(sizes, pa.int64()))
            .append_column("ahead", pa.array(row_offsets, pa.int64()))
        )


def _interleave_sources(documents: DataFrame, cycles: float, id_type: str) -> DataFrame:
    """Interleave any number of sources into one queue of runs, spreading each over ``cycles``."""
    # Stagger the initial deficits. Otherwise, sources with less than one token per cycle would all
    # send in the same cycles, causing bursts.
    deficit = (F.xxhash64("source") / 2.0**64 + 0.5).alias("deficit")
    turns = documents.select(*_RUN_COLUMNS, "total", deficit).mapInArrow(
        partial(_split_by_cycle, cycles, id_type), _TURNS_SCHEMA
    )
    sort_keys = ["cycle", "source", "first"]
    running_totals = running_sum(
        materialize(turns), [], sort_keys, F.col("size"), "through"
    )
    return running_totals.withColumn("first", F.col("through") - F.col("size")).select(
        _RUN_COLUMNS
    )


def _split_by_cycle(
    cycles: float, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents into runs by the ``cycle`` in which the source has credit for each token."""
    for batch in batches:
        sizes = np.asarray(batch["size"])
        rows, doc_offsets = expand_ranges(np.zeros_like(sizes), sizes)
        source_offsets = np.asarray(batch["first"])[rows] + doc_offsets
        quanta = np.asarray(batch["total"]) / cycles
        deficits = np.asarray(batch["deficit"])
        token_cycles = ((source_offsets + 1 - deficits[rows]) / quanta[rows]).astype(
            np.int64
        )

        run_starts = np.flatnonzero(run_start_mask(rows, token_cycles))
        boundaries = np.append(run_starts, len(rows))
        ids = np.frombuffer(b"".join(to_byte_strings(batch["tokens"])), id_type)
        yield (
            batch.select(["doc_id", "source", "doc_tokens", "queue"])
            .take(rows[run_starts])
            .append_column("start", pa.array(doc_offsets[run_starts]))
            .append_column("first", pa.array(source_offsets[run_starts]))
            .append_column("size", pa.array(np.diff(boundaries)))
            .append_column("tokens", to_binary_array(ids, boundaries))
            .append_column("cycle", pa.array(token_cycles[run_starts]))
        )


def _assign_pieces_to_sequences(
    schedule: DeficitSchedule,
    length: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split runs into pieces at round-robin turn boundaries and then at sequence boundaries."""
    for batch in batches:
        sizes = np.asarray(batch["size"])
        starts = np.asarray(batch["first"])
        rows, positions, lengths = schedule.turns(
            np.asarray(batch["queue"]), starts, starts + sizes
        )

        turn_indices, sequence_ids = expand_ranges(
            positions // length, (positions + lengths - 1) // length + 1
        )
        rows = rows[turn_indices]
        positions = positions[turn_indices] - sequence_ids * length
        offsets = np.maximum(positions, 0)
        lengths = np.minimum(positions + lengths[turn_indices], length) - offsets

        # The pieces are ordered and cover the batch's tokens contiguously.
        ids = np.frombuffer(b"".join(to_byte_strings(batch["tokens"])), id_type).astype(
            "<u4"
        )
        boundaries = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "source": batch["source"].take(rows),
                "start": np.asarray(batch["start"])[rows]
                + boundaries[:-1]
                - lengths_to_offsets(sizes)[rows],
                "length": lengths,
                "ids": to_binary_array(ids, boundaries),
                "doc_tokens": batch["doc_tokens"].take(rows),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )
