"""Test deficit round-robin scheduling against a reference, and packing with exact round trips."""

import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopweave.llm import jobs
from shopweave.llm.mixture import DeficitSchedule
from shopweave.llm.packing import DocumentTokenizer, assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_text,
    sample,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return DocumentTokenizer(
        tokenizer_dir / "word_bpe_49k.json", end_id=1, by_word=True
    )


@pytest.fixture(scope="module")
def library_ids(tokenizer_dir):
    reference = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    return lambda text: [*reference.encode(text or "", add_special_tokens=False).ids, 1]


def reference_interleave(sizes, weights, cycle_tokens) -> list[int]:
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while active_queues := [queue for queue, size in enumerate(remaining) if size]:
        effective_weights = (
            weights if any(weights[queue] for queue in active_queues) else sizes
        )
        for queue in (queue for queue in active_queues if effective_weights[queue]):
            share = Fraction(
                effective_weights[queue],
                sum(effective_weights[other] for other in active_queues),
            )
            deficits[queue] += cycle_tokens * share
            num_tokens = min(int(deficits[queue]), remaining[queue])
            deficits[queue] -= num_tokens
            remaining[queue] -= num_tokens
            stream += [queue] * num_tokens
    return stream


def group_and_check_sequences(pieces, length: int) -> list[list]:
    """Group pieces by sequence, asserting they are contiguous and fill all but the last one."""
    sequences, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
        sequences[piece.sequence_id].append(piece)
    return list(sequences.values())


def compute_max_mixture_drift(sequences: list[list], length: int) -> float:
    """Return the largest drift of any source from its token share, in units of its quantum + 1."""
    totals = Counter()
    running_totals = Counter()
    max_drift = 0
    for piece in (piece for sequence in sequences for piece in sequence):
        totals[piece.source] += piece.length
    quanta = {
        source: length * total / totals.total() for source, total in totals.items()
    }
    for num_sequences, sequence in enumerate(sequences[:-1], start=1):
        for piece in sequence:
            running_totals[piece.source] += piece.length
        for source, quantum in quanta.items():
            max_drift = max(
                max_drift,
                abs(running_totals[source] - num_sequences * quantum) / (quantum + 1),
            )
    return max_drift


def test_schedule_computed_in_chunks_matches_reference():
    for seed in range(40):
        rng = random.Random(seed)
        sizes = [rng.choice([0, 1, 7, 90, 400]) for _ in range(5)]
        weights = [rng.randint(0, 9) for _ in sizes]
        cycle_tokens = rng.choice([1, 10, 64])
        schedule = DeficitSchedule(sizes, weights, cycle_tokens)
        stream = [None] * sum(sizes)
        for queue, size in enumerate(sizes):
            starts = np.arange(0, size, 17)
            stops = np.minimum(starts + 17, size)
            turns = schedule.turns(np.full(len(starts), queue), starts, stops)
            for _, offset, length in zip(*turns, strict=True):
                stream[offset : offset + length] = [queue] * length
        assert stream == reference_interleave(sizes, weights, cycle_tokens)


def test_per_word_encoding_matches_full_text_encoding(tokenizer, library_ids):
    rng = random.Random(0)
    alphabet = [*map(chr, range(0x180)), *"aJs  .,'!\u030c" * 20, "<|endoftext|>", "Σ"]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=rng.randrange(12)))
        assert np.frombuffer(
            tokenizer.encode(text.encode()), "H"
        ).tolist() == library_ids(text)


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    text = "Two  words.\n"
    actual = np.frombuffer(DocumentTokenizer(path, 70_000).encode(text.encode()), "I")
    assert actual.tolist() == [*Tokenizer.from_file(str(path)).encode(text).ids, 70_000]
    with pytest.raises(ValueError, match="word by word"):
        DocumentTokenizer(path, 1, by_word=True).encode(text.encode())


def test_sequences_match_target_mixture(spark, spread_out, tokenizer):
    rng = random.Random(0)
    sources = ["web", "web", "code", "books", "other"] * 40
    input_df = create_documents_df(
        spark,
        [(n, generate_text(rng, 50)) for n in range(len(sources))],
        source=sources,
    )
    weights = {"web": 0.5, "code": 0.3, "books": 0.2}
    sequences = group_and_check_sequences(
        pack_documents(input_df, tokenizer, 128, weights).collect(), 128
    )
    running_totals = Counter()
    for num_sequences, sequence in enumerate(sequences[:60], start=1):
        for piece in sequence:
            running_totals[piece.source] += piece.length
        assert all(
            abs(running_totals[source] - share * 128 * num_sequences) <= 2
            for source, share in weights.items()
        )
    assert "other" not in running_totals and {
        piece.source for piece in sequences[-1]
    } == {"other"}


@pytest.mark.parametrize("length", [128, 2048])
def test_preserves_mixture_for_hundreds_of_contiguously_stored_sources(
    spark, spread_out, tokenizer, library_ids, length
):
    rng = random.Random(0)
    sources = [*(f"site{n // 2:03}" for n in range(600)), None, None, "books"]
    rows = [
        (n, generate_text(rng, 6000 if source == "books" else 20))
        for n, source in enumerate(sources)
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows, source=sources), tokenizer, length
    ).collect()
    sequences = group_and_check_sequences(pieces, length)
    ids_by_doc = defaultdict(list)
    assert compute_max_mixture_drift(sequences, length) <= 1.25
    for piece in (piece for sequence in sequences for piece in sequence):
        assert (piece.start, piece.source) == (
            len(ids_by_doc[piece.doc_id]),
            sources[piece.doc_id],
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: library_ids(text) for doc_id, text in rows}


def test_source_with_less_than_one_token_per_sequence_is_evenly_distributed(
    spark, tokenizer
):
    rng = random.Random(0)
    rows = [(0, generate_text(rng, 5000)), (1, generate_text(rng, 10))]
    pieces = pack_documents(
        create_documents_df(spark, rows, source=["web", "rare"]), tokenizer, 64
    ).collect()
    assert compute_max_mixture_drift(group_and_check_sequences(pieces, 64), 64) <= 1.25


def test_unweighted_sources_are_mixed_by_size(spark, tokenizer):
    rng = random.Random(0)
    sources = ["web", "code", "books", None]
    input_df = create_documents_df(
        spark,
        [(n, generate_text(rng, 300 * (n + 1))) for n in range(4)],
        source=sources,
    )
    sequences = group_and_check_sequences(
        pack_documents(input_df, tokenizer, 64, {"web": 1}).collect(), 64
    )
    mixes = [{piece.source for piece in sequence} for sequence in sequences[:-1]]
    assert mixes[0] == {"web"} and "web" not in mixes[-1]
    assert all(mix == set(sources[1:]) for mix in mixes if "web" not in mix)


def test_edge_case_rows_are_packed_without_token_loss(spark, tokenizer, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "two"),
        (None, "x"),
        (99, generate_long_text(30_000)),
    ]
    sources = [(None, "a", "b", "c", "c")[i % 5] for i in range(len(rows))]
    input_df = add_conflicting_columns(create_documents_df(spark, rows, source=sources))
    packed_df = pack_documents(input_df, tokenizer, length=100, max_sources=2)
    pieces = packed_df.collect()
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    expected = ((doc_id, library_ids(text)) for doc_id, text in rows)
    assert actual == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )

    assembled_rows = assemble_sequences(packed_df, 100).orderBy("sequence_id").collect()
    for row, sequence in zip(
        assembled_rows, group_and_check_sequences(pieces, 100), strict=True
    ):
        assert row.ids[: 4 * row.n_tokens] == b"".join(piece.ids for piece in sequence)


def test_short_sequences_are_padded_unless_length_is_power_of_two(spark):
    ids = [np.arange(size, dtype="<u4").tobytes() for size in (3, 4)]
    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces_df = spark.createDataFrame([(0, 0, 3, ids[0]), (1, 0, 4, ids[1])], schema)
    assembled_rows = (
        assemble_sequences(pieces_df, 6, pad_id=9).orderBy("sequence_id").collect()
    )
    actual_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in assembled_rows]
    assert actual_ids == [[0, 1, 2, 9, 9, 9], [0, 1, 2, 3]]


def test_empty_input(spark, tokenizer):
    assert (
        pack_documents(create_documents_df(spark, [], source=[]), tokenizer).collect()
        == []
    )


def test_job_packs_every_token_exactly_once(spark, corpus, data_dir, library_ids):
    ids_by_doc = {
        row["doc_id"]: library_ids(row["text"]) for row in sample(data_dir, "documents")
    }
    packed_counts = Counter()
    for sequence in group_and_check_sequences(
        jobs.packed_pieces(spark, corpus).collect(), 2048
    ):
        for piece in sequence:
            expected_ids = np.array(
                ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
                "<u4",
            )
            assert (piece.start, piece.doc_tokens) == (
                packed_counts[piece.doc_id],
                len(ids_by_doc[piece.doc_id]),
            )
            assert piece.ids_crc32 == zlib.crc32(expected_ids.tobytes())
            packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(expected_ids) for doc_id, expected_ids in ids_by_doc.items()
    }
