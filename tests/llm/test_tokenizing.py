"""Test byte-level BPE and unigram token counts against reference tokenizer libraries."""

import base64
import random
import sys
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shopweave.llm import jobs
from shopweave.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from shopweave.llm.memo import WordCache
from shopweave.llm.unigram_counts import UnigramVocabulary, ViterbiCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    generate_long_text,
    sample,
    sha256,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

TEXTS = [
    *EDGE_CASE_TEXTS,
    "one",
    "a" * 70_000,
    "=" * 3001 + " " * 500 + "梦" * 999,
    generate_long_text(50_000),
]
ROWS = [(i % 9 or None, text) for i, text in enumerate(TEXTS)] + [(3, "one")]


def load_tiktoken_encoding(path) -> tiktoken.Encoding:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request, tokenizer_dir):
    path = tokenizer_dir / request.param
    return ByteBpe.from_file(path), load_tiktoken_encoding(path)


@pytest.fixture(scope="module")
def library_count(tokenizer_dir):
    model = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    pieces = [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text() | st.text("ab 's\n\t\x1c\x85 1é."))
def test_bpe_matches_tiktoken_on_arbitrary_text(encoders, text):
    bpe, reference = encoders
    assert bpe.encode(text).tolist() == reference.encode_ordinary(text)


def test_bpe_matches_tiktoken_on_every_token(encoders):
    bpe, reference = encoders
    for token in reference.token_byte_values():
        text = token.decode(errors="replace")
        assert bpe.encode(text).tolist() == reference.encode_ordinary(text)


def test_bpe_matches_tiktoken_on_every_code_point(tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.tiktoken"
    characters = (
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    # The contraction is one token after a letter or a number, and two after a symbol.
    text = "'s".join(characters)
    assert np.array_equal(
        ByteBpe.from_file(path).encode(text),
        load_tiktoken_encoding(path).encode_ordinary(text),
    )


def test_edge_case_rows_round_trip(spark, encoders):
    bpe, reference = encoders
    encoded_df = encode_documents(
        add_conflicting_columns(create_documents_df(spark, ROWS)), bpe
    )
    decoded_rows = decode_documents(encoded_df, bpe).collect()
    assert len(decoded_rows) == len(ROWS)
    for row in decoded_rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert (
        encode_documents(create_documents_df(spark, []), bpe, decode=True).collect()
        == []
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, encoders):
    ids_df = spark.createDataFrame(
        [([-1],), ([50_256],), ([1, None],), (None,)], "ids array<int>"
    )
    decoded_rows = decode_documents(ids_df.coalesce(1), encoders[0]).collect()
    assert [row.decoded for row in decoded_rows] == [None, None, None, b""]


def test_invalid_utf8_is_read_as_replacement_characters(spark, encoders):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    encoded_df = encode_documents(invalid_df, encoders[0], decode=True)
    assert encoded_df.select("decoded").first()[0] == "a�b".encode()


def test_bpe_job_computes_digests_in_a_single_pass(
    spark, corpus, data_dir, tokenizer_dir
):
    reference = load_tiktoken_encoding(tokenizer_dir / "byte_bpe_50k.tiktoken")
    expected = Counter()
    for row in sample(data_dir, "documents"):
        ids = reference.encode_ordinary(row["text"])
        digests = sha256(" ".join(map(str, ids)).encode()), sha256(row["text"].encode())
        expected[row["doc_id"], len(ids), *digests] += 1
    result_df = jobs.byte_bpe_digests(spark, corpus)
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert collect_row_counts(result_df) == expected


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_viterbi_matches_reference_on_ties_and_unknown_tokens(byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    for seed in range(60):
        rng = random.Random(seed)
        alphabet = "abc▁" if seed % 2 else "abc"
        pieces = [
            "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(25)
        ]
        scores = {
            piece: -len(piece) - rng.choice([0.0, 1.0])
            for piece in [*pieces, "▁", "▁a"]
        }
        reference = Unigram(
            [("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback
        )
        counter = ViterbiCounter(scores, byte_fallback)
        for _ in range(40):
            text = "".join(
                rng.choices("abc▁é梦", [9, 9, 5, 3, 1, 1], k=rng.randint(0, 30))
            )
            assert counter.count(text) == len(reference.tokenize(text)), (scores, text)


def test_viterbi_breaks_ties_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert ViterbiCounter(scores, byte_fallback=False).count("abcd") == len(
        ["a", "b", "cd"]
    )


def test_consecutive_unknown_tokens_merge_across_word_boundaries():
    reference = Unigram([("<unk>", 0.0), ("a", -1.0)], 0, False)
    text = "aé▁éa"
    assert (
        ViterbiCounter({"a": -1.0}, False).count(text)
        == len(reference.tokenize(text))
        == 3
    )


def test_peak_memory_stays_low_for_text_without_spaces():
    counter = ViterbiCounter({"▁": -1.0, "a": -1.0, "aa": -1.5}, True)
    text = "aaaé" * 25_000
    tracemalloc.start()
    count = counter.count(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == len(text) and peak_bytes < 8 * len(text)


def test_count_tokens_handles_edge_case_rows(spark, tokenizer_dir, library_count):
    vocabulary = UnigramVocabulary.from_file(tokenizer_dir / "piece_bpe_32k.model")
    counts_df = count_tokens(
        add_conflicting_columns(create_documents_df(spark, ROWS)), vocabulary
    )
    expected = Counter((doc_id, library_count(text)) for doc_id, text in ROWS)
    assert collect_row_counts(counts_df, "doc_id", "n_tokens") == expected
    assert count_tokens(create_documents_df(spark, []), vocabulary).collect() == []


def test_token_count_job_matches_reference(spark, corpus, data_dir, library_count):
    expected = {
        row["doc_id"]: library_count(row["text"])
        for row in sample(data_dir, "documents")
    }
    assert dict(jobs.unigram_token_counts(spark, corpus).collect()) == expected


def test_word_cache_is_bounded_and_retains_early_entries():
    cache = WordCache(str.upper, capacity=100)
    assert all(
        cache[word] == word.upper()
        for word in ["x" * 99, *(f"w{n}" for n in range(1000))]
    )
    assert len(cache) <= 100 and "w0" in cache and "x" * 99 not in cache
