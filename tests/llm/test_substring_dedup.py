"""Test the FM-index and substring deduplication against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from shopweave.llm.documents import to_keyed_rows
from shopweave.llm.fm_index import FMIndex, WaveletTree
from shopweave.llm.passages import shard_passages
from shopweave.llm.substring_dedup import drop_repeated_passages
from shopweave.operators.lineage import IterationCheckpointer
from tests.llm.corpora import (
    MAX_DOC_ID,
    collect_row_counts,
    create_documents_df,
    generate_long_text,
    generate_corpus_with_duplicates,
    generate_text,
    add_conflicting_columns,
)


def brute_force_substring_dedup(rows, window) -> Counter:
    tokenized_docs = [
        (MAX_DOC_ID if i is None else i, (text or "").encode().split())
        for i, text in rows
    ]
    min_doc_id_by_ngram = {}
    for doc_id, words in sorted(tokenized_docs):
        for start in range(len(words) - window + 1):
            min_doc_id_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = Counter()
    for (original_id, _), (doc_id, words) in zip(rows, tokenized_docs, strict=True):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if min_doc_id_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed_positions.update(range(start, start + window))
        retained_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[
            original_id,
            len(words),
            len(removed_positions),
            retained_words,
            tuple(sorted(removed_positions)),
        ] += 1
    return results


def collect_dedup_results(result_df) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple(row.text.encode().split()),
            tuple(pos for span in row.removed for pos in range(*span)),
        )
        for row in result_df.collect()
    )


def test_wavelet_tree_rank_queries_and_compression():
    rng = np.random.default_rng(0)
    counts = 20_000 // np.arange(1, 301) ** 2 + 1
    symbols = rng.permutation(np.repeat(np.arange(300), counts))
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(0, 300, 200)
    positions = rng.integers(0, len(symbols) + 1, (1, 200))
    queries = zip(query_symbols, positions[0], strict=True)
    expected = [
        (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
        for symbol, pos in queries
    ]
    assert tree.sorted_places(query_symbols, positions)[0].tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert tree.size_in_bits < entropy + len(symbols)


@pytest.mark.parametrize("seed, depth", [*enumerate([1, 2, 3, 5, 8, 13, 16, 17])])
def test_matching_statistics_count_only_earlier_documents(seed, depth):
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("abc", [9, 3, 1], k=rng.randint(0, 60))) for _ in range(25)
    ]
    texts += [texts[3], texts[5] + texts[7]]
    ranks = np.array([rng.randrange(12) for _ in texts])
    symbols = np.unique(list("$".join(texts) + "$"), return_inverse=True)[1]
    sizes = np.array([len(text) + 1 for text in texts])
    index = FMIndex(symbols, np.repeat(ranks, sizes), depth)

    expected = []
    for text, rank in zip(texts, ranks, strict=True):
        earlier_text = "$".join(
            other_text
            for other_text, other_rank in zip(texts, ranks, strict=True)
            if other_rank < rank
        )
        for pos in range(len(text) + 1):
            candidate_sizes = range(min(depth, len(text) - pos) + 1)
            expected.append(
                max(
                    size
                    for size in candidate_sizes
                    if text[pos : pos + size] in earlier_text
                )
            )
    actual = index.matching_statistics(
        symbols, sizes.cumsum() - sizes, sizes.cumsum() - 1, ranks
    )
    assert actual.tolist() == expected


@pytest.mark.parametrize(
    "window, shard_words, fan_in",
    [(13, 1 << 19, 1024), (13, 250, 4), (3, 75, 16), (50, 1000, 2)],
)
def test_edge_case_and_skewed_rows_match_brute_force(
    spark, window, shard_words, fan_in
):
    rows = generate_corpus_with_duplicates(window)
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    result_df = drop_repeated_passages(input_df, window, shard_words, fan_in)
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, window)


def test_frequent_passage_does_not_skew_buckets_or_shards(spark):
    passage = generate_text(random.Random(0), 13)
    rows = [(doc_id, passage) for doc_id in range(3000)]
    texts_df = to_keyed_rows(create_documents_df(spark, rows)).select(
        "doc_id", "text_hash", "row.text"
    )
    passages_df, num_shards = shard_passages(
        texts_df, 13, 250, IterationCheckpointer(spark)
    )
    shard_sizes = Counter(row.shard for row in passages_df.select("shard").collect())
    assert (
        sum(shard_sizes.values()) == 3000
        and max(shard_sizes.values()) < 2 * 3000 / num_shards
    )
    result_df = drop_repeated_passages(
        create_documents_df(spark, rows), shard_words=250, fan_in=16
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 13)


def test_texts_of_a_single_repeated_ngram_match_brute_force(spark):
    rows = [(2, "la " * 20_000), (1, "la " * 13), (3, "la " * 20_000 + "end")]
    result_df = drop_repeated_passages(
        create_documents_df(spark, rows), shard_words=5000
    )
    assert collect_dedup_results(result_df) == brute_force_substring_dedup(rows, 13)


def test_preserves_whitespace_and_does_not_truncate_long_text(spark):
    long_text = generate_long_text(100_000)
    suffix = "\t".join(long_text.split()[-13:])
    rows = [(1, long_text), (2, f" keep\n\nthis  {suffix} \nand\tthis ")]
    texts = dict(
        drop_repeated_passages(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: long_text, 2: " keep\n\nthis  and\tthis "}


def test_empty_input(spark):
    assert drop_repeated_passages(create_documents_df(spark, [])).collect() == []


def count_passage_words(spark, rows) -> int:
    texts_df = to_keyed_rows(create_documents_df(spark, rows)).select(
        "doc_id", "text_hash", "row.text"
    )
    passages_df, _ = shard_passages(texts_df, 13, 1 << 19, IterationCheckpointer(spark))
    return passages_df.selectExpr("sum(size(split(words, ' ')))").first()[0]


@pytest.mark.parametrize("hot_id", [None, 7000])
def test_duplicate_doc_ids_do_not_fan_out_passages(spark, hot_id):
    rng = random.Random(5)
    texts = [generate_text(rng, 40) for _ in range(200)]
    rows = [*enumerate(texts), *((hot_id, text) for text in texts)]
    assert count_passage_words(spark, rows) < 2 * 40 * len(rows)


def test_duplicate_rows_emit_passages_once_per_task(spark):
    text = generate_text(random.Random(6), 40)
    assert count_passage_words(spark, [(1, text), *[(2, text)] * 3000]) < 10 * 40


def test_sharding_deduplicates_rows_across_partitions(spark):
    text = generate_text(random.Random(6), 40)
    input_df = spark.range(0, 601, 1, 30).selectExpr(
        "least(id, 1) AS doc_id", f"'{text}' AS text"
    )
    texts_df = to_keyed_rows(input_df).select("doc_id", "text_hash", "row.text")
    passages_df, _ = shard_passages(texts_df, 13, 1 << 19, IterationCheckpointer(spark))
    assert collect_row_counts(passages_df, "doc_id", "words") == {
        (0, text): 1,
        (1, text): 1,
    }
    expected = brute_force_substring_dedup([(0, text), *[(1, text)] * 600], 13)
    assert collect_dedup_results(drop_repeated_passages(input_df)) == expected
