"""Integration tests for the five pipeline stages on synthetic data with known defects."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopweave.llm.jobs import build_training_pieces
from shopweave.operators.lineage import materialize
from tests.llm.corpora import (
    collect_row_counts,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {
        doc_id: f"{generate_text(rng, 400)}\n{generate_text(rng, 400)}"
        for doc_id in range(20)
    }
    clean_texts |= {30: generate_text(rng, 30_000), None: generate_text(rng, 50)}
    unique_text = generate_text(rng, 100)
    duplicate_passage = " ".join(clean_texts[2].split()[10:70])
    dirty_texts = {
        100: None,
        101: "12 345 !!!",
        102: f"{generate_text(rng, 90)}\n{clean_texts[0].splitlines()[0]}",
        103: clean_texts[1].replace("\n", " "),
        104: f"{duplicate_passage} {unique_text}",
    }
    rows = [*(clean_texts | dirty_texts).items(), (5, clean_texts[5])]
    labels = {"lang": [None] + ["aa"] * 27, "source": ["web", None] * 14}
    input_df = add_conflicting_columns(create_documents_df(spark, rows, **labels))
    input_df = input_df.withColumn("n_chars", F.length("text").cast("bigint"))
    input_df.write.parquet(f"{tmp_path}/documents.parquet")

    cleaned_df, texts_by_stage = input_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        cleaned_df = materialize(stage(spark, cleaned_df, str(tmp_path)))
        cleaned_rows = cleaned_df.collect()
        assert cleaned_df.dtypes == input_df.dtypes
        assert all(
            row.n_chars == len(row.text) and row.n_words == "extra"
            for row in cleaned_rows
        )
        texts_by_stage.append({row.doc_id: row.text for row in cleaned_rows})

    after_language_id, after_line_dedup, after_near_dedup, after_substring_dedup = (
        texts_by_stage
    )
    assert after_language_id == clean_texts | {
        doc_id: dirty_texts[doc_id] for doc_id in (102, 103, 104)
    }
    assert after_line_dedup == after_language_id | {
        102: dirty_texts[102].splitlines()[0]
    }
    assert after_line_dedup.items() - after_near_dedup.items() == {
        (103, dirty_texts[103])
    }
    assert (
        after_substring_dedup == after_near_dedup | {104: unique_text}
        and len(cleaned_rows) == 24
    )

    packed_dfs = corpus_pipeline.run(spark, str(tmp_path)), build_training_pieces(
        cleaned_df
    )
    token_counts = [
        dict(df.groupBy("doc_id").sum("length").collect()) for df in packed_dfs
    ]
    assert (
        token_counts[0] == token_counts[1]
        and token_counts[0].keys() == after_substring_dedup.keys()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_cleaning_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, stage
):
    text = generate_text(random.Random(1), 60)
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (None, None)]
    labels = {"lang": ["aa", "aa", None, "aa", None, None], "source": [None] * 6}
    input_df = add_conflicting_columns(create_documents_df(spark, rows, **labels))
    deduplicated_rows = [*rows[:2], (None, ""), (2, ""), (3, ""), (None, "")]
    expected = {
        "language_id": rows[:3],
        "line_dedup": deduplicated_rows,
        "simhash_near_dedup": [(1, text), (2, None)],
        "substring_dedup": deduplicated_rows,
    }
    cleaned_df = stage(spark, input_df, str(tmp_path))
    assert cleaned_df.dtypes == input_df.dtypes and collect_row_counts(
        cleaned_df, "doc_id", "text"
    ) == Counter(expected[name])


def test_empty_corpus(spark, tmp_path):
    create_documents_df(spark, [], lang=[], source=[]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
