"""Test toxicity and language classifiers, including their accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pytest

from shopweave.llm import jobs
from shopweave.llm.language import (
    fit_language_model,
    fit_temperature,
    identify_language,
    filter_known_languages,
)
from shopweave.llm.ngrams import Ngrams
from shopweave.llm.sampling import Example, bounded_sample, sampling_columns
from shopweave.llm.softmax import softmax
from shopweave.llm.toxicity import SUBWORDS, fit_toxicity, score_toxicity, train
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    create_documents_df,
    generate_long_text,
    generate_text,
    sample,
    add_conflicting_columns,
)
from tests.support import create_df

# Synthetic insults and languages used as test data.
INSULTS = ["blorgface", "snizzwit", "grumpfhead"]
MISSPELT = ["bl0rgface", "snizzzwit", "grumpfhed"]
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "zor ük bra ne ich ta",
    "cc": "qué ño lla mi os ta",
}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(f"{generate_text(rng, 20)} {rng.choice(insults)}" for _ in range(3))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 60) if n % 5 else generate_toxic_text(rng, INSULTS))
        for n in range(200)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(200)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    input_df = add_conflicting_columns(
        create_documents_df(spark, [*rows, rows[0], (None, "x"), (999, None)])
    )
    return fit_toxicity(
        input_df,
        add_conflicting_columns(create_df(spark, "doc_id bigint, toxic int", labels)),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    languages = [*SYLLABLES] * 60
    texts = [generate_text(rng, 40, SYLLABLES[language]) for language in languages]
    rows = list(enumerate([*texts, None, "", "unlabelled"]))
    labelled_df = create_documents_df(spark, rows, lang=[*languages, "dd", "dd", None])
    return fit_language_model(add_conflicting_columns(labelled_df))


def test_ngrams_stay_within_words_and_cover_very_long_texts():
    ngrams = Ngrams(2, 4, 20)
    assert ngrams.count("Ab, c")[1].sum() == len(
        "_a ab b_ _ab ab_ _ab_ _c c_ _c_".split()
    )
    single = ngrams.count("Straße ÄB")
    repeated = ngrams.count("äb straße! " * 250_000)
    assert (
        single[0].tolist() == repeated[0].tolist()
        and (single[1] * 250_000 == repeated[1]).all()
    )


def test_sample_is_bounded_balanced_and_deterministic(spark):
    rows = [(n, f"text number {n}") for n in range(600)] + [(0, "a copy")] * 300
    labelled_df = create_documents_df(
        spark, rows, lang=["rare"] * 30 + ["common"] * 870
    )

    def draw_sample(df, max_bytes):
        candidates_df = df.select(df.lang.alias("label"), *sampling_columns())
        return bounded_sample(candidates_df, df, 40, max_bytes)

    examples = draw_sample(labelled_df, 10_000)
    assert len({example.text for example in examples}) == 40
    assert sum(example.label == "rare" for example in examples) >= 12
    assert sum(example.weight for example in examples) == pytest.approx(601)
    assert draw_sample(labelled_df.repartition(5), 10_000) == examples
    assert sum(len(example.text) for example in draw_sample(labelled_df, 100)) <= 100


def test_unseen_misspellings_share_subword_vectors(toxicity_model):
    rng = random.Random(1)
    assert (
        min(toxicity_model.score(generate_toxic_text(rng, MISSPELT)) for _ in range(30))
        > 0.3
    )
    assert max(toxicity_model.score(generate_text(rng, 60)) for _ in range(30)) < 0.1


def test_every_training_subword_has_an_embedding():
    rng = random.Random(0)
    letters = " ".join("abcdefghijklmnopqrstuvwxyz")
    examples = [
        Example(generate_text(rng, 300, letters), n % 2, 1.0) for n in range(20)
    ]
    model = train(examples, dimensions=8, steps=20)
    expected_subwords = SUBWORDS.count(" ".join(example.text for example in examples))[
        0
    ]
    assert (
        len(expected_subwords) > 5000
        and model.subwords.tolist() == expected_subwords.tolist()
    )
    assert model.embeddings.any(axis=1).all()


def test_toxic_near_duplicates_do_not_reduce_recall_on_other_insults(spark):
    rng = random.Random(0)
    syllables = " ".join(SYLLABLES.values())
    texts = [
        generate_text(rng, 60) if n % 5 else generate_toxic_text(rng, INSULTS[1:])
        for n in range(200)
    ]
    labels = [int(n % 5 == 0) for n in range(200)] + [1] * 400
    original_words = generate_text(rng, 1400, syllables).split()
    for _ in range(400):
        words = (
            generate_text(rng, 1) if rng.random() < 0.01 else word
            for word in original_words
        )
        texts.append(" ".join([*words, *INSULTS[:1] * 20]))
    labels_df = create_df(spark, "doc_id bigint, toxic int", list(enumerate(labels)))
    model = fit_toxicity(create_documents_df(spark, list(enumerate(texts))), labels_df)
    assert (
        min(model.score(generate_toxic_text(rng, INSULTS[1:])) for _ in range(50)) > 0.3
    )
    assert max(model.score(generate_text(rng, 60)) for _ in range(50)) < 0.1


def test_score_toxicity_handles_edge_case_rows(spark, toxicity_model):
    text_with_toxic_suffix = generate_long_text(250_000) + " blorgface snizzwit" * 8000
    rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, text_with_toxic_suffix),
        (2, "x"),
        (2, "x"),
    ]
    scored_rows = score_toxicity(
        add_conflicting_columns(create_documents_df(spark, rows)), toxicity_model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.toxicity <= 1 and (row.toxicity > 0.3) == (row.doc_id == 1)


def test_empty_training_set_predicts_non_toxic(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_toxicity(empty_df, create_df(spark, "doc_id bigint, toxic int", []))
    assert (
        model.score("anything") < 0.001
        and score_toxicity(empty_df, model).collect() == []
    )


def test_held_out_toxicity_precision_and_recall(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in sample(data_dir, "labels", "sf0.1")
    }
    scored_rows = jobs.toxicity_scores(spark, str(data_dir / "sf0.1")).collect()
    for row in scored_rows:
        assert row.held_out == (assign_fold(row.doc_id, 4) == 2) and row.predicted == (
            row.score >= 0.3
        )
    eval_rows = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in eval_rows)


def test_language_model_is_sparse_and_accurate(language_model):
    rng = random.Random(1)
    for language, syllables in [*SYLLABLES.items()] * 20:
        assert language_model.predict(generate_text(rng, 10, syllables))[0] == language
    num_seen_features = np.count_nonzero(language_model.idf < language_model.idf.max())
    assert np.count_nonzero(language_model.weights) < 0.9 * num_seen_features * len(
        SYLLABLES
    )


def test_language_prediction_ignores_numbers(language_model):
    assert language_model.predict("kalo 2024-01-31 mine") == language_model.predict(
        "kalo mine"
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (4000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((4000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_identify_language_handles_edge_case_rows(spark, language_model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "zorük " * 100 + "quéño llaos " * 100_000),
        (3, "one"),
    ]
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    predictions = identify_language(input_df, language_model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0.33 < row.lang_score <= 1
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)
        assert row.doc_id is not None or row.lang_pred == "cc"


def test_filters_out_unknown_languages_and_texts_without_letters(spark, language_model):
    rows = [(1, "kalo mine sulo"), (2, "東京タワー"), (3, "12 !"), (4, None)]
    input_df = add_conflicting_columns(create_documents_df(spark, rows))
    filtered_df = filter_known_languages(input_df, language_model)
    assert filtered_df.columns == input_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]

    untrained_model = fit_language_model(create_documents_df(spark, [], lang=[]))
    assert untrained_model.predict("kalo") == ("und", 0)
    assert collect_row_counts(
        filter_known_languages(input_df, untrained_model), "doc_id"
    ) == {(1,): 1, (2,): 1}


def test_held_out_language_accuracy_and_calibration(spark, corpus, data_dir):
    languages = {row["doc_id"]: row["lang"] for row in sample(data_dir, "documents")}
    predictions = jobs.document_languages(spark, corpus).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in predictions)
    held_out = [row for row in predictions if row.held_out]
    accuracy = np.mean([row.lang_pred == languages[row.doc_id] for row in held_out])
    assert (
        accuracy > 0.98
        and abs(np.mean([row.score for row in held_out]) - accuracy) < 0.05
    )
