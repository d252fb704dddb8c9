"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are L2-normalised TF-IDF vectors. Training uses follow-the-regularised-leader (FTRL) with
an elastic-net penalty (McMahan et al., 2013), which sets small weights to exactly zero.
Probabilities are then calibrated by temperature scaling on held-out texts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm.documents import sanitize_text, with_struct_fields
from shopweave.llm.ngrams import Ngrams
from shopweave.llm.runtime import configure_session, apply_model_udf
from shopweave.llm.sampling import Example, bounded_sample, sampling_columns
from shopweave.llm.softmax import log_softmax, softmax

UNDETERMINED = "und"
NGRAMS = Ngrams(shortest=1, longest=4, bits=19)

_LETTER = regex.compile(r"\p{L}")
_CALIBRATION_STRIDE = 5
# The per-weight learning rate is _ALPHA / (_BETA + sqrt(sum of squared gradients)).
_ALPHA, _BETA = 1.0, 0.1

Features = tuple[np.ndarray, np.ndarray]


@dataclass
class LanguageModel:
    """Language classifier. ``rows`` maps buckets to ``weights`` rows; zero weights share row 0."""

    languages: list[str]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        buckets, values = _tf_idf(text, self.idf)
        return (values @ self.weights.take(self.rows.take(buckets), axis=0)).astype(
            float
        )

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        probabilities = softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())

    def predict_each(self, texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})
        return pa.array([self.predict(text) for text in texts.to_pylist()], result_type)


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 16 << 20,
    l1: float = 0.02,
    l2: float = 0.01,
    epochs: int = 3,
) -> LanguageModel:
    """Train a ``lang`` classifier on a sample capped at ``max_rows`` and ``max_bytes`` in total.

    N-gram document frequencies are computed over all labelled rows. Rows with a null ``lang`` are
    ignored. The sample excludes empty texts and counts duplicate rows once. If the sample is empty,
    the model has no languages.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    candidates = labelled.select(
        F.col("lang").cast("string").alias("label"), *sampling_columns()
    )
    examples = bounded_sample(candidates, labelled, max_rows, max_bytes)
    return train(examples, inverse_document_frequencies(labelled), l1, l2, epochs)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its ``lang_score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows are scored independently, without a shuffle.
    """
    return_type = "struct<lang_pred: string, lang_score: double>"
    prediction = apply_model_udf(
        documents.sparkSession,
        model,
        LanguageModel.predict_each,
        return_type,
        sanitize_text(),
    )
    return with_struct_fields(documents, prediction, ["lang_pred", "lang_score"])


def filter_known_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the documents that score at least ``min_score`` for a known language.

    A model with no languages cannot filter by language, so only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(sanitize_text().rlike(_LETTER.pattern))
    scored = identify_language(
        documents.select("text", F.struct("*").alias("row")), model
    )
    score = F.col("lang_score")
    return scored.filter((score > 0) & (score >= min_score)).select("row.*")


def inverse_document_frequencies(documents: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every bucket. Each task emits at most one count per bucket."""
    configure_session(documents.sparkSession)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra trailing bucket holds the total document count.
        doc_freqs = np.zeros((1 << NGRAMS.bits) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for text in batch[0].to_pylist():
                doc_freqs[NGRAMS.count(text)[0]] += 1
        nonzero_buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_freqs[nonzero_buckets]}
        )

    partial_counts = documents.select(sanitize_text()).mapInArrow(
        count_documents, "bucket bigint, texts bigint"
    )
    buckets, doc_counts = (
        partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    )
    totals = np.bincount(buckets, doc_counts, (1 << NGRAMS.bits) + 1)
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32)


def train(
    examples: Sequence[Example], idf: np.ndarray, l1: float, l2: float, epochs: int
) -> LanguageModel:
    """Fit the weights on 80% of each language's examples and the temperature on the rest."""
    languages = sorted({example.label for example in examples})
    train_set = []
    calibration_set = []
    label_counts = Counter()
    for text, label, _ in examples:
        label_counts[label] += 1
        split = (
            train_set if label_counts[label] % _CALIBRATION_STRIDE else calibration_set
        )
        split.append((text, languages.index(label)))

    # Keep optimiser state only for buckets that occur in the training set.
    features, is_active = [_tf_idf(text, idf) for text, _ in train_set], np.zeros(
        len(idf), bool
    )
    for buckets, _ in features:
        is_active[buckets] = True
    active_buckets = np.flatnonzero(is_active)
    dense_indices = np.cumsum(is_active, dtype=np.int32) - 1
    features = [(dense_indices[buckets], values) for buckets, values in features]
    shape = (len(active_buckets), len(languages))
    weights = _fit_ftrl(
        features, [label for _, label in train_set], shape, l1, l2, epochs
    )

    is_nonzero = weights.any(axis=1)
    rows = np.zeros(len(idf), np.int32)
    rows[active_buckets[is_nonzero]] = np.arange(is_nonzero.sum()) + 1
    model = LanguageModel(
        languages, idf, rows, np.pad(weights[is_nonzero], ((1, 0), (0, 0)))
    )
    if calibration_set and len(languages) > 1:
        logits = np.array([model.logits(text) for text, _ in calibration_set])
        model.temperature = fit_temperature(
            logits, np.array([label for _, label in calibration_set])
        )
    return model


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Targets are Laplace-smoothed, so the optimum is finite even if the model makes no errors.
    """
    n_examples, n_classes = logits.shape
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    candidates = np.geomspace(0.02, 50, 400)
    losses = [
        -(targets * log_softmax(logits / temperature)).sum()
        for temperature in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _fit_ftrl(
    features: Sequence[Features],
    labels: Sequence[int],
    shape: tuple[int, int],
    l1: float,
    l2: float,
    epochs: int,
) -> np.ndarray:
    """Fit weights with online FTRL-Proximal, updating only the rows of each example's features."""
    linear_accum = np.zeros(shape, np.float32)
    squared_accum = np.zeros(shape, np.float32)

    def solve_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / ((_BETA + np.sqrt(n)) / _ALPHA + l2)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for example_index in rng.permutation(len(features)):
            rows, values = features[example_index]
            z, n = linear_accum.take(rows, axis=0), squared_accum.take(rows, axis=0)
            weights = solve_weights(z, n)
            errors = softmax(values @ weights)
            errors[labels[example_index]] -= 1
            gradient = np.outer(values, errors)
            squared_accum[rows] = new_n = n + gradient**2
            linear_accum[rows] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / _ALPHA * weights
            )
    return solve_weights(linear_accum, squared_accum)


def _tf_idf(text: str, idf: np.ndarray) -> Features:
    """Compute the text's L2-normalised TF-IDF features.

    Zero-weight n-grams count towards the norm, so text in an unknown language gets small logits.
    """
    buckets, counts = NGRAMS.count(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, values / max(np.sqrt(values @ values), 1)
