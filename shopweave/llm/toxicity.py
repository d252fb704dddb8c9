"""Toxicity scores from a bag of subword embeddings (Joulin et al., 2017).

A text is represented by the mean of its character n-gram embeddings, which is fed to a linear
softmax classifier. A misspelt insult shares most of its n-grams, and so their embeddings, with the
known spelling.

Only a few percent of the words make a text toxic, so naive training mostly overfits to the other
words. Every subword in the sample has an embedding, but those weakly associated with the label are
regularised more strongly. Near-duplicates share the weight of one text; otherwise the ordinary
words of a heavily duplicated text would appear to be the most predictive features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopweave.llm.arrays import run_start_mask, mix64
from shopweave.llm.documents import sanitize_text
from shopweave.llm.ngrams import Ngrams
from shopweave.llm.runtime import apply_model_udf
from shopweave.llm.sampling import Example, bounded_sample, sampling_columns
from shopweave.llm.softmax import softmax

# Treat digits as word characters, because they replace letters in obfuscated insults.
SUBWORDS = Ngrams(shortest=3, longest=6, bits=22, word_characters=r"\p{L}\p{M}\p{Nd}")

# Zero vectors added to every bag, so that one spurious n-gram cannot dominate a very short text.
_PADDING = 200
_BATCH_SIZE = 256
_LEARNING_RATE = 0.05
_PENALTY = 2e-4
_SHINGLE_WORDS = 4
# Number of vectors updated at a time, chosen so that their Adam moments stay in the CPU cache.
_BLOCK_SIZE = 8192

SubwordBag = tuple[np.ndarray, np.ndarray, float]


@dataclass
class ToxicityModel:
    """Classifier with one embedding per entry in ``subwords``. Unseen subwords embed as zero."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str) -> float:
        buckets, counts, norm_factor = _to_subword_bag(text)
        rows = self._rows.take(buckets)
        in_vocab = rows >= 0
        hidden = norm_factor * (
            counts[in_vocab] @ self.embeddings.take(rows[in_vocab], axis=0)
        )
        return float(softmax(hidden @ self.weights + self.bias)[1])

    def score_each(self, texts: pa.Array) -> pa.Array:
        return pa.array([self.score(text) for text in texts.to_pylist()], pa.float64())

    @cached_property
    def _rows(self) -> np.ndarray:
        return _build_embedding_lookup(self.subwords)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 << 20,
    dimensions: int = 8,
    steps: int = 1000,
) -> ToxicityModel:
    """Train on a sample of labelled texts, capped at ``max_rows`` and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``toxic``, where any non-zero value marks a toxic text. Null
    labels and ids are ignored, duplicate rows count once, and a text with conflicting labels counts
    for both classes. Without toxic examples every score is close to 0, and with only toxic ones
    close to 1.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    candidates = documents.select("doc_id", *sampling_columns()).join(
        binary_labels.distinct(), "doc_id"
    )
    examples = bounded_sample(candidates.drop("doc_id"), documents, max_rows, max_bytes)
    return train(examples, dimensions, steps)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic. Requires no shuffle.

    A null or empty text, or one without words, gets the score of the zero vector. Each row is
    scored independently, regardless of its id.
    """
    score = apply_model_udf(
        documents.sparkSession,
        model,
        ToxicityModel.score_each,
        "double",
        sanitize_text(),
    )
    return documents.withColumn("toxicity", score)


def train(examples: Sequence[Example], dimensions: int, steps: int) -> ToxicityModel:
    """Jointly fit the embeddings and the softmax layer, minimising cross-entropy with Adam."""
    labels = np.array([example.label for example in examples], int)
    if len(set(labels)) < 2:
        bias = np.array([0.0, 10.0 if labels.any() else -10.0])
        return ToxicityModel(
            labels[:0], np.zeros((0, dimensions)), np.zeros((dimensions, 2)), bias
        )

    dedup_weights = 1 / _estimate_near_duplicate_counts(examples)
    bags = [_to_subword_bag(example.text) for example in examples]
    subwords, association_scores, mean_frequencies = _compute_subword_statistics(
        bags, labels, dedup_weights
    )
    lookup = _build_embedding_lookup(subwords)
    # Map buckets to embedding row indices in place, as the bags take most of the memory.
    for buckets, _, _ in bags:
        buckets[:] = lookup.take(buckets)
    scales = (association_scores / mean_frequencies).astype(np.float32)
    sampling_weights = dedup_weights * [example.weight for example in examples]

    rng = np.random.default_rng(0)
    # The embeddings are ``scales`` times these vectors, which all have the same L2 penalty.
    vectors = np.zeros((len(subwords), dimensions), np.float32)
    weights = rng.normal(0, 0.3, (dimensions, 2))
    bias = np.zeros(2)
    blocks = [
        slice(start, start + _BLOCK_SIZE)
        for start in range(0, len(vectors), _BLOCK_SIZE)
    ]
    optimiser = _Adam([weights, bias])
    block_optimisers = [_Adam([vectors[block]]) for block in blocks]
    for step in range(steps):
        # Only the difference between the two logits matters, so one scalar per subword is enough.
        direction = (weights[:, 1] - weights[:, 0]).astype(np.float32)
        subword_logits = scales * (vectors @ direction)
        subword_grads = np.zeros_like(scales)
        bias_grad = 0.0
        for example_idx in rng.choice(
            len(bags), _BATCH_SIZE, p=sampling_weights / sampling_weights.sum()
        ):
            rows, counts, norm_factor = bags[example_idx]
            rows = rows.astype(np.intp)
            counts = counts.astype(np.float32)
            margin = (
                norm_factor * float(counts @ subword_logits.take(rows))
                + bias[1]
                - bias[0]
            )
            error = (
                float((1 + np.tanh(margin / 2)) / 2 - labels[example_idx]) / _BATCH_SIZE
            )
            np.add.at(subword_grads, rows, counts * (norm_factor * error))
            bias_grad += error
        subword_grads *= scales

        learning_rate = _LEARNING_RATE * (1 - step / steps)
        signs = np.array([-1.0, 1.0])
        gradients = np.outer(subword_grads @ vectors, signs) + _PENALTY * weights
        optimiser.descend([gradients, bias_grad * signs], learning_rate)
        for block, block_optimiser in zip(blocks, block_optimisers, strict=True):
            gradients = (
                np.dot(subword_grads[block, None], direction[None])
                + _PENALTY * vectors[block]
            )
            block_optimiser.descend([gradients], learning_rate)
    return ToxicityModel(subwords, vectors * scales[:, None], weights, bias)


def _estimate_near_duplicate_counts(examples: Sequence[Example]) -> np.ndarray:
    """Return each text's median shingle document frequency among texts with the same label."""
    duplicate_counts = np.ones(len(examples))
    for label in (0, 1):
        shingles_by_example = {
            i: _hash_shingles(example.text)
            for i, example in enumerate(examples)
            if example.label == label
        }
        all_shingles = np.concatenate(list(shingles_by_example.values()))
        all_shingles.sort()
        duplicates = all_shingles[~run_start_mask(all_shingles)]
        for i, shingles in shingles_by_example.items():
            other_doc_counts = duplicates.searchsorted(
                shingles, "right"
            ) - duplicates.searchsorted(shingles)
            duplicate_counts[i] += np.median(other_doc_counts)
    return duplicate_counts


def _hash_shingles(text: str) -> np.ndarray:
    """Return the distinct word shingle hashes. A text shorter than a shingle yields one hash."""
    word_hashes = np.fromiter(
        map(xxh64_intdigest, text.lower().encode().split() or [b""]), np.uint64
    )
    hashes = word_hashes
    for size in range(1, min(_SHINGLE_WORDS, len(word_hashes))):
        hashes = mix64(hashes[:-1]) + word_hashes[size:]
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def _compute_subword_statistics(
    bags: Sequence[SubwordBag], labels: np.ndarray, dedup_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed subwords, their G statistics and their mean relative frequencies.

    G statistics are scaled to (0, 1]. Frequencies are averaged over texts containing the subword.
    """
    doc_counts = np.zeros((2, 1 << SUBWORDS.bits))
    frequency_sums = np.zeros(1 << SUBWORDS.bits)
    for (buckets, counts, norm_factor), label, weight in zip(
        bags, labels, dedup_weights, strict=True
    ):
        np.add.at(doc_counts[label], buckets, weight)
        np.add.at(frequency_sums, buckets, weight * norm_factor * counts)
    subwords = np.flatnonzero(frequency_sums)
    observed = doc_counts[:, subwords]
    totals = doc_counts.sum(axis=1) + 1
    expected = np.outer(totals / totals.sum(), observed.sum(axis=0))
    ratios = np.where(observed > 0, observed / expected, 1)
    # Adding one keeps the penalty finite for a subword that is independent of the label.
    scores = 1 + (observed * np.log(ratios)).sum(axis=0)
    return (
        subwords,
        scores / scores.max(initial=1),
        frequency_sums[subwords] / observed.sum(axis=0),
    )


def _build_embedding_lookup(subwords: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its embedding row index, or -1 if it has none."""
    lookup = np.full(1 << SUBWORDS.bits, -1, np.int32)
    lookup[subwords] = np.arange(len(subwords))
    return lookup


def _to_subword_bag(text: str) -> SubwordBag:
    """Return the text's hash buckets, their subword counts and the length normalisation factor."""
    buckets, counts = SUBWORDS.count(text)
    count_dtype = np.min_scalar_type(counts.max(initial=0))
    return (
        buckets.astype(np.int32),
        counts.astype(count_dtype),
        1 / (int(counts.sum()) + _PADDING),
    )


class _Adam:
    """Gradient descent with running moments (Kingma and Ba, 2015). Updates arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._states = [
            (array, np.zeros_like(array), np.zeros_like(array)) for array in parameters
        ]

    def descend(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        for (parameter, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
