"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every piece that occurs in a word. The Viterbi recursion tracks
only the best score and its piece count, so it needs no lattice, back pointers or token ids.
"""

import math
import re
from functools import cached_property
from heapq import merge
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shopweave.llm.documents import sanitize_text
from shopweave.llm.memo import WordCache
from shopweave.llm.runtime import apply_model_udf

# An unknown character scores this much below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0
_UNREACHED_STATE = (-math.inf, 0, True)
# Words of at least this length use a slower, bounded-memory buffer. Counts are unaffected.
_LONG_WORD_THRESHOLD = 4096
_WORD_PATTERN = re.compile("▁*[^▁]+|▁+")
_CROSS_WORD_PATTERN = re.compile("[^▁]▁")


class ViterbiCounter:
    """Counts the pieces in the best-scoring segmentation of normalised text.

    Follows the tokenizer's rules: ties are broken by the longest final piece, and an
    out-of-vocabulary character may be treated as unknown. With ``byte_fallback`` it counts as one
    token per UTF-8 byte; otherwise consecutive unknown characters count as one token. Scores are
    summed in double precision.
    """

    def __init__(self, scores: dict[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = (1, min(scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = byte_fallback
        self._longest = max(map(len, scores))
        # Segment words independently, unless a piece or a run of unknowns can span a word boundary.
        unknowns_span_words = not byte_fallback and "▁" not in scores
        self._by_word = not unknowns_span_words and not any(
            map(_CROSS_WORD_PATTERN.search, scores)
        )
        self._memo = WordCache(self._best_count)

    def count(self, text: str) -> int:
        return sum(
            map(
                self._memo.__getitem__,
                _WORD_PATTERN.findall(text) if self._by_word else [text],
            )
        )

    def _best_count(self, word: str) -> int:
        # Matches are ordered by end position, then by descending length.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown_positions = (
                pos for pos, char in enumerate(word) if char not in self._characters
            )
            matches = merge(
                matches,
                ((pos, self._unknown) for pos in unknown_positions),
                key=itemgetter(0),
            )

        # State per prefix: (best score, token count, whether the last piece is in the vocabulary).
        is_short = len(word) < _LONG_WORD_THRESHOLD
        states = (
            [_UNREACHED_STATE] * (len(word) + 1)
            if is_short
            else _PrefixStateBuffer(self._longest)
        )
        states[0] = (0.0, 0, True)
        for last_pos, (length, score, is_known) in matches:
            prev_score, count, prev_is_known = states[last_pos + 1 - length]
            if prev_score + score > states[last_pos + 1][0]:
                if is_known:
                    count += 1
                else:
                    count += (
                        len(word[last_pos].encode())
                        if self._byte_fallback
                        else prev_is_known
                    )
                states[last_pos + 1] = (prev_score + score, count, is_known)
        return states[len(word)][1]


class _PrefixStateBuffer(dict):
    """Sliding window of the prefix states that a piece of up to ``max_piece_length`` can extend."""

    def __init__(self, max_piece_length: int):
        super().__init__()
        self._reach = max_piece_length

    def __missing__(self, end: int) -> tuple[float, int, bool]:
        self.pop(end - self._reach - 1, None)
        return _UNREACHED_STATE


class UnigramVocabulary:
    """The non-special pieces, scores and normaliser of a serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self.model_proto = model_proto

    @classmethod
    def from_file(cls, path: str | Path) -> "UnigramVocabulary":
        return cls(Path(path).read_bytes())

    def count(self, text: str) -> int:
        return self._counter.count(self._processor.normalize(text))

    def count_each(self, texts: pa.Array) -> pa.Array:
        return pa.array([self.count(text) for text in texts.to_pylist()], pa.int64())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model_proto)

    @cached_property
    def _counter(self) -> ViterbiCounter:
        model = self._processor
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return ViterbiCounter(scores, byte_fallback=any(map(model.is_byte, piece_ids)))

    def __getstate__(self) -> dict:
        return {"model_proto": self.model_proto}


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the unigram token count of the whole text, excluding special tokens.

    A null or empty text has 0 tokens. Each row is counted independently, without a shuffle.
    """
    token_count = apply_model_udf(
        documents.sparkSession,
        vocabulary,
        UnigramVocabulary.count_each,
        "bigint",
        sanitize_text(),
    )
    return documents.withColumn("n_tokens", token_count)
