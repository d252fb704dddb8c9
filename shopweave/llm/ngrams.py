"""Hashed character n-gram features shared by both text classifiers."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex

from shopweave.llm.arrays import to_code_points

_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 1 << 20


@dataclass(frozen=True)
class Ngrams:
    """Hashes n-grams of ``shortest`` to ``longest`` characters into ``2 ** bits`` buckets.

    A word is a lowercased run of ``word_characters`` with a boundary marker at each end.
    N-grams do not cross word boundaries.
    """

    shortest: int
    longest: int
    bits: int
    word_characters: str = r"\p{L}\p{M}"

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct buckets in ascending order and their n-gram counts."""
        text = f" {text} "
        if len(text) <= _CHUNK_SIZE:
            return np.unique(self._buckets(text), return_counts=True)
        totals = np.zeros(1 << self.bits, np.int64)
        for start in range(0, len(text), _CHUNK_SIZE):
            chunk = text[start : start + _CHUNK_SIZE + self.longest - 1]
            totals += np.bincount(self._buckets(chunk), minlength=len(totals))
        nonzero_buckets = np.flatnonzero(totals)
        return nonzero_buckets, totals[nonzero_buckets]

    def _buckets(self, chunk: str) -> np.ndarray:
        """Return the bucket of every n-gram starting in the first ``_CHUNK_SIZE`` characters."""
        symbols = _build_case_fold_table(self.word_characters).take(
            to_code_points(chunk)
        )
        in_word = symbols != _BOUNDARY
        hashes = symbols * _HASH_MULTIPLIER
        is_valid = in_word
        ngram_hashes = []
        for size in range(1, self.longest + 1):
            if size >= self.shortest:
                ngram_hashes.append(hashes[:_CHUNK_SIZE][is_valid[:_CHUNK_SIZE]])
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + symbols[size:]
            ) * _HASH_MULTIPLIER
            if size == 1:
                is_valid = in_word[:-1] | in_word[1:]
            else:
                is_valid = is_valid[:-1] & in_word[size - 1 : -1]
        return np.concatenate(ngram_hashes) >> (32 - self.bits)


@cache
def _build_case_fold_table(word_characters: str) -> np.ndarray:
    """Map word code points to their lowercase form and all others to the boundary marker."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    # The dotted capital I is the only letter whose lowercase form has two code points.
    masked_chars = regex.sub(f"[^{word_characters}]", " ", all_chars).replace("İ", "i")
    return to_code_points(masked_chars.lower())
