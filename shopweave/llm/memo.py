"""Per-word memoisation for tokenizers, whose input consists mostly of repeated words."""

from collections.abc import Callable
from typing import Any

_MAX_WORD_LENGTH = 48


class WordCache(dict):
    """A cache of ``compute(word)`` results for at most ``capacity`` short words.

    When full, it evicts the newest 25% of entries. Frequent words tend to appear early, so they
    stay cached.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int = 600_000):
        super().__init__()
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str | bytes) -> Any:
        value = self._compute(word)
        if len(word) <= _MAX_WORD_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(self._capacity // 4 + 1):
                    self.popitem()
            self[word] = value
        return value
