"""A compressed FM-index that computes matching statistics for a batch of texts.

The Burrows-Wheeler transform is stored in a frequency-shaped wavelet tree, using less than one bit
per symbol above the entropy. Backward search (Ferragina and Manzini, 2000) extends a match to the
left. On a mismatch, the match is shortened from the right by moving to the enclosing LCP interval
(Ohlebusch, Gog and Kügel, 2010). Each step is vectorised across all texts.
"""

from typing import NamedTuple

import numpy as np

from shopweave.llm.arrays import RankedBits, lengths_to_offsets, run_start_mask

_NO_OWNER = np.iinfo(np.int32).max


class _WaveletLevel(NamedTuple):
    """The concatenated nodes at one depth of a wavelet tree."""

    # Number of entries whose leaves are at a shallower depth. They sort first and are omitted.
    finished: int
    bits: RankedBits
    first_child: int
    # Each child's start offset, minus the count of matching bits in the nodes before its parent.
    shifts: np.ndarray


class WaveletTree:
    """Wavelet tree over the symbols 0, 1, 2, ..., which must be numbered by descending frequency.

    A symbol's path from the root is its canonical Shannon code, so frequent symbols need fewer bits
    and traversal steps, and the leaves are in symbol order.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        offsets = lengths_to_offsets(counts)
        code_lengths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.int64
        )
        self._lengths = code_lengths.astype(np.uint8)
        self._height = int(code_lengths[-1])
        self._codes = lengths_to_offsets(1 << (self._height - code_lengths))[:-1]
        self._levels: list[_WaveletLevel] = []

        codes = self._codes[symbols]
        for depth in range(self._height):
            bit_shift = self._height - depth - 1
            first_symbol = np.searchsorted(code_lengths, depth, side="right")
            first_child = self._codes[first_symbol] >> bit_shift
            last_child = self._codes[-1] >> bit_shift | 1
            starts = offsets[
                np.searchsorted(
                    self._codes, np.arange(first_child, last_child + 2) << bit_shift
                )
            ]
            sizes = np.diff(starts).reshape(-1, 2)
            shifts = starts[:-1] - (sizes.cumsum(axis=0) - sizes).ravel()

            active_codes = codes[offsets[first_symbol] :].copy()
            children = active_codes >> bit_shift
            is_right = children & 1 == 1
            self._levels.append(
                _WaveletLevel(
                    offsets[first_symbol], RankedBits.of(is_right), first_child, shifts
                )
            )
            ones = np.cumsum(is_right)
            bit_ranks = np.where(is_right, ones - 1, np.arange(len(is_right)) - ones)
            codes[bit_ranks + shifts[children - first_child]] = active_codes

    @property
    def size_in_bits(self) -> int:
        return sum(64 * len(level.bits.words) for level in self._levels)

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus equal ones before the position.

        ``positions`` has one column per entry of ``symbols``, and any number of rows.
        """
        order = np.argsort(self._lengths[symbols], kind="stable")
        codes = self._codes[symbols[order]]
        positions = positions.take(order, axis=1)
        finished_counts = np.searchsorted(
            self._lengths[symbols[order]], range(self._height), side="right"
        )
        for depth, (level, skip) in enumerate(
            zip(self._levels, finished_counts.tolist(), strict=True)
        ):
            children = codes[skip:] >> (self._height - depth - 1)
            level_positions = positions[:, skip:] - level.finished
            ones = level.bits.rank(level_positions)
            bit_ranks = np.where(children & 1 == 1, ones, level_positions - ones)
            positions[:, skip:] = bit_ranks + level.shifts.take(
                children - level.first_child
            )
        result = np.empty_like(positions)
        result[:, order] = positions
        return result


class FMIndex:
    """FM-index over a text's substrings of up to ``depth`` symbols.

    Every symbol from 0 to the maximum must occur. ``owners`` holds the rank of the document at each
    position. Documents must end with a separator symbol that appears in no query text.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int):
        self._depth, self._size = depth, len(symbols)
        self._by_frequency = np.argsort(np.argsort(-np.bincount(symbols))).astype(
            np.int32
        )
        text = self._by_frequency[symbols]
        suffix_array = _sort_rotations(text, depth)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._earliest = _RangeMinimumIndex(owners[suffix_array].astype(np.int32))
        self._shared = _build_lcp_array(text, suffix_array, depth)
        self._enclosing = _find_lcp_intervals(self._shared, depth)

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        doc_ranks: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match in an earlier document for each start position.

        Text ``i`` is ``symbols[starts[i]:stops[i]]``, and a document counts as earlier if its rank
        is below ``doc_ranks[i]``. Lengths are capped at the index depth.
        """
        symbols = self._by_frequency[symbols]
        lengths = np.zeros(len(symbols), np.int32)
        positions, match_lengths = stops - 1, np.zeros(len(stops), np.int32)
        intervals = np.repeat([[0], [self._size]], len(stops), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts, doc_ranks, positions, match_lengths, intervals = (
                state.take(active, axis=-1)
                for state in (starts, doc_ranks, positions, match_lengths, intervals)
            )
            extended = self.transform.sorted_places(symbols[positions], intervals)
            is_match = self._earliest.within(*extended) < doc_ranks
            intervals = np.where(is_match, extended, intervals)
            match_lengths += is_match
            lengths[positions] = match_lengths
            positions -= is_match | (match_lengths == 0)

            # On a mismatch, fall back to the longest prefix with a wider interval. A match at full
            # depth drops one symbol, and its interval widens only if it reaches the parent's LCP.
            boundary_lcps = self._shared[intervals]
            boundaries = np.where(boundary_lcps[0] >= boundary_lcps[1], *intervals)
            parent_lcps = boundary_lcps.max(axis=0)
            match_lengths = np.where(
                is_match, np.minimum(match_lengths, self._depth - 1), parent_lcps
            )
            to_widen = np.flatnonzero(match_lengths == parent_lcps)
            intervals[:, to_widen] = self._enclosing[:, boundaries[to_widen]]
        return lengths


class _RangeMinimumIndex:
    """Index for range minimum queries, built from the minima of an array's aligned blocks."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def within(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        minima = np.full(len(starts), _NO_OWNER)
        query_idx = np.arange(len(starts))
        for blocks in self._levels:
            active = np.flatnonzero(starts < stops)
            if not len(active):
                break
            query_idx = query_idx[active]
            starts = starts[active]
            stops = stops[active]
            minima[query_idx] = np.minimum(
                minima[query_idx], np.minimum(blocks[starts], blocks[stops - 1])
            )
            starts, stops = (starts + 1) >> 1, stops >> 1
        return minima


def _sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of the text's rotations, sorted by at least their first ``depth`` symbols.

    The order of ties does not affect backward search for patterns of up to ``depth`` symbols.
    """
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        keys = ranks * len(text) + np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length *= 2
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order])) - 1


def _build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array, capped at ``depth`` and with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.min_scalar_type(depth))
    prefix_matches = np.ones(len(text) - 1, bool)
    for offset in range(depth):
        column = np.roll(text, -offset).take(suffix_array)
        prefix_matches &= column[1:] == column[:-1]
        lcp[1:-1] += prefix_matches
    return lcp


def _find_lcp_intervals(lcp: np.ndarray, depth: int) -> np.ndarray:
    """Return the [start, stop) range of suffixes sharing each adjacent pair's common prefix."""
    intervals = np.repeat(np.array([[0], [len(lcp) - 1]], np.int32), len(lcp), axis=1)
    for length in range(1, depth):
        positions = np.flatnonzero(lcp == length)
        bounds = np.flatnonzero(lcp < length)
        next_bound_idx = np.searchsorted(bounds, positions)
        intervals[:, positions] = bounds[next_bound_idx - 1], bounds[next_bound_idx]
    return intervals
