"""Hamming-radius search over 64-bit fingerprints using bit-sliced arithmetic.

Fingerprints are stored transposed: a block of 64 fingerprints is 64 words, one per bit plane. A
single word operation then updates 64 Hamming distances, which are held in bit-sliced counters.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import zip_longest
from operator import or_

import numpy as np

from shopweave.llm.arrays import expand_ranges

_LANES = 64
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_BATCH = 8
_BLOCKS_PER_BATCH = 1 << 14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that bit ``l`` of ``planes[p, b]`` is bit ``p`` of fingerprint ``64 * b + l``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view(np.uint64)


def find_pairs_within_radius(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of pairs ``i < j < stops[i]`` that differ in at most ``radius`` bits."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    start_blocks = (probes + 1) // _LANES
    stop_blocks = (stops[probes] - 1) // _LANES + 1
    batch_ids = np.cumsum(stop_blocks - start_blocks) // _BLOCKS_PER_BATCH
    for batch in np.split(
        np.arange(len(probes)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        range_idx, blocks = expand_ranges(start_blocks[batch], stop_blocks[batch])
        rows = probes[batch[range_idx]]
        candidate_mask = _lane_mask_from_row(rows + 1, blocks) & ~_lane_mask_from_row(
            stops[rows], blocks
        )
        match_idx, lane_masks = _find_lanes_within_radius(
            planes, fingerprints[rows], blocks, ~candidate_mask, radius
        )
        hits, lane = np.nonzero(_unpack_bits(lane_masks))
        yield rows[match_idx[hits]], blocks[match_idx[hits]] * _LANES + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    excluded: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block and return the indices and lane masks of the matches.

    The counters are initialised to overflow exactly when a distance exceeds the radius, which marks
    the lane as ``excluded``. A block is pruned as soon as all of its lanes are excluded.
    """
    counter_bits = radius.bit_length()
    initial_value = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL_LANES * (initial_value >> bit & 1))
        for bit in range(counter_bits)
    ]
    probe_idx = np.arange(len(blocks))
    for first_plane in range(0, 64, _PLANES_PER_BATCH):
        differences = [
            planes[plane].take(blocks) ^ (probes >> plane & 1) * _ALL_LANES
            for plane in range(first_plane, first_plane + _PLANES_PER_BATCH)
        ]
        excluded = excluded | _carry_save_add(counters, differences)
        active = np.flatnonzero(excluded != _ALL_LANES)
        probe_idx, probes, blocks, excluded, *counters = (
            column.take(active)
            for column in (probe_idx, probes, blocks, excluded, *counters)
        )
    return probe_idx, ~excluded


def _carry_save_add(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit values to bit-sliced counters in place and return the mask of overflowed lanes.

    Each carry-save adder takes a counter bit and two addends and emits a single carry, so each
    counter bit needs half as many operations as the one below it.
    """
    for bit in range(len(counters)):
        carries = []
        for left, right in zip_longest(addends[::2], addends[1::2], fillvalue=0):
            partial_sum = counters[bit] ^ left
            carries.append(counters[bit] & left | partial_sum & right)
            counters[bit] = partial_sum ^ right
        addends = carries
    return reduce(or_, addends)


def _lane_mask_from_row(rows: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return each block's mask of the lanes at or after the given row."""
    skipped = np.clip(rows - blocks * _LANES, 0, _LANES).astype(np.uint64)
    return np.where(skipped < _LANES, _ALL_LANES << skipped, 0)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
