"""Hilbert curves over shifted projections of a vector space."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shopweave.llm.arrays import to_binary_array
from shopweave.llm.vectors import to_matrix

_BITS_PER_DIMENSION = 8
# Half-width of each curve's grid, in interquartile ranges (IQRs).
_REACH = 4.0
# Maximum random offset of the grid centre from the median, in IQRs.
_SHIFT = 0.25


@dataclass(frozen=True)
class Curves:
    """Each curve's projection directions, and the corner and side length of its bounding cube."""

    directions: np.ndarray
    corners: np.ndarray
    sides: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, num_axes: int) -> "Curves":
        """Fit random orthogonal projections biased towards the sample's high-variance directions."""
        rng = np.random.default_rng(0)
        weights = rng.normal(
            size=(num_curves, len(sample), min(num_axes, sample.shape[1]))
        )
        directions = np.linalg.qr((sample - sample.mean(axis=0)).T @ weights).Q
        q1, median, q3 = np.quantile(sample @ directions, [0.25, 0.5, 0.75], axis=1)
        max_iqrs = (q3 - q1).max(axis=1, keepdims=True)
        max_iqrs[max_iqrs == 0] = 1
        shifts = rng.uniform(-_SHIFT, _SHIFT, median.shape)
        return cls(
            directions, median + (shifts - _REACH) * max_iqrs, 2 * _REACH * max_iqrs
        )

    def keys_of_each(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's Hilbert key on every curve, clipping points to the bounding cube."""
        num_curves, width, num_axes = self.directions.shape
        projected = (to_matrix(vectors, width, float) @ self.directions).transpose(
            1, 0, 2
        )
        grid = np.nan_to_num(
            (projected - self.corners) / self.sides * 2**_BITS_PER_DIMENSION
        )
        keys = hilbert_keys(
            grid.clip(0, 2**_BITS_PER_DIMENSION - 1)
            .astype(np.uint8)
            .reshape(-1, num_axes)
        )
        flat_keys = to_binary_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * num_curves, flat_keys
        )


def hilbert_keys(cells: np.ndarray, bits: int = _BITS_PER_DIMENSION) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, as big-endian bytes.

    Uses the transform of Skilling (2004): undo the reflections and swaps at each level, coarsest
    first, then decode the interleaved bits as a Gray code.
    """
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate([(axes >> level) & 1 for level in reversed(range(bits))])
    return np.ascontiguousarray(
        np.packbits(np.bitwise_xor.accumulate(gray_code), axis=0).T
    )
