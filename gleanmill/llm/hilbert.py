"""Hilbert curve sort keys for shifted random projections of vectors."""

from typing import NamedTuple

import numpy as np

_N_AXES = 15
_BITS_PER_AXIS = 4
# Maximum shift of a curve's grid along each axis, as a fraction of the data range.
_MAX_SHIFT = 0.25


def hilbert_keys(coords: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, which must be below ``2**n_bits``.

    Based on Skilling, "Programming the Hilbert curve" (2004). Keys are limited to 63 bits.
    """
    axes = np.array(coords.T, dtype=np.int32, order="C")
    # Undo the reflections and axis swaps that each level applies to the lower bits.
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_bit_set)
            axis ^= swap_mask
            axes[0] ^= swap_mask | low_mask * is_bit_set
    # Interleaving the bits level by level now gives the Gray code of the Hilbert index.
    keys = np.zeros(len(coords), dtype=np.int64)
    for level in reversed(range(n_bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> level) ^ keys) & 1
    return keys


class HilbertCurve(NamedTuple):
    """A locality-preserving ordering of unit vectors: adjacent vectors are usually similar."""

    projection: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        # tanh maps a roughly normal projection almost uniformly onto the grid and bounds outliers.
        position = (
            1 + np.tanh((vectors @ self.projection - self.centre) / self.spread)
        ) / 2
        shifted = (position + self.shift) / (1 + _MAX_SHIFT)
        return hilbert_keys(shifted * 2**_BITS_PER_AXIS, _BITS_PER_AXIS)


def fit_curves(sample: np.ndarray, n_curves: int, seed: int) -> list[HilbertCurve]:
    """Build curves with random orthogonal axes and shifts, scaled to a sample of unit vectors."""
    rng = np.random.default_rng(seed)
    curves = []
    for _ in range(n_curves):
        projection, _ = np.linalg.qr(rng.normal(size=(sample.shape[1], _N_AXES)))
        projected = sample @ projection
        shift = rng.uniform(0, _MAX_SHIFT, projection.shape[1])
        curves.append(
            HilbertCurve(projection, projected.mean(0), projected.std(0) + 1e-9, shift)
        )
    return curves
