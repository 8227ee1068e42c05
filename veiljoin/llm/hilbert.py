"""Multiple Hilbert curve orderings of randomly projected and shifted vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

AXES, BITS = 12, 5
_SHIFT_SPREAD = 0.25


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of points whose integer coordinates lie along axis 0.

    This is a vectorized form of Skilling's transform (Programming the Hilbert curve, 2004).
    """
    axes = coords.copy()
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1
            swap = ((axes[0] ^ axis) & low_mask) * (1 - reflect)
            axes[0] ^= reflect * low_mask | swap
            axis ^= swap
    gray = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class Curves:
    """Maps points on the unit sphere to a sort key on each Hilbert curve."""

    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> Curves:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((AXES, num_curves, sample.shape[1]))
        projected = directions @ sample.T
        std = np.maximum(projected.std(axis=2, keepdims=True), 1e-12)
        scaled_mean = projected.mean(axis=2, keepdims=True) / std
        return cls(
            directions / std,
            rng.normal(0, _SHIFT_SPREAD, scaled_mean.shape) - scaled_mean,
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return sort keys with one row per point and one column per curve."""
        normalized = 0.5 + 0.5 * np.tanh(
            0.85 * (self.projections @ points.T + self.shifts)
        )
        coords = np.minimum(normalized * (1 << BITS), (1 << BITS) - 1).astype(np.uint8)
        return hilbert_index(coords, BITS).T
