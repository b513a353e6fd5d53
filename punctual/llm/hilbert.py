"""Sort keys from shifted Hilbert curves over random projections of vectors."""

from dataclasses import dataclass

import numpy as np

_NUM_DIMENSIONS = 16
_BITS_PER_DIMENSION = 12
_MAX_SHIFT = 0.25


@dataclass(frozen=True)
class Curve:
    """A low-dimensional projection, scaled by a sample's standard deviation, and a grid shift."""

    centre: np.ndarray
    axes: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        input_dim = sample.shape[1]
        axes = np.linalg.qr(
            rng.normal(size=(input_dim, min(_NUM_DIMENSIONS, input_dim)))
        )[0]
        scale = (sample @ axes).std(axis=0).mean() or 1.0
        return cls(
            sample.mean(axis=0), axes / scale, rng.uniform(0, _MAX_SHIFT, axes.shape[1])
        )

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return one key per point, as a row of bytes that sorts in Hilbert curve order."""
        # tanh makes Gaussian-like coordinates roughly uniform and keeps outliers within the grid.
        unit_coords = (np.tanh(0.8 * (points - self.centre) @ self.axes) + 1) / 2
        cells = (
            (unit_coords + self.shift) / (1 + _MAX_SHIFT) * (2**_BITS_PER_DIMENSION - 1)
        )
        return hilbert_keys(cells.astype(np.uint16), _BITS_PER_DIMENSION)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return each cell's distance along the Hilbert curve as big-endian bytes (Skilling, 2004)."""
    axes = cells.T.copy()
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint16(2**level - 1)
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    levels = np.arange(bits - 1, -1, -1, dtype=np.uint16)
    gray_code = ((axes.T[:, None, :] >> levels[:, None]) & 1).astype(np.uint8)
    binary = np.bitwise_xor.accumulate(
        gray_code.reshape(len(cells), bits * len(axes)), axis=1
    )
    return np.packbits(binary, axis=1)
