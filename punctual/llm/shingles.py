"""Executor-side ProbMinHash signatures and exact similarity for weighted word shingles.

The probability Jaccard index (Moulton and Jiang, 2018) compares two texts as distributions over
their shingles. It equals the ordinary Jaccard index when neither text repeats a shingle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from punctual.llm.arrays import (
    list_offsets,
    parent_indices,
    ranges,
    splitmix64,
    split_words,
    is_run_start,
)

_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
# Prevents rounding error from rejecting a similarity that equals the threshold.
SIMILARITY_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes and their counts for a batch of texts, sorted within each text."""

    hashes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles from lowercased, whitespace-separated words.

        A text with fewer than `width` words produces a single shingle.
        """
        words, word_indices, n_words = split_words(pc.utf8_lower(texts))
        word_bytes = words.cast(pa.large_binary()).to_pylist()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
        padded_lengths = np.maximum(n_words, width)
        starts = list_offsets(padded_lengths)
        sequence = np.zeros(starts[-1], np.uint64)
        sequence[ranges(starts[:-1], n_words)] = word_hashes[word_indices]
        rolling_hashes = np.zeros(len(sequence) - width + 1, np.uint64)
        for step in range(width):
            rolling_hashes *= _HASH_STEP
            rolling_hashes += sequence[step : step + len(rolling_hashes)]
        n_shingles = padded_lengths - width + 1
        hashes = splitmix64(rolling_hashes[ranges(starts[:-1], n_shingles)])
        offsets = list_offsets(n_shingles)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_new = is_run_start(hashes)
        is_new[offsets[:-1]] = True
        run_starts = np.flatnonzero(is_new)
        counts = np.diff(run_starts, append=len(hashes))
        return cls(
            hashes[run_starts], counts, np.diff(np.searchsorted(run_starts, offsets))
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Compute one ProbMinHash signature per text (Ertl, 2020).

        Two signatures match in a register with probability equal to the texts' similarity.

        Each shingle is a Poisson process with its count as the rate. Arrivals are assigned to
        random registers, and each register keeps the shingle that arrives first. Sampling stops for
        a shingle once its arrival time exceeds the maximum across its text's registers, usually on
        the first draw.
        """
        min_times = np.full(len(self.sizes) * n_registers, np.inf)
        registers = np.zeros(len(min_times), np.uint64)
        hashes, rates, text_idx = self.hashes, self.counts, parent_indices(self.sizes)
        elapsed, n_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draws = np.arange(n_draws + 1, n_draws + 2 + n_draws // 2, dtype=np.uint64)
            bits = splitmix64(hashes[:, None] + draws * _HASH_STEP)
            uniform = ((bits >> np.uint64(32)).astype(np.uint32) + 0.5) / 2**32
            times = (
                elapsed[:, None] - np.cumsum(np.log(uniform), axis=1) / rates[:, None]
            )
            slots = text_idx[:, None] * n_registers + bits.astype(
                np.uint32
            ) % np.uint32(n_registers)
            np.minimum.at(min_times, slots.ravel(), times.ravel())
            shingle, draw = np.nonzero(min_times[slots] == times)
            registers[slots[shingle, draw]] = hashes[shingle]
            is_active = (
                times[:, -1] < min_times.reshape(-1, n_registers).max(axis=1)[text_idx]
            )
            hashes, rates, text_idx, elapsed = (
                x[is_active] for x in (hashes, rates, text_idx, times[:, -1])
            )
            n_draws += len(draws)
        return registers.reshape(-1, n_registers)

    def band_hashes(self, n_bands: int, rows_per_band: int) -> np.ndarray:
        """Return one row per text, with a hash for each LSH band of `rows_per_band` registers."""
        registers = self.signatures(n_bands * rows_per_band).reshape(
            -1, n_bands, rows_per_band
        )
        hashes = np.arange(n_bands, dtype=np.uint64)
        for row in range(rows_per_band):
            hashes = splitmix64(hashes * _HASH_STEP + registers[:, :, row])
        return hashes.view(np.int64)


def probability_jaccard(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the probability Jaccard index from the probabilities of the shared elements."""
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    x_dominant_mass = 1 - x.sum() + np.cumsum(x)
    y_dominant_mass = 1 - np.cumsum(y)
    return float(np.sum(1 / (x_dominant_mass / x + y_dominant_mass / y)))


def merge_clusters(
    shingles: Shingles, cluster_ids: np.ndarray, threshold: float
) -> Iterator[list[int]]:
    """Yield connected components of clusters linked by text pairs with similarity >= `threshold`.

    Each component is traversed from one seed cluster, and a text is compared only with unvisited
    texts, so a large group of near duplicates takes one pass instead of all-pairs comparison.
    """
    text_idx = parent_indices(shingles.sizes)
    weights = shingles.counts / np.bincount(text_idx, shingles.counts)[text_idx]
    _, first_indices, ids = np.unique(
        shingles.hashes, return_index=True, return_inverse=True
    )
    # Only shingles shared between clusters can link them, and they need enough weight in both texts.
    is_shared = np.zeros(len(first_indices), bool)
    is_shared[
        ids[cluster_ids[text_idx] != cluster_ids[text_idx[first_indices]][ids]]
    ] = True
    is_candidate = is_shared[ids]
    is_candidate &= (
        np.bincount(text_idx, weights * is_candidate)
        >= threshold - SIMILARITY_TOLERANCE
    )[text_idx]
    text_idx = text_idx[is_candidate]
    ids = ids[is_candidate]
    weights = weights[is_candidate]
    sizes = np.bincount(text_idx, minlength=len(cluster_ids))
    offsets = list_offsets(sizes)

    unvisited = np.flatnonzero(sizes)
    frontier = []
    component = []
    probe = np.zeros(len(first_indices))
    while len(unvisited):
        if frontier:
            current = frontier.pop()
            current = slice(offsets[current], offsets[current + 1])
            probe[ids[current]] = weights[current]
            similar = _find_similar_texts(
                probe[unvisited_ids], unvisited_weights, unvisited_offsets, threshold
            )
            probe[ids[current]] = 0
            reached = np.unique(cluster_ids[unvisited[similar]])
        else:
            yield sorted(component)
            # Seed with the smallest cluster, since every member of a visited cluster becomes a probe.
            remaining_clusters, cluster_sizes = np.unique(
                cluster_ids[unvisited], return_counts=True
            )
            component = []
            reached = remaining_clusters[[cluster_sizes.argmin()]]
        if len(reached):
            component += reached.tolist()
            is_reached = np.isin(cluster_ids[unvisited], reached)
            frontier += unvisited[is_reached].tolist()
            unvisited = unvisited[~is_reached]
            rows = ranges(offsets[unvisited], sizes[unvisited])
            unvisited_ids = ids[rows]
            unvisited_weights = weights[rows]
            unvisited_offsets = list_offsets(sizes[unvisited])
    yield sorted(component)


def _find_similar_texts(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, threshold: float
) -> list[int]:
    """Return the indices of texts whose similarity to the probe is at least `threshold`.

    For each shingle of each text, `x` is its weight in the probe and `y` its weight in that text.
    """
    a = np.add.reduceat(x, offsets[:-1])
    b = np.add.reduceat(y * (x > 0), offsets[:-1])
    # Treating all shared shingles as one gives an upper bound on the index: 1 / (1/a + 1/b - 1).
    is_candidate = (a > 0) & (
        a * b >= (threshold - SIMILARITY_TOLERANCE) * (a + b - a * b)
    )
    matches = []
    for candidate in np.flatnonzero(is_candidate).tolist():
        shared = offsets[candidate] + np.flatnonzero(
            x[offsets[candidate] : offsets[candidate + 1]]
        )
        if (
            probability_jaccard(x[shared], y[shared])
            >= threshold - SIMILARITY_TOLERANCE
        ):
            matches.append(candidate)
    return matches
