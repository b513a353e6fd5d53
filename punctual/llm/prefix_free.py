"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting of the texts in a task.

A *trigger* is a window whose minimum rolling hash is at either end, and a *phrase* runs from one
trigger to the end of the next. Triggers are content-defined, so equal substrings are parsed
identically at any position. This trigger scheme (Edgar, 2021) also bounds the gap between them:
every substring of the target length contains a whole phrase and is assigned to the first one.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from punctual.llm.arrays import list_offsets, parent_indices, ranges, is_run_start

_NGRAM_BYTES = 8
_CACHE_BLOCK_SIZE = 2**16
MIN_REPEAT_LENGTH = _NGRAM_BYTES + 2


def max_trigger_gap(length: int) -> int:
    """Return the maximum trigger spacing in bytes for any substring of `length` to contain two."""
    return (length - _NGRAM_BYTES + 1) // 3


@dataclass(frozen=True)
class Parse:
    """Texts concatenated in `data`, with one array element per phrase occurrence.

    Each occurrence spans `start` to `end` and lies in the text indexed by `text`. The substrings
    assigned to it start between `earliest`, just after the previous trigger, and `start`.
    """

    data: bytes
    text_bounds: np.ndarray
    text: np.ndarray
    earliest: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Parse":
        data = b"".join(texts.to_pylist())
        bounds = list_offsets(pc.binary_length(texts).to_numpy())
        gap = max_trigger_gap(length)
        triggers = _find_trigger_starts(data, gap)
        text_idx = np.searchsorted(bounds, triggers, "right") - 1
        in_bounds = triggers + gap + _NGRAM_BYTES <= bounds[text_idx + 1]
        triggers = triggers[in_bounds]
        text_idx = text_idx[in_bounds]
        is_first = is_run_start(text_idx)
        earliest = np.where(is_first, bounds[text_idx], np.roll(triggers, 1) + 1)
        start_idx = np.flatnonzero(~is_first) - 1
        ends = triggers[start_idx + 1] + gap + _NGRAM_BYTES
        return cls(
            data,
            bounds,
            text_idx[start_idx],
            earliest[start_idx],
            triggers[start_idx],
            ends,
        )

    @property
    def first_phrases(self) -> np.ndarray:
        return np.searchsorted(self.text, np.arange(len(self.text_bounds) - 1))

    @property
    def text_end(self) -> np.ndarray:
        return self.text_bounds[self.text + 1]

    def substrings(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        return map(
            self.data.__getitem__, map(slice, memoryview(starts), memoryview(ends))
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.substrings(starts, ends)), np.uint64
        )

    def surroundings(
        self, phrases: np.ndarray, latest_starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return a row of bytes per phrase, covering its substrings that start by `latest_starts`.

        Rows are zero-padded so that the phrase starts in column `max_trigger_gap(length)`.
        """
        gap = max_trigger_gap(length)
        padded = np.frombuffer(bytes(gap) + self.data + bytes(length), np.uint8)
        start = self.start[phrases, None]
        columns = np.arange(-gap, length)
        rows = np.lib.stride_tricks.sliding_window_view(padded, gap + length)[
            start[:, 0]
        ]
        rows[columns < self.earliest[phrases, None] - start] = 0
        rows[columns >= latest_starts[:, None] + length - start] = 0
        return rows


def _find_trigger_starts(data: bytes, gap: int) -> np.ndarray:
    trigger_starts = [np.zeros(0, np.int64)]
    for start in range(0, len(data) - gap - _NGRAM_BYTES + 1, _CACHE_BLOCK_SIZE):
        count = min(_CACHE_BLOCK_SIZE + gap, len(data) - start - _NGRAM_BYTES + 1)
        ngrams = np.ndarray(count, "<u8", data, start, strides=1)
        hashes = (ngrams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(
            np.uint32
        )
        window_min, window_size = hashes, 1
        while step := min(window_size, gap + 1 - window_size):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            window_size = window_size + step
        trigger_starts.append(
            start
            + np.flatnonzero(
                (hashes[:-gap] == window_min) | (hashes[gap:] == window_min)
            )
        )
    return np.concatenate(trigger_starts)


def find_repeated_strings(
    rows: np.ndarray, min_lead: np.ndarray, max_lead: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and lead of each substring of `length` that occurs more than once.

    A substring's *lead* is the number of bytes it starts before its row's phrase. `rows` comes
    from `Parse.surroundings`, and `min_lead` and `max_lead` give each row's inclusive lead range.

    Each corpus suffix is a suffix of the preceding phrase followed by a suffix of the parse.
    Because phrase suffixes are prefix-free, sorting by rank in the dictionary's suffix array and
    then in the parse's sorts the corpus suffixes, making equal substrings adjacent.
    """
    gap = max_trigger_gap(length)
    counts = max_lead - min_lead + 1
    row = parent_indices(counts)
    lead = ranges(min_lead, counts)
    dictionary_rank = _rank_phrase_suffixes(
        rows[:, : 2 * gap + _NGRAM_BYTES], row, gap - lead
    )
    parse_suffixes, parse_rank = _sort_unique_rows(rows[:, gap:])
    order = np.argsort(dictionary_rank * len(parse_suffixes) + parse_rank[row])

    candidates = np.flatnonzero(np.diff(dictionary_rank[order]) == 0)
    ranks = parse_rank[row[order]]
    prefix_lengths = _common_prefix_lengths(
        parse_suffixes, ranks[candidates], ranks[candidates + 1]
    )
    matches = candidates[lead[order[candidates]] + prefix_lengths >= length]
    is_repeated = np.zeros(len(row), bool)
    is_repeated[order[matches]] = is_repeated[order[matches + 1]] = True
    return row[is_repeated], lead[is_repeated]


def _rank_phrase_suffixes(
    phrases: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    """Rank each suffix `phrases[row, column:]`, deduplicating phrases so each is sorted once."""
    dictionary, phrase_ids = _sort_unique_rows(phrases)
    width = dictionary.shape[1]
    suffix_keys, inverse = np.unique(
        phrase_ids[row] * width + column, return_inverse=True
    )
    padded = np.pad(dictionary, ((0, 0), (0, width)))
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)
    return _sort_unique_rows(suffixes[np.divmod(suffix_keys, width)])[1][inverse]


def _sort_unique_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct byte rows and each input row's rank among them."""
    strings = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    _, first_idx, ranks = np.unique(strings, return_index=True, return_inverse=True)
    return rows[first_idx], ranks


def _common_prefix_lengths(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    pairs, inverse = np.unique(left * len(rows) + right, return_inverse=True)
    mismatches = rows[pairs // len(rows)] != rows[pairs % len(rows)]
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1])[
        inverse
    ]
