"""NumPy and Arrow routines that the corpus operators run inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the text, so tasks process it in bounded slices.
SLICE_BYTES = 4 * 2**20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by less than one item."""
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(is_run_start(slice_ids)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_texts_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, about `limit` bytes each. `texts` must not contain nulls."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `limit` bytes in its `text` column."""
    for batch in batches:
        for row_slice in slice_texts_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in flattened lists of the given sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def list_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each flattened list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each pair of start and size."""
    offsets = list_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode the non-empty strings in `lists`, returning (dictionary, indices, count per list)."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    sizes = np.diff(
        list_offsets(is_non_empty)[list_offsets(pc.list_value_length(lists).to_numpy())]
    )
    encoded = strings.filter(is_non_empty).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), sizes


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and encode the words with `dictionary_encode_lists`."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))
