"""Select one candidate position per point to maximize the number of points in travel order.

This module is pickled by value and shipped with its tasks, like `punctual.functions.polyline`.
"""

import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def match_sequences(options: pa.Array) -> pa.Array:
    """Select one candidate fraction for each point in each sequence.

    The selected fractions form the longest non-decreasing subsequence. Other points get null.
    """
    return pa.array(
        (_longest_monotone_subsequence(candidates.as_py()) for candidates in options),
        pa.list_(pa.float64()),
    )


def with_anchors(
    keys: Sequence[str], time: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the `behind` and `ahead` anchor columns to points sorted by `keys` and travel order.

    Requires `tick` and `passes` columns. An anchor holds a point's `time` and matched `fraction`.
    Only the current batch and the sequence carried over into it are buffered in memory.
    """
    buffered = []
    for batch in batches:
        points = pa.Table.from_batches([*buffered, batch])
        starts = _find_sequence_starts(points, keys)
        if starts[-1]:
            yield from _add_anchor_columns(
                points[: starts[-1]], starts, time
            ).to_batches()
        buffered = points[starts[-1] :].to_batches()
    if buffered and len(points := pa.Table.from_batches(buffered)):
        yield from _add_anchor_columns(
            points, np.array([0, len(points)]), time
        ).to_batches()


def _find_sequence_starts(points: pa.Table, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(points[key][1:], points[key][:-1]).to_numpy() for key in keys
    ]
    return np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)


def _add_anchor_columns(points: pa.Table, bounds: np.ndarray, time: str) -> pa.Table:
    """Add anchor columns to the sequences delimited by `bounds`.

    Each tick's representative is its first point with non-empty `passes`. All points in the tick
    share the representative's anchors.
    """
    times, ticks, passes = (
        points[name].combine_chunks() for name in (time, "tick", "passes")
    )
    num_rows = len(points)
    row_idx = np.arange(len(points))
    sequence_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    tick_keys = sequence_ids * num_rows + ticks.dictionary_encode().indices.to_numpy()
    priority_order = np.argsort(passes.value_lengths().to_numpy() == 0, kind="stable")
    unique_keys, first_idx = np.unique(tick_keys[priority_order], return_index=True)
    rep_by_row = priority_order[first_idx][np.searchsorted(unique_keys, tick_keys)]
    rep_idx = np.sort(priority_order[first_idx])

    candidates = pa.ListArray.from_arrays(
        np.searchsorted(rep_idx, bounds), passes.take(rep_idx)
    )
    matched = match_sequences(candidates).flatten()
    fractions = np.zeros(num_rows)
    is_anchor = np.zeros(num_rows, bool)
    fractions[rep_idx], is_anchor[rep_idx] = np.asarray(matched), np.asarray(
        matched.is_valid()
    )
    anchor_idx = np.concatenate([[-1], row_idx[is_anchor], [num_rows]])
    next_pos = np.searchsorted(anchor_idx, rep_by_row, side="right")
    for side, idx in {
        "behind": anchor_idx[next_pos - 1],
        "ahead": anchor_idx[next_pos],
    }.items():
        out_of_bounds = (idx < bounds[sequence_ids]) | (idx >= bounds[sequence_ids + 1])
        anchor_structs = pa.StructArray.from_arrays(
            [times, fractions], [time, "fraction"]
        )
        points = points.append_column(
            side, anchor_structs.take(pa.array(idx, mask=out_of_bounds))
        )
    return points.combine_chunks()


def _longest_monotone_subsequence(candidates: list[list[float]]) -> list[float | None]:
    """Find the longest non-decreasing subsequence using patience sorting.

    Each point's candidates are processed in descending order, so at most one is selected.
    """
    tail_values, tail_nodes = [], []
    for point_idx, fractions in enumerate(candidates):
        for fraction in sorted(set(fractions), reverse=True):
            length = bisect_right(tail_values, fraction)
            tail_values[length : length + 1] = [fraction]
            node = point_idx, fraction, tail_nodes[length - 1] if length else None
            tail_nodes[length : length + 1] = [node]
    matched = [None] * len(candidates)
    node = tail_nodes[-1] if tail_nodes else None
    while node:
        point_idx, matched[point_idx], node = node
    return matched
