"""Simplify polylines to the fewest vertices within a tolerance (Imai and Iri, 1988).

This module is pickled by value and shipped with its tasks, like `punctual.functions.polyline`.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_START_BATCH_SIZE = 64
_FIRST_STRIDE, _LONGEST_STRIDE = 32, 2048


def vertices_to_keep(lons: pa.Array, lats: pa.Array, tolerance: float) -> pa.Array:
    """Return the indices of the vertices to keep for each line, given as coordinate lists."""
    lines = (x.values.to_numpy() + 1j * y.values.to_numpy() for x, y in zip(lons, lats))
    safe_tolerance = tolerance * (1 - 1e-9)
    with np.errstate(all="ignore"):
        return pa.array(
            [_find_shortest_path(line, safe_tolerance) for line in lines],
            pa.list_(pa.int32()),
        )


def _find_shortest_path(vertices: np.ndarray, tolerance: float) -> list[int]:
    """Run a breadth-first search over shortcuts, furthest vertex first, using linear memory."""
    predecessors = np.full(len(vertices), -1)
    predecessors[0], queue, head = 0, [0], 0
    while predecessors[-1] < 0:
        frontier = np.sort(queue[head:])[::-1]
        head = len(queue)
        for starts in np.split(
            frontier, range(_START_BATCH_SIZE, len(frontier), _START_BATCH_SIZE)
        ):
            for start, end in _find_shortcuts(
                vertices, starts, predecessors, tolerance
            ):
                predecessors[end] = start
                queue += end.tolist()
            if predecessors[-1] >= 0:
                break
    path = [len(vertices) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return path


def _find_shortcuts(
    vertices: np.ndarray, starts: np.ndarray, predecessors: np.ndarray, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of valid shortcuts from `starts` to unvisited vertices.

    A shortcut is valid if every vertex it skips is within `tolerance` of it. Each vertex beyond
    the tolerance from a start narrows that start's wedge of feasible directions. All wedges advance
    one stride at a time, each until it is empty.
    """
    rotation, max_length = np.zeros((len(starts), 1), complex), np.zeros(
        (len(starts), 1)
    )
    min_angle, max_angle = max_length - np.pi, max_length + np.pi
    offset, stride = 0, _FIRST_STRIDE
    while len(starts):
        ends = np.minimum(
            starts[:, None] + np.arange(offset + 1, offset + stride + 1),
            len(vertices) - 1,
        )
        ray = vertices[ends] - vertices[starts, None]
        length = np.abs(ray)
        exceeds_tolerance = length > tolerance
        reference_ray = np.take_along_axis(
            ray * exceeds_tolerance, exceeds_tolerance.argmax(axis=1)[:, None], axis=1
        )
        rotation = np.where(rotation == 0, reference_ray.conj(), rotation)
        angle = np.angle(ray * rotation)
        half_angle = np.where(exceeds_tolerance, np.arcsin(tolerance / length), np.inf)
        min_angle = np.maximum.accumulate(
            np.hstack([min_angle, angle - half_angle]), axis=1
        )
        max_angle = np.minimum.accumulate(
            np.hstack([max_angle, angle + half_angle]), axis=1
        )
        max_length = np.maximum.accumulate(np.hstack([max_length, length]), axis=1)

        in_wedge = (min_angle[:, :-1] <= angle) & (angle <= max_angle[:, :-1])
        max_skipped_length = max_length[:, :-1]
        is_valid = (max_skipped_length <= tolerance) | in_wedge & (
            max_skipped_length <= length
        )
        row, column = np.nonzero(is_valid & (predecessors[ends] < 0))
        reached, first_idx = np.unique(ends[row, column], return_index=True)
        yield starts[row[first_idx]], reached
        # If the line backtracks slightly, a skipped vertex may lie beyond the shortcut's end.
        needs_check = (
            in_wedge
            & (max_skipped_length <= length + tolerance)
            & (predecessors[ends] < 0)
        )
        for row, column in zip(*np.nonzero(needs_check)):
            end = ends[row, column]
            if predecessors[end] < 0 and _is_within_tolerance(
                vertices[starts[row] : end + 1], tolerance
            ):
                yield starts[[row]], np.array([end])

        is_active = (min_angle[:, -1] <= max_angle[:, -1]) & (
            ends[:, -1] < len(vertices) - 1
        )
        starts = starts[is_active]
        rotation, min_angle, max_angle, max_length = (
            state[is_active, -1:]
            for state in (rotation, min_angle, max_angle, max_length)
        )
        offset = offset + stride
        stride = min(2 * stride, _LONGEST_STRIDE)


def _is_within_tolerance(vertices: np.ndarray, tolerance: float) -> bool:
    """Check that all vertices are within `tolerance` of the segment joining the first and last."""
    chord = vertices[-1] - vertices[0]
    offset = vertices - vertices[0]
    t = np.clip((offset / chord).real, 0, 1) if chord else 0
    return bool(np.all(np.abs(offset - t * chord) <= tolerance))
