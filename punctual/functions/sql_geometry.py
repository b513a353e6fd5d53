"""Null-safe SQL wrappers for the polyline functions, taking one line per row.

This module is pickled by value and shipped with its tasks, like `punctual.functions.polyline`.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from punctual.functions.polyline import Polylines, geodesic_lengths

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def line_locate_point(lines: pa.Array, points: pa.Array) -> pa.Array:
    """Return the fraction along each line that is closest to the point in the same row."""
    is_valid = _is_valid_line(lines) & _is_valid_point(points)
    x, y = (np.asarray(axis)[is_valid] for axis in points.flatten())
    with np.errstate(all="ignore"):
        fractions, _, _ = Polylines(lines.filter(is_valid)).locate(
            np.arange(len(x)), x, y
        )
    return _expand_with_nulls(pa.array(fractions), is_valid)


def line_length(lines: pa.Array) -> pa.Array:
    """Return the length of each line in metres on the WGS84 ellipsoid."""
    is_valid = _is_valid_line(lines)
    return _expand_with_nulls(geodesic_lengths(lines.filter(is_valid)), is_valid)


def _is_valid_point(points: pa.Array) -> np.ndarray:
    lon, lat = (np.asarray(axis) for axis in points.flatten())
    return np.isfinite(lon) & np.isfinite(lat)


def _is_valid_line(lines: pa.Array) -> np.ndarray:
    vertex_counts = pc.list_value_length(lines).fill_null(0).to_numpy()
    is_valid = vertex_counts > 0
    invalid_vertices = np.flatnonzero(~_is_valid_point(lines.flatten()))
    is_valid[
        np.searchsorted(vertex_counts.cumsum(), invalid_vertices, side="right")
    ] = False
    return is_valid


def _expand_with_nulls(values: pa.Array, is_valid: np.ndarray) -> pa.Array:
    return values.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))
