"""Linear referencing and geodesic line length, which have no built-in Spark functions.

Both are vectorized over Arrow batches. This module is pickled by value and shipped with its tasks,
so executors do not need this package installed. It must not import from the rest of the package.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The WGS84 ellipsoid.
SEMI_MAJOR_AXIS_M = 6378137.0
FLATTENING = 1 / 298.257223563

_ROUNDING_TOLERANCE = 4 * np.finfo(float).eps
_MAX_OPEN_STRETCHES = 1_000_000
# The distance calculation allocates about 30 temporary arrays, so segments are batched.
_DISTANCE_BATCH_SIZE = 8192


def _flatten_vertices(lines: pa.Array) -> tuple[np.ndarray, ...]:
    """Return flat longitude and latitude arrays, and each line's first and last vertex index."""
    vertex_counts = lines.value_lengths().to_numpy()
    lon, lat = (axis.to_numpy() for axis in lines.flatten().flatten())
    end_offsets = np.cumsum(vertex_counts)
    return lon, lat, end_offsets - vertex_counts, end_offsets - 1


def _norm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(x * x + y * y)


def _min_per_group(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group minimum for each element of `values`."""
    group_min = np.full(group.max(initial=0) + 1, np.inf)
    np.minimum.at(group_min, group, values)
    return group_min[group]


class Polylines:
    """A batch of non-empty polylines, using unscaled degrees as planar coordinates.

    Zero-length segments intentionally compute 0 / 0, so call methods under `np.errstate`.
    """

    def __init__(self, lines: pa.Array):
        self.x, self.y, self.first, self.last = _flatten_vertices(lines)
        segment_lengths = _norm(np.diff(self.x), np.diff(self.y))
        # Accumulate per line so that a fraction never depends on the other lines in the batch.
        self.along = np.zeros(len(self.x))
        for first, last in zip(self.first, self.last):
            segment_lengths[first:last].cumsum(out=self.along[first + 1 : last + 1])

    def locate(self, line_idx: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's nearest position on its line as (fraction of length, x, y).

        Ties resolve to the earliest position, so the end of a closed loop has fraction 0.
        """
        located = np.empty((3, len(x)))
        for point_idx, start in self._candidates(
            np.arange(len(x)), line_idx, x, y, margin=0.0
        ):
            distance, error_bound, _, *position = self._project(
                start, line_idx[point_idx], x[point_idx], y[point_idx]
            )
            # Where a line overlaps itself, rounding error must not break ties between passes.
            is_tied = ~(
                distance - error_bound
                > _min_per_group(point_idx, distance + error_bound)
            )
            is_best = start == _min_per_group(
                point_idx, np.where(is_tied, start, np.inf)
            )
            located[:, point_idx[is_best]] = [values[is_best] for values in position]
        return located

    def passes(
        self, line_idx: np.ndarray, x: np.ndarray, y: np.ndarray, margin: float
    ) -> pa.Array:
        """Return the fractions at which each point is passed by its line.

        A pass is a local minimum of the distance that is within `margin` of the global minimum.
        """
        counts = np.zeros(len(x) + 1, dtype=np.int32)
        fractions = []
        for point_idx, start in self._candidates(
            np.arange(len(x)), line_idx, x, y, margin
        ):
            sort_order = np.lexsort((start, point_idx))
            point_idx = point_idx[sort_order]
            start = start[sort_order]
            candidate_lines = line_idx[point_idx]
            distance, _, t, fraction, *_ = self._project(
                start, candidate_lines, x[point_idx], y[point_idx]
            )
            # A pass occurs where the distance stops decreasing and starts increasing.
            is_approaching = (t > 0) | (start == self.first[candidate_lines])
            is_pass = is_approaching & (
                distance <= _min_per_group(point_idx, distance) + margin
            )
            is_adjacent = (np.diff(point_idx) == 0) & (np.diff(start) == 1)
            is_pass[:-1] &= ~(is_adjacent & (t[:-1] == 1) & (t[1:] > 0))
            np.add.at(counts, point_idx[is_pass] + 1, 1)
            fractions.append(fraction[is_pass])
        return pa.ListArray.from_arrays(
            counts.cumsum(dtype=np.int32), np.concatenate(fractions)
        )

    def _project(
        self, start: np.ndarray, line_idx: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple:
        """Project each point onto the segment beginning at vertex `start`.

        Returns the distance and its rounding error bound, followed by the projected position as
        a fraction of the segment (`t`), a fraction of the line, x and y.
        """
        last = self.last[line_idx]
        end = np.minimum(start + 1, last)
        x0, y0 = self.x[start], self.y[start]
        dx = self.x[end] - x0
        dy = self.y[end] - y0
        px = x - x0
        py = y - y0
        t = np.fmin(np.fmax((px * dx + py * dy) / (dx * dx + dy * dy), 0.0), 1.0)
        fraction = np.nan_to_num(
            (self.along[start] + t * _norm(dx, dy)) / self.along[last]
        )
        distance = _norm(px - t * dx, py - t * dy)
        error_bound = _ROUNDING_TOLERANCE * (np.abs(px) + np.abs(py))
        return distance, error_bound, t, fraction, x0 + t * dx, y0 + t * dy

    def _candidates(
        self,
        points: np.ndarray,
        line_idx: np.ndarray,
        x: np.ndarray,
        y: np.ndarray,
        margin: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point, segment start) indices possibly within `margin` of the nearest.

        Uses branch and bound, repeatedly bisecting each line. A section of length s with endpoints
        at distances a and b from a point is at least (a + b - s) / 2 away, so it is pruned once a
        closer vertex is found. This takes about log(vertices) steps per point. If too many sections
        remain active to fit in memory, the points are split in half and processed recursively.
        """
        low = self.first[line_idx[points]]
        high = self.last[line_idx[points]]
        dist_low = _norm(self.x[low] - x[points], self.y[low] - y[points])
        dist_high = _norm(self.x[high] - x[points], self.y[high] - y[points])
        min_dist = np.zeros(len(x))
        min_dist[points] = np.minimum(dist_low, dist_high)
        tolerance = margin + 1e-9 * (self.along[self.last[line_idx]] + min_dist)
        point_idx = points
        candidate_points = [points[:0]]
        candidate_starts = [low[:0]]
        while len(point_idx):
            if len(point_idx) > _MAX_OPEN_STRETCHES and len(points) > 1:
                for half in np.array_split(points, 2):
                    yield from self._candidates(half, line_idx, x, y, margin)
                return
            length = self.along[high] - self.along[low]
            is_candidate = ~(
                dist_low + dist_high - length > (2 * (min_dist + tolerance))[point_idx]
            )
            can_split = (high - low > 1) & (length > 0)
            leaf_idx = np.flatnonzero(is_candidate & ~can_split)
            candidate_points.append(point_idx[leaf_idx])
            candidate_starts.append(low[leaf_idx])

            split_idx = np.flatnonzero(is_candidate & can_split)
            point_idx = point_idx[split_idx]
            low = low[split_idx]
            high = high[split_idx]
            mid = (low + high) >> 1
            dist_mid = _norm(self.x[mid] - x[point_idx], self.y[mid] - y[point_idx])
            np.minimum.at(min_dist, point_idx, dist_mid)
            point_idx = np.concatenate([point_idx, point_idx])
            low = np.concatenate([low, mid])
            high = np.concatenate([mid, high])
            dist_low = np.concatenate([dist_low[split_idx], dist_mid])
            dist_high = np.concatenate([dist_mid, dist_high[split_idx]])
        yield np.concatenate(candidate_points), np.concatenate(candidate_starts)


def geodesic_lengths(lines: pa.Array) -> pa.Array:
    """Return the length of each non-empty line in metres on the WGS84 ellipsoid."""
    lon, lat, first, last = _flatten_vertices(lines)
    segment_starts = np.delete(np.arange(len(lon)), last)
    lengths_m = np.zeros(len(lon))
    with np.errstate(all="ignore"):
        for offset in range(0, len(segment_starts), _DISTANCE_BATCH_SIZE):
            idx = segment_starts[offset : offset + _DISTANCE_BATCH_SIZE]
            lengths_m[idx] = _vincenty_distance(
                lon[idx + 1] - lon[idx], lat[idx], lat[idx + 1]
            )
    return pa.array(np.add.reduceat(lengths_m, first))


def _vincenty_distance(
    dlon: np.ndarray, lat1: np.ndarray, lat2: np.ndarray
) -> np.ndarray:
    """Compute distance by Vincenty's (1975) inverse formula, accurate to 1 mm unless antipodal."""
    f = FLATTENING
    u1, u2 = (
        np.arctan2((1 - f) * np.sin(lat), np.cos(lat))
        for lat in np.radians([lat1, lat2])
    )
    sin1 = np.sin(u1)
    cos1 = np.cos(u1)
    sin2 = np.sin(u2)
    cos2 = np.cos(u2)
    dlon_rad = lam = np.radians(dlon)
    for _ in range(50):
        sin_lam, cos_lam = np.sin(lam), np.cos(lam)
        sin_sigma = _norm(cos2 * sin_lam, cos1 * sin2 - sin1 * cos2 * cos_lam)
        cos_sigma = sin1 * sin2 + cos1 * cos2 * cos_lam
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_azimuth = np.where(sin_sigma > 0, cos1 * cos2 * sin_lam / sin_sigma, 0)
        cos2_azimuth = 1 - sin_azimuth**2
        cos_2sigma_m = np.where(
            cos2_azimuth > 0, cos_sigma - 2 * sin1 * sin2 / cos2_azimuth, 0
        )
        c = f / 16 * cos2_azimuth * (4 + f * (4 - 3 * cos2_azimuth))
        second_order_term = cos_sigma * (2 * cos_2sigma_m**2 - 1)
        next_lam = dlon_rad + (1 - c) * f * sin_azimuth * (
            sigma + c * sin_sigma * (cos_2sigma_m + c * second_order_term)
        )
        unconverged = np.abs(next_lam - lam) > 1e-14 * np.abs(lam)
        if not unconverged.any():
            break
        lam = np.where(unconverged, next_lam, lam)
    usq = cos2_azimuth * (1 / (1 - f) ** 2 - 1)
    a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    third_order_term = (
        b / 6 * cos_2sigma_m * (4 * sin_sigma**2 - 3) * (4 * cos_2sigma_m**2 - 3)
    )
    delta_sigma = (
        b * sin_sigma * (cos_2sigma_m + b / 4 * (second_order_term - third_order_term))
    )
    return SEMI_MAJOR_AXIS_M * (1 - f) * a * (sigma - delta_sigma)
