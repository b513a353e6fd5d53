"""Executor-side linear referencing: look up each point's line and project the point onto it.

Like `punctual.functions.polyline`, this module is pickled by value with the tasks that use it.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from punctual.functions.polyline import Polylines

cloudpickle.register_pickle_by_value(sys.modules[__name__])

POSITION_TYPE = pa.struct(
    dict.fromkeys(["fraction", "distance_meters", "line_lon", "line_lat"], pa.float64())
)
POSITION_AND_PASSES_TYPE = pa.struct(
    [*POSITION_TYPE, pa.field("passes", pa.list_(pa.float64()))]
)


class LineLookup:
    """In-memory lookup over a table with `line_key`, `geom` and `length_m` columns."""

    def __init__(self, lines: pa.Table):
        self.keys = lines["line_key"].combine_chunks()
        self.lines = Polylines(lines["geom"].combine_chunks())
        self.length_m = lines["length_m"].to_numpy()

    def find(self, keys: pa.Array) -> pa.Array:
        """Return the row index of each key, or null if the key is missing."""
        return pc.index_in(keys, value_set=self.keys)

    def positions(
        self,
        row_indices: pa.Array,
        lon: pa.Array,
        lat: pa.Array,
        pass_margin: float | None,
    ) -> pa.StructArray:
        """Return each point's position on the line at its row index, or null for a null index."""
        line_idx = row_indices.fill_null(-1).to_numpy()
        has_line = line_idx >= 0
        line_idx = line_idx[has_line]
        x = np.asarray(lon)[has_line]
        y = np.asarray(lat)[has_line]
        # Trips with the same shape share a few stops, so deduplicate points before locating them.
        codes = line_idx
        for axis in (x, y):
            codes = pd.factorize(
                codes * np.int64(len(line_idx)) + pd.factorize(axis)[0]
            )[0]
        unique_idx = np.zeros(codes.max(initial=-1) + 1, np.int64)
        unique_idx[codes] = np.arange(len(codes))
        line_idx = line_idx[unique_idx]
        x = x[unique_idx]
        y = y[unique_idx]
        with np.errstate(all="ignore"):
            fraction, line_lon, line_lat = self.lines.locate(line_idx, x, y)
            fields = POSITION_TYPE
            values = [fraction, fraction * self.length_m[line_idx], line_lon, line_lat]
            if pass_margin is not None:
                fields = POSITION_AND_PASSES_TYPE
                values.append(self.lines.passes(line_idx, x, y, pass_margin))
        positions = pa.StructArray.from_arrays(values, fields=fields).take(codes)
        return positions.take(pa.array(has_line.cumsum() - 1, mask=~has_line))
