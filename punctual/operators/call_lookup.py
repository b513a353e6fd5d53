"""Executor-side binary search for the calls before and after a position.

This module is pickled by value with the tasks that use it, like `punctual.functions.polyline`.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ADJACENT_CALL_COLUMNS = ("prev_call", "next_call")


def index_calls(calls: pa.Table) -> pa.Table:
    """Group `call` rows by `trip_text` into `calls` lists sorted by position along the shape."""
    trips = calls["trip_text"].combine_chunks().dictionary_encode()
    call_structs = calls["call"].combine_chunks()
    trip_idx = trips.indices.to_numpy()
    order = np.lexsort(
        (call_structs.field("stop_sequence"), call_structs.field("fraction"), trip_idx)
    )
    offsets = np.searchsorted(
        trip_idx[order], np.arange(len(trips.dictionary) + 1)
    ).astype(np.int32)
    sorted_calls = pa.ListArray.from_arrays(offsets, call_structs.take(order))
    return pa.table({"trip_text": trips.dictionary, "calls": sorted_calls})


class CallLookup:
    """Vectorised binary search over the output of `index_calls`."""

    def __init__(self, index: pa.Table):
        self._trips, call_lists = (
            index[name].combine_chunks() for name in ("trip_text", "calls")
        )
        self._calls = call_lists.flatten()
        self._fractions = self._calls.field("fraction").to_numpy()
        # Append a sentinel trip with no calls, which all unknown trips map to.
        self._bounds = np.cumsum([0, *call_lists.value_lengths().to_numpy(), 0])

    def around(self, trip_keys: pa.Array, fractions: pa.Array) -> list[pa.Array]:
        """Return the last call at or before each position and the first after it, or null."""
        trip_idx = pc.if_else(
            fractions.is_valid(), pc.index_in(trip_keys, self._trips), None
        )
        trip_idx = np.asarray(trip_idx.fill_null(len(self._trips)))
        positions = np.asarray(fractions)
        start = self._bounds[trip_idx]
        end = self._bounds[trip_idx + 1]
        low, high = start.copy(), end.copy()
        while len(active_idx := np.flatnonzero(low < high)):
            mid = (low[active_idx] + high[active_idx]) // 2
            is_passed = self._fractions[mid] <= positions[active_idx]
            low[active_idx[is_passed]] = mid[is_passed] + 1
            high[active_idx[~is_passed]] = mid[~is_passed]
        adjacent_indices = pa.array(low - 1, mask=low == start), pa.array(
            low, mask=low == end
        )
        return [self._calls.take(indices) for indices in adjacent_indices]
