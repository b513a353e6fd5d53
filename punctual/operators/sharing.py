"""Read-only arrays that all Python workers on an executor share as a single copy.

Each worker unpickles its own copy of a regular broadcast. Large arrays are therefore distributed
as a Spark file, which all workers memory-map. Spark keeps such files until the application ends.

This module is pickled by value with the tasks that use it, like `punctual.functions.polyline`.
"""

import pickle
import sys
import tempfile
import uuid
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this total size, a file is not worth the overhead and a regular broadcast is used.
COPY_THRESHOLD_BYTES = 2 * 2**20

_ALIGNMENT = 64


class SharedBroadcast:
    """A broadcast-like wrapper for a `value` that consists mostly of NumPy or Arrow arrays."""

    def __init__(self, context: SparkContext, value: object):
        buffers = []
        self._outline = cloudpickle.dumps(
            value, protocol=5, buffer_callback=buffers.append
        )
        arrays = [buffer.raw() for buffer in buffers]
        self._copies = None
        self._name = f"arrays-{uuid.uuid4().hex}"
        self._places = []
        if sum(map(len, arrays)) <= COPY_THRESHOLD_BYTES:
            self._copies = context.broadcast([bytes(array) for array in arrays])
            return
        path = Path(tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), self._name)
        with path.open("wb") as file:
            for array in arrays:
                file.write(bytes(-file.tell() % _ALIGNMENT))
                self._places.append((file.tell(), len(array)))
                file.write(array)
        context.addFile(str(path))

    @property
    def value(self):
        if self._copies is not None:
            return pickle.loads(self._outline, buffers=self._copies.value)
        with pa.memory_map(SparkFiles.get(self._name)) as file:
            mapped = file.read_buffer()
        return pickle.loads(
            self._outline, buffers=[mapped.slice(*span) for span in self._places]
        )
