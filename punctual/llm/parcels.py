"""Pack many small records into one Spark row per task slice and bucket for shuffling.

With one row per record, row overhead would exceed the record itself in both size and time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from punctual.llm.arrays import is_run_start

PACKED_RECORDS_SCHEMA = "bucket long, kind string, records binary"


def pack_records(
    kind: str, dtype: np.dtype, bucket: np.ndarray, **fields: np.ndarray
) -> pa.RecordBatch:
    """Serialize records with the given `fields` into one binary row per `bucket`."""
    order = np.argsort(bucket, kind="stable")
    records = np.empty(len(order), dtype)
    for name in dtype.names:
        records[name] = fields[name][order]
    bucket_starts = np.flatnonzero(is_run_start(bucket[order]))
    byte_offsets = np.append(bucket_starts, len(order)) * dtype.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(records.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(bucket_starts), buffers)
    return pa.record_batch(
        {
            "bucket": bucket[order[bucket_starts]].astype(np.int64),
            "kind": pa.repeat(kind, len(bucket_starts)),
            "records": payloads.cast("binary"),
        }
    )


def unpack_records(packed: pa.Table, kind: str, dtype: np.dtype) -> np.ndarray:
    """Deserialize all records of the given `kind` into a structured array."""
    payloads = packed["records"].filter(pc.equal(packed["kind"], kind))
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype)
