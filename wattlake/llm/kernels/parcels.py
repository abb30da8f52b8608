"""Pack many small integer records into one row, for shuffles where per-row overhead would exceed the payload."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from wattlake.llm.kernels.arrays import mark_run_starts

PACKED_RECORDS_SCHEMA = "bucket long, n_bytes long, content binary"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the rows of the int64 matrix ``records`` into one compressed row per bucket.

    Bytes are grouped by position in the record (byte stream split), so the high bytes of small values compress well.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    record_bytes = records.take(order, axis=0).view(np.uint8)
    offsets = np.append(np.flatnonzero(mark_run_starts(buckets)), len(buckets))
    payloads = [
        pa.compress(record_bytes[start:end].T.tobytes(), "zstd", asbytes=True)
        for start, end in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "n_bytes": np.diff(offsets) * record_bytes.shape[1],
            "content": pa.array(payloads, pa.binary()),
        }
    )


def unpack_records(packed: pa.Table, n_fields: int) -> np.ndarray:
    """Unpack rows written by ``pack_records`` into an int64 matrix with ``n_fields`` columns."""
    byte_matrices = [
        np.frombuffer(pa.decompress(payload, n_bytes, "zstd"), np.uint8).reshape(
            8 * n_fields, -1
        )
        for payload, n_bytes in zip(
            packed["content"].to_pylist(), packed["n_bytes"].to_pylist(), strict=True
        )
    ]
    return np.concatenate(
        [np.ascontiguousarray(matrix.T).view(np.int64) for matrix in byte_matrices]
    )
