"""Small Arrow tables as compressed binary values.

Steps that must bring whole texts or long lists of hashes together send them
between tasks packed like this, which takes a fraction of the bytes of rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd")


def packed(**columns) -> bytes:
    """One value that holds all columns, which may differ in length."""
    out = pa.BufferOutputStream()
    arrays = {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()}
    batch = pa.record_batch({k: pa.LargeListArray.from_arrays([0, len(v)], v) for k, v in arrays.items()})
    with pa.ipc.new_stream(out, batch.schema, options=_OPTIONS) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def unpacked(value: bytes) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(value).read_next_batch()
    return {name: column.flatten() for name, column in zip(batch.schema.names, batch.columns)}


def in_planes(values: np.ndarray) -> np.ndarray:
    """The bytes of whole numbers by place value; small and sorted numbers compress far better that way."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).ravel()


def from_planes(planes: pa.Array, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(planes.to_numpy().reshape(size, -1).T).view(kind).ravel()
