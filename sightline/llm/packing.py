"""Serialize named NumPy arrays to compressed binary blobs.

Values are split into byte planes, one per byte position, and all-zero planes are omitted. Counts and sorted hashes
compress much better in this layout than in Spark's row format.
"""

from __future__ import annotations

import marshal
import math
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]


def pack(arrays: Arrays) -> bytes:
    """Serialize arrays, which may differ in length, into a single blob."""
    return marshal.dumps(
        [pack_slices({name: array}, [0, len(array)]) for name, array in arrays.items()]
    )


def unpack(blob: bytes) -> Arrays:
    """Deserialize a blob produced by ``pack``."""
    return {
        name: array
        for part in marshal.loads(blob)
        for name, array in unpack_slices(part)[0].items()
    }


def pack_slices(columns: Arrays, offsets: Iterable[int]) -> list[bytes]:
    """Serialize equal-length ``columns`` into one blob per row range between consecutive ``offsets``."""
    columns = {name: np.ascontiguousarray(columns[name]) for name in sorted(columns)}
    schema = [
        (name, column.dtype.str, column.shape[1:]) for name, column in columns.items()
    ]
    bit_masks = (
        np.bitwise_or.reduce(column.view(f"u{column.itemsize}"), keepdims=True)
        for column in columns.values()
    )
    nonzero_plane_ids = [
        plane_id for plane_id, plane in enumerate(_planes(bit_masks)) if plane[0]
    ]
    planes = _planes(columns.values())
    matrix = np.array(
        [planes[plane_id] for plane_id in nonzero_plane_ids], np.uint8
    ).reshape(len(nonzero_plane_ids), len(planes[0]))
    compress = pa.Codec("zstd", 1).compress
    return [
        marshal.dumps(
            (
                schema,
                nonzero_plane_ids,
                int(stop - start),
                compress(matrix[:, start:stop].tobytes(), asbytes=True),
            )
        )
        for start, stop in pairwise(offsets)
    ]


def unpack_slices(blobs: Sequence[bytes]) -> tuple[Arrays, list[int]]:
    """Deserialize one or more blobs with the same schema into concatenated columns and a row count per blob."""
    schemas, plane_ids_by_blob, lengths, payloads = zip(
        *map(marshal.loads, blobs), strict=True
    )
    if schemas.count(schemas[0]) < len(schemas):
        raise ValueError("the cells differ in the names or types of their columns")
    row_by_plane_id = {
        plane_id: row for row, plane_id in enumerate(set().union(*plane_ids_by_blob))
    }
    matrix, offset = np.zeros((len(row_by_plane_id), sum(lengths)), np.uint8), 0
    decompress = pa.Codec("zstd").decompress
    for plane_ids, length, payload in zip(
        plane_ids_by_blob, lengths, payloads, strict=True
    ):
        chunk = np.frombuffer(
            decompress(payload, len(plane_ids) * length), np.uint8
        ).reshape(len(plane_ids), length)
        matrix[
            [row_by_plane_id[plane_id] for plane_id in plane_ids],
            offset : offset + length,
        ] = chunk
        offset += length
    columns = {
        name: np.zeros((offset, *shape), dtype) for name, dtype, shape in schemas[0]
    }
    planes = _planes(columns.values())
    for plane_id, row in row_by_plane_id.items():
        planes[plane_id][:] = matrix[row]
    return columns, list(lengths)


def _planes(columns: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Return a view of each byte plane of ``columns``, which must be contiguous."""
    byte_views = (
        column.view(np.uint8).reshape(
            len(column), column.itemsize * math.prod(column.shape[1:])
        )
        for column in columns
    )
    return [plane for byte_view in byte_views for plane in byte_view.T]
