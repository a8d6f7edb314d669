"""NumPy helpers for ragged arrays, stored as a flat array of values and the start ``offsets`` of the rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Ragged = tuple[np.ndarray, np.ndarray]

# The two multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch rows into one or more slices whose ``sizes`` sum to about ``target_size``. Rows are never split."""
    boundaries = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return map(slice, [0, *boundaries.tolist()], [*boundaries.tolist(), len(sizes)])


def unnest(lists: pa.Array) -> Ragged:
    """Flatten a numeric Arrow list array into values and offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def nest(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``unnest``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so that Spark can transfer it without per-element processing."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(packed: pa.Array, dtype: np.dtype | type | str) -> Ragged:
    """Unpack a binary or string array into values and offsets, treating nulls as empty. Inverse of ``pack_ragged``."""
    packed = packed.cast(pa.binary()).fill_null(b"")
    if not len(packed):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack_ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary values into a matrix. Inverse of ``pack_rows``; requires at least one row."""
    return unpack(packed, dtype)[0].reshape(len(packed), -1)


def as_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Convert equal-length numeric lists to the rows of a matrix. Requires at least one list."""
    return pc.list_flatten(lists).to_numpy().astype(dtype).reshape(len(lists), -1)


def to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Group values into matrix rows by ``row_indices``, preserving their order. Shorter rows are padded with -1."""
    order = np.argsort(row_indices, kind="stable")
    lengths = np.bincount(row_indices, minlength=n_rows)
    matrix = np.full((n_rows, lengths.max(initial=0)), -1)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values[order]
    return matrix


def code_points(strings: pa.Array) -> Ragged:
    """Convert strings to Unicode code points and row offsets. Null strings are treated as empty."""
    points = np.frombuffer(
        str(unpack(strings, np.uint8)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return points, lengths_to_offsets(pc.utf8_length(strings).fill_null(0).to_numpy())


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def gram_hashes(
    values: np.ndarray, row_indices: np.ndarray, positions: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every n-gram that does not cross a row boundary.

    ``row_indices`` gives the row of each value. ``positions`` lists the zero-based relative positions that make up an
    n-gram: (0, 1, 2) is a trigram, and (0, 2) is a skip-gram with a gap of one.
    """
    n_grams = max(len(values) - positions[-1], 0)
    hashes = (
        np.full(n_grams, sum(1 << position for position in positions), np.uint64) << 32
    )
    for position in positions:
        hashes = mix64(hashes + values[position : position + n_grams])
    within_row = row_indices[:n_grams] == row_indices[positions[-1] :]
    return hashes[within_row], row_indices[:n_grams][within_row]


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
