"""Conversions between Arrow columns and NumPy arrays, and related array utilities."""

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

SCORE_SCALE = 1e9


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    if np.any(lengths != lengths[:1]):
        raise ValueError("vectors differ in length")
    return values.to_numpy().reshape(len(lengths), lengths.max(initial=0))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize matrix rows to binary, which Spark copies in bulk instead of converting element by element."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def unpack_rows(packed: ArrowColumn, dtype: str) -> np.ndarray:
    """Deserialize a binary column produced by ``pack_rows`` into a matrix."""
    if len(packed) == 0:
        return np.empty((0, 0), dtype)
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    if np.ptp(np.diff(offsets)):
        raise ValueError("vectors differ in length")
    return (
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        .view(dtype)
        .reshape(len(packed), -1)
    )


def flatten(lists: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and its row offsets, including the final end offset."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the source row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the final end offset."""
    if len(values) == 0:
        return np.zeros(1, dtype=np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of consecutive equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero`` for a 2-D mask, but several times faster when the mask is sparse."""
    if mask.flags.c_contiguous:
        return np.divmod(np.flatnonzero(mask), mask.shape[1])
    columns, rows = np.divmod(np.flatnonzero(mask.T), len(mask))
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order]


def quantize_scores(scores: np.ndarray) -> np.ndarray:
    """Scale and round scores to ranking precision, matching the ``quantize_score`` column function."""
    return np.rint(scores * SCORE_SCALE)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def row_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise dot products of two matrices in double precision."""
    return np.einsum("ij,ij->i", left, right, dtype=np.float64)


def list_dot_products(left: ArrowColumn, right: ArrowColumn) -> np.ndarray:
    """Compute the row-wise dot products of two list columns. Vector length (model rank) may vary between rows."""
    (left_values, offsets), (right_values, right_offsets) = flatten(left), flatten(
        right
    )
    if not np.array_equal(offsets, right_offsets):
        raise ValueError("vectors differ in length")
    return np.add.reduceat(
        np.multiply(left_values.to_numpy(), right_values.to_numpy(), dtype=np.float64),
        offsets[:-1],
    )


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers alive, which would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
