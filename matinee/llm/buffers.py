"""Task-local helpers for word splitting, sliding windows and fingerprinting over texts packed into one byte buffer."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import ArrowColumn, release_memory, run_offsets

SPACE = 0x20
# Per-row overhead added to the text size, so that slices of empty texts are bounded too.
ROW_BYTES = 64

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: ArrowColumn) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert the texts to a binary or string Arrow array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def keep(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes selected by ``mask``."""
        return Texts(
            self.data[mask],
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
        )

    def words(self, word_mask: np.ndarray | None = None) -> "Words":
        """Split into words: runs of bytes selected by ``word_mask``, by default all but ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != SPACE) & ((self.data < 0x09) | (self.data > 0x0D))
        starts, ends = runs(word_mask, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` has the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.ListArray:
        """Return each text's words as a list of byte strings."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        words = (
            Texts(self.data, bounds).to_arrow().take(2 * np.arange(len(self.starts)))
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), words)

    def keep(self, mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by ``mask``."""
        selected = np.flatnonzero(mask)
        return Words(
            self.data,
            self.starts[selected],
            self.ends[selected],
            np.searchsorted(selected, self.offsets),
        )

    def fingerprints(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word. Different seeds give independent hashes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        salt = nth_random(np.zeros(1, np.uint64), seed)
        hashes = mix64(keep_leading_bytes(blocks[self.starts], lengths) ^ salt)
        long_words = np.flatnonzero(lengths > 8)
        parent_indices, block_indices = expand_counts((lengths[long_words] - 1) // 8)
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        tail_blocks = keep_leading_bytes(
            blocks[self.starts[word_indices] + byte_offsets],
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(tail_blocks ^ nth_random(salt, byte_offsets))
        )
        return hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIER_1
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIER_2
    values ^= values >> np.uint64(31)
    return values


def nth_random(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the value at ``index`` in each seed's SplitMix64 sequence."""
    return mix64(seeds + np.atleast_1d(index + 1).astype(np.uint64) * GOLDEN_GAMMA)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def keep_leading_bytes(blocks: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    """Shift out all but the first ``n_bytes`` (at least 1) of each value from ``sliding_uint64``."""
    return blocks << np.atleast_1d(64 - 8 * np.minimum(n_bytes, 8)).astype(np.uint64)


def window_fingerprints(
    hashes: np.ndarray, width: int, current_width: int = 1
) -> np.ndarray:
    """Hash the sliding window of ``width`` items at each position, given ``hashes`` of ``current_width`` items each.

    The window width doubles with each pass. Values are undefined where the window extends past the end.
    """
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes * MIX_MULTIPLIER_1
        combined ^= combined >> np.uint64(29)
        combined *= MIX_MULTIPLIER_2
        combined[:-step] += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return mix64(hashes)


def window_fits(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions at which a window of ``width`` items fits within its text."""
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([window_counts, lengths - window_counts]).ravel(),
    )


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the items covered by windows of ``width`` items that begin where ``start_mask`` is true."""
    mask, current_width = start_mask.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        mask[step:] |= mask[:-step].copy()
        current_width += step
    return mask


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values. Runs never cross text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return each text's maximal runs of true values as ``start, end`` spans relative to the start of the text."""
    starts, ends = runs(mask, offsets)
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(bounds.astype(np.int32), spans)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and the zero-based position of each repeat."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(counts) - counts)[parent_indices],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each text, returning 0 for texts with no values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``target_bytes`` of text by at most their last row."""
    return (batch for _, batch in enumerate_slices(batches, target_bytes, column))


def enumerate_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield size-bounded slices, each with the index of the ``target_bytes``-sized block in which its rows start."""
    bytes_read = 0
    for batch in batches:
        row_offsets = (
            bytes_read
            + Texts.of(batch[column]).offsets
            + ROW_BYTES * np.arange(len(batch) + 1)
        )
        for start, end in pairwise(run_offsets(row_offsets[:-1] // target_bytes)):
            yield int(row_offsets[start] // target_bytes), batch.slice(
                start, end - start
            )
        bytes_read = row_offsets[-1]
    release_memory()
