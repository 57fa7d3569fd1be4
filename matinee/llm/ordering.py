"""Sort records within a task. Records are given as equal-length integer columns, most significant first."""

from collections.abc import Sequence

import numpy as np

Records = Sequence[np.ndarray]


def sort_records(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and a mask of the sorted records that differ from their predecessor.

    Uses a radix sort with the widest digits that fit in a 64-bit word alongside the record's position. NumPy sorts
    these packed keys several times faster than it argsorts a single column.
    """
    n_records = len(records[0])
    position_bits = np.uint64(n_records.bit_length())
    digits = (
        _pack_radix_digits(records, 64 - n_records.bit_length()) if n_records else []
    )
    order = positions = np.arange(n_records)
    for digit in digits:
        packed_keys = (digit if order is positions else digit[order]) << position_bits
        packed_keys |= positions.view(np.uint64)
        packed_keys.sort()
        permutation = packed_keys.view(np.int64) & ((1 << int(position_bits)) - 1)
        order = permutation if order is positions else order[permutation]
    is_run_start = positions == 0
    for digit in digits:
        sorted_digit = (
            packed_keys >> position_bits if digit is digits[-1] else digit[order]
        )
        is_run_start[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    return order, is_run_start


def distinct_records(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct record, in ascending record order, and every record's dense rank."""
    order, is_run_start = sort_records(records)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def dense_ranks(records: Records) -> np.ndarray:
    """Return the zero-based dense rank of each record."""
    return distinct_records(records)[1]


def _pack_radix_digits(records: Records, digit_bits: int) -> list[np.ndarray]:
    """Pack the bits that distinguish the records into digits of ``digit_bits`` bits, least significant first."""
    digits, used_bits = [], digit_bits
    for column in reversed(records):
        values = (column - column.min()).astype(np.int64, copy=False).view(np.uint64)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits:
            if used_bits == digit_bits:
                digits.append(np.zeros(len(values), np.uint64))
                used_bits = 0
            chunk_bits = min(remaining_bits, digit_bits - used_bits)
            chunk = values
            if chunk_bits < remaining_bits:
                chunk = values & np.uint64((1 << chunk_bits) - 1)
                values = values >> np.uint64(chunk_bits)
            chunk <<= np.uint64(used_bits)
            digits[-1] |= chunk
            remaining_bits = remaining_bits - chunk_bits
            used_bits = used_bits + chunk_bits
    return digits
