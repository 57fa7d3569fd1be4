"""DC3 suffix sorting with the difference cover {1, 2} modulo 3 (Kärkkäinen, Sanders and Burkhardt).

Triples starting at positions 1 and 2 modulo 3 are ranked, the string of their ranks is sorted recursively, and all
suffixes are merged using the resulting sample ranks. Suffixes are ordered by their first ``width`` symbols only:
two get the same rank if and only if those prefixes are equal, and the recursion depth is about log3(width).

The same recursion runs with either a local sort within one task or a Spark sample sort across many text blocks.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import run_offsets
from matinee.llm.buffers import window_fits
from matinee.llm.ordering import Records, dense_ranks, distinct_records, sort_records
from matinee.llm.shards import MESSAGE_SCHEMA, apply_per_bucket
from matinee.session import checkpoint

# Prefixes up to this width are barely longer than a merge record, so they are sorted directly.
DIRECT_WIDTH = 10
SAMPLES_PER_BUCKET = 16
BLOCK_VALUES_SCHEMA = "shard bigint, values binary"

Strings = TypeVar("Strings", np.ndarray, DataFrame)
RankFunction = Callable[[Records], np.ndarray]
StartSelector = Callable[[np.ndarray], np.ndarray]


def rank_suffixes(
    symbols: Strings, offsets: Strings, width: int, sort_fn: Callable[..., Strings]
) -> Strings:
    """Rank the suffixes with at least ``width`` symbols left in their text. ``offsets`` marks where texts start.

    With ``sort_in_task`` the inputs are arrays. With ``sort_across_blocks`` they are DataFrames with one such
    array per block, and ranks are comparable across blocks.
    """

    def rank_recursively(string: Strings, starts: StartSelector, width: int) -> Strings:
        if width <= DIRECT_WIDTH:
            return sort_fn(
                partial(_prefixes, starts, width), dense_ranks, string, offsets
            )
        triple_ranks = sort_fn(_sampled_triples, dense_ranks, string)
        sample_ranks = rank_recursively(
            triple_ranks, partial(_sampled_starts, starts), (width - 2) // 3
        )
        return sort_fn(
            partial(_build_merge_records, starts, width),
            _merged_ranks,
            string,
            offsets,
            sample_ranks,
        )

    return rank_recursively(symbols, partial(window_fits, width=width), width)


def _sampled_values(values: np.ndarray, shift: int = 0) -> np.ndarray:
    """Return the values at positions 1 modulo 3, then those at 2 modulo 3, with positions offset by ``shift``."""
    n_triples = -(-len(values) // 3)
    padded = np.concatenate([values, np.zeros(5, values.dtype)])
    return np.concatenate(
        [padded[residue + shift :: 3][:n_triples] for residue in (1, 2)]
    )


def _sampled_triples(string: np.ndarray) -> Records:
    return [_sampled_values(string, shift) for shift in range(3)]


def _sampled_starts(starts: StartSelector, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the sampled suffixes the merge needs: those at most two positions after a selected start."""
    selected = starts(offsets)
    required = selected.copy()
    required[1:] |= selected[:-1]
    required[2:] |= selected[:-2]
    return _sampled_values(required)


def _prefixes(
    starts: StartSelector, width: int, string: np.ndarray, offsets: np.ndarray
) -> Records:
    positions = np.flatnonzero(starts(offsets))
    return [string[shift:][positions] for shift in range(width)]


def _build_merge_records(
    starts: StartSelector,
    width: int,
    string: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
) -> Records:
    """Build one record per suffix: its residue, first two symbols, next two sample ranks and uncovered tail symbols."""
    positions = np.flatnonzero(starts(offsets))
    required = _sampled_starts(starts, offsets)
    sample_ranks = np.zeros(len(required), np.int64)
    sample_ranks[required] = ranks
    triple_indices = positions // 3
    rank_columns = [
        sample_ranks[(positions + 1) // 3],
        sample_ranks[len(required) // 2 :][triple_indices],
    ]
    tail = [string[shift:][positions] for shift in range((width - 2) // 3 * 3, width)]
    return [
        (positions - 3 * triple_indices).astype(np.int8),
        string[positions],
        string[1:][positions],
        *rank_columns,
        *tail,
    ]


def _merged_ranks(records: Records) -> np.ndarray:
    """Return the rank of each suffix as the number of strictly smaller suffixes.

    For any two residues, some shift moves both into the sample. Suffixes are then compared by the skipped symbols,
    a sample rank and the tail. Adjacent suffixes in that order tie only if their prefixes are equal.
    """
    residue, first_symbol, second_symbol, rank_mod1, rank_mod2, *tail = records
    n_smaller = np.zeros(len(residue), np.int64)
    for shift in range(3):
        mod1_rows, mod2_rows = (
            np.flatnonzero(residue == (target - shift) % 3) for target in (1, 2)
        )
        rows = np.concatenate([mod1_rows, mod2_rows])
        sample_ranks = np.concatenate([rank_mod1[mod1_rows], rank_mod2[mod2_rows]])
        leading, trailing = (
            [symbols[rows] for symbols in part]
            for part in ((first_symbol, second_symbol)[:shift], tail[shift:])
        )
        order, is_run_start = sort_records([*leading, sample_ranks, *trailing])
        run_starts = np.maximum.accumulate(np.arange(len(order)) * is_run_start)
        # Suffixes with the same residue are compared at two shifts. To avoid double counting, exclude them at the
        # shift that maps their residue to 1.
        is_mod1 = order < len(mod1_rows)
        n_smaller[rows[order]] += (
            run_starts - is_mod1 * (np.cumsum(is_mod1) - is_mod1)[run_starts]
        )
    return n_smaller


def sort_in_task(
    records: Callable[..., Records], rank: RankFunction, *arrays: np.ndarray
) -> np.ndarray:
    """Build records from the arrays and rank them locally."""
    return rank(records(*arrays))


def sort_across_blocks(
    n_blocks: int,
    buckets: int,
    records: Callable[..., Records],
    rank: RankFunction,
    *arrays: DataFrame,
) -> DataFrame:
    """Assign globally comparable ranks to each block's records using a distributed sample sort.

    Each block deduplicates its records and range-partitions them into buckets by the splitters. A global rank
    holds the bucket id in its high bits and the record's rank within that bucket in its low bits.
    """
    tagged_dfs = (
        df.withColumn("argument", F.lit(arg_index))
        for arg_index, df in enumerate(arrays)
    )

    def apply_per_block(
        func: Callable[[pa.Table, Records], pa.Table], schema: str
    ) -> DataFrame:
        def process_block(rows: pa.Table) -> pa.Table:
            return func(
                rows, records(*unpack_arrays(rows.sort_by("argument")["values"]))
            )

        return inputs.groupBy("shard").applyInArrow(process_block, schema)

    inputs = reduce(DataFrame.unionByName, tagged_dfs)
    sample = apply_per_block(
        partial(_sample_records, math.ceil(SAMPLES_PER_BUCKET * buckets / n_blocks)),
        "record array<bigint>",
    )
    splitters = _choose_splitters(
        [row.record for row in checkpoint(sample, free_shuffles=True).collect()], rank
    )
    requests = apply_per_block(
        partial(_build_rank_requests, splitters, rank),
        f"{MESSAGE_SCHEMA}, values binary",
    )
    replies = apply_per_bucket(
        requests,
        partial(_rank_bucket_records, len(splitters), rank),
        f"{MESSAGE_SCHEMA}, values binary",
    )
    return checkpoint(
        replies.groupBy("shard").applyInArrow(_gather_ranks, BLOCK_VALUES_SCHEMA),
        free_shuffles=True,
    )


def to_block_row(block: pa.Table, values: np.ndarray) -> pa.Table:
    """Serialize a block's array into the row format that ``sort_across_blocks`` accepts and returns."""
    return pa.table({"shard": block["shard"].slice(0, 1), "values": [packed(values)]})


def packed(values: np.ndarray) -> bytes:
    """Serialize integers as byte planes, least significant first, so Spark can compress away the unused bytes."""
    return values.astype("<i8").reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize a column of arrays encoded by ``packed``, skipping nulls."""
    byte_planes = (
        np.frombuffer(value, np.uint8).reshape(8, -1)
        for value in column.drop_null().to_pylist()
    )
    return [
        np.stack(list(planes), axis=1).view("<i8").ravel() for planes in byte_planes
    ]


def _sample_records(size: int, block: pa.Table, records: Records) -> pa.Table:
    n_records = len(records[0])
    indices = np.random.default_rng(block["shard"][0].as_py()).choice(
        n_records, min(size, n_records), replace=False
    )
    rows = np.column_stack([column[indices] for column in records])
    return pa.table({"record": pa.array(rows.tolist(), pa.list_(pa.int64()))})


def _choose_splitters(sample: list[list[int]], rank: RankFunction) -> Records:
    columns = list(np.array(sample).T)
    indices = np.argsort(rank(columns), kind="stable")[
        SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET
    ]
    return [column[indices] for column in columns]


def _build_rank_requests(
    splitters: Records, rank: RankFunction, block: pa.Table, records: Records
) -> pa.Table:
    """Partition the block's distinct records into one message per bucket.

    An extra message, sent to a negative bucket id unique to the block, maps each record to its distinct record.
    """
    shard = block["shard"][0].as_py()
    n_records = len(records[0])
    ranks = rank([np.concatenate(columns) for columns in zip(records, splitters)])
    first_indices, group_ids = distinct_records([ranks[:n_records]])
    buckets = np.searchsorted(np.sort(ranks[n_records:]), ranks[first_indices])
    distinct = np.stack([column[first_indices] for column in records])
    payloads = {
        int(buckets[start]): packed(distinct[:, start:end])
        for start, end in pairwise(run_offsets(buckets))
    }
    payloads[-1 - shard] = packed(group_ids)
    return pa.table(
        {
            "shard": [shard] * len(payloads),
            "bucket": list(payloads),
            "values": list(payloads.values()),
        }
    )


def _rank_bucket_records(
    n_columns: int, rank: RankFunction, asked: pa.Table
) -> pa.Table:
    bucket = asked["bucket"][0].as_py()
    if bucket < 0:
        return asked
    batches = [
        values.reshape(n_columns, -1) for values in unpack_arrays(asked["values"])
    ]
    global_ranks = bucket << 32 | rank(list(np.hstack(batches)))
    replies = np.split(
        global_ranks,
        np.cumsum([batch.shape[1] for batch in batches[:-1]], dtype=np.int64),
    )
    return asked.select(["shard", "bucket"]).append_column(
        "values", pa.array(map(packed, replies), pa.binary())
    )


def _gather_ranks(replies: pa.Table) -> pa.Table:
    group_ids, *global_ranks = unpack_arrays(replies.sort_by("bucket")["values"])
    return to_block_row(
        replies, np.concatenate(global_ranks)[group_ids] if global_ranks else group_ids
    )
