"""Deduplicate long byte strings with suffix arrays, keeping the first occurrence.

A window is a duplicate if the adjacent suffix in sorted order starts with the same bytes. Every removal is based
on this exact check. Hashes only select the candidates to sort and never cause false negatives:

1. **Prefilter.** A window's *anchor* (minimizer) is the substring whose leading bytes have the smallest hash. A
   window with a unique anchor cannot be a duplicate. The remaining windows form the candidate *passages* to sort.
2. **Sort within blocks.** Passages are range-partitioned by anchor to co-locate duplicates, then split into blocks.
   Each block's suffix array marks all but the first occurrence of a window, leaving one copy per block. Remaining
   passages that share an anchor with another block go through both steps again, with full windows as anchors.
3. **Sort across blocks.** Passages that still share an anchor with another block are resolved with a single
   distributed suffix array.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import run_offsets
from matinee.llm.buffers import (
    GOLDEN_GAMMA,
    Texts,
    window_coverage_mask,
    sliding_uint64,
    expand_counts,
    keep_leading_bytes,
    mix64,
    runs,
    mask_to_spans,
    window_fingerprints,
    window_fits,
)
from matinee.llm.census import PROBE_SCHEMA, Probes, resolve_probes
from matinee.llm.difference_cover import (
    BLOCK_VALUES_SCHEMA,
    to_block_row,
    rank_suffixes,
    sort_across_blocks,
    sort_in_task,
    unpack_arrays,
)
from matinee.llm.documents import select_texts
from matinee.llm.ordering import distinct_records, sort_records
from matinee.llm.shards import (
    MESSAGE_SCHEMA,
    Shards,
    PartitionSizes,
    flatten_lists,
    split_into_shards,
    apply_per_bucket,
    build_messages,
    flatten_replies,
    build_replies,
    shard_texts,
    store_shards,
)
from matinee.session import checkpoint, get_shuffle_partitions

RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"

# A passage's source location. Also the sort key that determines which occurrence comes first.
ORIGIN_COLUMNS = ("doc_order", "home_shard", "home_place", "start")
PASSAGE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in ORIGIN_COLUMNS) + ", text binary"
)

# Sorting needs on the order of 100 bytes of memory per suffix, so blocks and buckets are scaled down by this factor.
SORT_BLOCK_DIVISOR = 8
# Anchors are selected in segments that fit in the CPU cache.
SEGMENT_SIZE = 1 << 15
# Content-defined chunking: split passages at their smallest anchors, so shared text produces identical chunks.
ANCHORS_PER_SPLIT = 32
MAX_PASSAGE_LENGTH = 1 << 16


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed``, the removed ``spans`` and the ``kept`` bytes for each document.

    A byte of the UTF-8 text is removed if it belongs to a string of ``width`` bytes that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same one. Rows with the same id are ranked in read order.
    Spans are the maximal removed ranges as zero-based, end-exclusive byte offsets. They may split a multi-byte
    character, so ``kept`` is binary. Nothing is removed from texts that are null, empty or shorter than ``width``.
    """
    corpus = shard_texts(select_texts(docs), sizes.shard_bytes)
    block_bytes = sizes.shard_bytes // SORT_BLOCK_DIVISOR
    sort_keys = ("anchor", *ORIGIN_COLUMNS)
    schema = f"{PASSAGE_SCHEMA}, n_repeats bigint, shard bigint, place bigint"

    unresolved = corpus
    repeat_dfs = []
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    # Short anchors are sparse, but the edges of a common line get different anchors, spreading its copies across blocks.
    for anchor_bytes in (max(1, 2 * width // 3), width):
        candidates = checkpoint(
            _find_candidate_passages(
                unresolved, width, anchor_bytes, sizes, within_shards=True
            ),
            free_shuffles=True,
        )
        partitioned = candidates.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks = store_shards(
            partitioned.mapInArrow(
                partial(_deduplicate_within_blocks, width, block_bytes), schema
            )
        )
        repeat_dfs.append(
            blocks.rows.filter(F.col("n_repeats") > 0).drop("shard", "place")
        )
        unresolved = shard_texts(
            _find_candidate_passages(
                blocks, width, anchor_bytes, sizes, within_shards=False
            ),
            block_bytes,
        )
        if not unresolved.n_bytes:
            break
    else:
        repeat_dfs.append(_settle_across_blocks(unresolved, width, sizes))
    repeats = reduce(DataFrame.unionByName, repeat_dfs)
    repeats_by_shard = repeats.select(
        F.col("home_shard").alias("shard"), "home_place", "start", "n_repeats"
    )
    return corpus.each_with(
        repeats_by_shard, partial(_remove_repeated_spans, width), RESULT_SCHEMA
    )


def _find_candidate_passages(
    shards: Shards,
    width: int,
    anchor_bytes: int,
    sizes: PartitionSizes,
    within_shards: bool,
) -> DataFrame:
    """Return the passages in which every window has a repeated anchor, each with its smallest anchor."""
    # Each split duplicates a window's bytes, which only pays off before range partitioning and with sparse anchors.
    aligned = within_shards and anchor_bytes < width
    prefilter = _AnchorPrefilter(
        width,
        anchor_bytes,
        aligned,
        shards.buckets(2 / (width - anchor_bytes + 2), sizes),
    )
    hits = resolve_probes(
        shards.each(partial(prefilter.probe, within_shards), PROBE_SCHEMA)
    )
    return shards.each_with(
        hits, prefilter.passages, f"{PASSAGE_SCHEMA}, anchor bigint"
    )


@dataclass(frozen=True)
class _AnchorPrefilter:
    width: int
    anchor_bytes: int
    aligned: bool
    buckets: int

    def probe(self, within_shards: bool, shard: pa.Table) -> pa.Table:
        return Probes(self.buckets, self._anchors(Texts.of(shard["text"]))[1]).send(
            shard, within_shards
        )

    def passages(self, shard: pa.Table, replies: pa.Table) -> pa.Table:
        content = Texts.of(shard["text"])
        run_starts, anchors = self._anchors(content)
        hits = Probes(self.buckets, anchors).hits(replies)
        is_candidate = np.repeat(
            np.append(False, hits),
            np.diff(run_starts, prepend=0, append=len(content.data)),
        )
        is_split = (
            self.aligned
            & (anchors < np.uint64(2**64 // ANCHORS_PER_SPLIT))
            & (anchors != np.roll(anchors, 1))
        )
        split_points = np.concatenate(
            [
                content.offsets,
                run_starts[is_split],
                np.arange(0, len(is_candidate), MAX_PASSAGE_LENGTH),
            ]
        )
        starts, ends = runs(
            is_candidate & window_fits(content.offsets, self.width), split_points
        )
        # After a forced split, a passage starts partway through an anchor's run of windows.
        min_anchors = np.minimum.reduceat(
            anchors[hits], np.searchsorted(run_starts[hits], starts, "right") - 1
        )
        passages = _extract_passages(shard, content, starts, ends + self.width - 1)
        return passages.append_column("anchor", pa.array(min_anchors.view(np.int64)))

    def _anchors(self, content: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor hash of each run of windows that share an anchor.

        Hash ties go to the leftmost substring, so two identical windows never share the same anchor occurrence.
        """
        length = self.anchor_bytes
        n_candidates = self.width - length + 1
        position_bits = (SEGMENT_SIZE + self.width).bit_length()
        key_type = np.uint32 if position_bits <= 16 else np.uint64
        positions = np.arange(SEGMENT_SIZE + self.width, dtype=key_type)
        packed_bytes = sliding_uint64(content.data)
        start_mask = window_fits(content.offsets, self.width)
        results = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for start in range(0, len(packed_bytes), SEGMENT_SIZE):
            segment = packed_bytes[start : start + len(positions)].copy()
            segment = segment if length >= 8 else keep_leading_bytes(segment, length)
            min_keys = (segment * GOLDEN_GAMMA).view("<u2")[3::4].astype(key_type)
            n_covered = 1
            min_keys <<= key_type(position_bits)
            min_keys |= positions[: len(min_keys)]
            while n_covered < n_candidates:
                step = min(n_covered, n_candidates - n_covered)
                min_keys = np.minimum(min_keys[:-step], min_keys[step:])
                n_covered = n_covered + step
            is_first = start_mask[
                start : start + min(SEGMENT_SIZE, len(min_keys))
            ].copy()
            is_first[1:] &= (np.diff(min_keys[: len(is_first)]) != 0) | ~is_first[:-1]
            window_starts = np.flatnonzero(is_first)
            anchor_starts = min_keys[window_starts].astype(np.int64) & (
                (1 << position_bits) - 1
            )
            results.append(
                (
                    start + window_starts,
                    start + anchor_starts,
                    _fingerprints(segment, anchor_starts, length, n_candidates == 1),
                )
            )
        window_starts, anchor_starts, anchors = map(np.concatenate, zip(*results))
        first_indices = run_offsets(anchor_starts)[:-1]
        return window_starts[first_indices], anchors[first_indices]


def _fingerprints(
    packed_bytes: np.ndarray, starts: np.ndarray, length: int, dense: bool
) -> np.ndarray:
    """Hash ``length`` bytes at each offset in ``starts``. If ``dense``, hash all windows at once to share work."""
    if dense:
        return window_fingerprints(packed_bytes, length, 8)[starts]
    hashes = packed_bytes[starts]
    for offset in range(8, length, 8):
        hashes = mix64(hashes) + packed_bytes[min(offset, length - 8) :].take(starts)
    return mix64(hashes)


def _get_origins(
    table: pa.Table, content: Texts, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the ``ORIGIN_COLUMNS`` values for the given byte offsets in a shard of documents or passages."""
    row_indices = np.searchsorted(content.offsets, starts, "right") - 1
    start = starts - content.offsets[row_indices]
    if "doc_id" in table.column_names:
        source_columns = [
            table["doc_id"].fill_null(np.iinfo(np.int64).max),
            table["shard"],
            table["place"],
        ]
    else:
        source_columns, start = [
            table[name] for name in ORIGIN_COLUMNS[:-1]
        ], start + table["start"].to_numpy()[row_indices]
    return dict(
        zip(
            ORIGIN_COLUMNS,
            [*(column.to_numpy()[row_indices] for column in source_columns), start],
        )
    )


def _extract_passages(
    table: pa.Table, content: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    data = content.data.tobytes()
    passages = pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    return pa.table({**_get_origins(table, content, starts), "text": passages})


def _sort_windows_by_origin(
    passages: pa.Table, content: Texts, width: int
) -> np.ndarray:
    """Return a block's window indices, sorted by origin."""
    counts = np.diff(content.offsets) - width + 1
    order, _ = sort_records([passages[name].to_numpy() for name in ORIGIN_COLUMNS])
    passage_indices, window_offsets = expand_counts(counts[order])
    return (np.cumsum(counts) - counts)[order][passage_indices] + window_offsets


def _find_window_runs(
    content: Texts, width: int, window_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    start_mask = window_fits(content.offsets, width)
    start_mask[start_mask] = window_mask
    return runs(start_mask, content.offsets)


def _deduplicate_within_blocks(
    width: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's runs of duplicate windows with empty text, and its first occurrences as passages."""
    for block in split_into_shards(block_bytes, batches):
        block = block.sort_by([(name, "ascending") for name in ORIGIN_COLUMNS])
        content, is_first = Texts.of(block["text"]), _first_occurrences(
            block["text"].combine_chunks(), width
        )
        (starts, ends), (first_starts, first_ends) = (
            _find_window_runs(content, width, mask) for mask in (~is_first, is_first)
        )
        table = _extract_passages(
            block,
            content,
            np.append(starts, first_starts),
            np.append(starts, first_ends + width - 1),
        )
        table = table.append_column(
            "n_repeats", pa.array(np.append(ends - starts, np.zeros_like(first_starts)))
        )
        table = table.append_column("shard", pa.repeat(block["shard"][0], len(table)))
        yield from table.append_column(
            "place", pa.array(np.arange(len(table)))
        ).to_batches()


def _first_occurrences(passages: pa.Array, width: int) -> np.ndarray:
    """Return a mask marking the first window of each rank.

    A duplicate passage has the same suffixes as its original and follows it within every rank, so only distinct
    passages are sorted.
    """
    is_original = pc.index_in(passages, passages).to_numpy() == np.arange(len(passages))
    originals = Texts.of(passages.filter(is_original))
    suffix_array, is_new_rank = sort_records(
        [rank_suffixes(originals.data, originals.offsets, width, sort_in_task)]
    )
    was_sorted = np.repeat(is_original, np.diff(Texts.of(passages).offsets) - width + 1)
    is_first = np.zeros(len(was_sorted), bool)
    is_first[np.flatnonzero(was_sorted)[suffix_array[is_new_rank]]] = True
    return is_first


def _settle_across_blocks(
    blocks: Shards, width: int, sizes: PartitionSizes
) -> DataFrame:
    """Find runs of duplicate windows across blocks. Each block emits its earliest suffix per rank as a candidate."""
    buckets = blocks.buckets(SORT_BLOCK_DIVISOR / 2, sizes)
    symbols = blocks.each(
        lambda block: to_block_row(block, Texts.of(block["text"]).data),
        BLOCK_VALUES_SCHEMA,
    )
    offsets = checkpoint(
        blocks.each(
            lambda block: to_block_row(block, Texts.of(block["text"]).offsets),
            BLOCK_VALUES_SCHEMA,
        )
    )
    ranks = rank_suffixes(
        symbols, offsets, width, partial(sort_across_blocks, offsets.count(), buckets)
    )

    candidate_schema = f"{MESSAGE_SCHEMA}, rank array<bigint>, " + ", ".join(
        f"{name} array<bigint>" for name in ORIGIN_COLUMNS
    )
    candidates = blocks.each_with(
        ranks, partial(_emit_first_candidates, width, buckets), candidate_schema
    )
    first_flags = apply_per_bucket(
        candidates,
        _resolve_first_occurrences,
        f"{MESSAGE_SCHEMA}, reply array<boolean>",
    )
    replies = ranks.unionByName(first_flags, allowMissingColumns=True)
    return blocks.each_with(
        replies,
        partial(_extract_cross_block_repeats, width, buckets),
        f"{PASSAGE_SCHEMA}, n_repeats bigint",
    )


def _earliest_window_per_rank(
    width: int, buckets: int, block: pa.Table, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and bucket id of the block's earliest window for each rank, sorted by bucket."""
    windows = _sort_windows_by_origin(block, Texts.of(block["text"]), width)
    windows = windows[distinct_records([ranks[windows]])[0]]
    bucket_ids = mix64(ranks[windows].view(np.uint64)) % np.uint64(buckets)
    order, _ = sort_records([bucket_ids])
    return windows[order], bucket_ids[order]


def _emit_first_candidates(
    width: int, buckets: int, block: pa.Table, ranked: pa.Table
) -> pa.Table:
    content, (ranks,) = Texts.of(block["text"]), unpack_arrays(ranked["values"])
    windows, bucket_ids = _earliest_window_per_rank(width, buckets, block, ranks)
    starts = np.flatnonzero(window_fits(content.offsets, width))[windows]
    return build_messages(
        block, bucket_ids, rank=ranks[windows], **_get_origins(block, content, starts)
    )


def _resolve_first_occurrences(claims: pa.Table) -> pa.Table:
    ranks = flatten_lists(claims["rank"])
    order, _ = sort_records(
        [ranks, *(flatten_lists(claims[name]) for name in ORIGIN_COLUMNS)]
    )
    is_first = np.zeros(len(order), bool)
    is_first[order[run_offsets(ranks[order])[:-1]]] = True
    return build_replies(claims, "rank", is_first)


def _extract_cross_block_repeats(
    width: int, buckets: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    content, (ranks,) = Texts.of(block["text"]), unpack_arrays(replies["values"])
    is_duplicate = np.ones(len(ranks), bool)
    is_duplicate[
        _earliest_window_per_rank(width, buckets, block, ranks)[0][
            flatten_replies(replies)
        ]
    ] = False
    starts, ends = _find_window_runs(content, width, is_duplicate)
    return _extract_passages(block, content, starts, starts).append_column(
        "n_repeats", pa.array(ends - starts)
    )


def _remove_repeated_spans(width: int, shard: pa.Table, repeats: pa.Table) -> pa.Table:
    content = Texts.of(shard["text"])
    run_starts = (
        content.offsets[repeats["home_place"].to_numpy()] + repeats["start"].to_numpy()
    )
    run_indices, window_offsets = expand_counts(repeats["n_repeats"].to_numpy())
    start_mask = np.zeros(len(content.data), bool)
    start_mask[run_starts[run_indices] + window_offsets] = True
    is_removed = window_coverage_mask(start_mask, width)
    deduplicated = content.keep(~is_removed)
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_bytes": np.diff(content.offsets),
            "n_removed": np.diff(content.offsets) - np.diff(deduplicated.offsets),
            "spans": mask_to_spans(is_removed, content.offsets),
            "kept": deduplicated.to_arrow(),
        }
    )
