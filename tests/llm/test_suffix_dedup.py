"""Tests for suffix ranks against sorted byte strings, and for byte-level deduplication against brute force."""

import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from matinee.llm import queries, suffix_dedup
from matinee.llm.difference_cover import (
    BLOCK_VALUES_SCHEMA,
    packed,
    rank_suffixes,
    sort_across_blocks,
    sort_in_task,
    unpack_arrays,
)
from matinee.llm.ordering import dense_ranks
from matinee.llm.shards import PartitionSizes
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    sha256,
    stored,
)
from tests.support import assert_same_rows, create_dataframe


def reference_ranks(items):
    rank_by_item = {item: rank for rank, item in enumerate(sorted(set(items)))}
    return [rank_by_item[item] for item in items]


def generate_repetitive_texts(rng, count):
    pattern = bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 40)))
    texts = [
        bytearray((pattern * 400)[rng.randint(0, 9) :][: rng.randint(0, 400)])
        for _ in range(count)
    ]
    for text in filter(None, texts):
        text[rng.randrange(len(text))] = rng.choice(b"ab")
    return list(map(bytes, texts))


def as_arrays(texts):
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def sliding_windows(texts, width):
    return [
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    ]


def brute_force_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows, key=id_order):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows([data], width)):
            if window in seen:
                removal_mask[start : start + width] = b"\x01" * width
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removal_mask)
        ]
        yield doc_id, len(data), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def make_overlapping_documents():
    """Return documents with overlapping excerpts of a few sources and periodic runs. A third share one passage."""
    rng = random.Random(5)
    sources = [generate_text(("source", i), 300) for i in range(3)]
    common_passage = generate_text("common", 30)

    def generate_fragment():
        start = rng.randint(0, 1500)
        excerpt = rng.choice(sources)[start : start + rng.randint(60, 400)]
        periodic = rng.choice(["é", "ab ", "-"]) * rng.randint(30, 150)
        return rng.choice(
            [excerpt, excerpt, excerpt, generate_text(rng.random(), 9), periodic]
        )

    return [
        (
            1000 - i,
            generate_fragment()
            + common_passage * (i % 3 == 0)
            + generate_fragment()
            + generate_fragment(),
        )
        for i in range(120)
    ]


def test_dense_ranks_match_tuple_order_for_mixed_width_columns():
    rng = np.random.default_rng(0)
    boundary_values = np.array([-(2**63), -1, 0, 2**63 - 1])
    columns = [
        rng.choice(boundary_values, 500),
        rng.integers(0, 3, 500).astype(np.uint8),
        np.zeros(500, np.int32),
    ]
    columns.append(rng.choice(boundary_values, 500).view(np.uint64))
    assert dense_ranks(columns).tolist() == reference_ranks(
        list(zip(*(column.tolist() for column in columns)))
    )


@pytest.mark.parametrize("width", [1, 10, 11, 12, 13, 35, 36, 37, 100, 110])
def test_suffix_ranks_in_task_match_sorted_prefixes(width):
    for seed in range(8):
        texts = generate_repetitive_texts(random.Random(seed), 1 + seed)
        ranks = rank_suffixes(*as_arrays(texts), width, sort_in_task)
        assert reference_ranks(ranks.tolist()) == reference_ranks(
            sliding_windows(texts, width)
        )


def test_suffix_ranks_across_blocks_match_sorted_prefixes():
    texts = generate_repetitive_texts(random.Random(2), 20)
    blocks = [texts[:7], [b"short"], texts[7:8], texts[8:]]
    symbols_df, offsets_df = (
        create_dataframe(
            [
                (block_id, packed(as_arrays(block)[array_index]))
                for block_id, block in enumerate(blocks)
            ],
            BLOCK_VALUES_SCHEMA,
        )
        for array_index in (0, 1)
    )
    ranks_df = rank_suffixes(
        symbols_df, offsets_df, 100, partial(sort_across_blocks, len(blocks), 9)
    )
    ranks = np.concatenate(
        unpack_arrays(ranks_df.toArrow().sort_by("shard")["values"])
    ).tolist()
    assert reference_ranks(ranks) == reference_ranks(sliding_windows(texts, 100))
    assert len({rank >> 32 for rank in ranks}) > 5


@pytest.mark.parametrize(
    "width, sizes",
    [
        (100, PartitionSizes()),
        (100, PartitionSizes(20_000, 50_000)),
        (7, PartitionSizes(100_000)),
    ],
)
def test_edge_cases_and_overlapping_documents_match_brute_force(width, sizes):
    rows = (
        edge_case_documents(20_000 if width == 100 else 500)
        + make_overlapping_documents()
    )
    if width < 100:
        # Two different texts share this ID, so their order is nondeterministic, and they have short windows in common.
        rows = [row for row in rows if row[0] != 6]
    assert_same_rows(
        suffix_dedup.remove_repeated_bytes(make_documents_df(rows), width, sizes),
        brute_force_dedup(rows, width),
    )


def test_duplicate_requires_full_window_within_one_document():
    passage = bytes(random.Random(0).choices(range(65, 91), k=100)).decode()
    rows = [
        (1, passage[:50]),
        (2, passage[50:]),
        (3, f"<{passage}>"),
        (4, f"({passage[:99]})"),
        (5, f"[{passage}]"),
    ]
    result_df = suffix_dedup.remove_repeated_bytes(make_documents_df(rows, 1)).filter(
        "n_removed > 0"
    )
    assert_same_rows(result_df, [(5, 102, 100, [{"start": 1, "end": 101}], b"[]")])


def test_empty_input():
    assert suffix_dedup.remove_repeated_bytes(empty_documents_df()).isEmpty()


def test_report_matches_brute_force(spark, sample_folder):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]))
        for row in brute_force_dedup(stored(sample_folder), 100)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_folder), expected)


def test_handles_passage_split_within_last_repeated_anchor_of_shard():
    # Synthetic random letters. The second text ends with a duplicate whose last window starts exactly at a forced split.
    rng = random.Random(1)
    passage, padding = (
        bytes(rng.choices(range(65, 91), k=length)).decode()
        for length in (150, suffix_dedup.MAX_PASSAGE_LENGTH - 200)
    )
    rows = [(1, passage), (2, padding + passage)]
    assert_same_rows(
        suffix_dedup.remove_repeated_bytes(make_documents_df(rows, 1)),
        brute_force_dedup(rows, 100),
    )


def test_suffixes_of_duplicate_passages_are_sorted_once(monkeypatch):
    passages = [b"abcdabcde", b"xbcdey"] * 50
    sort_input_sizes = []

    def rank_suffixes_spy(symbols, *args):
        sort_input_sizes.append(len(symbols))
        return rank_suffixes(symbols, *args)

    monkeypatch.setattr(suffix_dedup, "rank_suffixes", rank_suffixes_spy)
    windows = sliding_windows(passages, 4)
    is_first = suffix_dedup._first_occurrences(pa.array(passages), 4)
    assert is_first.tolist() == [
        windows.index(window) == i for i, window in enumerate(windows)
    ]
    assert sort_input_sizes == [15]


def test_common_line_shorter_than_window_is_not_sorted_across_blocks(monkeypatch):
    # A synthetic line of random letters, surrounded by numbers unique to each document.
    line = bytes(random.Random(2).choices(range(65, 91), k=80)).decode()
    rows = [(i, f"<{i:03}>" * 8 + line + f"<{i:03}>" * 8) for i in range(100)]
    monkeypatch.setattr(
        suffix_dedup,
        "_settle_across_blocks",
        lambda *_: pytest.fail("no window repeats"),
    )
    assert_same_rows(
        suffix_dedup.remove_repeated_bytes(
            make_documents_df(rows), sizes=PartitionSizes(20_000)
        ),
        brute_force_dedup(rows, 100),
    )
