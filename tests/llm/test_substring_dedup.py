"""Tests for word-level deduplication against a brute-force count of all sliding windows."""

import random
import re
from collections import Counter

import pytest

from matinee.llm import queries, queries_sql
from matinee.llm.shards import PartitionSizes
from matinee.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    run_sql,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force_dedup(rows, window):
    def sliding_windows(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        passage for _, text in rows for passage in sliding_windows(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        removal_mask = bytearray(len(words))
        for start, passage in enumerate(sliding_windows(words)):
            if counts[passage] > 1:
                removal_mask[start : start + window] = b"\x01" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removal_mask)
        ]
        yield doc_id, len(words), sum(removal_mask), spans, " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )


def make_shifted_passage_pairs(window):
    """Return document pairs sharing a passage of about ``window`` words, at every offset within a block.

    The remaining third of the documents all share one common passage.
    """
    rng, texts = random.Random(0), []
    for offset in range(window + 1):
        for length in (window - 1, window, window + 1):
            passage = generate_text((offset, length), length)
            texts.append(f"{generate_text(rng.random(), offset)} {passage}")
            texts.append(
                f"{generate_text(rng.random(), rng.randint(0, 40))}\n{passage.replace(' ', '  ')} end"
            )
            texts.append(
                f"{generate_text(rng.random(), offset)} {generate_text('common', 60)} {generate_text(rng.random(), 3)}"
            )
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "window, sizes",
    [
        (35, PartitionSizes()),
        (35, PartitionSizes(5000, 500)),
        (8, PartitionSizes(5000)),
        (1, PartitionSizes()),
    ],
)
def test_edge_cases_and_shifted_passages_match_brute_force(window, sizes):
    rows = edge_case_documents() + make_shifted_passage_pairs(window)
    assert_same_rows(
        remove_repeated_passages(make_documents_df(rows), window, sizes),
        brute_force_dedup(rows, window),
    )


def test_bucketed_scan_avoids_shuffle_and_leaves_no_persistent_table(spark):
    plan = get_physical_plan(
        remove_repeated_passages(make_documents_df(edge_case_documents(100)))
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n[ :+-]*(?:Project.*\n[ :+-]*)*(\w+)", plan
    )
    assert (
        shuffle_inputs
        and "FileScan" not in shuffle_inputs
        and "Bucketed: false" not in plan
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_input():
    assert remove_repeated_passages(empty_documents_df()).isEmpty()


def test_report_matches_reference_sql(spark, sample_folder):
    expected = run_sql(sample_folder, queries_sql.REPEATED_PASSAGES_SQL)
    assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)
