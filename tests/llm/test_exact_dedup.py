"""Tests for exact deduplication against a reference that groups documents by normalised text."""

import re
from collections import Counter, defaultdict

from matinee.llm import exact_dedup, queries, queries_sql
from matinee.llm.documents import select_texts
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    run_sql,
    sha256,
)
from tests.support import assert_same_rows, get_physical_plan, rows_of


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=id_order):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0, sha256(text))
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    ]


def skewed_documents():
    """Return documents with a common prefix, a third of which are duplicates of one text."""
    prefix = generate_text("start", 20)
    return [
        (9000 - i, f"{prefix} {' ' * (i % 2)}{i % 1100 if i % 3 else 'copy'}")
        for i in range(3000)
    ]


def test_edge_cases_and_skewed_data_match_brute_force():
    rows = (
        edge_case_documents()
        + skewed_documents()
        + [(None, "no ids")] * 300
        + [(77, "one id")] * 300
    )
    assert_same_rows(
        exact_dedup.find_copies(make_documents_df(rows)), brute_force(rows)
    )


def test_whitespace_is_collapsed_but_not_trimmed():
    rows = [
        (1, "a b"),
        (2, " a b"),
        (3, "\n\na\tb"),
        (4, "a \r\n b"),
        (5, "A b"),
        (6, "a\u00a0b"),
    ]
    result_df = exact_dedup.find_copies(make_documents_df(rows)).select(
        "doc_id", "keep_id"
    )
    assert rows_of(result_df) == [(1, 1), (2, 2), (3, 2), (4, 1), (5, 5), (6, 6)]


def test_hot_key_is_split_across_ranges_without_python_udfs():
    ranged_df = exact_dedup._assign_ranges(
        select_texts(make_documents_df(skewed_documents()))
    )
    assert max(Counter(rows_of(ranged_df.select("range"))).values()) < 350
    assert not re.search(
        "Python|InArrow", get_physical_plan(exact_dedup._find_duplicate_runs(ranged_df))
    )


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text():
    rows = edge_case_documents(100)
    docs = make_documents_df(rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and set(rows_of(deduped_df)) <= set(
        rows_of(docs)
    )
    assert_same_rows(
        deduped_df.select("doc_id"), [row[:1] for row in brute_force(rows) if row[3]]
    )


def test_empty_input():
    assert (
        exact_dedup.find_copies(empty_documents_df()).isEmpty()
        and exact_dedup.drop_exact_duplicates(empty_documents_df()).isEmpty()
    )


def test_report_matches_reference_sql(spark, sample_folder):
    assert_same_rows(
        queries.exact_copies(spark, sample_folder),
        run_sql(sample_folder, queries_sql.EXACT_DUPLICATES_SQL),
    )
