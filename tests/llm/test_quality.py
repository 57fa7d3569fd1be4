"""Tests for quality metrics against a pure Python reference, and for line rules on handwritten pages."""

import random
import re
from collections import Counter

import pytest

from matinee.llm import quality, queries
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, get_physical_plan, rows_of

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
BODY = generate_text("body", 80) + "."


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_cases_and_random_texts():
    rng = random.Random(0)
    fragments = (
        "a",
        "a",
        "b",
        "1",
        "10",
        "a\x01",
        "!",
        "#",
        "|",
        "😀",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    )
    rows = edge_case_documents(200_000) + [
        (100 + i, "".join(rng.choices(fragments, k=i))) for i in range(400)
    ]
    rows += [(90, "a a a"), (91, "a a a a"), (92, "x.\n" * 30_000)]
    assert_same_rows(
        quality.assess_quality(make_documents_df(rows)).select(*METRIC_COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


@pytest.mark.parametrize(
    "fault, lines",
    [
        (
            "navigation",
            [
                "Home | About us | Shop.",
                "News > World > Europe",
                "[Read more]",
                "Sign in",
            ],
        ),
        (
            "boilerplate",
            [
                "This site USES COOKIES to work.",
                "Copyright 2020, all rights reserved.",
                BODY,
            ],
        ),
        ("punctuation", ["A headline without an end", "Buy### now*** cheap$$$."]),
        (
            None,
            [
                "She said: “Go home.” ",
                "これは文です。",
                "It costs $5 & is worth it!",
                "",
                " ",
                f"{BODY} Terms of use.",
            ],
        ),
    ],
)
def test_line_rules_flag_and_remove_violations(fault, lines):
    results = quality.assess_quality(
        make_documents_df(enumerate(f"{BODY}\n{line}\nThe end." for line in lines))
    ).collect()
    for row in results:
        assert [name for name in quality.LINE_VIOLATIONS if row[f"n_{name}_lines"]] == [
            fault
        ] * bool(fault), lines[row.doc_id]
        assert row.lost_chars == len(lines[row.doc_id]) * bool(fault)
        assert row.clean_text == "\n".join(
            [BODY, *[lines[row.doc_id]] * (not fault), "The end."]
        )


def test_drops_low_quality_documents_and_cleans_the_rest():
    menu = " | ".join(generate_text("menu", 100).split())
    rows = [
        (1, f"Home\n{BODY}", 7),
        (2, f"{menu}\n{BODY}", 7),
        (3, "Too short.", 7),
        (4, None, None),
        (5, BODY, 7),
    ]
    cleaned_df = quality.clean_documents(
        create_dataframe(rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert rows_of(cleaned_df) == [(1, BODY, len(BODY)), (5, BODY, 7)]
    duplicate_ids_df = make_documents_df([(2, BODY), (2, BODY)])
    assert rows_of(quality.clean_documents(duplicate_ids_df)) == rows_of(
        duplicate_ids_df
    )


def test_empty_input():
    assert (
        quality.assess_quality(empty_documents_df()).isEmpty()
        and quality.clean_documents(empty_documents_df()).isEmpty()
    )


def test_report_matches_labels_without_python_udfs_or_shuffle(spark, sample_folder):
    report = queries.quality_verdicts(spark, sample_folder)
    assert not re.search("Python|InArrow|Exchange", get_physical_plan(report))
    assert_same_rows(
        report.select(*METRIC_COLUMNS),
        [expected_metrics(*row) for row in stored(sample_folder)],
    )
    labels_by_id = dict(stored(sample_folder, "labels", ["doc_id", "quality"]))
    assert all(
        row.kept == (labels_by_id[row.doc_id] and not row.base_failed)
        for row in report.collect()
        if row.doc_id in labels_by_id
    )
