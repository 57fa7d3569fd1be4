"""Tests for secret spans against a Python regex reference, and for the randomness checks. All credentials are fake."""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from matinee.llm import queries, secret_scan
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    sha256,
    stored,
)
from tests.support import assert_same_rows, create_dataframe, get_physical_plan, rows_of

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

NON_SECRET_TOKENS = (
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameOrClassName2",
    "/usr/local/lib/python3/site-packages",
    "MAXIMUM_NUMBER_OF_RETRIES_PER_HOST",
    "ten-ways-to-cook-a-potato-in-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "Donaudampfschifffahrtsgesellschaft",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "test_the_report_matches_its_sql_2",
    "20240101120000000000000000",
)


def pattern_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_by_id(rows):
    return {
        row.doc_id: list(map(tuple, row.spans))
        for row in secret_scan.find_secrets(make_documents_df(rows)).collect()
    }


def generate_random_token(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def test_pattern_spans_match_reference_on_random_and_secret_dense_texts():
    rng = random.Random(0)
    fragments = (
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        *'=" \n😀',
        ": ",
        "AKIA",
        "AB12CD",
        "0f" * 9,
    )
    rows = [(i, "".join(rng.choices(fragments, k=40))) for i in range(500)]
    rows += [
        (500, "token: secret: abcdefghij"),
        (501, "é token=abcdefgh " * 3000),
        (502, "token=abcdefgh " * 256),
    ]
    detected = spans_by_id(rows)
    assert all(
        [span for span in detected[i] if span[0] != "random"] == pattern_spans(text)
        for i, text in rows
    )
    assert (
        Counter(span[0] for spans in detected.values() for span in spans).keys()
        >= PATTERNS.keys()
    )


def test_randomness_z_scores_match_formulas():
    token = "9f86d081884c7d659a2feaa0"
    centered_values = [int(symbol, 16) - 7.5 for symbol in token]
    n_pairs = len(token) - 1
    chi_squared = sum(
        (token.count(symbol) - 1.5) ** 2 / 1.5 for symbol in "0123456789abcdef"
    )
    sign_changes = sum(
        (left < 0) != (right < 0) for left, right in pairwise(centered_values)
    )
    expected = (
        (chi_squared - 15) / math.sqrt(30 * n_pairs / len(token)),
        (sign_changes - n_pairs / 2) / math.sqrt(n_pairs / 4),
        sum(left * right for left, right in pairwise(centered_values))
        / 21.25
        / math.sqrt(n_pairs),
    )
    actual = (
        create_dataframe([(token,)], "token string")
        .select(secret_scan.randomness_z_scores(F.col("token")))
        .first()[0]
    )
    assert tuple(actual) == pytest.approx(expected)


def test_detects_random_keys_in_every_encoding_and_ignores_non_secrets():
    rng = random.Random(0)
    keys = [
        generate_random_token(rng, alphabet, n)
        for alphabet in secret_scan.ALPHABETS
        for n in (28, 40, 90) * 10
    ]
    detected = spans_by_id(
        enumerate(f"é {token}." for token in (*NON_SECRET_TOKENS, *keys))
    )
    assert [token for i, token in enumerate(NON_SECRET_TOKENS) if detected[i]] == []
    hits = [
        [span[1:] for span in detected[i]] == [(2, 2 + len(key))]
        for i, key in enumerate(keys, len(NON_SECRET_TOKENS))
    ]
    assert sum(hits) > 0.96 * len(keys)


def test_detection_requires_stronger_evidence_among_many_non_secrets():
    rng = random.Random(1)
    alphabet = secret_scan.ALPHABETS[6]
    non_secrets = " ".join(NON_SECRET_TOKENS[:2] * 500)

    def measure_recall(length, suffix):
        detected = spans_by_id(
            (i, f"{generate_random_token(rng, alphabet, length)} {suffix}")
            for i in range(10)
        )
        return sum(spans == [("random", 0, length)] for spans in detected.values()) / 10

    assert (
        measure_recall(22, "") >= 0.7
        and measure_recall(22, non_secrets) <= 0.2
        and measure_recall(80, non_secrets) == 1
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text():
    text = f'token = "{"ab12" * 10}" 😀 AKIA{"Z" * 16}{"c" * 32}; passwd:hunter2'
    docs = create_dataframe(
        [(1, text, 0), (2, None, None), (3, "clean", 99)],
        "doc_id bigint, text string, n_chars int",
    )
    redacted = '[SECRET]" 😀 [SECRET][SECRET]; passwd:hunter2'
    expected = [(1, redacted, len(redacted)), (2, None, None), (3, "clean", 99)]
    assert rows_of(secret_scan.redact_secrets(docs)) == expected


def test_edge_cases_and_empty_input():
    rows = [row for row in edge_case_documents(200_000) if row[0] != 8]
    docs = make_documents_df(rows)
    assert_same_rows(
        secret_scan.find_secrets(docs), [(doc_id, []) for doc_id, _ in rows]
    )
    assert rows_of(secret_scan.redact_secrets(docs)) == rows_of(docs)
    assert (
        secret_scan.find_secrets(empty_documents_df()).isEmpty()
        and secret_scan.redact_secrets(empty_documents_df()).isEmpty()
    )


def test_report_lists_pattern_spans_without_python_udfs_or_shuffle(
    spark, sample_folder
):
    def expected_row(doc_id, text):
        spans = pattern_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in PATTERNS),
            sha256(serialized),
            serialized,
            0,
        )

    report = queries.secret_findings(spark, sample_folder)
    assert not re.search("Python|InArrow|Exchange", get_physical_plan(report))
    assert_same_rows(
        report, [expected_row(*document) for document in stored(sample_folder)]
    )


def test_redacts_every_secret_in_long_text():
    # Fake credentials dump with variable-length separators that contain multibyte characters.
    separators = [
        f" é😀\n{'語' * (i % 23 if i % 5000 else 3000)} " for i in range(20_000)
    ]
    dump = "password=madeup-123".join(separators)
    redacted_hash_df = secret_scan.redact_secrets(
        make_documents_df([(1, dump)])
    ).select(F.sha2("text", 256))
    assert rows_of(redacted_hash_df) == [(sha256("[SECRET]".join(separators)),)]
