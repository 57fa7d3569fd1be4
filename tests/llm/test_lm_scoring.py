"""Tests for context tree weighting (CTW) scores and the unigram baseline against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from matinee.llm import queries
from matinee.llm.context_tree import compute_code_lengths
from matinee.llm.lm_scoring import score_documents
from matinee.llm.shards import PartitionSizes
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    stored,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, rows_of

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def reference_tokenize(text):
    return [word.encode().lower() for word in split_words(text)]


def expected_unigram_rows(rows, is_held_out):
    tokenized_docs = [[*reference_tokenize(text), None] for _, text in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def iter_bit_contexts(text, depth):
    """Yield (earlier bits of the current byte, preceding bytes with the nearest first, bit) for each bit of the text."""
    data = b"\n" * depth + b" ".join(reference_tokenize(text)) + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:i], data[pos - depth : pos][::-1], bits[i]) for i in range(8)
        )


def weighted_probability(events):
    """Return the CTW probability of ``(context, bit)`` events as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


@pytest.mark.parametrize("depth", [0, 2, 5])
def test_scores_match_reference_ctw(depth):
    rows = [
        (0, "The cat the cats"),
        (1, "the\tCat  sat é"),
        (2, "a cat at the mat"),
        (3, None),
        (4, ""),
        (5, "zq"),
    ]
    events_by_prefix = defaultdict(list)
    for prefix, context, bit in (
        decision for _, text in rows[::2] for decision in iter_bit_contexts(text, depth)
    ):
        events_by_prefix[prefix].append((context, bit))

    def expected_score(text):
        return sum(
            math.log10(
                weighted_probability([*events_by_prefix[prefix], (context, bit)])
                / weighted_probability(events_by_prefix[prefix])
            )
            for prefix, context, bit in iter_bit_contexts(text, depth)
        )

    scores_df = score_documents(
        make_documents_df(rows), F.col("doc_id") % 2 == 1, depth
    ).select("doc_id", "score")
    assert dict(rows_of(scores_df)) == pytest.approx(
        {doc_id: expected_score(text) for doc_id, text in rows}, rel=1e-5
    )


def test_next_byte_probabilities_sum_to_one():
    rng = random.Random(0)
    counts = Counter(
        {bytes(rng.choices(b"abc", k=4)): rng.choice([1, 5, 10**12]) for _ in range(40)}
    )
    counts.update(
        {
            context + bytes([byte]): 0
            for context in (b"abc", b"zzc", b"zzz")
            for byte in range(256)
        }
    )
    ngrams_df = create_dataframe(
        [(int.from_bytes(gram, "little"), n) for gram, n in counts.items()],
        "gram bigint, count bigint",
    )
    sums_df = (
        compute_code_lengths(ngrams_df, 3, 5)
        .groupBy(F.col("gram") % 2**24)
        .agg(F.count("*"), F.sum(F.pow(2, -F.col("bits"))))
    )
    assert [
        total for _, size, total in sums_df.collect() if size == 256
    ] == pytest.approx([1, 1, 1], abs=1e-5)


def test_edge_cases_match_unigram_baseline_and_scores_are_independent_of_partition_size():
    rows = edge_case_documents()
    held_out = F.col("doc_id").isin(2, 4, 9)
    default_result, small_shard_result = (
        score_documents(make_documents_df(rows), held_out, sizes=size).toArrow()
        for size in (PartitionSizes(), PartitionSizes(500))
    )
    assert_same_rows(
        default_result.select(BASE_COLUMNS),
        expected_unigram_rows(rows, lambda doc_id: doc_id in (2, 4, 9)),
    )
    assert sorted(default_result["score"].to_pylist()) == pytest.approx(
        sorted(small_shard_result["score"].to_pylist()), rel=1e-6
    )


def test_empty_training_set_gives_eight_bits_per_byte():
    result = score_documents(make_documents_df([(1, "a b")]), F.lit(True)).first()
    assert (
        result.n_known,
        result.train_tokens,
        result.base_score,
        result.bits_per_byte,
    ) == pytest.approx((0, 0, 0, 8))


def test_empty_input():
    assert score_documents(empty_documents_df()).isEmpty()


def test_report_holds_out_one_fifth_and_achieves_low_bits_per_byte(
    spark, sample_folder
):
    report = queries.language_model_scores(spark, sample_folder).toArrow()
    expected = expected_unigram_rows(
        stored(sample_folder), lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(report.select(BASE_COLUMNS), expected)
    held_out_bits_per_byte = report.filter(report["held_out"])[
        "bits_per_byte"
    ].to_numpy()
    assert 1 < held_out_bits_per_byte.mean() < 3
