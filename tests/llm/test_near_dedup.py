"""Tests for DartMinHash signatures, connected components, and near-duplicate clusters against an all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from matinee.llm import near_dedup, queries
from matinee.llm.buffers import mix64
from matinee.llm.components import connected_components
from matinee.llm.darts import compute_signatures
from matinee.llm.shards import PartitionSizes
from tests.llm.corpus import (
    make_documents_df,
    id_order,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    stored,
    split_words,
)
from tests.support import assert_same_rows, create_dataframe, rows_of


def brute_force(rows):
    rows = sorted(rows, key=id_order)
    tokenized_docs = [split_words(text) for _, text in rows]
    shingle_counts = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in tokenized_docs
    ]
    weighted_sets = [
        Counter({shingle: count.bit_length() for shingle, count in counts.items()})
        for counts in shingle_counts
    ]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(weighted_sets), 2):
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        if overlap and 5 * overlap >= 4 * (left.total() + right.total() - overlap):
            merged = (labels[i], labels[j])
            labels = [min(merged) if label in merged else label for label in labels]
    return [
        (rows[i][0], rows[label][0], labels.count(label), i == label)
        for i, label in enumerate(labels)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def adversarial_documents():
    """Return many variants near the similarity threshold, a transitive chain, and unrelated pairs sharing one passage."""
    rng = random.Random(0)
    base = generate_text("base", 150)
    passage = generate_text("passage", 90)
    texts = [apply_random_edits(base, rng.randint(0, 5), rng) for _ in range(120)]
    chain = generate_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 8)]
    for i in range(60):
        text = f"{passage} {generate_text(i, rng.randint(8, 30))}"
        texts += [text, text + " again"] if i % 4 == 0 else [text]
    texts += [generate_text(("chant", i), 60) + " la di" * 400 for i in range(5)]
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("n_elements, scale", [(3, 1), (400, 1), (40, 0.01), (40, 500)])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(n_elements, scale):
    weights = scale * np.random.default_rng(1).uniform(0.1, 4, (60, 2, n_elements))
    elements = (
        mix64(np.arange(1, 60 * n_elements + 1, dtype=np.uint64))
        .reshape(60, 1, -1)
        .repeat(2, axis=1)
    )
    signatures = compute_signatures(
        np.repeat(np.arange(120), n_elements), elements.ravel(), weights.ravel(), 256
    )
    similarities = weights.min(axis=1).sum(axis=1) / weights.max(axis=1).sum(axis=1)
    errors = (signatures[0::2] == signatures[1::2]).mean(axis=1) - similarities
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045


def test_signature_is_independent_of_other_sets_in_batch():
    elements = mix64(np.arange(1, 31, dtype=np.uint64))
    weights = np.arange(1, 31)
    batch_signatures = compute_signatures(
        np.repeat([0, 1], [4, 26]), elements, weights, 125
    )
    assert (
        batch_signatures[:1]
        == compute_signatures(np.zeros(4, np.int64), elements[:4], weights[:4], 125)
    ).all()


def test_connected_components_on_path_star_and_random_graphs():
    rng = random.Random(0)
    path = rng.sample(range(1000, 1060), 60)
    edges = [*zip(path, path[1:]), *((2500, leaf) for leaf in range(2000, 2300))]
    edges += [rng.sample(range(100), 2) for _ in range(60)]
    components = defaultdict(set)
    for edge in edges:
        merged = {*edge, *components[edge[0]], *components[edge[1]]}
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        create_dataframe(
            [(max(edge), min(edge)) for edge in edges], "node bigint, root bigint"
        )
    )
    assert_same_rows(
        result_df,
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_edge_cases_and_adversarial_documents_match_brute_force():
    rows = edge_case_documents() + adversarial_documents()
    assert_same_rows(
        near_dedup.find_near_duplicates(
            make_documents_df(rows), sizes=PartitionSizes(20_000)
        ),
        brute_force(rows),
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster_with_inclusive_threshold():
    at_threshold_words = generate_text("threshold", 104).split()
    below_threshold_words = generate_text("below", 104).split()
    rows = edge_case_documents(100) + [
        (21, " ".join(at_threshold_words)),
        (22, " ".join(at_threshold_words[:84])),
    ]
    rows += [
        (23, " ".join(below_threshold_words)),
        (24, " ".join(below_threshold_words[:83])),
    ]
    docs = make_documents_df(rows)
    deduped_df = near_dedup.drop_near_duplicates(docs)
    actual = rows_of(deduped_df)
    assert deduped_df.dtypes == docs.dtypes and set(actual) <= set(rows_of(docs))
    assert_same_rows(
        [row[:1] for row in actual], [row[:1] for row in brute_force(rows) if row[3]]
    )
    assert {row[0] for row in actual} & {21, 22, 23, 24} == {21, 23, 24}


def test_empty_input():
    assert near_dedup.drop_near_duplicates(empty_documents_df()).isEmpty()


def test_report_matches_brute_force(spark, sample_folder):
    assert_same_rows(
        queries.near_duplicates(spark, sample_folder),
        brute_force(stored(sample_folder)),
    )
