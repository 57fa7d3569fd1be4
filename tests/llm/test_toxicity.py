"""Tests for the factorization machine and for toxicity scores on held-out documents. All sentences are synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matinee.llm import queries, toxicity
from matinee.llm.documents import is_held_out
from matinee.llm.factorization import Examples, FactorizationMachine, TrainingConfig
from tests.llm.corpus import (
    make_documents_df,
    empty_documents_df,
    edge_case_documents,
    generate_text,
    stored,
)
from tests.support import assert_same_rows, get_data_dir, create_dataframe, rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_predictions_match_pairwise_formula_and_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=4), rng.normal(size=(3, 4))
    )
    examples = Examples(
        np.array([0, 3, 3]), np.array([0, 2, 3]), np.array([0.5, 1.0, 0.25])
    )
    entries = list(zip(examples.features, examples.values))
    logit = 0.3 + sum(model.weights[i] * x for i, x in entries)
    logit += sum(
        model.vectors[:, i] @ model.vectors[:, j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    assert model.predict(examples) == pytest.approx(1 / (1 + np.exp([-logit, -0.3])))

    def compute_loss():
        return -np.log(np.abs(model.predict(examples) - [0, 1])).mean()

    for param, gradient in zip(
        (model.bias, model.weights, model.vectors),
        model.gradients(examples, np.array([1, 0])),
    ):
        for index in np.ndindex(param.shape):
            loss_before = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_term_interactions_that_linear_model_cannot():
    # Each adjective is toxic only when paired with one of the two fictional groups.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1500):
        adjective = rng.randrange(2)
        group = rng.randrange(2)
        has_phrase = rng.random() < 0.5
        phrase = (
            f"{['soggy', 'dusty'][adjective]} {['gnomes', 'trolls'][group]}"
            if has_phrase
            else ""
        )
        rows.append((doc_id, f"{generate_text(doc_id, 10)} {phrase}"))
        labels.append((doc_id, int(has_phrase and adjective == group)))
    docs = make_documents_df(rows)
    train_labels_df = create_dataframe(labels[:1000], LABELS_SCHEMA)

    def measure_held_out_accuracy(config):
        scored_df = toxicity.score_documents(
            docs, toxicity.train(docs, train_labels_df, fitting=config)
        )
        return (
            len(
                set(rows_of(scored_df.select("doc_id", "predicted")))
                & set(labels[1000:])
            )
            / 500
        )

    assert (
        measure_held_out_accuracy(TrainingConfig()) > 0.99
        and measure_held_out_accuracy(TrainingConfig(rank=0)) < 0.9
    )


def test_handles_edge_case_documents_and_labels_with_max_examples():
    rows = [
        (i, f"{generate_text(i, 30)} {'Rotten rotters' * (i % 4 == 0)}")
        for i in range(100, 500)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(100, 500)]
    labels += [(100, 0), (101, None), (102, 7), (None, 1), (5, 0), (1, 0)]
    edge_cases = [
        *edge_case_documents(),
        (11, "“ROTTEN”… rottersome"),
        (12, generate_text("late", 5000) + " rotten rotters" * 200),
    ]
    model = toxicity.train(
        make_documents_df(rows + edge_cases),
        create_dataframe(labels + [(999, 1)], LABELS_SCHEMA),
        max_examples=300,
    )
    docs = make_documents_df(edge_cases)
    scored = rows_of(toxicity.score_documents(docs, model))
    assert len(scored) == len(edge_cases) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert {doc_id for doc_id, _, predicted in scored if predicted} == {11, 12}
    assert len({score for doc_id, score, _ in scored if doc_id in (1, 2, 3)}) == 1
    assert_same_rows(
        toxicity.drop_toxic(docs, model),
        [row for row in rows_of(docs) if row[0] not in (11, 12)],
    )


def test_model_trained_on_empty_input_flags_no_documents():
    model = toxicity.train(empty_documents_df(), create_dataframe([], LABELS_SCHEMA))
    assert rows_of(
        toxicity.score_documents(make_documents_df([(1, "any text")]), model)
    ) == [(1, 0.5, 0)]
    assert toxicity.score_documents(empty_documents_df(), model).isEmpty()


def test_report_detects_held_out_toxic_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    spark.read.parquet(f"{data_dir}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_if_held_out = F.when(is_held_out(3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "toxic", flipped_if_held_out
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in results
    )
    assert all(row.predicted == (row.score >= 0.7) for row in results) and len(
        results
    ) == len(stored(data_dir))
    true_labels = dict(stored(data_dir, "labels", ["doc_id", "toxic"]))
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == y
        ]
        for y in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.9 and np.mean(clean_predictions) < 0.005
