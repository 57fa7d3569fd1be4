"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens), computed from n-gram counts.

A byte is modelled as eight binary decisions, each with its own context tree over the preceding bytes. A node
averages the Krichevsky-Trofimov probability of the decisions seen in its context with the product of its
children's probabilities. That probability does not depend on the order of the decisions, so counts are sufficient.

A *gram* encodes a byte and its context as one little-endian integer: the oldest byte is least significant and the
predicted byte most significant. Weights are computed bottom-up in tiers of two levels. Each node at a tier's top
level covers at most 65,536 grams, so even the most frequent context fits in one task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import from_matrix, to_matrix
from matinee.llm.ordering import distinct_records
from matinee.llm.shards import apply_per_bucket
from matinee.operators.skew import lookup_join

MAX_DEPTH = 6
BIT_POSITIONS = range(8)

# A decision has the probability own + rest * (its probability in the deeper contexts).
MIXTURE_SCHEMA = "gram bigint, count bigint, own array<float>, rest array<float>, evidence array<double>"


def compute_code_lengths(
    gram_counts: DataFrame, depth: int, n_buckets: int
) -> DataFrame:
    """Return ``gram, bits``: the code length of each byte given its context, from distinct ``gram, count`` rows.

    This is the weighted tree's exact prediction after observing all counted bytes. Grams with a count of 0 are
    scored without affecting the model.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}")
    code_length = sum(-F.log2(F.col("own")[bit]) for bit in BIT_POSITIONS)
    return _compute_mixtures(gram_counts, depth, n_buckets).select(
        "gram", code_length.alias("bits")
    )


def _compute_mixtures(gram_counts: DataFrame, depth: int, n_buckets: int) -> DataFrame:
    """Return ``gram, own, rest``, mixing all levels from ``depth`` up to the root."""
    top = max(depth - 1, 0)
    top_context = F.shiftright("gram", 8 * (depth - top)) % (1 << 8 * top)
    bucketed = gram_counts.withColumn(
        "bucket", F.pmod(F.xxhash64(top_context), n_buckets)
    )
    tier = apply_per_bucket(
        bucketed, partial(_compute_node_weights, depth, top), MIXTURE_SCHEMA
    )
    if top == 0:
        return tier
    tier = tier.withColumn("shorter", F.shiftright("gram", 16))
    evidence = F.array(*(F.sum(F.col("evidence")[bit]) for bit in BIT_POSITIONS))
    upper_counts = (
        tier.groupBy("shorter")
        .agg(F.sum("count"), evidence)
        .toDF("gram", "count", "evidence")
    )
    upper_mixtures = _compute_mixtures(upper_counts, top - 1, n_buckets).selectExpr(
        "gram AS shorter", "own AS upper_own", "rest AS upper_rest"
    )
    own, rest, upper_own, upper_rest = map(
        F.col, ("own", "rest", "upper_own", "upper_rest")
    )
    return lookup_join(tier, upper_mixtures, "shorter").select(
        "gram",
        F.array(
            *(upper_own[bit] + upper_rest[bit] * own[bit] for bit in BIT_POSITIONS)
        ).alias("own"),
        F.array(*(upper_rest[bit] * rest[bit] for bit in BIT_POSITIONS)).alias("rest"),
    )


def _compute_node_weights(depth: int, top: int, rows: pa.Table) -> pa.Table:
    """Compute mixture weights for the nodes from level ``depth`` up to level ``top``.

    ``evidence`` is the log of a node's weighted probability. It is stored on only one gram per node, so summing
    over a parent's grams gives the log of the product over its children. Leaf input has no ``evidence`` column.
    """
    grams = rows["gram"].to_numpy()
    counts = rows["count"].to_numpy().astype(np.float64)
    symbols, contexts = np.divmod(grams, 1 << 8 * depth)
    is_leaf_tier = "evidence" not in rows.column_names
    evidence = (
        np.zeros((8, len(grams)))
        if is_leaf_tier
        else to_matrix(rows["evidence"]).T.copy()
    )
    own = np.zeros_like(evidence)
    rest = np.ones_like(evidence)
    for level in range(depth, top - 1, -1):
        for bit in BIT_POSITIONS:
            first_indices, node_ids = distinct_records(
                [symbols >> 8 - bit, contexts >> 8 * (depth - level)]
            )
            outcome = 2 * node_ids + (symbols >> 7 - bit & 1)
            outcome_counts = np.bincount(outcome, counts, 2 * len(first_indices))
            log_kt = _log_kt_probability(outcome_counts[0::2], outcome_counts[1::2])
            if is_leaf_tier and level == depth:
                log_weighted, stop_prob = log_kt, 1.0
            else:
                log_weighted = np.logaddexp(
                    log_kt, np.bincount(node_ids, evidence[bit])
                ) - math.log(2)
                stop_prob = np.exp(np.minimum(log_kt - math.log(2) - log_weighted, 0))[
                    node_ids
                ]
            prediction = (outcome_counts[outcome] + 0.5) / (
                outcome_counts[outcome] + outcome_counts[outcome ^ 1] + 1
            )
            own[bit] = stop_prob * prediction + (1 - stop_prob) * own[bit]
            rest[bit] *= 1 - stop_prob
            evidence[bit] = 0
            evidence[bit, first_indices] = log_weighted
    matrices = {
        "own": own.astype(np.float32),
        "rest": rest.astype(np.float32),
        "evidence": evidence,
    }
    list_columns = {name: from_matrix(matrix.T) for name, matrix in matrices.items()}
    return pa.table({"gram": grams, "count": rows["count"], **list_columns})


def _log_kt_probability(n_zeros: np.ndarray, n_ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability of a binary sequence with the given counts."""
    return (
        _log_gamma(n_zeros + 0.5)
        + _log_gamma(n_ones + 0.5)
        - _log_gamma(n_zeros + n_ones + 1)
        - math.log(math.pi)
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    encoded = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in encoded.dictionary.to_pylist()])[
        encoded.indices.to_numpy()
    ]
