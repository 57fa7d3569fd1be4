"""DartMinHash signatures for weighted sets (Christiani, 2020).

Each element's hash seeds random points ("darts") in the weight-rank plane. A dart hits a set if its weight is below
the element's weight in that set. Each dart maps to one signature coordinate, which keeps the hit with the minimum
rank. The probability that two sets match in a coordinate equals their weighted Jaccard similarity. Only low-rank
darts are generated, so computing a signature costs about as much as one pass over the set.
"""

import math

import numpy as np

from matinee.llm.buffers import nth_random, expand_counts, mix64

# The Poisson(1) CDF, scaled to thresholds for a random 32-bit integer.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2**32
).astype(np.uint32)


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row of ``n_hashes`` 64-bit values per set. ``set_ids`` start at 0, and no set may be empty."""
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), n_hashes), np.inf)
    # This rank limit fills every coordinate for most sets. Incomplete sets are retried with double the limit.
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / total_weights
    while len(set_ids):
        _throw_darts(set_ids, elements, weights, rank_limits[set_ids], min_ranks)
        incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        rank_limits = 2 * rank_limits
    return mix64(min_ranks.view(np.uint64))


def _throw_darts(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    min_ranks: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with all hits whose rank is below the limit.

    Both axes are split into regions that double in length. Each region is split into unit-area cells, each with an
    independent Poisson-distributed number of darts.
    """
    n_hashes = min_ranks.shape[1]
    for weight_level in range(math.ceil(math.log2(1 + weights.max()))):
        low_weight = 2.0**weight_level - 1
        active = np.flatnonzero(weights > low_weight)
        for rank_level in range(math.ceil(math.log2(1 + rank_limits[active].max()))):
            low_rank = 2.0**rank_level - 1
            width = 2.0 ** (weight_level - rank_level)
            active = active[rank_limits[active] > low_rank]
            n_columns = np.minimum(
                np.ceil((weights[active] - low_weight) / width), 2**rank_level
            ).astype(np.int64)
            n_rows = np.minimum(
                np.ceil((rank_limits[active] - low_rank) * width), 2**weight_level
            ).astype(np.int64)
            active_idx, cell = expand_counts(n_columns * n_rows)
            row, column = (
                np.divmod(cell, n_columns[active_idx])
                if weight_level
                else (np.zeros_like(cell), cell)
            )
            region_seeds = nth_random(elements[active], 64 * weight_level + rank_level)
            cell_seeds = nth_random(region_seeds[active_idx], row << 32 | column)

            cell, dart_idx = expand_counts(_sample_poisson(cell_seeds))
            element_idx = active[active_idx[cell]]
            darts = nth_random(cell_seeds[cell], dart_idx)
            rank = low_rank + (row[cell] + _to_uniform(darts)) / width
            darts = mix64(darts)
            is_hit = (rank < rank_limits[element_idx]) & (
                low_weight + (column[cell] + _to_uniform(darts)) * width
                < weights[element_idx]
            )
            coordinate = (darts.view(np.int64) & 0xFFFF) * n_hashes >> 16
            np.minimum.at(
                min_ranks.reshape(-1),
                set_ids[element_idx] * n_hashes + coordinate,
                np.where(is_hit, rank, np.inf),
            )


def _sample_poisson(seeds: np.ndarray) -> np.ndarray:
    values = seeds.astype(np.uint32)
    return sum(
        (values >= threshold).view(np.uint8) for threshold in POISSON_CDF_THRESHOLDS
    ).astype(np.int64)


def _to_uniform(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(11)).view(np.int64) * 2.0**-53
