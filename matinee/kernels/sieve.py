"""Prune vector pairs whose dot product cannot meet a threshold, testing four queries per multiplication.

The leading dimensions of both sides are quantized to small integers. A double holds 53-bit integers exactly, so four
queries are packed into one, each in a 13-bit *lane*, and one matrix product gives all four sums. The norms of the
remaining dimensions and of the quantization errors bound the error of each sum. Each lane is biased so that its top
bit is set if the upper bound meets the threshold. False positives are possible, but false negatives are not.
"""

import math

import numpy as np

from matinee.kernels.arrays import row_dot_products, sparse_nonzero

LANES = 4
LANE_BITS = 13
TOP_BIT = 1 << (LANE_BITS - 1)
LANE_UNITS = 1 << (LANE_BITS * np.arange(LANES, dtype=np.int64))
# A negative sum borrows at most this much from the lane above.
BORROWED_COORDINATES = 3
# The largest movie norm is scaled to this value, which leaves a similar range for queries.
QUANTIZED_MOVIE_NORM = 72
# With more dimensions, quantization error would use up a lane's range.
MAX_DIMENSIONS = 512
# A lane fits sums this many standard deviations below their mean. Lower sums wrap around and become false positives.
NUM_STD_DEVS = 4
# Number of movies whose flag bits are checked together.
MOVIES_PER_GROUP = 16
EPSILON = 1e-12


class QuantizedPrefilter:
    """Movie vectors of norm at most 1, quantized for unit queries with the given mean square per dimension."""

    def __init__(self, movies: np.ndarray, query_mean_squares: np.ndarray):
        self._centre = movies.mean(axis=0, dtype=np.float64)
        centred = movies - self._centre
        # Moving a scale factor between the sides preserves dot products, and equal magnitudes minimize rounding error.
        self._balance = (
            (query_mean_squares + EPSILON) / (np.square(centred).mean(axis=0) + EPSILON)
        ) ** 0.25
        centred *= self._balance
        self._scale = QUANTIZED_MOVIE_NORM / np.sqrt(
            row_dot_products(centred, centred).max() + EPSILON
        )
        centred *= self._scale
        variance = np.average(
            np.square(centred).mean(axis=0),
            weights=query_mean_squares / self._balance**2,
        )
        self._depth = np.clip(NUM_STD_DEVS * np.sqrt(variance), 1, QUANTIZED_MOVIE_NORM)
        self._rounded = np.rint(centred).astype(np.int8)
        cumulative_squares = np.square(centred).cumsum(axis=1)
        self._remainders = np.ceil(
            np.sqrt(cumulative_squares[:, -1:] - cumulative_squares)
        ).astype(np.int8)
        self._lengths = np.sqrt(cumulative_squares.max(axis=0))
        self._errors = np.sqrt(
            np.square(centred - self._rounded).cumsum(axis=1).max(axis=0)
        )

    def movies(self, batch: slice, width: int) -> np.ndarray:
        """Return one row per movie: ``width`` quantized dimensions, the norm of the rest, and 1 for the bias term."""
        quantized = self._rounded[batch, :width]
        rows = np.empty((len(quantized), width + 2))
        rows[:, :width], rows[:, width], rows[:, -1] = (
            quantized,
            self._remainders[batch, width - 1],
            1,
        )
        return rows

    def queries(
        self, vectors: np.ndarray, thresholds: np.ndarray, width: int
    ) -> np.ndarray:
        """Quantize the queries and pack four per row, for multiplication with the output of ``movies``."""
        balanced = vectors / self._balance
        norms = np.sqrt(row_dot_products(balanced, balanced))
        # The dot product that each query must reach when scaled to unit norm.
        unit_thresholds = (
            (thresholds - vectors @ self._centre) * self._scale / norms
        ).clip(-QUANTIZED_MOVIE_NORM, QUANTIZED_MOVIE_NORM)
        target_norms = self._query_lengths(unit_thresholds, width)
        balanced *= (target_norms / norms)[:, None]
        leading = balanced[:, :width]
        trailing = balanced[:, width:]
        lanes = np.zeros((len(vectors) + -len(vectors) % LANES, width + 2))
        # Bias unused lanes so that a borrow cannot make them negative and set their top bit.
        lanes[:, -1] = BORROWED_COORDINATES
        rows = lanes[: len(vectors)]
        quantized = np.rint(leading, out=rows[:, :width])
        errors = leading - quantized
        error_bound = (
            np.sqrt(row_dot_products(errors, errors)) * self._lengths[width - 1]
        )
        error_bound += (
            np.sqrt(row_dot_products(quantized, quantized)) * self._errors[width - 1]
        )
        rows[:, width] = np.ceil(np.sqrt(row_dot_products(trailing, trailing)))
        rows[:, -1] = (
            TOP_BIT
            + BORROWED_COORDINATES
            - np.floor(target_norms * unit_thresholds - error_bound)
        )
        return LANE_UNITS.astype(np.float64) @ lanes.reshape(-1, LANES, width + 2)

    def _query_lengths(self, unit_thresholds: np.ndarray, width: int) -> np.ndarray:
        """Return the largest norm for each query at which no sum overflows its lane and few underflow."""
        movie_error = self._errors[width - 1]
        query_error = np.sqrt(width / 4 + 1)
        max_product = QUANTIZED_MOVIE_NORM + 2 * movie_error + 1
        headroom = (
            TOP_BIT
            - BORROWED_COORDINATES
            - 2
            - query_error * (max_product + QUANTIZED_MOVIE_NORM)
        )
        return np.minimum(
            headroom / (max_product - unit_thresholds),
            TOP_BIT / (unit_thresholds.clip(min=0) + self._depth),
        )


def extract_candidate_pairs(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate (query, movie) pairs from the product of a prefilter's ``movies`` and ``queries``."""
    top_bits = TOP_BIT * LANE_UNITS
    group_size = math.gcd(len(products), MOVIES_PER_GROUP)
    sums = products.astype(np.int64).reshape(group_size, -1)
    indices = np.flatnonzero((np.bitwise_or.reduce(sums) & top_bits.sum()) != 0)
    layers, hits = sparse_nonzero((sums.take(indices, axis=1) & top_bits.sum()) != 0)
    indices = layers * sums.shape[1] + indices[hits]
    lanes, hits = sparse_nonzero((sums.take(indices) & top_bits[:, None]) != 0)
    movies, packed_rows = np.divmod(indices[hits], products.shape[1])
    return packed_rows * LANES + lanes, movies
