"""Select the cells (clusters of similar movie vectors) to probe for each query and route queries to their blocks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    SCORE_SCALE,
    positions_in_runs,
    run_offsets,
    to_matrix,
    normalize_rows,
)

QUERY_BATCH_SIZE = 1024

CellSelector = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class CellStats:
    """The centroid, radius and vector count of each cell."""

    cosine: bool
    means: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each cell when all cells are concatenated. Blocks are fixed-size offset ranges."""
        return np.cumsum(self.sizes) - self.sizes

    def most_promising(self, num_probes: int, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-cell mask of each query's top ``num_probes`` cells by centroid score, including ties."""
        centroid_scores = self._promise(to_matrix(queries["features"]))
        k = min(num_probes, len(self.sizes))
        return centroid_scores >= np.partition(centroid_scores, -k, axis=1)[:, [-k]]

    def visits_needed(self, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of probes needed to include the target cell, for each (query, cell) pair."""
        centroid_scores = self._promise(queries)
        return (
            centroid_scores
            >= np.take_along_axis(centroid_scores, cells[:, None], axis=1)
        ).sum(axis=1)

    def within_reach(self, queries: pa.RecordBatch) -> np.ndarray:
        """Return a query-by-cell mask of the cells whose score upper bound is at least the query's ``floor``.

        If a query has its own ``cell``, lower-numbered cells are skipped, since their members probe that cell instead.
        """
        vectors = compared_vectors(queries["features"], self.cosine)
        upper_bounds = vectors @ self.means.T + np.outer(
            np.linalg.norm(vectors, axis=1), self.radii
        )
        # The tolerance covers rounding error and scores that tie with the threshold at ranking precision.
        probe_mask = (
            upper_bounds + (2 + np.abs(upper_bounds)) / SCORE_SCALE
            >= queries["floor"].to_numpy()[:, None]
        )
        if "cell" in queries.column_names:
            probe_mask &= (
                np.arange(len(self.sizes)) >= queries["cell"].to_numpy()[:, None]
            )
        return probe_mask

    def route(
        self, selector: CellSelector, block_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Emit each nonzero query once per ``block`` that overlaps its selected cells, listing those ``cells``."""
        first_block = self.starts // block_size
        last_block = (self.starts + self.sizes - 1) // block_size
        for batch in batches:
            batch = batch.filter(to_matrix(batch["features"]).any(axis=1))
            for start in range(0, len(batch), QUERY_BATCH_SIZE):
                queries = batch.slice(start, QUERY_BATCH_SIZE)
                rows, cells = np.nonzero(selector(queries) & (self.sizes > 0))
                probes = np.repeat(
                    np.arange(len(rows)), (last_block - first_block + 1)[cells]
                )
                rows, cells, blocks = (
                    rows[probes],
                    cells[probes],
                    first_block[cells[probes]] + positions_in_runs(probes),
                )
                offsets = run_offsets(rows << 32 | blocks).astype(np.int32)
                routed = queries.take(rows[offsets[:-1]]).append_column(
                    "block", pa.array(blocks[offsets[:-1]], "int32")
                )
                yield routed.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cells.astype(np.int32))
                )

    def _promise(self, queries: np.ndarray) -> np.ndarray:
        centroid_scores = (
            normalize_rows(queries)
            @ (normalize_rows(self.means) if self.cosine else self.means).T
        )
        return np.where(self.sizes > 0, centroid_scores, -np.inf)


def estimate_probe_fraction(
    queries: np.ndarray, movies: np.ndarray, floor: float, best_only: bool
) -> float:
    """Estimate the fraction of cells a query must probe, using samples of the query and movie vectors.

    Half of the movies serve as centroids. The radius is the other half's median distance to the nearest centroid.
    """
    centroids, members = movies[::2], movies[1::2]
    sq_distances = (members**2).sum(axis=1) + (
        (centroids**2).sum(axis=1) - 2 * members @ centroids.T
    ).min(axis=1)
    radius = np.sqrt(np.median(sq_distances).clip(min=0))
    scores = queries @ centroids.T
    thresholds = (
        scores.max(axis=1, keepdims=True).clip(min=floor) if best_only else floor
    )
    return float(
        np.mean(
            scores + radius * np.linalg.norm(queries, axis=1, keepdims=True)
            >= thresholds
        )
    )


def compared_vectors(features: pa.Array, cosine: bool) -> np.ndarray:
    """Convert features to a float64 matrix for dot-product scoring, L2-normalizing the rows if ``cosine`` is set."""
    matrix = to_matrix(features)
    return normalize_rows(matrix) if cosine else matrix.astype(np.float64)
