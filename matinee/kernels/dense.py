"""Top-k and threshold dot-product search between the query vectors and movie vectors of one tile.

Single-precision matrix products select candidate pairs, using a margin wider than their rounding error.
The few candidates are rescored in double precision, so the result is exact and a pair's
score does not depend on the tiling.

Learned user vectors share a dominant direction that reflects overall popularity. Movies are scanned in descending
order of estimated score, and a query skips those whose upper bound, derived from that axis, cannot reach its top k.
When candidates are sparse, a ``QuantizedPrefilter`` prunes the other pairs at a fraction of the cost of scoring them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.kernels.arrays import (
    SCORE_SCALE,
    quantize_scores,
    flatten,
    positions_in_runs,
    row_dot_products,
    offsets_to_row_indices,
    run_offsets,
    to_matrix,
    sparse_nonzero,
    normalize_rows,
)
from matinee.kernels.sieve import (
    MAX_DIMENSIONS,
    QuantizedPrefilter,
    extract_candidate_pairs,
)

QUERIES_PER_PASS = 1000
MOVIES_PER_PRODUCT = 4096
RESCORE_BATCH_SIZE = 8192
FEWEST_GROUPS = 128
# The prefilter width is tuned toward this pass rate. Above the second fraction, fall back to the full matrix product.
PASSING_SHARE = 1 / 3000
MAX_CANDIDATE_FRACTION = 1 / 100
# Movies per prefilter batch, sized to keep the products in cache. Fewer would not amortize quantizing the queries.
PREFILTER_BATCH_SIZE = 512

IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MatchCriteria:
    """Search criteria: each query's top ``limit`` movies (all if None) with a score above ``floor``."""

    cosine: bool
    limit: int | None = None
    floor: float = -np.inf


def match_tile(
    queries: pa.Table, movies: pa.Table, match: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``id`` and ``matches``: one row, best first, with a limit, otherwise any number of rows.

    The optional ``excluded`` query column lists movies to skip. If ``cells`` is present, a query is
    compared only with movies whose ``cell`` is in that list, and within its ``home`` cell only with
    ids higher than its own. If ``floor`` is present, matches that rank below that score may be
    omitted. All-zero vectors match nothing.
    """
    has_cells = "cells" in queries.column_names
    queries = drop_zero_vectors(queries)
    movies = drop_zero_vectors(movies).sort_by(
        [(name, "ascending") for name in ["cell"] * has_cells + ["mid"]]
    )
    if queries.num_rows == 0 or movies.num_rows == 0:
        return
    if match.limit is not None:
        max_excluded = (
            np.diff(flatten(queries["excluded"])[1]).max()
            if "excluded" in queries.column_names
            else 0
        )
        movies = movies.filter(
            within_duplicate_limit(movies, "mid", match.limit + max_excluded)
        )
        match = replace(match, limit=min(match.limit, movies.num_rows))
    directions = _prepare_vectors(queries.slice(0, QUERIES_PER_PASS), cosine=True)
    if not has_cells and not match.cosine:
        mean_direction = directions.mean(axis=0)
        batches = filter(len, movies.to_batches(MOVIES_PER_PRODUCT))
        movies = movies.take(
            np.argsort(
                -np.concatenate(
                    [
                        promise(_prepare_vectors(batch, False), mean_direction)
                        for batch in batches
                    ]
                )
            )
        )
    tile = _MovieTile(movies, match.cosine, has_cells, directions)
    if "floor" in queries.column_names:
        # Batch queries with similar floors: a batch shares one prefilter width, which its lowest floors determine.
        relative_floors = [
            tile.floor_heights(batch, match.cosine)
            for batch in filter(len, queries.to_batches(QUERIES_PER_PASS))
        ]
        queries = queries.take(np.argsort(np.concatenate(relative_floors)))
    for start in range(0, queries.num_rows, QUERIES_PER_PASS):
        query_batch = queries.slice(start, QUERIES_PER_PASS)
        ids = query_batch["id"].to_numpy()
        vectors = _prepare_vectors(query_batch, match.cosine)
        for rows, columns in _find_candidate_pairs(query_batch, vectors, tile, match):
            scores = _exact_scores(vectors, tile, rows, columns)
            selected = np.flatnonzero(scores > match.floor)
            if match.limit is not None:
                selected = selected[
                    np.lexsort(
                        (
                            tile.mids[columns[selected]],
                            -quantize_scores(scores[selected]),
                            rows[selected],
                        )
                    )
                ]
                selected = selected[positions_in_runs(rows[selected]) < match.limit]
            entries = pa.StructArray.from_arrays(
                [tile.mids[columns[selected]], scores[selected]], ["mid", "score"]
            )
            offsets = run_offsets(rows[selected]).astype(np.int32)
            match_lists = pa.ListArray.from_arrays(offsets, entries)
            yield pa.record_batch(
                {"id": ids[rows[selected[offsets[:-1]]]], "matches": match_lists}
            )


def match_noted_tile(
    rows: pa.Table, movies: pa.Table, match: MatchCriteria
) -> Iterator[pa.RecordBatch]:
    """Run ``match_tile`` after joining queries on ``id`` to the ``excluded`` lists in rows flagged ``is_note``."""
    exclusions = rows.select(["id", "excluded"]).filter(rows["is_note"])
    queries = rows.drop_columns("excluded").filter(rows["is_note"].is_null())
    excluded = exclusions["excluded"].take(
        pc.index_in(queries["id"], exclusions["id"].combine_chunks())
    )
    return match_tile(queries.append_column("excluded", excluded), movies, match)


def count_tile(
    queries: pa.Table, movies: pa.Table, floor: float
) -> Iterator[pa.RecordBatch]:
    """Count the other movies with cosine similarity above ``floor`` per query ``id``, aggregating within the task."""
    queries = drop_zero_vectors(queries)
    movies = drop_zero_vectors(movies)
    if queries.num_rows == 0 or movies.num_rows == 0:
        return
    mids = movies["mid"].to_numpy()
    movie_vectors = _prepare_vectors(movies, cosine=True)
    for start in range(0, queries.num_rows, QUERIES_PER_PASS):
        query_batch = queries.slice(start, QUERIES_PER_PASS)
        ids, vectors = query_batch["id"].to_numpy(), _prepare_vectors(
            query_batch, cosine=True
        )
        blocks = (
            slice(offset, offset + MOVIES_PER_PRODUCT)
            for offset in range(0, len(mids), MOVIES_PER_PRODUCT)
        )
        counts = sum(
            (
                (vectors @ movie_vectors[block].T > floor)
                & (ids[:, None] != mids[block])
            ).sum(axis=1)
            for block in blocks
        )
        yield pa.record_batch({"id": ids, "count": counts})


def promise(movies: np.ndarray, taste: np.ndarray) -> np.ndarray:
    """Estimate each movie's score against its best-matching queries; ``taste`` is the mean query direction."""
    concentration = min(np.linalg.norm(taste), 1.0)
    projections, residual_norms = _project_onto_axis(
        movies, normalize_rows(taste[None])[0]
    )
    return (
        concentration * projections + np.sqrt(1 - concentration**2) * residual_norms / 2
    )


def within_duplicate_limit(movies: pa.Table, key: str, limit: int) -> np.ndarray:
    """Return a mask of the ``limit`` lowest keys per distinct vector; further duplicates always lose the tie-break."""
    vectors = np.ascontiguousarray(to_matrix(movies["features"]))
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((movies[key].to_numpy(), group_ids))
    within_limit = np.empty(len(order), dtype=bool)
    within_limit[order] = positions_in_runs(group_ids[order]) < limit
    return within_limit


def drop_zero_vectors(rows: pa.Table) -> pa.Table:
    """Drop rows whose ``features`` are all zero."""
    return rows.filter(to_matrix(rows["features"]).any(axis=1))


class _MovieTile:
    """A tile's movies, split into contiguous runs that each lie in one cell and fit one matrix product.

    ``coarse`` vectors are rotated so that their leading dimensions contribute most to the sampled queries' scores.
    """

    def __init__(
        self, movies: pa.Table, cosine: bool, has_cells: bool, directions: np.ndarray
    ):
        self.mids = movies["mid"].to_numpy()
        self._features = to_matrix(movies["features"])
        self.cells = (
            movies["cell"].to_numpy()
            if has_cells
            else np.zeros(len(self.mids), dtype=np.int32)
        )
        offsets = run_offsets(self.cells)
        self.runs = [
            (start, min(start + MOVIES_PER_PRODUCT, cell_end))
            for cell_start, cell_end in zip(offsets, offsets[1:])
            for start in range(cell_start, cell_end, MOVIES_PER_PRODUCT)
        ]
        self._by_mid = np.argsort(self.mids)
        runs = [slice(*run) for run in self.runs]
        norms = np.concatenate(
            [
                np.linalg.norm(self._features[run].astype(np.float64), axis=1)
                for run in runs
            ]
        )
        self._divisors = norms if cosine else np.ones(len(norms))
        self.longest = (norms / self._divisors).max()
        self.coarse = np.empty(self._features.shape, np.float32)
        self._axis = normalize_rows(directions.sum(axis=0, keepdims=True))[0]
        self._extents = np.empty((len(runs), 3))
        sample = self.vectors(
            slice(None, None, 1 + len(self.mids) // MOVIES_PER_PRODUCT)
        )
        self._mean = sample.mean(axis=0)
        self._rank = sample.shape[1]
        # With fewer queries than dimensions, rotating the movie vectors would cost more than searching them.
        self._basis = (
            _principal_axes(directions, normalize_rows(sample))
            if len(directions) > self._rank
            else None
        )
        self._query_squares = np.square(self.turned(directions)).mean(axis=0)
        self._sieves: dict[int, QuantizedPrefilter] = {}
        self._widths: dict[int, int] = {}
        for run_index, run in enumerate(runs):
            scaled = self.vectors(run) / self.longest
            self.coarse[run] = self.turned(scaled)
            projections, residual_norms = _project_onto_axis(scaled, self._axis)
            self._extents[run_index] = (
                projections.min(),
                projections.max(),
                residual_norms.max(),
            )

    def vectors(self, columns: slice | np.ndarray) -> np.ndarray:
        """Return the selected movie vectors as float64. The full tile is never stored at that precision."""
        return self._features[columns] / self._divisors[columns, None]

    def turned(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate vectors into the basis used for coarse scoring and cast them to float32."""
        return (vectors if self._basis is None else vectors @ self._basis).astype(
            np.float32
        )

    def ceilings(self, directions: np.ndarray) -> np.ndarray:
        """Return an upper bound on the coarse score for each run and unit query vector."""
        projections, residual_norms = _project_onto_axis(directions, self._axis)
        min_projection, max_projection, max_residual = self._extents.T[:, :, None]
        return (
            np.maximum(min_projection * projections, max_projection * projections)
            + max_residual * residual_norms
        )

    def floor_heights(self, queries: pa.RecordBatch, cosine: bool) -> np.ndarray:
        """Measure how far each query's ``floor`` exceeds its mean score, relative to its off-axis norm."""
        vectors = _prepare_vectors(queries, cosine)
        return np.arctan2(
            queries["floor"].to_numpy() - vectors @ self._mean,
            _project_onto_axis(vectors, self._axis)[1],
        )

    def sieve(self, run: int) -> QuantizedPrefilter | None:
        """Return the run's cached prefilter, or None if there are too few movies or queries to justify one."""
        start, end = self.runs[run]
        if (
            run not in self._sieves
            and self._basis is not None
            and end - start >= PREFILTER_BATCH_SIZE
        ):
            self._sieves[run] = QuantizedPrefilter(
                self.coarse[start:end], self._query_squares
            )
        return self._sieves.get(run)

    def width(self, run: int) -> int:
        """Return the number of dimensions used to prefilter a run. This affects only cost, never the result."""
        return min(
            self._widths.get(run, self._widths.get(run - 1, self._rank)), MAX_DIMENSIONS
        )

    def adapt_width(self, run: int, pass_rate: float) -> None:
        """Add one dimension for each doubling of the pass rate over its target, or drop one for each halving."""
        step = round(np.log2(pass_rate / PASSING_SHARE))
        self._widths[run] = min(max(self.width(run) + step, 1), self._rank)

    def locate(self, mid_lists: pa.ChunkedArray) -> IndexPairs:
        """Return the (row, column) indices of the listed movies present in this tile, sorted by column."""
        values, offsets = flatten(mid_lists)
        mids = values.to_numpy()
        columns = self._by_mid[
            np.searchsorted(self.mids, mids, sorter=self._by_mid).clip(
                max=len(self.mids) - 1
            )
        ]
        matched = np.flatnonzero(self.mids[columns] == mids)
        matched = matched[np.argsort(columns[matched])]
        return offsets_to_row_indices(offsets)[matched], columns[matched]


def _find_candidate_pairs(
    queries: pa.Table, vectors: np.ndarray, tile: _MovieTile, match: MatchCriteria
) -> Iterator[IndexPairs]:
    """Yield candidate (row, column) pairs. With a limit, they are yielded in a single batch."""
    directions = normalize_rows(vectors)
    coarse = tile.turned(directions)
    upper_bounds = tile.ceilings(directions)
    scale = np.linalg.norm(vectors, axis=1) * tile.longest
    rank = vectors.shape[1]
    margin = 2 * (rank + 4) * np.finfo(np.float32).eps + 2 / SCORE_SCALE / scale
    floors = (
        queries["floor"].to_numpy() if "floor" in queries.column_names else match.floor
    )
    # Coarse scores lie in [-1, 1], so a threshold of -2 admits every pair except the excluded ones.
    thresholds = (floors / scale - margin).clip(-2, 2).astype(np.float32)
    top_scores = np.full((len(vectors), match.limit or 0), -np.inf, dtype=np.float32)
    no_pairs = (np.empty(0, dtype=np.int64),) * 2
    excluded_rows, excluded_columns = (
        tile.locate(queries["excluded"])
        if "excluded" in queries.column_names
        else no_pairs
    )
    probe_mask = _build_probe_mask(queries, tile.cells.max() + 1)
    ids = queries["id"].to_numpy()
    home_cells = (
        queries["home"].to_numpy()
        if "home" in queries.column_names
        else np.full(len(ids), -1)
    )

    def update_thresholds(rows: np.ndarray, group_maxima: np.ndarray) -> None:
        """Tighten each query's threshold using its k-th highest group maximum, a lower bound on its k-th best score."""
        if match.limit is not None:
            can_improve = group_maxima.max(axis=1) >= thresholds[rows]
            partitioned = np.partition(
                np.hstack([top_scores[rows[can_improve]], group_maxima[can_improve]]),
                -match.limit,
                axis=1,
            )
            top_scores[rows[can_improve]] = partitioned[:, -match.limit :]
            thresholds[rows] = np.maximum(
                thresholds[rows], top_scores[rows, 0] - margin[rows]
            )

    candidate_batches = []
    for run, ((start, end), upper_bound) in enumerate(zip(tile.runs, upper_bounds)):
        is_other_cell = home_cells != tile.cells[start]
        is_active = (
            probe_mask[tile.cells[start]]
            & (is_other_cell | (ids < tile.mids[end - 1]))
            & (upper_bound >= thresholds)
        )
        rows = np.flatnonzero(is_active)
        if len(rows) == 0:
            continue
        movies = tile.coarse[start:end]
        active_queries = coarse[rows]
        n_groups = max(FEWEST_GROUPS, 4 * top_scores.shape[1])
        exclusions = np.arange(*np.searchsorted(excluded_columns, [start, end]))
        exclusions = exclusions[is_active[excluded_rows[exclusions]]]
        excluded_pairs = (
            np.searchsorted(rows, excluded_rows[exclusions]),
            excluded_columns[exclusions] - start,
        )
        if (
            candidates := _prefilter_pairs(tile, run, active_queries, thresholds[rows])
        ) is None:
            products, grouped_scores = _products(movies, active_queries, n_groups)
            products.T[excluded_pairs] = -np.inf
            # The only full scan of the scores. A group is revisited only if its maximum meets the threshold.
            group_maxima = grouped_scores.max(axis=0).T
            update_thresholds(rows, group_maxima)
            local_rows, columns = _pairs_meeting_threshold(
                grouped_scores, group_maxima, thresholds[rows]
            )
            scores = products[columns, local_rows]
        else:
            local_rows, columns, scores = _score_candidates(
                movies, active_queries, thresholds[rows], candidates, excluded_pairs
            )
            offsets = run_offsets(local_rows)
            group_maxima = np.full(
                (len(offsets) - 1, n_groups), -np.inf, dtype=np.float32
            )
            np.maximum.at(
                group_maxima,
                (offsets_to_row_indices(offsets), columns % n_groups),
                scores,
            )
            update_thresholds(rows[local_rows[offsets[:-1]]], group_maxima)
        rows, columns = rows[local_rows], columns + start
        is_candidate = (scores >= thresholds[rows]) & (
            is_other_cell[rows] | (ids[rows] < tile.mids[columns])
        )
        if match.limit is None:
            yield rows[is_candidate], columns[is_candidate]
        else:
            candidate_batches.append(
                (rows[is_candidate], columns[is_candidate], scores[is_candidate])
            )
    if candidate_batches:
        rows, columns, scores = map(np.concatenate, zip(*candidate_batches))
        meets_threshold = scores >= thresholds[rows]
        yield rows[meets_threshold], columns[meets_threshold]


def _project_onto_axis(
    vectors: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto ``axis`` and the norm of its orthogonal residual."""
    projections = vectors @ axis
    residuals = vectors - np.outer(projections, axis)
    return projections, np.sqrt(row_dot_products(residuals, residuals))


def _principal_axes(queries: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Return orthonormal basis columns, sorted by descending product of the query and movie second moments."""
    moments = [vectors.T @ vectors / len(vectors) for vectors in (queries, movies)]
    axes = np.linalg.eigh(sum(moments))[1]
    query_moments, movie_moments = (
        row_dot_products(axes.T @ moment, axes.T) for moment in moments
    )
    return axes[:, np.argsort(-query_moments * movie_moments)]


def _prefilter_pairs(
    tile: _MovieTile, run: int, queries: np.ndarray, thresholds: np.ndarray
) -> IndexPairs | None:
    """Return a run's (query, movie) pairs that may meet ``thresholds``, or None if the full product is cheaper."""
    if (prefilter := tile.sieve(run)) is None:
        return None
    (start, end), width = tile.runs[run], tile.width(run)
    packed = prefilter.queries(queries, thresholds, width)
    candidates = []
    n_candidates = 0
    n_scanned = 0
    for offset in range(0, end - start, PREFILTER_BATCH_SIZE):
        movies = prefilter.movies(slice(offset, offset + PREFILTER_BATCH_SIZE), width)
        rows, columns = extract_candidate_pairs(_products(movies, packed, 1)[0])
        candidates.append((rows, columns + offset))
        n_candidates = n_candidates + len(rows)
        n_scanned = n_scanned + len(movies) * len(queries)
        if too_many := n_candidates > MAX_CANDIDATE_FRACTION * n_scanned:
            break
    tile.adapt_width(run, (1 + n_candidates) / n_scanned)
    return None if too_many else tuple(map(np.concatenate, zip(*candidates)))


def _score_candidates(
    movies: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    pairs: IndexPairs,
    excluded_pairs: IndexPairs,
) -> tuple[np.ndarray, ...]:
    """Return the query, movie and score of each non-excluded pair that meets its threshold, sorted by query."""
    (rows, columns), scores = pairs, np.empty(len(pairs[0]), dtype=np.float32)
    for start in range(0, len(rows), RESCORE_BATCH_SIZE):
        batch = slice(start, start + RESCORE_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], movies[columns[batch]]
        )
    pair_keys, excluded_keys = (
        query * len(movies) + movie for query, movie in (pairs, excluded_pairs)
    )
    selected = np.flatnonzero(scores >= thresholds[rows])
    selected = selected[~np.isin(pair_keys[selected], excluded_keys)]
    selected = selected[np.argsort(pair_keys[selected])]
    return rows[selected], columns[selected], scores[selected]


def _products(
    movies: np.ndarray, queries: np.ndarray, groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (movie, query) score matrix, padded with -inf, and a view of it shaped (layer, group, query)."""
    groups = min(groups, len(movies))
    n_layers = -(-len(movies) // groups)
    scores = np.empty((n_layers * groups, len(queries)), dtype=movies.dtype)
    np.matmul(movies, queries.T, out=scores[: len(movies)])
    scores[len(movies) :] = -np.inf
    return scores, scores.reshape(n_layers, groups, len(queries))


def _pairs_meeting_threshold(
    grouped_scores: np.ndarray, group_maxima: np.ndarray, thresholds: np.ndarray
) -> IndexPairs:
    """Return the (query, movie) pairs whose score meets the query's threshold, sorted by query."""
    queries, groups = sparse_nonzero(group_maxima >= thresholds[:, None])
    hits, layers = sparse_nonzero(
        grouped_scores[:, groups, queries].T >= thresholds[queries, None]
    )
    return queries[hits], layers * grouped_scores.shape[1] + groups[hits]


def _build_probe_mask(queries: pa.Table, n_cells: int) -> np.ndarray:
    """Build a (cell, query) mask of the cells that each query probes."""
    if "cells" not in queries.column_names:
        return np.ones((1, queries.num_rows), dtype=bool)
    values, offsets = flatten(queries["cells"])
    cells = values.to_numpy()
    probe_mask = np.zeros((max(n_cells, cells.max() + 1), queries.num_rows), dtype=bool)
    probe_mask[cells, offsets_to_row_indices(offsets)] = True
    return probe_mask


def _exact_scores(
    queries: np.ndarray, movies: _MovieTile, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows))
    for start in range(0, len(rows), RESCORE_BATCH_SIZE):
        batch = slice(start, start + RESCORE_BATCH_SIZE)
        scores[batch] = row_dot_products(
            queries[rows[batch]], movies.vectors(columns[batch])
        )
    return scores


def _prepare_vectors(rows: pa.Table, cosine: bool) -> np.ndarray:
    matrix = to_matrix(rows["features"])
    return normalize_rows(matrix) if cosine else matrix.astype(np.float64)
