"""Approximate nearest neighbor (ANN) search over latent vectors, for when exact search is too expensive.

Movies are clustered into cells of similar vectors, and each query probes only its most promising
cells. The number of probes needed depends on the data, so it is calibrated: a sample of queries is
searched exactly, and the probe count that reaches the target recall on that sample is used for all
queries. Vectors that cluster poorly therefore make the search slower, not less accurate. Scores are
always exact.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numbers import deterministic_uniform
from matinee.kernels.arrays import to_matrix
from matinee.kernels.dense import MatchCriteria
from matinee.operators import vectors
from matinee.operators.cells import CellIndex, build_cell_index
from matinee.operators.skew import lookup_join


@dataclass(frozen=True)
class AnnConfig:
    """ANN search settings: target recall, number of calibration queries, and movies per cell."""

    recall: float = 0.95
    measured_queries: int = 1000
    cell_size: int | None = None
    seed: int = 0


def user_lists(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    limit: int = vectors.USER_LIST_LENGTH,
    config: AnnConfig = AnnConfig(),
) -> DataFrame:
    """Return each user's approximate top ``movies`` with a score above 0."""
    users = user_factors.select(F.col("uid").alias("id"), "features")
    return approximate_matches(
        users, movie_factors, vectors.positive_match(limit), config
    ).toDF("uid", "movies")


def find_similar_pairs(
    movie_factors: DataFrame,
    threshold: float = vectors.SIMILARITY_THRESHOLD,
    config: AnnConfig = AnnConfig(recall=0.99),
) -> DataFrame:
    """Find nearly all ``mid, similar_mid, score`` with cosine similarity above ``threshold``, in both directions."""
    matches = approximate_matches(
        vectors.movies_as_queries(movie_factors),
        movie_factors,
        vectors.cosine_match(threshold),
        config,
    )
    return vectors.explode_symmetric_matches(matches).toDF(
        "mid", "similar_mid", "score"
    )


def approximate_matches(
    queries: DataFrame, movies: DataFrame, match: MatchCriteria, config: AnnConfig
) -> DataFrame:
    """Approximate ``vectors.find_exact_matches`` at roughly the target recall, with the same output schema."""
    n_queries = queries.count()
    if n_queries == 0 or movies.isEmpty():
        return queries.sparkSession.createDataFrame([], vectors.MATCHES_SCHEMA)
    index = build_cell_index(
        movies, queries, match.cosine, config.cell_size, config.seed
    )
    sampled_queries = queries.filter(
        deterministic_uniform(config.seed, "id") < config.measured_queries / n_queries
    )
    n_probes = _min_probes_for_recall(config.recall, index, sampled_queries, match)
    return vectors.find_matches_in_cells(
        queries, index, partial(index.cells.most_promising, n_probes), match
    )


def _min_probes_for_recall(
    recall: float, index: CellIndex, queries: DataFrame, match: MatchCriteria
) -> int:
    """Return the minimum number of cells to probe per query to reach ``recall`` on these queries."""
    cells = index.cells

    @F.arrow_udf("bigint")
    def required_probes(query: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array(cells.visits_needed(to_matrix(query), cell.to_numpy()))

    exact_matches = vectors.explode_matches(
        vectors.find_matches_with_pruning(queries, index, match)
    )
    exact_matches = lookup_join(
        exact_matches, index.movies.select("mid", "cell"), "mid"
    ).join(queries, "id")
    # Collects at most one row per cell to the driver.
    counts = sorted(
        exact_matches.groupBy(required_probes("features", "cell").alias("visits"))
        .count()
        .collect()
    )
    cumulative_counts = list(accumulate(count for _, count in counts))
    return next(
        (
            n_probes
            for (n_probes, _), n_found in zip(counts, cumulative_counts)
            if n_found >= recall * cumulative_counts[-1]
        ),
        1,
    )
