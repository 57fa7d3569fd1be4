"""Cluster movie vectors into index cells with MLlib's k-means."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.kernels.arrays import from_matrix
from matinee.kernels.cells import (
    CellStats,
    CellSelector,
    compared_vectors,
    estimate_probe_fraction,
)
from matinee.kernels.dense import MatchCriteria
from matinee.operators.tiles import Batches, num_blocks, element_at_index
from matinee.session import checkpoint

REFINEMENT_ITERATIONS = 6
# Vectors sampled per side to decide whether an index is worthwhile. Affects only the strategy, never the results.
VECTOR_SAMPLE_SIZE = 4096
# Small cells are less efficient to search than whole blocks, so an index only helps if queries prune most cells.
MAX_PROBE_FRACTION = 0.3


@dataclass(frozen=True)
class CellIndex:
    """The ``movies`` with their assigned ``cell``, and the per-cell statistics used to route queries."""

    movies: DataFrame
    cells: CellStats

    def blocks(self, block_size: int) -> DataFrame:
        """Assign each movie to a ``block``. A large cell spans several blocks."""
        position = element_at_index(self.cells.starts, "cell") + F.pmod(
            F.xxhash64("mid"), element_at_index(self.cells.sizes, "cell")
        )
        return self.movies.withColumn(
            "block", F.floor(position / block_size).cast("int")
        )

    def route(
        self, queries: DataFrame, selector: CellSelector, block_size: int
    ) -> DataFrame:
        """Return one row per query and probed ``block``, with the ``cells`` selected in that block."""
        schema = f"{queries.schema.toNullable().toDDL()}, block int, cells array<int>"
        return queries.mapInArrow(
            partial(self.cells.route, selector, block_size), schema
        ).drop("cell", "floor")


def build_cell_index(
    movies: DataFrame,
    queries: DataFrame,
    cosine: bool,
    cell_size: int | None = None,
    seed: int = 0,
) -> CellIndex:
    """Cluster all movies into cells of about ``cell_size`` movies each. Requires at least one movie.

    The default size, half the square root of the movie count, balances the cost of selecting and searching cells.
    For dot products, the distance between two movies reflects how differently the ``queries`` score them, so that a
    cell's centroid predicts its members' scores well.
    """
    n_movies = movies.count()
    n_cells = max(2, num_blocks(n_movies, cell_size or math.sqrt(n_movies) / 2))
    point = vector = _vector_column(partial(compared_vectors, cosine=cosine))
    if not cosine and (moment_sqrt := _query_moment_sqrt(queries)) is not None:
        point = _vector_column(
            lambda features: compared_vectors(features, cosine) @ moment_sqrt
        )
    points = checkpoint(movies.select("mid", "features", point.alias("point")))
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cell",
        k=n_cells,
        initMode="random",
        maxIter=REFINEMENT_ITERATIONS,
    )
    clustered = checkpoint(
        kmeans.setSeed(seed).fit(points).transform(points).drop("point")
    )

    # This collect and the one below return only one row per cell.
    centroids = (
        clustered.groupBy("cell").agg(F.count("*"), Summarizer.mean(vector)).collect()
    )
    sizes = np.zeros(n_cells, np.int64)
    means = np.zeros((n_cells, len(centroids[0][2])))
    radii = np.zeros(n_cells)
    for cell, size, mean in centroids:
        sizes[cell], means[cell] = size, mean.toArray()

    @F.arrow_udf("double")
    def distance_to_centroid(features: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array(
            np.linalg.norm(
                compared_vectors(features, cosine) - means[cell.to_numpy()], axis=1
            )
        )

    for cell, radius in (
        clustered.groupBy("cell")
        .agg(F.max(distance_to_centroid("features", "cell")))
        .collect()
    ):
        radii[cell] = radius
    return CellIndex(clustered, CellStats(cosine, means, radii, sizes))


def should_use_cell_index(
    movies: DataFrame, queries: DataFrame, match: MatchCriteria
) -> bool:
    """Check whether movies cluster tightly enough for queries to prune most cells. Requires at least two movies."""
    samples = sample_vectors(queries, "id", match.cosine), sample_vectors(
        movies, "mid", match.cosine
    )
    return (
        estimate_probe_fraction(*samples, match.floor, match.limit is not None)
        <= MAX_PROBE_FRACTION
    )


def sample_vectors(df: DataFrame, key: str, cosine: bool) -> np.ndarray:
    """Return a bounded sample of vectors prepared for comparison. The sample is independent of partitioning."""
    sample = df.orderBy(F.xxhash64(F.lit(key), key)).limit(VECTOR_SAMPLE_SIZE)
    return compared_vectors(sample.select("features").toArrow()["features"], cosine)


def _vector_column(transform: Callable[[pa.Array], np.ndarray]) -> Column:
    @F.arrow_udf("array<double>")
    def transform_features(features: pa.Array) -> pa.Array:
        return from_matrix(transform(features))

    return array_to_vector(transform_features("features"))


def _query_moment_sqrt(queries: DataFrame) -> np.ndarray | None:
    """Return a square root of the normalized queries' second-moment matrix, or None if there are no queries."""

    def compute_moments(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = compared_vectors(batch["features"], cosine=True)
            yield pa.record_batch(
                {"moments": from_matrix((unit_vectors.T @ unit_vectors).reshape(1, -1))}
            )

    partial_moments = queries.select("features").mapInArrow(
        compute_moments, "moments array<double>"
    )
    total = (
        partial_moments.groupBy(F.size("moments"))
        .agg(Summarizer.sum(array_to_vector(F.col("moments"))))
        .first()
    )
    if total is None:
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(
        total[1].toArray().reshape(math.isqrt(total[0]), -1)
    )
    return eigenvectors * np.sqrt(eigenvalues.clip(min=0))
