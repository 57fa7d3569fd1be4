"""Jobs that train the latent-factor model and publish its recommendations and similarities."""

import logging
from collections.abc import Sequence

from matinee.operators import als, evaluation, vectors
from matinee.operators.als import ITERATIONS
from matinee.operators.rating_blocks import Setting
from matinee.operators.similarities import ModelCosines, Similarities, StoredLists
from matinee.operators.vectors import SIMILARITY_THRESHOLD, USER_LIST_LENGTH
from matinee.plans.maintenance import split_ratings
from matinee.sources.warehouse import Release, Warehouse

log = logging.getLogger(__name__)

GRID_RANKS = (50, 100, 200)
GRID_REGS = (0.0001, 0.001, 0.1)

TOP_SIMILAR_TABLE = "top_similar_movies"
# Metadata key for the similarity threshold. Set only while similarities are computed from factors, not stored lists.
MODEL_THRESHOLD = "similarities/model_threshold"


def train_model(
    warehouse: Warehouse,
    *,
    rank: int = Setting.rank,
    reg: float = Setting.reg,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> None:
    """Fit the model to all ratings and publish ``user_factors`` and ``movie_factors``."""
    factors = als.fit(warehouse.read("ratings"), [Setting(rank, reg)], iterations, seed)
    with warehouse.release() as release:
        _write_factors(release, factors)


def recommend_offline(
    warehouse: Warehouse,
    *,
    rank: int = Setting.rank,
    reg: float = Setting.reg,
    iterations: int = ITERATIONS,
    seed: int = 0,
    user_limit: int = USER_LIST_LENGTH,
    neighbor_limit: int | None = None,
    above: float = SIMILARITY_THRESHOLD,
) -> None:
    """Fit the model and atomically publish its factors, ``user_lists`` and movie similarities.

    Downstream jobs then compute similarities from the factors, as if every pair over the threshold ``above`` were
    materialized. If ``neighbor_limit`` is set, each movie's top neighbors are also written to ``top_similar_movies``.
    """
    factors = als.fit(warehouse.read("ratings"), [Setting(rank, reg)], iterations, seed)
    with warehouse.release() as release:
        _write_factors(release, factors)
        user_factors = release.read("user_factors")
        movie_factors = release.read("movie_factors")
        release.replace(
            "user_lists",
            vectors.user_lists(
                user_factors, movie_factors, user_limit
            ).sortWithinPartitions("uid"),
        )
        release.marks[MODEL_THRESHOLD] = above
        if neighbor_limit is not None:
            top_neighbors = vectors.similar_movies(movie_factors, above, neighbor_limit)
            release.replace(
                TOP_SIMILAR_TABLE, top_neighbors.sortWithinPartitions("mid")
            )


def tune_model(
    warehouse: Warehouse,
    *,
    ranks: Sequence[int] = GRID_RANKS,
    regs: Sequence[float] = GRID_REGS,
    iterations: int = ITERATIONS,
    seed: int = 0,
    random_split: bool = False,
) -> Setting:
    """Grid-search rank and regularization, publish holdout RMSE to ``model_tuning`` and return the best setting.

    The holdout set is a deterministic 20% of user-movie pairs, or a random 20% of rows if ``random_split`` is set.
    """
    if random_split:
        split_ratings(warehouse, seed=seed)
        training = warehouse.read("train_ratings")
        test = warehouse.read("test_ratings")
    else:
        training, test = evaluation.hold_out(warehouse.read("ratings"))
    grid = [Setting(rank, reg) for rank in ranks for reg in regs]
    warehouse.publish(
        model_tuning=evaluation.compare_settings(training, test, grid, iterations, seed)
    )
    best = warehouse.read("model_tuning").filter("is_best").first()
    log.info(
        "best setting: rank %s, penalty %s, held-out error %s",
        best["n_factors"],
        best["reg"],
        best["rmse"],
    )
    return Setting(best["n_factors"], best["reg"])


def tune_and_publish(
    warehouse: Warehouse,
    *,
    ranks: Sequence[int] = GRID_RANKS,
    regs: Sequence[float] = GRID_REGS,
    iterations: int = ITERATIONS,
    seed: int = 0,
) -> None:
    """Tune hyperparameters, refit the best model on all ratings, and publish its factors and ``user_lists``."""
    best_params = tune_model(
        warehouse, ranks=ranks, regs=regs, iterations=iterations, seed=seed
    )
    factors = als.fit(warehouse.read("ratings"), [best_params], iterations, seed)
    with warehouse.release() as release:
        _write_factors(release, factors)
        recommendations = vectors.user_lists(
            release.read("user_factors"), release.read("movie_factors")
        )
        release.replace("user_lists", recommendations.sortWithinPartitions("uid"))


def retrain_model(
    warehouse: Warehouse, *, reg: float = Setting.reg, iterations: int = ITERATIONS
) -> None:
    """Warm-start training from the stored movie factors and write per-iteration metrics to ``model_convergence``."""
    factors, convergence = als.refit(
        warehouse.read("ratings"), warehouse.read("movie_factors"), reg, iterations
    )
    with warehouse.release() as release:
        _write_factors(release, factors)
        release.replace("model_convergence", convergence)


def fold_in_users(
    warehouse: Warehouse, *, reg: float = Setting.reg, limit: int = USER_LIST_LENGTH
) -> None:
    """Publish ``new_user_factors`` and ``new_user_lists`` for users in ``rating_events`` missing from the model."""
    movie_factors = warehouse.read("movie_factors")
    new_user_factors = als.fold_in(
        warehouse.read("rating_events"),
        warehouse.read("user_factors"),
        movie_factors,
        reg,
    )
    with warehouse.release() as release:
        release.replace("new_user_factors", new_user_factors)
        release.replace(
            "new_user_lists",
            vectors.user_lists(release.read("new_user_factors"), movie_factors, limit),
        )


def publish_user_lists(
    warehouse: Warehouse, *, limit: int = USER_LIST_LENGTH, unseen_only: bool = False
) -> None:
    """Publish ``user_lists`` from the stored model, optionally excluding movies the user has already rated."""
    seen = warehouse.read("ratings") if unseen_only else None
    recommendations = vectors.user_lists(
        warehouse.read("user_factors"), warehouse.read("movie_factors"), limit, seen
    )
    warehouse.publish(user_lists=recommendations.sortWithinPartitions("uid"))


def publish_similar_movies(
    warehouse: Warehouse,
    *,
    above: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
) -> None:
    """Materialize the full neighbor lists as ``similar_movies``. A running online job reloads them automatically.

    If ``limit`` is set, the truncated lists go to ``top_similar_movies`` instead, so no job treats them as complete.
    """
    neighbors = vectors.similar_movies(
        warehouse.read("movie_factors"), above, limit
    ).sortWithinPartitions("mid")
    with warehouse.release() as release:
        release.replace(
            "similar_movies" if limit is None else TOP_SIMILAR_TABLE, neighbors
        )
        if limit is None:
            release.marks[MODEL_THRESHOLD] = None


def use_model_similarities(
    warehouse: Warehouse, *, above: float = SIMILARITY_THRESHOLD
) -> None:
    """Configure all jobs to compute similarities from the stored factors without materializing neighbor lists."""
    with warehouse.release() as release:
        release.marks[MODEL_THRESHOLD] = above


def load_similarities(warehouse: Warehouse) -> Similarities:
    """Return the most recently published source of movie similarities."""
    return load_versioned_similarities(warehouse)[0]


def load_versioned_similarities(warehouse: Warehouse) -> tuple[Similarities, int]:
    """Return the most recently published similarity source and the version of its underlying table."""
    threshold = warehouse.mark(MODEL_THRESHOLD)
    table = warehouse.table("similar_movies" if threshold is None else "movie_factors")
    df = table.rows(warehouse.spark)
    return (
        StoredLists(df) if threshold is None else ModelCosines(df, threshold)
    ), table.version


def _write_factors(release: Release, factors: als.Factors) -> None:
    release.replace("user_factors", factors.user_factors)
    release.replace("movie_factors", factors.movie_factors)
