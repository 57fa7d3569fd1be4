"""Jobs that publish rating statistics, and accessors for downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators import statistics
from matinee.operators.ratings import aggregate_pair_state, is_complete
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Warehouse


def publish_statistics(
    warehouse: Warehouse, *, genre_list_length: int = statistics.GENRE_LIST_LENGTH
) -> None:
    """Publish ``rating_counts``, ``monthly_counts``, ``mean_scores`` and ``genre_top``."""
    counts, scores = statistics.counts_and_scores(warehouse.read("ratings"))
    with warehouse.release() as release:
        release.replace("monthly_counts", counts.sortWithinPartitions("mid", "yyyymm"))
        release.replace("mean_scores", scores.sortWithinPartitions("mid"))
        release.replace("rating_counts", scores.select("mid", "n_ratings"))
        genre_scores = statistics.genre_scores(warehouse.read("movies"), scores)
        release.replace(
            "genre_top", statistics.genre_top(genre_scores, genre_list_length)
        )


def refresh_statistics(warehouse: Warehouse) -> None:
    """Update ``mean_scores`` for the movies in ``rating_events``, as if those events had been applied.

    The update is idempotent because values are computed only from the ratings and events, never from
    the target table. ``score_refresh`` records the values before and after.
    """
    ratings = warehouse.read("ratings")
    events = warehouse.read("rating_events").filter(is_complete())
    if warehouse.find("mean_scores") is None:
        warehouse.publish(mean_scores=statistics.movie_scores(ratings))
    affected_ratings = KeyFilter(events, "mid").rows_of(ratings)
    deltas = statistics.compute_score_deltas(
        aggregate_pair_state(events, affected_ratings)
    )
    with warehouse.release() as release:
        release.replace(
            "score_refresh",
            statistics.apply_score_deltas(
                statistics.movie_scores(affected_ratings), deltas
            ),
        )
        refreshed = release.read("score_refresh")
        release.upsert(
            "mean_scores", refreshed.select("mid", "n_ratings", "mean_score"), ["mid"]
        )
        if warehouse.find("rating_counts"):
            release.upsert(
                "rating_counts", refreshed.select("mid", "n_ratings"), ["mid"]
            )


def mean_scores(warehouse: Warehouse) -> DataFrame:
    """Return the published rating count and mean score per movie, computing them if the table is missing."""
    if warehouse.find("mean_scores"):
        return warehouse.read("mean_scores")
    return statistics.movie_scores(warehouse.read("ratings"))


def monthly_counts(warehouse: Warehouse) -> DataFrame:
    """Return the published rating counts per movie and month, computing them if the table is missing."""
    if warehouse.find("monthly_counts"):
        return warehouse.read("monthly_counts").filter(F.col("n_ratings") > 0)
    return statistics.monthly_counts(warehouse.read("ratings"))


def get_counts_and_scores(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return monthly counts and mean scores, scanning the ratings at most once."""
    if warehouse.find("monthly_counts") or warehouse.find("mean_scores"):
        return monthly_counts(warehouse), mean_scores(warehouse)
    return statistics.counts_and_scores(warehouse.read("ratings"))


def genre_top(warehouse: Warehouse) -> DataFrame:
    """Return the published top movies per genre, computing them if the table is missing."""
    if warehouse.find("genre_top"):
        return warehouse.read("genre_top")
    return statistics.genre_top(
        statistics.genre_scores(warehouse.read("movies"), mean_scores(warehouse))
    )
