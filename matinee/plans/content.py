"""Jobs for the content-based recommender."""

from pyspark.sql import DataFrame

from matinee.operators import content
from matinee.operators.vectors import SIMILARITY_THRESHOLD
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Warehouse

CLASS_THRESHOLD = "content_classes/threshold"
CLASS_BUCKETS = "content_classes/buckets"


def publish_content_similarity(
    warehouse: Warehouse,
    *,
    above: float = SIMILARITY_THRESHOLD,
    limit: int | None = None,
    buckets: int | None = None
) -> None:
    """Publish ``content_neighbors``: each movie's neighbors in descending order of genre similarity.

    Lists are truncated only if ``limit`` is set. With ``buckets``, genres are hashed into that many
    dimensions, which needs no vocabulary but can cause collisions between unrelated genres.
    """
    warehouse.publish(
        content_neighbors=content.similar_by_genre(
            warehouse.read("movies"), above, limit, buckets
        )
    )


def publish_content_profiles(
    warehouse: Warehouse,
    *,
    above: float = SIMILARITY_THRESHOLD,
    buckets: int | None = None
) -> None:
    """Publish one full neighbor list per distinct genre profile as ``content_profile_lists``.

    ``content_profiles`` maps each movie to its profile. The output stays small when many movies share the same genres.
    """
    members, neighbor_lists = content.profile_lists(
        warehouse.read("movies"), above, None, buckets
    )
    warehouse.publish(
        content_profiles=members.sortWithinPartitions("mid"),
        content_profile_lists=neighbor_lists.sortWithinPartitions("profile"),
    )


def profile_neighbors(warehouse: Warehouse, mids: DataFrame | None = None) -> DataFrame:
    """Return ``neighbors`` from the content profile tables for ``mids``, or for all movies if omitted."""
    members = warehouse.read("content_profiles")
    neighbor_lists = warehouse.read("content_profile_lists")
    if mids is not None:
        members = KeyFilter(mids, "mid").rows_of(members)
        neighbor_lists = KeyFilter(members, "profile").narrow(neighbor_lists)
    return content.lists_of_members(members, neighbor_lists)


def publish_content_classes(
    warehouse: Warehouse,
    *,
    above: float = SIMILARITY_THRESHOLD,
    buckets: int = content.BUCKETS
) -> None:
    """Publish ``content_classes``, which represents hashed-genre neighbor lists in one row per movie.

    Each row holds the movie's equivalence class and neighbor count. Use ``class_neighbors`` to read the full lists.
    """
    classes = content.hashed_classes(warehouse.read("movies"), above, buckets)
    with warehouse.release() as release:
        release.replace("content_classes", classes.sortWithinPartitions("mid"))
        release.marks.update({CLASS_THRESHOLD: above, CLASS_BUCKETS: buckets})


def class_neighbors(warehouse: Warehouse, mids: DataFrame | None = None) -> DataFrame:
    """Return full ``neighbors`` lists from ``content_classes`` for ``mids``, or for all movies if omitted."""
    classes = warehouse.read("content_classes")
    query_movies = classes if mids is None else KeyFilter(mids, "mid").rows_of(classes)
    return content.lists_of_classes(
        query_movies,
        classes,
        warehouse.mark(CLASS_THRESHOLD),
        warehouse.mark(CLASS_BUCKETS),
    )


def publish_genre_features(
    warehouse: Warehouse, *, buckets: int = content.BUCKETS
) -> None:
    """Publish each movie's hashed TF-IDF vector as ``genre_features``, and in sparse form as ``genre_buckets``."""
    movies = warehouse.read("movies")
    with warehouse.release() as release:
        release.replace("genre_buckets", content.bucket_weights(movies, buckets))
        release.replace(
            "genre_features",
            content.bucket_vectors(movies, release.read("genre_buckets"), buckets),
        )
