"""Batch queries that build the site's lists and pages for all movies, accounts or requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import blend, content, serving, tags, vectors
from matinee.plans import statistics
from matinee.plans.offline import load_similarities
from matinee.plans.online import online_lists
from matinee.plans.serving import (
    publish_guess_lists,
    publish_movie_pages,
    publish_shelves,
    shared_sources,
)
from matinee.session import checkpoint
from matinee.sources.warehouse import Warehouse, read_tables

LIST_LENGTH = 100


def hot_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by latest month, then rating count, dropping any no longer in the catalogue."""
    warehouse = Warehouse(spark, data_dir)
    counts, scores = statistics.get_counts_and_scores(warehouse)
    entries = serving.with_summary(
        serving.hot(counts, LIST_LENGTH),
        serving.movie_details(warehouse.read("movies"), scores),
    )
    return entries.select("pos", "mid", "yyyymm", "n_ratings", "title", "mean_score")


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by all-time rating count, dropping any no longer in the catalogue."""
    warehouse = Warehouse(spark, data_dir)
    entries = serving.most_rated(statistics.mean_scores(warehouse), LIST_LENGTH)
    return entries.join(warehouse.read("movies"), "mid").select(
        "pos", "mid", "n_ratings", "title", "mean_score"
    )


def newest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently released movies among those with a valid release date."""
    warehouse = Warehouse(spark, data_dir)
    entries = serving.movie_details(
        serving.newest(warehouse.read("movies"), LIST_LENGTH),
        statistics.mean_scores(warehouse),
    )
    return entries.select("pos", "mid", "title", "release_date", "mean_score")


def home_page_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ``hot``, ``most_rated`` and ``new`` shelves, with six movies each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_shelves(warehouse)
    return warehouse.read("home_shelves")


def movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's catalogue fields with its rating count and mean score."""
    return _load_movie_details(Warehouse(spark, data_dir))


def movie_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each movie's page: mean score, up to six similar movies, and tags."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_movie_pages(warehouse)
    return warehouse.read("movie_pages").select(
        "mid", "title", "mean_score", "similar_mids", "tags"
    )


def similar_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six movies in each stored similarity list, with titles and mean scores."""
    warehouse = Warehouse(spark, data_dir)
    neighbors = serving.closest_movies(warehouse.read("similar_movies"))
    entries = serving.with_summary(
        neighbors, _load_movie_details(warehouse), "similar_mid"
    )
    return entries.select("mid", "pos", "similar_mid", "score", "title", "mean_score")


def user_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies each account has rated, with the score it gave."""
    return serving.rated_movies(
        *read_tables(spark, data_dir, "accounts", "ratings", "movies")
    )


def movie_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's tags ranked by timestamp, oldest first."""
    return tags.rank_tags_by_time(Warehouse(spark, data_dir).read("movie_tags"))


def user_movie_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags per account and movie, oldest first."""
    return tags.account_tags(*read_tables(spark, data_dir, "accounts", "movie_tags"))


def genre_top_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies in the requested genre for each genre request."""
    warehouse = Warehouse(spark, data_dir)
    results = serving.answer_genre_requests(
        warehouse.read("search_requests"), statistics.genre_top(warehouse)
    )
    return results.withColumnRenamed("score", "mean_score")


def cold_start_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies in one preferred genre for each account with no ratings."""
    warehouse = Warehouse(spark, data_dir)
    recommendations = serving.cold_start_lists(
        warehouse.read("accounts"),
        warehouse.read("ratings"),
        statistics.genre_top(warehouse),
    )
    return recommendations.select(
        "username", "pos", "genre", "mid", F.col("score").alias("mean_score")
    )


def wish_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend six movies per account from the stored model, falling back to a preferred genre, then popularity."""
    warehouse = Warehouse(spark, data_dir)
    limit = serving.SHELF_LENGTH
    if warehouse.find("user_lists"):
        predictions = warehouse.read("user_lists")
    else:
        predictions = vectors.user_lists(
            warehouse.read("user_factors"), warehouse.read("movie_factors"), limit
        )
    fallbacks = statistics.genre_top(warehouse), statistics.mean_scores(warehouse)
    return serving.lists_with_fallback(
        warehouse.read("accounts"), predictions, "model", *fallbacks, limit
    )


def online_shelves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top six online recommendations, with titles and mean scores."""
    warehouse = Warehouse(spark, data_dir)
    return serving.account_shelves(
        warehouse.read("accounts"),
        online_lists(warehouse),
        _load_movie_details(warehouse),
    )


def hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 entries from three weighted candidate lists, seeded by their latest rating event."""
    return blend.blend(LIST_LENGTH, **_build_candidate_lists(spark, data_dir))


def hybrid_blend_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the ``hybrid_blend`` candidate lists by normalizing each and summing the weighted scores per movie."""
    candidates = _build_candidate_lists(spark, data_dir)
    candidates["online"] = candidates["online"].withColumn("score", F.col("similarity"))
    return blend.blend_merged(LIST_LENGTH, **candidates)


def site_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top 100 similar-movie, more-like-this and online candidates by weighted raw score."""
    warehouse = Warehouse(spark, data_dir)
    users, sources = shared_sources(warehouse, warehouse.read("accounts"), LIST_LENGTH)
    return blend.for_everyone(blend.blend(LIST_LENGTH, **sources), users)


def guess_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each account's "you may like" recommendations with their ``source``."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_guess_lists(warehouse)
    return warehouse.read("guess_lists")


def _load_movie_details(tables: Warehouse) -> DataFrame:
    return serving.movie_details(tables.read("movies"), statistics.mean_scores(tables))


def _build_candidate_lists(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    events, movies, ratings = read_tables(
        spark, data_dir, "rating_events", "movies", "ratings"
    )
    seeds = checkpoint(blend.event_seeds(events))
    similarities = load_similarities(Warehouse(spark, data_dir))
    genre_similarities = content.similar_by_genre(
        movies, limit=LIST_LENGTH, owners=seeds.select(F.col("seed_mid").alias("mid"))
    )
    return {
        "cf": blend.seed_neighbors(seeds, similarities, LIST_LENGTH),
        "content": blend.seed_entries(seeds, genre_similarities),
        "online": blend.unseen_seed_neighbors(seeds, similarities, ratings),
    }
