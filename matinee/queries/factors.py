"""Evaluation, recommendation and similarity queries on the stored latent-factor model."""

from pyspark.sql import DataFrame, SparkSession

from matinee.operators import approximate, evaluation, vectors
from matinee.operators.ranking import explode_ranked_lists, explode_neighbors
from matinee.plans import offline
from matinee.sources.warehouse import Warehouse, read_tables

TOP_NEIGHBORS = 20


def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE on the ratings."""
    return evaluation.evaluate(
        *read_tables(spark, data_dir, "ratings", "user_factors", "movie_factors")
    )


def factor_user_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's top 20 movies by predicted score, including those already rated."""
    warehouse = Warehouse.scratch(spark, data_dir)
    offline.publish_user_lists(warehouse)
    return explode_ranked_lists(warehouse.read("user_lists"), "movies", "uid")


def factor_user_lists_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 20 movies, excluding those already rated."""
    user_factors, movie_factors, ratings = read_tables(
        spark, data_dir, "user_factors", "movie_factors", "ratings"
    )
    return explode_ranked_lists(
        vectors.user_lists(user_factors, movie_factors, seen=ratings), "movies", "uid"
    )


def factor_user_lists_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's approximate top 20 movies (about 95% recall) without scoring every movie."""
    recommendations = approximate.user_lists(
        *read_tables(spark, data_dir, "user_factors", "movie_factors")
    )
    return explode_ranked_lists(recommendations, "movies", "uid").select(
        "uid", "mid", "score", "pos"
    )


def factor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return all movie pairs with cosine similarity above 0.6."""
    warehouse = Warehouse.scratch(spark, data_dir)
    offline.publish_similar_movies(warehouse)
    return explode_neighbors(warehouse.read("similar_movies")).select(
        "mid", "similar_mid", "score", "pos"
    )


def factor_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie pairs with cosine similarity above 0.6 (about 99% recall) without an all-pairs comparison."""
    return approximate.find_similar_pairs(
        Warehouse(spark, data_dir).read("movie_factors")
    )


def factor_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbors by cosine similarity, with no threshold."""
    movie_factors = Warehouse(spark, data_dir).read("movie_factors")
    return explode_neighbors(
        vectors.similar_movies(movie_factors, above=None, limit=TOP_NEIGHBORS)
    )
