"""Rating statistics."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import statistics
from matinee.operators.ranking import explode_ranked_lists
from matinee.plans.statistics import mean_scores, publish_statistics, refresh_statistics
from matinee.session import checkpoint
from matinee.sources.warehouse import Warehouse, read_tables


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four statistics tables and return their union, with ``stat`` identifying the source table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_statistics(warehouse)
    no_group = F.lit("")

    def to_common_schema(
        stat: str, df: DataFrame, group: Column, value_col: str
    ) -> DataFrame:
        pos = F.col("pos") if "pos" in df.columns else F.lit(None).cast("int")
        return df.select(
            F.lit(stat).alias("stat"),
            group.alias("grp"),
            "mid",
            F.col(value_col).cast("double").alias("amount"),
            pos.alias("pos"),
        )

    stat_dfs = [
        to_common_schema(
            "count", warehouse.read("rating_counts"), no_group, "n_ratings"
        ),
        to_common_schema(
            "monthly", warehouse.read("monthly_counts"), F.col("yyyymm"), "n_ratings"
        ),
        to_common_schema("mean", warehouse.read("mean_scores"), no_group, "mean_score"),
        to_common_schema(
            "genre_top",
            explode_ranked_lists(warehouse.read("genre_top"), "movies", "genre"),
            F.col("genre"),
            "score",
        ),
    ]
    return reduce(DataFrame.union, stat_dfs)


def statistics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each affected movie's rating count and mean score before and after applying the rating events."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh_statistics(warehouse)
    return warehouse.read("score_refresh").withColumnsRenamed(
        {"n_ratings": "n_after", "mean_score": "mean_after"}
    )


def genre_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten top-rated movies as an array, their mean score range and its count of rated movies."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    genre_scores = checkpoint(
        statistics.genre_scores(movies, statistics.movie_scores(ratings))
    )
    movie_counts = genre_scores.groupBy("genre").agg(F.count("*").alias("n_movies"))
    return (
        statistics.genre_top(genre_scores)
        .join(movie_counts, "genre")
        .select(
            "genre",
            F.col("movies.mid").alias("mids"),
            F.element_at("movies.score", 1).alias("best_score"),
            F.element_at("movies.score", -1).alias("last_score"),
            "n_movies",
        )
    )


def best_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by mean score."""
    return statistics.rank_by_mean(mean_scores(Warehouse(spark, data_dir)))


def user_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's ratings in ten half-star bins."""
    return statistics.score_histogram(Warehouse(spark, data_dir).read("ratings"))
