"""Full-text indexing and search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators import fuzzy, search
from matinee.plans.search import (
    pooled_index,
    publish_search_documents,
    publish_search_index,
    search_index,
)
from matinee.sources.warehouse import Warehouse, read_tables


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one search document per movie, with its distinct tags concatenated."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_search_documents(warehouse)
    return warehouse.read("search_documents")


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the search index and return the postings for all six fields."""
    warehouse = Warehouse.scratch(spark, data_dir)
    publish_search_index(warehouse)
    return warehouse.read("search_postings")


def search_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return BM25 term statistics for the title and description fields."""
    stats = search_index(Warehouse(spark, data_dir), search.SEARCH_FIELDS).term_stats()
    return stats.filter(F.col("field_name").isin(*search.SEARCH_FIELDS))


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by BM25 score for each text search request."""
    warehouse = Warehouse(spark, data_dir)
    return search.search(
        warehouse.read("search_requests"), search_index(warehouse, search.SEARCH_FIELDS)
    )


def more_like_this_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 25 terms per movie, ranked by TF-IDF weight."""
    index = pooled_index(Warehouse(spark, data_dir))
    return search.describing_terms(index).select("mid", "pos", "term", "weight")


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by text similarity for each movie in a ``like`` request."""
    warehouse = Warehouse(spark, data_dir)
    return search.more_like(
        warehouse.read("search_requests").filter(F.col("kind") == "like"),
        pooled_index(warehouse),
    )


def fuzzy_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 movies for each genre search request, matched by edit distance."""
    return fuzzy.search_by_genre(
        *read_tables(spark, data_dir, "search_requests", "movies")
    )


def fuzzy_genre_search_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fuzzy genre search, counting a transposition of adjacent characters as one edit."""
    return fuzzy.search_by_genre(
        *read_tables(spark, data_dir, "search_requests", "movies"), swaps=True
    )
