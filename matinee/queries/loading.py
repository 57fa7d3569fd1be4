"""Ingestion queries for movie, rating and tag files, read from the ``import_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.ranking import explode_ranked_lists
from matinee.operators.serving import movie_details
from matinee.operators.similarities import StoredLists
from matinee.plans import loading, refresh
from matinee.plans.offline import load_similarities
from matinee.sources.warehouse import Warehouse


def import_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid line in the delivery with its rejection reason."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loading.validate_delivery(warehouse)
    return warehouse.read(loading.QUARANTINE_TABLE)


def strict_import_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file validation results for a strict import, where any invalid line rejects the whole file."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loading.import_strictly(warehouse)
    return warehouse.read("import_files")


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movies and return the catalog with each movie's outcome: inserted, replaced or kept."""
    warehouse = Warehouse.scratch(spark, data_dir)
    loading.merge_catalog(warehouse)
    movies = warehouse.read("movies").select("mid", "title", "released", "genres")
    return movies.join(warehouse.read("catalog_outcomes"), "mid")


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return a per-movie summary with one or two columns from each job."""
    warehouse = Warehouse.scratch(spark, data_dir)
    refresh.full_refresh(warehouse, run="first")
    return summarize_refreshed_catalog(warehouse)


def summarize_refreshed_catalog(warehouse: Warehouse) -> DataFrame:
    """Return each movie's tags, statistics, neighbor counts and user recommendation count after ``full_refresh``."""
    documents = warehouse.read("search_documents").select("mid", "title", "tags")
    summary = movie_details(documents, warehouse.read("mean_scores"))
    sources = {
        "genre": StoredLists(warehouse.read("content_neighbors")),
        "taste": load_similarities(warehouse),
    }
    for name, similarities in sources.items():
        summary = summary.join(
            similarities.counts().toDF("mid", f"n_similar_by_{name}"), "mid", "left"
        )
    user_counts = (
        explode_ranked_lists(warehouse.read("user_lists"), "movies")
        .groupBy("mid")
        .agg(F.count("*").alias("n_user_lists"))
    )
    return summary.join(user_counts, "mid", "left").fillna(0)


def loaded_catalog(warehouse: Warehouse) -> DataFrame:
    """Return each movie's title, genres, tags and rating count after ``load_catalog``."""
    counts = (
        warehouse.read("ratings_by_movie")
        .groupBy("mid")
        .agg(F.count("*").alias("n_ratings"))
    )
    documents = warehouse.read("search_documents").select(
        "mid", "title", "genres", "tags"
    )
    return documents.join(counts, "mid", "left").fillna({"n_ratings": 0})
