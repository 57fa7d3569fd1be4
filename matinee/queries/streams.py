"""Streaming ingestion jobs, each run until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matinee.operators.ranking import explode_ranked_lists
from matinee.operators.ratings import RATING_KEY, is_complete, explode_queues
from matinee.operators.skew import lookup_join
from matinee.plans.statistics import monthly_counts
from matinee.sources.feeds import folder_feed
from matinee.sources.warehouse import Warehouse
from matinee.streaming import accounts, logs, ratings, tags
from matinee.streaming.runner import await_all


def log_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payload from each rating line in the server log."""
    warehouse = Warehouse.scratch(spark, data_dir)
    await_all(
        logs.start_log_filter(warehouse, folder_feed(spark, data_dir, "server_log"))
    )
    return logs.read_forwarded_payloads(warehouse)


def log_event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating payloads into typed events; malformed ones have ``is_valid`` false and null event fields."""
    return read_parsed_payloads(
        _run_stream_to_completion(
            logs.start_event_parser, spark, data_dir, "server_log"
        )
    )


def read_parsed_payloads(warehouse: Warehouse) -> DataFrame:
    """Return all valid and malformed payloads that the event parser has processed so far."""
    payloads = warehouse.read("log_events").unionByName(
        warehouse.read("malformed_payloads"), allowMissingColumns=True
    )
    return payloads.select(
        "log_id",
        "payload",
        F.isnull("reason").alias("is_valid"),
        *RATING_KEY,
        "score",
        "ts"
    )


def rating_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rating events and return each upserted rating, flagging whether any of its events is still queued."""
    return summarize_rating_intake(
        _run_stream_to_completion(
            ratings.start_rating_intake, spark, data_dir, "rating_events"
        )
    )


def summarize_rating_intake(warehouse: Warehouse) -> DataFrame:
    """Summarize the rating events ingested so far per user and movie."""
    event_counts = (
        warehouse.read("rating_calls")
        .filter(is_complete())
        .groupBy(*RATING_KEY)
        .agg(F.count("*").alias("n_events"))
    )
    outcome = (
        F.when(F.col("n_stored") > 0, "updated").otherwise("inserted").alias("outcome")
    )
    outcomes = warehouse.read("rating_intake_pairs").select(*RATING_KEY, outcome)
    queued_mids = warehouse.read(ratings.QUEUES_TABLE).select(
        "uid", F.col("recents.mid").alias("queued")
    )
    joined = lookup_join(
        warehouse.read("ratings")
        .join(outcomes, RATING_KEY)
        .join(event_counts, RATING_KEY),
        queued_mids,
        "uid",
    )
    in_queue = F.array_contains("queued", F.col("mid")).alias("in_queue")
    return joined.select(*RATING_KEY, "score", "ts", "outcome", "n_events", in_queue)


def recent_queue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 40 most recent rating events."""
    return explode_queues(
        _run_stream_to_completion(
            ratings.start_recent_queues, spark, data_dir, "rating_events"
        ).read(ratings.QUEUES_TABLE)
    )


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts per movie and month, updated from the rating event stream."""
    return monthly_counts(
        _run_stream_to_completion(
            ratings.start_monthly_counts, spark, data_dir, "rating_events"
        )
    )


def stream_genre_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten top-rated movies, updated from the rating event stream."""
    warehouse = _run_stream_to_completion(
        ratings.start_genre_top, spark, data_dir, "rating_events"
    )
    return explode_ranked_lists(
        warehouse.read("genre_top"), "movies", "genre"
    ).withColumnRenamed("score", "mean_score")


def tag_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest tag events and return each search document's ``tags`` field with the number of tags added."""
    return summarize_tag_intake(
        _run_stream_to_completion(
            tags.start_tag_intake, spark, data_dir, "user_actions"
        )
    )


def summarize_tag_intake(warehouse: Warehouse) -> DataFrame:
    """Summarize the tag events ingested so far per movie."""
    added_counts = (
        warehouse.read("tag_calls")
        .filter(F.isnull("reason"))
        .groupBy("mid")
        .agg(F.count("*").alias("n_added"))
    )
    return (
        warehouse.read("search_documents")
        .select("mid", "tags")
        .join(added_counts, "mid", "left")
        .fillna({"n_added": 0})
    )


def search_index_tag_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings for the ``tags`` field, updated from the tag event stream."""
    warehouse = _run_stream_to_completion(
        tags.start_tag_index, spark, data_dir, "user_actions"
    )
    return warehouse.read("tag_postings").select("mid", "term", "tf", "field_len")


def account_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts after applying all registration and preference events."""
    return _run_stream_to_completion(
        accounts.start_account_intake, spark, data_dir, "user_actions"
    ).read("accounts")


def _run_stream_to_completion(
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    feed: str,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, data_dir)
    start(warehouse, folder_feed(spark, data_dir, feed)).awaitTermination()
    return warehouse
