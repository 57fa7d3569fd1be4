"""Queries that apply batches of events to the warehouse tables, or rewrite those tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.operators.accounts import new_uid, count_name_hash_collisions
from matinee.operators.ratings import normalize_ts_to_seconds
from matinee.plans import calls, maintenance
from matinee.sources.warehouse import Warehouse


def rating_times_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with timestamps normalized to seconds, regardless of the stored unit."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.normalize_rating_times(warehouse)
    return warehouse.read("normalized_ratings")


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored rating for each user-movie pair in ``rating_events``, using ratings clustered by key."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.arrange_ratings(warehouse)
    return maintenance.look_up_ratings(warehouse, warehouse.read("rating_events"))


def movie_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the title, ratings and tags of each movie in a ``like`` request, using tables clustered by movie."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.arrange_by_movie(warehouse)
    return maintenance.look_up_movies(
        warehouse, warehouse.read("search_requests").filter(F.col("kind") == "like")
    )


def event_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating event formatted as a web-tier log line."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.export_event_log(warehouse, folder=warehouse.folder / "event_log_text")
    return warehouse.read("event_log")


def rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating events and return the ratings, with one row per user-movie pair."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.upsert_ratings(warehouse)
    return warehouse.read("ratings")


def remove_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal events and return the remaining ratings."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.remove_ratings(warehouse)
    return warehouse.read("ratings")


def remove_movies_and_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every original movie and account, flagging those deleted by the removal events."""
    before = Warehouse(spark, data_dir)
    after = Warehouse.scratch(spark, data_dir)
    maintenance.remove_movies_and_accounts(after)

    def flag_removed_rows(table: str, key: str) -> DataFrame:
        remaining_keys = after.read(table).select(key, F.lit(True).alias("is_kept"))
        joined = before.read(table).join(remaining_keys, key, "left")
        return joined.select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("row_key"),
            F.isnull("is_kept").alias("is_removed"),
        )

    return flag_removed_rows("movies", "mid").union(
        flag_removed_rows("accounts", "username")
    )


def tag_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new tags and return the tag table with timestamps in seconds."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.append_tags(warehouse)
    is_new = F.isnotnull("action_id").alias("is_new")
    return normalize_ts_to_seconds(warehouse.read("movie_tags")).select(
        "uid", "mid", "tag", "ts", is_new
    )


def register_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each registration, with the user ID if an account was created."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.register_accounts(warehouse)
    uid = F.when(F.col("outcome") == "created", new_uid())
    return warehouse.read(calls.ACCOUNT_EVENTS_TABLE).select(
        "action_id", "username", "outcome", uid.alias("uid")
    )


def preference_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch of genre preferences and return the resulting accounts table."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.update_preferences(warehouse)
    return warehouse.read("accounts")


def user_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all registration, preference, tag and removal actions in order and return the outcome of each."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.apply_user_actions(warehouse)
    return warehouse.read("action_outcomes")


def username_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each username's hash (the user ID the web tier would derive) and the number of usernames sharing it."""
    return count_name_hash_collisions(Warehouse(spark, data_dir).read("accounts"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings labeled with their subset in a random 80/20 train/test split."""
    warehouse = Warehouse.scratch(spark, data_dir)
    maintenance.split_ratings(warehouse)
    train, test = (
        warehouse.read(f"{name}_ratings").withColumn("subset", F.lit(name))
        for name in ("train", "test")
    )
    return train.union(test)
