"""Upserts and deletes for the movie catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators.ranking import top_n_per_group
from matinee.operators.skew import lookup_join
from matinee.schemas import MOVIE_COLUMNS


def delivered_movies(df: DataFrame) -> DataFrame:
    """Deduplicate valid movie rows by ``mid``, keeping the row with the highest ``line_id``."""
    return top_n_per_group(df, ["mid"], [F.desc("line_id")], 1).select(*MOVIE_COLUMNS)


def upsert_movies(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming movies into the catalog, replacing entire rows, and add each movie's ``outcome``."""
    unchanged = stored.join(incoming, "mid", "left_anti").select(
        *MOVIE_COLUMNS, F.lit("kept").alias("outcome")
    )
    stored_keys = stored.select("mid", F.lit("replaced").alias("outcome"))
    return unchanged.unionByName(
        incoming.join(stored_keys, "mid", "left").fillna({"outcome": "inserted"})
    )


def apply_deletes(
    table: DataFrame, actions: DataFrame, kind: str, key_columns: Sequence[str]
) -> DataFrame:
    """Drop rows that match an action of the given ``kind`` on ``key_columns``. Keys containing a null never match."""
    delete_keys = actions.filter(F.col("kind") == kind).select(*key_columns).distinct()
    return lookup_join(table, delete_keys, key_columns, "left_anti").select(
        *table.columns
    )


def with_delete_counts(
    table: DataFrame, calls: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Add the ``n_rows`` each call deletes: all matching rows for the first call per key, 0 for later ones."""
    first_deletes = calls.groupBy(*key_columns).agg(
        F.min("action_id").alias("action_id")
    )
    delete_counts = (
        lookup_join(table.select(*key_columns), first_deletes, key_columns)
        .groupBy("action_id")
        .agg(F.count("*").alias("n_rows"))
    )
    return calls.join(delete_counts, "action_id", "left").fillna({"n_rows": 0})
