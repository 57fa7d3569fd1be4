"""Validate tag events, aggregate user tags and merge them into search documents.

Tags added by an event keep its ``action_id``; bulk-loaded tags have none.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.lists import collect_sorted
from matinee.operators.ratings import normalize_ts_to_seconds
from matinee.operators.skew import replicate_rows, lookup_join, add_prefix_sum
from matinee.schemas import MOVIE_COLUMNS


def select_tag_events(actions: DataFrame) -> DataFrame:
    """Select and deduplicate the events that add a tag."""
    events = actions.filter(F.col("kind") == "newtag")
    return events.select(
        "action_id", "username", "mid", F.col("arg").alias("tag"), "ts"
    ).distinct()


def validate_tag_events(
    events: DataFrame, accounts: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add the user's ``uid`` and a rejection ``reason``, which is null for valid events."""
    return validate_against_catalog(
        events.join(accounts.select("username", "uid"), "username", "left"), movies
    )


def validate_against_catalog(
    events: DataFrame, movies: DataFrame, removals: DataFrame | None = None
) -> DataFrame:
    """Validate tag events that already have a ``uid``. A movie is unknown after its first event in ``removals``."""
    catalog = movies.select("mid", F.lit(True).alias("in_catalogue"))
    joined = lookup_join(events, catalog, "mid", "left")
    if removals is not None:
        joined = lookup_join(
            joined,
            removals.groupBy("mid").agg(F.min("action_id").alias("end")),
            "mid",
            "left",
        )
        not_yet_removed = F.isnull("end") | (F.col("action_id") < F.col("end"))
        joined = joined.withColumn(
            "in_catalogue", F.when(not_yet_removed, F.col("in_catalogue"))
        )
    reason = (
        F.when(F.isnull("tag"), "missing_tag")
        .when(F.isnull("uid"), "unknown_user")
        .when(F.isnull("in_catalogue"), "unknown_movie")
    )
    return joined.select(
        "action_id", "username", "uid", "mid", "tag", "ts", reason.alias("reason")
    )


def accepted_tags(validated_events: DataFrame) -> DataFrame:
    """Convert accepted events to the tag table's schema."""
    return normalize_ts_to_seconds(validated_events.filter(F.isnull("reason"))).select(
        "uid", "mid", "tag", "ts", "action_id"
    )


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return each movie's non-null tags, deduplicated by exact match."""
    return tags.filter(F.isnotnull("tag")).select("mid", "tag").distinct()


def document_tags(tags: DataFrame) -> DataFrame:
    """Return the tags for live search documents: deduplicated bulk-loaded tags, plus one per tag event."""
    if "action_id" not in tags.columns:
        tags = tags.withColumn("action_id", F.lit(None).cast("bigint"))
    return tags.filter(F.isnotnull("tag")).select("mid", "tag", "action_id").distinct()


def build_search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return every movie with its ``tags`` as a pipe-delimited string, or null if it has none.

    Bulk-loaded tags come first, in code point order, followed by added tags in event order.
    Duplicates are dropped before the shuffle, so a task collects only the text it has to write.
    """
    sorted_tags = collect_sorted(["action_id"], "tag")
    tag_strings = (
        document_tags(tags)
        .groupBy("mid")
        .agg(F.array_join(sorted_tags, "|").alias("tags"))
    )
    return movies.select(*MOVIE_COLUMNS).join(tag_strings, "mid", "left")


def append_document_tags(documents: DataFrame, new_tags: DataFrame) -> DataFrame:
    """Append ``new_tags`` to their movies' documents in event order and return only the updated documents."""
    tags_by_movie = new_tags.groupBy("mid").agg(
        collect_sorted(["action_id"], "tag").alias("new")
    )
    return (
        documents.join(tags_by_movie, "mid")
        .withColumn("tags", F.concat_ws("|", "tags", "new"))
        .drop("new")
    )


def collect_tags_with_users(tags: DataFrame) -> DataFrame:
    """Return one row per movie with parallel ``tags`` and ``tag_uids`` arrays, sorted by timestamp, user and tag."""
    runs = collect_sorted(["ts"], F.struct("uid", "tag", "copies"))
    expanded = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run, run.copies.cast("int")))
    )
    tags_by_movie = (
        _count_duplicates(tags, ["mid", "uid"])
        .groupBy("mid")
        .agg(expanded.alias("entries"))
    )
    return tags_by_movie.selectExpr(
        "mid", "entries.tag AS tags", "entries.uid AS tag_uids"
    )


def rank_tags_by_time(tags: DataFrame) -> DataFrame:
    """Rank each movie's tags from oldest to newest, adding the rank as ``pos``."""
    sort_columns = ["ts", "uid", "tag"]
    with_offsets = add_prefix_sum(
        _count_duplicates(tags, ["mid", "uid"]),
        "mid",
        sort_columns,
        F.col("copies"),
        "earlier",
    )
    expanded = replicate_rows(with_offsets, "copies", "copy")
    return expanded.select(
        "mid", (F.col("earlier") + F.col("copy")).alias("pos"), "uid", "tag", "ts"
    )


def collect_tag_lists(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and collect all ``tags``, oldest first.

    Duplicates are shuffled as counts and expanded only in the output row.
    """
    runs = collect_sorted(["ts"], F.struct("tag", "copies"))
    expanded = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run.tag, run.copies.cast("int")))
    )
    return _count_duplicates(tags, keys).groupBy(*keys).agg(expanded.alias("tags"))


def account_tags(accounts: DataFrame, tags: DataFrame) -> DataFrame:
    """Collect tags into one row per account and tagged movie."""
    return lookup_join(accounts, collect_tag_lists(tags, ["uid", "mid"]), "uid").select(
        "username", "mid", "tags"
    )


def _count_duplicates(tags: DataFrame, keys: Sequence[str]) -> DataFrame:
    normalized = normalize_ts_to_seconds(tags.filter(F.isnotnull("tag")))
    return normalized.groupBy(*keys, "ts", "tag").agg(F.count("*").alias("copies"))
