"""Steps that apply user events. Batch and streaming jobs share these steps and their audit tables.

Each step operates on the current rows and skips events already in its audit table, whichever job ingested them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee import schemas
from matinee.operators import accounts, catalog, tags
from matinee.operators.ratings import RATING_KEY
from matinee.operators.skew import lookup_join
from matinee.plans import layouts
from matinee.session import checkpoint
from matinee.sources.layout import KeyFilter
from matinee.sources.warehouse import Release, Warehouse

ACCOUNT_EVENTS_TABLE = "account_calls"
ACCOUNT_HISTORY_TABLE = "account_histories"
TAG_EVENTS_TABLE = "tag_calls"
AUDIT_TABLES = (
    ACCOUNT_EVENTS_TABLE,
    TAG_EVENTS_TABLE,
    "remove_rating_calls",
    "remove_movie_calls",
)

_ACCOUNT_STRUCT = f"struct<{schemas.INPUT_SCHEMAS['accounts']}>"
HISTORY_SCHEMA = f"username string, era bigint, last_id bigint, origin {_ACCOUNT_STRUCT}, latest {_ACCOUNT_STRUCT}"

# Streaming state tables that track user-movie pairs. A deleted rating must also be deleted from these.
PAIR_STATE_TABLES = (
    "rating_intake_pairs",
    "monthly_counts_pairs",
    "genre_top_pairs",
    "online_seen",
)


def apply_account_events(release: Release, events: DataFrame) -> DataFrame:
    """Apply registration, preference and account removal events, and return them with their ``outcome``.

    Events apply to the current account state. A late-arriving event can change later outcomes, so that username's events
    are replayed from ``origin``, the account state before the first of them. If the account has since been modified
    externally, a new ``era`` starts from the current row and earlier events are never replayed.
    """
    warehouse = release.warehouse
    events = checkpoint(warehouse.unrecorded(ACCOUNT_EVENTS_TABLE, events, "action_id"))
    username_filter = KeyFilter(events, "username")
    states = checkpoint(_load_username_states(warehouse, events, username_filter))

    recorded_events = username_filter.narrow(
        warehouse.read(
            ACCOUNT_EVENTS_TABLE, or_empty=f"{accounts.CALL_OUTCOME_SCHEMA}, era bigint"
        )
    )
    replay_events = lookup_join(
        recorded_events,
        states.filter("is_late").select("username", "era"),
        ["username", "era"],
        "left_semi",
    )
    initial_accounts = states.filter(F.isnotnull("start")).select("start.*")
    outcomes = accounts.evaluate_account_calls(
        events.unionByName(replay_events.select(*events.columns)), initial_accounts
    )
    release.upsert(
        ACCOUNT_EVENTS_TABLE,
        lookup_join(outcomes, states.select("username", "era"), "username", "left"),
        ["action_id"],
    )
    outcomes = release.changed(ACCOUNT_EVENTS_TABLE)

    final_accounts = accounts.apply_account_calls(initial_accounts, outcomes).select(
        "username", F.struct("*").alias("latest")
    )
    states = checkpoint(states.join(final_accounts, "username", "left"))
    release.upsert(
        ACCOUNT_HISTORY_TABLE,
        states.select("username", "era", "last_id", "origin", "latest"),
        ["username"],
    )
    updated_accounts = states.filter(F.isnotnull("latest")).select("latest.*")
    if states.filter(F.isnull("latest") & F.isnotnull("current")).isEmpty():
        release.upsert("accounts", updated_accounts, ["username"])
    else:
        release.replace(
            "accounts",
            warehouse.read("accounts")
            .join(states, "username", "left_anti")
            .union(updated_accounts),
        )
    return outcomes


def _load_username_states(
    warehouse: Warehouse, events: DataFrame, username_filter: KeyFilter
) -> DataFrame:
    """Load the ``current`` account, history and evaluation ``start`` state for each username in ``events``."""
    id_bounds = F.min("action_id").alias("lowest"), F.max("action_id").alias("highest")
    current_accounts = username_filter.narrow(warehouse.read("accounts")).select(
        "username", F.struct("*").alias("current")
    )
    histories = username_filter.narrow(
        warehouse.read(ACCOUNT_HISTORY_TABLE, or_empty=HISTORY_SCHEMA)
    )
    states = events.dropna(subset="username").groupBy("username").agg(*id_bounds)
    states = states.join(current_accounts, "username", "left").join(
        histories, "username", "left"
    )
    history_is_current = F.isnotnull("era") & F.col("latest").eqNullSafe(
        F.col("current")
    )
    is_late = history_is_current & (F.col("lowest") < F.col("last_id"))
    return states.select(
        "username",
        "current",
        is_late.alias("is_late"),
        F.when(history_is_current, F.col("era"))
        .otherwise(F.col("lowest"))
        .alias("era"),
        F.greatest("last_id", "highest").alias("last_id"),
        F.when(history_is_current, F.col("origin"))
        .otherwise(F.col("current"))
        .alias("origin"),
        F.when(is_late, F.col("origin")).otherwise(F.col("current")).alias("start"),
    )


def judge_tag_calls(warehouse: Warehouse, actions: DataFrame) -> DataFrame:
    """Validate the tag events in ``actions`` against the current accounts and movies they reference."""
    events = checkpoint(tags.select_tag_events(actions))
    referenced_accounts = KeyFilter(events, "username").narrow(
        warehouse.read("accounts")
    )
    return tags.validate_tag_events(
        events,
        referenced_accounts,
        KeyFilter(events, "mid").narrow(warehouse.read("movies")),
    )


def add_tags(release: Release, validated_events: DataFrame) -> None:
    """Append accepted tags to ``movie_tags`` and any published ``search_documents``, and rejected ones to ``tag_rejects``."""
    warehouse = release.warehouse
    events = release.append_new(TAG_EVENTS_TABLE, validated_events, "action_id")
    accepted = tags.accepted_tags(events)
    layouts.append_rows(release, "movie_tags", accepted)
    release.append("tag_rejects", events.filter(F.isnotnull("reason")))
    if warehouse.find("search_documents"):
        release.upsert(
            "search_documents", _update_tagged_documents(warehouse, accepted), ["mid"]
        )


def _update_tagged_documents(warehouse: Warehouse, accepted: DataFrame) -> DataFrame:
    """Append new tags to search documents. Rebuild a document from all its tags only if it is missing or a tag arrives late."""
    existing_documents = KeyFilter(accepted, "mid").narrow(
        warehouse.read("search_documents")
    )
    first_event_ids = accepted.groupBy("mid").agg(F.min("action_id").alias("first"))
    mids_to_rebuild = first_event_ids.join(
        existing_documents, "mid", "left_anti"
    ).select("mid")
    if warehouse.find(TAG_EVENTS_TABLE):
        later_events = warehouse.read(TAG_EVENTS_TABLE).filter(
            F.col("action_id") > accepted.agg(F.min("action_id")).first()[0]
        )
        mids_to_rebuild = mids_to_rebuild.union(
            lookup_join(later_events, first_event_ids, "mid")
            .filter("action_id > first")
            .select("mid")
        )
    mids_to_rebuild = checkpoint(mids_to_rebuild.distinct())
    movie_filter = KeyFilter(mids_to_rebuild, "mid")
    all_tags = layouts.read_by_movie(warehouse, "movie_tags").unionByName(
        accepted, allowMissingColumns=True
    )
    rebuilt_documents = tags.build_search_documents(
        movie_filter.rows_of(warehouse.read("movies")), movie_filter.rows_of(all_tags)
    )
    return (
        tags.append_document_tags(existing_documents, accepted)
        .join(mids_to_rebuild, "mid", "left_anti")
        .unionByName(rebuilt_documents)
    )


def remove_ratings(release: Release, actions: DataFrame) -> DataFrame:
    """Delete all ratings for the given user-movie pairs, and return each new event with its deleted row count, ``n_rows``."""
    warehouse = release.warehouse
    events = _remove(release, actions, "remove_rating", "ratings", RATING_KEY)
    for state_table in filter(warehouse.find, PAIR_STATE_TABLES):
        release.replace(
            state_table,
            catalog.apply_deletes(
                warehouse.read(state_table), events, "remove_rating", RATING_KEY
            ),
        )
    return events


def remove_movies(release: Release, actions: DataFrame) -> DataFrame:
    """Delete the given movies but keep their ratings and tags. Return each new event with its deleted row count, ``n_rows``."""
    return _remove(release, actions, "remove_movie", "movies", ["mid"])


def _remove(
    release: Release, actions: DataFrame, kind: str, table: str, key_columns: list[str]
) -> DataFrame:
    warehouse = release.warehouse
    audit_table = f"{kind}_calls"
    existing_rows = warehouse.read(table)
    events = actions.filter(F.col("kind") == kind).select(
        "action_id", "kind", *key_columns
    )
    events = checkpoint(
        warehouse.unrecorded(audit_table, events.distinct(), "action_id")
    )
    layouts.replace_rows(
        release, table, catalog.apply_deletes(existing_rows, events, kind, key_columns)
    )
    release.append(
        audit_table,
        catalog.with_delete_counts(
            KeyFilter(events, key_columns[0]).narrow(existing_rows), events, key_columns
        ),
    )
    return release.changed(audit_table)
