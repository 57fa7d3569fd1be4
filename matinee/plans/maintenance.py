"""Jobs that apply a batch of events to the warehouse tables, or rewrite those tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.operators import accounts, parsing, ratings, serving, statistics, tags
from matinee.plans import calls, layouts
from matinee.session import checkpoint
from matinee.sources.layout import KeyFilter, cluster_by
from matinee.sources.warehouse import Warehouse

ACCOUNT_ACTION_KINDS = ("register", "pref", "remove_account")


def normalize_rating_times(warehouse: Warehouse) -> None:
    """Publish ``normalized_ratings``: all ratings with timestamps in seconds and a month column."""
    warehouse.publish(
        normalized_ratings=ratings.normalize_times(warehouse.read("ratings"))
    )


def arrange_ratings(warehouse: Warehouse) -> None:
    """Rewrite ``ratings`` for lookups by user, and write ``ratings_by_movie`` for lookups by movie."""
    with warehouse.release() as release:
        layouts.write_for_keyed_reads(release, ratings=warehouse.read("ratings"))


def arrange_by_movie(warehouse: Warehouse) -> None:
    """Rewrite movies, ratings and tags for efficient lookups by movie."""
    with warehouse.release() as release:
        release.replace("movies", cluster_by(warehouse.read("movies"), "mid"))
        layouts.write_for_keyed_reads(
            release,
            **{name: warehouse.read(name) for name in ("ratings", "movie_tags")},
        )


def look_up_movies(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the title, rating count, mean score and tags for each ``mid`` in ``requests``, including unknown IDs."""
    key_filter = KeyFilter(requests, "mid")
    titles = key_filter.narrow(warehouse.read("movies")).select(
        "mid", F.lit(True).alias("in_catalog"), "title"
    )
    df = (
        requests.select("mid")
        .dropna()
        .distinct()
        .join(titles, "mid", "left")
        .fillna({"in_catalog": False})
    )
    df = serving.movie_details(
        df,
        statistics.movie_scores(
            key_filter.narrow(layouts.read_by_movie(warehouse, "ratings"))
        ),
    )
    df = df.join(
        tags.collect_tags_with_users(
            key_filter.rows_of(layouts.read_by_movie(warehouse, "movie_tags"))
        ),
        "mid",
        "left",
    )
    return df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("tags", "tag_uids")}
    )


def look_up_ratings(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return the latest stored rating, if any, for each user-movie pair in ``events``."""
    keys = events.select(*ratings.RATING_KEY).dropna().distinct()
    latest_ratings = ratings.get_latest_ratings(
        KeyFilter(keys, "uid").rows_of(warehouse.read("ratings"))
    )
    return keys.join(latest_ratings, ratings.RATING_KEY, "left").fillna({"n_stored": 0})


def upsert_ratings(warehouse: Warehouse) -> None:
    """Upsert ``rating_events`` into the ratings, deduplicating to one row per user-movie pair."""
    merged = ratings.upsert_ratings(
        warehouse.read("ratings"), warehouse.read("rating_events")
    )
    with warehouse.release() as release:
        layouts.replace_rows(
            release, "ratings", merged.sortWithinPartitions(*ratings.RATING_KEY)
        )


def remove_ratings(warehouse: Warehouse) -> None:
    """Delete all ratings for the user-movie pairs that have a removal event in ``user_actions``."""
    with warehouse.release() as release:
        calls.remove_ratings(release, warehouse.read("user_actions"))


def remove_movies_and_accounts(warehouse: Warehouse) -> None:
    """Apply the movie and account removals in ``user_actions``. Deletes do not cascade to ratings or tags."""
    actions = warehouse.read("user_actions")
    with warehouse.release() as release:
        calls.remove_movies(release, actions)
        calls.apply_account_events(
            release, accounts.get_account_calls(actions, ("remove_account",))
        )


def append_tags(warehouse: Warehouse) -> None:
    """Append new tags from ``user_actions`` to ``movie_tags`` and the search documents, applying each event once."""
    with warehouse.release() as release:
        calls.add_tags(
            release, calls.judge_tag_calls(warehouse, warehouse.read("user_actions"))
        )


def register_accounts(warehouse: Warehouse) -> None:
    """Create the accounts requested in ``user_actions`` and record each outcome in ``account_calls``."""
    with warehouse.release() as release:
        calls.apply_account_events(
            release,
            accounts.get_account_calls(warehouse.read("user_actions"), ("register",)),
        )


def update_preferences(warehouse: Warehouse) -> None:
    """Append genre preferences from ``user_actions`` to the accounts and record each outcome in ``account_calls``."""
    with warehouse.release() as release:
        calls.apply_account_events(
            release,
            accounts.get_account_calls(warehouse.read("user_actions"), ("pref",)),
        )


def apply_user_actions(warehouse: Warehouse) -> None:
    """Apply all ``user_actions`` in ID order, so that each action sees the effects of earlier ones.

    ``action_outcomes`` records each action's affected row count (``n_rows``) and ``account_uid``. Actions
    already applied by this or another job are skipped. All tables are updated atomically.
    """
    actions = warehouse.read("user_actions").distinct()
    for table in ("action_outcomes", *calls.AUDIT_TABLES):
        actions = (
            checkpoint(warehouse.unrecorded(table, actions, "action_id"))
            if warehouse.find(table)
            else actions
        )
    kind = F.col("kind")
    username_actions = checkpoint(
        actions.filter(kind.isin(*ACCOUNT_ACTION_KINDS, "newtag")).drop("uid")
    )
    candidate_accounts = KeyFilter(username_actions, "username").narrow(
        warehouse.read("accounts")
    )
    with_state = checkpoint(
        accounts.with_account_state_as_of_call(username_actions, candidate_accounts)
    )
    new_tags = with_state.filter(kind == "newtag").withColumnsRenamed(
        {"arg": "tag", "account_uid": "uid"}
    )

    with warehouse.release() as release:
        removed_movies = calls.remove_movies(release, actions)
        calls.add_tags(
            release,
            tags.validate_against_catalog(
                new_tags, warehouse.read("movies"), removed_movies
            ),
        )
        account_outcomes = calls.apply_account_events(
            release, accounts.get_account_calls(username_actions, ACCOUNT_ACTION_KINDS)
        )
        applied_ids = account_outcomes.filter(
            F.col("outcome").isin(*accounts.SUCCESS_OUTCOMES)
        ).select("action_id")
        applied_ids = applied_ids.union(
            tags.accepted_tags(release.changed(calls.TAG_EVENTS_TABLE)).select(
                "action_id"
            )
        )
        uid = F.coalesce("account_uid", accounts.new_uid()).alias("account_uid")
        row_counts = with_state.join(applied_ids, "action_id").select(
            "action_id", F.lit(1).cast("bigint").alias("n_rows"), uid
        )
        for removals in (removed_movies, calls.remove_ratings(release, actions)):
            row_counts = row_counts.unionByName(
                removals.select("action_id", "n_rows"), allowMissingColumns=True
            )
        outcomes = (
            actions.select("action_id", "kind")
            .join(row_counts, "action_id", "left")
            .fillna({"n_rows": 0})
        )
        release.append("action_outcomes", outcomes.sortWithinPartitions("action_id"))


def split_ratings(
    warehouse: Warehouse, *, test_share: float = 0.2, seed: int = 0
) -> None:
    """Randomly split the ratings into ``train_ratings`` and ``test_ratings``."""
    split_df = ratings.random_split(warehouse.read("ratings"), test_share, seed)
    with warehouse.release() as release:
        for subset in ("train", "test"):
            release.replace(
                f"{subset}_ratings",
                split_df.filter(F.col("subset") == subset).drop("subset"),
            )


def export_event_log(warehouse: Warehouse, *, folder: str) -> None:
    """Export ``rating_events`` as prefixed log lines that can be replayed through the log filter.

    Text files are written to ``folder``, which must not already exist. ``event_log`` maps each line to its event ID.
    """
    events = ratings.valid_events(warehouse.read("rating_events"))
    lines = events.select("event_id", parsing.format_log_line().alias("line"))
    with warehouse.release() as release:
        release.replace("event_log", lines.sortWithinPartitions("event_id"))
        release.read("event_log").select("line").write.text(folder)
