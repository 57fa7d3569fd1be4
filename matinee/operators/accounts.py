"""Account registrations, genre preferences and removals, applied in ``action_id`` order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.functions.lists import collect_sorted
from matinee.functions.numbers import name_hash
from matinee.functions.text import split_fields
from matinee.operators.skew import lookup_join, add_prefix_sum, repartition_evenly
from matinee.session import checkpoint

CALL_COLUMNS = ("action_id", "kind", "username", "arg", "ts")
CALL_OUTCOME_SCHEMA = "action_id bigint, kind string, username string, arg string, ts bigint, outcome string"

# Outcomes of calls that took effect. 'invalid', 'taken' and 'unknown_user' calls are no-ops.
SUCCESS_OUTCOMES = ("created", "applied", "removed")


def get_account_calls(
    actions: DataFrame, kinds: tuple[str, ...] = ("register", "pref")
) -> DataFrame:
    """Return the deduplicated calls of the given kinds."""
    return actions.filter(F.col("kind").isin(*kinds)).select(*CALL_COLUMNS).distinct()


def with_account_state_as_of_call(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``has_account`` and ``account_uid``, the state of each call's username just before the call.

    ``accounts`` is the snapshot before any of the calls. Removals split a username's calls into lifecycles. Unless a
    lifecycle starts with a stored account, its first registration claims the username.
    """
    is_removal = F.col("kind") == "remove_account"
    if calls.filter(is_removal).isEmpty():
        calls = calls.withColumn("life", F.lit(0).cast("bigint"))
    else:
        calls = add_prefix_sum(
            calls, "username", ["action_id"], is_removal.cast("int"), "life"
        )
    registrations = calls.filter(F.col("kind") == "register").select(
        "username", "life", "action_id"
    )
    stored = accounts.select(
        "username", F.lit(0).alias("life"), F.struct("uid").alias("stored")
    )
    lifecycles = (
        registrations.unionByName(stored, allowMissingColumns=True)
        .groupBy("username", "life")
        .agg(
            F.count("stored").alias("n_stored"),
            F.max("stored.uid").alias("stored_uid"),
            F.min("action_id").alias("claim"),
        )
    )
    is_stored = F.col("n_stored") > 0
    is_claimed = F.col("claim") < F.col("action_id")
    return lookup_join(calls, lifecycles, ["username", "life"], "left").select(
        *calls.drop("life").columns,
        F.coalesce(is_stored | is_claimed, F.lit(False)).alias("has_account"),
        F.when(is_stored, F.col("stored_uid"))
        .when(is_claimed, new_uid())
        .alias("account_uid"),
    )


def call_outcome() -> Column:
    """Return the outcome expression for a call from ``with_account_state_as_of_call``."""
    kind = F.col("kind")
    has_account = F.col("has_account")
    return (
        F.when(F.isnull("username") | ((kind == "pref") & F.isnull("arg")), "invalid")
        .when(kind == "register", F.when(has_account, "taken").otherwise("created"))
        .when(~has_account, "unknown_user")
        .otherwise(F.when(kind == "remove_account", "removed").otherwise("applied"))
    )


def evaluate_account_calls(calls: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add each call's ``outcome``, given the ``accounts`` that existed before any of the calls."""
    return with_account_state_as_of_call(calls, accounts).select(
        *CALL_COLUMNS, call_outcome().alias("outcome")
    )


def new_uid() -> Column:
    """Derive a new account's user id by hashing its ``username``. Different usernames may collide."""
    return name_hash(F.col("username")).cast("bigint")


def created_accounts(evaluated_calls: DataFrame) -> DataFrame:
    """Return the newly registered accounts in their initial state."""
    return evaluated_calls.filter(F.col("outcome") == "created").select(
        "username",
        new_uid().alias("uid"),
        F.lit(True).alias("is_first"),
        "ts",
        F.array().cast("array<string>").alias("pref_genres"),
    )


def apply_account_calls(accounts: DataFrame, evaluated_calls: DataFrame) -> DataFrame:
    """Return existing and new accounts, excluding removed ones, with the applied preferences appended."""
    last_removals = (
        evaluated_calls.filter(F.col("outcome") == "removed")
        .groupBy("username")
        .agg(F.max("action_id").alias("end"))
    )
    accounts = accounts.join(last_removals, "username", "left_anti")
    evaluated_calls = lookup_join(
        evaluated_calls, last_removals, "username", "left"
    ).filter(F.isnull("end") | (F.col("action_id") > F.col("end")))
    genre_lists = collect_sorted(["action_id"], split_fields(F.col("arg"), ","))
    applied_calls = evaluated_calls.filter(F.col("outcome") == "applied")
    added_genres = applied_calls.groupBy("username").agg(
        F.flatten(genre_lists).alias("added")
    )
    active_accounts = accounts.unionByName(created_accounts(evaluated_calls)).join(
        added_genres, "username", "left"
    )
    is_unchanged = F.isnull("added")
    updated_genres = F.concat(F.coalesce("pref_genres", F.array()), "added")
    return active_accounts.select(
        "username",
        "uid",
        (F.col("is_first") & is_unchanged).alias("is_first"),
        "ts",
        F.when(is_unchanged, F.col("pref_genres"))
        .otherwise(updated_genres)
        .alias("pref_genres"),
    )


def count_name_hash_collisions(accounts: DataFrame) -> DataFrame:
    """Return each account's ``name_hash`` and the number of accounts with that hash, including itself."""
    usernames = repartition_evenly(accounts.select("username"), "username")
    hashed = checkpoint(usernames.withColumn("name_hash", name_hash(F.col("username"))))
    hash_counts = hashed.groupBy("name_hash").agg(F.count("*").alias("n_sharing"))
    return lookup_join(hashed, hash_counts, "name_hash").select(
        "username", "name_hash", "n_sharing"
    )
