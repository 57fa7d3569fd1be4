"""Tests that batch table updates are idempotent and the random train/test split is unbiased."""

import math
from collections import Counter

import pytest

from matinee.operators.ratings import random_split
from matinee.plans import maintenance, statistics
from matinee.queries import shared_sql
from matinee.queries.maintenance import train_test_split
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    rows_of,
    run_sql,
)


@pytest.mark.parametrize(
    "job, table",
    [
        (maintenance.upsert_ratings, "ratings"),
        (maintenance.remove_ratings, "ratings"),
        (maintenance.remove_movies_and_accounts, "accounts"),
        (maintenance.append_tags, "movie_tags"),
        (maintenance.register_accounts, "accounts"),
        (maintenance.update_preferences, "accounts"),
    ],
)
def test_maintenance_job_is_idempotent(warehouse, job, table):
    before = rows_of(warehouse.read(table))
    job(warehouse)
    after = rows_of(warehouse.read(table))
    job(warehouse)

    assert before != after == rows_of(warehouse.read(table))


def test_duplicate_username_keeps_first_registration(warehouse):
    actions = [
        (9, "register", "ab", None, None, None, 2000),
        (8, "register", "ab", None, None, None, 3000),
    ]
    warehouse.publish(
        accounts=create_dataframe([], "accounts"),
        user_actions=create_dataframe(actions, "user_actions"),
    )
    maintenance.register_accounts(warehouse)

    assert rows_of(warehouse.read("accounts")) == [("ab", 97 * 31 + 98, True, 3000, [])]


def test_upsert_ratings_preserves_original_timestamp(warehouse):
    existing = [
        (1, 1, 1.0, 200),
        (1, 1, 2.0, 300),
        (2, 1, 5.0, 1_600_000_000),
        (2, 1, 3.0, 1_600_000_000_999),
    ]
    events = [
        (2, 1, 1, 4.0, 100),
        (1, 1, 1, 3.0, 100),
        (3, 3, 1, 1.0, 60),
        (4, 3, 1, 2.0, 50),
        (5, 3, 1, None, 70),
    ]
    warehouse.publish(
        ratings=create_dataframe(existing, "ratings"),
        rating_events=create_dataframe(events, "rating_events"),
    )
    maintenance.upsert_ratings(warehouse)

    assert rows_of(warehouse.read("ratings")) == [
        (1, 1, 4.0, 200),
        (2, 1, 5.0, 1_600_000_000),
        (3, 1, 1.0, 50),
    ]


def test_refresh_statistics_is_idempotent_and_matches_full_recompute(
    warehouse, odd_folder
):
    statistics.publish_statistics(warehouse)
    for _ in range(2):
        statistics.refresh_statistics(warehouse)

    ctes = f"WITH {shared_sql.EVENTS}, {shared_sql.LATEST_EVENTS}, {shared_sql.RATINGS_AFTER_EVENTS}"
    expected = rows_of(
        run_sql(
            odd_folder,
            f"{ctes} SELECT mid, count(*), avg(score) FROM after GROUP BY mid",
        )
    )
    assert_same_rows(warehouse.read("mean_scores"), expected)
    assert_same_rows(warehouse.read("rating_counts"), [row[:2] for row in expected])


def test_train_test_split_preserves_all_ratings(spark, sample_folder):
    split = rows_of(train_test_split(spark, sample_folder))

    assert Counter(row[:4] for row in split) == Counter(
        read_rows(sample_folder, "ratings")
    )
    assert abs(
        sum(row[4] == "test" for row in split) - 0.2 * len(split)
    ) < 2 * math.sqrt(len(split))


def test_random_split_assigns_duplicates_independently_and_is_deterministic_per_seed():
    ratings = create_dataframe(
        [(1, 1, 4.0, 0)] * 2500 + [(uid, 2, 3.0, 0) for uid in range(100)], "ratings"
    )
    split = rows_of(random_split(ratings, 0.2, seed=1))

    assert abs(split.count((1, 1, 4.0, 0, "test")) - 500) < 100
    assert rows_of(random_split(ratings.repartition(3), 0.2, seed=1)) == split
    assert rows_of(random_split(ratings, 0.2, seed=2)) != split
