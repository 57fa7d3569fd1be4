"""Tests that batch and streaming jobs interleaved on one warehouse read current data and lose no updates."""

import random
from collections import Counter
from functools import reduce

import pytest
from matinee.plans import maintenance
from matinee.queries.serving import hot_movies
from matinee.queries.statistics import genre_top_lists
from matinee.sources import layout
from matinee.streaming import accounts, ratings
from tests.support import assert_same_rows, create_dataframe, get_physical_plan, rows_of


def make_action(action_id, kind, username=None, arg=None, uid=None, mid=None):
    return (
        action_id,
        kind,
        username,
        uid,
        mid,
        arg,
        1_700_000_000_000 + 1000 * action_id,
    )


def publish(warehouse, **tables):
    warehouse.publish(
        **{name: create_dataframe(rows, name) for name, rows in tables.items()}
    )


def run_batch(warehouse, job, *actions):
    publish(warehouse, user_actions=actions)
    job(warehouse)


def test_rows_scanned_for_sparse_keys_do_not_grow_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "FILES_OF_A_LARGE_TABLE", 1)

    def count_scanned_rows(size):
        folder = str(tmp_path / str(size))
        spark.range(size).toDF("uid").write.option(
            "parquet.page.row.count.limit", 100
        ).parquet(folder)
        key_filter = layout.KeyFilter(
            spark.range(0, size, size // 50).toDF("uid"), "uid"
        )
        filtered_df = key_filter.rows_of(spark.read.parquet(folder))
        assert len(filtered_df.collect()) == 50
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(200_000) <= 1.2 * count_scanned_rows(20_000) < 10_000


def test_mixed_actions_in_two_batches_match_sequential_processing(warehouse):
    rng = random.Random(0)
    kinds = (
        ["register", "pref", "newtag", "remove_account"] * 6
        + ["remove_rating"] * 3
        + ["remove_movie", "other"]
    )
    names = ["ann", "bob", "cy", None]
    args = ["Noir,War", "x", None]
    ids = [*range(12), None]
    actions = [
        make_action(i, *map(rng.choice, (kinds, names, args, ids[9:], ids)))
        for i in range(300)
    ]
    users = {"ann": ("ann", 1, True, 0, ["Epic"])}
    mids = set(range(10))
    rating_counts = Counter(
        (rng.choice(ids[9:-1]), rng.randrange(12), 3.0, 0) for _ in range(60)
    )
    publish(
        warehouse,
        accounts=users.values(),
        movies=zip(mids),
        ratings=rating_counts.elements(),
        movie_tags=[],
    )

    expected_outcomes, expected_tags = [], []
    for action_id, kind, name, uid, mid, arg, ts in actions:
        account, n_rows = None, 0
        if kind == "register" and name and name not in users:
            account = users[name] = (
                name,
                reduce(lambda acc, char: 31 * acc + ord(char), name, 0),
                True,
                ts,
                [],
            )
        elif kind == "pref" and arg and name in users:
            account = users[name] = (
                *users[name][:2],
                False,
                users[name][3],
                users[name][4] + arg.split(","),
            )
        elif kind == "newtag" and arg and name in users and mid in mids:
            account = users[name]
            expected_tags.append((account[1], mid, arg, ts // 1000, action_id))
        elif kind == "remove_account":
            account = users.pop(name, None)
        elif kind == "remove_movie":
            n_rows, mids = int(mid in mids), mids - {mid}
        elif kind == "remove_rating":
            n_rows = rating_counts.pop((uid, mid, 3.0, 0), 0)
        expected_outcomes.append(
            (action_id, kind, 1, account[1])
            if account
            else (action_id, kind, n_rows, None)
        )

    for batch in (actions[:150], actions + actions[:200]):
        run_batch(warehouse, maintenance.apply_user_actions, *batch)
    assert_same_rows(warehouse.read("action_outcomes"), expected_outcomes)
    assert_same_rows(warehouse.read("accounts"), users.values())
    assert_same_rows(warehouse.read("movies").select("mid"), zip(mids))
    assert_same_rows(warehouse.read("ratings"), rating_counts.elements())
    assert_same_rows(warehouse.read("movie_tags"), expected_tags)


@pytest.mark.parametrize("query", [genre_top_lists, hot_movies])
def test_reports_that_reuse_ratings_preaggregate_them_once(spark, odd_folder, query):
    assert "score:double" not in get_physical_plan(query(spark, odd_folder))
