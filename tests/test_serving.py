"""Tests for recommendation lists that select from or blend multiple sources."""

import math
from itertools import groupby

import numpy as np

from matinee.operators import vectors
from matinee.queries import serving, serving_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, read_rows, rows_of, run_sql, write_tables


def test_cold_start_selects_one_preferred_genre_per_user_deterministically(
    spark, odd_folder
):
    actual = rows_of(serving.cold_start_lists(spark, odd_folder))
    candidates = rows_of(run_sql(odd_folder, serving_sql.COLD_START_CHOICES))

    genre_by_user = {username: genre for username, _, genre, _, _ in actual}
    assert genre_by_user and genre_by_user.keys() == {row[0] for row in candidates}
    assert_same_rows(
        actual, [row for row in candidates if genre_by_user[row[0]] == row[2]]
    )
    assert_same_rows(serving.cold_start_lists(spark, odd_folder), actual)


def create_small_site(folder, **overrides):
    """Write a six-movie dataset in which movies 1-5 share a plot and user ``rater`` has just rated movie 1."""

    def make_movie(mid, plot, genres):
        return mid, f"m{mid}", plot, None, None, None, None, genres

    tables = {
        "movies": [
            *(make_movie(mid, "ghost ghost", "Drama") for mid in range(1, 6)),
            make_movie(6, "other", "Noir"),
        ],
        "movie_tags": [],
        "ratings": [(9, 6, 2.0, 0), (9, 6, 3.0, 0), (9, 2, 5.0, 0)],
        "rating_events": [(1, 1, 1, 4.0, 10)],
        "similar_movies": [(1, [(2, 0.8), (6, 0.64)]), (2, [(1, 0.8)])],
        "accounts": [
            ("rater", 1),
            ("fan", 2, False, 0, ["Epic", "Noir films"]),
            ("new", 3, True, 0, []),
        ],
    }
    return write_tables(folder, **(tables | overrides))


def test_guess_lists_blend_three_sources_and_pad_with_fallbacks(spark, tmp_path):
    rows = rows_of(serving.guess_lists_job(spark, create_small_site(tmp_path)))
    recs_by_user = {
        name: [row[2:] for row in entries]
        for name, entries in groupby(rows, key=lambda row: row[0])
    }

    blended = [
        (source, mid, round(score, 9))
        for source, mid, score, _, _ in recs_by_user["rater"]
    ]
    assert blended[:5] == [
        ("blend", 2, 1.0),
        *(("blend", mid, 0.3) for mid in (3, 4, 5)),
        ("blend", 6, 0.24),
    ]
    fallbacks = [
        ("popular", 2, 1.0, "m2", 5.0),
        *(("popular", mid, 0.0, f"m{mid}", 0.0) for mid in (1, 3, 4, 5)),
    ]
    assert recs_by_user["fan"] == [("genre", 6, 2.5, "m6", 2.5), *fallbacks]
    assert recs_by_user["new"] == [("popular", 6, 2.0, "m6", 2.5), *fallbacks]


def test_site_blend_weights_sources_and_keeps_each_movie_once_per_source(
    spark, tmp_path
):
    # BM25 inputs for 'ghost': document frequency 5 of 6, term frequency 2, document length 4, average length 23 / 6.
    bm25 = math.log(1 + 1.5 / 5.5) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 4 / (23 / 6)))
    entries = [
        ("online", 2, 0.4 * (0.8 * 4 + math.log(2))),
        ("cf", 2, 0.3 * 0.8),
        ("cf", 6, 0.3 * 0.64),
    ]
    entries += [("content", mid, 0.3 * bm25) for mid in (2, 3, 4, 5)]
    expected = [(1, pos, *entry) for pos, entry in enumerate(entries, 1)]
    assert_same_rows(serving.site_blend(spark, create_small_site(tmp_path)), expected)


def test_hybrid_blends_match_hand_computed_scores(spark, tmp_path):
    folder = create_small_site(tmp_path)
    entries = [("online", 2, 0.4 * 0.8 * 4), ("online", 6, 0.4 * 0.64 * 4)]
    entries += [
        *(("content", mid, 0.3) for mid in (2, 3, 4, 5)),
        ("cf", 2, 0.3 * 0.8),
        ("cf", 6, 0.3 * 0.64),
    ]
    assert_same_rows(
        serving.hybrid_blend(spark, folder),
        [(1, pos, *entry) for pos, entry in enumerate(entries, 1)],
    )
    merged = [
        (2, 1.0, 3),
        (6, (0.3 + 0.4) * 0.64 / 0.8, 2),
        (3, 0.3, 1),
        (4, 0.3, 1),
        (5, 0.3, 1),
    ]
    assert_same_rows(
        serving.hybrid_blend_merged(spark, folder),
        [(1, pos, *e) for pos, e in enumerate(merged, 1)],
    )


def test_every_edge_case_account_gets_full_ranked_list_without_duplicates(
    spark, odd_folder
):
    rows = rows_of(serving.guess_lists_job(spark, odd_folder))

    assert {row[2] for row in rows} == {"blend", "genre", "popular"}
    assert {row[0] for row in rows} == {
        account[0] for account in read_rows(odd_folder, "accounts")
    }
    for _, entries in groupby(rows, key=lambda row: row[0]):
        _, positions, sources, mids, scores, _, _ = zip(*entries)
        assert positions == (1, 2, 3, 4, 5, 6) and len(set(mids)) == 6
        sort_keys = [
            (source, -round(score, 9)) for source, score in zip(sources, scores)
        ]
        assert sort_keys == sorted(sort_keys)


def test_wish_lists_avoid_fetching_full_top_k_from_every_block(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(0)
    tables = generate_edge_case_tables()
    uids = [uid for uid, _ in tables["user_factors"]] + list(range(9000, 9030))
    tables["user_factors"] = list(zip(uids, rng.normal(size=(len(uids), 3)).tolist()))
    movie_factors = rng.normal(size=(150, 3)) * rng.lognormal(size=(150, 1))
    folder = write_tables(
        tmp_path, **{**tables, "movie_factors": list(enumerate(movie_factors.tolist()))}
    )
    original_search = vectors.search_blocks
    search_results = []

    def search_spy(*args):
        search_results.append(original_search(*args))
        return search_results[-1]

    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 25)
    monkeypatch.setattr(vectors, "search_blocks", search_spy)
    assert_same_rows(
        serving.wish_lists(spark, folder), run_sql(folder, serving_sql.WISH_LISTS)
    )
    assert sum(
        vectors.explode_matches(result).count() for result in search_results
    ) < 2 * 6 * len(uids)
