"""Tests for text search over shards and the published index, and fuzzy matching against a reference edit distance."""

import math
import random
from itertools import product

import pytest
from matinee.operators import fuzzy
from matinee.queries.search import (
    fuzzy_genre_search_swaps,
    more_like_this,
    search_bm25,
    search_term_stats,
)
from tests.support import assert_same_rows, create_dataframe, rows_of, write_tables


def edit_distance(left, right, allow_transpositions):
    distances = [[i + j for j in range(len(right) + 1)] for i in range(len(left) + 1)]
    for i, j in product(range(len(left)), range(len(right))):
        costs = [
            distances[i][j + 1] + 1,
            distances[i + 1][j] + 1,
            distances[i][j] + (left[i] != right[j]),
        ]
        if (
            allow_transpositions
            and i
            and j
            and (left[i - 1], left[i]) == (right[j], right[j - 1])
        ):
            costs.append(distances[i - 1][j - 1] + 1)
        distances[i + 1][j + 1] = min(costs)
    return distances[-1][-1]


def test_search_score_is_max_bm25_across_fields(spark, tmp_path):
    movies = [
        (1, "Ghost ghost ship", "a ghost"),
        (2, "Ship", None),
        (3, None, "no such thing at all here"),
    ]
    folder = write_tables(
        tmp_path, movies=movies, search_requests=[(1, "search", "GHOST")]
    )

    title_score = math.log(2) * 2.2 * 2 / (2 + 1.2 * (0.25 + 0.75 * 3 / 2))
    plot_score = math.log(2) * 2.2 * 1 / (1 + 1.2 * (0.25 + 0.75 * 2 / 4))
    assert_same_rows(
        search_bm25(spark, folder), [(1, 1, 1, max(title_score, plot_score))]
    )


def test_transposition_counts_as_one_edit(spark, tmp_path):
    movies = [
        (mid, *[None] * 6, genres)
        for mid, genres in enumerate(["Action|War", "Acting", "abc"])
    ]
    requests = [
        (1, "genres", "ATCION"),
        (2, "genres", "awr"),
        (3, "genres", "ca"),
        (4, "genres", "caitno"),
    ]
    actual = fuzzy_genre_search_swaps(
        spark, write_tables(tmp_path, movies=movies, search_requests=requests)
    )
    assert_same_rows(actual, [(1, 1, 0, 1), (2, 1, 0, 1)])


@pytest.mark.parametrize("swaps", [False, True])
def test_fuzzy_match_finds_all_terms_within_max_edit_distance(swaps):
    rng = random.Random(3)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            replaced = (
                word[:pos] + rng.choice(["", "x", "𝒳"]) + word[pos + rng.randrange(2) :]
            )
            word = rng.choice(
                [
                    replaced,
                    replaced,
                    word[:pos] + word[pos : pos + 2][::-1] + word[pos + 2 :],
                ]
            )
        return word

    terms = {
        "".join(rng.choices("abcé𝒳", k=length))
        for length in range(1, 25)
        for _ in range(3)
    }
    queries = {add_typos(term) for term in sorted(terms) for _ in range(8)} | {""}
    candidates = [
        (query, term)
        for query, term in product(queries, terms)
        if abs(len(query) - len(term)) <= 2
    ]
    distances = [
        (query, term, edit_distance(query, term, swaps)) for query, term in candidates
    ]
    expected = [
        (query, term, edits)
        for query, term, edits in distances
        if edits <= min(len(query) // 3, 2)
    ]

    actual = fuzzy.fuzzy_match_terms(
        create_dataframe(zip(queries), "query string"),
        create_dataframe(zip(terms), "term string"),
        swaps,
    )
    assert_same_rows(actual, expected)
