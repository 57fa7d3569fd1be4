"""Tests for latent vector search, checked against brute-force scoring of all pairs."""

import re
import tracemalloc
from contextlib import redirect_stdout
from io import StringIO
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest

from matinee.functions.packing import pack_vectors
from matinee.kernels import dense, sieve
from matinee.kernels.arrays import from_matrix, list_dot_products, normalize_rows
from matinee.operators import approximate, vectors
from matinee.operators.cells import should_use_cell_index, build_cell_index
from matinee.operators.ranking import explode_ranked_lists, explode_neighbors
from matinee.queries import factors, factors_sql
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    cosine,
    get_data_dir,
    create_dataframe,
    rank_by_score,
    rows_of,
    run_sql,
)


@pytest.mark.parametrize(
    "query, sql",
    [
        (factors.factor_user_lists_unseen, factors_sql.FACTOR_USER_LISTS_UNSEEN),
        (factors.factor_similarity, factors_sql.FACTOR_SIMILARITY),
        (factors.factor_top_neighbors, factors_sql.FACTOR_TOP_NEIGHBORS),
    ],
    ids=["unseen", "threshold", "nearest"],
)
@pytest.mark.parametrize("queries_per_root", [0, 1000], ids=["divided", "undivided"])
def test_results_do_not_depend_on_blocks_or_cells(
    spark, odd_folder, monkeypatch, query, sql, queries_per_root
):
    monkeypatch.setattr(vectors, "QUERIES_PER_ROOT", queries_per_root)
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 9)
    assert_same_rows(query(spark, odd_folder), run_sql(odd_folder, sql))


@pytest.mark.parametrize(
    "match",
    [vectors.cosine_match(0.6), vectors.positive_match(5)],
    ids=["cosine", "top"],
)
def test_pruning_skips_most_blocks_of_clustered_vectors_without_losing_matches(
    monkeypatch, match
):
    rng = np.random.default_rng(0)
    features = (np.eye(8).repeat(60, axis=0) + 0.03 * rng.normal(size=(480, 8))).astype(
        np.float32
    )
    movies = create_dataframe(enumerate(features), "movie_factors")
    queries = vectors.movies_as_queries(movies)
    expected = rows_of(
        vectors.explode_matches(vectors.find_exact_matches(queries, movies, match))
    )

    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 16)
    cell_index = build_cell_index(movies, queries, match.cosine)
    routed = cell_index.route(
        vectors.add_score_lower_bounds(queries, cell_index, match),
        cell_index.cells.within_reach,
        16,
    )
    assert routed.count() < 0.4 * 480 * (480 / 16)
    assert_same_rows(
        vectors.explode_matches(
            vectors.find_matches_with_pruning(queries, cell_index, match)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "block, queries_per_root",
    [(1000, 1000), (16, 1000), (16, 0)],
    ids=["one block", "many blocks", "cells"],
)
def test_each_pair_above_threshold_is_scored_once(monkeypatch, block, queries_per_root):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", block)
    monkeypatch.setattr(vectors, "QUERIES_PER_ROOT", queries_per_root)
    base_vectors = (
        np.random.default_rng(0).normal(size=(80, 4)).astype(np.float32).astype(float)
    )
    movies = [*base_vectors, *[base_vectors[0]] * 40]
    actual = rows_of(
        vectors.find_matching_pairs(
            create_dataframe(enumerate(movies), "movie_factors"),
            vectors.cosine_match(0.6),
        )
    )

    pairs = [
        (a, b, cosine(movies[a], movies[b]))
        for a, b in combinations(range(len(movies)), 2)
    ]
    assert_same_rows(
        [(*sorted(ids), score) for *ids, score in actual],
        [pair for pair in pairs if pair[2] > 0.6],
    )


def test_neighbor_counts_do_not_depend_on_blocks_or_cells(warehouse, monkeypatch):
    movies = warehouse.read("movie_factors")
    expected = rows_of(
        vectors.similar_movies(movies).selectExpr("mid", "size(neighbors)")
    )
    assert_same_rows(vectors.count_similar_movies(movies), expected)
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 20)
    assert_same_rows(vectors.count_similar_movies(movies), expected)
    monkeypatch.setattr(vectors, "QUERIES_PER_ROOT", 0)
    assert_same_rows(vectors.count_similar_movies(movies), expected)


@pytest.mark.parametrize("seed", range(5))
def test_prefilter_keeps_all_matches_with_near_ties_and_duplicates(monkeypatch, seed):
    monkeypatch.setattr(dense, "MOVIES_PER_PRODUCT", 100)
    monkeypatch.setattr(dense, "QUERIES_PER_PASS", 7)
    monkeypatch.setattr(dense, "FEWEST_GROUPS", 23)
    rng = np.random.default_rng(seed)
    base_vectors = rng.normal(size=(12, 16)) * rng.choice([1e-3, 1, 30], size=(12, 1))
    jitter = 1 + rng.choice([0, 0, 2e-7], size=(400, 1)) * rng.normal(size=(400, 16))
    movies = (base_vectors[rng.integers(12, size=400)] * jitter).astype(np.float32)
    users = rng.normal(size=(20, 16)).astype(np.float32)
    excluded = [
        rng.choice(400, size, replace=False).tolist()
        for size in rng.integers(0, 30, size=20)
    ]

    batches = dense.match_tile(
        to_arrow_table(
            zip(range(20), users, excluded),
            "id bigint, features array<float>, excluded array<bigint>",
        ),
        to_arrow_table(enumerate(movies), "movie_factors"),
        dense.MatchCriteria(cosine=False, limit=5, floor=0.0),
    )

    expected = []
    for uid, scores in enumerate(users.astype(float) @ movies.astype(float).T):
        eligible = {
            mid: score
            for mid, score in enumerate(scores)
            if score > 0 and mid not in excluded[uid]
        }
        expected += [(uid, *entry) for entry in rank_by_score(eligible, 5)]
    rows = [row for batch in batches for row in batch.to_pylist()]
    actual = [
        (row["id"], pos, *entry.values())
        for row in rows
        for pos, entry in enumerate(row["matches"], start=1)
    ]
    assert_same_rows(actual, expected)


def test_dot_products_support_mixed_dimensions_in_one_batch():
    pairs = to_arrow_table(
        [([1, 2], [3, 4]), ([1, 1, 1], [1, 2, 3]), ([2], [5])],
        "a array<float>, b array<float>",
    )
    assert list_dot_products(pairs["a"], pairs["b"]).tolist() == [11, 6, 10]
    with pytest.raises(ValueError, match="differ in length"):
        list_dot_products(pairs["a"][:2], pairs["b"][1:])


def test_approximate_pairs_are_symmetric_with_exact_scores_and_high_recall(spark):
    data_dir = get_data_dir("sf0.01")
    exact = {
        (mid, other): score
        for mid, other, score, _ in rows_of(
            run_sql(data_dir, factors_sql.FACTOR_SIMILARITY)
        )
    }
    rows = rows_of(factors.factor_similarity_approx(spark, data_dir))
    actual = {(mid, other): score for mid, other, score in rows}

    assert len(actual) == len(rows) >= 0.95 * len(exact)
    assert actual == pytest.approx(
        {(mid, other): exact[mid, other] for other, mid in actual}
    )
    assert (
        np.mean([pair in actual for pair, score in exact.items() if score > 0.8])
        >= 0.98
    )


def test_approximate_recommendations_have_exact_scores_and_high_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 150)
    data_dir = get_data_dir("sf0.01")
    exact = rows_of(run_sql(data_dir, factors_sql.FACTOR_USER_LISTS))
    predictions = run_sql(
        data_dir,
        f"WITH {factors_sql.PREDICTIONS} SELECT * FROM predictions WHERE score > 0",
    )
    scores = {(row["uid"], row["mid"]): row["score"] for row in predictions.to_pylist()}
    actual = {
        (uid, mid): score
        for uid, mid, score, _ in rows_of(
            factors.factor_user_lists_approx(spark, data_dir)
        )
    }

    assert actual == pytest.approx({pair: scores[pair] for pair in actual})
    assert (
        len(actual) <= len(exact)
        and np.mean([(uid, mid) in actual for uid, _, mid, _ in exact]) >= 0.9
    )


def test_approximate_recommendations_meet_recall_target_on_random_vectors():
    rng = np.random.default_rng(0)
    users, movies = (rng.normal(size=(n, 32)).astype(np.float32) for n in (200, 500))
    recs = approximate.user_lists(
        create_dataframe(enumerate(users), "user_factors"),
        create_dataframe(enumerate(movies), "movie_factors"),
    )

    exact_top_k = np.argsort(-users @ movies.T)[:, :20]
    assert (
        sum(
            mid in exact_top_k[uid]
            for uid, _, mid, _ in rows_of(explode_ranked_lists(recs, "movies", "uid"))
        )
        >= 0.93 * exact_top_k.size
    )


@pytest.mark.parametrize("n_kinds", [1, 200])
def test_approximate_pairs_handle_zero_vectors_and_many_duplicates(
    monkeypatch, n_kinds
):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 60)
    base_vectors = np.random.default_rng(0).normal(size=(n_kinds, 8)).astype(np.float32)
    movies = [*base_vectors, *[base_vectors[0]] * 100]
    rows = [*enumerate(movies), (-1, [0.0] * 8), (-2, [0.0] * 8)]
    actual = {
        row[:2]: row[2]
        for row in rows_of(
            approximate.find_similar_pairs(create_dataframe(rows, "movie_factors"))
        )
    }

    cosines = {
        (a, b): cosine(movies[a], movies[b])
        for a, b in permutations(range(len(movies)), 2)
    }
    exact = {pair: score for pair, score in cosines.items() if score > 0.6}
    assert actual == pytest.approx({pair: exact[pair] for pair in actual}) and len(
        actual
    ) >= 0.98 * len(exact)


def top_k_unseen_movies(users, movies, seen, limit):
    recs = []
    for uid, scores in enumerate(users.astype(float) @ movies.astype(float).T):
        eligible = {
            mid: score
            for mid, score in enumerate(scores)
            if score > 0 and (uid, mid) not in seen
        }
        recs += [(uid, *entry) for entry in rank_by_score(eligible, limit)]
    return recs


def test_multi_pass_recommendations_match_brute_force(monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 20)
    monkeypatch.setattr(vectors, "WAVE_VISITS_PER_SLOT", 10)
    rng = np.random.default_rng(0)
    users, movies = (
        rng.integers(-2, 3, size=(n, 3)).astype(np.float32) for n in (30, 40)
    )
    seen = set(map(tuple, rng.integers(45, size=(300, 2)).tolist()))

    factor_dfs = create_dataframe(enumerate(users), "user_factors"), create_dataframe(
        enumerate(movies), "movie_factors"
    )
    recs = vectors.user_lists(
        *factor_dfs, 5, create_dataframe(seen, "uid int, mid int")
    )
    assert_same_rows(
        explode_ranked_lists(recs, "movies", "uid"),
        top_k_unseen_movies(users, movies, seen, 5),
    )


@pytest.mark.parametrize(
    "match",
    [vectors.cosine_match(0.6), vectors.positive_match(5)],
    ids=["cosine", "top"],
)
def test_cell_index_is_used_only_for_clustered_vectors(match):
    noise = np.random.default_rng(0).normal(size=(640, 32))
    for features, expected in (
        (noise, False),
        (np.eye(32).repeat(20, axis=0) + 0.01 * noise, True),
    ):
        movies = create_dataframe(
            enumerate(features.astype(np.float32)), "movie_factors"
        )
        assert (
            should_use_cell_index(movies, vectors.movies_as_queries(movies), match)
            == expected
        )


def test_search_for_similar_users_prunes_movies_that_cannot_reach_top_k(monkeypatch):
    rng = np.random.default_rng(0)
    users, movies = (
        0.05 * rng.normal(size=(n, 8)).astype(np.float32) for n in (30, 2000)
    )
    users[:, 0], movies[:, 0] = 2, rng.uniform(-1, 3, size=2000)
    users[0, 0], users[1, 0] = -2, 0
    original_products = dense._products
    pair_counts = []

    def spy_products(movie_batch, user_batch, groups):
        pair_counts.append(len(movie_batch) * len(user_batch))
        return original_products(movie_batch, user_batch, groups)

    monkeypatch.setattr(dense, "MOVIES_PER_PRODUCT", 100)
    monkeypatch.setattr(dense, "_products", spy_products)
    queries = to_arrow_table(enumerate(users), "id bigint, features array<float>")
    batches = dense.match_tile(
        queries,
        to_arrow_table(enumerate(movies), "movie_factors"),
        vectors.positive_match(5),
    )

    rows = [row for batch in batches for row in batch.to_pylist()]
    actual = [
        (row["id"], pos, *entry.values())
        for row in rows
        for pos, entry in enumerate(row["matches"], start=1)
    ]
    assert_same_rows(actual, top_k_unseen_movies(users, movies, set(), 5))
    assert sum(pair_counts) < 0.2 * len(users) * len(movies)


@pytest.mark.parametrize("precision", ["float", "double"])
def test_computes_cosine_similarity_of_packed_vectors(precision):
    pairs = create_dataframe(
        [([3, 4], [4, 3]), ([1, 0], [-2, 0])],
        f"a array<{precision}>, b array<{precision}>",
    )
    pairs = pairs.withColumns({name: pack_vectors(name) for name in pairs.columns})
    assert_same_rows(
        pairs.select(vectors.cosine("a", "b", precision)), [(0.96,), (-1.0,)]
    )


def test_match_tile_avoids_float64_copy():
    features = np.random.default_rng(0).normal(size=(65_536, 50)).astype(np.float32)
    movies = pa.table(
        {"mid": np.arange(len(features)), "features": from_matrix(features)}
    )
    queries = movies.slice(0, 10).rename_columns(["id", "features"])
    tracemalloc.start()
    try:
        assert (
            sum(map(len, dense.match_tile(queries, movies, vectors.cosine_match(0.9))))
            == 10
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * features.nbytes
    finally:
        tracemalloc.stop()


def flatten_matches(batches):
    rows = [row for batch in batches for row in batch.to_pylist()]
    return [
        (row["id"], pos, *entry.values())
        for row in rows
        for pos, entry in enumerate(row["matches"], start=1)
    ]


@pytest.mark.parametrize("passing_share", [None, 1], ids=["as set", "too narrow"])
def test_reduced_dimension_products_keep_all_matches(monkeypatch, passing_share):
    rng = np.random.default_rng(0)
    scaled_basis = (
        0.9 ** np.arange(48)[:, None] * np.linalg.qr(rng.normal(size=(48, 48)))[0]
    )
    users, movies = (
        (rng.normal(size=(n, 48)) @ scaled_basis).astype(np.float32)
        for n in (600, 12_000)
    )
    scores = users.astype(float) @ movies.astype(float).T
    order = np.argsort(-scores)
    original_products = dense._products
    multiplication_counts = []

    def spy_products(movie_batch, user_batch, groups):
        multiplication_counts.append(movie_batch.size * len(user_batch))
        return original_products(movie_batch, user_batch, groups)

    monkeypatch.setattr(dense, "MOVIES_PER_PRODUCT", 1000)
    monkeypatch.setattr(dense, "QUERIES_PER_PASS", 50)
    monkeypatch.setattr(dense, "_products", spy_products)
    if passing_share:
        monkeypatch.setattr(dense, "PASSING_SHARE", passing_share)
    queries = pa.table(
        {
            "id": np.arange(600),
            "features": from_matrix(users),
            "excluded": from_matrix(order[:, :1]),
        }
    )
    tile = pa.table({"mid": np.arange(len(movies)), "features": from_matrix(movies)})

    expected = [
        (uid, pos, int(order[uid, pos]), scores[uid, order[uid, pos]])
        for uid in range(600)
        for pos in (1, 2)
    ]
    assert_same_rows(
        flatten_matches(dense.match_tile(queries, tile, vectors.positive_match(2))),
        expected,
    )
    assert passing_share or sum(multiplication_counts) < 0.8 * len(users) * movies.size


@pytest.mark.parametrize("kind", ["lengths differ", "ties", "copies"])
def test_later_blocks_return_only_top_k_candidates(monkeypatch, kind):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 25)
    rng = np.random.default_rng(0)
    users = rng.integers(-2, 3, size=(40, 3)).astype(np.float32)
    movies = {
        "lengths differ": rng.normal(size=(150, 3)) * rng.lognormal(size=(150, 1)),
        "ties": rng.integers(-1, 2, size=(150, 3)),
        "copies": np.ones((150, 3)),
    }[kind].astype(np.float32)
    original_search_blocks = vectors.search_blocks
    match_dfs = []

    def spy_search_blocks(*args):
        result = original_search_blocks(*args)
        match_dfs.append(vectors.explode_matches(result))
        return result

    monkeypatch.setattr(vectors, "search_blocks", spy_search_blocks)
    recs = vectors.user_lists(
        create_dataframe(enumerate(users), "user_factors"),
        create_dataframe(enumerate(movies), "movie_factors"),
        3,
    )
    assert_same_rows(
        explode_ranked_lists(recs, "movies", "uid"),
        top_k_unseen_movies(users, movies, set(), 3),
    )
    if kind == "lengths differ":
        assert sum(df.count() for df in match_dfs) < 1.5 * 3 * len(users)


def test_tile_partition_count_fills_all_task_slots(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 10)
    df = spark.range(90).selectExpr("id", "int(id % 3) AS block")
    result = vectors.search_blocks(
        df, df, lambda queries, _: queries.select(["id"]).to_batches(), "id bigint"
    )
    assert result.rdd.getNumPartitions() == 12 and result.count() == 90


def test_excluding_rated_movies_does_not_reshuffle_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 20)
    rng = np.random.default_rng(0)
    users, movies = (
        rng.integers(-2, 3, size=(n, 3)).astype(np.float32) for n in (15, 50)
    )
    seen = [
        *map(tuple, rng.integers(2, 55, size=(900, 2)).tolist()),
        *[(0, mid) for mid in range(50)] * 2,
    ]
    seen += [(None, 1), (1, None)]

    factor_dfs = create_dataframe(enumerate(users), "user_factors"), create_dataframe(
        enumerate(movies), "movie_factors"
    )
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recs = vectors.user_lists(
            *factor_dfs, 5, create_dataframe(seen, "uid bigint, mid bigint")
        )
        with redirect_stdout(StringIO()) as plan:
            recs.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)

    assert len(re.findall(r"\) Exchange\nInput .*features", plan.getvalue())) == 1
    assert_same_rows(
        explode_ranked_lists(recs, "movies", "uid"),
        top_k_unseen_movies(users, movies, set(seen), 5),
    )


def find_nearest_neighbors(movies, query_mids, candidate_mids, limit, threshold=-2):
    neighbors = []
    for mid in (mid for mid in query_mids if movies[mid].any()):
        cosines = {
            other: cosine(movies[mid], movies[other])
            for other in candidate_mids
            if movies[other].any()
        }
        cosines.pop(mid, None)
        neighbors += [
            (mid, *entry)
            for entry in rank_by_score(cosines, limit)
            if entry[2] > threshold
        ]
    return neighbors


@pytest.mark.parametrize(
    "visits, above",
    [(1 << 19, None), (1, None), (1, 0.9)],
    ids=["once", "waves", "threshold"],
)
def test_neighbor_search_compares_each_block_pair_once(monkeypatch, visits, above):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 30)
    monkeypatch.setattr(vectors, "WAVE_VISITS_PER_SLOT", visits)
    movies = (
        np.random.default_rng(0).normal(size=(120, 4)).astype(np.float32).astype(float)
    )
    movies[::3], movies[7] = movies[0], 0
    original_map_tile_pairs = vectors.map_tile_pairs
    pair_counts = []

    def spy_map_tile_pairs(left, right, n_tiles, kernel, schema):
        pair_counts.append(
            left.select("tile").join(right.select("tile"), "tile").count()
        )
        return original_map_tile_pairs(left, right, n_tiles, kernel, schema)

    monkeypatch.setattr(vectors, "map_tile_pairs", spy_map_tile_pairs)
    neighbors = vectors.similar_movies(
        create_dataframe(enumerate(movies), "movie_factors"), above, limit=3
    )
    assert_same_rows(
        explode_neighbors(neighbors),
        find_nearest_neighbors(movies, range(120), range(120), 3, above or -2),
    )
    assert sum(pair_counts) < 0.65 * len(movies) ** 2


@pytest.mark.parametrize("rank", [1, 3, 100, 700])
@pytest.mark.parametrize(
    "kind", ["random", "one way", "lengths differ", "ties", "copies"]
)
def test_quantized_prefilter_keeps_all_pairs_at_or_above_threshold(rank, kind):
    rng = np.random.default_rng(rank)
    movies = {
        "random": rng.normal(size=(208, rank)),
        "one way": 1 + 1e-5 * rng.normal(size=(208, rank)),
        "lengths differ": rng.normal(size=(208, rank))
        * rng.lognormal(sigma=4, size=(208, 1)),
        "ties": rng.integers(-1, 2, size=(208, rank)),
        "copies": np.ones((208, rank)),
    }[kind]
    movies = (movies / np.linalg.norm(movies, axis=1).max()).astype(np.float32)
    parallel_vectors = movies[movies.any(axis=1)][:50]
    queries = normalize_rows(
        np.vstack([parallel_vectors, -parallel_vectors, rng.normal(size=(51, rank))])
    ).astype(np.float32)
    queries = rng.permutation(queries)
    scores = queries.astype(float) @ movies.astype(float).T
    prefilter = sieve.QuantizedPrefilter(movies, (queries**2).mean(axis=0))

    for n_dims in {1, 1 + rank // 2, min(rank, sieve.MAX_DIMENSIONS)}:
        for thresholds in (
            scores.max(axis=1),
            scores.min(axis=1),
            scores[:, 0],
            rng.uniform(-2, 2, len(queries)),
        ):
            is_candidate = np.zeros(scores.shape, dtype=bool)
            is_candidate[
                sieve.extract_candidate_pairs(
                    prefilter.movies(slice(None), n_dims)
                    @ prefilter.queries(queries, thresholds, n_dims).T
                )
            ] = True
            assert is_candidate[scores >= thresholds[:, None]].all()


@pytest.mark.parametrize(
    "match",
    [vectors.positive_match(6), vectors.cosine_match(0.5)],
    ids=["best", "threshold"],
)
def test_isotropic_vector_search_uses_under_a_third_of_brute_force_multiplications(
    monkeypatch, match
):
    rng = np.random.default_rng(0)
    movies = normalize_rows(rng.normal(size=(9000, 100))).astype(np.float32)
    target_mids = rng.integers(len(movies), size=403)
    users = normalize_rows(
        movies[target_mids] + 0.1 * rng.normal(size=(403, 100))
    ).astype(np.float32)
    scores = users.astype(float) @ movies.astype(float).T
    scores = (
        normalize_rows(users) @ normalize_rows(movies).T if match.cosine else scores
    )
    original_products = dense._products
    multiplication_counts = []

    def spy_products(movie_batch, user_batch, groups):
        multiplication_counts.append(movie_batch.size * len(user_batch))
        return original_products(movie_batch, user_batch, groups)

    monkeypatch.setattr(dense, "_products", spy_products)
    queries = pa.table(
        {
            "id": np.arange(403),
            "features": from_matrix(users),
            "floor": np.full(403, 0.5),
        }
    )
    tile = pa.table({"mid": np.arange(len(movies)), "features": from_matrix(movies)})

    expected = [
        (uid, 1, mid, scores[uid, mid])
        for uid, mid in np.argwhere(scores > 0.5).tolist()
    ]
    assert_same_rows(flatten_matches(dense.match_tile(queries, tile, match)), expected)
    assert (
        len(expected) == len(users)
        and sum(multiplication_counts) < len(users) * movies.size / 3
    )
